"""Prepare, profile and classify labelled short texts. All tables are Parquet."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.jobs import (
    baselines,
    clean_files,
    explore,
    inference,
    ingest,
    prepare,
    transformers,
)
from labelmill.names import KEY
from labelmill.operators.cleaning import Cleaner
from labelmill.operators.filters import MAX_LENGTH, MIN_LENGTH
from labelmill.operators.lexicon import ENGLISH_CONTRACTIONS, load_contraction_lexicon
from labelmill.operators.rules import load_rules
from labelmill.operators.subwords import SubwordEncoder
from labelmill.operators.surrogates import N_VARIANTS
from labelmill.plans import (
    cleaning,
    evaluation,
    features,
    files,
    models,
    profiling,
    sampling,
    streams,
)
from labelmill.session import build_session
from labelmill.sources.csv_delivery import (
    open_csv_dataset,
    read_csv_files,
    watch_csv_files,
)
from labelmill.sources.datasets import read_splits, store
from labelmill.sources.outputs import qualify_path
from labelmill.sources.paths import require_disjoint_paths
from labelmill.streaming.examples import CsvCleaningJob

Query = Callable[[SparkSession, str], DataFrame]

_INPUTS = (
    "examples",
    "label_names",
    "requests",
    "model",
    "subwords",
    "checkpoint",
    "contractions",
    "rules",
    "tables",
)
_OUTPUTS = ("output", "output_csv", "save_as")


def get_named_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in (
            cleaning,
            evaluation,
            features,
            files,
            models,
            profiling,
            sampling,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Decode label ids and write one CSV dataset per split."""
    encoded_splits = read_splits(spark, dict(args.split))
    label_names = spark.read.parquet(args.label_names)
    for split, n_rows in ingest.ingest_splits(
        encoded_splits, label_names, args.output
    ).rows_saved.items():
        print(f"{split}: {n_rows} rows")


def _clean_csv(spark: SparkSession, args: Namespace) -> None:
    """Clean the text column of a CSV file or directory."""
    print(
        clean_files.clean_csv(
            spark, args.input_csv, args.output_csv, _cleaner(spark, args)
        ).path
    )


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Ingest and clean the splits, then reconcile row counts."""
    encoded_splits = read_splits(spark, dict(args.split))
    label_names = spark.read.parquet(args.label_names)
    prepare.prepare_dataset(
        encoded_splits, label_names, args.output, _cleaner(spark, args)
    ).show()


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the given splits of a cleaned table with new batches of texts and label ids."""
    label_names = spark.read.parquet(args.label_names)
    cleaner = _cleaner(spark, args)
    for split, path in args.split:
        prepare.overwrite_split(
            spark.read.parquet(path), label_names, args.output, split, cleaner
        )


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load CSV splits into the table <output>/examples, assigning each row an id."""
    examples = ingest.load_csv_examples(
        read_csv_files(spark, dict(args.split)), args.output
    )
    store(
        examples.withColumn(KEY, F.monotonically_increasing_id()),
        f"{args.output}/examples",
    )


def _explore(spark: SparkSession, args: Namespace) -> None:
    """Profile raw CSV splits."""
    explore.explore_splits(open_csv_dataset(spark, dict(args.split)), args.output)[
        "summary"
    ].show()


def _watch_csv(spark: SparkSession, args: Namespace) -> None:
    """Watch each split's directory and clean every new CSV file once."""
    job = CsvCleaningJob(args.output, _cleaner(spark, args))
    job.start(watch_csv_files(spark, dict(args.split)), args.every).awaitTermination()


def _baseline(spark: SparkSession, args: Namespace) -> None:
    """Train, save and evaluate shallow classifiers on TF-IDF features."""
    examples = spark.read.parquet(args.examples)
    cleaner = _cleaner(spark, args)
    baselines.train_baselines(examples, args.output, cleaner, args.models)[
        "metrics"
    ].show()


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train naive Bayes and save it together with its cleaner."""
    inference.publish_naive_bayes(
        spark.read.parquet(args.examples), args.output, _cleaner(spark, args)
    )
    print(args.output)


def _classify(spark: SparkSession, args: Namespace) -> None:
    """Classify a table of requests with a saved model, applying the same cleaning as in training."""
    inference.classify_requests(
        spark.read.parquet(args.requests), args.model, args.output, args.keep_text
    )
    print(args.output)


def _explain(spark: SparkSession, args: Namespace) -> None:
    """Compute word-level attributions for a saved model's prediction on each example."""
    inference.explain_examples(
        spark.read.parquet(args.examples), args.model, args.output, args.variants
    )
    print(args.output)


def _encode(spark: SparkSession, args: Namespace) -> None:
    """Write token ids, attention masks and label ids for fine-tuning a transformer."""
    transformers.write_inputs(
        *_load_encoding_inputs(spark, args), args.output, _cleaner(spark, args)
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score examples with a fine-tuned transformer in ONNX format."""
    inputs = _load_encoding_inputs(spark, args)
    transformers.score_corpus(
        *inputs, args.checkpoint, args.output, _cleaner(spark, args)
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of tables, and save or preview the result."""
    query = get_named_queries()[args.name]
    if args.output and not _has_output_param(query):
        raise ValueError(
            f"{args.name} writes nothing itself; store its result with --save-as"
        )
    if _has_output_param(query) and not args.output:
        raise ValueError(
            f"{args.name} writes datasets of its own; name their folder with --output"
        )
    result = (
        query(spark, args.tables, output=args.output)
        if args.output
        else query(spark, args.tables)
    )
    if args.save_as:
        store(result, args.save_as)
    else:
        result.show(truncate=80)


def _has_output_param(query: Query) -> bool:
    return "output" in inspect.signature(query).parameters


def _validate_no_path_overlap(spark: SparkSession, args: Namespace) -> None:
    """Raise an error if any output path equals, contains or is nested under an input path."""
    provided_args = {name: value for name, value in vars(args).items() if value}
    inputs = [path for _, path in provided_args.get("split", [])] + [
        provided_args[name] for name in _INPUTS if name in provided_args
    ]
    for output in (provided_args[name] for name in _OUTPUTS if name in provided_args):
        for path in inputs:
            require_disjoint_paths(
                qualify_path(spark, path), qualify_path(spark, output)
            )


def _cleaner(spark: SparkSession, args: Namespace) -> Cleaner:
    read_parquet = spark.read.parquet
    return Cleaner(
        (
            load_contraction_lexicon(read_parquet(args.contractions))
            if args.contractions
            else ENGLISH_CONTRACTIONS
        ),
        load_rules(read_parquet(args.rules)) if args.rules else None,
        args.min_len,
        args.max_len,
    )


def _load_encoding_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, SubwordEncoder, DataFrame]:
    read_parquet = spark.read.parquet
    return (
        read_parquet(args.examples),
        SubwordEncoder.load(read_parquet(args.subwords)),
        read_parquet(args.label_names),
    )


def _location(argument: str) -> tuple[str, str]:
    split, _, path = argument.partition("=")
    if not split or not path:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {argument}")
    return split, path


def _option(*flags: str, **kwargs) -> tuple[tuple[str, ...], dict]:
    return flags, kwargs


_SPLITS_OPTION = _option(
    "--split",
    type=_location,
    action="append",
    required=True,
    metavar="NAME=PATH",
    help="repeatable",
)
_OUTPUT_OPTION = _option(
    "--output", required=True, help="where to write; earlier output is replaced"
)
_EXAMPLES_OPTION = _option(
    "--examples", required=True, help="table of example_id, split, text, emotion"
)
_MODEL_OPTION = _option(
    "--model",
    required=True,
    help="the output of train, or a folder under models/ of baseline",
)
_LABEL_NAMES_OPTION = _option(
    "--label-names", required=True, help="table of label, emotion"
)
_ENCODING_OPTIONS = (
    _EXAMPLES_OPTION,
    _LABEL_NAMES_OPTION,
    _option("--subwords", required=True, help="table of token_id, piece"),
)
_CLEANING_OPTIONS = (
    _option(
        "--contractions",
        help="table of contraction, expansion, in place of the built-in one",
    ),
    _option(
        "--rules",
        help="table of rule_no, regex, replacement, in place of the default repairs",
    ),
    _option(
        "--min-len", type=int, default=MIN_LENGTH, help="shortest cleaned text to keep"
    ),
    _option(
        "--max-len", type=int, default=MAX_LENGTH, help="longest cleaned text to keep"
    ),
)

_COMMANDS = {
    "ingest": (_ingest, _SPLITS_OPTION, _LABEL_NAMES_OPTION, _OUTPUT_OPTION),
    "clean-csv": (
        _clean_csv,
        _option(
            "-i",
            "--input-csv",
            required=True,
            help="CSV file or folder with a text column",
        ),
        _option(
            "-o", "--output-csv", help="default: <stem>_clean<suffix> beside the input"
        ),
        *_CLEANING_OPTIONS,
    ),
    "prepare": (
        _prepare,
        _SPLITS_OPTION,
        _LABEL_NAMES_OPTION,
        _OUTPUT_OPTION,
        *_CLEANING_OPTIONS,
    ),
    "refresh": (
        _refresh,
        _SPLITS_OPTION,
        _LABEL_NAMES_OPTION,
        _OUTPUT_OPTION,
        *_CLEANING_OPTIONS,
    ),
    "load-csv": (_load_csv, _SPLITS_OPTION, _OUTPUT_OPTION),
    "explore": (_explore, _SPLITS_OPTION, _OUTPUT_OPTION),
    "watch-csv": (
        _watch_csv,
        _SPLITS_OPTION,
        _option(
            "--output",
            required=True,
            help="holds the tables and the checkpoint to resume from",
        ),
        _option(
            "--every",
            help="polling interval such as '1 minute'; default: stop when caught up",
        ),
        *_CLEANING_OPTIONS,
    ),
    "baseline": (
        _baseline,
        _EXAMPLES_OPTION,
        _OUTPUT_OPTION,
        _option(
            "--models",
            nargs="+",
            choices=baselines.TRAINERS,
            default=["logistic_regression"],
        ),
        *_CLEANING_OPTIONS,
    ),
    "train": (_train, _EXAMPLES_OPTION, _OUTPUT_OPTION, *_CLEANING_OPTIONS),
    "classify": (
        _classify,
        _option("--requests", required=True, help="table of request_id, text"),
        _MODEL_OPTION,
        _OUTPUT_OPTION,
        _option(
            "--keep-text",
            action="store_true",
            help="store each cleaned text with its answer",
        ),
    ),
    "explain": (
        _explain,
        _option("--examples", required=True, help="table of example_id, text"),
        _MODEL_OPTION,
        _OUTPUT_OPTION,
        _option(
            "--variants",
            type=int,
            default=N_VARIANTS,
            help="variants to score for each text",
        ),
    ),
    "encode": (_encode, *_ENCODING_OPTIONS, _OUTPUT_OPTION, *_CLEANING_OPTIONS),
    "score": (
        _score,
        *_ENCODING_OPTIONS,
        _option("--checkpoint", required=True, help="ONNX file"),
        _OUTPUT_OPTION,
        *_CLEANING_OPTIONS,
    ),
    "query": (
        _query,
        _option(
            "name",
            choices=sorted(get_named_queries()),
            metavar="NAME",
            help="see the list below",
        ),
        _option("--tables", required=True, help="folder of <table>.parquet"),
        _option(
            "--output",
            help="for a query that writes: its folder, from which a stream resumes",
        ),
        _option("--save-as", help="where to store the whole result"),
    ),
}


def _format_query_help() -> str:
    lines = [
        f"  {name:30}{query.__doc__}"
        for name, query in sorted(get_named_queries().items())
    ]
    return "\n".join(["queries:", *lines])


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI argument parser. Each subcommand stores its handler in ``args.run``."""
    parser = argparse.ArgumentParser(prog="labelmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_query_help() if handler is _query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for flags, kwargs in options:
            subparser.add_argument(*flags, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("labelmill").setLevel(logging.INFO)
    spark = build_session()
    _validate_no_path_overlap(spark, args)
    args.run(spark, args)
