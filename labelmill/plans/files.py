"""Queries that read, write and validate CSV files and the stored dataset.

Queries that write files return the written data; ``output`` sets the destination path. The
``csv_files`` table is parsed directly; ``read_csv_files`` loads the same records from one path
per split, for use with the same jobs.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.bounded import create_empty_df
from labelmill.jobs import clean_files, explore, ingest, prepare
from labelmill.names import LABEL, SPLIT, TEXT, VALIDATION
from labelmill.operators import deliveries, labels
from labelmill.operators.filters import filter_splits
from labelmill.plans.side_tables import load_default_cleaner
from labelmill.runtime import unique_folder_path
from labelmill.sources import csv_export
from labelmill.sources.csv_delivery import parse_csv_table, parse_files
from labelmill.sources.outputs import require_outputs_exclude_inputs
from labelmill.sources.paths import split_path
from labelmill.sources.tables import read_table, read_texts


def _read_delivered_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_files(read_texts(spark, sf_dir, "csv_files"))


def _read_label_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "label_names")


def decode_labels(spark: SparkSession, sf_dir: str, strict: bool = False) -> DataFrame:
    """Map label ids to emotion names, flagging unmatched ids or failing on them if ``strict``."""
    coded_examples = read_table(spark, sf_dir, "coded_examples").drop(TEXT)
    return labels.decode_labels(
        coded_examples, _read_label_names(spark, sf_dir), strict
    )


def ingest_splits(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write train, validation and test as CSV with emotion names, quarantining rows with invalid labels."""
    coded_examples = read_table(spark, sf_dir, "coded_examples")
    output_dir = output or unique_folder_path(spark, "ingested")
    return ingest.ingest_splits(
        coded_examples, _read_label_names(spark, sf_dir), output_dir
    ).examples


def write_csv(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Export the examples as standard CSV."""
    examples = read_table(spark, sf_dir, "examples")
    path = output or f"{unique_folder_path(spark, 'export')}/examples.csv"
    require_outputs_exclude_inputs([path], examples)
    csv_export.write_csv(examples, path)
    return csv_export.read_export(spark, path, examples.schema)


def write_splits(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export the text and emotion columns of the examples as one CSV dataset per split."""
    examples = read_table(spark, sf_dir, "examples").select(SPLIT, TEXT, LABEL)
    output_dir = output or unique_folder_path(spark, "splits")
    require_outputs_exclude_inputs([output_dir], examples)
    splits = csv_export.write_splits(examples, partial(split_path, output_dir))
    return csv_export.read_exported_splits(
        spark, output_dir, splits, f"{TEXT} string, {LABEL} string"
    )


def read_csv_splits(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Read the input files of all splits, matching columns by header name and quarantining rejected data."""
    output_dir = output or unique_folder_path(spark, "delivery")
    return ingest.load_csv_examples(
        _read_delivered_records(spark, sf_dir), output_dir
    ).drop("position")


def schema_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each input file's schema against the expected string columns, text and emotion."""
    return deliveries.schema_report(_read_delivered_records(spark, sf_dir))


def split_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the files, rows and columns of each input split, plus its rejected files and records."""
    return deliveries.split_shapes(_read_delivered_records(spark, sf_dir))


def explore_splits(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all profiling reports for the raw input files and return the per-split summary."""
    output_dir = output or unique_folder_path(spark, "exploration")
    return explore.explore_splits(
        parse_csv_table(read_texts(spark, sf_dir, "csv_files")), output_dir
    )["summary"]


def clean_csv(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Clean each split's input files and write the result to ``<split>_clean.csv``."""
    output_dir = output or unique_folder_path(spark, "cleaned-csv")
    suffix = "_clean.csv"
    splits = read_table(spark, sf_dir, "csv_files").select(SPLIT).distinct().collect()
    splits_by_header = clean_files.clean_csv_splits(
        parse_csv_table(read_texts(spark, sf_dir, "csv_files")),
        {split: split_path(output_dir, split, suffix) for (split,) in splits},
        load_default_cleaner(spark, sf_dir),
    )

    def read_cleaned_splits(header: Sequence[str], splits: Sequence[str]) -> DataFrame:
        columns = [
            name if name in (TEXT, LABEL) else f"other_{index}"
            for index, name in enumerate(header)
        ]
        schema = ", ".join(f"{name} string" for name in columns)
        cleaned = csv_export.read_exported_splits(
            spark, output_dir, splits, schema, suffix
        )
        return cleaned.select(SPLIT, TEXT, LABEL if LABEL in header else F.lit(None))

    return reduce(
        DataFrame.union,
        starmap(read_cleaned_splits, splits_by_header.items()),
        create_empty_df(spark, prepare.CLEANED_SCHEMA),
    )


def prepare_dataset(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the label-encoded splits to raw CSV, then cleaned CSV, and return a row count reconciliation."""
    return prepare.prepare_dataset(
        read_texts(spark, sf_dir, "coded_examples"),
        _read_label_names(spark, sf_dir),
        output or unique_folder_path(spark, "prepared"),
        load_default_cleaner(spark, sf_dir),
    )


def refresh_clean_split(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned examples, then overwrite the validation split from ``coded_examples``."""
    path = output or unique_folder_path(spark, "cleaned")
    cleaner = load_default_cleaner(spark, sf_dir)
    prepare.write_cleaned_examples(read_texts(spark, sf_dir, "examples"), path, cleaner)
    validation_examples = filter_splits(
        read_texts(spark, sf_dir, "coded_examples"), VALIDATION
    )
    return prepare.overwrite_split(
        validation_examples, _read_label_names(spark, sf_dir), path, VALIDATION, cleaner
    )
