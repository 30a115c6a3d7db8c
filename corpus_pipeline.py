"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
corpus tables. Its output is written as Parquet and read back as the next stage's ``docs``.

Every stage processes texts without truncation and returns an empty result for empty input. A null in a
column other than ``text`` never causes a document to be dropped. All stages except the last preserve
their input columns, regardless of column names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from labelmill.llm import decontamination, language, minhash, packing, toxicity
from labelmill.llm.corpus import read_corpus_table
from labelmill.llm.encoding import resolve_tokenizer_path
from labelmill.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENS, TOKENIZER
from labelmill.runtime import unique_folder_path
from labelmill.session import build_session
from labelmill.sources.outputs import OUTPUT_MARKER_FILE, replacing
from labelmill.sources.paths import exists
from labelmill.sources.tables import repartition_if_small


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages in ``docs.lang``.

    Texts that are null, empty or contain no letters are dropped. Duplicate rows are all kept or all dropped.
    """
    docs = repartition_if_small(docs)
    return language.filter_by_language(docs, language.fit_languages(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``docs`` and the ``labels`` table.

    Null texts are scored as empty strings. Duplicate rows are all kept or all dropped.
    """
    docs = repartition_if_small(docs)
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the smallest id per cluster.

    Null and blank texts never match other documents and are kept. At most one copy of a duplicate row is kept.
    """
    return minhash.drop_near_duplicates(repartition_if_small(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        repartition_if_small(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its token ids and position.

    A null or empty text is encoded as just the end token. Duplicate rows are packed once per occurrence.
    """
    sequences = packing.pack_sequences(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    return packing.list_pieces(sequences)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each stage writes to ``<output>/<stage>``. ``output`` defaults to a new directory under the shared one.
    Pass the ``output`` of an interrupted run to resume after its last completed stage.
    """
    output = output or unique_folder_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output}/{name}"
        if not exists(spark, f"{path}/{OUTPUT_MARKER_FILE}"):
            with replacing(spark, path) as staging_path:
                stage(spark, docs, sf_dir).write.parquet(
                    staging_path, compression="zstd"
                )
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="folder for each stage's result; a stopped run resumes from it"
    )
    args, spark = parser.parse_args(), build_session()
    run(spark, args.tables, args.output)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{args.output}/{name}').count()} rows")


if __name__ == "__main__":
    main()
