"""Schemas and readers for the input tables, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Timestamps are stored without a time zone and represent UTC.
SCHEMAS = {
    "examples": "example_id bigint, split string, source_id bigint, text string, emotion string",
    "coded_examples": "row_id bigint, split string, text string, label bigint",
    "csv_files": "file_id bigint, split string, csv_text string",
    "text_requests": (
        "request_id bigint, source_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, "
        "text string"
    ),
    "predictions": (
        "prediction_id bigint, run_id bigint, example_id bigint, predicted string, "
        "confidence double, scored_at timestamp_ntz"
    ),
    "label_names": "label bigint, emotion string",
    "model_runs": (
        "run_id bigint, model_name string, model_family string, imbalance_strategy string, "
        "train_seconds double, peak_memory_mb bigint"
    ),
    "rewrite_rules": "rule_no bigint, regex string, replacement string",
    "contraction_forms": "contraction string, expansion string",
    "typo_fixes": "misspelling string, correction string",
    "masked_terms": "term string",
    "subword_vocab": "token_id bigint, piece string",
}
_UNIQUE_KEYS = {
    "examples": ["example_id"],
    "coded_examples": ["row_id"],
    "csv_files": ["file_id"],
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_texts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning it if it is small."""
    return repartition_if_small(
        read_table(spark, folder, name), *_UNIQUE_KEYS.get(name, [])
    )


def repartition_if_small(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition ``df`` if it has too few partitions to use all cores.

    Only tables with fewer input partitions than cores are shuffled, so large tables never are.
    """
    return _repartition_evenly(df, *key_cols) if _is_underpartitioned(df) else df


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of its modification time.

    By default Spark skips files over a week older than the newest one seen, which can drop backfills.
    The trade-off is that the stream tracks the name of every file it has read.
    """
    return spark.readStream.option("maxFileAge", "3650000d")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a file stream, limiting the micro-batch size to handle large backlogs."""
    stream = (
        file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", spark.sparkContext.defaultParallelism * 1024**3)
        # A file stream needs a glob pattern to read a single file; the glob also works for a folder.
        .parquet(f"{folder}/{{{name}}}.parquet")
    )
    is_small = _is_underpartitioned(read_table(spark, folder, name))
    return (
        _repartition_evenly(stream, *_UNIQUE_KEYS.get(name, [])) if is_small else stream
    )


def _is_underpartitioned(df: DataFrame) -> bool:
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def _repartition_evenly(df: DataFrame, *key_cols: str) -> DataFrame:
    """Hash-partition on a unique key, which avoids a sort, or use round-robin if no key is given."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, *key_cols)
