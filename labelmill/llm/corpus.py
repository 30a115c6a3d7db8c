"""A reader for corpus tables, stored as ``<corpus_dir>/<name>.parquet``, and document column expressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.functions.expressions import column_named

DOC_ID = "doc_id"


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def document_text() -> Column:
    """Return the document text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the full ``text``, to avoid name collisions with intermediate columns."""
    return docs.select(F.col(DOC_ID).cast("long"), document_text())


def row_key() -> Column:
    """Build a composite key from the document id and text hash. It is non-null even if the id or text is null.

    Duplicate texts with different ids get different keys, so they do not create a hot key in a join.
    """
    return F.struct(
        F.col(DOC_ID).cast("long").alias(DOC_ID),
        F.xxhash64(document_text()).alias("text_hash"),
    )


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into one struct, to avoid name collisions with intermediate columns."""
    return F.struct(*map(column_named, df.columns))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return true where the CRC-32 of the id string modulo ``n_folds`` equals ``fold``; false for a null id."""
    return (F.crc32(F.col(DOC_ID).cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def deterministic_uniform(*cols: Column) -> Column:
    """Hash the columns to a uniform value in [0, 1), so that task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)
