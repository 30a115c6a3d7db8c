"""Size guards for collect and broadcast operations."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelmill.runtime import checkpoint_dataframe

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_COLLECT_BYTES = 512 * 1024 * 1024


def collect_if_small(
    df: DataFrame, max_rows: int, max_bytes: int = MAX_COLLECT_BYTES
) -> list[Row] | None:
    """Collect ``df``, or return ``None`` if it exceeds ``max_rows`` or ``max_bytes``."""
    for bounded_df in _size_bounded_queries(df, max_rows, max_bytes):
        rows = [row for (row,) in bounded_df.limit(max_rows + 1).collect()]
        if len(rows) > max_rows:
            break
        if None not in rows:
            return rows
    return None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df``, raising ``ValueError`` if it exceeds the row or byte limit."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise ValueError(
            f"Expected at most {max_rows} {description}, and at most {MAX_COLLECT_BYTES} bytes"
        )
    return rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if it is within the size limits.

    Deciding to broadcast before the join is planned avoids shuffling the other side.
    """
    for bounded_df in _size_bounded_queries(
        df, MAX_BROADCAST_ROWS, MAX_BROADCAST_BYTES
    ):
        flattened_df = bounded_df.select(F.col("row").isNull(), "row.*")
        oversized_mask, *columns = (
            flattened_df.limit(MAX_BROADCAST_ROWS + 1).toArrow().columns
        )
        if len(oversized_mask) > MAX_BROADCAST_ROWS:
            break
        if not pc.any(oversized_mask).as_py():
            return F.broadcast(
                df.sparkSession.createDataFrame(
                    pa.table(columns, df.columns), df.schema
                )
            )
    return prepare_for_skewed_join(df)


def _size_bounded_queries(
    df: DataFrame, max_rows: int, max_bytes: int
) -> Iterator[DataFrame]:
    """Yield queries for fetching rows as a ``row`` struct within ``max_bytes``, measured as strings.

    The first query nulls out any row that exceeds the per-row byte budget. The total size is computed
    only if the caller requests a fallback, and a query for all rows is yielded if the total fits.
    """
    struct_df = df.select(F.struct("*").alias("row"))
    row_bytes = F.octet_length(F.col("row").cast("string"))
    yield struct_df.select(
        F.when(row_bytes <= max_bytes // (max_rows + 1), F.col("row")).alias("row")
    )
    if struct_df.agg(F.sum(row_bytes)).first()[0] <= max_bytes:
        yield struct_df


def prepare_for_skewed_join(df: DataFrame) -> DataFrame:
    """Checkpoint a large aggregate before a shuffle join with potentially skewed data.

    AQE splits skewed partitions only if both sides come directly from a shuffle. An aggregate on
    the join key would reuse its existing partitioning, so it is checkpointed and read back.
    """
    return checkpoint_dataframe(df)


def create_local_df(
    spark: SparkSession, columns: Mapping[str, Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from in-memory values, such as settings or model weights."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.table(dict(columns), to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from query plans."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)
