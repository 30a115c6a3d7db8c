"""Helpers for multi-step jobs: materialized intermediate tables and skew joins."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.runtime import scratch_folder

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as Parquet in the shared folder and reads it back.

    Materialized tables survive executor loss and allow column pruning in later steps. They are
    deleted when the context exits, so any result needed afterwards must be persisted elsewhere.
    """
    table_ids = itertools.count()
    with scratch_folder(spark, purpose) as folder:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(path)

        yield materialize


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``key`` so that adaptive query execution (AQE) can handle skew.

    AQE only splits skewed partitions if both sides come directly from a shuffle, but a join reuses an
    aggregate's existing partitioning. Wrapping the join key in a struct hides that partitioning from
    the planner, at the cost of reshuffling the smaller side.
    """
    join_key = F.struct(key)
    keyed_agg_df = agg_df.withColumn("_key", join_key).drop(key)
    return df.withColumn("_key", join_key).join(keyed_agg_df, "_key", how).drop("_key")
