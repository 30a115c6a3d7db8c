"""Compute global prefix sums in key order without moving all rows to a single partition."""

import itertools
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.functions.expressions import (
    JSON_OPTIONS,
    array_literal,
    binary_search_floor,
)
from labelmill.runtime import checkpoint_dataframe

_BYTES_PER_SHARE = 2_048


def with_prefix_sums(
    df: DataFrame,
    key: str,
    values: Mapping[str, Column],
    row_bytes: Column | None = None,
) -> tuple[DataFrame, dict]:
    """Add a column for each name in ``values``, holding the sum of its expression over all preceding rows.

    Rows are ordered by the ``key`` column, which must not be null; ties are ordered arbitrarily.
    Keys are split into one range per shuffle partition, approximately balanced by ``row_bytes``.
    Only the lower bound and totals of each range are collected to the driver, from a checkpoint of
    the keys and values. The full rows are shuffled once, and the output is sorted within
    partitions.

    Returns the resulting DataFrame and a dict of grand totals.
    """
    n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weight = (
        F.lit(1) if row_bytes is None else F.floor(row_bytes / _BYTES_PER_SHARE) + 1
    )
    values_df = checkpoint_dataframe(
        df.select(
            key, weight.alias("_shares"), *[values[name].alias(name) for name in values]
        )
    )
    lower_bounds = (
        values_df.select(
            F.explode(F.array_repeat(key, F.col("_shares").cast("int"))).alias(key)
        )
        .repartitionByRange(n_ranges, key)
        .groupBy(F.spark_partition_id())
        .agg(F.min(key).alias(key))
        .agg(F.to_json(F.sort_array(F.collect_list(key)), JSON_OPTIONS))
        .first()[0]
    )
    range_id = binary_search_floor(
        array_literal(lower_bounds, df.schema[key].dataType), F.col(key), n_ranges
    )
    sums = (
        values_df.withColumn("_range", range_id)
        .groupBy("_range")
        .agg(*[F.sum(name).alias(name) for name in values])
    )
    sums_by_range = {row["_range"]: row for row in sums.collect()}

    running_window = (
        Window.partitionBy("_range")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns, totals = {}, {}
    for name, value in values.items():
        range_totals = (
            sums_by_range[i][name] if i in sums_by_range else 0 for i in range(n_ranges)
        )
        *offsets, totals[name] = itertools.accumulate(range_totals, initial=0)
        columns[name] = (
            long_array_literal(offsets)[F.col("_range")]
            + F.sum(value).over(running_window)
            - value
        )
    partitioned_df = df.withColumn("_range", range_id).repartitionById(
        n_ranges, "_range"
    )
    return partitioned_df.withColumns(columns).drop("_range"), totals


def long_array_literal(values: Sequence[int]) -> Column:
    """Build a single ``array<long>`` literal from a sequence of integers."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")
