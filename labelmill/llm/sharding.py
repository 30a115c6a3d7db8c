"""Shard a corpus by Hilbert curve clustering on its metadata columns.

Each dimension is quantised into buckets of near-equal row count. Rows are then sorted by the Hilbert
index of their buckets and split into contiguous ranges of equal weight. The curve preserves locality
in every dimension, so a filter on any of them can prune most shards.

This module uses only native Spark expressions.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.functions.expressions import (
    JSON_OPTIONS,
    column_named,
    array_literal,
    binary_search_floor,
    integer_divide,
)
from labelmill.llm.corpus import DOC_ID, row_struct
from labelmill.llm.ordering import long_array_literal, with_prefix_sums
from labelmill.runtime import checkpoint_dataframe

ROW_OVERHEAD_BYTES = 8
MAX_BITS = 16
ADDED_COLUMNS = ("curve_index", "shard", "slot")


def document_size() -> Column:
    """Return the UTF-8 byte length of the text (0 if null) plus eight bytes for the id."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    balance: Literal["rows", "bytes"] = "rows",
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (the row's zero-based position within its shard).

    With ``balance="rows"``, shard row counts differ by at most one. With ``"bytes"``, each shard's size
    differs from the mean by at most the largest ``document_size``. Each dimension may be of any
    orderable type and is quantised into ``2 ** bits`` buckets.

    Nulls sort first in each dimension. Ties on the Hilbert index are broken by ``doc_id``, nulls first,
    so a hot key is split across tasks and shards. Duplicate rows get distinct slots. If the input is
    empty or has fewer rows than shards, unused shards stay empty. Texts are never split. All columns
    are preserved, except that existing columns named like the added ones are overwritten. The texts
    are scanned twice and shuffled once, and the metadata is scanned more often, so ``docs`` should be
    materialized.
    """
    if (
        n_shards < 1
        or not dimensions
        or not 1 <= bits <= min(MAX_BITS, 63 // len(dimensions))
    ):
        raise ValueError(
            f"Need a shard, a dimension, and 1 to {MAX_BITS} bits for each, 63 in all at most"
        )
    weight = {"rows": F.lit(1), "bytes": document_size()}[balance]
    buckets = [
        bucket.alias(f"x{axis}")
        for axis, bucket in enumerate(_quantise(docs, dimensions, bits))
    ]
    row = row_struct(docs.drop(*ADDED_COLUMNS))
    bucketed_df = docs.select(
        row.alias("row"),
        weight.alias("weight"),
        document_size().alias("size"),
        DOC_ID,
        *buckets,
    )
    indexed_df = with_hilbert_index(
        bucketed_df, [f"x{axis}" for axis in range(len(dimensions))], bits
    )
    keyed_df = indexed_df.select(
        "row", "weight", "size", F.struct("curve_index", DOC_ID).alias("key")
    )
    sum_exprs = {"rows_before": F.lit(1), "weight_before": F.col("weight")}
    sorted_df, totals = with_prefix_sums(
        keyed_df, "key", sum_exprs, row_bytes=F.col("size")
    )

    # Assign each row to the shard containing the midpoint of its cumulative weight range.
    doubled_midpoint = (2 * F.col("weight_before") + F.col("weight")).cast(
        "decimal(20,0)"
    )
    shard = integer_divide(
        doubled_midpoint * n_shards, F.lit(2 * max(1, totals["weight_before"]))
    )
    sharded_df = sorted_df.withColumn("shard", shard.cast("int"))
    shard_offsets = dict(
        sharded_df.groupBy("shard").agg(F.min("rows_before")).collect()
    )
    offset = long_array_literal(
        [shard_offsets.get(shard_id, 0) for shard_id in range(n_shards)]
    )[F.col("shard")]
    return sharded_df.select(
        "row.*",
        "key.curve_index",
        "shard",
        (F.col("rows_before") - offset).alias("slot"),
    )


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the coordinate columns (0 to ``2 ** bits - 1``) with their Hilbert index, ``curve_index``.

    Follows Skilling, "Programming the Hilbert curve" (2004), using one projection per step.
    """
    coordinates = [F.col(axis) for axis in axes]
    first = coordinates[0]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis, value in zip(axes, coordinates):
            should_reflect = value.bitwiseAND(1 << level) != 0
            swap_mask = first.bitwiseXOR(value).bitwiseAND(low_mask)
            updated_cols = {
                axis: value.bitwiseXOR(F.when(should_reflect, 0).otherwise(swap_mask))
            }
            updated_cols[axes[0]] = first.bitwiseXOR(
                F.when(should_reflect, low_mask).otherwise(swap_mask)
            )
            df = df.withColumns(updated_cols)
    interleaved = [
        F.shiftleft(
            F.getbit(value, F.lit(level)).cast("long"), level * len(axes) + bit_offset
        )
        for level in range(bits)
        for bit_offset, value in enumerate(reversed(coordinates))
    ]
    df = df.withColumn("curve_index", reduce(Column.bitwiseOR, interleaved)).drop(*axes)
    # The interleaved bits are the Gray code of the index, so convert them to binary.
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "curve_index",
            F.col("curve_index").bitwiseXOR(F.shiftright("curve_index", shift)),
        )
    return df


def write_shards(
    sharded_df: DataFrame, dimensions: Sequence[str], folder: str
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new folder and return the written rows.

    ``<folder>/shards`` is partitioned by shard, and each file covers a contiguous Hilbert index range.
    ``<folder>/manifest`` records each shard's ``n_rows`` and min/max statistics (``lowest``, ``highest``).
    """
    spark = sharded_df.sparkSession
    writer = sharded_df.sortWithinPartitions("shard", "slot").write
    writer.parquet(f"{folder}/shards", partitionBy="shard", compression="zstd")
    written_df = spark.read.schema(sharded_df.schema).parquet(f"{folder}/shards")
    bounds = [
        F.struct(
            *[agg_func(column_named(name)).alias(name) for name in dimensions]
        ).alias(bound_name)
        for bound_name, agg_func in (("lowest", F.min), ("highest", F.max))
    ]
    written_df.groupBy("shard").agg(
        F.count("*").alias("n_rows"), *bounds
    ).write.parquet(f"{folder}/manifest")
    sharded_df.limit(0).write.parquet(f"{folder}/schema")
    return written_df


def read_shards(
    spark: SparkSession, folder: str, range_filters: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the rows whose dimensions fall within the given inclusive ranges.

    Shards are pruned using the min/max statistics in the manifest.
    """
    shard_filters = [F.lit(True)]
    row_filters = [F.lit(True)]
    for name, (low, high) in range_filters.items():
        shard_filters.append(
            (F.col("highest")[name] >= low) & (F.col("lowest")[name] <= high)
        )
        row_filters.append(column_named(name).between(low, high))
    manifest_df = spark.read.parquet(f"{folder}/manifest").where(
        reduce(operator.and_, shard_filters)
    )
    shard_ids = [row.shard for row in manifest_df.select("shard").collect()]
    shards_df = spark.read.schema(
        spark.read.parquet(f"{folder}/schema").schema
    ).parquet(f"{folder}/shards")
    return shards_df.where(
        F.col("shard").isin(shard_ids) & reduce(operator.and_, row_filters)
    )


def _quantise(docs: DataFrame, dimensions: Sequence[str], bits: int) -> list[Column]:
    """Return one bucket expression per dimension: the value's exact mid-rank, scaled to ``2 ** bits``.

    All dimensions are stacked and ranked in a single pass, ordered by dimension and then by value.
    """
    values = [F.struct(column_named(name).alias("value")) for name in dimensions]
    stacked = [
        F.struct(
            F.lit(axis).alias("axis"),
            *[
                F.when(F.lit(other == axis), value).alias(f"x{other}")
                for other, value in enumerate(values)
            ],
        )
        for axis in range(len(values))
    ]
    counts_df = checkpoint_dataframe(
        docs.select(F.explode(F.array(*stacked)).alias("key")).groupBy("key").count()
    )
    ranked_df, totals = with_prefix_sums(counts_df, "key", {"before": F.col("count")})
    n_rows = max(1, totals["before"] // len(values))
    doubled_midrank = 2 * (F.col("before") % n_rows) + F.col("count")
    bucket = integer_divide(doubled_midrank * (1 << bits), F.lit(2 * n_rows)).alias(
        "cell"
    )
    lower_bounds_df = ranked_df.groupBy("key.axis", bucket).agg(
        F.min("key").alias("key")
    )
    value_json = F.coalesce(
        *[F.to_json(F.col(f"key.x{axis}"), JSON_OPTIONS) for axis in range(len(values))]
    )
    splits = sorted(
        lower_bounds_df.select("axis", "cell", value_json.alias("value")).collect()
    )

    def bucketize(axis: int) -> Column:
        axis_splits = [split for split in splits if split.axis == axis]
        value_type = counts_df.schema["key"].dataType[f"x{axis}"].dataType
        bounds = array_literal(
            f"[{','.join(split.value for split in axis_splits)}]", value_type
        )
        return F.get(
            long_array_literal([split.cell for split in axis_splits]),
            binary_search_floor(bounds, values[axis], len(axis_splits)),
        )

    return [bucketize(axis) for axis in range(len(values))]
