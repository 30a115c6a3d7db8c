"""Split each class into random segments of exact sizes, without sorting the whole class.

A ``row_number`` window partitioned by class would cause skew: a whole class, perhaps a third of the
corpus, would go to one task. Only the boundary row (the last before each cut point) is needed, and
it is found in two steps:

1. Bucket rows by the leading bits of their random draw and count them per class and bucket.
   Cumulative counts identify the bucket that contains each cut point.
2. Sort only those buckets, each about 1 / 2**BUCKET_BITS of its class.

Each row is then assigned a segment by comparing it with the boundary rows. The corpus is never
shuffled, and both steps read only its key and label columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.bounded import broadcast_if_small

BUCKET_BITS = 14


def with_segment(
    df: DataFrame, quotas: DataFrame, position: Column, label_col: str
) -> DataFrame:
    """Add ``segment``: the number of the class's cut points before the row, ordered by ``position``.

    ``quotas`` has one row per class, with ``cuts``, an array of row counts from 0 to the class
    size: cuts of 8 and 9 put eight rows in segment 0, one in segment 1 and the rest in segment 2.
    Its other columns are joined onto the result, and classes missing from it are dropped.
    ``position`` comes from ``shuffle_sort_key``; rows with equal keys share a segment.
    """
    quotas = broadcast_if_small(quotas)
    boundaries = _last_rows(
        df.select(label_col, position.alias("position")), quotas, label_col
    )
    rows = df.join(quotas, label_col).join(
        broadcast_if_small(boundaries), label_col, "left"
    )
    n_remaining_cuts = F.array_size(
        F.filter("_last_rows", lambda boundary: position <= boundary)
    )
    segment = F.size("cuts") - F.coalesce(n_remaining_cuts, F.lit(0))
    passthrough_cols = [
        name for name in quotas.columns if name not in (label_col, "cuts")
    ]
    return rows.select(*df.columns, *passthrough_cols, segment.alias("segment"))


def _last_rows(rows: DataFrame, quotas: DataFrame, label_col: str) -> DataFrame:
    """Return each class's boundary row positions, skipping cut points with no preceding row."""
    rows = rows.withColumn("bucket", F.shiftright("position.draw", 64 - BUCKET_BITS))
    cumulative_count = F.sum("count").over(
        Window.partitionBy(label_col).orderBy("bucket")
    )
    boundary_buckets = (
        rows.groupBy(label_col, "bucket")
        .count()
        .withColumn("before", cumulative_count - F.col("count"))
        .join(quotas.select(label_col, F.explode("cuts").alias("cut")), label_col)
        .withColumn("rank", F.col("cut") - F.col("before"))
        .where(F.col("rank").between(1, F.col("count")))
        .groupBy(label_col, "bucket")
        .agg(F.collect_list("rank").alias("ranks"))
    )
    rank = F.row_number().over(
        Window.partitionBy(label_col, "bucket").orderBy("position")
    )
    return (
        rows.join(broadcast_if_small(boundary_buckets), [label_col, "bucket"])
        .withColumn("rank", rank)
        .withColumn("wanted", F.explode("ranks"))
        .where(F.col("rank") == F.col("wanted"))
        .groupBy(label_col)
        .agg(F.collect_list("position").alias("_last_rows"))
    )
