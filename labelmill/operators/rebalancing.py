"""Class weighting and resampling for imbalanced data. Apply these to training rows only.

Each operator returns one annotated row per labelled input row. ``key_cols`` must uniquely identify
a row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.bounded import broadcast_if_small
from labelmill.functions.draws import SEED, shuffle_sort_key, uniform
from labelmill.functions.expressions import integer_divide
from labelmill.names import KEY, LABEL
from labelmill.operators.profiling import class_sizes
from labelmill.operators.quotas import with_segment

COPIES_PER_CHUNK = 64


def _aggregate_class_sizes(
    sizes: DataFrame, agg_func: Callable[[str], Column]
) -> Column:
    return sizes.agg(agg_func("n_rows")).scalar()


def class_weights(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Add ``class_size`` and a ``weight`` that gives every class the same total weight."""
    sizes = class_sizes(df, label_col=label_col)
    weights = sizes.select(
        label_col,
        F.col("n_rows").alias("class_size"),
        (_aggregate_class_sizes(sizes, F.avg) / F.col("n_rows")).alias("weight"),
    )
    return df.join(broadcast_if_small(weights), label_col).select(
        *df.columns, *weights.columns[1:]
    )


def allocate_copies(
    df: DataFrame, targets: DataFrame, sort_key: Column, label_col: str = LABEL
) -> DataFrame:
    """Add ``copies``, distributing each class's ``target`` as evenly as possible over its ``n_rows``.

    The remainder goes to the first rows in ``sort_key`` order.
    """
    quotas = targets.select(
        label_col,
        integer_divide(F.col("target"), F.col("n_rows")).alias("copies"),
        F.array(F.col("target") % F.col("n_rows")).alias("cuts"),
    )
    extra_copy = (F.col("segment") == 0).cast("long")
    segmented_df = with_segment(df, quotas, sort_key, label_col)
    return segmented_df.withColumn("copies", F.col("copies") + extra_copy).drop(
        "segment"
    )


def oversample(
    df: DataFrame,
    key_cols: Sequence[str] = (KEY,),
    label_col: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Add ``copies``, the per-row repeat count that makes each class exactly match the largest."""
    sizes = class_sizes(df, label_col=label_col)
    targets = sizes.withColumn("target", _aggregate_class_sizes(sizes, F.max))
    return allocate_copies(
        df, targets, shuffle_sort_key(key_cols, seed, "oversample"), label_col
    )


def undersample(
    df: DataFrame,
    key_cols: Sequence[str] = (KEY,),
    label_col: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``kept`` flag that samples each class down to exactly the size of the smallest."""
    sizes = class_sizes(df, label_col=label_col)
    quotas = sizes.select(
        label_col, F.array(_aggregate_class_sizes(sizes, F.min)).alias("cuts")
    )
    segmented_df = with_segment(
        df, quotas, shuffle_sort_key(key_cols, seed, "undersample"), label_col
    )
    return segmented_df.withColumn("kept", F.col("segment") == 0).drop("segment")


def approx_undersample(
    df: DataFrame,
    key_cols: Sequence[str] = (KEY,),
    label_col: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``kept`` flag using Bernoulli sampling, giving approximately equal class sizes."""
    sizes = class_sizes(df, label_col=label_col)
    fraction = _aggregate_class_sizes(sizes, F.min) / F.col("n_rows")
    fractions = broadcast_if_small(sizes.select(label_col, fraction.alias("_chance")))
    is_sampled = uniform(key_cols, seed, "undersample") < F.col("_chance")
    return df.join(fractions, label_col).select(*df.columns, is_sampled.alias("kept"))


def repeat_rows(df: DataFrame, key_cols: Sequence[str] = (KEY,)) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered from 1 in ``copy_no``.

    A row from a very small class may need millions of copies. To avoid skew, such rows are first
    split into chunks and repartitioned; all other rows are exploded without a shuffle.
    """
    copies = F.col("copies")
    chunk_start = F.col("_first")
    chunks = df.where(copies.between(1, COPIES_PER_CHUNK)).withColumns(
        {"_first": F.lit(1).cast("long"), "_last": copies}
    )
    # The count does not read the text column, and usually avoids a second scan that would.
    oversized_df = df.where(copies > COPIES_PER_CHUNK)
    if oversized_df.count():
        chunk_size = F.greatest(F.ceil(F.sqrt(copies)), F.lit(COPIES_PER_CHUNK))
        chunks = chunks.unionByName(
            oversized_df.withColumn(
                "_first", F.explode(F.sequence(F.lit(1), copies, chunk_size))
            )
            .withColumn("_last", F.least(chunk_start + chunk_size - 1, copies))
            .repartition(
                df.sparkSession.sparkContext.defaultParallelism, *key_cols, "_first"
            )
        )
    exploded_df = chunks.withColumn("copy_no", F.explode(F.sequence("_first", "_last")))
    return exploded_df.drop("copies", "_first", "_last")
