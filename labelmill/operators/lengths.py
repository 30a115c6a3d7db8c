"""Text length distributions.

All statistics are exact and derive from ``length_counts``, which has one row per group and distinct
length. Counts are aggregated map-side before the shuffle, and k distinct lengths require about
k * k / 2 characters of text, so even a group containing the whole corpus stays small.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.functions.expressions import explode_records, sum_or_zero, integer_divide
from labelmill.functions.text import text_length
from labelmill.names import SPLIT, TEXT, TRAIN

BINS = 30
DENSITY_POINTS = 200
NEGLIGIBLE_DENSITY = 1e-12


def length_counts(
    df: DataFrame, by: Sequence[str] = (SPLIT,), text_col: str = TEXT
) -> DataFrame:
    """Count rows as ``n`` per group and ``length``. Null texts have a null length."""
    length = text_length(F.col(text_col)).alias("length")
    return df.groupBy(*by, length).agg(F.count("*").alias("n"))


def text_count() -> Column:
    """Aggregate length counts into the number of non-null texts."""
    return sum_or_zero(F.when(F.col("length").isNotNull(), F.col("n")))


def mean_length() -> Column:
    """Aggregate length counts into the mean length, or null if there are no texts."""
    return F.try_divide(F.sum(F.col("length") * F.col("n")), text_count())


def with_ranks(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each length's 0-based starting ``rank`` within its group, and the group's ``last_rank``."""
    n_texts = F.when(F.col("length").isNotNull(), F.col("n"))
    length_window = Window.partitionBy(*by).orderBy("length")
    running_window = length_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = length_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "rank": F.sum(n_texts).over(running_window) - n_texts,
            "last_rank": F.sum(n_texts).over(group_window) - 1,
        }
    )


def length_quantiles(*probabilities: float) -> list[Column]:
    """Return aggregates for exact, linearly interpolated quantiles over the output of ``with_ranks``.

    Unlike ``percentile``, these do not buffer values per group, which matters with millions of groups.
    """

    def length_at(rank: Column) -> Column:
        return F.max(F.when(F.col("rank") <= rank, F.col("length")))

    def interpolate(position: Column) -> Column:
        lower = length_at(F.floor(position))
        upper = length_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return [
        interpolate(probability * F.col("last_rank")) for probability in probabilities
    ]


def length_summary() -> list[Column]:
    """Return aggregates for the mean length and quartiles over the output of ``with_ranks``."""
    aggregates = [mean_length(), *length_quantiles(0.25, 0.5, 0.75)]
    names = ("mean_len", "q1_len", "median_len", "q3_len")
    return [aggregate.alias(name) for aggregate, name in zip(aggregates, names)]


def length_stats(counts: DataFrame, by: Sequence[str] = (SPLIT,)) -> DataFrame:
    """Compute the text count, mean length and quartiles for each group."""
    return (
        with_ranks(counts, by)
        .groupBy(*by)
        .agg(text_count().alias("n_texts"), *length_summary())
    )


def length_spread(
    counts: DataFrame, by: str = SPLIT, baseline: str = TRAIN
) -> DataFrame:
    """Compute each group's IQR and skewness, and its median and IQR shift from the ``baseline`` group."""
    deviation = F.col("length") - F.col("mean")
    variance, third_moment = (
        F.sum(F.col("n") * deviation**power) / F.sum("n") for power in (2, 3)
    )
    q1, median, q3 = length_quantiles(0.25, 0.5, 0.75)
    group_stats = (
        with_ranks(_with_group_moments(counts, [by]), [by])
        .groupBy(by)
        .agg(
            (q3 - q1).alias("iqr"),
            F.when(F.max("hi") > F.min("lo"), third_moment / variance**1.5).alias(
                "skewness"
            ),
            (mean_length() - median).alias("mean_median_gap"),
            median.alias("median"),
        )
    )
    baseline_stats = group_stats.agg(
        F.max(F.when(F.col(by) == baseline, F.struct("median", "iqr")))
    ).scalar()
    return group_stats.withColumn("base", baseline_stats).select(
        by,
        "iqr",
        "skewness",
        "mean_median_gap",
        (F.col("median") - F.col("base.median")).alias("median_shift"),
        (F.col("iqr") - F.col("base.iqr")).alias("iqr_shift"),
    )


def length_histogram(
    counts: DataFrame,
    by: Sequence[str] = (SPLIT,),
    bins: int = BINS,
    count_cols: Sequence[str] = ("n",),
) -> DataFrame:
    """Sum ``count_cols`` into equal-width bins, including empty bins.

    A group's range spans the lengths with a positive count in the first of ``count_cols``; a single-value
    range is padded by 0.5 on each side. Bins are half-open, ``[start, end)``, except the last is closed.
    """
    group_window = Window.partitionBy(*by)
    observed_length = F.when(F.col(count_cols[0]) > 0, F.col("length"))
    lo = F.min(observed_length).over(group_window)
    hi = F.max(observed_length).over(group_window)
    # Scale by 2 to keep the bin arithmetic in integers, so edges are exact.
    padding = (lo == hi).cast("long")
    with_range = counts.withColumns(
        {"start": 2 * lo - padding, "width": 2 * (hi - lo + padding)}
    )
    offset = 2 * F.col("length") - F.col("start")
    binned = (
        with_range.where(offset.between(0, F.col("width")))
        .withColumn(
            "bin",
            F.least(integer_divide(offset * bins, F.col("width")), F.lit(bins - 1)),
        )
        .groupBy(*by, "start", "width", "bin")
        .agg(F.struct(*[F.sum(name).alias(name) for name in count_cols]).alias("sums"))
        .groupBy(*by, "start", "width")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "sums"))).alias("filled")
        )
    )

    def bin_edge(bin_index: Column) -> Column:
        return (F.col("start") + bin_index * F.col("width") / bins) / 2

    sums = F.col("filled")[F.col("bin")]
    return binned.withColumn("bin", _explode_range(bins)).select(
        *by,
        "bin",
        bin_edge(F.col("bin")).alias("bin_start"),
        bin_edge(F.col("bin") + 1).alias("bin_end"),
        *[F.coalesce(sums[name], F.lit(0)).alias(name) for name in count_cols],
    )


def length_density(
    counts: DataFrame,
    by: Sequence[str] = (SPLIT,),
    n_points: int = DENSITY_POINTS,
    bins: int = BINS,
) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate with Scott's bandwidth across each group's range.

    ``scaled_density`` is scaled to overlay a histogram with ``bins`` bins. Groups with only one distinct
    length are omitted.
    """
    sum_of_squares = F.sum(F.col("n") * (F.col("length") - F.col("mean")) ** 2).over(
        Window.partitionBy(*by)
    )
    bandwidth = F.sqrt(sum_of_squares / (F.col("total") - 1)) * F.col("total") ** -0.2
    span = F.col("hi") - F.col("lo")
    distance = (F.col("x") - F.col("length")) / F.col("bandwidth")
    kernel = F.exp(-distance * distance / 2) / (
        F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    mean_kernel = F.sum(F.col("n") * kernel) / F.col("total")
    density = F.when(mean_kernel < NEGLIGIBLE_DENSITY, 0.0).otherwise(mean_kernel)
    return (
        _with_group_moments(counts, by)
        .where(span > 0)
        .withColumn("bandwidth", bandwidth)
        .withColumn("point", _explode_range(n_points))
        .withColumn("x", F.col("lo") + F.col("point") * span / (n_points - 1))
        .groupBy(*by, "point", "x", "total", "lo", "hi")
        .agg(density.alias("density"))
        .withColumn("scaled_density", F.col("density") * F.col("total") * span / bins)
        .drop("total", "lo", "hi")
    )


def nearest_rank_quantiles(
    counts: DataFrame,
    by: Sequence[str] = (SPLIT,),
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
) -> DataFrame:
    """Return the smallest ``length`` that covers each ``percent`` of texts, per non-empty group.

    The result is less than one rank from the interpolated quantile. A quantile sketch would be less
    accurate and no cheaper, since all partial sketches are merged in one task per group.
    """
    n_texts = F.col("last_rank") + 1
    quantile_rows = explode_records(
        {
            "percent": percentile,
            "n_texts": F.max(n_texts),
            "length": F.max(
                F.when(100 * F.col("rank") < percentile * n_texts, F.col("length"))
            ),
        }
        for percentile in percentiles
    )
    return (
        with_ranks(counts.dropna(subset="length"), by).groupBy(*by).agg(quantile_rows)
    )


def _with_group_moments(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Drop null lengths and add the group's ``total``, ``mean``, minimum ``lo`` and maximum ``hi``."""
    group_window = Window.partitionBy(*by)
    total = F.sum("n").over(group_window)
    return counts.where(F.col("length").isNotNull()).withColumns(
        {
            "total": total,
            "mean": F.sum(F.col("length") * F.col("n")).over(group_window) / total,
            "lo": F.min("length").over(group_window),
            "hi": F.max("length").over(group_window),
        }
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))
