"""Profile a labelled corpus: missing values, class balance, text quality and drift between splits.

Each profile scans the corpus once and pre-aggregates it to counts before any shuffle. Windows and
joins run only on the aggregated counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from labelmill.functions.contractions import repairs_needed
from labelmill.functions.expressions import column_named
from labelmill.functions.text import is_blank, squeeze_whitespace
from labelmill.names import LABEL, SPLIT, TEXT, TRAIN
from labelmill.operators.filters import filter_labelled
from labelmill.operators.lengths import length_counts, length_summary, with_ranks
from labelmill.operators.lexicon import Lexicon
from labelmill.runtime import checkpoint_dataframe

TINY_LENGTH = 3


def missing_counts(df: DataFrame, by: Sequence[str] = (SPLIT,)) -> DataFrame:
    """Count null or NaN values per group, as ``missing_<column>`` and the total ``missing_cells``."""
    missing = {field.name: F.count_if(_is_missing(field)) for field in df.schema}
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        *[
            count.alias(f"missing_{name}")
            for name, count in missing.items()
            if name not in by
        ],
        sum(missing.values()).alias("missing_cells"),
    )


def _is_missing(field: StructField) -> Column:
    value = column_named(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def class_sizes(
    df: DataFrame, by: Sequence[str] = (), label_col: str = LABEL
) -> DataFrame:
    """Count rows per group and class as ``n_rows``, excluding unlabelled rows."""
    return (
        filter_labelled(df, label_col)
        .groupBy(*by, label_col)
        .agg(F.count("*").alias("n_rows"))
    )


def distinct_labels(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return the distinct labels in code point order."""
    return (
        filter_labelled(df, label_col).select(label_col).distinct().orderBy(label_col)
    )


def class_counts(
    df: DataFrame, by: Sequence[str] = (SPLIT,), label_col: str = LABEL
) -> DataFrame:
    """Count rows per group and class, numbering each group's classes in code point order."""
    return with_label_order(class_sizes(df, by, label_col), by, label_col)


def with_label_order(
    sizes: DataFrame, by: Sequence[str] = (SPLIT,), label_col: str = LABEL
) -> DataFrame:
    """Add ``label_order``, each label's row number within its group, to ``class_sizes`` output."""
    label_order = (
        F.row_number().over(Window.partitionBy(*by).orderBy(label_col)).cast("long")
    )
    return sizes.select(*by, label_col, label_order.alias("label_order"), "n_rows")


def class_balance(
    df: DataFrame, by: Sequence[str] = (SPLIT,), label_col: str = LABEL
) -> DataFrame:
    """Compare each class's share of its group with its share of the whole corpus."""
    sizes = class_sizes(df, by, label_col)
    group_window = Window.partitionBy(*by)
    share = F.col("n_rows") / F.sum("n_rows").over(group_window)
    overall_share = F.sum("n_rows").over(Window.partitionBy(label_col)) / F.col("total")
    return sizes.withColumn("total", sizes.agg(F.sum("n_rows")).scalar()).select(
        *sizes.columns,
        share.alias("share"),
        overall_share.alias("overall_share"),
        (share - overall_share).alias("share_gap"),
        (F.max("n_rows").over(group_window) / F.min("n_rows").over(group_window)).alias(
            "imbalance_ratio"
        ),
    )


def group_profile(
    counts: DataFrame, by: Sequence[str] = (SPLIT,), label_col: str = LABEL
) -> DataFrame:
    """Summarise each group's row count, missing values, classes and text lengths.

    ``counts`` is the output of ``length_counts`` by group and class. Supports any number of groups
    of any size. Ties between classes are broken by ascending label.
    """
    label, n = F.col(label_col), F.col("n")
    class_window = Window.partitionBy(*by, label_col).orderBy(label_col)
    null_count = F.col("length").isNull().cast("long") + label.isNull().cast("long")

    def first_class_by(sort_key: Column) -> Column:
        return F.min_by(label, F.when(label.isNotNull(), F.struct(sort_key, label)))

    return (
        with_ranks(counts, by)
        .withColumns(
            {
                "class_size": F.sum(n).over(class_window),
                "nth": F.row_number().over(class_window),
            }
        )
        .groupBy(*by)
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(n * null_count).alias("missing_cells"),
            F.count(F.when(F.col("nth") == 1, label)).alias("n_classes"),
            first_class_by(-F.col("class_size")).alias("largest_class"),
            first_class_by(F.col("class_size")).alias("smallest_class"),
            *length_summary(),
        )
    )


def text_defects(
    df: DataFrame, by: Sequence[str] = (SPLIT,), text_col: str = TEXT
) -> DataFrame:
    """Count blank texts per group, and each type of defect in the non-blank texts."""
    text = F.col("_visible")
    defect_checks = {
        "n_blank": text.isNull(),
        "n_tiny": F.length(text) < TINY_LENGTH,
        "n_no_capitals": ~text.rlike(r"\p{Lu}"),
        "n_no_punctuation": ~text.rlike(r"\p{P}"),
        "n_bad_spacing": squeeze_whitespace(text) != text,
        "n_sloppy": F.array_size(repairs_needed(text)) > 0,
    }
    prepared_df = df.withColumn(
        "_visible", F.when(~is_blank(F.col(text_col)), F.col(text_col))
    )
    return prepared_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in defect_checks.items()
        ],
    )


def profanity_by_class(
    df: DataFrame, lexicon: Lexicon, text_col: str = TEXT, label_col: str = LABEL
) -> DataFrame:
    """Compute each class's share of rows with a masked term. A ``lift`` near 1 means no association."""
    matches = lexicon.count(filter_labelled(df, label_col), F.col(text_col), "hits")
    class_stats = checkpoint_dataframe(
        matches.groupBy(label_col).agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("hits") > 0).alias("n_profane"),
            F.sum("hits").alias("n_hits"),
        )
    )
    overall_share = class_stats.agg(
        F.try_divide(F.sum("n_profane"), F.sum("n_rows"))
    ).scalar()
    share = F.col("n_profane") / F.col("n_rows")
    return class_stats.withColumns(
        {"profane_share": share, "lift": F.try_divide(share, overall_share)}
    )


def split_similarity(
    df: DataFrame, baseline: str = TRAIN, text_col: str = TEXT, label_col: str = LABEL
) -> DataFrame:
    """Measure the distribution drift of every other split from ``baseline``, from 0 (none) to 1.

    ``length_distance`` is the Kolmogorov-Smirnov statistic of the text lengths, and
    ``class_distance`` is the total variation distance of the class shares.
    """
    counts = checkpoint_dataframe(length_counts(df, [SPLIT, label_col], text_col))
    paired_counts = _pair_with_baseline(counts, baseline)
    length_diffs = _cumulative_share_gaps(
        paired_counts, "length", Window.unboundedPreceding
    )
    class_diffs = _cumulative_share_gaps(paired_counts, label_col, Window.currentRow)
    return length_diffs.agg(F.max("gap").alias("length_distance")).join(
        class_diffs.agg((F.sum("gap") / 2).alias("class_distance")), SPLIT
    )


def _pair_with_baseline(counts: DataFrame, baseline: str) -> DataFrame:
    """Return each non-baseline split's counts as ``own``, with baseline counts replicated as ``base``."""
    is_baseline = F.col(SPLIT) == baseline
    other_splits = counts.where(~is_baseline).agg(F.collect_set(SPLIT)).scalar()
    target_splits = F.when(is_baseline, other_splits).otherwise(F.array(SPLIT))
    n_baseline = F.when(is_baseline, F.col("n")).otherwise(0)
    tagged_df = counts.withColumns(
        {"owners": target_splits, "base": n_baseline, "own": F.col("n") - n_baseline}
    )
    return tagged_df.withColumn(SPLIT, F.explode("owners"))


def _cumulative_share_gaps(
    paired_counts: DataFrame, value_col: str, frame_start: int
) -> GroupedData:
    """Compute ``gap``, the absolute difference between split and baseline shares, grouped by split.

    Shares are summed over a window frame from ``frame_start`` to the current value.
    """
    split_window = Window.partitionBy(SPLIT)
    frame = split_window.orderBy(value_col).rowsBetween(frame_start, Window.currentRow)
    count_cols = ("own", "base")
    share, base_share = (
        F.try_divide(F.sum(c).over(frame), F.sum(c).over(split_window))
        for c in count_cols
    )
    is_not_null = F.col(value_col).isNotNull().cast("long")
    return (
        paired_counts.groupBy(SPLIT, value_col)
        .agg(*[F.sum(F.col(c) * is_not_null).alias(c) for c in count_cols])
        .withColumn("gap", F.abs(share - base_share))
        .groupBy(SPLIT)
    )
