"""Classifier evaluation.

The scoring log is deduplicated to one prediction per run and example, joined to the ground truth and
aggregated into confusion counts. All metrics are computed from those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.bounded import broadcast_if_small
from labelmill.functions.expressions import explode_records
from labelmill.names import KEY, LABEL, SPLIT, TEST, TEXT
from labelmill.operators.filters import filter_splits, filter_labelled

RUN = "run_id"
RUN_AND_SPLIT = (RUN, SPLIT)
RECENCY_COLS = ("scored_at", "prediction_id")


def latest_rows(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Map-side aggregation prevents skew from hot keys."""
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("latest")
    )
    return latest.select(*key_cols, "latest.*")


def latest_predictions(scoring_log: DataFrame) -> DataFrame:
    """Return the latest prediction per run and example, even if that prediction failed."""
    return latest_rows(scoring_log, (RUN, KEY), RECENCY_COLS)


def join_ground_truth(
    predictions: DataFrame, examples: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Inner join non-null predictions to labelled examples, adding the split, label and ``extra_cols``."""
    ground_truth = filter_labelled(examples).select(KEY, SPLIT, LABEL, *extra_cols)
    return predictions.where(F.col("predicted").isNotNull()).join(ground_truth, KEY)


def latest_predictions_with_truth(
    scoring_log: DataFrame, examples: DataFrame
) -> DataFrame:
    """Deduplicate a scoring log to the latest predictions and join them to the ground truth."""
    return join_ground_truth(latest_predictions(scoring_log), examples)


def confusion_counts(
    predictions: DataFrame, by: Sequence[str] = RUN_AND_SPLIT
) -> DataFrame:
    """Count rows as ``n_rows`` per group, true class and ``predicted`` class."""
    non_null_df = predictions.dropna(subset=[LABEL, "predicted"])
    return non_null_df.groupBy(*by, LABEL, "predicted").agg(
        F.count("*").alias("n_rows")
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str] = RUN_AND_SPLIT) -> DataFrame:
    """Add ``row_share``, each confusion count normalised by the total for its true class."""
    class_window = Window.partitionBy(*by, LABEL)
    return counts.withColumn(
        "row_share", F.col("n_rows") / F.sum("n_rows").over(class_window)
    )


def per_class_f1(counts: DataFrame, by: Sequence[str] = RUN_AND_SPLIT) -> DataFrame:
    """Compute precision, recall and F1 for each class in a group's labels or predictions."""
    n = F.col("n_rows")
    correct = F.when(F.col(LABEL) == F.col("predicted"), n).otherwise(0)
    # Explode each cell into one row for its true class and one for its predicted class to avoid a self-join.
    class_counts = explode_records(
        [
            {LABEL: F.col(LABEL), "support": n, "n_predicted": 0, "n_correct": correct},
            {LABEL: F.col("predicted"), "support": 0, "n_predicted": n, "n_correct": 0},
        ]
    )
    support, n_predicted, n_correct = map(
        F.sum, ("support", "n_predicted", "n_correct")
    )
    return (
        counts.select(*by, class_counts)
        .groupBy(*by, LABEL)
        .agg(
            support.alias("support"),
            n_predicted.alias("n_predicted"),
            n_correct.alias("n_correct"),
            _safe_divide(n_correct, n_predicted).alias("precision"),
            _safe_divide(n_correct, support).alias("recall"),
            _safe_divide(2 * n_correct, support + n_predicted).alias("f1"),
        )
    )


def overall_metrics(counts: DataFrame, by: Sequence[str] = RUN_AND_SPLIT) -> DataFrame:
    """Compute accuracy and macro-F1 (the unweighted mean of per-class F1) for each group."""
    return (
        per_class_f1(counts, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("n_scored"),
            (F.sum("n_correct") / F.sum("support")).alias("accuracy"),
            F.avg("f1").alias("macro_f1"),
        )
    )


def compare_runs(
    runs: DataFrame, scoring_log: DataFrame, examples: DataFrame
) -> DataFrame:
    """Return each recorded run's cost with its test metrics and coverage of the test split."""
    test_df = filter_labelled(filter_splits(examples, TEST))
    metrics = overall_metrics(
        confusion_counts(latest_predictions_with_truth(scoring_log, test_df), [RUN]),
        [RUN],
    )
    n_scored = F.coalesce("n_scored", F.lit(0))
    return runs.join(metrics, RUN, "left").select(
        *runs.columns,
        n_scored.alias("n_scored"),
        F.try_divide(n_scored, test_df.agg(F.count("*")).scalar()).alias("coverage"),
        "accuracy",
        "macro_f1",
    )


def metrics_by_length(
    scoring_log: DataFrame,
    examples: DataFrame,
    bin_starts: Sequence[int] = (0, 15, 50, 100, 150, 200, 301),
) -> DataFrame:
    """Compute metrics per run and text length bin, identified by its lower bound ``from_len``."""
    length = F.length(F.coalesce(TEXT, F.lit("")))
    bin_start = F.array_max(
        F.array(*[F.when(length >= start, start) for start in bin_starts])
    )
    predictions = join_ground_truth(
        latest_predictions(scoring_log),
        examples,
        bin_start.cast("long").alias("from_len"),
    )
    by = [RUN, "from_len"]
    return overall_metrics(confusion_counts(predictions, by), by)


def confident_errors(
    scoring_log: DataFrame, examples: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` highest-confidence misclassifications per run and true class.

    The text column is joined after ranking to keep it out of the ranking shuffles.
    """
    confidence = F.when(~F.isnan("confidence"), F.col("confidence"))
    rank_window = Window.partitionBy(RUN, LABEL).orderBy(
        confidence.desc_nulls_last(), KEY
    )
    top_errors = (
        latest_predictions_with_truth(scoring_log, examples)
        .where(F.col("predicted") != F.col(LABEL))
        .withColumn("error_rank", F.row_number().over(rank_window))
        .where(F.col("error_rank") <= top_n)
        .select(
            RUN, LABEL, F.col("error_rank").cast("long"), KEY, "predicted", "confidence"
        )
    )
    texts = examples.select(KEY, TEXT)
    return texts.join(broadcast_if_small(top_errors), KEY).select(
        *top_errors.columns, TEXT
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
