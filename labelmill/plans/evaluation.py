"""Queries that evaluate the prediction log of externally trained models.

Only the latest prediction per run and example is evaluated, and only if both the predicted and
true labels are non-null.
"""

from pyspark.sql import DataFrame, SparkSession

from labelmill.names import TEST
from labelmill.operators import agreement, evaluation, intervals
from labelmill.operators.filters import filter_splits
from labelmill.runtime import unique_folder_path
from labelmill.sources.datasets import store
from labelmill.sources.tables import read_table


def _read_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "predictions").drop("confidence")


def _read_test_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_splits(read_table(spark, sf_dir, "examples"), TEST)


def _confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    examples = read_table(spark, sf_dir, "examples")
    labelled_predictions = evaluation.latest_predictions_with_truth(
        _read_predictions(spark, sf_dir), examples
    )
    return evaluation.confusion_counts(labelled_predictions)


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the confusion matrix of true and predicted emotions for each run and split."""
    return evaluation.confusion_matrix(_confusion_counts(spark, sf_dir))


def per_class_f1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per emotion for each run and split."""
    return evaluation.per_class_f1(_confusion_counts(spark, sf_dir))


def overall_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy and macro-F1 for each run and split."""
    return evaluation.overall_metrics(_confusion_counts(spark, sf_dir))


def compare_models(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each run's training time, peak memory, test accuracy and macro-F1."""
    runs = read_table(spark, sf_dir, "model_runs").select(
        evaluation.RUN, "model_name", "train_seconds", "peak_memory_mb"
    )
    comparison = evaluation.compare_runs(
        runs, _read_predictions(spark, sf_dir), _read_test_examples(spark, sf_dir)
    )
    return store(comparison, output or unique_folder_path(spark, "model-comparison"))


def metrics_by_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's test metrics by length bucket to detect degradation on short or long texts."""
    return evaluation.metrics_by_length(
        _read_predictions(spark, sf_dir), _read_test_examples(spark, sf_dir)
    )


def confident_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's ten highest-confidence test misclassifications per emotion, with their texts."""
    predictions = read_table(spark, sf_dir, "predictions")
    return evaluation.confident_errors(predictions, _read_test_examples(spark, sf_dir))


def model_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute agreement for each pair of runs on the test examples that both scored."""
    labelled_predictions = evaluation.latest_predictions_with_truth(
        _read_predictions(spark, sf_dir), _read_test_examples(spark, sf_dir)
    )
    return agreement.model_agreement(labelled_predictions)


def model_gap_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for differences in test accuracy and macro-F1 between runs."""
    labelled_predictions = evaluation.latest_predictions_with_truth(
        _read_predictions(spark, sf_dir), _read_test_examples(spark, sf_dir)
    )
    return intervals.bootstrap_gap_intervals(labelled_predictions)
