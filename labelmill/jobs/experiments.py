"""Logistic regression experiments. The variants in each experiment share features and train together."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelmill.bounded import collect_bounded, create_local_df
from labelmill.names import KEY, LABEL, TEST, TEXT, TRAIN, VALIDATION
from labelmill.operators import evaluation, rebalancing
from labelmill.operators.filters import filter_splits, filter_labelled, training_rows
from labelmill.operators.linear_model import LinearModel, predict_with_models
from labelmill.operators.training import (
    MAX_CONVERGENCE_ITERATIONS,
    LOGISTIC_PENALTY,
    TrainingSet,
)
from labelmill.operators.vocabulary import Vocabulary
from labelmill.sources.datasets import store
from labelmill.sources.outputs import require_outputs_exclude_inputs

PENALTIES = (0.01, 0.1, 1.0, 10.0)
SCORE_DECIMALS = 13

# Maps each class imbalance strategy to its (sample weight column, repeat count column).
# Weighting a row by its repeat count fits the same model as duplicating it, without the extra rows.
STRATEGIES = {
    "none": (None, None),
    "class_weights": ("weight", None),
    "oversample": ("copies", "copies"),
    "undersample": ("kept", "kept"),
}


def tune_on_validation(
    examples: DataFrame, penalties: Sequence[float] = PENALTIES
) -> DataFrame:
    """Select the penalty with the best validation macro-F1, and evaluate only that model on the test split.

    Ties are broken in favour of the larger penalty, which gives the simpler model.
    """
    spark = examples.sparkSession
    vocabulary = Vocabulary.fit(filter_splits(examples, TRAIN))
    training_set = TrainingSet(training_rows(examples), vocabulary)
    penalty_by_id = dict(enumerate(penalties, start=1))

    def evaluate(split: str, candidates: dict[int, LinearModel]) -> DataFrame:
        features_df = vocabulary.vectorize(
            filter_labelled(filter_splits(examples, split))
        )
        counts = evaluation.confusion_counts(
            predict_with_models(features_df, candidates, "candidate"), ["candidate"]
        )
        return evaluation.overall_metrics(counts, ["candidate"])

    variants = [(penalty, None) for penalty in penalties]
    models = dict(
        zip(
            penalty_by_id,
            training_set.logistic_regressions(variants, MAX_CONVERGENCE_ITERATIONS),
        )
    )
    validation_metrics = collect_bounded(
        evaluate(VALIDATION, models), len(models), "candidates"
    )
    # Round so that equivalent models tie regardless of floating-point summation order.
    score_by_id = {
        row.candidate: round(row.macro_f1, SCORE_DECIMALS) for row in validation_metrics
    }
    best_id = max(
        models,
        key=lambda candidate_id: (
            score_by_id.get(candidate_id, 0.0),
            penalty_by_id[candidate_id],
        ),
    )
    columns = {
        "candidate": list(models),
        "penalty": penalties,
        "n_train": [training_set.n_rows] * len(models),
        "n_validation": [validation_metrics[0].n_scored if validation_metrics else 0]
        * len(models),
        "validation_macro_f1": [
            score_by_id.get(candidate_id) for candidate_id in models
        ],
        "chosen": [candidate_id == best_id for candidate_id in models],
    }
    schema = (
        "candidate long, penalty double, n_train long, n_validation long, "
        "validation_macro_f1 double, chosen boolean"
    )
    test_metrics = evaluate(TEST, {best_id: models[best_id]}).select(
        "candidate", F.col("macro_f1").alias("test_macro_f1")
    )
    return create_local_df(spark, columns, schema).join(
        test_metrics, "candidate", "left"
    )


def compare_imbalance_strategies(examples: DataFrame, output_dir: str) -> DataFrame:
    """Return each strategy's F1 per training class on the test split, which is not rebalanced.

    The test predictions are written to ``<output_dir>/predictions``.
    """
    require_outputs_exclude_inputs([output_dir], examples)
    spark = examples.sparkSession
    vocabulary = Vocabulary.fit(filter_splits(examples, TRAIN))
    weighted_df = (
        training_rows(examples)
        .transform(rebalancing.undersample)
        .transform(rebalancing.oversample)
        .transform(rebalancing.class_weights)
        .withColumn("kept", F.col("kept").cast("long"))
    )
    training_set = TrainingSet(weighted_df, vocabulary, ["weight", "copies", "kept"])

    variants = [(LOGISTIC_PENALTY, weight_col) for weight_col, _ in STRATEGIES.values()]
    models = dict(zip(STRATEGIES, training_set.logistic_regressions(variants)))
    test_df = vocabulary.vectorize(
        filter_splits(examples, TEST).select(KEY, TEXT, LABEL)
    ).drop(TEXT)
    predictions = store(
        predict_with_models(test_df, models, "strategy"),
        f"{output_dir}/predictions",
        "strategy",
    )

    group_cols = ["strategy"]
    scores = evaluation.per_class_f1(
        evaluation.confusion_counts(predictions, group_cols), group_cols
    )
    class_counts = {
        "strategy": [strategy for strategy in STRATEGIES for _ in training_set.classes],
        LABEL: training_set.classes * len(STRATEGIES),
        "n_train": [
            n
            for _, count_col in STRATEGIES.values()
            for n in training_set.class_totals(count_col)
        ],
    }
    return (
        create_local_df(
            spark, class_counts, f"strategy string, {LABEL} string, n_train long"
        )
        .join(
            scores.select(*group_cols, LABEL, "support", "f1"),
            [*group_cols, LABEL],
            "left",
        )
        .fillna({"support": 0, "f1": 0.0})
        .withColumn("macro_f1", F.avg("f1").over(Window.partitionBy(*group_cols)))
    )
