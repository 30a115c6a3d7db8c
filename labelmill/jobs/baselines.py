"""Train baseline classifiers on cleaned text, and save the models with their evaluation reports."""

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.bounded import create_local_df
from labelmill.names import HELD_OUT, KEY, LABEL, SPLIT, TEST, TEXT, TRAIN
from labelmill.operators import evaluation
from labelmill.operators.cleaning import Cleaner
from labelmill.operators.filters import filter_splits, filter_labelled
from labelmill.operators.linear_model import (
    LinearModel,
    TextClassifier,
    predict_with_models,
)
from labelmill.operators.training import TrainingSet
from labelmill.operators.vocabulary import Vocabulary
from labelmill.runtime import checkpoint_dataframe, spooled
from labelmill.sources.datasets import store, write_tables
from labelmill.sources.model_store import save_classifier
from labelmill.sources.outputs import require_outputs_exclude_inputs

MODEL = "model_name"
TRAINERS: Mapping[str, Callable[[TrainingSet], LinearModel]] = {
    "logistic_regression": TrainingSet.logistic_regression,
    "linear_svm": TrainingSet.linear_svm,
    "naive_bayes": TrainingSet.naive_bayes,
}


def train_baselines(
    examples: DataFrame,
    output_dir: str,
    cleaner: Cleaner = Cleaner(),
    model_names: Sequence[str] = ("logistic_regression",),
    eval_splits: Sequence[str] = HELD_OUT,
) -> dict[str, DataFrame]:
    """Clean the examples, train the named models on the same TF-IDF features and evaluate them.

    Each model is saved to ``<output_dir>/models/<name>``. Also writes and returns the tables
    ``predictions``, ``metrics`` (including training time), ``per_class_f1`` and ``confusion_matrix``.
    """
    require_outputs_exclude_inputs([output_dir], examples)
    spark = examples.sparkSession
    cleaned_df = cleaner.clean(examples.select(KEY, SPLIT, TEXT, LABEL))
    # Materialise the training split so that it is cleaned only once for the vocabulary and the vectors.
    with spooled(filter_splits(cleaned_df, TRAIN).select(TEXT, LABEL)) as train_df:
        vocabulary = Vocabulary.fit(train_df)
        training_set = TrainingSet(filter_labelled(train_df), vocabulary)

    # Train sequentially so that the training times are comparable.
    models, train_seconds = {}, {}
    for name in model_names:
        start_time = time.perf_counter()
        models[name] = TRAINERS[name](training_set)
        train_seconds[name] = time.perf_counter() - start_time
        save_classifier(
            spark,
            TextClassifier(vocabulary, models[name]),
            cleaner,
            f"{output_dir}/models/{name}",
        )

    eval_df = vocabulary.vectorize(filter_splits(cleaned_df, *eval_splits)).drop(TEXT)
    predictions = store(
        predict_with_models(eval_df, models, MODEL), f"{output_dir}/predictions", MODEL
    )
    runs = _build_runs_df(spark, train_seconds, training_set.n_rows, eval_splits)
    return {
        "predictions": predictions,
        **write_tables(_build_reports(predictions, runs), output_dir),
    }


def compare_baselines(
    examples: DataFrame, output_dir: str, cleaner: Cleaner = Cleaner()
) -> DataFrame:
    """Train all three model types and return their saved test metrics and training times."""
    return train_baselines(examples, output_dir, cleaner, tuple(TRAINERS), (TEST,))[
        "metrics"
    ]


def _build_runs_df(
    spark: SparkSession,
    train_seconds: Mapping[str, float],
    n_train: int,
    splits: Sequence[str],
) -> DataFrame:
    """Build one row per model and evaluation split, so that empty splits are still reported."""
    columns = {
        MODEL: list(train_seconds),
        "train_seconds": list(train_seconds.values()),
    }
    return (
        create_local_df(spark, columns, f"{MODEL} string, train_seconds double")
        .withColumn("n_train", F.lit(n_train).cast("long"))
        .withColumn(SPLIT, F.explode(F.lit(list(splits))))
    )


def _build_reports(predictions: DataFrame, runs: DataFrame) -> dict[str, DataFrame]:
    group_cols = [MODEL, SPLIT]
    counts = checkpoint_dataframe(evaluation.confusion_counts(predictions, group_cols))
    metrics = runs.join(
        evaluation.overall_metrics(counts, group_cols), group_cols, "left"
    )
    return {
        "metrics": metrics.fillna({"n_scored": 0}),
        "per_class_f1": evaluation.per_class_f1(counts, group_cols),
        "confusion_matrix": evaluation.confusion_matrix(counts, group_cols),
    }
