"""Queries that train, apply and explain shallow classifiers. Models are fitted on the training split only."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.jobs import baselines, experiments, inference
from labelmill.names import HELD_OUT, KEY, LABEL, SPLIT, TEST, TRAIN
from labelmill.operators import explanations, surrogates
from labelmill.operators.deletions import build_deletion_scorer
from labelmill.operators.filters import filter_splits, training_rows
from labelmill.operators.linear_model import LinearModel, TextClassifier
from labelmill.operators.naive_bayes import fit_naive_bayes
from labelmill.operators.training import MAX_CONVERGENCE_ITERATIONS, TrainingSet
from labelmill.operators.vocabulary import Vocabulary
from labelmill.plans.side_tables import load_custom_cleaner, load_default_cleaner
from labelmill.runtime import unique_folder_path
from labelmill.sources.tables import read_texts


def _fit_classifier(
    examples: DataFrame, trainer: Callable[[TrainingSet], LinearModel]
) -> TextClassifier:
    vocabulary = Vocabulary.fit(filter_splits(examples, TRAIN))
    return TextClassifier(
        vocabulary, trainer(TrainingSet(training_rows(examples), vocabulary))
    )


def _scorable_rows(
    examples: DataFrame, classifier: TextClassifier, *splits: str
) -> DataFrame:
    """Return the rows in the given splits, or an empty DataFrame if there was no training data."""
    return filter_splits(examples, *splits).where(F.lit(bool(classifier.model.classes)))


def _score_held_out(examples: DataFrame, classifier: TextClassifier) -> DataFrame:
    predictions = classifier.predict(_scorable_rows(examples, classifier, *HELD_OUT))
    return predictions.select(KEY, SPLIT, LABEL, "predicted", "probability")


def logistic_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the validation and test splits with multinomial logistic regression on TF-IDF features."""
    examples = read_texts(spark, sf_dir, "examples")
    return _score_held_out(
        examples, _fit_classifier(examples, TrainingSet.logistic_regression)
    )


def linear_svm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the validation and test splits with a one-vs-rest linear SVM."""
    examples = read_texts(spark, sf_dir, "examples")
    return _score_held_out(
        examples, _fit_classifier(examples, TrainingSet.linear_svm)
    ).drop("probability")


def naive_bayes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the validation and test splits with multinomial naive Bayes on TF-IDF features."""
    examples = read_texts(spark, sf_dir, "examples")
    classifier, _ = fit_naive_bayes(filter_splits(examples, TRAIN))
    return _score_held_out(examples, classifier)


def logistic_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit logistic regression with penalty 1 to convergence and return its coefficients and intercepts."""
    fit_to_convergence = partial(
        TrainingSet.logistic_regression,
        penalty=1.0,
        iterations=MAX_CONVERGENCE_ITERATIONS,
    )
    classifier = _fit_classifier(
        read_texts(spark, sf_dir, "examples"), fit_to_convergence
    )
    return explanations.coefficient_table(spark, classifier)


def top_terms_per_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the twenty terms with the highest naive Bayes coefficients for each emotion."""
    classifier, term_stats = fit_naive_bayes(
        filter_splits(read_texts(spark, sf_dir, "examples"), TRAIN)
    )
    return explanations.top_terms_per_class(spark, classifier, term_stats.doc_freqs)


def linear_attributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five terms that contribute most to each naive Bayes test prediction."""
    examples = read_texts(spark, sf_dir, "examples")
    classifier, term_stats = fit_naive_bayes(filter_splits(examples, TRAIN))
    test_examples = _scorable_rows(examples, classifier, TEST)
    return explanations.attributions(
        test_examples, classifier, term_stats.mean_weights()
    )


def local_surrogate_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute local surrogate word weights for each cleaned test example by rescoring with words removed."""
    examples = read_texts(spark, sf_dir, "examples")
    cleaner = load_default_cleaner(spark, sf_dir)
    classifier = inference.train_naive_bayes(examples, cleaner)
    test_examples = cleaner.clean(_scorable_rows(examples, classifier, TEST))
    return surrogates.surrogate_weights(
        test_examples,
        classifier.with_probabilities,
        deletions=build_deletion_scorer(classifier),
    )


def tune_on_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune the logistic regression penalty on validation data; evaluate only the selected model on test data."""
    return experiments.tune_on_validation(read_texts(spark, sf_dir, "examples"))


def compare_imbalance_strategies(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compare no rebalancing, class weights, oversampling and undersampling by test F1."""
    output_dir = output or unique_folder_path(spark, "imbalance")
    return experiments.compare_imbalance_strategies(
        read_texts(spark, sf_dir, "examples"), output_dir
    )


def tfidf_baseline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Train, save and evaluate a TF-IDF baseline on cleaned texts; return the saved held-out predictions."""
    tables = baselines.train_baselines(
        read_texts(spark, sf_dir, "examples"),
        output or unique_folder_path(spark, "baseline"),
        load_default_cleaner(spark, sf_dir),
    )
    return tables["predictions"].drop(baselines.MODEL)


def compare_baselines(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compare test metrics for the three shallow classifiers trained on the same cleaned features."""
    metrics = baselines.compare_baselines(
        read_texts(spark, sf_dir, "examples"),
        output or unique_folder_path(spark, "baselines"),
        load_default_cleaner(spark, sf_dir),
    )
    n_test = F.col("n_scored").alias("n_test")
    return metrics.select(baselines.MODEL, "n_train", n_test, "accuracy", "macro_f1")


def classify_requests(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Save a naive Bayes classifier, then reload it and write one classification result per request."""
    output_dir = output or unique_folder_path(spark, "classified")
    cleaner = load_default_cleaner(spark, sf_dir)
    inference.publish_naive_bayes(
        read_texts(spark, sf_dir, "examples"), f"{output_dir}/model", cleaner
    )
    requests = read_texts(spark, sf_dir, "text_requests")
    return inference.classify_requests(
        requests, f"{output_dir}/model", f"{output_dir}/answers"
    )


def classify_with_saved_cleaner(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Save a model with custom rules and wider length bounds, then classify raw requests using only that artifact."""
    output_dir = output or unique_folder_path(spark, "classified")
    cleaner = load_custom_cleaner(spark, sf_dir)
    inference.publish_naive_bayes(
        read_texts(spark, sf_dir, "examples"), f"{output_dir}/model", cleaner
    )
    requests = read_texts(spark, sf_dir, "text_requests")
    return inference.classify_requests(
        requests, f"{output_dir}/model", f"{output_dir}/answers", keep_text=True
    )
