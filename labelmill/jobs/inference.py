"""Publish a classifier, and run batch inference with the saved model."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.names import KEY, LABEL, TEXT, TRAIN
from labelmill.operators.cleaning import OK, Cleaner
from labelmill.operators.deletions import build_deletion_scorer
from labelmill.operators.filters import filter_splits
from labelmill.operators.linear_model import TextClassifier
from labelmill.operators.naive_bayes import fit_naive_bayes
from labelmill.operators.surrogates import N_VARIANTS, surrogate_weights
from labelmill.runtime import spooled
from labelmill.sources.datasets import store
from labelmill.sources.model_store import load_classifier, load_cleaner, save_classifier
from labelmill.sources.outputs import require_outputs_exclude_inputs
from labelmill.sources.paths import require_disjoint_paths

log = logging.getLogger(__name__)


def train_naive_bayes(
    examples: DataFrame, cleaner: Cleaner = Cleaner()
) -> TextClassifier:
    """Fit a vocabulary and naive Bayes on the cleaned training examples."""
    with spooled(
        cleaner.clean(filter_splits(examples, TRAIN).select(TEXT, LABEL))
    ) as train_df:
        classifier, _ = fit_naive_bayes(train_df)
    return classifier


def publish_naive_bayes(
    examples: DataFrame, model_dir: str, cleaner: Cleaner = Cleaner()
) -> None:
    """Train naive Bayes and save it with its vocabulary and the cleaner's rules, lexicon and bounds."""
    require_outputs_exclude_inputs([model_dir], examples)
    save_classifier(
        examples.sparkSession, train_naive_bayes(examples, cleaner), cleaner, model_dir
    )
    log.info("Saved the model and its cleaner to %s", model_dir)


def classify_requests(
    requests: DataFrame, model_dir: str, path: str, keep_text: bool = False
) -> DataFrame:
    """Write and return one prediction per ``request_id``. Rejected texts get a status and a null prediction.

    Texts are cleaned with the same cleaner used in training. With ``keep_text``, the output also includes
    ``clean_text`` for every request, including rejected ones.
    """
    require_outputs_exclude_inputs([path], requests)
    require_disjoint_paths(model_dir, path)
    spark = requests.sparkSession
    classifier = load_classifier(spark, model_dir)
    cleaner = load_cleaner(spark, model_dir)
    is_valid = F.col("status") == OK
    validated_df = cleaner.validate(requests).withColumn(
        TEXT, F.when(is_valid, F.col("clean_text"))
    )
    predictions = classifier.predict(validated_df).select(
        "request_id",
        *(["clean_text"] if keep_text else []),
        "status",
        *[
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("predicted", "probability")
        ],
    )
    # Duplicate requests get identical predictions, so deduplicate last to keep raw text out of the shuffle.
    saved_df = store(predictions.dropDuplicates(["request_id"]), path)
    log.info("Saved the answers to %s", path)
    return saved_df


def explain_examples(
    examples: DataFrame, model_dir: str, path: str, n_variants: int = N_VARIANTS
) -> DataFrame:
    """Write and return per-word attribution weights for a saved model's predictions on valid texts."""
    require_outputs_exclude_inputs([path], examples)
    require_disjoint_paths(model_dir, path)
    spark = examples.sparkSession
    classifier = load_classifier(spark, model_dir)
    cleaner = load_cleaner(spark, model_dir)
    valid_df = cleaner.clean(examples.select(KEY, TEXT)).where(
        F.lit(bool(classifier.model.classes))
    )
    scorer = build_deletion_scorer(classifier)
    return store(
        surrogate_weights(
            valid_df, classifier.with_probabilities, n_variants, deletions=scorer
        ),
        path,
    )
