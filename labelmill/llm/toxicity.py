"""Score toxicity with a classifier trained by weak supervision.

1. Labeling functions (lexicons and patterns) vote on every document. If labelled documents are available,
   more lexicons are mined from their words and stems to cover the languages and slang of the corpus.
2. A generative label model estimates the accuracies and correlations of the labeling functions from
   vote pattern counts, and maps each vote pattern to the probability that the text is toxic.
3. A logistic regression is trained on those probabilistic labels. Its features are words rather than
   votes, so it generalizes to words that no labeling function covers.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.bounded import broadcast_if_small, create_empty_df
from labelmill.llm.batches import Ragged, chunk_texts
from labelmill.llm.corpus import (
    DOC_ID,
    select_id_and_text,
    deterministic_uniform,
    document_text,
)
from labelmill.llm.label_model import LabelModel, fit_label_model
from labelmill.llm.steps import Materializer, scratch_tables
from labelmill.llm.voters import (
    LEXICONS,
    PATTERNS,
    LabelingFunctions,
    mine_toxic_stem_variants,
    lookup_word_ids,
    mine_toxic_words,
    hash_words,
)
from labelmill.llm.words import HashIndex, plain_words
from labelmill.operators.vocabulary import build_count_vectorizer

THRESHOLD = 0.7
MAX_LABELLED_ROWS = 30_000
MAX_TRAINING_ROWS = 30_000
MAX_WORDS = 5_000
PENALTY = 0.5
ITERATIONS = 40

# Vote pattern counts are collected to the driver, and n labeling functions produce up to 2 ** n patterns.
MAX_VOTERS = 20
N_MINED_LEXICONS = 8

_ROWS_PER_TASK = 100_000
_COUNT_LEVELS = np.array([1, 2, 3, 4, 8])
_RATE_LEVELS = np.array([0.001, 0.0025, 0.005, 0.01, 0.02])


class Features:
    """Binary features for vocabulary words, pattern matches, and thresholds on vocabulary word count and rate."""

    def __init__(self, words: Sequence[str], labeling_functions: LabelingFunctions):
        self._voters = labeling_functions
        self._indexes = HashIndex(
            hash_words([*labeling_functions.words, *words])
        ), HashIndex(hash_words(labeling_functions.words))
        self._n_words = len(self._indexes[0].hashes)
        self.count = self._n_words + self._summaries(pa.array([""]))[1].shape[1]

    def of(self, texts: pa.Array) -> Ragged:
        """Return the indices of the active features for each text."""
        word_ids, summary_features = self._summaries(texts)
        rows, columns = np.nonzero(summary_features)
        order = np.concatenate([word_ids.row_numbers(), rows]).argsort(kind="stable")
        feature_indices = np.concatenate([word_ids.values, self._n_words + columns])[
            order
        ]
        return Ragged.of_lengths(
            feature_indices, word_ids.lengths + summary_features.sum(axis=1)
        )

    def _summaries(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        word_hashes = plain_words(texts).hashes
        columns = self._voters.pattern_hits(texts)
        for index in reversed(self._indexes):
            word_ids = lookup_word_ids(word_hashes, index)
            distinct_ids = word_ids.distinct()
            columns.append(distinct_ids.lengths[:, None] >= _COUNT_LEVELS)
            columns.append(
                word_ids.lengths[:, None] > word_hashes.lengths[:, None] * _RATE_LEVELS
            )
        return distinct_ids, np.column_stack(columns)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier, with the labeling functions and label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    features: Features
    weights: np.ndarray
    intercept: float

    def score(self) -> Column:
        """Return the probability that the full ``text`` is toxic. Null is treated as an empty string."""
        features = self.features
        weights = self.weights
        intercept = self.intercept

        def score_chunk(texts: pa.Array) -> pa.Array:
            active_features = features.of(texts)
            margins = intercept + np.bincount(
                active_features.row_numbers(),
                weights[active_features.values],
                len(texts),
            )
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        return _apply_text_udf(score_chunk, "double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train a toxicity model on a corpus and optional ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    The label model is fitted to the votes on all documents. Lexicons are mined from a deterministic
    sample of about ``max_labelled_rows`` labelled documents, and the classifier is trained on one of
    about ``max_training_rows`` documents. Both samples are deduplicated by text. Label rows that contain
    a null or have no matching document are ignored, and conflicting labels resolve to toxic. If the
    corpus is empty, the model scores every text as 0.5.
    """
    if len(lexicons) + len(patterns) + N_MINED_LEXICONS > MAX_VOTERS:
        raise ValueError(
            f"Give at most {MAX_VOTERS - N_MINED_LEXICONS} word lists and patterns"
        )
    spark = docs.sparkSession
    texts_df = select_id_and_text(docs)
    labels = (
        create_empty_df(spark, "doc_id long, toxic int") if labels is None else labels
    )
    with scratch_tables(spark, "toxicity") as materialize:
        labelled_df = materialize(
            _sample_labelled_texts(texts_df, labels, max_labelled_rows)
        )
        is_sampled = (
            deterministic_uniform(F.col(DOC_ID), F.col("text")) * docs.count()
            < max_training_rows
        )
        sample_df = materialize(texts_df.where(is_sampled).select("text").distinct())
        mined_words = mine_toxic_words(
            labelled_df, per_text=2, max_words=MAX_WORDS
        ) + mine_toxic_stem_variants(labelled_df, sample_df, MAX_WORDS)
        mined_words = list(dict.fromkeys(mined_words))
        mined_lexicons = {
            f"mined_{i}": mined_words[i::N_MINED_LEXICONS]
            for i in range(N_MINED_LEXICONS)
        }
        labeling_functions = LabelingFunctions({**lexicons, **mined_lexicons}, patterns)
        label_model = _fit_to_votes(texts_df, labelled_df, labeling_functions)

        posterior = _apply_text_udf(
            lambda chunk: pa.array(
                label_model.posterior(labeling_functions.votes(chunk))
            ),
            "double",
        )
        training_df = materialize(sample_df.withColumn("posterior", posterior))
        pseudo_labelled_df = training_df.withColumn("toxic", F.col("posterior") >= 0.5)
        features = Features(
            mine_toxic_words(pseudo_labelled_df, per_text=4, max_words=MAX_WORDS),
            labeling_functions,
        )
        return ToxicityModel(
            labeling_functions,
            label_model,
            features,
            *_fit_classifier(training_df, features, materialize),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id`` and toxicity ``score`` of each row.

    Texts of any length are scored in full, without a shuffle. Null and empty texts are scored as having
    no active features. Duplicate rows get the same score, null ids are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    return docs.select(DOC_ID, model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.where(model.score() < threshold)


def _apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(func, chunk_texts(texts))))

    return F.arrow_udf(apply_in_chunks, return_type)(document_text())


def _sample_labelled_texts(
    texts_df: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels_df = labels.select(
        F.col(DOC_ID).cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    sample_df = valid_labels_df.where(
        deterministic_uniform(F.col(DOC_ID)) * valid_labels_df.count() < max_rows
    )
    doc_labels_df = broadcast_if_small(
        sample_df.groupBy(DOC_ID).agg(F.max("toxic").alias("toxic"))
    )
    return (
        texts_df.join(doc_labels_df, DOC_ID)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _fit_to_votes(
    texts_df: DataFrame, labelled_df: DataFrame, labeling_functions: LabelingFunctions
) -> LabelModel:
    votes = _apply_text_udf(
        lambda chunk: pa.array(labeling_functions.votes(chunk)), "long"
    ).alias("votes")
    votes_df = texts_df.select(votes, F.lit(None).alias("toxic")).union(
        labelled_df.select(votes, "toxic")
    )
    count_exprs = [
        F.count_if(F.col("toxic").eqNullSafe(label)) for label in (None, False, True)
    ]
    vote_counts = votes_df.groupBy("votes").agg(*count_exprs).toArrow().sort_by("votes")
    vote_patterns, n_unlabelled, *n_labelled = (
        column.to_numpy() for column in vote_counts.columns
    )
    return fit_label_model(
        vote_patterns, n_unlabelled, np.stack(n_labelled), len(labeling_functions.names)
    )


def _fit_classifier(
    training_df: DataFrame, features: Features, materialize: Materializer
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression that minimises expected log loss, weighting each label by its probability."""
    n_texts = training_df.count()
    if not n_texts:
        return np.zeros(features.count), 0.0
    active_features = _apply_text_udf(
        lambda chunk: features.of(chunk).to_lists(), "array<long>"
    )
    weights = F.array(F.sum(1 - F.col("posterior")), F.sum("posterior"))
    grouped_df = (
        training_df.select(active_features.alias("present"), "posterior")
        .groupBy("present")
        .agg(weights.alias("weights"))
    )
    weighted_df = grouped_df.select(
        F.col("present").cast("array<string>"),
        F.posexplode("weights").alias("label", "weight"),
    )
    # Round and sort so that the fit does not depend on floating-point summation order.
    weighted_df = weighted_df.withColumn(
        "weight", F.greatest(F.round("weight", 6), F.lit(1e-6))
    )
    weighted_df = materialize(
        weighted_df.repartition(1 + n_texts // _ROWS_PER_TASK).sortWithinPartitions(
            "present", "label"
        )
    )
    vectorizer = build_count_vectorizer(
        list(map(str, range(features.count))), "present", "features"
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=PENALTY / n_texts,
        standardization=False,
        maxIter=ITERATIONS,
    ).fit(vectorizer.transform(weighted_df))
    return model.coefficients.toArray(), model.intercept
