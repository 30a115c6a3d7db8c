"""Multinomial naive Bayes, fitted in one aggregation.

The aggregation is keyed by class and term, so a dominant class is still distributed across all
reducers. Unlike MLlib's implementation, this one does not smooth the class priors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.functions.term_batches import TermFinder
from labelmill.limits import MAX_COEFFICIENTS
from labelmill.names import LABEL
from labelmill.operators.filters import filter_labelled
from labelmill.operators.linear_model import LinearModel, TextClassifier
from labelmill.operators.vocabulary import Vocabulary, term_batch_input


@dataclass(frozen=True, eq=False)
class ClassTermTotals:
    """Row counts per class, plus total weight and document frequency per (class, term) pair."""

    classes: list[str]
    sizes: np.ndarray
    weights: np.ndarray
    doc_freqs: np.ndarray

    @classmethod
    def of(
        cls, train_df: DataFrame, vocabulary: Vocabulary, label_col: str = LABEL
    ) -> "ClassTermTotals":
        """Aggregate the TF-IDF weights of labelled texts."""
        max_coefficients = MAX_COEFFICIENTS.of(train_df.sparkSession)
        n_terms = len(vocabulary.terms)
        totals = (
            _totals_by_batch(train_df, vocabulary, label_col)
            .groupBy(label_col, "term_index")
            .agg(F.sum("weight").alias("weight"), F.sum("n_rows").alias("n_rows"))
            .limit(max_coefficients + 1)
            .toArrow()
        )
        classes = sorted(totals[label_col].unique().to_pylist())
        shape = (len(classes), n_terms + 1)
        if shape[0] * shape[1] > max_coefficients:
            raise ValueError(
                f"Expected at most {max_coefficients} pairs of class and term"
            )
        class_index = pc.index_in(totals[label_col], pa.array(classes, pa.string()))
        indices = (class_index.to_numpy(), totals["term_index"].to_numpy())
        weights = np.zeros(shape)
        counts = np.zeros(shape, np.int64)
        weights[indices], counts[indices] = (
            totals["weight"].to_numpy(),
            totals["n_rows"].to_numpy(),
        )
        return cls(classes, counts[:, -1], weights[:, :-1], counts[:, :-1])

    def mean_weights(self) -> np.ndarray:
        """Return each term's mean weight over all rows, including zeros."""
        return self.weights.sum(axis=0) / max(self.sizes.sum(), 1)

    def naive_bayes(self, smoothing: float = 1.0) -> LinearModel:
        """Build a linear model with log likelihoods as coefficients and log priors as intercepts."""
        return build_naive_bayes_model(
            self.classes, self.sizes, self.weights, smoothing
        )


def _totals_by_batch(
    train_df: DataFrame, vocabulary: Vocabulary, label_col: str
) -> DataFrame:
    """Pre-aggregate ``weight`` and ``n_rows`` by class and ``term_index`` within each Arrow batch."""
    finder = TermFinder.of(vocabulary.terms)
    idf = vocabulary.idf
    n_terms = len(vocabulary.terms)
    texts = train_df.select(label_col, term_batch_input(train_df).alias("_text"))
    schema = (
        texts.schema[:1]
        .add("term_index", "long")
        .add("weight", "double")
        .add("n_rows", "long")
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row_ids, term_ids, counts = finder.counts(batch["_text"])
            weights = counts * idf[term_ids]
            weights /= np.sqrt(np.bincount(row_ids, weights**2))[row_ids]
            labels = batch[label_col].dictionary_encode()
            offsets = labels.indices.to_numpy().astype(np.int64) * (n_terms + 1)
            # The sentinel term index n_terms counts every row, including those with empty vectors.
            keys = pa.array(
                np.append(offsets[row_ids] + term_ids, offsets + n_terms)
            ).dictionary_encode()
            class_ids, term_ids = np.divmod(keys.dictionary.to_numpy(), n_terms + 1)
            group_ids = keys.indices.to_numpy()
            totals = np.bincount(
                group_ids, np.pad(weights, (0, len(batch)))
            ), np.bincount(group_ids)
            yield pa.record_batch(
                [labels.dictionary.take(class_ids), term_ids, *totals], schema.names
            )

    return texts.mapInArrow(aggregate_batches, schema.toNullable())


def build_naive_bayes_model(
    classes: list[str], sizes: np.ndarray, weights: np.ndarray, smoothing: float = 1.0
) -> LinearModel:
    """Build the model from per-class row counts and the summed ``weights[class, term]``."""
    smoothed = weights + smoothing
    likelihoods = smoothed / smoothed.sum(axis=1, keepdims=True)
    return LinearModel(classes, np.log(likelihoods), np.log(sizes / sizes.sum()))


def fit_naive_bayes(train_df: DataFrame) -> tuple[TextClassifier, ClassTermTotals]:
    """Fit a vocabulary on all training texts and a model on the labelled ones."""
    vocabulary = Vocabulary.fit(train_df)
    totals = ClassTermTotals.of(filter_labelled(train_df), vocabulary)
    return TextClassifier(vocabulary, totals.naive_bayes()), totals
