"""Score TF-IDF vectors with a linear model, regardless of how it was trained.

Model weights are size-checked and serialized in the task closure. Scoring is one sparse matrix product
per Arrow batch, with no shuffle, so it supports both batch and streaming DataFrames.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.expressions import explode_records
from labelmill.names import TEXT
from labelmill.operators.vocabulary import FEATURES, Vocabulary
from labelmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

PROBABILITIES = "probabilities"
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear classifier with one coefficient row and intercept per class, in class code point order."""

    classes: list[str]
    coefficients: np.ndarray
    intercepts: np.ndarray

    def answer(self) -> Column:
        """Return a struct with the ``predicted`` class for ``features`` and its softmax ``probability``.

        Ties resolve to the first class. Returns null if the model has no classes.
        """
        prediction_type = "struct<predicted: string, probability: double>"
        if not self.classes:
            return F.lit(None).cast(prediction_type)
        classes = self.classes
        coefficients = self.coefficients
        intercepts = self.intercepts

        @F.arrow_udf(prediction_type)
        def predict_batch(indices: pa.Array, weights: pa.Array) -> pa.Array:
            return _predict_from_scores(
                _sparse_dot(indices, weights, coefficients) + intercepts, classes
            )

        vector = F.unwrap_udt(FEATURES)
        return predict_batch(vector["indices"], vector["values"])

    def probabilities(self) -> Column:
        """Return a map of class to softmax probability for ``features``, or null if there are no classes."""
        if not self.classes:
            return F.lit(None).cast("map<string, double>")
        coefficients = self.coefficients
        intercepts = self.intercepts

        @F.arrow_udf("array<double>")
        def softmax(indices: pa.Array, weights: pa.Array) -> pa.Array:
            scores = _sparse_dot(indices, weights, coefficients) + intercepts
            exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            offsets = np.arange(0, exp_scores.size + 1, len(intercepts), dtype=np.int32)
            return pa.ListArray.from_arrays(
                offsets, (exp_scores / exp_scores.sum(axis=1, keepdims=True)).ravel()
            )

        vector = F.unwrap_udt(FEATURES)
        return F.map_from_arrays(
            F.lit(self.classes), softmax(vector["indices"], vector["values"])
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Score the ``features`` column, adding ``predicted`` and ``probability``."""
        return df.select("*", F.inline(F.array(self.answer())))


@dataclass(frozen=True)
class TextClassifier:
    """A linear model and the vocabulary that indexes its coefficients."""

    vocabulary: Vocabulary
    model: LinearModel

    def predict(self, df: DataFrame, text_col: str = TEXT) -> DataFrame:
        """Add ``predicted`` and ``probability`` to each row."""
        return self.model.predict(self.vocabulary.vectorize(df, text_col)).drop(
            FEATURES
        )

    def with_probabilities(self, df: DataFrame, text_col: str = TEXT) -> DataFrame:
        """Add ``probabilities``, a map from class to probability, to each row."""
        vectors = self.vocabulary.vectorize(df, text_col)
        return vectors.withColumn(PROBABILITIES, self.model.probabilities()).drop(
            FEATURES
        )


def predict_with_models(
    df: DataFrame, models: Mapping[str | int, LinearModel], name_col: str
) -> DataFrame:
    """Score ``features`` with multiple models in one pass, returning one row per input row and model."""
    predictions = explode_records(
        {name_col: name, "predicted": model.answer()["predicted"]}
        for name, model in models.items()
    )
    return df.select("*", predictions).drop(FEATURES)


def _sparse_dot(
    indices: pa.Array, weights: pa.Array, coefficients: np.ndarray
) -> np.ndarray:
    row_ids = pc.list_parent_indices(indices).to_numpy()
    term_ids = indices.flatten().to_numpy()
    values = weights.flatten().to_numpy()
    class_scores = [
        np.bincount(row_ids, values * coef[term_ids], len(indices))
        for coef in coefficients
    ]
    return np.column_stack(class_scores)


def _predict_from_scores(scores: np.ndarray, classes: list[str]) -> pa.Array:
    shifted_scores = scores - scores.max(axis=1, keepdims=True)
    predicted_ids = np.argmax(shifted_scores >= -TIE_TOLERANCE, axis=1)
    exp_scores = np.exp(shifted_scores)
    probability = exp_scores[
        np.arange(len(predicted_ids)), predicted_ids
    ] / exp_scores.sum(axis=1)
    columns = [pa.array(classes).take(predicted_ids), pa.array(probability)]
    return pa.StructArray.from_arrays(columns, ["predicted", "probability"])
