"""Tests for joint training: models share data passes and match MLlib without per-model data copies."""

import pickle
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.sql import functions as F

from labelmill.jobs import experiments, inference
from labelmill.operators.feature_blocks import (
    _CHUNK_BYTES,
    FeatureBlocks,
    _split_into_chunks,
    _deserialize_blocks,
)
from labelmill.operators.filters import training_rows
from labelmill.operators.naive_bayes import fit_naive_bayes
from labelmill.operators.training import (
    LOGISTIC_ITERATIONS,
    SVM_ITERATIONS,
    TOLERANCE,
    TrainingSet,
)
from labelmill.operators.vocabulary import Vocabulary
from labelmill.plans import models
from labelmill.sources.tables import read_table
from tests.support import create_df, count_spark_jobs, count_cached_tables


@pytest.fixture(scope="module")
def train(spark, small_tables):
    train_df = training_rows(read_table(spark, small_tables, "examples"))
    return train_df.withColumn("weight", F.col("example_id") % 4 / 2)


@pytest.fixture(scope="module")
def fitted(train):
    vocabulary = Vocabulary.fit(train)
    training_set = TrainingSet(train.repartition(3), vocabulary, ["weight"])
    label = F.array_position(F.lit(training_set.classes), F.col("emotion")) - 1
    return training_set, vocabulary.vectorize(train).withColumn("label", label)


def test_jointly_trained_logistic_regressions_match_mllib(fitted):
    training_set, features_df = fitted
    configs = [(0.25, None), (10.0, "weight")]
    for (penalty, weight_col), model in zip(
        configs, training_set.logistic_regressions(configs)
    ):
        expected = LogisticRegression(
            weightCol="weight",
            standardization=False,
            regParam=penalty / sum(training_set.class_totals(weight_col)),
            tol=TOLERANCE,
            maxIter=LOGISTIC_ITERATIONS,
        ).fit(features_df if weight_col else features_df.withColumn("weight", F.lit(1)))
        np.testing.assert_allclose(
            model.coefficients, expected.coefficientMatrix.toArray(), atol=1e-6
        )
        np.testing.assert_allclose(
            model.intercepts, expected.interceptVector.toArray(), atol=1e-6
        )


def test_jointly_trained_linear_svms_match_mllib(fitted):
    training_set, features_df = fitted
    model = training_set.linear_svm()
    estimator = LinearSVC(
        standardization=False, regParam=1 / training_set.n_rows, maxIter=SVM_ITERATIONS
    )
    for class_index in range(len(model.classes)):
        expected = estimator.fit(
            features_df.withColumn("label", (F.col("label") == class_index).cast("int"))
        )
        np.testing.assert_allclose(
            model.coefficients[class_index], expected.coefficients.toArray(), atol=1e-6
        )
        assert model.intercepts[class_index] == pytest.approx(
            expected.intercept, abs=1e-6
        )


def test_naive_bayes_fit_on_blocks_matches_fit_on_texts(train, fitted):
    model = fitted[0].naive_bayes()
    expected = fit_naive_bayes(train)[0].model
    np.testing.assert_allclose(model.coefficients, expected.coefficients)
    np.testing.assert_allclose(model.intercepts, expected.intercepts)


def test_compare_baselines_does_not_cache_data(spark, small_tables):
    assert (
        count_cached_tables(
            spark, lambda: models.compare_baselines(spark, small_tables)
        )
        == 0
    )


def test_linear_svms_share_data_passes_without_caching(spark, fitted):
    training_set, _ = fitted
    assert (
        count_spark_jobs(spark, training_set.linear_svm)
        < len(training_set.classes) * SVM_ITERATIONS
    )
    assert count_cached_tables(spark, training_set.linear_svm) == 0


def test_large_blocks_round_trip_through_chunked_checkpoint(spark):
    values = [
        (" ".join(f"w{row * position % 499}" for position in range(60)), f"c{row % 3}")
        for row in range(4_000)
    ]
    df = create_df(spark, values, "text string, emotion string").repartition(2)
    expected, _ = fit_naive_bayes(df)
    with patch.object(
        RDD, "checkpoint", autospec=True, side_effect=RDD.checkpoint
    ) as checkpoint_spy:
        training_set = TrainingSet(df, expected.vocabulary)
    record_sizes = checkpoint_spy.call_args.args[0].map(pickle.dumps).map(len).collect()
    assert max(record_sizes) < 100_000 < sum(record_sizes) / 10
    np.testing.assert_allclose(
        training_set.naive_bayes().coefficients, expected.model.coefficients
    )


def test_deserializes_blocks_ending_on_chunk_boundary():
    blocks = [(bytes(size),) for size in range(2 * _CHUNK_BYTES - 64, 2 * _CHUNK_BYTES)]
    assert (
        list(
            _deserialize_blocks(
                chunk
                for block in blocks
                for chunk in _split_into_chunks(pickle.dumps(block))
            )
        )
        == blocks
    )


def test_tuning_candidates_share_data_passes(spark, small_tables):
    examples_df = read_table(spark, small_tables, "examples")
    baseline_jobs = count_spark_jobs(
        spark, lambda: experiments.tune_on_validation(examples_df, [1.0])
    )
    assert (
        count_spark_jobs(
            spark, lambda: experiments.tune_on_validation(examples_df, [1.0] * 3)
        )
        < 1.5 * baseline_jobs
    )


def test_imbalance_strategies_share_data_passes(spark, small_tables):
    with patch.object(
        FeatureBlocks, "total", autospec=True, side_effect=FeatureBlocks.total
    ) as total_spy:
        models.compare_imbalance_strategies(spark, small_tables)
    assert 0 < total_spy.call_count < 2 * LOGISTIC_ITERATIONS


def test_naive_bayes_trains_without_caching_or_vectorizing_rows(spark, train):
    with patch.object(Vocabulary, "vectorize", side_effect=AssertionError):
        assert (
            count_cached_tables(spark, lambda: inference.train_naive_bayes(train)) == 0
        )
