"""Tests for classifier training, persistence and inference."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from labelmill.cli import main
from labelmill.operators import explanations
from labelmill.operators.cleaning import Cleaner
from labelmill.operators.filters import training_rows
from labelmill.operators.linear_model import LinearModel, TextClassifier
from labelmill.operators.training import MAX_CONVERGENCE_ITERATIONS, TrainingSet
from labelmill.operators.vocabulary import Vocabulary
from labelmill.plans import cleaning, features, models
from labelmill.sources.model_store import load_classifier, save_classifier
from labelmill.sources.tables import read_texts
from tests import brute_force
from tests.support import (
    create_df,
    collect_ordered_by_id,
    physical_plan,
    read_stored_rows,
    texts,
    collect_sorted_tuples,
    write_table,
)


def labelled_rows(tables_dir, split):
    return [
        row
        for row in read_stored_rows(tables_dir, "examples")
        if row["split"] == split and row["emotion"]
    ]


def class_sizes(tables_dir, split):
    return Counter(row["emotion"] for row in labelled_rows(tables_dir, split))


@pytest.fixture(scope="module")
def fitted(spark, tables):
    examples_df = read_texts(spark, tables, "examples")
    vocabulary = Vocabulary.fit(examples_df.where("split = 'train'"))
    return vocabulary, TrainingSet(training_rows(examples_df), vocabulary)


@pytest.mark.parametrize(("penalty", "allowed_excess"), [(1.0, 0.001), (0.01, 0.01)])
def test_exported_coefficients_minimise_the_loss(
    spark, tables, fitted, penalty, allowed_excess
):
    vocabulary, training_set = fitted
    model = training_set.logistic_regression(
        penalty, iterations=MAX_CONVERGENCE_ITERATIONS
    )
    coefficient_rows = explanations.coefficient_table(
        spark, TextClassifier(vocabulary, model)
    ).collect()
    coefficients = {(label, term): value for label, term, value in coefficient_rows}
    terms = [*vocabulary.terms, "<intercept>"]
    weights = np.array(
        [[coefficients[label, term] for term in terms] for label in model.classes]
    )
    train_rows = [
        (row["text"], row["emotion"]) for row in labelled_rows(tables, "train")
    ]
    problem = brute_force.LogisticProblem(
        *zip(*train_rows), model.classes, vocabulary, penalty
    )
    assert len(coefficient_rows) == weights.size
    assert problem.loss(weights) <= (1 + allowed_excess) * problem.minimum()


def test_baselines_beat_majority_class_and_saved_model_reproduces_predictions(
    spark, tables, tmp_path
):
    model_names = ["logistic_regression", "linear_svm", "naive_bayes"]
    main(
        [
            "baseline",
            f"--examples={tables}/examples.parquet",
            f"--output={tmp_path}",
            "--models",
            *model_names,
        ]
    )
    predictions_df = spark.read.parquet(f"{tmp_path}/predictions").where(
        "split = 'test'"
    )
    labelled_predictions = predictions_df.dropna().collect()
    metrics = spark.read.parquet(f"{tmp_path}/metrics").collect()
    assert len(metrics) == 6
    for row in (row for row in metrics if row.split == "test"):
        pairs = [
            (pred.emotion, pred.predicted)
            for pred in labelled_predictions
            if pred.model_name == row.model_name
        ]
        assert row.n_scored == len(pairs) and row.train_seconds > 0
        assert row.macro_f1 == pytest.approx(brute_force.macro_f1(pairs))
        assert row.accuracy > max(Counter(label for label, _ in pairs).values()) / len(
            pairs
        )
        if row.model_name != "naive_bayes":
            assert row.accuracy >= 0.65 and row.macro_f1 >= 0.55
    assert spark.read.parquet(f"{tmp_path}/per_class_f1").count() == 36
    assert not spark.read.parquet(f"{tmp_path}/confusion_matrix").isEmpty()

    test_df = read_texts(spark, tables, "examples").where("split = 'test'")
    test_df.selectExpr("example_id AS request_id", "text").write.parquet(
        f"{tmp_path}/requests"
    )
    path_options = {
        "requests": "requests",
        "model": "models/linear_svm",
        "output": "answers",
    }
    main(
        [
            "classify",
            *(
                f"--{option}={tmp_path}/{subdir}"
                for option, subdir in path_options.items()
            ),
        ]
    )
    actual_df = (
        spark.read.parquet(f"{tmp_path}/answers")
        .dropna()
        .select("request_id", "predicted")
    )
    expected_df = predictions_df.where("model_name = 'linear_svm'").select(
        "example_id", "predicted"
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_saved_model_applies_its_cleaning_config_to_requests(
    spark, small_tables, tmp_path
):
    write_table(tmp_path, "rewrite_rules", [(1, "e", "ee"), (2, "^i ", "i'm ")])
    write_table(tmp_path, "contraction_forms", [("i'm", "this very person is")])
    options = [
        f"--rules={tmp_path}/rewrite_rules.parquet",
        f"--contractions={tmp_path}/contraction_forms.parquet",
    ]
    options += ["--min-len=60", "--max-len=120", "--models=naive_bayes"]
    main(
        [
            "baseline",
            f"--examples={small_tables}/examples.parquet",
            f"--output={tmp_path}/run",
            *options,
        ]
    )

    held_out_df = read_texts(spark, small_tables, "examples").where("split != 'train'")
    held_out_df.selectExpr("example_id AS request_id", "text").write.parquet(
        f"{tmp_path}/requests"
    )
    path_options = {
        "requests": "requests",
        "model": "run/models/naive_bayes",
        "output": "answers",
    }
    main(
        [
            "classify",
            *(
                f"--{option}={tmp_path}/{subdir}"
                for option, subdir in path_options.items()
            ),
        ]
    )
    actual_df = (
        spark.read.parquet(f"{tmp_path}/answers")
        .dropna()
        .select("request_id", "predicted")
    )
    expected_df = spark.read.parquet(f"{tmp_path}/run/predictions").select(
        "example_id", "predicted"
    )
    assert 0 < actual_df.count() < held_out_df.count() / 2
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_attributions_do_not_shuffle(spark, capsys):
    model = LinearModel(["a", "b"], np.array([[3.0, 1.0], [1.0, 2.0]]), np.zeros(2))
    classifier = TextClassifier(Vocabulary(["xx", "yy"], np.array([3.0, 4.0])), model)
    attributions_df = explanations.attributions(
        texts(spark, ["xx yy", None]), classifier, np.array([0.1, 0.2]), key_col="id"
    )
    assert collect_sorted_tuples(attributions_df) == [
        (0, 1, "a", "xx", pytest.approx(0.5)),
        (0, 2, "a", "yy", pytest.approx(-0.3)),
    ]
    assert "Exchange" not in physical_plan(attributions_df, capsys)


@pytest.mark.parametrize(
    "plan", [models.logistic_regression, models.linear_svm, models.tfidf_baseline]
)
def test_models_beat_majority_class_with_small_training_set(spark, small_tables, plan):
    rows = plan(spark, small_tables).collect()
    ((majority_class, _),) = class_sizes(small_tables, "train").most_common(1)
    test_rows = [row for row in rows if row.split == "test"]
    assert {row.split for row in rows} == {"validation", "test"}
    assert all(row.predicted for row in rows)
    assert sum(row.emotion == row.predicted for row in test_rows) > sum(
        row.emotion == majority_class for row in test_rows
    )


@pytest.mark.parametrize("plan", [models.logistic_regression, models.linear_svm])
def test_models_meet_metric_thresholds_with_enough_training_data(spark, tables, plan):
    pairs = (
        plan(spark, tables)
        .where("split = 'test'")
        .select("emotion", "predicted")
        .dropna()
        .collect()
    )
    assert len(labelled_rows(tables, "train")) >= 5_000
    assert sum(label == predicted for label, predicted in pairs) >= 0.65 * len(pairs)
    assert brute_force.macro_f1(pairs) >= 0.55


def test_coefficients_cover_all_classes_including_singletons(spark, awkward_tables):
    rows = models.logistic_coefficients(spark, awkward_tables).collect()
    terms = {
        row.term for row in features.ngram_vocabulary(spark, awkward_tables).collect()
    }
    expected = product(class_sizes(awkward_tables, "train"), terms | {"<intercept>"})
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert np.isfinite([row.coefficient for row in rows]).all()


def test_baselines_are_compared_on_the_same_cleaned_rows(spark, awkward_tables):
    cleaned_df = cleaning.clean_table(spark, awkward_tables).dropna(subset="emotion")
    split_counts = dict(cleaned_df.groupBy("split").count().collect())
    rows = models.compare_baselines(spark, awkward_tables).collect()
    assert [(row.n_train, row.n_test) for row in rows] == [
        (split_counts["train"], split_counts["test"])
    ] * 3
    assert all(0 < row.macro_f1 < 1 and 0 < row.accuracy < 1 for row in rows)


def test_only_best_validation_candidate_is_evaluated_on_test_split(spark, tables):
    rows = sorted(models.tune_on_validation(spark, tables).collect())
    best = max(rows, key=lambda row: (row.validation_macro_f1, row.penalty))
    assert [row.penalty for row in rows] == [0.01, 0.1, 1.0, 10.0]
    assert (
        [row for row in rows if row.chosen]
        == [row for row in rows if row.test_macro_f1]
        == [best]
    )
    assert best.n_train == len(labelled_rows(tables, "train"))
    assert best.n_validation == len(labelled_rows(tables, "validation"))
    assert best.test_macro_f1 >= 0.6


def test_imbalance_strategies_resample_only_train_split(spark, tables, tmp_path):
    train_counts = class_sizes(tables, "train")
    test_counts = class_sizes(tables, "test")
    resampled_counts = {
        "oversample": max(train_counts.values()),
        "undersample": min(train_counts.values()),
    }
    rows = models.compare_imbalance_strategies(spark, tables, str(tmp_path)).collect()
    predictions = spark.read.parquet(f"{tmp_path}/predictions").dropna().collect()
    assert len(rows) == 4 * len(train_counts)
    for row in rows:
        pairs = [
            (pred.emotion, pred.predicted)
            for pred in predictions
            if pred.strategy == row.strategy
        ]
        assert row.n_train == resampled_counts.get(
            row.strategy, train_counts[row.emotion]
        )
        assert row.support == test_counts[row.emotion]
        assert row.macro_f1 == pytest.approx(brute_force.macro_f1(pairs))
        assert row.macro_f1 >= 0.5


def test_predict_uses_first_class_for_near_ties_and_priors_without_terms(spark):
    model = LinearModel(
        ["a", "b", "c"], np.array([[1.0], [1 + 1e-12], [0.0]]), np.array([0, 0, 0.5])
    )
    predictions_df = TextClassifier(Vocabulary(["xx"], np.ones(1)), model).predict(
        texts(spark, ["xx", None])
    )
    assert collect_ordered_by_id(predictions_df, "predicted", "probability") == [
        ("a", pytest.approx(1 / (2 + np.exp(-0.5)))),
        ("c", pytest.approx(1 / (1 + 2 * np.exp(-0.5)))),
    ]


@pytest.mark.parametrize(
    ("rows", "answer"),
    [
        ([], None),
        ([("some words", "joy")], "joy"),
        ([("?", "fear"), ("", "joy"), (None, "joy")], "joy"),
    ],
    ids=["no rows", "one class", "no terms"],
)
def test_saved_model_falls_back_to_prior_for_degenerate_training_data(
    spark, tmp_path, rows, answer
):
    train_df = create_df(spark, rows, "text string, emotion string")
    vocabulary = Vocabulary.fit(train_df)
    model = TrainingSet(train_df, vocabulary).logistic_regression()
    save_classifier(spark, TextClassifier(vocabulary, model), Cleaner(), str(tmp_path))
    predictions_df = load_classifier(spark, str(tmp_path)).predict(
        texts(spark, ["some text"])
    )
    assert predictions_df.first().predicted == answer
