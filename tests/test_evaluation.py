"""Tests for evaluation metrics over a prediction log, using values that can be verified by hand."""

from datetime import datetime

import pytest

from labelmill.operators import evaluation
from labelmill.operators.agreement import model_agreement
from labelmill.sources.tables import SCHEMAS
from tests.support import create_df, physical_plan, collect_sorted_tuples

EARLY = datetime(2025, 3, 3)
LATE = datetime(2025, 3, 4)


def test_macro_f1_weights_classes_equally(spark):
    predictions_df = create_df(
        spark, ["aa", "aa", "ab", "bb", "ba", "ca"], "emotion string, predicted string"
    )
    counts_df = evaluation.confusion_counts(predictions_df, by=())
    assert collect_sorted_tuples(evaluation.per_class_f1(counts_df, by=())) == [
        ("a", 3, 4, 2, 0.5, pytest.approx(2 / 3), pytest.approx(4 / 7)),
        ("b", 2, 2, 1, 0.5, 0.5, 0.5),
        ("c", 1, 0, 0, 0.0, 0.0, 0.0),
    ]
    assert collect_sorted_tuples(evaluation.overall_metrics(counts_df, by=())) == [
        (6, 0.5, pytest.approx(5 / 14))
    ]


def test_latest_prediction_supersedes_earlier_ones_even_if_null(spark):
    prediction_log = [
        (9, 1, 1, "stale", 0.9, EARLY),
        (2, 1, 1, "loses the tie", 0.9, LATE),
        (3, 1, 1, "stands", 0.1, LATE),
        (4, 1, 2, "withdrawn", 0.9, EARLY),
        (5, 1, 2, None, None, LATE),
        (6, 1, 3, "no true class", 0.9, LATE),
        (7, 1, 4, "no such example", 0.9, LATE),
    ]
    examples = [
        (example_id, "test", None, "text", label)
        for example_id, label in [(1, "a"), (2, "a"), (3, None)]
    ]
    latest_df = evaluation.latest_predictions_with_truth(
        create_df(spark, prediction_log, SCHEMAS["predictions"]),
        create_df(spark, examples, SCHEMAS["examples"]),
    )
    assert collect_sorted_tuples(latest_df.select("example_id", "predicted")) == [
        (1, "stands")
    ]


def test_agreement_covers_common_examples_without_a_join(spark, capsys):
    predictions_by_run = {10: "aabbb", 20: "ababc", 30: "     a", 40: "a    a"}
    rows = [
        (run_id, example_id, "a", predicted)
        for run_id, predictions in predictions_by_run.items()
        for example_id, predicted in enumerate(predictions)
        if predicted != " "
    ]
    predictions_df = create_df(
        spark, rows, "run_id long, example_id long, emotion string, predicted string"
    )
    assert "Join" not in physical_plan(model_agreement(predictions_df), capsys)
    assert collect_sorted_tuples(model_agreement(predictions_df)) == [
        (10, 20, 5, 1, 1, 1, 2, 0.4),
        (10, 40, 1, 1, 0, 0, 0, 1.0),
        (20, 40, 1, 1, 0, 0, 0, 1.0),
        (30, 40, 1, 1, 0, 0, 0, 1.0),
    ]


def test_agreement_handles_many_runs_with_sparse_overlap(spark):
    rows = [
        (example_id + offset, example_id, "a", "a")
        for example_id in range(3_000)
        for offset in (0, 1)
    ]
    predictions_df = create_df(
        spark, rows, "run_id long, example_id long, emotion string, predicted string"
    )
    expected = [(run_id, run_id + 1, 1, 1, 0, 0, 0, 1.0) for run_id in range(3_000)]
    assert sorted(model_agreement(predictions_df).collect()) == expected
