"""Tests comparing bootstrap confidence intervals with naive row-level resampling."""

import random
from itertools import product

import numpy as np
import pytest

from labelmill.operators.intervals import bootstrap_gap_intervals
from labelmill.plans import evaluation
from tests import brute_force
from tests.support import create_df, collect_sorted_tuples

PREDICTIONS_SCHEMA = "run_id long, example_id long, emotion string, predicted string"


def build_prediction_rows(labels, predictions_by_run):
    """Build prediction rows from one character per example, skipping spaces (missing predictions)."""
    rows = (
        (run_id, i, labels[i], predicted)
        for run_id, predictions in predictions_by_run.items()
        for i, predicted in enumerate(predictions)
    )
    return [row for row in rows if row[3] != " "]


def compute_metrics(pairs):
    return np.array(
        [
            np.mean([label == predicted for label, predicted in pairs]),
            brute_force.macro_f1(pairs),
        ]
    )


def gaps(examples):
    return compute_metrics([(label, a) for label, a, _ in examples]) - compute_metrics(
        [(label, b) for label, _, b in examples]
    )


def assert_interval_bounds_near_quantiles(row, resamples):
    quantiles = np.quantile(
        list(map(gaps, resamples)),
        [0.01, 0.05, 0.95, 0.99],
        axis=0,
        method="inverted_cdf",
    )
    for metric, (p01, p05, p95, p99) in zip(("accuracy", "macro_f1"), quantiles.T):
        assert p01 - 1e-9 <= row[f"{metric}_gap_low"] <= p05 + 1e-9
        assert p95 - 1e-9 <= row[f"{metric}_gap_high"] <= p99 + 1e-9


def test_small_sample_intervals_match_exhaustive_bootstrap(spark):
    labels = "aabbcc"
    predictions_by_run = {1: "aabcd ", 2: "abbacc"}
    (row,) = bootstrap_gap_intervals(
        create_df(
            spark, build_prediction_rows(labels, predictions_by_run), PREDICTIONS_SCHEMA
        )
    ).collect()
    common_examples = list(zip(labels, *predictions_by_run.values()))[:5]
    assert row[:3] == (1, 2, 5)
    assert [row.accuracy_a, row.macro_f1_a] == pytest.approx([3 / 5, (1 + 2 / 3) / 4])
    assert [row.accuracy_b, row.macro_f1_b] == pytest.approx(
        [3 / 5, (1 / 2 + 1 / 2 + 1) / 3]
    )
    assert_interval_bounds_near_quantiles(row, product(common_examples, repeat=5))


def test_large_sample_intervals_match_naive_bootstrap_regardless_of_row_order(spark):
    rng = random.Random(7)
    labels = rng.choices("abcd", [20, 10, 5, 1], k=120)
    predictions_by_run = {
        run_id: [
            label if rng.random() < keep_label_prob else rng.choice("abcd")
            for label in labels
        ]
        for run_id, keep_label_prob in [(-3, 0.9), (8, 0.3)]
    }
    rows = build_prediction_rows(labels, predictions_by_run)
    (row,) = bootstrap_gap_intervals(
        create_df(spark, rows, PREDICTIONS_SCHEMA)
    ).collect()
    common_examples = list(zip(labels, *predictions_by_run.values()))
    assert_interval_bounds_near_quantiles(
        row,
        (rng.choices(common_examples, k=len(common_examples)) for _ in range(3_000)),
    )
    assert row.accuracy_gap_low > 0
    assert bootstrap_gap_intervals(
        create_df(spark, rows[::-1], PREDICTIONS_SCHEMA).repartition(5)
    ).collect() == [row]


def test_identical_runs_have_zero_gap_and_disjoint_runs_are_omitted(spark):
    rows = build_prediction_rows("aabbc", {1: "abcb", 2: "abcb", 3: "    c"})
    (row,) = bootstrap_gap_intervals(
        create_df(spark, rows, PREDICTIONS_SCHEMA)
    ).collect()
    assert row[:3] == (1, 2, 4)
    assert [value for name, value in row.asDict().items() if "gap" in name] == [
        0,
        0,
        0,
        0,
    ]
    assert (
        bootstrap_gap_intervals(create_df(spark, [], PREDICTIONS_SCHEMA)).collect()
        == []
    )


def test_run_pairs_match_agreement_table(spark, awkward_tables):
    intervals_df = evaluation.model_gap_intervals(spark, awkward_tables)
    accuracy_exprs = [f"(both_right + only_{side}_right) / n_common" for side in "ab"]
    expected_df = evaluation.model_agreement(spark, awkward_tables).selectExpr(
        "run_a", "run_b", "n_common", *accuracy_exprs
    )
    assert collect_sorted_tuples(
        intervals_df.dropna().select(
            "run_a", "run_b", "n_common", "accuracy_a", "accuracy_b"
        )
    ) == collect_sorted_tuples(expected_df)
