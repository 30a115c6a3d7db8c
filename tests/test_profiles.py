"""Tests for text length and class profiling, using values that can be verified by hand."""

import numpy as np
import pytest

from labelmill.operators import lengths, profiling
from labelmill.plans.profiling import approx_length_quantiles
from tests.support import create_df, read_stored_rows, collect_sorted_tuples

SIZES = [10, 20, 30, 100]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [("train", "x" * length, label) for length, label in zip(SIZES, "aabb")]
    rows += [("flat", "x" * 20, "a"), ("flat", "x" * 20, "c"), ("null", None, None)]
    return create_df(spark, rows, "split string, text string, emotion string")


def test_quartiles_interpolate_and_ignore_null_texts(examples):
    assert collect_sorted_tuples(
        lengths.length_stats(lengths.length_counts(examples))
    ) == [
        ("flat", 2, 20.0, 20.0, 20.0, 20.0),
        ("null", 0, None, None, None, None),
        ("train", 4, 40.0, 17.5, 25.0, 47.5),
    ]


def test_histograms_match_numpy(examples):
    rows = sorted(lengths.length_histogram(lengths.length_counts(examples)).collect())
    assert {row.split for row in rows} == {"train", "flat"}
    for split, text_lengths in {"train": SIZES, "flat": [20, 20]}.items():
        counts, edges = np.histogram(text_lengths, bins=30)
        assert [row.n for row in rows if row.split == split] == list(counts)
        assert [row.bin_end for row in rows if row.split == split] == pytest.approx(
            edges[1:]
        )


def test_kernel_density_uses_scotts_bandwidth(examples):
    rows = sorted(lengths.length_density(lengths.length_counts(examples)).collect())
    distances = np.subtract.outer(np.linspace(10, 100, 200), SIZES) / 30.9394
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / (30.9394 * np.sqrt(2 * np.pi))
    assert [row.density for row in rows] == pytest.approx(expected, rel=1e-5)
    assert [row.scaled_density for row in rows] == pytest.approx(
        expected * 4 * 3, rel=1e-5
    )


def test_shifts_and_skewness_are_null_when_undefined(examples):
    spread_df = lengths.length_spread(
        lengths.length_counts(examples.where("split != 'train'"))
    )
    assert collect_sorted_tuples(spread_df) == [("flat", 0.0, None, 0.0, None, None)]


def test_split_similarity_reports_distances_from_train(examples):
    assert collect_sorted_tuples(profiling.split_similarity(examples)) == [
        ("flat", 0.5, 0.5),
        ("null", None, None),
    ]


def test_class_count_ties_are_broken_alphabetically(examples):
    profile_df = profiling.group_profile(
        lengths.length_counts(examples, ["split", "emotion"])
    )
    assert collect_sorted_tuples(
        profile_df.select("split", "n_classes", "largest_class", "smallest_class")
    ) == [
        ("flat", 2, "a", "a"),
        ("null", 0, None, None),
        ("train", 2, "a", "a"),
    ]


def test_missing_counts_include_null_and_nan_but_not_empty_strings(spark):
    df = create_df(
        spark,
        [("a", "", float("nan")), ("a", None, None)],
        "split string, t string, x double",
    )
    assert collect_sorted_tuples(profiling.missing_counts(df)) == [("a", 2, 1, 2, 3)]


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, tables):
    lengths_by_group = {}
    for row in read_stored_rows(tables, "examples"):
        if row["text"] is not None and row["emotion"] is not None:
            lengths_by_group.setdefault((row["split"], row["emotion"]), []).append(
                len(row["text"])
            )
    estimates = approx_length_quantiles(spark, tables).collect()
    assert len(estimates) == 5 * len(lengths_by_group)
    for split, emotion, percentile, n_texts, estimate in estimates:
        text_lengths = np.array(lengths_by_group[split, emotion])
        assert n_texts == len(text_lengths) and estimate in text_lengths
        assert 100 * (text_lengths < estimate).mean() <= percentile + 0.5
        assert 100 * (text_lengths <= estimate).mean() >= percentile - 0.5
