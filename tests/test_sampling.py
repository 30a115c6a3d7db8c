"""Tests for sampling, splitting and rebalancing: exact sizes, unbiased selection and determinism."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from labelmill import bounded
from labelmill.functions.draws import shuffle_sort_key
from labelmill.operators import quotas, rebalancing, sampling, synthesis
from labelmill.operators.naive_bayes import fit_naive_bayes
from labelmill.plans import sampling as plans
from labelmill.sources.tables import read_table
from tests import brute_force
from tests.support import create_df, physical_plan, collect_sorted_tuples

CLASS_SIZES = {"large": 3_001, "medium": 999, "small": 7, "single": 1, None: 20}
SCHEMA = "example_id long, text string, emotion string"


@pytest.fixture(scope="module")
def examples(spark):
    labels = [label for label, size in CLASS_SIZES.items() for _ in range(size)]
    rows = [
        (key, f"{label} text number {key} is {label}", label)
        for key, label in enumerate(labels)
    ]
    return create_df(spark, rows, SCHEMA)


def test_segments_match_full_sort(spark, examples, monkeypatch):
    # Use few buckets so that several cut points share one, and lower the row limit to prevent broadcasting.
    monkeypatch.setattr(quotas, "BUCKET_BITS", 3)
    monkeypatch.setattr(bounded, "MAX_BROADCAST_ROWS", 1)
    cuts = {"large": [0, 5, 5, 6, 3_001], "small": [3], "single": [0]}
    sort_key = shuffle_sort_key(["text", "example_id"], 1, "test")
    cuts_df = create_df(spark, cuts.items(), "emotion string, cuts array<long>")
    segmented_df = quotas.with_segment(examples, cuts_df, sort_key, "emotion")
    rows = sorted(segmented_df.select("emotion", sort_key, "segment").collect())
    assert {row.emotion for row in rows} == set(cuts)
    for label, class_cuts in cuts.items():
        expected = [
            sum(rank >= cut for cut in class_cuts) for rank in range(CLASS_SIZES[label])
        ]
        assert [row.segment for row in rows if row.emotion == label] == expected


def test_stratified_split_is_exact_unbiased_and_independent_of_partitioning(examples):
    rows = collect_sorted_tuples(sampling.stratified_split(examples).drop("text"))
    sizes = Counter(row[1:] for row in rows)
    for label, n in CLASS_SIZES.items():
        expected = (
            [8 * n // 10, 9 * n // 10 - 8 * n // 10, n - 9 * n // 10]
            if label
            else [0] * 3
        )
        assert [
            sizes[label, split] for split in ("train", "validation", "test")
        ] == expected
    low_id_test_count = sum(key < 1_500 and split == "test" for key, _, split in rows)
    assert abs(low_id_test_count - 150) < 40
    reordered_df = examples.repartition(5, "text").sortWithinPartitions(
        F.desc("example_id")
    )
    assert (
        collect_sorted_tuples(sampling.stratified_split(reordered_df).drop("text"))
        == rows
    )


def test_approx_split_assignments_are_stable_as_corpus_grows(examples):
    rows = collect_sorted_tuples(sampling.approx_stratified_split(examples))
    assert set(
        collect_sorted_tuples(
            sampling.approx_stratified_split(examples.where("example_id < 500"))
        )
    ) < set(rows)
    assert (
        collect_sorted_tuples(sampling.approx_stratified_split(examples, seed=1))
        != rows
    )
    sizes = Counter(split for _, _, label, split in rows if label == "large")
    for split, fraction in {"train": 0.8, "validation": 0.1, "test": 0.1}.items():
        assert (
            abs(sizes[split] - 3_001 * fraction)
            <= 5 * (3_001 * fraction * (1 - fraction)) ** 0.5
        )


def test_sample_per_class_is_deterministic_and_limits_before_shuffle(examples, capsys):
    sample_df = sampling.sample_per_class(examples)
    rows = collect_sorted_tuples(sample_df.select("heading", "pick", "example_id"))
    assert Counter(row[0] for row in rows) == {
        "LARGE": 3,
        "MEDIUM": 3,
        "SMALL": 3,
        "SINGLE": 1,
    }
    rerun_df = sampling.sample_per_class(examples.repartition(7))
    assert (
        collect_sorted_tuples(rerun_df.select("heading", "pick", "example_id")) == rows
    )
    assert "3, Partial" in physical_plan(sample_df, capsys)


def test_oversample_repeats_rows_evenly_up_to_majority_class_size(examples):
    oversampled_rows = rebalancing.repeat_rows(
        rebalancing.oversample(examples)
    ).collect()
    assert set(Counter(row.emotion for row in oversampled_rows).values()) == {3_001}
    assert len(set(oversampled_rows)) == len(oversampled_rows)
    copy_counts = Counter((row.emotion, row.example_id) for row in oversampled_rows)
    assert len(copy_counts) == 4_008
    assert all(
        n - 3_001 // CLASS_SIZES[label] in (0, 1)
        for (label, _), n in copy_counts.items()
    )


def test_undersample_reduces_classes_to_minority_class_size(examples):
    two_class_df = examples.where("emotion IN ('large', 'medium')")
    exact_counts_df = (
        rebalancing.undersample(two_class_df).groupBy("emotion", "kept").count()
    )
    assert collect_sorted_tuples(exact_counts_df) == [
        ("large", False, 2_002),
        ("large", True, 999),
        ("medium", True, 999),
    ]
    undersampled_df = rebalancing.approx_undersample(two_class_df).where("kept")
    approx_counts = dict(undersampled_df.groupBy("emotion").count().collect())
    assert (
        approx_counts["medium"] == 999
        and abs(approx_counts["large"] - 999) <= 5 * 999**0.5
    )


def test_class_weights_sum_to_same_total_per_class(examples):
    totals = (
        rebalancing.class_weights(examples)
        .groupBy("emotion")
        .agg(F.sum("weight"))
        .collect()
    )
    assert [total for _, total in totals] == pytest.approx([4_008 / 4] * 4)


def test_synthetic_rows_balance_classes_by_splicing_same_class_texts(spark, examples):
    blank_df = create_df(spark, [(-1, None, "medium"), (-2, " ", "only blank")], SCHEMA)
    rows = synthesis.with_synthetic_rows(examples.union(blank_df)).collect()
    sizes = Counter(row.emotion for row in rows)
    assert sizes == {
        **dict.fromkeys(["large", "medium", "small", "single"], 3_001),
        "only blank": 1,
    }
    originals = {row.example_id: row for row in rows if not row.synthetic}
    assert len(originals) == 4_010
    for row in (row for row in rows if row.synthetic):
        parent = originals[row.example_id]
        partner = originals[row.partner_id]
        parent_words, partner_words = parent.text.split(), partner.text.split()
        assert parent.emotion == partner.emotion == row.emotion
        assert row.text not in (parent.text, partner.text)
        slice_lengths = range(len(parent_words) // 2, len(parent_words) + 1)
        assert row.text.split() in [
            parent_words[:i] + partner_words[-j:]
            for i in slice_lengths
            for j in slice_lengths
        ]
    rerun_rows = synthesis.with_synthetic_rows(
        blank_df.union(examples).repartition(3)
    ).collect()
    assert set(rerun_rows) == set(rows)


def test_synthetic_rows_improve_macro_f1_on_test_split(spark, tables):
    examples_df = read_table(spark, tables, "examples").dropna(subset="emotion")

    def train_and_evaluate(train_df):
        classifier, _ = fit_naive_bayes(train_df)
        predictions_df = classifier.predict(examples_df.where("split = 'test'"))
        return brute_force.macro_f1(
            predictions_df.select("emotion", "predicted").collect()
        )

    balanced_f1 = train_and_evaluate(plans.synthesize_minority_examples(spark, tables))
    assert balanced_f1 > train_and_evaluate(examples_df.where("split = 'train'")) + 0.1


def test_sampling_queries_return_source_rows(spark, awkward_tables):
    labelled_df = read_table(spark, awkward_tables, "examples").dropna(subset="emotion")
    train_rows = (
        labelled_df.where("split = 'train'")
        .select("example_id", "emotion", "text")
        .collect()
    )

    sampled_rows = plans.sample_per_class(spark, awkward_tables).collect()
    assert {(row.example_id, row.emotion, row.text) for row in sampled_rows} <= set(
        train_rows
    )
    assert all(row.heading == row.emotion.upper() for row in sampled_rows)
    expected = {
        label: min(size, 3)
        for label, size in Counter(row.emotion for row in train_rows).items()
    }
    assert Counter(row.emotion for row in sampled_rows) == expected

    undersampled_df = plans.approx_undersample(spark, awkward_tables).drop("kept")
    assert sorted(undersampled_df.collect()) == sorted(row[:2] for row in train_rows)
    split_df = plans.approx_stratified_split(spark, awkward_tables).drop("new_split")
    assert collect_sorted_tuples(split_df) == collect_sorted_tuples(
        labelled_df.select("example_id", "emotion")
    )


def test_stratified_split_output_is_partitioned_by_new_split(
    spark, awkward_tables, tmp_path
):
    split_df = plans.stratified_split(spark, awkward_tables, str(tmp_path))
    labelled_df = read_table(spark, awkward_tables, "examples").dropna(subset="emotion")
    assert collect_sorted_tuples(split_df.drop("new_split")) == collect_sorted_tuples(
        labelled_df.select("example_id", "emotion")
    )
    stored_df = spark.read.parquet(f"{tmp_path}/new_split=test")
    assert stored_df.columns == ["example_id", "source_id", "text", "emotion"]
    assert stored_df.count() == split_df.where("new_split = 'test'").count()


@pytest.mark.parametrize("plan", [plans.oversample, plans.undersample])
def test_stored_training_set_matches_reported_copy_counts(
    spark, small_tables, tmp_path, plan
):
    reported_counts = {
        key: int(n_copies)
        for key, _, n_copies in plan(spark, small_tables, str(tmp_path)).collect()
    }
    stored_rows = (
        spark.read.parquet(str(tmp_path))
        .select("example_id", "text", "emotion")
        .collect()
    )
    assert Counter(row.example_id for row in stored_rows) == Counter(reported_counts)
    assert len(set(Counter(row.emotion for row in stored_rows).values())) == 1
