"""Query tests on small tables with hand-computed results. The texts and the profanity term are synthetic."""

from datetime import datetime
from math import log

import pytest

from labelmill.plans import cleaning, evaluation, features, models, profiling
from tests.support import assert_same_rows, collect_sorted_tuples, write_table

# Raw text lengths are 20, 25, 2, null, 2, 301 and 15; cleaned lengths are 21, 26, 2, 0, 0, 301 and 15.
DIRTY_ROWS = [
    (1, "train", 7, "im so GLAD,really!!!", "joy"),
    (2, "train", None, "i dont  like teh frak day", "surprise"),
    (3, "train", 7, "ok", "joy"),
    (4, "train", 7, None, "joy"),
    (5, "train", 7, "\u00a0\t", None),
    (6, "test", 7, "x" * 301, "Surprise"),
    (7, "test", 7, "e\u0301 fifteen 😊 ok", "joy"),
]

# Naive Bayes gives aa and bb the likelihoods 3/4 and 1/4 in class a, and 1/3 and 2/3 in class b.
TWO_TERM_ROWS = [
    (1, "train", None, "aa", "a"),
    (2, "train", None, "AA!", "a"),
    (3, "train", None, "bb", "b"),
    (4, "test", None, "bb", "a"),
    (5, "test", None, "aa zz", None),
    (6, "test", None, None, "b"),
]

EVALUATION_ROWS = [
    (1, "test", None, "x" * 14, "a"),
    (2, "test", None, "y" * 15, "a"),
    (3, "test", None, "z" * 49, "a"),
    (4, "test", None, None, "b"),
    (5, "test", None, "never scored", "b"),
    (6, "test", None, "no true class", None),
]


def create_table_folder(tmp_path_factory, **tables):
    folder = tmp_path_factory.mktemp("worked")
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return str(folder)


@pytest.fixture(scope="module")
def dirty(tmp_path_factory):
    return create_table_folder(
        tmp_path_factory,
        examples=DIRTY_ROWS,
        contraction_forms=[("i'm", "I am"), ("don't", "do not")],
        typo_fixes=[("teh", "the")],
        masked_terms=[("Frak",), ("frak",)],
    )


@pytest.fixture(scope="module")
def two_terms(tmp_path_factory):
    return create_table_folder(tmp_path_factory, examples=TWO_TERM_ROWS)


@pytest.fixture(scope="module")
def judged(tmp_path_factory):
    earlier_ts = datetime(2025, 3, 3)
    later_ts = datetime(2025, 3, 4)
    predictions = [
        (1, 1, 1, "a", 0.9, later_ts),
        (2, 1, 1, "b", 1.0, earlier_ts),
        (3, 1, 2, "b", None, earlier_ts),
        (4, 1, 3, "a", 0.5, earlier_ts),
        (5, 1, 3, "b", 0.6, earlier_ts),
        (6, 1, 4, "b", 0.7, earlier_ts),
        (7, 1, 6, "a", 0.8, earlier_ts),
    ]
    runs = [
        (1, "svm", "shallow", "none", 1.5, 10),
        (2, "idle", "shallow", "none", None, None),
    ]
    return create_table_folder(
        tmp_path_factory,
        examples=EVALUATION_ROWS,
        predictions=predictions,
        model_runs=runs,
    )


def parametrize_queries(expected):
    return pytest.mark.parametrize(
        ("query", "rows"), expected.items(), ids=[query.__name__ for query in expected]
    )


@parametrize_queries(
    {
        cleaning.filter_label: [DIRTY_ROWS[1]],
        cleaning.drop_blank: [*DIRTY_ROWS[:3], *DIRTY_ROWS[5:]],
        cleaning.filter_length: [
            (*DIRTY_ROWS[0], 20),
            (*DIRTY_ROWS[1], 25),
            (*DIRTY_ROWS[6], 15),
        ],
        cleaning.text_length: [
            (1, 20),
            (2, 25),
            (3, 2),
            (4, None),
            (5, 2),
            (6, 301),
            (7, 15),
        ],
        cleaning.clean_extended: [
            (1, "train", "i am so glad, really!", "joy", 0, 0),
            (2, "train", "i do not like the *** day.", "surprise", 1, 1),
            (7, "test", "e\u0301 fifteen 😊 ok.", "joy", 0, 0),
        ],
        profiling.class_counts: [
            ("test", "Surprise", 1, 1),
            ("test", "joy", 2, 1),
            ("train", "joy", 1, 3),
            ("train", "surprise", 2, 1),
        ],
        profiling.class_balance: [
            ("test", "Surprise", 1, 1 / 2, 1 / 6, 1 / 3, 1.0),
            ("test", "joy", 1, 1 / 2, 2 / 3, -1 / 6, 1.0),
            ("train", "joy", 3, 3 / 4, 2 / 3, 1 / 12, 3.0),
            ("train", "surprise", 1, 1 / 4, 1 / 6, 1 / 12, 3.0),
        ],
        profiling.text_defect_report: [
            ("test", 2, 0, 0, 2, 2, 0, 0),
            ("train", 5, 2, 1, 2, 2, 1, 2),
        ],
        profiling.profanity_by_class: [
            ("joy", 3, 0, 0, 0.0, 0.0),
            ("surprise", 1, 1, 1, 1.0, 4.0),
        ],
        profiling.cleaned_class_profile: [
            ("test", "joy", 1, 15.0, 15.0, 15.0, 15.0),
            ("train", "joy", 1, 21.0, 21.0, 21.0, 21.0),
            ("train", "surprise", 1, 26.0, 26.0, 26.0, 26.0),
        ],
        profiling.cleaning_impact: [
            ("test", "Surprise", 1, 0, 0, 1, 0, 0.5, 0.0, 301.0, None),
            ("test", "joy", 1, 0, 0, 0, 1, 0.5, 1.0, 15.0, 15.0),
            ("train", None, 1, 1, 0, 0, 0, 0.2, 0.0, 2.0, None),
            ("train", "joy", 3, 1, 1, 0, 1, 0.6, 0.5, 11.0, 21.0),
            ("train", "surprise", 1, 0, 0, 0, 1, 0.2, 0.5, 25.0, 26.0),
        ],
        profiling.sparsity_by_step: [
            (0, 10, 10, 10),
            (1, 10, 10, 10),
            (2, 12, 12, 12),
            (3, 12, 11, 10),
            (4, 12, 11, 10),
            (5, 13, 12, 11),
        ],
    }
)
def test_cleaning_and_profiling_queries(spark, dirty, query, rows):
    assert_same_rows(collect_sorted_tuples(query(spark, dirty)), rows)


def test_reports_changes_per_cleaning_step(spark, dirty):
    assert collect_sorted_tuples(
        profiling.cleaning_step_changes(spark, dirty)
        .where("split = 'train'")
        .drop("split")
    ) == [
        (1, "repair_contractions", 5, 2, 51),
        (2, "expand_contractions", 5, 2, 53),
        (3, "lowercase", 5, 1, 53),
        (4, "squeeze_whitespace", 5, 2, 50),
        (5, "tidy_punctuation", 5, 1, 49),
        (6, "drop_blank", 5, 2, 49),
        (7, "filter_length", 3, 1, 47),
    ]


def test_cleaned_histogram_uses_same_bins_for_raw_lengths(spark, dirty):
    bins = collect_sorted_tuples(profiling.cleaned_length_histogram(spark, dirty))
    expected_nonempty_bins = [
        ("test", 15, 15.0, 15 + 1 / 30, 1, 1),
        ("train", 0, 21.0, 21 + 1 / 6, 1, 0),
        ("train", 24, 25.0, 25 + 1 / 6, 0, 1),
        ("train", 29, 26 - 1 / 6, 26.0, 1, 0),
    ]
    assert len(bins) == 60
    assert_same_rows(
        [row for row in bins if row[-2:] != (0, 0)], expected_nonempty_bins
    )


def test_repair_rule_hits_includes_unmatched_rules(spark, dirty):
    hits = sorted(collect_sorted_tuples(profiling.repair_rule_hits(spark, dirty)))
    assert hits[:2] == [(1, "I'm", 1, 1), (2, "don't", 1, 1)]
    assert [(row[0], *row[2:]) for row in hits[2:]] == [
        (rule_no, 0, 0) for rule_no in range(3, 13)
    ]


def test_length_sweep_drops_extra_rows_only_at_highest_min_length(spark, dirty):
    expected = [
        (
            emotion,
            min_length,
            max_length,
            n_rows,
            int(min_length < 30),
            (min_length < 30) / n_rows,
        )
        for emotion, n_rows in (("joy", 3), ("surprise", 1))
        for min_length in (3, 10, 15, 20, 30)
        for max_length in (150, 200, 300, 500)
    ]
    assert_same_rows(
        collect_sorted_tuples(profiling.length_bound_sweep(spark, dirty)), expected
    )


@parametrize_queries(
    {
        features.vocabulary_coverage: [
            ("test", 3, 4, 2, 0.5, 2, 1),
            ("train", 3, 3, 3, 1.0, 0, 0),
        ],
        models.naive_bayes: [
            (4, "test", "a", "b", 4 / 7),
            (5, "test", None, "a", 9 / 11),
            (6, "test", "b", "a", 2 / 3),
        ],
        models.top_terms_per_class: [
            ("a", 1, "aa", log(9 / 4) / 2, 2),
            ("a", 2, "bb", log(3 / 8) / 2, 0),
            ("b", 1, "bb", log(8 / 3) / 2, 1),
            ("b", 2, "aa", log(4 / 9) / 2, 0),
        ],
        models.linear_attributions: [
            (4, 1, "b", "bb", log(8 / 3) / 3),
            (5, 1, "a", "aa", log(9 / 4) / 6),
        ],
    }
)
def test_naive_bayes_predictions_and_attributions(spark, two_terms, query, rows):
    assert_same_rows(collect_sorted_tuples(query(spark, two_terms)), rows)


@parametrize_queries(
    {
        evaluation.compare_models: [
            (1, "svm", 1.5, 10, 4, 0.8, 0.5, 0.5),
            (2, "idle", None, None, 0, 0.0, None, None),
        ],
        evaluation.confident_errors: [
            (1, "a", 1, 3, "b", 0.6, "z" * 49),
            (1, "a", 2, 2, "b", None, "y" * 15),
        ],
        evaluation.confusion_matrix: [
            (1, "test", "a", "a", 1, 1 / 3),
            (1, "test", "a", "b", 2, 2 / 3),
            (1, "test", "b", "b", 1, 1.0),
        ],
        evaluation.metrics_by_length: [(1, 0, 2, 1.0, 1.0), (1, 15, 2, 0.0, 0.0)],
    }
)
def test_evaluation_queries_on_logged_predictions(spark, judged, query, rows):
    assert_same_rows(collect_sorted_tuples(query(spark, judged)), rows)
