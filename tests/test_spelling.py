"""Tests for detecting missing lexicon entries. The misspelt texts are synthetic test data."""

from labelmill.operators import spelling
from labelmill.operators.cleaning import Cleaner
from labelmill.plans.profiling import suggest_typo_fixes
from tests.support import create_df, read_stored_rows, texts, collect_sorted_tuples


def test_counts_unrepaired_contractions(spark):
    contractions_df = create_df(
        spark, [("isn't",), ("didn't",), ("don't",), ("it's",)], "contraction string"
    )
    df = texts(spark, ["it isnt, it Isnt", "i didn t and dont", "isn't its own", None])
    assert collect_sorted_tuples(
        spelling.missed_contractions(df, contractions_df, Cleaner())
    ) == [
        ("didn t", "didn't", 1, 1, False),
        ("isnt", "isn't", 2, 1, False),
        ("its", "it's", 1, 1, True),
    ]


def test_suggests_fixes_for_rare_misspellings_of_common_words(spark):
    df = texts(
        spark,
        ["I feel happy"] * 20 + ["hapy happpy hpapy ifeel hippy", "fel fel", None],
    )
    assert collect_sorted_tuples(
        spelling.suggest_typo_fixes(df).select("misspelling", "correction")
    ) == [
        ("happpy", "happy"),
        ("hapy", "happy"),
        ("hpapy", "happy"),
        ("ifeel", "i feel"),
    ]


def test_suggestions_agree_with_curated_lexicon(spark, tables):
    known_fixes = {
        row["misspelling"]: row["correction"]
        for row in read_stored_rows(tables, "typo_fixes")
    }
    suggestions = suggest_typo_fixes(spark, tables).collect()
    matches = [
        known_fixes[row.misspelling] == row.correction
        for row in suggestions
        if row.misspelling in known_fixes
    ]
    assert len(matches) > len(suggestions) / 2
    assert sum(matches) > 0.9 * len(matches)
