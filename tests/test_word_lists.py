"""Tests for lexicons and rewrite rules. The corrupted texts and profanity terms are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from labelmill.functions.contractions import ENGLISH_EXPANSIONS
from labelmill.functions.rules import RegexRule
from labelmill.operators import lexicon, rules
from labelmill.operators.cleaning import Cleaner
from tests import brute_force
from tests.awkward import generate_edge_case_texts
from tests.support import create_df, collect_ordered_by_id, read_stored_rows, texts

TYPOS = {
    "ifeel": "i feel",
    "alot": "ifeel",
    "o'clock": "$1\\",
    "i\u0307stanbul": "city",
    " ": "never",
}
RULES_SCHEMA = "rule_no long, regex string, replacement string"


@pytest.fixture(params=[lexicon.InlineLexicon, lexicon.JoinedLexicon])
def lexicon_type(request, monkeypatch):
    if request.param is lexicon.JoinedLexicon:
        monkeypatch.setattr(lexicon, "MAX_INLINE_ENTRIES", 1)
    return request.param


def test_typo_fixes_apply_once_regardless_of_lexicon_size(spark, lexicon_type):
    typo_lexicon = lexicon.load_typo_lexicon(
        create_df(spark, TYPOS.items(), "misspelling string, correction string")
    )
    values = generate_edge_case_texts(500) * 2
    corrected_df = typo_lexicon.replace(texts(spark, values), F.col("text"), "text")
    assert isinstance(typo_lexicon, lexicon_type)
    assert corrected_df.columns == ["id", "text"]
    assert collect_ordered_by_id(corrected_df, "text") == [
        value and brute_force.apply_lexicon(value, TYPOS) for value in values
    ]


def test_masks_only_whole_word_matches(spark, lexicon_type):
    terms = [("Zorx",), ("zorx",), ("blex ",), ("b*x",), ("",), (None,), ("plu",)]
    mask_lexicon = lexicon.load_mask_lexicon(create_df(spark, terms, "term string"))
    values = ["ZORX, zorx's zorxes", "blex b*x plux", None]
    masked_df = mask_lexicon.replace(texts(spark, values), F.col("text"), "text", "n")
    assert isinstance(mask_lexicon, lexicon_type)
    assert collect_ordered_by_id(masked_df, "text", "n") == [
        ("***, ***'s zorxes", 2),
        (values[1], 0),
        (None, 0),
    ]


def test_clean_until_stable_counts_passes_that_change_text(spark, lexicon_type):
    contractions_df = create_df(
        spark, ENGLISH_EXPANSIONS.items(), "contraction string, expansion string"
    )
    cleaner = Cleaner(lexicon.load_contraction_lexicon(contractions_df))
    cleaned_df = cleaner.clean_until_stable(
        texts(spark, ["DONT", "I  M very much at ease", "ok", None])
    )
    assert isinstance(cleaner.contractions, lexicon_type)
    assert collect_ordered_by_id(cleaned_df, "text", "n_passes", "kept") == [
        ("do not", 2, False),
        ("i am very much at ease", 2, True),
        ("ok", 0, False),
        ("", 0, False),
    ]


def test_clean_until_stable_stops_at_max_passes_without_convergence(spark):
    contractions_df = create_df(
        spark, [("more", "and more")], "contraction string, expansion string"
    )
    cleaned_df = Cleaner(
        lexicon.load_contraction_lexicon(contractions_df)
    ).clean_until_stable(texts(spark, ["more"]))
    assert collect_ordered_by_id(cleaned_df, "text", "n_passes") == [
        ("and " * 10 + "more", 10)
    ]


def test_builtin_contractions_cover_stored_contractions(small_tables):
    for row in read_stored_rows(small_tables, "contraction_forms"):
        assert ENGLISH_EXPANSIONS[row["contraction"]] == row["expansion"]


def apply_rules_to_text(spark, regex_rules, text):
    return (
        rules.apply_rules(texts(spark, [text]), regex_rules, F.col("text"), "text")
        .first()
        .text
    )


def test_rules_apply_in_rule_number_order(spark):
    regex_rules = rules.load_rules(
        create_df(spark, [(20, "b", "c"), (3, "a", "ab")], RULES_SCHEMA)
    )
    assert apply_rules_to_text(spark, regex_rules, "aa") == "acac"
    assert apply_rules_to_text(spark, [], "aa") == "aa"


@pytest.mark.parametrize(
    ("regex", "replacement", "text", "expected"),
    [
        ("(a)|(b)", "<$2>", "ab", "<><b>"),
        ("(a)", r"$10 $0 $ \1", "a", r"a0 $0 $ \1"),
        ("(a)" + "()" * 11, "$12", "a", "a2"),
        ("^a", "", "aa\na", "a\na"),
        ("[[a&&b]+", "-", "x[a&b]", "x-]"),
        (r"\w+", "w", "été", "w"),
    ],
)
def test_rule_syntax(spark, regex, replacement, text, expected):
    assert apply_rules_to_text(spark, [RegexRule(regex, replacement)], text) == expected


def test_loads_and_applies_large_rule_table(spark):
    rule_rows = [(i, f"^{i}$", str(i + 1)) for i in range(2_001)]
    assert (
        apply_rules_to_text(
            spark, rules.load_rules(create_df(spark, rule_rows, RULES_SCHEMA)), "0"
        )
        == "2001"
    )


def test_long_rule_list_does_not_break_query_planning(spark):
    regex_rules = [RegexRule(f"^{i}$", str(i + 1)) for i in range(400)]
    assert apply_rules_to_text(spark, regex_rules, "0") == "400"


@pytest.mark.parametrize(
    ("regex", "replacement"), [("(a", ""), ("*a", ""), ("(never)", "$2")]
)
def test_invalid_rule_fails_at_load_time(spark, regex, replacement):
    with pytest.raises(ValueError, match="Invalid rule"):
        rules.load_rules(
            create_df(spark, [(1, "a", "b"), (2, regex, replacement)], RULES_SCHEMA)
        )
