"""Tests for individual text cleaning steps. The corrupted texts are synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labelmill.functions import text as steps
from labelmill.functions.contractions import repair_contractions, repairs_needed
from labelmill.operators.lexicon import ENGLISH_CONTRACTIONS
from tests import brute_force
from tests.awkward import generate_edge_case_texts
from tests.support import collect_ordered_by_id, texts


def identity_cases(*values):
    return {value: value for value in values}


EXAMPLES = {
    repair_contractions: {
        **dict.fromkeys(["im", "i m", "Im", "I m", "i\nm", "i\xa0m"], "I'm"),
        **dict.fromkeys(["you ve", "youve", "Youve", "Yve", "Y ve"], "You've"),
        **identity_cases(
            "IM", "i  m", "him", "\xe9im", "im_", "im²", "\U0001d400im", "You ve", ""
        ),
        **identity_cases("do nt", "didn t", "isnt"),
        "im im im": "I'm I'm I'm",
        "Don t, did nt, Wont": "don't, didn't, won't",
        "e\u0301im 'cant' 😊ive": "e\u0301I'm 'can't' 😊I've",
    },
    ENGLISH_CONTRACTIONS.rewrite: {
        **dict.fromkeys(["don't", "Don't", "DON’T"], "do not"),
        **identity_cases("Sam's 'book'", "dont", "don''t", "x'don't", "don't_"),
        "we can’t, they won't": "we cannot, they will not",
        "'i'm' shouldn't've": "'I am' should not have",
    },
    steps.lowercase: {
        "Hello World!": "hello world!",
        "ÉTÉ 42 😊 ß": "été 42 😊 ß",
        "İI ΟΔΟΣ Σ": "i\u0307i οδος σ",
    },
    steps.squeeze_whitespace: {
        "  two\nlines and a tab\t  ": "two lines and a tab",
        "a\xa0\x1fb é": "a b é",
        " \u3000 ": "",
        **identity_cases("a\u200bb"),
    },
    steps.tidy_punctuation: {
        "Oh,really?Not today...": "Oh, really? Not today.",
        "what?!": "what!",
        "what!?ok": "what? ok",
        "3.14 or 1,000": "3. 14 or 1, 000",
        **identity_cases("a:b", ". . .", "a.\xa0b"),
    },
    steps.remove_punctuation: {"Sam's x_y — $5 <b>…": "Sam s x y $5 <b>", "?!": ""},
    steps.add_terminator: {
        "fine \xa0\n": "fine.",
        "well,": "well,.",
        "so…": "so….",
        **identity_cases("", " \t", "done. ", "why?", "no!\n"),
    },
}


def apply_step(spark, step, values):
    return collect_ordered_by_id(
        texts(spark, values).withColumn("text", step(F.col("text"))), "text"
    )


@pytest.mark.parametrize("step", EXAMPLES, ids=lambda step: step.__name__)
def test_step_returns_expected_output(spark, step):
    cases = {None: None, **EXAMPLES[step]}
    assert dict(zip(cases, apply_step(spark, step, cases))) == cases


def test_single_pass_repair_matches_sequential_rules(spark):
    values = [value for value in generate_edge_case_texts(3_000) if value]
    assert apply_step(spark, repair_contractions, values) == list(
        map(brute_force.repair, values)
    )


def test_repairs_are_listed_in_order(spark):
    actual = apply_step(spark, repairs_needed, ["Wont i m im", "nothing", None])
    assert actual == [["won't", "I'm", "I'm"], [], None]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aZΣé .!?;,:\t\n\xa0\u200b"), min_size=100, max_size=100))
def test_steps_are_idempotent_and_fused_step_matches_chained_steps(spark, values):
    text = F.col("text")
    idempotent_steps = (
        steps.lowercase,
        steps.squeeze_whitespace,
        steps.tidy_punctuation,
        steps.add_terminator,
    )
    invariants = [step(step(text)) == step(text) for step in idempotent_steps]
    invariants.append(
        steps.normalize_whitespace_and_punctuation(text)
        == steps.tidy_punctuation(steps.squeeze_whitespace(text))
    )
    assert (
        texts(spark, values)
        .where(F.array_contains(F.array(*invariants), False))
        .collect()
        == []
    )
