"""Tests comparing local surrogate weights with a least-squares fit over all word-deletion variants."""

import math
import re
from collections import Counter, defaultdict
from itertools import compress, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelmill.jobs.inference import train_naive_bayes
from labelmill.operators import deletions
from labelmill.operators.linear_model import LinearModel, TextClassifier
from labelmill.operators.surrogates import surrogate_weights
from labelmill.operators.vocabulary import Vocabulary
from labelmill.plans import cleaning, models
from labelmill.plans.side_tables import load_default_cleaner
from labelmill.sources.tables import read_texts
from tests.support import physical_plan, texts, collect_sorted_tuples, write_table


def glad_or_not(df):
    """Score with a nonlinear stub classifier: "glad" adds 0.4 to P(joy) unless "not" is also present."""
    has_word = {word: F.col("text").rlike(rf"\b{word}\b") for word in ("glad", "not")}
    joy_prob = F.when(has_word["glad"] & ~has_word["not"], 0.9).otherwise(0.5)
    return df.withColumn(
        "probabilities",
        F.create_map(F.lit("joy"), joy_prob, F.lit("fear"), 1 - joy_prob),
    )


def reference_weights(text, score_fn):
    words = list(dict.fromkeys(re.findall(r"\w+", text)))
    masks = np.array(list(product([0, 1], repeat=len(words))))

    def build_variant(mask):
        retained_words = set(compress(words, mask))
        return re.sub(
            r"\w+", lambda match: match[0] if match[0] in retained_words else "", text
        )

    def sample_weight(size):
        return math.exp(-8 * (1 - math.sqrt(size / len(words))) ** 2) / math.comb(
            len(words), size
        )

    sqrt_weights = np.sqrt([sample_weight(size) for size in masks.sum(axis=1)])
    scores = np.array([score_fn(build_variant(mask)) for mask in masks])
    coefficients = np.linalg.lstsq(
        np.insert(masks, 0, 1, axis=1) * sqrt_weights[:, None],
        scores * sqrt_weights,
        rcond=None,
    )[0]
    return dict(zip(words, coefficients[1:]))


def reference_predict_proba(classifier):
    term_index = {term: i for i, term in enumerate(classifier.vocabulary.terms)}

    def predict_proba(text):
        words = re.findall(r"\w\w+", text)
        counts = Counter(
            term_index[term]
            for term in [*words, *map(" ".join, zip(words, words[1:]))]
            if term in term_index
        )
        vector = classifier.vocabulary.idf[list(counts)] * list(counts.values())
        scores = (
            classifier.model.coefficients[:, list(counts)]
            @ vector
            / (math.hypot(*vector) or 1)
        )
        exp_logits = np.exp(scores + classifier.model.intercepts)
        return dict(zip(classifier.model.classes, exp_logits / exp_logits.sum()))

    return predict_proba


def group_weights_by_example(weights_df):
    grouped = defaultdict(dict)
    for key, word, predicted, weight in weights_df.collect():
        assert word not in grouped[key, predicted] and math.isfinite(weight)
        grouped[key, predicted][word] = weight
    return grouped


def test_short_text_weights_are_exact_for_nonlinear_classifier(spark):
    values = ["so glad, so_so glad 😊 é2", "not glad!", "glad", "?! 😊", "", None]
    actual = group_weights_by_example(
        surrogate_weights(texts(spark, values), glad_or_not, key_col="id")
    )

    def predict_joy(text):
        return 0.9 if "glad" in text and "not" not in text else 0.5

    assert actual == {
        (0, "joy"): pytest.approx(
            {"so": 0, "glad": 0.4, "so_so": 0, "é2": 0}, abs=1e-9
        ),
        (1, "fear"): pytest.approx(
            reference_weights(values[1], lambda text: 1 - predict_joy(text))
        ),
        (2, "joy"): pytest.approx({"glad": 0.4}),
    }


def test_long_text_weights_are_deterministic_and_variants_are_not_shuffled(
    spark, capsys
):
    values = [
        " ".join(["glad", *(f"w{i}" for i in range(size))]) for size in (8, 9, 40, 600)
    ]
    weights_df = surrogate_weights(texts(spark, values), glad_or_not, key_col="id")
    plan_steps = re.findall(
        "Exchange|MapInArrow|delete_words", physical_plan(weights_df, capsys)
    )
    assert plan_steps == ["Exchange", "MapInArrow", "delete_words", "Exchange"]
    rows = collect_sorted_tuples(weights_df)
    assert len(rows) == 9 + 10 + 41 + 601
    assert all(
        weight == pytest.approx(0.4 * (word == "glad"), abs=1e-6)
        for _, word, _, weight in rows
    )
    assert (
        collect_sorted_tuples(
            surrogate_weights(
                texts(spark, values).repartition(3), glad_or_not, key_col="id"
            )
        )
        == rows
    )


def test_weights_are_unchanged_when_classifier_reorders_variants(spark):
    texts_df = texts(spark, ["not glad at all", "glad a b c d e f g h i j, not k"])
    reordered_df = surrogate_weights(
        texts_df, lambda df: glad_or_not(df.repartition(3)), key_col="id"
    )
    assert collect_sorted_tuples(reordered_df) == collect_sorted_tuples(
        surrogate_weights(texts_df, glad_or_not, key_col="id")
    )


def test_sampled_weights_approximate_exact_weights(spark, tables):
    classifier = train_naive_bayes(
        read_texts(spark, tables, "examples"), load_default_cleaner(spark, tables)
    )
    predict_proba = reference_predict_proba(classifier)
    test_texts = dict(
        cleaning.clean_table(spark, tables)
        .where("split = 'test'")
        .select("example_id", "text")
        .collect()
    )
    actual = group_weights_by_example(models.local_surrogate_weights(spark, tables))
    words_by_id = {
        key: set(re.findall(r"\w+", text)) for key, text in test_texts.items()
    }
    assert {key: set(weights) for (key, _), weights in actual.items()} == {
        key: words for key, words in words_by_id.items() if words
    }
    for key, predicted in actual:
        assert (
            predicted
            == max(predict_proba(test_texts[key]).items(), key=lambda item: item[1])[0]
        )
    sampled = sorted(
        pair for pair, weights in actual.items() if len(weights) in (10, 11, 12)
    )
    assert len(sampled) >= 25
    for key, predicted in sampled[:25]:
        expected = reference_weights(
            test_texts[key], lambda text: predict_proba(text)[predicted]
        )
        assert actual[key, predicted] == pytest.approx(expected, abs=0.05)


def test_deletion_scorer_matches_black_box_weights(spark, monkeypatch):
    monkeypatch.setattr(deletions, "_COUNTS_IN_MEMORY", 5_000)
    long_text = " ".join(f"w{i * i % 31}" for i in range(90))
    texts_df = texts(
        spark,
        [
            "so so glad, a so glad 😊 é2 é",
            "glad new so",
            "so so so",
            "a b",
            "?!",
            None,
            long_text,
        ],
    )
    vocabulary = Vocabulary.fit(texts_df.where("id != 1"))
    coefficients = np.random.default_rng(0).normal(size=(3, len(vocabulary.terms)))
    classifier = TextClassifier(
        vocabulary, LinearModel(["a", "b", "c"], coefficients, np.array([0, 0.3, 0.1]))
    )
    expected = group_weights_by_example(
        surrogate_weights(texts_df, classifier.with_probabilities, key_col="id")
    )
    scorer = deletions.build_deletion_scorer(classifier)
    actual = group_weights_by_example(
        surrogate_weights(
            texts_df, classifier.with_probabilities, key_col="id", deletions=scorer
        )
    )
    assert len(actual) == 5
    assert actual == {
        pair: pytest.approx(weights, abs=1e-9) for pair, weights in expected.items()
    }


def test_tfidf_variants_are_not_materialized_as_rows(spark, small_tables, capsys):
    assert "delete_words" not in physical_plan(
        models.local_surrogate_weights(spark, small_tables), capsys
    )


def test_empty_training_set_returns_no_weights(spark, tmp_path):
    write_table(
        tmp_path, "examples", [(1, "test", None, "a text that is long enough", "joy")]
    )
    write_table(tmp_path, "contraction_forms", [("don't", "do not")])
    assert models.local_surrogate_weights(spark, str(tmp_path)).collect() == []
