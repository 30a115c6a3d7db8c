"""Tests for weakly supervised toxicity scoring. The abusive texts and words are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from labelmill.llm import queries
from labelmill.llm.label_model import fit_label_model
from labelmill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from labelmill.llm.voters import (
    LEXICONS,
    PATTERNS,
    LabelingFunctions,
    mine_toxic_stem_variants,
)
from labelmill.llm.words import plain_stems
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import create_df, read_stored_rows, collect_sorted_tuples

SYNTHETIC_TOXIC_WORDS = "zorg blat grux fnid quop snerk vrang plonx drizt womp".split()


def generate_toxic_text(seed, vocabulary, n_words=80):
    rng = random.Random(seed)
    words = [*generate_text(seed, n_words).split(), *rng.sample(vocabulary, 4)]
    rng.shuffle(words)
    return " ".join(words)


def test_each_labeling_function_sets_its_own_bit():
    labeling_functions = LabelingFunctions(LEXICONS, PATTERNS)
    votes = labeling_functions.votes(
        pa.array(
            [
                "You are an IDIOT.",
                "oh sh*t, shut up",
                "a classic assessment of scunthorpe",
                "",
            ]
        )
    )
    names = [
        [
            name
            for bit, name in enumerate(labeling_functions.names)
            if bitmask >> bit & 1
        ]
        for bitmask in votes
    ]
    assert names == [
        ["insults", "name_calling"],
        ["dismissal", "masked_profanity"],
        [],
        [],
    ]


def test_label_model_recovers_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    rates = np.array([[0.02, 0.05, 0.01, 0.03, 0.10], [0.7, 0.6, 0.4, 0.8, 0.5]])
    is_toxic = rng.random(200_000) < 0.15
    votes = rng.random((len(is_toxic), 5)) < rates[is_toxic.astype(int)]
    correlated_votes = votes[:, 4] ^ (rng.random(len(votes)) < 0.01)
    patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]) @ (1 << np.arange(6)),
        return_counts=True,
    )

    model = fit_label_model(patterns, counts, np.zeros((2, len(patterns))), 6)
    assert model.dependencies == ((4, 5),)
    assert model.prior[1] == pytest.approx(0.15, abs=0.01)
    assert model.vote_rates[:, :5, 1] == pytest.approx(rates, abs=0.015)
    assert model.accuracies[:5] == pytest.approx(
        [is_toxic[vote_mask].mean() for vote_mask in votes.T], abs=0.015
    )
    assert model.correlations[4, 5] > 0.9 > 0.05 > abs(model.correlations[0, 1])
    correlated_posterior, independent_posterior = model.posterior(
        np.array([0b110000, 0b001001])
    )
    assert correlated_posterior < 0.05 and independent_posterior > 0.9


def test_classifier_learns_words_not_covered_by_labeling_functions(spark):
    lexicon_words = [word for lexicon in LEXICONS.values() for word in lexicon[:3]]
    texts = [
        f"{generate_toxic_text(seed, lexicon_words)} {generate_toxic_text(seed, SYNTHETIC_TOXIC_WORDS, 0)}"
        for seed in range(60)
    ]
    model = fit_toxicity(
        create_documents_df(
            spark, texts + [generate_text(seed, 80) for seed in range(100, 500)]
        )
    )
    eval_df = create_documents_df(
        spark,
        [
            generate_text(900, 80),
            generate_toxic_text(901, SYNTHETIC_TOXIC_WORDS),
            texts[0],
        ],
    )
    clean_score, out_of_lexicon_score, toxic_score = (
        row.score for row in sorted(score_toxicity(eval_df, model).collect())
    )
    assert not set(SYNTHETIC_TOXIC_WORDS) & set(model.voters.words)
    assert (
        clean_score < 0.02
        and out_of_lexicon_score > 10 * clean_score
        and toxic_score > 0.9
    )


def test_stems_are_truncated_by_characters_not_bytes():
    stems = plain_stems(pa.array(["Größenwahn, ok", "", "éééééé😊日本語のテキスト"]))
    assert stems.hashes.lengths.tolist() == [2, 0, 2]
    assert stems.spellings(range(4)).to_pylist() == [
        "größe",
        "ok",
        "ééééé",
        "日本語のテ",
    ]


def test_stem_mining_adds_unlabelled_variants_unless_labelled_clean(spark):
    toxic_rows = [
        (f"one two zorgl{suffix}", True) for suffix in ("a", "en", "ich", "os", "ez")
    ]
    clean_rows = [(f"one two {seed}", False) for seed in range(20)] + [
        ("one zorglade", False)
    ]
    unlabelled_df = create_documents_df(
        spark, ["zorglum zorglade", "Zorglum! zorglade", "zorglix zorglix", "two"]
    )
    assert mine_toxic_stem_variants(
        create_df(spark, toxic_rows + clean_rows, "text string, toxic boolean"),
        unlabelled_df,
        10,
    ) == ["zorglum"]


@pytest.fixture(scope="module")
def model(spark, odd_docs):
    texts = [
        (
            generate_toxic_text(seed, SYNTHETIC_TOXIC_WORDS)
            if seed % 8 == 0
            else generate_text(seed, 80)
        )
        for seed in range(100, 900)
    ]
    docs_df = create_documents_df(spark, texts).withColumn(
        "doc_id", F.col("doc_id") + 100
    )
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(100, 500)]
    labels += [(104, 0), (105, 0), (None, 1), (106, None), (10**6, 1), (2, 0)]
    corpus_df = docs_df.unionByName(odd_docs, allowMissingColumns=True)
    return fit_toxicity(
        corpus_df,
        create_df(spark, labels, "doc_id long, toxic int"),
        max_training_rows=600,
    )


def test_labels_extend_labeling_functions_to_another_language(spark, model):
    assert set(SYNTHETIC_TOXIC_WORDS) & set(model.voters.words)
    texts = [generate_toxic_text(seed, SYNTHETIC_TOXIC_WORDS) for seed in range(20)] + [
        generate_text(seed, 80) for seed in range(20)
    ]
    texts.append(f"{generate_text(1, 5_000)} {' '.join(SYNTHETIC_TOXIC_WORDS * 5)}")
    assert sorted(
        row.doc_id
        for row in drop_toxic(create_documents_df(spark, texts), model).collect()
    ) == list(range(20, 40))


def test_edge_case_rows_are_not_flagged_as_toxic(odd_docs, model):
    scores = [row.score for row in score_toxicity(odd_docs, model).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= score < 0.7 for score in scores)
    assert collect_sorted_tuples(drop_toxic(odd_docs, model)) == collect_sorted_tuples(
        odd_docs
    )


def test_empty_training_set_produces_neutral_scores(spark, no_docs):
    untrained_model = fit_toxicity(no_docs)
    assert score_toxicity(no_docs, untrained_model).isEmpty()
    assert collect_sorted_tuples(
        score_toxicity(create_documents_df(spark, ["word"]), untrained_model)
    ) == [(0, 0.5)]


def test_toxicity_scores_query_has_high_f1_on_held_out_documents(spark, tables):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(tables, "labels")
    }
    rows = queries.toxicity_scores(spark, tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        2 * true_positives / (2 * true_positives + false_negatives + false_positives)
        > 0.85
    )
