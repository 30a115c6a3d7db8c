"""Tests for TF-IDF features and term sketches."""

import math
import re
from collections import Counter
from unittest.mock import patch

import pytest

from labelmill.functions.terms import terms
from labelmill.operators import sketches
from labelmill.operators.vocabulary import Vocabulary, term_weights, top_terms
from labelmill.plans import features
from labelmill.sources.tables import read_table, read_texts
from tests import brute_force
from tests.support import (
    create_df,
    physical_plan,
    physical_plan,
    read_stored_rows,
    texts,
    collect_sorted_tuples,
)


def term_counts(tables_dir, split):
    rows = read_stored_rows(tables_dir, "examples")
    return brute_force.term_counts(row["text"] for row in rows if row["split"] == split)


def test_terms_are_ranked_by_count_then_alphabetically(spark):
    top_terms_df = top_terms(texts(spark, ["aa bb", "AA, a cc", "aa aa", None]), size=4)
    assert sorted(
        top_terms_df.drop("idf").collect(), key=lambda row: row.term_rank
    ) == [
        ("aa", 1, 4, 3),
        ("aa aa", 2, 1, 1),
        ("aa bb", 3, 1, 1),
        ("aa cc", 4, 1, 1),
    ]


def test_batched_term_counts_match_column_function(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    all_ascii_text = " ".join(f"Ab{chr(code)}cD" for code in range(128))
    values = [
        None,
        "",
        "a ?",
        "solo",
        all_ascii_text,
        "É é2 ÉÉ—ab\u00a0cd",
        "İstanbul ΟΔΟΣ 😊 中文 中",
        "ab cd ab cd",
        None,
    ]
    df = texts(spark, values).coalesce(1)
    terms_per_doc = [row[0] for row in df.select(terms(df.text)).collect()]
    expected = [
        (term, n, sum(term in doc_terms for doc_terms in terms_per_doc))
        for term, n in Counter(sum(terms_per_doc, [])).items()
    ]
    assert sorted(
        top_terms(df).select("term", "term_count", "doc_freq").collect()
    ) == sorted(expected)


def test_most_rare_terms_are_pruned_before_aggregation(spark):
    df = texts(spark, ["aa bb"] * 500 + [f"rare{i}" for i in range(5_000)]).coalesce(2)
    with patch.object(
        type(df), "groupBy", autospec=True, side_effect=type(df).groupBy
    ) as group_by_spy:
        actual = sorted(top_terms(df, size=3).drop("idf").collect())
    assert actual == [("aa", 1, 500, 500), ("aa bb", 2, 500, 500), ("bb", 3, 500, 500)]
    assert max(call.args[0].count() for call in group_by_spy.call_args_list) < 1_000


def test_ranking_is_exact_for_near_uniform_counts(spark):
    words = [f"w{i * i}" for i in range(3_000)]
    top_terms_df = top_terms(texts(spark, words + words[-2:]), size=6).orderBy(
        "term_rank"
    )
    assert [row.term for row in top_terms_df.collect()] == words[-2:] + sorted(words)[
        :4
    ]


def test_term_weights_are_l2_normalised_tfidf(spark):
    vocabulary = Vocabulary.fit(texts(spark, ["aa bb", "aa cc", "aa dd", "aa bb"]))
    idf = dict(zip(vocabulary.terms, vocabulary.idf))
    assert len(idf) == 7
    assert [idf["aa"], idf["bb"], idf["cc"]] == pytest.approx([1.0, 1.510826, 1.916291])
    weights_df = term_weights(
        texts(spark, ["bb bb new aa", "new", None]), vocabulary, "id"
    )
    norm = math.hypot(1, 2 * idf["bb"])
    assert collect_sorted_tuples(weights_df) == [
        (0, "aa", pytest.approx(1 / norm)),
        (0, "bb", pytest.approx(2 * idf["bb"] / norm)),
    ]


def test_vectorisation_does_not_shuffle(spark, small_tables, capsys):
    examples_df = read_table(spark, small_tables, "examples")
    plan = physical_plan(
        term_weights(examples_df, Vocabulary.fit(examples_df, size=50)), capsys
    )
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_distinct_terms_are_estimated_within_five_percent(spark, tables):
    rows = features.approx_distinct_terms(spark, tables).collect()
    assert len(rows) == 6
    for split, ngram_size, n_occurrences, estimate in rows:
        counts = [
            n
            for term, n in term_counts(tables, split).items()
            if len(term.split()) == ngram_size
        ]
        assert n_occurrences == sum(counts)
        assert estimate == pytest.approx(len(counts), rel=0.05)


@pytest.mark.parametrize(("size", "error"), [(1_000, 1e-5), (50, 1e-3)])
def test_approx_top_terms_are_within_error_bound(spark, tables, size, error):
    exact_counts = term_counts(tables, "train")
    train_df = read_texts(spark, tables, "examples").where("split = 'train'")
    rows = sorted(sketches.approx_top_terms(train_df, size, error).collect())
    error_bound = math.ceil(exact_counts.total() * error)
    assert [row.term_rank for row in rows] == list(range(1, size + 1))
    assert rows == sorted(rows, key=lambda row: (-row.approx_count, row.term))
    assert all(row.total_terms == exact_counts.total() for row in rows)
    assert all(
        abs(row.approx_count - exact_counts[row.term]) <= error_bound for row in rows
    )
    min_returned_count = min(exact_counts.pop(row.term) for row in rows)
    assert max(exact_counts.values()) <= min_returned_count + 2 * error_bound


def test_approx_top_terms_fills_long_tail_ranks_from_bounded_candidate_set(
    spark, capsys
):
    exact_counts = {"common": 5_000} | {f"rare{i:04}": 1 + i % 3 for i in range(5_000)}
    top_terms_df = sketches.approx_top_terms(
        texts(spark, Counter(exact_counts).elements()), size=5, error=0.1
    )
    rows = collect_sorted_tuples(top_terms_df)
    assert [row[0] for row in rows] == [1, 2, 3, 4, 5] and len(
        {row[1] for row in rows}
    ) == 5
    assert rows[0][1] == "common" and abs(rows[0][2] - 5_000) <= 1_500
    assert all(
        count == exact_counts[term] == 3 and total == 14_999
        for _, term, count, total in rows[1:]
    )
    assert re.search(r"Filter \(+xxhash64\(term", physical_plan(top_terms_df, capsys))


def test_approx_top_terms_returns_all_terms_when_below_limit(spark):
    assert collect_sorted_tuples(
        sketches.approx_top_terms(texts(spark, ["aa", "bb", "aa"]))
    ) == [(1, "aa", 2, 3), (2, "bb", 1, 3)]


def test_sketches_of_texts_without_terms_are_empty(spark):
    df = create_df(
        spark, [("train", None), ("train", "a !")], "split string, text string"
    )
    assert collect_sorted_tuples(sketches.approx_distinct_terms(df)) == [
        ("train", 1, 0, 0),
        ("train", 2, 0, 0),
    ]
    assert sketches.approx_top_terms(df).collect() == []
