"""Tests for benchmark decontamination, checked against greedy string tiling of every document-item pair."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelmill.llm import decontamination, queries
from labelmill.llm.decontamination import drop_contaminated, find_benchmark_items
from labelmill.llm.string_tiling import greedy_tiles
from tests.llm.corpora import (
    LONG_TEXT,
    replace_random_words,
    create_documents_df,
    generate_text,
)
from tests.support import create_df, read_stored_rows, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def reference_tiling(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(i, j):
        return sum(
            1
            for _ in itertools.takewhile(
                lambda pair: pair[0] == pair[1], zip(pattern[i:], text[j:])
            )
        )

    while pattern and text:
        positions = itertools.product(range(len(pattern)), range(len(text)))
        i, j = max(
            positions,
            key=lambda pos: pattern[pos[0]] == text[pos[1]] and match_length(*pos),
        )
        if (length := match_length(i, j)) < min_match:
            break
        tiles.append((i, j, length))
        pattern[i : i + length], text[j : j + length] = ["<marked>"] * length, [
            "<taken>"
        ] * length
    return tiles


@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
@settings(deadline=None, max_examples=300)
def test_running_karp_rabin_tiling_matches_brute_force(pattern, text, min_match):
    actual = greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert actual == reference_tiling(pattern, text, min_match)


@pytest.mark.parametrize(
    "filter_slots", [1 << 22, 2], ids=["roomy filter", "saturated filter"]
)
def test_find_benchmark_items_matches_all_pairs_tiling(
    spark, monkeypatch, filter_slots
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_SLOTS", filter_slots)
    rng = random.Random(0)
    common_prefix = generate_text(0, 11)
    items = [
        f"{common_prefix} {generate_text(seed, 5 + 3 * seed)}" for seed in range(1, 9)
    ]
    texts = []
    for seed in range(60):
        words = replace_random_words(rng.choice(items), seed, seed % 7).split()[
            rng.randrange(8) :
        ]
        split_at = rng.randrange(len(words))
        texts.append(
            " ".join(
                [
                    generate_text(100 + seed, 5),
                    *words[split_at:],
                    generate_text(200 + seed, seed % 3),
                    *words[:split_at],
                ]
            )
        )

    expected = {}
    for (doc_id, text), (item_id, item) in itertools.product(
        enumerate(texts), enumerate(items)
    ):
        tiles = reference_tiling(item.split(), text.split(), 5)
        if (coverage := sum(length for *_, length in tiles) / len(item.split())) >= 0.5:
            expected[doc_id, item_id] = coverage, tiles
    rows = find_benchmark_items(
        create_documents_df(spark, texts),
        create_df(spark, enumerate(items), ITEMS_SCHEMA),
    ).collect()
    assert {
        (row.doc_id, m.item_id): (m.coverage, m.tiles)
        for row in rows
        for m in row.matches
    } == expected
    assert 10 < sum(row.contaminated for row in rows) < 55


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    uppercase_text = generate_text(6, 30, "bb").upper().replace(" ", " – ")
    items = [
        (1, LONG_TEXT[-200:]),
        (None, uppercase_text),
        (None, uppercase_text),
        (3, None),
        (4, ""),
        (5, "Ka"),
        (6, generate_text(77, 20)),
    ]
    benchmark = create_df(spark, items, ITEMS_SCHEMA)
    result = find_benchmark_items(odd_docs, benchmark)
    assert result.count() == odd_docs.count()
    flagged = result.where("contaminated").select("doc_id", "matches.item_id")
    assert collect_sorted_tuples(flagged) == [
        (5, [1]),
        (6, [None]),
        (6, [None]),
        (7, [None]),
    ]
    clean_docs = odd_docs.where("doc_id IS NULL OR doc_id NOT IN (5, 6, 7)")
    assert collect_sorted_tuples(
        drop_contaminated(odd_docs, benchmark)
    ) == collect_sorted_tuples(clean_docs)


def test_handles_empty_input(spark, no_docs):
    assert find_benchmark_items(
        no_docs, create_df(spark, [(1, generate_text(1, 20))], ITEMS_SCHEMA)
    ).isEmpty()
    assert collect_sorted_tuples(
        find_benchmark_items(
            create_documents_df(spark, [generate_text(1, 20)]),
            create_df(spark, [], ITEMS_SCHEMA),
        )
    ) == [(0, False, [])]


def test_query_flags_documents_containing_benchmark_items(spark, tables):
    items = [row["text"] for row in read_stored_rows(tables, "benchmark")]
    docs = read_stored_rows(tables, "documents")
    expected_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    rows = queries.benchmark_leaks(spark, tables).collect()
    assert len(rows) == len(docs)
    assert (
        expected_ids
        and {row.doc_id for row in rows if row.contaminated} == expected_ids
    )
