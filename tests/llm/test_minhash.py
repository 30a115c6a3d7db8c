"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import itertools

import pyarrow as pa
import pytest

from labelmill.llm import minhash as minhash_module
from labelmill.llm import queries, queries_sql
from labelmill.llm.minhash import MinHash, drop_near_duplicates, find_duplicate_groups
from tests.llm.corpora import (
    LONG_TEXT,
    assert_equals_sql,
    replace_random_words,
    create_documents_df,
    generate_text,
    reference_connected_components,
)
from tests.support import create_df, collect_sorted_tuples


def five_word_shingles(text):
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def test_matches_brute_force_when_buckets_span_many_blocks_and_components(spark):
    base = generate_text(1, 120)
    passage = generate_text(2, 60)
    near_threshold_texts = [
        replace_random_words(base, seed, 1 + seed % 4) for seed in range(150)
    ]
    edit_chain = list(
        itertools.accumulate(
            range(12),
            lambda text, seed: replace_random_words(text, seed, 2),
            initial=generate_text(3, 120),
        )
    )
    shared_passage_texts = [
        f"{passage} {generate_text(seed, 4 + seed % 12)}" for seed in range(100, 160)
    ]
    texts = [
        *near_threshold_texts,
        *reversed(edit_chain),
        *shared_passage_texts,
        *[generate_text(4, 30)] * 100,
        "A b",
        "a  B",
        "a",
    ]

    shingle_sets = list(map(five_word_shingles, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 10 * len(shingle_sets[a] & shingle_sets[b])
        >= 8 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = reference_connected_components(range(len(texts)), edges)
    assert 20 < len({expected[doc_id] for doc_id in range(150)}) < 130

    groups_df = find_duplicate_groups(
        create_documents_df(spark, texts), MinHash(block_members=16)
    )
    assert sorted(collect_sorted_tuples(groups_df)) == [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in expected.items()
    ]


def test_many_edits_of_one_document_are_grouped_without_tiling(spark, monkeypatch):
    def crossing_tiles_spy(*args):
        tiles = crossing_tiles(*args)
        tile_counts.append(tiles.count())
        return tiles

    crossing_tiles = minhash_module._crossing_tiles
    tile_counts = []
    original = generate_text(1, 104)
    monkeypatch.setattr(minhash_module, "_crossing_tiles", crossing_tiles_spy)
    groups_df = find_duplicate_groups(
        create_documents_df(
            spark,
            [
                *(replace_random_words(original, seed, 2) for seed in range(3_000)),
                original,
            ],
        )
    )
    assert collect_sorted_tuples(groups_df.groupBy("component_id").count()) == [
        (0, 3_001)
    ]
    assert tile_counts == [0]


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    words = generate_text(5, 104).split()
    shared_prefix_text = LONG_TEXT[: len(LONG_TEXT) // 2] + generate_text(6, 70_000)
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        LONG_TEXT,
        shared_prefix_text,
        LONG_TEXT + " end",
    ]
    groups_df = find_duplicate_groups(create_documents_df(spark, texts))
    assert [row.component_id for row in sorted(groups_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        3,
    ]


def test_deduplicates_edge_case_rows(spark, odd_docs):
    null_id_duplicate_df = create_df(
        spark, [(None, generate_text(1, 40))], "doc_id long, text string"
    )
    docs_df = odd_docs.unionByName(null_id_duplicate_df, allowMissingColumns=True)
    rows = find_duplicate_groups(docs_df).collect()
    assert len(rows) == docs_df.count()
    assert {(row.doc_id, row.component_id) for row in rows if not row.kept} == {
        (7, 6),
        (None, 1),
    }
    assert {row.doc_id for row in rows if row.n_shingles == 0} == {None, 2, 3, 4}

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        odd_docs.where("doc_id IS DISTINCT FROM 7").distinct()
    )


def test_empty_input_produces_no_groups(no_docs):
    assert find_duplicate_groups(no_docs).isEmpty()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_lsh_bands_meet_target_miss_rate(threshold):
    minhash = MinHash(threshold=threshold)
    assert (1 - threshold**minhash.band_size) ** minhash.n_bands <= minhash.miss_rate
    assert 0 < minhash.least_agreement <= threshold * minhash.n_hashes


def test_signatures_estimate_jaccard_similarity_without_bias():
    minhash = MinHash()
    originals = [generate_text(seed, 200) for seed in range(200)]
    texts = [
        *originals,
        *(replace_random_words(text, seed, 5) for seed, text in enumerate(originals)),
    ]
    signatures = minhash.signatures(minhash.sets(pa.array(texts)))
    shingle_sets = list(map(five_word_shingles, texts))
    similarities = [
        len(a & b) / len(a | b) for a, b in zip(shingle_sets, shingle_sets[200:])
    ]
    errors = (signatures[:200] == signatures[200:]).mean(axis=1) - similarities
    assert abs(errors.mean()) < 0.006 and errors.std() < 0.03


def test_near_duplicates_query_matches_sql(spark, tables):
    assert_equals_sql(
        queries.near_duplicates(spark, tables),
        queries_sql.NEAR_DUPLICATES,
        tables,
        "documents",
    )
