"""Tests for near-duplicate vector detection, checked against a brute-force all-pairs comparison."""

import numpy as np
from pyspark.sql import functions as F

from labelmill.llm import queries, queries_sql, tiles
from labelmill.llm.batches import Ragged
from labelmill.llm.embeddings import find_duplicate_vectors, quantise
from tests.llm.corpora import assert_equals_sql, reference_connected_components
from tests.support import create_df, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def test_quantised_dot_products_stay_within_error_bound():
    vectors = np.random.default_rng(0).standard_cauchy((300, 12))
    codes, scales, errors = quantise(Ragged.of_rows(list(vectors), float))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    dequantised = codes.values.reshape(300, 12) * scales[:, None]
    assert (
        np.abs(unit_vectors @ unit_vectors.T - dequantised @ dequantised.T)
        <= np.outer(1 + errors, 1 + errors) - 1 + 1e-12
    ).all()


def test_duplicates_across_blocks_match_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(tiles, "PATCH_ROWS", 7)
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(12, 16))[rng.integers(12, size=400)]
        + rng.normal(size=(400, 16)) * 0.33
    )
    vectors[250:] = vectors[0]
    labels = (np.arange(400) % 5 == 0).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(400, dtype=bool)
    )
    roots = reference_connected_components(range(400), np.argwhere(adjacency).tolist())

    df = create_df(
        spark, zip(range(400), vectors.tolist(), labels.tolist()), VECTORS_SCHEMA
    )
    result = find_duplicate_vectors(df, 0.93, "label", min_block_size=30)
    assert sorted(collect_sorted_tuples(result)) == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_handles_edge_case_rows_and_pairs_within_quantisation_error_of_threshold(spark):
    def vector_with_cosine(cosine):
        return [cosine, (1 - cosine**2) ** 0.5]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [(20 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(40, [1.0, 0.0], None), (41, [1.0, 0.0], None), (42, [1.0, 0.0, 0.0], 0)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (1, [1e300, 0.0], 0),
        (2, [3e-300, 0.0], 0),
        (2, [3e-300, 0.0], 0),
        (None, vector_with_cosine(0.93 + 1e-9), 0),
    ]
    rows += [(5, [1.0, 0.0], 1), (6, vector_with_cosine(0.93 - 1e-9), 1)]
    duplicates = [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    singletons += [(5, 0, 5, True), (6, 0, 6, True)]

    df = create_df(spark, rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(["group", "node", "vector", "kept"], F.lit("x"))
    )
    assert sorted(
        collect_sorted_tuples(find_duplicate_vectors(df, 0.93, "label")), key=repr
    ) == sorted(singletons + duplicates, key=repr)


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_vectors(create_df(spark, [], VECTORS_SCHEMA), 0.93).isEmpty()


def test_query_matches_reference_sql(spark, tables):
    assert_equals_sql(
        queries.similar_embeddings(spark, tables),
        queries_sql.SIMILAR_EMBEDDINGS,
        tables,
        "embeddings",
    )
