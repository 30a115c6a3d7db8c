"""Tests for Hilbert curve sharding."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from labelmill.llm import queries, sharding
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import (
    create_df,
    physical_plan,
    read_stored_rows,
    collect_sorted_tuples,
)

DIMENSIONS = ["lang", "source", "n_chars"]


def assert_shards_follow_curve_order(rows, n_shards):
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )
    for shard, shard_rows in itertools.groupby(sorted_rows, lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert 0 <= shard < n_shards and slots == list(range(len(slots)))


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, n_axes, bits):
    axes = [f"x{axis}" for axis in range(n_axes)]
    cells_df = create_df(
        spark,
        itertools.product(range(1 << bits), repeat=n_axes),
        ", ".join(f"{x} long" for x in axes),
    )
    indexed_df = sharding.with_hilbert_index(
        cells_df.withColumn("cell", F.array(*axes)), axes, bits
    )
    indexes, path = zip(*sorted(indexed_df.select("curve_index", "cell").collect()))
    assert indexes == tuple(range(1 << bits * n_axes))
    assert all(
        sum(abs(a - b) for a, b in zip(*step)) == 1 for step in itertools.pairwise(path)
    )


def test_edge_case_rows_are_each_assigned_one_shard_slot(odd_docs, capsys):
    sharded_df = sharding.assign_shards(odd_docs, DIMENSIONS, 4)
    rows = sharded_df.collect()
    assert_shards_follow_curve_order(rows, 4)
    assert sorted(Counter(row.shard for row in rows).values()) == [3, 3, 4, 4]
    assert Counter(tuple(row[:5]) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert (
        {row["key"] for row in rows} == {row["with.dot"] for row in rows} == {"extra"}
    )
    plan = physical_plan(sharded_df, capsys)
    assert not any(node in plan for node in ("Python", "Arrow", "SinglePartition"))


def test_byte_balanced_shards_split_hot_cell_and_enable_file_skipping(spark, tmp_path):
    rng = random.Random(2)
    cells = [
        (rng.randrange(100), rng.random()) if doc_id % 3 else (50, 0.5)
        for doc_id in range(3_000)
    ]
    rows = [
        (doc_id, "x" * rng.randrange(200), *cell) for doc_id, cell in enumerate(cells)
    ]
    create_df(
        spark, rows, "doc_id long, text string, year int, quality double"
    ).write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    sharded_df = sharding.assign_shards(
        docs_df, ["year", "quality"], 32, balance="bytes"
    )
    stored_rows = sharding.write_shards(
        sharded_df, ["year", "quality"], str(tmp_path)
    ).collect()

    assert_shards_follow_curve_order(stored_rows, 32)
    shard_sizes = defaultdict(int)
    for row in stored_rows:
        shard_sizes[row.shard] += len(row.text) + 8
    assert all(
        abs(size - sum(shard_sizes.values()) / 32) <= 207
        for size in shard_sizes.values()
    )
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")
    for column, low, high in (("year", 5, 15), ("quality", 0.8, 0.9)):
        filtered_df = sharding.read_shards(spark, str(tmp_path), {column: (low, high)})
        assert collect_sorted_tuples(
            filtered_df.select(*docs_df.columns)
        ) == collect_sorted_tuples(docs_df.where(F.col(column).between(low, high)))
        assert (
            manifest_df.where(
                f"highest.{column} >= {low} AND lowest.{column} <= {high}"
            ).count()
            <= 12
        )


def test_empty_input_produces_no_shards(spark, no_docs, tmp_path):
    assert sharding.write_shards(
        sharding.assign_shards(no_docs, DIMENSIONS, 4), DIMENSIONS, str(tmp_path)
    ).isEmpty()
    assert sharding.read_shards(spark, str(tmp_path), {"lang": ("a", "z")}).isEmpty()


def test_hilbert_shards_query_returns_every_document_in_balanced_shards(
    spark, small_tables
):
    rows = queries.hilbert_shards(spark, small_tables).collect()
    assert_shards_follow_curve_order(rows, 24)
    counts = Counter(row.shard for row in rows)
    assert len(counts) == 24 and max(counts.values()) - min(counts.values()) <= 1
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_stored_rows(small_tables, "documents")
    }
    expected = {
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {(row.doc_id, row.size, row.text_crc32) for row in rows} == expected
