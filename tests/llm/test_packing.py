"""Tests for sequence packing, using exact round trips and a reference Karmarkar-Karp implementation."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelmill.llm import packing, queries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    decode_token_ids,
    create_documents_df,
    generate_text,
)
from tests.support import physical_plan, read_stored_rows, collect_sorted_tuples


def reference_karmarkar_karp(lengths, n_windows):
    partitions = [[0] * (n_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(a + b for a, b in zip(partitions.pop(), reversed(partitions.pop())))
        )
    return [load for load in partitions[0] if load]


@pytest.mark.parametrize("n_windows", [1, 2, 3, 7, 25, 80])
def test_karmarkar_karp_loads_match_reference(n_windows):
    lengths = np.array(random.Random(n_windows).sample(range(1, 10**9), 60))
    labels, loads = packing.karmarkar_karp_partition(lengths, n_windows)
    assert loads.tolist() == reference_karmarkar_karp(lengths.tolist(), n_windows)
    assert (
        sorted(lengths[labels == label].sum() for label in set(labels))
        == loads.tolist()
    )


def test_window_count_increases_only_on_overflow():
    lengths = np.array([8, 7, 6, 5, 4])
    assert packing.karmarkar_karp_partition(lengths, 2)[1].tolist() == [14, 16]
    assert len(set(packing.assign_windows(lengths, 16))) == 2
    assert len(set(packing.assign_windows(lengths, 15))) == 3
    assert len(set(packing.assign_windows(np.full(300, 9), 16))) == 300


def test_edge_case_rows_round_trip_exactly(
    odd_docs, no_docs, tokenizer_path, encode, capsys
):
    sequences_df = packing.pack_sequences(
        odd_docs, tokenizer_path, 512, end_id=1, pad_id=9, max_padding=1
    )
    piece_counts = Counter()
    rows = sequences_df.collect()
    for row in rows:
        ids, offset = decode_token_ids(row.ids), 0
        for piece in row.pieces:
            assert piece.offset == offset
            piece_counts[
                piece.doc_id,
                piece.start,
                piece.doc_tokens,
                tuple(ids[offset : offset + piece.length]),
            ] += 1
            offset += piece.length
        assert offset == row.n_tokens and ids[offset:] == [9] * (512 - offset)
    tokenized_docs = [
        (doc_id, (*encode(text), 1)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert piece_counts == Counter(
        (doc_id, start, len(ids), ids[start : start + 512])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 512)
    )
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert "Exchange" not in physical_plan(sequences_df, capsys)
    assert packing.pack_sequences(no_docs, tokenizer_path, 512, end_id=1).isEmpty()


def test_documents_are_split_further_only_to_limit_padding(
    spark, tokenizer_path, encode
):
    over_half_window_text = "one" + " two three" * 32
    docs_df = create_documents_df(spark, [over_half_window_text] * 200).coalesce(1)
    assert (
        packing.list_pieces(
            packing.pack_sequences(docs_df, tokenizer_path, 128, 1, max_padding=1)
        ).count()
        == 200
    )

    pieces = sorted(
        packing.list_pieces(
            packing.pack_sequences(docs_df, tokenizer_path, 128, 1)
        ).collect()
    )
    assert len({piece.sequence_id for piece in pieces}) <= 1 + 1.03 * 200 * 66 / 128
    assert (
        decode_token_ids(b"".join(piece.ids for piece in pieces))
        == [*encode(over_half_window_text), 1] * 200
    )


def test_packing_is_independent_of_row_order_within_partition(spark, tokenizer_path):
    docs_df = create_documents_df(
        spark, [generate_text(seed, seed % 40) for seed in range(200)]
    )
    input_dfs = [
        spark.createDataFrame(ordered_df.toArrow()).coalesce(1)
        for ordered_df in (docs_df, docs_df.sort(F.desc("doc_id")))
    ]
    ascending_df, descending_df = (
        packing.pack_sequences(df, tokenizer_path, 128, 1, pool_size=50)
        for df in input_dfs
    )
    assert collect_sorted_tuples(ascending_df) == collect_sorted_tuples(descending_df)


def test_packed_pieces_query_packs_every_token_with_low_padding(spark, tables, encode):
    pieces = queries.packed_pieces(spark, tables).collect()
    ids_by_doc = {
        row["doc_id"]: np.array([*encode(row["text"]), 1], "<u4")
        for row in read_stored_rows(tables, "documents")
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)
