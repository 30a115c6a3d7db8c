"""Round-trip tests for entropy-coded token files. Block corruption is simulated."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest

from labelmill.llm import queries, rans
from labelmill.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpora import EDGE_CASE_ROWS, decode_token_ids
from tests.support import read_stored_rows, collect_sorted_tuples


def skewed_ids(n_ids):
    return np.minimum(np.random.default_rng(n_ids).zipf(1.3, n_ids), 70_000)


@pytest.mark.parametrize(
    "ids",
    [np.array([5]), np.full(3_000, 2), *map(skewed_ids, (511, 513, 1_025, 600_001))],
    ids=len,
)
def test_each_checkpoint_decodes_independently(ids):
    coder = rans.RansCoder(rans.normalize_frequencies(np.bincount(ids)))
    encoded, checkpoints = coder.encode(ids)
    assert sum(checkpoint.n_ids for checkpoint in checkpoints) == len(ids)
    for checkpoint in reversed(checkpoints):
        assert (
            coder.decode(encoded, checkpoint)
            == ids[checkpoint.first_id :][: checkpoint.n_ids]
        ).all()


def test_encoded_size_is_close_to_entropy_bound():
    ids = skewed_ids(600_001)
    counts = np.bincount(ids)
    encoded, checkpoints = rans.RansCoder(rans.normalize_frequencies(counts)).encode(
        ids
    )
    n_bytes = len(encoded) + sum(len(checkpoint.states) for checkpoint in checkpoints)
    assert 1 <= 8 * n_bytes / -np.log2(counts[ids] / len(ids)).sum() < 1.03


def test_decode_raises_on_corrupt_block():
    ids = skewed_ids(5_000)
    coder = rans.RansCoder(rans.normalize_frequencies(np.bincount(ids)))
    encoded, checkpoints = coder.encode(ids)
    for corrupted in (
        encoded[:100] + bytes([encoded[100] ^ 1]) + encoded[101:],
        encoded[:1_001],
    ):
        with pytest.raises(rans.CorruptBlockError):
            coder.decode(corrupted, checkpoints[0])


def test_edge_case_rows_round_trip_in_order_for_full_and_range_reads(
    spark, odd_docs, tokenizer_path, encode, tmp_path
):
    write_token_files(
        odd_docs, str(tmp_path), tokenizer_path, end_id=70_000, block_tokens=100
    )
    rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0]),
    ]
    assert [row.start for row in rows] == [
        0,
        *itertools.accumulate(row.n_tokens for row in rows[:-1]),
    ]
    expected = Counter(
        (doc_id, *encode(text), 70_000) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, *decode_token_ids(row.ids)) for row in rows) == expected

    stream = decode_token_ids(b"".join(row.ids for row in rows))
    for start, stop in (
        (3, 400),
        (262_000, 263_000),
        (len(stream) - 500, len(stream) + 9),
    ):
        parts = sorted(read_token_range(spark, str(tmp_path), start, stop).collect())
        assert (
            decode_token_ids(b"".join(part.ids for part in parts)) == stream[start:stop]
        )


def test_empty_input_produces_empty_stream(spark, no_docs, tokenizer_path, tmp_path):
    write_token_files(no_docs, str(tmp_path), tokenizer_path, end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_token_stream_query_matches_tokenizer_output(spark, small_tables, encode):
    expected, start = [], 0
    for doc_id, text in sorted(
        (row["doc_id"], row["text"])
        for row in read_stored_rows(small_tables, "documents")
    ):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(collect_sorted_tuples(queries.token_stream(spark, small_tables)))
        == expected
    )
