"""Pack documents into training sequences by multiway differencing (Karmarkar and Karp, 1982).

Each document is split into as many full sequences as possible. The remainder is added to a pool, and
each pool is bin-packed into context windows of near-equal load. Any documents can be packed together,
so each task packs its own input and no shuffle is required.
"""

import heapq
import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.llm.batches import Ragged, chunk_batches, prefix_sums
from labelmill.llm.corpus import DOC_ID, select_id_and_text
from labelmill.llm.encoding import ENCODE_BYTES, ID_TYPE, broadcast_encoder

MAX_PADDING = 0.03
POOL_SIZE = 2_000
SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)

_FEW_WINDOWS = 20
_SEQUENCE_BITS = 33
_SEQUENCES_PER_BATCH = 500


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def halves(self) -> list["_Piece"]:
        midpoint = len(self.ids) // 2
        second_half = self._replace(
            start=self.start + midpoint, ids=self.ids[midpoint:]
        )
        return (
            [self._replace(ids=self.ids[:midpoint]), second_half]
            if midpoint
            else [self]
        )


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    pad_id: int = 0,
    max_padding: float = MAX_PADDING,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Return one row per packed sequence, with ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    Each document is tokenized and terminated with ``end_id``, and every token belongs to exactly one piece.
    ``ids`` holds ``capacity`` little-endian 32-bit integers: ``n_tokens`` token ids, right-padded with
    ``pad_id``. Each piece records its ``doc_id``, its ``start`` in that document, its ``length``, the
    document's total token count ``doc_tokens`` and its ``offset`` in the sequence.

    Documents are split at multiples of ``capacity``. They are split further only if their pool would
    otherwise exceed a padding-to-token ratio of ``max_padding``, allowing for one partial sequence.

    Null or empty texts encode to just ``end_id``. Duplicate rows are packed once per occurrence, null ids
    are preserved, other columns are ignored, and empty input gives empty output. Sequence ids are unique but
    not consecutive. Which documents share a sequence depends on how ``docs`` is partitioned, but not on row
    order within a partition, so task retries produce the same sequences.
    """
    if capacity < 1 or pool_size < 1 or max_padding < 0:
        raise ValueError(
            "The capacity and the pool size must be positive, and the padding not negative"
        )
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_documents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        encoder = get_encoder()
        for chunk in chunk_batches(batches, max_bytes=ENCODE_BYTES):
            yield from zip(
                chunk[DOC_ID].to_pylist(), encoder.ids(chunk["text"], end_id)
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in itertools.groupby(
            batches, lambda batch: batch["partition"][0].as_py()
        ):
            next_id = partition_id << _SEQUENCE_BITS
            windows = _pack_documents(
                tokenize_documents(partition_batches), capacity, max_padding, pool_size
            )
            while window_batch := list(itertools.islice(windows, _SEQUENCES_PER_BATCH)):
                yield _build_sequence_batch(window_batch, next_id, capacity, pad_id)
                next_id += len(window_batch)

    # Sorting by hash is deterministic and spreads documents that are adjacent in a file across pools.
    sorted_docs = select_id_and_text(docs).sortWithinPartitions(
        F.xxhash64(DOC_ID), DOC_ID, "text"
    )
    return sorted_docs.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack, SCHEMA
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its slice of the sequence's ``ids`` and their CRC-32."""

    def with_ids(piece: Column) -> Column:
        width = ID_TYPE.itemsize
        return piece.withField(
            "ids",
            F.substring("ids", piece["offset"] * width + 1, piece["length"] * width),
        )

    pieces = sequences.select("sequence_id", F.inline(F.transform("pieces", with_ids)))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        DOC_ID,
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item a window label so that no window's total length exceeds ``capacity``.

    The window count starts at its lower bound. Windows within capacity are finalized, and items from
    overfull windows are redistributed across more windows until none is overfull.
    """
    labels = np.empty(len(lengths), np.int64)
    pending = np.arange(len(lengths))
    n_windows, increment = 0, 1
    while len(pending):
        n_windows = max(n_windows, -(-int(lengths[pending].sum()) // capacity))
        window_ids, loads = karmarkar_karp_partition(lengths[pending], n_windows)
        labels[pending] = pending[window_ids]
        pending = pending[
            np.bincount(window_ids, lengths[pending])[window_ids] > capacity
        ]
        n_overfull = int((loads > capacity).sum())
        # Grow exponentially if nearly all windows overflow, e.g. when every item is just over half the capacity.
        increment = (
            2 * increment if n_overfull > max(_FEW_WINDOWS, 0.9 * n_windows) else 1
        )
        n_windows = n_overfull + increment
    return labels


def karmarkar_karp_partition(
    lengths: np.ndarray, n_windows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition items into at most ``n_windows`` balanced windows, returning item labels and window loads.

    Each item starts as its own partial partition. The two partitions with the largest spread (maximum
    minus minimum load) are merged by pairing the fullest window of one with the emptiest of the other,
    until one partition remains. A partition stores only its non-empty windows, sorted by ascending load.
    """
    parents = np.arange(len(lengths))
    partitions = [
        (-length, item, np.array([length]), np.array([item]))
        for item, length in enumerate(lengths.tolist())
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, loads, roots = heapq.heappop(partitions)
        _, _, other_loads, other_roots = partitions[0]
        # The fullest windows pair with the other partition's empty ones, so only the smallest loads are summed.
        n_merged = max(0, len(loads) + len(other_loads) - n_windows)
        loads[:n_merged] += other_loads[:n_merged][::-1]
        parents[other_roots[:n_merged]] = roots[:n_merged][::-1]
        loads = np.concatenate([loads, other_loads[n_merged:]])
        order = loads.argsort(kind="stable")
        loads = loads[order]
        roots = np.concatenate([roots, other_roots[n_merged:]])[order]
        spread = int(loads[-1] - loads[0] if len(loads) == n_windows else loads[-1])
        heapq.heapreplace(partitions, (-spread, partition_id, loads, roots))
    while (parents != parents[parents]).any():
        parents = parents[parents]
    return parents, partitions[0][2]


def _pack_documents(
    documents: Iterable[tuple[int | None, np.ndarray]],
    capacity: int,
    max_padding: float,
    pool_size: int,
) -> Iterator[list[_Piece]]:
    """Yield full windows immediately and pool the rest. Half a pool stays buffered to avoid a small final pool."""
    buffer = []
    for doc_id, ids in documents:
        for start in range(0, len(ids), capacity):
            piece = _Piece(
                doc_id, start, len(ids), ids[start : start + capacity].copy()
            )
            if len(piece.ids) == capacity:
                yield [piece]
            else:
                buffer.append(piece)
        if len(buffer) >= pool_size + pool_size // 2:
            yield from _pack_pool(buffer[:pool_size], capacity, max_padding)
            del buffer[:pool_size]
    if buffer:
        yield from _pack_pool(buffer, capacity, max_padding)


def _pack_pool(
    pieces: list[_Piece], capacity: int, max_padding: float
) -> Iterator[list[_Piece]]:
    """Pack a pool. While padding exceeds the limit, halve each underfilled window's longest piece and repack."""
    window_budget = math.ceil(
        sum(len(piece.ids) for piece in pieces) * (1 + max_padding) / capacity
    )
    while pieces:
        windows = defaultdict(list)
        for piece, label in zip(
            pieces,
            assign_windows(np.array([len(piece.ids) for piece in pieces]), capacity),
        ):
            windows[label].append(piece)
        within_budget, pieces = len(windows) <= window_budget, []
        for window in windows.values():
            if (
                within_budget
                or sum(len(piece.ids) for piece in window) * (1 + max_padding)
                >= capacity
            ):
                window_budget -= 1
                yield window
            else:
                *shorter, longest = sorted(window, key=lambda piece: len(piece.ids))
                pieces += [*shorter, *longest.halves()]


def _build_sequence_batch(
    windows: list[list[_Piece]], first_id: int, capacity: int, pad_id: int
) -> pa.RecordBatch:
    doc_ids, starts, doc_tokens, ids = zip(*itertools.chain.from_iterable(windows))
    lengths = Ragged.of_lengths(
        np.array([len(part) for part in ids]),
        np.array([len(window) for window in windows]),
    )
    n_tokens = lengths.sums()
    cumulative_lengths = prefix_sums(lengths.values)
    padded = np.full((len(windows), capacity), pad_id, ID_TYPE)
    padded[np.arange(capacity) < n_tokens[:, None]] = np.concatenate(ids)
    offsets = (
        cumulative_lengths[:-1]
        - cumulative_lengths[lengths.offsets[lengths.row_numbers()]]
    )
    fields = {
        DOC_ID: doc_ids,
        "start": starts,
        "length": lengths.values,
        "doc_tokens": doc_tokens,
        "offset": offsets,
    }
    pieces = pa.StructArray.from_arrays(
        [pa.array(values, pa.int64()) for values in fields.values()], list(fields)
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(windows)),
            "n_tokens": n_tokens,
            "ids": Ragged.of_lengths(
                padded.ravel(), np.full(len(windows), capacity)
            ).to_binary(),
            "pieces": pa.ListArray.from_arrays(
                lengths.offsets.astype(np.int32), pieces
            ),
        }
    )
