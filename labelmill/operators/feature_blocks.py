"""Compact blocks of labelled TF-IDF rows, shared by any number of model fits.

A TF-IDF weight is ``count * idf / row norm``, so blocks store only term occurrences, at about four bytes
each, rather than the weights themselves. Blocks are checkpointed and each task loads one at a time, so
executor memory does not grow with corpus size.
"""

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.functions.term_batches import TermFinder
from labelmill.operators.vocabulary import Vocabulary, term_batch_input
from labelmill.runtime import get_shared_folder, register_pickle_by_value

register_pickle_by_value(__name__)

# Each task returns a full gradient per iteration, so it needs enough rows to amortise that cost.
MIN_ROWS_PER_TASK = 20_000
SUMS_PER_MERGE = 32
SCORES_PER_BLOCK = 250_000
# Small enough for the gathered values to fit in the CPU cache.
_PANEL_ENTRIES = 4_096
# A task retains the last 100 checkpoint records on the heap, so blocks are stored as small chunks.
_CHUNK_BYTES = 64 * 1024

# Each panel batches groups of similar size: their ids, and a matrix with one padded column of member ids each.
_Panels = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True, eq=False)
class Block:
    """A batch of rows with class indices, sample weights by column name and feature matrix products."""

    idf: np.ndarray
    targets: np.ndarray
    weights: dict[str, np.ndarray]
    norms: np.ndarray
    terms_by_row: _Panels
    rows_by_term: _Panels
    repeats: np.ndarray

    def row_weights(self, weight_col: str | None) -> np.ndarray:
        """Return the sample weights, or all ones if no weight column is given."""
        return self.weights[weight_col] if weight_col else np.ones(len(self.targets))

    def scores(self, coefficients: np.ndarray) -> np.ndarray:
        """Multiply the features by ``coefficients[term, column]`` to get ``scores[column, row]``."""
        sums = _group_sums(self.terms_by_row, coefficients, self.idf, len(self.targets))
        return np.divide(sums.T, self.norms, order="C")

    def term_sums(self, values: np.ndarray) -> np.ndarray:
        """Multiply ``values[column, row]`` by the features to get ``sums[term, column]``."""
        sums = _group_sums(self.rows_by_term, values.T, 1 / self.norms, len(self.idf))
        return np.multiply(sums, self.idf[:, None], out=sums)

    def square_sums(self, values: np.ndarray) -> np.ndarray:
        """Compute ``term_sums`` with the features squared."""
        sums = _group_sums(self.rows_by_term, values.T, self.norms**-2, len(self.idf))
        rows, terms, counts = self.repeats
        np.add.at(
            sums,
            terms,
            values.T[rows] * (counts * (counts - 1.0) / self.norms[rows] ** 2)[:, None],
        )
        return sums * self.idf[:, None] ** 2


class FeatureBlocks:
    """The ``n_rows`` rows of ``train`` as checkpointed blocks. Null or negative weights are treated as 0."""

    def __init__(
        self,
        train: DataFrame,
        vocabulary: Vocabulary,
        classes: Sequence[str],
        n_rows: int,
        weight_cols: Sequence[str],
        label_col: str,
    ):
        finder = TermFinder.of(vocabulary.terms)
        idf = vocabulary.idf
        block_size = math.ceil(SCORES_PER_BLOCK / len(classes))

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), block_size):
                    yield pa.record_batch(
                        {
                            "piece": _split_into_chunks(
                                _serialize_block(
                                    batch.slice(start, block_size), finder, idf
                                )
                            )
                        }
                    )

        input_df = train.select(
            term_batch_input(train).alias("_text"),
            (F.array_position(F.lit(list(classes)), F.col(label_col)) - 1).alias(
                "_target"
            ),
            *[
                F.greatest(F.col(name).cast("double"), F.lit(0.0)).alias(name)
                for name in weight_cols
            ],
        )
        # Store Python objects so the JVM can forward them on each pass without conversion.
        chunks = input_df.mapInArrow(serialize_batches, "piece binary").rdd.map(
            lambda row: row.piece
        )
        get_shared_folder(train.sparkSession)
        chunks.checkpoint()
        # Any job materializes the checkpoint; running on zero partitions avoids computing the blocks twice.
        chunks.context.runJob(chunks, list, partitions=[])
        self._pieces = chunks.coalesce(math.ceil(n_rows / MIN_ROWS_PER_TASK))
        self._idf = idf

    def total(
        self, block_fn: Callable[[Block, Any], np.ndarray], arg: Any
    ) -> np.ndarray:
        """Sum ``block_fn(block, arg)`` over all blocks in a single pass."""
        broadcast_arg = self._pieces.context.broadcast(arg)
        idf = self._idf

        def evaluate_block(fields: tuple) -> np.ndarray:
            return block_fn(Block(idf, *fields), broadcast_arg.value)

        depth = (
            math.ceil(math.log(self._pieces.getNumPartitions(), SUMS_PER_MERGE)) or 1
        )
        try:
            return (
                self._pieces.mapPartitions(_deserialize_blocks)
                .map(evaluate_block)
                .treeReduce(operator.iadd, depth)
            )
        finally:
            broadcast_arg.destroy()


def _serialize_block(
    batch: pa.RecordBatch, finder: TermFinder, idf: np.ndarray
) -> bytes:
    """Build and pickle all ``Block`` fields except ``idf``, in declaration order."""
    rows, terms, counts = finder.counts(batch["_text"])
    norms = np.sqrt(np.bincount(rows, (counts * idf[terms]) ** 2, len(batch)))
    repeats = np.array([column[counts > 1] for column in (rows, terms, counts)])
    rows, terms = _downcast_ints(rows).repeat(counts), _downcast_ints(terms).repeat(
        counts
    )
    fields = (
        _downcast_ints(batch["_target"].to_numpy()),
        {name: batch[name].to_numpy() for name in batch.schema.names[2:]},
        np.where(norms > 0, norms, 1.0),
        _build_panels(rows, terms, len(idf)),
        _build_panels(terms, rows, len(batch)),
        _downcast_ints(repeats),
    )
    return pickle.dumps(fields)


def _split_into_chunks(payload: bytes) -> list[bytes]:
    """Split ``payload`` into fixed-size chunks, terminated by a shorter, possibly empty chunk."""
    return [
        payload[start : start + _CHUNK_BYTES]
        for start in range(0, len(payload) + 1, _CHUNK_BYTES)
    ]


def _deserialize_blocks(pieces: Iterable[bytes]) -> Iterator[tuple]:
    """Reassemble ordered chunks and yield the unpickled fields of each block."""
    buffer = []
    for chunk in pieces:
        buffer.append(chunk)
        if len(chunk) < _CHUNK_BYTES:
            yield pickle.loads(b"".join(buffer))
            buffer.clear()


def _downcast_ints(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _build_panels(
    group_ids: np.ndarray, member_ids: np.ndarray, pad_id: int
) -> _Panels:
    member_ids = member_ids[group_ids.argsort(kind="stable")].astype(np.int32)
    sizes = np.bincount(group_ids)
    starts = sizes.cumsum() - sizes
    pending = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]
    panels = []
    while len(pending):
        offsets = np.arange(sizes[pending[0]])[:, None]
        batch, pending = np.split(pending, [math.ceil(_PANEL_ENTRIES / len(offsets))])
        padded = np.where(
            offsets < sizes[batch],
            member_ids.take(starts[batch] + offsets, mode="clip"),
            pad_id,
        )
        panels.append((_downcast_ints(batch), _downcast_ints(padded)))
    return panels


def _group_sums(
    panels: _Panels, values: np.ndarray, weights: np.ndarray, n_groups: int
) -> np.ndarray:
    """Compute the weighted sum of each group's member rows in ``values``."""
    padded = np.zeros((len(values) + 1, values.shape[1]))
    np.multiply(values, weights[:, None], out=padded[:-1])
    sums = np.zeros((n_groups, values.shape[1]))
    for group_ids, member_ids in panels:
        for start in range(0, len(member_ids), _PANEL_ENTRIES):
            gathered = padded.take(member_ids[start : start + _PANEL_ENTRIES], axis=0)
            sums[group_ids] += (
                np.ones(len(gathered)) @ gathered.reshape(len(gathered), -1)
            ).reshape(len(group_ids), -1)
    return sums
