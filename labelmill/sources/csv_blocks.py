"""Parse CSV files that are too large for one task into records, using the ``csv_syntax`` grammar.

A task that starts in the middle of a file cannot tell whether it is inside a quoted field, nor whether
a quote that it leaves open is ever closed. The first scan therefore summarizes each block under all
four possible quote states, and the driver resolves the actual state from the summary flags. The second
scan parses each block locally. Only the few records that span block boundaries are shuffled.
"""

import itertools
from collections.abc import Iterable, Iterator, Set

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labelmill.bounded import broadcast_if_small, create_local_df
from labelmill.functions import csv_syntax
from labelmill.functions.csv_syntax import (
    LINE_REOPENS_QUOTE,
    LINE_INSIDE_QUOTE,
    LINE_OPENS_QUOTE,
)
from labelmill.names import SPLIT
from labelmill.runtime import checkpoint_dataframe, register_pickle_by_value

register_pickle_by_value(__name__)

# Under the wrong quote state, a boundary fragment may span the whole block.
# Fragments larger than this limit are fetched on demand.
SHORT_EDGE_BYTES = 64 * 1024

Block = tuple[str, str, int]

_RECORDS_PER_BATCH = 20_000
_FILE = ["file_id", SPLIT]
_CASE = f"file_id string, {SPLIT} string, block long, starts_inside boolean, closed_later boolean"
_OUTLINE = (
    f"{_CASE}, ends_inside boolean, closes boolean, has_long_edge boolean, "
    "head binary, first_position long, first binary, tail_position long, tail binary"
)


def read_blocks(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse scanned CSV lines and return the header and record DataFrames.

    ``lines_df`` has one row per line, with columns ``file_id``, ``split``, ``block`` and ``csv_text``.
    ``block`` is the byte offset of the task's file split.
    """
    lines_df = lines_df.withColumn("csv_text", F.col("csv_text").cast("binary"))
    summaries_df = _summarize_blocks(lines_df, in_full=frozenset())
    resolved = list(
        _resolve_quote_states(summaries_df.drop("head", "first", "tail").collect())
    )
    if long_edge_blocks := {row[:3] for row, _ in resolved if row.has_long_edge}:
        summaries_df = _summarize_blocks(lines_df, in_full=long_edge_blocks)

    join_keys = StructType.fromDDL(_CASE).names
    columns = {key: [row[key] for row, _ in resolved] for key in join_keys} | {
        "begun_at": [pos for _, pos in resolved]
    }
    edges = summaries_df.join(
        create_local_df(lines_df.sparkSession, columns, f"{_CASE}, begun_at long"),
        join_keys,
    )
    cross_block_df = _merge_cross_block_records(edges)
    first_rows_df = edges.select(
        *_FILE,
        F.col("first_position").alias("position"),
        _to_record_column(F.col("first")),
    )
    headers_df = checkpoint_dataframe(
        first_rows_df.union(cross_block_df)
        .groupBy(*_FILE)
        .agg(
            F.min("position").alias("first"),
            F.min_by("record", "position").alias("header"),
        )
        .withColumn("header", csv_syntax.parse_column_names(F.col("header")))
    )
    in_block_df = _parse_in_block_records(
        lines_df, {row[:3]: row[3:5] for row, _ in resolved}
    )
    blank_files_df = headers_df.where(F.col("first").isNull()).select(
        *_FILE, "first", F.lit(None)
    )
    records_df = (
        in_block_df.union(cross_block_df)
        .union(blank_files_df)
        .join(broadcast_if_small(headers_df), _FILE)
        .withColumn("is_header", F.col("position").eqNullSafe(F.col("first")))
    )
    return headers_df.drop("first"), records_df.drop("first")


class _BlockLines:
    """The lines of one block and their quote state transitions."""

    def __init__(self, block: Block, texts: pa.Array):
        self.block, self.texts = block, texts
        self._opens, never_closes, reopens = (
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            for pattern in (LINE_OPENS_QUOTE, LINE_INSIDE_QUOTE, LINE_REOPENS_QUOTE)
        )
        self._stays_open = never_closes | reopens
        self.last_closing = np.flatnonzero(~never_closes).max(initial=-1)

    def position(self, line_index: int | np.ndarray) -> int | np.ndarray:
        """Return a line's sort key within its file.

        The block offset is doubled because a block of n bytes can hold up to n + 1 lines.
        """
        return 2 * self.block[2] + line_index

    def record_edges(self, starts_inside: bool, closed_later: bool) -> np.ndarray:
        """Return the record boundaries: indices of the lines that start outside a quoted field.

        The index one past the last line is included if no quote is open there.
        """
        # Each line either resets the quote state regardless of its previous value, keeps it or flips it.
        resets = np.concatenate([[True], self._opens == self._stays_open])
        opens = np.concatenate([[starts_inside], self._opens])
        last_reset = np.maximum.accumulate(resets * np.arange(len(resets)))
        flips = np.cumsum(opens & ~resets)
        in_quotes = opens[last_reset] ^ ((flips - flips[last_reset]) % 2 == 1)
        if not closed_later:
            in_quotes[self.last_closing + 1 :] = False
        return np.flatnonzero(~in_quotes)

    def joined(self, edges: np.ndarray | list[int]) -> pa.Array:
        """Join the lines between each pair of consecutive boundaries with newlines."""
        return pc.binary_join(
            pa.LargeListArray.from_arrays(edges, self.texts),
            pa.scalar(b"\n", self.texts.type),
        )

    def filled(self, edges: np.ndarray) -> np.ndarray:
        """Return the indices of the non-empty records delimited by ``edges``."""
        is_empty = pc.is_in(
            self.texts.take(edges[:-1]), pa.array([b"", b"\r"], self.texts.type)
        )
        return np.flatnonzero(~is_empty.to_numpy(zero_copy_only=False))


def _group_lines_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[_BlockLines]:
    """Group lines by block, relying on the scan to emit each block's lines contiguously and in order."""

    def iter_block_chunks() -> Iterator[tuple[Block, pa.Array]]:
        for batch in batches:
            keys = batch.columns[:3]
            key_changes = [
                pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
                for key in keys
            ]
            for start, stop in itertools.pairwise(
                [0, *np.flatnonzero(np.any(key_changes, axis=0)) + 1, len(batch)]
            ):
                yield tuple(key[start].as_py() for key in keys), batch["csv_text"][
                    start:stop
                ]

    for block, chunks in itertools.groupby(iter_block_chunks(), lambda chunk: chunk[0]):
        yield _BlockLines(
            block,
            pa.concat_arrays([texts.cast(pa.large_binary()) for _, texts in chunks]),
        )


def _summarize_blocks(lines_df: DataFrame, in_full: Set[Block]) -> DataFrame:
    """Summarize each block under every possible quote state.

    ``head`` continues a record from an earlier block, ``first`` is the first complete non-empty record,
    and ``tail`` starts a record that continues in the next block. If any exceeds ``SHORT_EDGE_BYTES``,
    all three are omitted unless the block is listed in ``in_full``.
    """
    schema = to_arrow_schema(StructType.fromDDL(_OUTLINE))

    def summarize_block(
        lines: _BlockLines, starts_inside: bool, closed_later: bool
    ) -> dict:
        edges = lines.record_edges(starts_inside, closed_later)
        n_lines = len(lines.texts)
        row = dict(zip(schema.names, (*lines.block, starts_inside, closed_later)))
        row.update(
            ends_inside=n_lines not in edges[-1:], closes=bool(lines.last_closing >= 0)
        )
        spans = {"head": [0, edges.min(initial=n_lines)]} if 0 not in edges[:1] else {}
        for index in lines.filled(edges)[:1]:
            spans["first"], row["first_position"] = edges[
                index : index + 2
            ], lines.position(edges[index])
        if len(edges) and row["ends_inside"]:
            spans["tail"], row["tail_position"] = [edges[-1], n_lines], lines.position(
                edges[-1]
            )
        has_long_edge = any(
            lines.texts[start:stop].nbytes > SHORT_EDGE_BYTES
            for start, stop in spans.values()
        )
        if not has_long_edge or lines.block in in_full:
            row.update(
                {name: lines.joined(span)[0].as_py() for name, span in spans.items()}
            )
        return row | {"has_long_edge": has_long_edge}

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lines in _group_lines_by_block(batches):
            quote_states = itertools.product((False, True), repeat=2)
            yield pa.RecordBatch.from_pylist(
                [summarize_block(lines, *state) for state in quote_states], schema
            )

    return checkpoint_dataframe(lines_df.mapInArrow(summarize_partition, _OUTLINE))


def _resolve_quote_states(summaries: list[Row]) -> Iterator[tuple[Row, int | None]]:
    """Yield each block's summary for its actual quote state, and the start position of any record it continues."""
    summary_by_state = {row[:5]: row for row in summaries}
    last_closing_block = dict(
        sorted((row[:2], row.block) for row in summaries if row.closes)
    )
    for file_key, blocks in itertools.groupby(
        sorted({row[:3] for row in summaries}), lambda block: block[:2]
    ):
        in_quotes, start = False, None
        for block in blocks:
            summary = summary_by_state[
                (*block, in_quotes, block[2] < last_closing_block.get(file_key, -1))
            ]
            yield summary, start
            in_quotes = summary.ends_inside
            start = start if summary.tail_position is None else summary.tail_position


def _merge_cross_block_records(edges: DataFrame) -> DataFrame:
    tails_df = edges.select(
        *_FILE,
        F.col("tail_position").alias("position"),
        "block",
        F.col("tail").alias("part"),
    )
    parts_df = tails_df.union(edges.select(*_FILE, "begun_at", "block", "head")).where(
        F.col("part").isNotNull()
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("block", F.col("part").cast("string").alias("part")))
    )
    return parts_df.groupBy(*_FILE, "position").agg(
        _to_record_column(F.array_join(sorted_parts["part"], "\n"))
    )


def _parse_in_block_records(
    lines_df: DataFrame, quote_states: dict[Block, tuple[bool, bool]]
) -> DataFrame:
    """Parse the records contained in a single block. ``quote_states`` has one entry per file split."""
    broadcast_states = lines_df.sparkSession.sparkContext.broadcast(quote_states)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in _group_lines_by_block(batches):
            edges = lines.record_edges(*broadcast_states.value[lines.block])
            for start in range(0, len(edges) - 1, _RECORDS_PER_BATCH):
                batch_edges = edges[start : start + _RECORDS_PER_BATCH + 1]
                non_empty = lines.filled(batch_edges)
                file_cols = [
                    pa.repeat(value, len(non_empty)) for value in lines.block[:2]
                ]
                records = lines.joined(batch_edges).take(non_empty).cast(pa.binary())
                yield pa.record_batch(
                    [*file_cols, lines.position(batch_edges[non_empty]), records],
                    [*_FILE, "position", "record"],
                )

    records_df = lines_df.mapInArrow(
        parse_partition, f"file_id string, {SPLIT} string, position long, record binary"
    )
    return records_df.withColumn("record", _to_record_column(F.col("record")))


def _to_record_column(raw_record: Column) -> Column:
    text = raw_record.cast("string")
    return (
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("record")
    )
