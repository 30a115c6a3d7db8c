"""Count a document's tokens by field or section.

Tokenizing sections separately would produce different tokens from those a model sees, and the counts
would not sum to the document total. Instead, each document is tokenized once and the character spans
of its tokens are joined to those of its sections. Both are in the same row, so no shuffle is needed.
"""

from collections.abc import Iterator, Sequence
from typing import Literal, NamedTuple, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.functions.expressions import column_named
from labelmill.llm.batches import Ragged, chunk_batches, concat_ranges, prefix_sums
from labelmill.llm.corpus import DOC_ID, document_text
from labelmill.llm.encoding import ENCODE_BYTES, Encoder, broadcast_encoder

AllocationRule = Literal["first", "largest", "proportional"]

LINE = "line"
SCHEMA = (
    "doc_id long, section_no int, section string, char_start long, char_end long, "
    "n_tokens double, n_crossing long, doc_tokens long"
)


class _Sections(NamedTuple):
    """Section spans for a chunk of documents, sorted by row and start offset."""

    row: np.ndarray
    names: pa.Array
    starts: np.ndarray
    ends: np.ndarray


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Return ``doc_id``, the concatenated fields as ``text``, and each field's span in ``sections``.

    A null field becomes an empty section. Separators are not part of any section.
    """
    values = [
        F.coalesce(column_named(name).cast("string"), F.lit("")) for name in fields
    ]
    start, sections = F.lit(0), []
    for name, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return df.select(
        DOC_ID,
        F.concat_ws(separator, *values).alias("text"),
        F.array(*sections).alias("sections"),
    )


def attribute_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    sections: Column | None = None,
    rule: AllocationRule = "largest",
) -> DataFrame:
    """Return one row per document section, with its allocated token count in ``n_tokens``.

    ``sections`` is an array of structs with ``name``, ``start`` and ``end``, using zero-based,
    end-exclusive code point offsets. By default, each line (including its newline) is a section. A token
    that crosses a section's boundary counts towards its ``n_crossing`` and is allocated by ``rule``:

    ``first``         entirely to the first section it overlaps
    ``largest``       entirely to the section with the largest character overlap; ties go to the first
    ``proportional``  to each section in proportion to the character overlap

    Unallocated tokens are reported in an extra row with a null ``section_no``, so a document's rows
    always sum to ``doc_tokens``. A document without sections, such as a null or empty text, has only
    that row. Spans are clipped to the text and trimmed so they do not overlap earlier sections; spans
    with a null bound are ignored. Long texts are not truncated. Duplicate rows and null ids are counted
    like any others, other columns are ignored, and empty input produces empty output.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(f"The rule must be one of {get_args(AllocationRule)}")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    columns = [F.col(DOC_ID).cast("long"), document_text()]
    if sections is not None:
        columns.append(_sort_sections(sections).alias("sections"))

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for chunk in chunk_batches(batches, max_bytes=ENCODE_BYTES // 2):
            yield from _count_chunk_tokens(chunk, encoder, rule)

    return docs.select(*columns).mapInArrow(count_partition_tokens, SCHEMA)


def _sort_sections(sections: Column) -> Column:
    def to_span(section: Column) -> Column:
        bounds = [
            section[bound].cast("long").alias(bound) for bound in ("start", "end")
        ]
        return F.struct(*bounds, section["name"].cast("string").alias("name"))

    valid_sections = F.filter(
        sections,
        lambda section: section["start"].isNotNull() & section["end"].isNotNull(),
    )
    return F.coalesce(F.sort_array(F.transform(valid_sections, to_span)), F.array())


def _count_chunk_tokens(
    chunk: pa.RecordBatch, encoder: Encoder, rule: AllocationRule
) -> Iterator[pa.RecordBatch]:
    # Use offsets into the concatenated texts so that one search joins the spans of the entire chunk.
    text_lengths = pc.utf8_length(chunk["text"]).to_numpy()
    doc_offsets = prefix_sums(text_lengths)
    sections = (
        _sections_from_spans(chunk["sections"])
        if "sections" in chunk.column_names
        else _sections_from_lines(chunk["text"])
    )
    doc_offset = doc_offsets[sections.row]
    doc_length = text_lengths[sections.row]
    starts = doc_offset + np.clip(sections.starts, 0, doc_length)
    ends = np.maximum.accumulate(
        np.maximum(starts, doc_offset + np.clip(sections.ends, 0, doc_length))
    )
    starts[1:] = np.maximum(starts[1:], ends[:-1])

    token_starts, token_ends = encoder.spans(chunk["text"])
    doc_tokens = token_starts.lengths
    shift = np.repeat(doc_offsets[:-1], doc_tokens)
    n_tokens, n_crossing = _allocate_tokens(
        token_starts.values + shift, token_ends.values + shift, starts, ends, rule
    )
    first_section_idx = np.searchsorted(sections.row, sections.row)
    section_counts = pa.record_batch(
        {
            DOC_ID: chunk[DOC_ID].take(sections.row),
            "section_no": (np.arange(len(starts)) - first_section_idx).astype(np.int32),
            "section": sections.names.cast(pa.string()),
            "char_start": starts - doc_offset,
            "char_end": ends - doc_offset,
            "n_tokens": n_tokens,
            "n_crossing": n_crossing,
            "doc_tokens": doc_tokens[sections.row],
        }
    )
    yield section_counts

    n_unallocated = np.round(
        doc_tokens - np.bincount(sections.row, n_tokens, len(chunk)), 6
    ).astype(np.float64)
    rows = np.flatnonzero(
        (n_unallocated > 0) | (np.bincount(sections.row, minlength=len(chunk)) == 0)
    )
    unallocated_cols = {
        field.name: pa.nulls(len(rows), field.type) for field in section_counts.schema
    }
    unallocated_cols.update(
        doc_id=chunk[DOC_ID].take(rows),
        n_tokens=n_unallocated[rows],
        n_crossing=np.zeros(len(rows), np.int64),
        doc_tokens=doc_tokens[rows],
    )
    yield pa.record_batch(unallocated_cols)


def _sections_from_spans(span_lists: pa.Array) -> _Sections:
    starts, ends, names = span_lists.flatten().flatten()
    rows = np.repeat(np.arange(len(span_lists)), span_lists.value_lengths().to_numpy())
    return _Sections(rows, names, starts.to_numpy(), ends.to_numpy())


def _sections_from_lines(texts: pa.Array) -> _Sections:
    lines = pc.split_pattern(texts, "\n")
    line_lengths = Ragged.of_lengths(
        pc.utf8_length(lines.flatten()).to_numpy() + 1, lines.value_lengths().to_numpy()
    )
    line_lengths.values[line_lengths.offsets[1:] - 1] -= 1
    line_lengths = line_lengths.where(line_lengths.values > 0)
    rows = line_lengths.row_numbers()
    char_offsets = prefix_sums(line_lengths.values)
    starts = char_offsets[:-1] - char_offsets[line_lengths.offsets[rows]]
    return _Sections(
        rows, pa.repeat(LINE, len(rows)), starts, starts + line_lengths.values
    )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: AllocationRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Range-join sorted token spans to sorted, disjoint sections and return token and crossing counts per section.

    The tokens overlapping a section form a contiguous range, and the fully contained ones form a
    subrange. Only the few tokens at the section boundaries need to be allocated individually.
    """
    token_ends = np.maximum(token_ends, token_starts + 1)
    overlap_start = np.searchsorted(token_ends, starts, "right")
    overlap_stop = np.where(
        ends > starts, np.searchsorted(token_starts, ends), overlap_start
    )
    contained_start = np.clip(
        np.searchsorted(token_starts, starts), overlap_start, overlap_stop
    )
    contained_stop = np.clip(
        np.searchsorted(token_ends, ends, "right"), contained_start, overlap_stop
    )
    n_leading = contained_start - overlap_start
    n_trailing = overlap_stop - contained_stop

    indices = np.arange(len(starts))
    section = np.concatenate(
        [np.repeat(indices, n_leading), np.repeat(indices, n_trailing)]
    )
    token = np.concatenate(
        [
            concat_ranges(overlap_start, n_leading),
            concat_ranges(contained_stop, n_trailing),
        ]
    )
    overlap_chars = np.minimum(token_ends[token], ends[section]) - np.maximum(
        token_starts[token], starts[section]
    )
    if rule == "proportional":
        weights = overlap_chars / (token_ends[token] - token_starts[token])
    else:
        priority_order = np.lexsort(
            (section, -overlap_chars, token) if rule == "largest" else (section, token)
        )
        section = section[priority_order]
        weights = np.diff(token[priority_order], prepend=-1) > 0
    crossing_weights = np.bincount(section, weights, len(starts)).astype(np.float64)
    return contained_stop - contained_start + crossing_weights, n_leading + n_trailing
