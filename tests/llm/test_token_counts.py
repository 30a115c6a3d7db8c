"""Tests for per-section token counts, checked against a token-by-token reference allocation."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labelmill.llm import queries
from labelmill.llm.token_counts import attribute_tokens, concat_fields
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.support import (
    create_df,
    physical_plan,
    read_stored_rows,
    collect_sorted_tuples,
)

SECTIONED_SCHEMA = (
    "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
)


def reference_token_allocation(offsets, spans, rule):
    """Count tokens and boundary-crossing tokens per section, with unassigned tokens under ``None``."""
    token_counts = defaultdict(float)
    crossing_counts = Counter()
    for token_start, token_end in offsets:
        overlaps = {
            section_no: min(token_end, end) - max(token_start, start)
            for section_no, (start, end) in enumerate(spans)
        }
        overlaps = {
            section_no: overlap
            for section_no, overlap in overlaps.items()
            if overlap > 0
        }
        crossing_counts.update(
            section_no
            for section_no, overlap in overlaps.items()
            if overlap < token_end - token_start
        )
        shares = {
            section_no: overlap / (token_end - token_start)
            for section_no, overlap in overlaps.items()
        }
        if overlaps and rule != "proportional":
            shares = {
                min(overlaps) if rule == "first" else max(overlaps, key=overlaps.get): 1
            }
        for section_no, share in {**shares, None: 1 - sum(shares.values())}.items():
            token_counts[section_no] += share
    return token_counts, crossing_counts


@pytest.mark.parametrize("rule", ["first", "largest", "proportional"])
def test_matches_reference_when_tokens_cross_section_boundaries(
    spark, tokenizer_path, rule
):
    rng, docs = random.Random(0), []
    for doc_id in range(40):
        text = f"{generate_text(doc_id, 10)} 😊 information\n\n{generate_text(doc_id, 5, 'cc')}"
        boundaries = sorted(rng.choices(range(len(text) + 1), k=30))
        docs.append(
            (
                doc_id,
                text,
                [
                    span
                    for span in zip(boundaries, boundaries[1:])
                    if rng.random() < 0.8
                ],
            )
        )
    docs_df = create_df(
        spark,
        [
            (doc_id, text, [("s", *span) for span in spans])
            for doc_id, text, spans in docs
        ],
        SECTIONED_SCHEMA,
    )
    rows = attribute_tokens(docs_df, tokenizer_path, F.col("parts"), rule).collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, spans in docs:
        offsets = tokenizer.encode(text).offsets
        token_counts, crossing_counts = reference_token_allocation(offsets, spans, rule)
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        assert [
            (row.char_start, row.char_end) for row in doc_rows if row.section
        ] == spans
        assert [row.n_tokens for row in doc_rows] == pytest.approx(
            [token_counts[row.section_no] for row in doc_rows], abs=1e-6
        )
        assert [row.n_crossing for row in doc_rows] == [
            crossing_counts[row.section_no] for row in doc_rows
        ]
        assert (
            sum(row.n_tokens for row in doc_rows)
            == pytest.approx(len(offsets))
            == doc_rows[0].doc_tokens
        )


def test_field_tokens_are_counted_within_concatenated_text(spark, tokenizer_path):
    docs_df = create_df(
        spark,
        [(1, "Hello there", None, "world")],
        "doc_id long, title string, lead string, body string",
    )
    counts_df = attribute_tokens(
        concat_fields(docs_df, ["title", "lead", "body"], " "),
        tokenizer_path,
        F.col("sections"),
    )
    assert collect_sorted_tuples(
        counts_df.select("section", "n_tokens", "n_crossing")
    ) == [
        (None, 1.0, 0),
        ("body", 1.0, 1),
        ("lead", 0.0, 0),
        ("title", 2.0, 0),
    ]


def test_invalid_spans_are_clamped_or_ignored(spark, tokenizer_path):
    spans = [
        ("late", 8, 99),
        ("wide", -5, 7),
        None,
        ("open", 2, None),
        ("inner", 1, 3),
        ("backwards", 13, 2),
    ]
    docs_df = create_df(
        spark,
        [(1, "one two three", spans), (2, "one", None), (3, None, spans[:1])],
        SECTIONED_SCHEMA,
    )
    counts_df = attribute_tokens(docs_df, tokenizer_path, F.col("parts"))
    assert set(
        collect_sorted_tuples(
            counts_df.select("doc_id", "section", "char_start", "char_end", "n_tokens")
        )
    ) == {
        (1, "wide", 0, 7, 2),
        (1, "inner", 7, 7, 0),
        (1, "late", 8, 13, 1),
        (1, "backwards", 13, 13, 0),
        (2, None, None, None, 1),
        (3, "late", 0, 0, 0),
    }


def test_edge_case_counts_sum_to_document_totals_without_shuffle(
    odd_docs, no_docs, tokenizer_path, encode, capsys
):
    counts_df = attribute_tokens(odd_docs, tokenizer_path)
    expected = defaultdict(int)
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        expected[doc_id] += len(encode(text))
    assert dict(counts_df.groupBy("doc_id").sum("n_tokens").collect()) == expected
    assert "Exchange" not in physical_plan(counts_df, capsys)
    assert attribute_tokens(no_docs, tokenizer_path).isEmpty()


def test_tokens_per_line_query_covers_every_line(spark, small_tables, encode):
    rows = sorted(queries.tokens_per_line(spark, small_tables).collect())
    for doc in read_stored_rows(small_tables, "documents"):
        doc_rows = [row for row in rows if row.doc_id == doc["doc_id"]]
        assert [doc["text"][row.char_start : row.char_end] for row in doc_rows] == doc[
            "text"
        ].splitlines(keepends=True)
        assert sum(row.n_tokens for row in doc_rows) == len(encode(doc["text"]))
