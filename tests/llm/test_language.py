"""Tests for language identification, checked against a naive substring search and held-out documents."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelmill.llm import queries
from labelmill.llm.batches import Ragged
from labelmill.llm.cross_parsing import (
    SEGMENT_BYTES,
    Segments,
    normalize_to_bytes,
    build_suffix_automaton,
)
from labelmill.llm.language import fit_languages, identify_languages, filter_by_language
from tests.llm.corpora import SYLLABLES, create_documents_df, generate_text
from tests.support import (
    create_df,
    physical_plan,
    read_stored_rows,
    collect_sorted_tuples,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def reference_phrase_count(text, exemplar):
    count = 0
    for segment in (
        text[start : start + SEGMENT_BYTES]
        for start in range(0, len(text), SEGMENT_BYTES)
    ):
        while segment:
            match_length = max(
                length
                for length in range(len(segment) + 1)
                if segment[:length] in exemplar
            )
            segment, count = segment[max(match_length, 1) :], count + 1
    return count


@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", max_size=40), min_size=1, max_size=4),
)
@settings(deadline=None)
def test_suffix_automaton_phrase_counts_match_greedy_parse(exemplar, texts):
    texts = [*texts, exemplar * 9]
    counts = Segments(Ragged.of_binary(pa.array(texts))).count_phrases(
        build_suffix_automaton(exemplar.encode())
    )
    assert counts.tolist() == [reference_phrase_count(text, exemplar) for text in texts]


def test_normalization_lowercases_and_collapses_non_letters():
    normalized = normalize_to_bytes(pa.array(["Größe:  12 m²", "", "– Да…нет", "42"]))
    assert [row.tobytes().decode() for row in normalized] == [
        "größe m ",
        "",
        "да нет",
        "",
    ]


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 400, "bb": 20, "cc": 2}
    rows = [
        (seed, generate_text(seed, 60, lang), lang)
        for lang, n_docs in doc_counts.items()
        for seed in range(500, 500 + n_docs)
    ]
    rows += [
        (1, generate_text(1, 9), None),
        (2, None, "dd"),
        (3, "1 2 3", "ee"),
        (None, generate_text(4, 9), "und"),
    ]
    return fit_languages(
        create_df(spark, rows, LABELLED_SCHEMA),
        exemplar_bytes=8_000,
        documents_per_language=50,
    )


def test_predictions_use_full_text_and_are_unbiased_by_exemplar_size(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    texts = [generate_text(seed, 4, lang) for lang in SYLLABLES for seed in range(20)]
    texts.append(f"{generate_text(1, 500, 'bb')} {generate_text(2, 5_000, 'aa')}")
    rows = sorted(
        identify_languages(create_documents_df(spark, texts), model).collect()
    )
    assert [row.lang_pred for row in rows] == [
        lang for lang in SYLLABLES for _ in range(20)
    ] + ["aa"]
    assert all(0.9 < row.score <= 1 for row in rows)


def test_rejects_unknown_script(spark, model):
    docs = create_documents_df(spark, ["これは知らない言語です", generate_text(1, 10)])
    assert sorted(identify_languages(docs, model).collect())[0].score < 0.01
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [1]


def test_handles_edge_case_rows(odd_docs, model, capsys):
    predictions = identify_languages(odd_docs, model)
    undetermined = predictions.where("lang_pred = 'und'").select("doc_id", "score")
    assert set(collect_sorted_tuples(undetermined)) == {
        (doc_id, 0.0) for doc_id in (None, -9, 2, 3, 4)
    }
    assert "Exchange" not in physical_plan(predictions, capsys)
    filtered = filter_by_language(odd_docs, model)
    assert physical_plan(filtered, capsys).count("ArrowEvalPython") == 1
    assert collect_sorted_tuples(
        filtered.where("length(text) > 2")
    ) == collect_sorted_tuples(odd_docs.where("length(text) > 20"))
    assert fit_languages(odd_docs).languages == model.languages


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(
    spark, no_docs, model
):
    untrained = fit_languages(no_docs)
    docs = create_documents_df(spark, ["word", "42"])
    assert collect_sorted_tuples(identify_languages(docs, untrained)) == [
        (0, "und", 0.0),
        (1, "und", 0.0),
    ]
    assert collect_sorted_tuples(filter_by_language(docs, untrained)) == [(0, "word")]
    assert identify_languages(no_docs, model).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, tables):
    ground_truth = {
        doc["doc_id"]: doc["lang"] for doc in read_stored_rows(tables, "documents")
    }
    held_out = queries.document_languages(spark, tables).where("held_out").collect()
    assert 200 < len(held_out) < 300
    assert sum(
        row.lang_pred == ground_truth[row.doc_id] for row in held_out
    ) >= 0.99 * len(held_out)
