"""End-to-end tests for the corpus pipeline. All injected texts are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    decode_token_ids,
    generate_text,
)
from tests.support import create_df, collect_sorted_tuples

BENCHMARK_ITEM = generate_text(9_000, 30)
TOXIC_TEXTS = ["idiot scum stupid", "moron trash vile", "pathetic loser garbage"]


@pytest.fixture
def folder(spark, tmp_path):
    create_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    labels = create_df(
        spark, [(doc_id, 0) for doc_id in range(50)], "doc_id long, toxic int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_removes_exactly_the_expected_documents(spark, folder, encode):
    clean_texts = {
        doc_id: generate_text(doc_id, 1_500 if doc_id == 0 else 120)
        for doc_id in range(100)
    }
    rejects_by_stage = {
        "language_id": {100: None, 101: "12345 !!!"},
        "toxicity": {
            200 + seed: f"{generate_text(200 + seed, 90)} {TOXIC_TEXTS[seed % 3]}"
            for seed in range(15)
        },
        "near_dedup": {
            300: clean_texts[1],
            301: replace_random_words(clean_texts[2], 0, 1),
            302: clean_texts[3].upper(),
        },
        "decontamination": {
            400: f"{generate_text(400, 200)} {BENCHMARK_ITEM}",
            401: f"{BENCHMARK_ITEM[120:]} {generate_text(401, 50)} {BENCHMARK_ITEM[:120]}",
        },
    }
    texts = clean_texts | {
        doc_id: text
        for rejects in rejects_by_stage.values()
        for doc_id, text in rejects.items()
    }
    rows = [
        (doc_id, text, None if doc_id == 7 else "aa", None, 0)
        for doc_id, text in texts.items()
    ]
    create_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )

    chunks = corpus_pipeline.run(spark, folder, f"{folder}/out")
    for stage, rejects in rejects_by_stage.items():
        rows = [row for row in rows if row[0] not in rejects]
        assert (
            sorted(collect_sorted_tuples(spark.read.parquet(f"{folder}/out/{stage}")))
            == rows
        )
    token_ids_by_doc = dict.fromkeys(clean_texts, ())
    for chunk in sorted(chunks.collect()):
        token_ids_by_doc[chunk.doc_id] += tuple(decode_token_ids(chunk.ids))
    assert token_ids_by_doc == {
        doc_id: (*encode(text), 1) for doc_id, text in clean_texts.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, odd_docs, no_docs, name, stage
):
    result = stage(spark, odd_docs, folder)
    assert {1, 5, 6, 8, None} <= {
        row.doc_id for row in result.select("doc_id").collect()
    }
    assert name == "packing" or result.dtypes == odd_docs.dtypes
    assert stage(spark, no_docs, folder).isEmpty()
