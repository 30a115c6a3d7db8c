"""Tests for license detection. All notices in these texts are synthetic."""

import itertools
import random

import pyarrow as pa
import pytest

from labelmill.llm import licenses, queries
from labelmill.llm.license_templates import TEMPLATES, LicenseTemplate
from labelmill.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpora import (
    LONG_TEXT,
    replace_random_words,
    create_documents_df,
    generate_text,
)
from tests.support import physical_plan, read_stored_rows


def scan_notices(texts, templates=TEMPLATES):
    return LicenseScanner(
        templates, licenses.MIN_CONTAINMENT, licenses.MISS_RATE
    ).notices(pa.array(texts))


def test_distinguishes_similar_templates_at_any_offset():
    texts = [
        f"{generate_text(seed, seed)}\n{template.text}\n{generate_text(0, 9)}"
        for seed, template in enumerate(TEMPLATES)
    ]
    actual = [[notice[:3] for notice in notices] for notices in scan_notices(texts)]
    assert actual == [
        [(template.license, template.category, 1.0)] for template in TEMPLATES
    ]


def test_retrieval_matches_exact_containment():
    def get_bigrams(text):
        return set(itertools.pairwise(text.split()))

    rng = random.Random(0)
    templates = [
        LicenseTemplate(str(seed), "permissive", generate_text(seed, 6 + 4 * seed))
        for seed in range(40)
    ]
    texts, expected = [], []
    for seed, template in enumerate(templates * 8):
        edited_text = replace_random_words(
            template.text, seed, rng.randint(0, len(template.text.split()) // 6)
        )
        texts.append(
            f"{generate_text(seed, rng.randrange(300), 'bb')} {edited_text} {generate_text(seed, 20, 'cc')}"
        )
        containment = len(get_bigrams(edited_text) & get_bigrams(template.text)) / len(
            get_bigrams(template.text)
        )
        expected.append(
            [(template.license, "permissive", containment)]
            if containment >= 0.8
            else []
        )
    assert [
        [notice[:3] for notice in notices] for notices in scan_notices(texts, templates)
    ] == expected
    assert 30 < expected.count([]) < 200


@pytest.mark.parametrize("similarity", [0.03, 0.2, 0.5])
def test_lsh_band_count_meets_target_miss_rate(similarity):
    assert (1 - similarity**2) ** licenses.min_bands_required(similarity, 1e-6) <= 1e-6


def test_notice_offsets_are_correct_in_long_text(spark):
    text = f"é😊 ALL RIGHTS\nreserved! {LONG_TEXT} Licensed under CC BY-NC 4.0. Licensed under the MIT license"
    (row,) = scan_licenses(create_documents_df(spark, [text])).collect()
    assert [
        (notice.license, text[notice.char_start : notice.char_end])
        for notice in row.notices
    ] == [
        ("LicenseRef-All-Rights-Reserved", "ALL RIGHTS\nreserved"),
        ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
        ("MIT", "Licensed under the MIT license"),
    ]


def test_ignores_incidental_license_mentions():
    texts = [
        "She studied at MIT and holds a license.",
        "All rights of way are reserved.",
        "licensed under the law",
    ]
    fragmented_notice = f"released under the {generate_text(1, 200)} the MIT License"
    assert scan_notices([*texts, fragmented_notice]) == [[]] * 4


def test_edge_case_rows_produce_no_notices_and_no_shuffle(odd_docs, no_docs, capsys):
    result = scan_licenses(odd_docs)
    assert [row.notices for row in result.collect()] == [[]] * odd_docs.count()
    assert "Exchange" not in physical_plan(result, capsys)
    assert scan_licenses(no_docs).isEmpty()
    assert scan_notices(["All rights reserved."], templates=[]) == [[]]


def test_query_finds_exactly_the_declared_licenses(spark, tables):
    license_phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    assert dict(
        queries.license_notices(spark, tables).select("doc_id", "licenses").collect()
    ) == {
        doc["doc_id"]: " AND ".join(
            name for name, phrase in license_phrases.items() if phrase in doc["text"]
        )
        for doc in read_stored_rows(tables, "documents")
    }
