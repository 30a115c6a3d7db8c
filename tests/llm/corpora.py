"""Small test corpora and brute-force reference helpers. All texts are synthetic."""

import random

import duckdb
import numpy as np

from tests.support import create_df, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka ri to mu sen na yo shi".split(),
    "bb": "sch ung keit ver ö ach ein ge".split(),
    "cc": "до ва ски не про ль жи ток".split(),
}
CLASHING_NAMES = (
    "key row node root band bucket signature digest n_shingles component_id kept repeat ids start n_tokens "
    "score verdict toxic posterior votes draw share weight x0 _range _key shard slot sections matches "
    "notices partition seeds words label features with.dot"
).split()


def generate_text(seed, n_words, lang="aa"):
    """Generate random text in a synthetic language, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


def create_documents_df(spark, texts):
    """Create a ``(doc_id, text)`` DataFrame with sequential ids starting at 0."""
    return create_df(spark, enumerate(texts), "doc_id long, text string")


LONG_TEXT = "\n".join(generate_text(seed, 100) + "." for seed in range(1_000, 2_500))
EDGE_CASE_ROWS = [
    (1, generate_text(1, 40), "aa", "web", 300),
    (2, None, "aa", "web", None),
    (3, "", None, None, 0),
    (4, " \t\n\n", "bb", "web", 4),
    (5, LONG_TEXT, "aa", "books", len(LONG_TEXT)),
    (6, generate_text(6, 30, "bb"), "bb", None, 300),
    (6, generate_text(6, 30, "bb"), "bb", None, 300),
    (7, generate_text(6, 30, "bb"), None, "web", 300),
    (8, generate_text(8, 25, "cc"), "cc", "web", 300),
    (8, generate_text(9, 25, "cc"), "cc", "web", 300),
    (None, generate_text(10, 35), "aa", "web", 300),
    (None, None, None, None, None),
    (-9, "12 + 30 = 42 😊\x00 !", "aa", "forum", 16),
    (2**62, "Ka", "aa", "forum", 2),
]


def decode_token_ids(data):
    """Decode a binary value of little-endian uint32 token ids into a list."""
    return np.frombuffer(data, "<u4").tolist()


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def assert_equals_sql(df, sql, data_dir, table):
    """Assert that ``df`` has the same columns and rows as a DuckDB query over one table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert sorted(collect_sorted_tuples(df)) == sorted(expected.fetchall())
