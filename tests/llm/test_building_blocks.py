"""Tests for word tokenization, full-text encoding, prefix sums and connected components."""

import itertools
import random
import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labelmill.llm import words
from labelmill.llm.components import connected_components
from labelmill.llm.encoding import Encoder, resolve_tokenizer_path
from labelmill.llm.ordering import with_prefix_sums
from labelmill.llm.steps import join_aggregate, scratch_tables
from labelmill.llm.tiles import merge_components
from labelmill.sources.paths import exists
from tests.llm.corpora import reference_connected_components
from tests.support import create_df, physical_plan

CHARACTERS = " \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000.,'!aAbBé1İ語😊\u0301\x00"
PARTS = [*CHARACTERS, "  ", "'s", " the", "x" * 40, "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=30).map("".join), min_size=1, max_size=6
)


def assert_same_up_to_relabeling(hashed_rows, raw_rows):
    assert [len(row) for row in hashed_rows] == [len(row) for row in raw_rows]
    pairs = set(zip(itertools.chain(*hashed_rows), itertools.chain(*raw_rows)))
    assert (
        len(pairs)
        == len({hashed for hashed, _ in pairs})
        == len({raw for _, raw in pairs})
    )


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashes_match_iff_words_match(texts, size):
    def reference_shingles(text):
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
        )
        return [
            tuple(tokens[start : start + size])
            for start in range(max(len(tokens) - size + 1, bool(tokens)))
        ]

    hashed = words.hash_shingles(
        words.tokenize_on_whitespace(pa.array(["cut off", *texts])[1:]).hashes,
        size,
        keep_short=True,
    )
    assert_same_up_to_relabeling(hashed, list(map(reference_shingles, texts)))


@given(TEXTS)
@settings(deadline=None)
def test_plain_words_extracts_runs_of_letters_marks_and_digits(texts):
    tokens = words.plain_words(pa.array(texts))
    for row, text in enumerate(texts):
        word_mask = "".join(
            "w" if unicodedata.category(character)[0] in "LMN" else " "
            for character in text
        )
        assert list(zip(*tokens.character_offsets(row))) == [
            match.span() for match in re.finditer("w+", word_mask)
        ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_ids_and_spans_match_full_text_tokenization(name):
    encoder = Encoder(Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @given(TEXTS)
    @settings(deadline=None, max_examples=500)
    def assert_matches_tokenizer(texts):
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [ids.tolist() for ids in encoder.ids(pa.array(texts), 7)] == [
            [*encoded.ids, 7] for encoded in expected
        ]
        spans = [list(zip(*bounds)) for bounds in zip(*encoder.spans(pa.array(texts)))]
        assert spans == [encoded.offsets for encoded in expected]

    assert_matches_tokenizer()


def test_prefix_sums_follow_key_order_with_duplicate_keys(spark):
    df = spark.range(500).select(
        (F.col("id") * 7 % 90).alias("key"), (F.col("id") % 5 + 1).alias("amount")
    )
    ordered, totals = with_prefix_sums(df, "key", {"before": F.col("amount")})
    prefix_sums, keys, amounts = zip(
        *sorted(ordered.select("before", "key", "amount").collect())
    )
    assert list(keys) == sorted(keys)
    assert [*prefix_sums, totals["before"]] == list(
        itertools.accumulate(amounts, initial=0)
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *((99, leaf) for leaf in range(50, 99)),
        (45, 45),
        (99, 50),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    expected = reference_connected_components(range(300), edges)
    with scratch_tables(spark, "test") as store:
        roots = connected_components(
            create_df(spark, edges, "node long, other long"), store
        )
        assert dict(roots.collect()) == {
            node: root for node, root in expected.items() if node != root
        }
        scratch_file = roots.inputFiles()[0]
    assert not exists(spark, scratch_file)
    assert merge_components(np.arange(300), *np.array(edges).T).tolist() == list(
        expected.values()
    )


def test_join_aggregate_uses_skew_join_for_hot_key(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 10_000,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 10_000,
        }
    )
    skewed_key = F.when(F.col("id") % 50 > 0, 0).otherwise(F.col("id"))
    df = spark.range(40_000, numPartitions=8).withColumn("key", skewed_key)
    joined = join_aggregate(df, df.groupBy("key").count(), "key")
    assert len(joined.collect()) == 40_000
    assert "skew=true" in physical_plan(joined, capsys)
