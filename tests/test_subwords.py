"""Tests for subword encoding. The corrupted texts are synthetic test data."""

import numpy as np
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from labelmill.functions.contractions import ENGLISH_EXPANSIONS
from labelmill.operators.subwords import SubwordEncoder
from labelmill.plans import features
from labelmill.plans.side_tables import load_subword_encoder
from labelmill.sources.datasets import store
from tests import brute_force
from tests.awkward import generate_edge_case_texts
from tests.support import (
    create_df,
    collect_ordered_by_id,
    read_stored_rows,
    texts,
    collect_sorted_tuples,
)

PIECES = ["[UNK]", "[CLS]", "[SEP]", "[PAD]", "a", "ab", "##bc", "##a", "!", "雨"]
ENCODER = SubwordEncoder({piece: token_id for token_id, piece in enumerate(PIECES)})


def build_reference_encoder(token_ids):
    """Return a reference WordPiece encoding function backed by the tokenizers library."""
    tokenizer = Tokenizer(models.WordPiece(token_ids, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.BertNormalizer()
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def encode(text):
        piece_ids = tokenizer.encode(text or "").ids
        input_ids = [token_ids["[CLS]"], *piece_ids[:62], token_ids["[SEP]"]]
        pad_len = 64 - len(input_ids)
        return (
            len(piece_ids) + 2,
            input_ids + [token_ids["[PAD]"]] * pad_len,
            [1] * len(input_ids) + [0] * pad_len,
        )

    return encode


def test_encode_tokenizes_greedily_then_truncates_and_pads(spark):
    encoded_df = ENCODER.encode(
        texts(spark, [None, "Á\x1fBA", "abc", "a!雨雨a"]), max_len=5
    )
    rows = collect_ordered_by_id(encoded_df, "n_tokens", "input_ids", "attention_mask")
    assert [
        (n, " ".join(PIECES[i] for i in ids), sum(mask)) for n, ids, mask in rows
    ] == [
        (2, "[CLS] [SEP] [PAD] [PAD] [PAD]", 2),
        (4, "[CLS] ab ##a [SEP] [PAD]", 4),
        (3, "[CLS] [UNK] [SEP] [PAD] [PAD]", 3),
        (7, "[CLS] a ! 雨 [SEP]", 5),
    ]
    assert encoded_df.dtypes[-2:] == [
        ("input_ids", "array<bigint>"),
        ("attention_mask", "array<int>"),
    ]


def test_token_ids_match_tokenizers_library(spark, small_tables):
    encoder = load_subword_encoder(spark, small_tables)
    values = generate_edge_case_texts(2_000) + [
        row["text"] for row in read_stored_rows(small_tables, "examples")
    ]
    actual = collect_ordered_by_id(
        encoder.encode(texts(spark, values)), "n_tokens", "input_ids", "attention_mask"
    )
    assert actual == list(map(build_reference_encoder(encoder.token_ids), values))


def test_every_example_is_encoded(spark, awkward_tables):
    encode = build_reference_encoder(
        load_subword_encoder(spark, awkward_tables).token_ids
    )
    expected = [
        (row["example_id"], *encode(row["text"]))
        for row in read_stored_rows(awkward_tables, "examples")
    ]
    assert sorted(features.subword_encode(spark, awkward_tables).collect()) == sorted(
        expected
    )


def test_transformer_inputs_are_cleaned_punctuated_and_partitioned_by_split(
    spark, small_tables, tmp_path
):
    encode = build_reference_encoder(
        load_subword_encoder(spark, small_tables).token_ids
    )
    label_by_emotion = {
        row["emotion"]: row["label"]
        for row in read_stored_rows(small_tables, "label_names")
    }
    expected = []
    for row in read_stored_rows(small_tables, "examples"):
        text = brute_force.clean(row["text"], ENGLISH_EXPANSIONS)
        if 15 <= len(text) <= 300:
            _, ids, mask = encode(text if text[-1] in ".!?" else text + ".")
            expected.append(
                (
                    row["example_id"],
                    row["split"],
                    label_by_emotion.get(row["emotion"]),
                    ids,
                    mask,
                )
            )
    store(spark.sql("SELECT 1 AS example_id, 'stale' AS split"), str(tmp_path), "split")
    stored_df = features.transformer_inputs(spark, small_tables, str(tmp_path))
    assert sorted(stored_df.collect()) == sorted(expected)
    assert len(list(tmp_path.glob("split=*"))) == 3


def test_token_reports_match_reference_counts(spark, awkward_tables):
    encode = build_reference_encoder(
        load_subword_encoder(spark, awkward_tables).token_ids
    )
    train_texts = [
        row["text"]
        for row in read_stored_rows(awkward_tables, "examples")
        if row["split"] == "train"
    ]
    lengths = [encode(text)[0] for text in train_texts if text is not None]
    profile = (
        features.token_length_profile(spark, awkward_tables)
        .where("split = 'train'")
        .first()
    )
    expected = [
        len(lengths),
        np.mean(lengths),
        *np.quantile(lengths, [0.5, 0.95, 0.99]),
        max(lengths),
    ]
    assert list(profile[1:7]) == pytest.approx(expected)

    cleaned_texts = [
        brute_force.clean(text, ENGLISH_EXPANSIONS) for text in train_texts
    ]
    lengths = np.array(
        [encode(text)[0] for text in cleaned_texts if 15 <= len(text) <= 300]
    )
    assert sorted(features.truncation_tradeoff(spark, awkward_tables).collect()) == [
        (
            n,
            len(lengths),
            sum(lengths > n),
            sum((lengths - n).clip(0)),
            sum((n - lengths).clip(0)),
        )
        for n in (16, 32, 48, 64, 96, 128)
    ]


def test_token_statistics(spark):
    rows = [("a", "a"), ("a", "aba ? ? !"), ("a", None), ("empty", ""), ("null", None)]
    df = create_df(spark, rows, "split string, text string")
    assert collect_sorted_tuples(ENCODER.length_profile(df)) == [
        (
            "a",
            2,
            5.0,
            5.0,
            pytest.approx(6.8),
            pytest.approx(6.96),
            7,
            pytest.approx(1 / 3),
        ),
        ("empty", 1, 2.0, 2.0, 2.0, 2.0, 2, None),
    ]
    assert collect_sorted_tuples(ENCODER.truncation_tradeoff(df, [3, 8])) == [
        (3, 5, 1, 4, 3),
        (8, 5, 0, 0, 24),
    ]
    assert collect_sorted_tuples(ENCODER.truncation_tradeoff(df.limit(0), [3])) == [
        (3, 0, 0, 0, 0)
    ]


def test_load_rejects_vocabulary_without_special_tokens(spark):
    with pytest.raises(ValueError, match=r"lacks \[CLS\]"):
        SubwordEncoder.load(create_df(spark, [(0, "a")], "token_id long, piece string"))
