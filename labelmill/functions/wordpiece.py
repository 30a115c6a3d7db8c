"""Uncased WordPiece tokenisation (Wu et al., 2016) as a column function.

Spark has no Unicode decomposition or longest-match search, so this step runs in Python. Arrow
splits each batch on spaces and reassembles it; Python encodes each distinct chunk only once.
"""

import string
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from labelmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

UNK_TOKEN = "[UNK]"
CONTINUATION_PREFIX = "##"
MAX_WORD_LENGTH = 100
CHUNK_CACHE_SIZE = 200_000

_IDEOGRAPH_NAMES = ("CJK UNIFIED IDEOGRAPH", "CJK COMPATIBILITY IDEOGRAPH")


def encode_wordpiece(text: Column, token_ids: Mapping[str, int]) -> Column:
    """Encode text as WordPiece token ids, without truncation. Null text yields an empty array."""

    @F.arrow_udf("array<bigint>")
    def wordpiece(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def encode(chunk: str) -> list[int]:
            return [
                token_id
                for word in _basic_tokenize(chunk)
                for token_id in _tokenize_word(word, token_ids)
            ]

        cached_encode = lru_cache(CHUNK_CACHE_SIZE)(encode)

        def encode_chunk(chunk: str) -> list[int]:
            return (
                cached_encode(chunk) if len(chunk) <= MAX_WORD_LENGTH else encode(chunk)
            )

        return (_encode_batch(texts, encode_chunk) for texts in batches)

    return wordpiece(F.coalesce(text, F.lit("")))


def _encode_batch(
    texts: pa.Array, encode_chunk: Callable[[str], list[int]]
) -> pa.Array:
    chunks = pc.split_pattern(texts, " ")
    dict_encoded = chunks.flatten().dictionary_encode()
    distinct_chunk_ids = pa.array(
        map(encode_chunk, dict_encoded.dictionary.to_pylist()), pa.list_(pa.int64())
    )
    ids_per_chunk = distinct_chunk_ids.take(dict_encoded.indices)
    offsets = np.asarray(ids_per_chunk.offsets)[np.asarray(chunks.offsets)]
    return pa.ListArray.from_arrays(offsets, ids_per_chunk.flatten())


def _basic_tokenize(chunk: str) -> list[str]:
    """Strip control characters and accents, lowercase, and split into words, punctuation and CJK ideographs."""
    if chunk.isascii() and chunk.isalnum():
        return [chunk.lower()]
    decomposed = unicodedata.normalize(
        "NFD", "".join(filter(_is_visible_or_space, chunk))
    )
    normalized = "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    ).lower()
    return "".join(
        f" {char} " if _is_punctuation_or_cjk(char) else char for char in normalized
    ).split()


def _is_visible_or_space(char: str) -> bool:
    if unicodedata.category(char) in ("Cc", "Cf"):
        return char in "\t\n\r"
    return char != "\N{REPLACEMENT CHARACTER}"


def _is_punctuation_or_cjk(char: str) -> bool:
    if char.isascii():
        return char in string.punctuation
    is_ideograph = unicodedata.name(char, "").startswith(_IDEOGRAPH_NAMES)
    return is_ideograph or unicodedata.category(char).startswith("P")


def _tokenize_word(word: str, token_ids: Mapping[str, int]) -> list[int]:
    """Tokenise by greedy longest match. A word that is too long or not fully matched maps to ``[UNK]``."""
    if len(word) > MAX_WORD_LENGTH:
        return [token_ids[UNK_TOKEN]]
    subword_ids = []
    while word:
        prefix = CONTINUATION_PREFIX if subword_ids else ""
        match_length = next(
            (n for n in range(len(word), 0, -1) if prefix + word[:n] in token_ids), 0
        )
        if not match_length:
            return [token_ids[UNK_TOKEN]]
        subword_ids.append(token_ids[prefix + word[:match_length]])
        word = word[match_length:]
    return subword_ids
