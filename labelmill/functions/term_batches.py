"""Vectorized equivalent of ``labelmill.functions.terms`` for Arrow batches.

Words are encoded as integer ids right after tokenization to avoid building a string per bigram occurrence.
"""

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from labelmill.functions.terms import unigrams
from labelmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_ASCII_WORD = (string.ascii_letters + string.digits + "_").encode()
_ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or byte in _ASCII_WORD else ord(" ") for byte in range(256)
).lower()


def splittable(text: Column) -> Column:
    """Preprocess text for ``split_words``. Non-ASCII text is tokenized and lowercased in Spark."""
    is_ascii = (F.octet_length(text) == F.length(text)) & F.is_valid_utf8(text)
    return F.when(is_ascii, text).otherwise(F.array_join(unigrams(text), " "))


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize ``splittable`` output, returning the row index and string of each unigram in order."""
    validity, offsets, data = texts.buffers()
    buffer = pa.py_buffer(bytes(data or b"").translate(_ASCII_NORMALIZATION_TABLE))
    normalized = pa.Array.from_buffers(
        texts.type, len(texts), [validity, offsets, buffer], offset=texts.offset
    )
    tokens = pc.split_pattern(normalized, " ")
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 1)
    return pc.list_parent_indices(tokens).filter(
        is_word
    ).to_numpy(), tokens.flatten().filter(is_word)


def count_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms in ``splittable`` output with their total counts and document frequencies."""
    row_ids, words = split_words(texts)
    encoded = words.cast(pa.string()).dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    pair_starts = np.flatnonzero(row_ids[:-1] == row_ids[1:])
    pairs = pa.array(
        word_ids[pair_starts] * len(words) + word_ids[pair_starts + 1]
    ).dictionary_encode()
    bigrams = pc.binary_join_element_wise(
        *map(words.take, np.divmod(pairs.dictionary.to_numpy(), len(words))), " "
    )
    term_ids = np.concatenate([word_ids, len(words) + pairs.indices.to_numpy()])
    term_doc_keys = np.sort(
        term_ids * len(texts) + np.concatenate([row_ids, row_ids[pair_starts]])
    )
    distinct_per_doc = term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0] // len(
        texts
    )
    return (
        pa.concat_arrays([words, bigrams]),
        np.bincount(term_ids),
        np.bincount(distinct_per_doc),
    )


def hash_terms(terms: pa.Array, n_buckets: int) -> np.ndarray:
    """Hash each term to a bucket, deterministically across processes."""
    term_bytes = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, term_bytes), np.int64, len(terms)) % n_buckets


@dataclass(frozen=True, eq=False)
class TermFinder:
    """Looks up a term's vocabulary index by its word ids. Out-of-vocabulary terms map to ``n_terms``."""

    n_terms: int
    words: pa.Array
    of_word: np.ndarray
    pair_codes: np.ndarray
    pair_indices: np.ndarray

    @classmethod
    def of(cls, terms: Sequence[str]) -> "TermFinder":
        word_ids = {}
        encoded_terms = [
            [word_ids.setdefault(word, len(word_ids)) for word in term.split(" ", 1)]
            for term in terms
        ]
        unigram_ids = np.full(len(word_ids) + 1, len(terms))
        pairs = [(np.iinfo(np.int64).max, len(terms))]
        for term_id, (first, *rest) in enumerate(encoded_terms):
            if rest:
                pairs.append((first * len(unigram_ids) + rest[0], term_id))
            else:
                unigram_ids[first] = term_id
        return cls(
            len(terms),
            pa.array(list(word_ids), pa.string()),
            unigram_ids,
            *map(np.array, zip(*sorted(pairs))),
        )

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Encode words as ids. Words that do not appear in any term share the last id."""
        return (
            pc.index_in(words, self.words)
            .fill_null(len(self.words))
            .to_numpy()
            .astype(np.int64)
        )

    def of_pair(self, first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
        """Return the vocabulary index of each bigram."""
        codes = first_ids * len(self.of_word) + second_ids
        positions = self.pair_codes.searchsorted(codes)
        return np.where(
            self.pair_codes[positions] == codes,
            self.pair_indices[positions],
            self.n_terms,
        )

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count known terms in ``splittable`` output as (row, term index, count) arrays, sorted by row and index."""
        row_ids, words = split_words(texts)
        word_ids = self.numbers(words)
        pair_starts = np.flatnonzero(
            (row_ids[:-1] == row_ids[1:])
            & (np.maximum(word_ids[:-1], word_ids[1:]) < len(self.words))
        )
        term_ids = np.concatenate(
            [
                self.of_word[word_ids],
                self.of_pair(word_ids[pair_starts], word_ids[pair_starts + 1]),
            ]
        )
        doc_term_keys = (
            np.concatenate([row_ids, row_ids[pair_starts]]) * self.n_terms + term_ids
        )
        doc_term_keys, counts = np.unique(
            doc_term_keys[term_ids < self.n_terms], return_counts=True
        )
        return *np.divmod(doc_term_keys, self.n_terms), counts
