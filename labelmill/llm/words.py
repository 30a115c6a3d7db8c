"""Vectorized tokenization, character classification and shingling on the UTF-8 buffer of a batch of texts.

Words are represented by 64-bit hashes. The collision probability for two distinct words or shingles
is about 5e-20.
"""

import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from labelmill.llm.batches import Ragged, concat_ranges

KARP_RABIN_BASE = np.uint64(0x9E3779B97F4A7C15)
STEM_LENGTH = 5

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """The word hashes of each text, with the words' byte offsets in the lowercased UTF-8 buffer."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray
    utf8: Ragged

    def character_offsets(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word in one text, in code points."""
        char_starts = self.utf8.offsets[row] + np.flatnonzero(
            char_start_mask(self.utf8[row])
        )
        starts, ends = (
            self.hashes.with_values(offsets)[row]
            for offsets in (self.starts, self.ends)
        )
        return np.searchsorted(char_starts, starts), np.searchsorted(char_starts, ends)

    def stems(self, length: int = STEM_LENGTH) -> "Words":
        """Truncate words to ``length`` characters for language-independent stemming (McNamee et al., 2009)."""
        data = self.utf8.values
        char_starts = np.append(
            np.flatnonzero(char_start_mask(data)), np.full(length, len(data))
        )
        ends = np.minimum(
            self.ends, char_starts[np.searchsorted(char_starts, self.starts) + length]
        )
        hashes = _hash_spans(data, self.starts, ends - self.starts)
        return Words(self.hashes.with_values(hashes), self.starts, ends, self.utf8)

    def spellings(self, positions: Iterable[int]) -> pa.Array:
        """Return the strings at the given positions in the flattened word sequence."""
        return pa.array(
            [
                self.utf8.values[self.starts[i] : self.ends[i]].tobytes()
                for i in positions
            ],
            pa.string(),
        )


def tokenize_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    utf8 = Ragged.of_binary(pc.ascii_lower(texts))
    data = utf8.values
    return _tokenize_by_mask(utf8, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def plain_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters, marks and digits, ignoring punctuation and whitespace."""
    utf8 = Ragged.of_binary(pc.utf8_lower(texts))
    return _tokenize_by_mask(utf8, unicode_category_mask(utf8.values, "LMN"))


def plain_stems(texts: pa.Array) -> Words:
    """Tokenize texts with ``plain_words`` and stem each word."""
    return plain_words(texts).stems()


def char_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first byte of each UTF-8 character."""
    return (data & 0xC0) != 0x80


def unicode_category_mask(data: np.ndarray, categories: str) -> np.ndarray:
    """Return a mask selecting all bytes of characters whose major Unicode category is in ``categories``."""

    def in_categories(code_points: list[int]) -> np.ndarray:
        return np.array(
            [
                unicodedata.category(chr(point))[0] in categories
                for point in code_points
            ],
            bool,
        )

    mask = np.concatenate([in_categories(list(range(0x80))), np.ones(0x80, bool)])[data]
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    points = data[lead_offsets] & (0x7F >> widths)
    for byte_idx in (1, 2, 3):
        pending = np.flatnonzero(widths > byte_idx)
        points[pending] = (
            points[pending] << 6 | data[lead_offsets[pending] + byte_idx] & 0x3F
        )
    unique_points = np.unique(points)
    is_excluded = np.isin(points, unique_points[~in_categories(unique_points.tolist())])
    mask[concat_ranges(lead_offsets[is_excluded], widths[is_excluded])] = False
    return mask


def hash_shingles(words: Ragged, size: int, keep_short: bool = False) -> Ragged:
    """Return the Karp-Rabin hash of each shingle of ``size`` words, in text order.

    A text with fewer words has no shingles, unless ``keep_short`` is set, in which case its words form one.
    """
    n_words = words.lengths
    n_shingles = np.maximum(n_words - size + 1, (n_words > 0) & keep_short)
    padded = np.concatenate([words.values, np.zeros(size, np.uint64)])
    hashes = words.values.copy()
    for offset in range(1, size):
        hashes *= KARP_RABIN_BASE
        hashes += padded[offset : offset + len(hashes)]
    short_rows = np.flatnonzero((n_words < size) & (n_shingles > 0))
    hashes[words.offsets[short_rows]] = 0
    for offset in range(size - 1):
        row_starts = words.offsets[short_rows[n_words[short_rows] > offset]]
        hashes[row_starts] = (
            hashes[row_starts] * KARP_RABIN_BASE + words.values[row_starts + offset]
        )
    return Ragged.of_lengths(
        _splitmix64_finalize(hashes[concat_ranges(words.offsets[:-1], n_shingles)]),
        n_shingles,
    )


class HashIndex:
    """A sorted index of hashes, with a prefilter that rejects most misses in a single table lookup."""

    _SIEVE_BITS = 18

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(np.asarray(hashes, np.uint64))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each match in ``hashes`` and its index in ``self.hashes``."""
        shift = np.uint64(64 - self._SIEVE_BITS)
        prefilter = np.zeros(1 << self._SIEVE_BITS, bool)
        prefilter[(self.hashes >> shift).view(np.int64)] = True
        positions = np.flatnonzero(prefilter[(hashes >> shift).view(np.int64)])
        indices = np.minimum(
            np.searchsorted(self.hashes, hashes[positions]), len(self.hashes) - 1
        )
        is_match = self.hashes[indices] == hashes[positions]
        return positions[is_match], indices[is_match]


def _tokenize_by_mask(utf8: Ragged, in_word: np.ndarray) -> Words:
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[utf8.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = _hash_spans(utf8.values, starts, ends - starts)
    return Words(
        Ragged(hashes, np.searchsorted(starts, utf8.offsets)), starts, ends, utf8
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in vectorized 8-byte blocks; the few long spans are hashed individually."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    first_block = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = _splitmix64_finalize(
        lengths.view(np.uint64) * KARP_RABIN_BASE ^ first_block
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        block = (
            windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = _splitmix64_finalize(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place (Steele, Lea and Flood, 2014)."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values
