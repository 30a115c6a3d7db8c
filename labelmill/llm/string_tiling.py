"""Running Karp-Rabin greedy string tiling (Wise, 1993) for a pair of word sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from labelmill.llm.batches import prefix_sums
from labelmill.llm.words import KARP_RABIN_BASE

_BASE_INVERSE = np.uint64(pow(int(KARP_RABIN_BASE), -1, 1 << 64))


class Tile(NamedTuple):
    """A match of ``length`` words, with its start offsets in the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest match of at least ``min_match`` unmarked words.

    Ties are broken by the lowest pattern offset, then the lowest text offset. The search length
    starts at the maximum possible and is halved on each pass, so long matches are marked without
    enumerating the many short matches they contain.
    """
    unmarked = np.ones(len(pattern), bool), np.ones(len(text), bool)
    tiles = []
    search_length = min(len(pattern), len(text))
    while search_length >= min_match and unmarked[0].sum() >= min_match:
        heap = sorted(_maximal_matches(pattern, text, *unmarked, search_length))
        while heap:
            neg_length, pattern_pos, text_pos = heapq.heappop(heap)
            pattern_mask = unmarked[0][pattern_pos : pattern_pos - neg_length]
            text_mask = unmarked[1][text_pos : text_pos - neg_length]
            both_unmarked = pattern_mask & text_mask
            if both_unmarked.all():
                tiles.append(Tile(pattern_pos, text_pos, -neg_length))
                pattern_mask[:] = text_mask[:] = False
                continue
            # This match overlaps an existing tile, so requeue any unmarked segments that are long enough.
            boundaries = np.flatnonzero(
                np.diff(both_unmarked, prepend=False, append=False)
            ).tolist()
            for start, stop in zip(boundaries[::2], boundaries[1::2]):
                if stop - start >= search_length:
                    heapq.heappush(
                        heap, (start - stop, pattern_pos + start, text_pos + start)
                    )
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles


def _maximal_matches(
    pattern: np.ndarray,
    text: np.ndarray,
    pattern_unmarked: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern_pos, text_pos)`` for each maximal unmarked match of ``search_length`` or more words."""
    pattern_starts, pattern_hashes = _hash_unmarked_windows(
        pattern, pattern_unmarked, search_length
    )
    text_starts, text_hashes = _hash_unmarked_windows(
        text, text_unmarked, search_length
    )
    # Index windows by hash and preceding word. If that word also matches, the match starts earlier.
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for pattern_pos, window_hash in zip(pattern_starts, pattern_hashes):
        starts_by_hash[window_hash][
            _previous_unmarked_word(pattern, pattern_unmarked, pattern_pos)
        ].append(pattern_pos)
    for text_pos, window_hash in zip(text_starts, text_hashes):
        for prev_word, starts in starts_by_hash.get(window_hash, {}).items():
            if prev_word is not None and prev_word == _previous_unmarked_word(
                text, text_unmarked, text_pos
            ):
                continue
            for pattern_pos in starts:
                max_length = min(len(pattern) - pattern_pos, len(text) - text_pos)
                pattern_span = slice(pattern_pos, pattern_pos + max_length)
                text_span = slice(text_pos, text_pos + max_length)
                is_match = (
                    (pattern[pattern_span] == text[text_span])
                    & pattern_unmarked[pattern_span]
                    & text_unmarked[text_span]
                )
                length = max_length if is_match.all() else int(is_match.argmin())
                if length >= search_length:
                    yield -length, pattern_pos, text_pos


def _previous_unmarked_word(
    words: np.ndarray, unmarked: np.ndarray, pos: int
) -> int | None:
    return int(words[pos - 1]) if pos and unmarked[pos - 1] else None


def _hash_unmarked_windows(
    words: np.ndarray, unmarked: np.ndarray, size: int
) -> tuple[list[int], list[int]]:
    """Return the start offsets and rolling hashes of all windows of ``size`` unmarked words."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(words), base))
        for base in (KARP_RABIN_BASE, _BASE_INVERSE)
    )
    prefix_hashes = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(words * inverse_powers)]
    )
    n_unmarked = prefix_sums(unmarked)
    starts = np.flatnonzero(n_unmarked[size:] - n_unmarked[:-size] == size)
    return (
        starts.tolist(),
        (
            (prefix_hashes[starts + size] - prefix_hashes[starts]) * powers[starts]
        ).tolist(),
    )
