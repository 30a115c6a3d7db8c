"""Cross-parse texts into the longest phrases that occur in an exemplar text (Ziv and Merhav, 1993).

The exemplar's suffix automaton accepts exactly its substrings. A missing transition ends the current
phrase and starts the next, so parsing takes one table lookup per byte. Texts are split into segments,
and parsing is vectorised across segments with NumPy; phrases never cross a segment boundary.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labelmill.llm.batches import Ragged, concat_ranges, prefix_sums
from labelmill.llm.words import unicode_category_mask

SEGMENT_BYTES = 256
EDGE_TYPE = np.dtype([("source", "<i4"), ("byte", "u1"), ("target", "<i4")])

# UTF-8 never uses this byte.
_PADDING = 0xFF


def normalize_to_bytes(texts: pa.Array) -> Ragged:
    """Return each text's lowercased letters and marks as bytes, collapsing separators after a word to a space."""
    utf8 = Ragged.of_binary(pc.utf8_lower(texts))
    in_word = unicode_category_mask(utf8.values, "LM")
    follows_word = np.concatenate([[False], in_word])
    follows_word[utf8.offsets] = False
    return utf8.with_values(np.where(in_word, utf8.values, np.uint8(0x20))).where(
        in_word | follows_word[:-1]
    )


def build_suffix_automaton(exemplar: bytes) -> np.ndarray:
    """Return the edges of the exemplar's suffix automaton, with initial state 0 (Blumer et al., 1985)."""
    edges = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for byte in exemplar:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state].get(byte) == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    return np.array(
        [
            (source, *edge)
            for source, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ],
        EDGE_TYPE,
    )


class Segments:
    """Normalised texts split into padded, fixed-size segments, stored with one column per segment."""

    def __init__(self, texts: Ragged):
        self._offsets = prefix_sums(-(-texts.lengths // SEGMENT_BYTES))
        padded = np.full(self._offsets[-1] * SEGMENT_BYTES, _PADDING, np.uint8)
        padded[concat_ranges(self._offsets[:-1] * SEGMENT_BYTES, texts.lengths)] = (
            texts.values
        )
        self._steps = padded.reshape(-1, SEGMENT_BYTES).T.tobytes()

    def count_phrases(self, edges: np.ndarray) -> np.ndarray:
        """Count the phrases in each text's cross-parse. A byte absent from the exemplar counts as one phrase."""
        symbols, table, phrase_start_limit = _build_transition_table(edges)
        states = np.zeros(self._offsets[-1], np.int32)
        indices = np.empty(len(states), np.intp)
        counts = np.zeros(len(states), np.int16)
        for step_symbols in np.frombuffer(
            self._steps.translate(symbols), np.uint8
        ).reshape(SEGMENT_BYTES, -1):
            np.add(states, step_symbols, out=indices)
            table.take(indices, out=states, mode="clip")
            counts += states < phrase_start_limit
        return Ragged(counts, self._offsets).sums()


def _build_transition_table(edges: np.ndarray) -> tuple[bytes, np.ndarray, int]:
    """Return the byte-to-symbol map, the flat transition table of row offsets, and the phrase-start limit.

    Offsets below the limit mark a new phrase. Row 0 is the state after an unknown byte, followed by the
    states after the first byte of a phrase, the state after padding, and the automaton's own states.
    """
    alphabet = np.flatnonzero(np.bincount(edges["byte"]))
    pad_symbol = len(alphabet) + 1
    width = len(alphabet) + 2
    symbols = np.zeros(256, np.uint8)
    symbols[alphabet], symbols[_PADDING] = np.arange(1, pad_symbol), pad_symbol
    table = np.tile(
        np.arange(width, dtype=np.int32) * width, (width + edges["target"].max() + 1, 1)
    )
    table[width + edges["source"], symbols[edges["byte"]]] = (
        width + edges["target"]
    ) * width
    table[1:pad_symbol] = table[table[width, 1:pad_symbol] // width]
    return symbols.tobytes(), table.ravel(), pad_symbol * width
