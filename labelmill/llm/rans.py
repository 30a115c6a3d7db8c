"""Static range asymmetric numeral system (rANS) coder for blocks of token ids.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Consecutive ids are interleaved across coder states (lanes), which share one stream of 32-bit words
and are updated together as a single NumPy array.
"""

import zlib
from typing import NamedTuple

import numpy as np

from labelmill.llm.batches import prefix_sums
from labelmill.llm.encoding import ID_TYPE

STATE_TYPE = np.dtype("<i8")
WORD_TYPE = np.dtype("<u4")
MAX_LANES = 512
STEPS_PER_CHECKPOINT = 512

# Renormalization keeps each state in the range [2 ** _FLOOR_BITS, 2 ** 63).
_FLOOR_BITS = 31
_WORD_BITS = 32


class CorruptBlockError(ValueError):
    """Raised when a block of token ids is truncated or fails checksum validation."""


class Checkpoint(NamedTuple):
    """Coder state and checksum needed to decode and verify ``n_ids`` ids without decoding earlier ones."""

    first_id: int
    n_ids: int
    first_word: int
    states: bytes
    ids_crc32: int


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two, keeping nonzero counts nonzero."""
    is_nonzero = counts > 0
    if not is_nonzero.any():
        return counts
    total = 1 << min(_FLOOR_BITS, max(20, int(is_nonzero.sum()).bit_length() + 4))
    frequencies = is_nonzero + (
        counts / counts.sum() * (total - is_nonzero.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCoder:
    """rANS encoder and decoder backed by a static frequency table indexed by token id."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = frequencies.astype(np.int64)
        self._below = prefix_sums(frequencies)
        self._bits = int(self._below[-1]).bit_length() - 1
        self._id_at = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[Checkpoint]]:
        """Encode a block into words and checkpoints. Ids are encoded in reverse so that they decode in order."""
        frequencies = self._frequency[ids]
        cum_frequencies = self._below[ids]
        if not frequencies.all():
            raise ValueError("An id has no frequency in the table")
        n_lanes = int(np.clip(len(ids) // STEPS_PER_CHECKPOINT, 1, MAX_LANES))
        stride = n_lanes * STEPS_PER_CHECKPOINT
        lanes = np.full(n_lanes, 1 << _FLOOR_BITS, STATE_TYPE)
        emitted, n_emitted, snapshots = [], 0, []
        for start in reversed(range(0, len(ids), n_lanes)):
            step_frequencies = frequencies[start : start + n_lanes]
            states = lanes[: len(step_frequencies)]
            overflow_lanes = np.flatnonzero(
                states >> (_FLOOR_BITS + _WORD_BITS - self._bits) >= step_frequencies
            )
            emitted.append(states[overflow_lanes].astype(WORD_TYPE))
            n_emitted += len(overflow_lanes)
            states[overflow_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(states, step_frequencies)
            states[:] = (
                (quotient << self._bits)
                + remainder
                + cum_frequencies[start : start + n_lanes]
            )
            if start % stride == 0:
                snapshots.append((start, n_emitted, lanes.tobytes()))
        checkpoints = []
        for start, words_after, states in reversed(snapshots):
            segment = ids[start : start + stride].astype(ID_TYPE)
            checkpoints.append(
                Checkpoint(
                    start,
                    len(segment),
                    n_emitted - words_after,
                    states,
                    zlib.crc32(segment),
                )
            )
        return b"".join(reversed(emitted)), checkpoints

    def decode(self, words: bytes, checkpoint: Checkpoint) -> np.ndarray:
        """Decode and verify the ids from ``checkpoint`` up to the next checkpoint in the block."""
        stream = np.frombuffer(words, WORD_TYPE, len(words) // WORD_TYPE.itemsize)
        lanes = np.frombuffer(checkpoint.states, STATE_TYPE).copy()
        ids = np.empty(checkpoint.n_ids, ID_TYPE)
        position = checkpoint.first_word
        for start in range(0, len(ids), len(lanes)):
            states = lanes[: len(ids) - start]
            slot = states & ((1 << self._bits) - 1)
            symbols = self._id_at[slot].astype(np.intp)
            ids[start : start + len(states)] = symbols
            states[:] = (
                self._frequency[symbols] * (states >> self._bits)
                + slot
                - self._below[symbols]
            )
            underflow_lanes = np.flatnonzero(states < 1 << _FLOOR_BITS)
            refill = stream[position : position + len(underflow_lanes)]
            if len(refill) < len(underflow_lanes):
                raise CorruptBlockError("A block of token ids ends too early")
            states[underflow_lanes] = states[underflow_lanes] << _WORD_BITS | refill
            position += len(underflow_lanes)
        if zlib.crc32(ids) != checkpoint.ids_crc32:
            raise CorruptBlockError("A block of token ids does not match its checksum")
        return ids
