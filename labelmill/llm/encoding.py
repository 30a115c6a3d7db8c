"""Tokenize full texts using a tokenizer file from the ``tokenizers`` library.

Byte-level BPE never merges across word boundaries, and words repeat within a corpus. For these
tokenizers, texts are split at boundaries, each distinct piece is encoded once, and the ids are gathered
with NumPy. The result equals encoding the unsplit text. Other tokenizers receive the texts unchanged.
"""

import itertools
import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from labelmill.llm.batches import Ragged, prefix_sums
from labelmill.llm.words import char_start_mask

# Operators output token ids as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
ENCODE_BYTES = 4 << 20
MAX_TOKENIZER_BYTES = 256 << 20

_MAX_CACHED_PIECES = 1_000_000
_MAX_CACHED_BYTES = 16 << 20
_PIECES_PER_CALL = 256


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer file and return a function that tasks call to get their encoder."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} has more than {MAX_TOKENIZER_BYTES} bytes")
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Python workers reuse broadcast values across tasks, so the encoder's piece cache is reused too.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


class Encoder:
    """Encodes batches of texts without adding special tokens, truncating or padding."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._is_word_start = np.arange(256) > 0x20
        # These UTF-8 lead bytes can also start non-ASCII whitespace characters.
        self._is_word_start[[0xC2, 0xE1, 0xE2, 0xE3]] = False
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._is_word_start[token.content.encode()[0]] = False
        self._by_pieces = self._is_plain_byte_level()
        self._forget_pieces()

    def ids(self, texts: pa.Array, eos_id: int | None = None) -> Ragged:
        """Return the token ids of each text, with ``eos_id`` appended if provided."""
        ids = (
            self._ids_by_pieces(texts)
            if self._by_pieces
            else self._library_ids(texts.to_pylist())
        )
        if eos_id is None:
            return ids
        return Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], eos_id), ids.lengths + 1
        )

    def spans(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return each token's start (inclusive) and end (exclusive) offsets in code points.

        A token that contains only some bytes of a character spans the whole character.
        """
        if not self._by_pieces:
            encodings = self._tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            offsets = [
                np.array(encoding.offsets, np.int64).reshape(-1, 2)
                for encoding in encodings
            ]
            starts, ends = (
                Ragged.of_rows([pairs[:, column] for pairs in offsets], np.int64)
                for column in (0, 1)
            )
            return starts, ends
        ids = self._ids_by_pieces(texts)
        utf8 = Ragged.of_binary(texts)
        byte_offsets = prefix_sums(self._token_bytes[ids.values])
        char_offsets = prefix_sums(char_start_mask(utf8.values))
        text_starts = np.repeat(char_offsets[utf8.offsets[:-1]], ids.lengths)
        starts = char_offsets[byte_offsets[:-1] + 1] - 1
        ends = char_offsets[byte_offsets[1:]]
        return ids.with_values(starts - text_starts), ids.with_values(
            ends - text_starts
        )

    def _is_plain_byte_level(self) -> bool:
        """Return whether tokens reproduce the text byte for byte and never cross a word boundary."""
        tokenizer = self._tokenizer
        if (
            tokenizer.normalizer
            or tokenizer.post_processor
            or not tokenizer.pre_tokenizer
        ):
            return False
        pre_tokenizer = json.loads(tokenizer.pre_tokenizer.__getstate__())
        model = tokenizer.model
        if (
            pre_tokenizer["type"] != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer["use_regex"]
        ):
            return False
        if (
            not isinstance(model, BPE)
            or model.dropout
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        ):
            return False
        has_all_bytes = all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        return has_all_bytes and all(
            map(_is_standalone_token, tokenizer.get_added_tokens_decoder().values())
        )

    def _edges(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where the byte-level split pattern is guaranteed to start a word."""
        is_boundary = np.zeros(len(data) + 1, bool)
        previous, current = data[:-1], data[1:]
        is_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
        is_boundary[1:-1] = is_letter & ((current == ord(",")) | (current == ord(".")))
        is_boundary[1:-1] |= (
            (current == ord("\n")) & (previous > 0x20) & (previous < 0x7F)
        )
        spaces = np.flatnonzero(previous == ord(" "))
        is_boundary[spaces[self._is_word_start[current[spaces]]]] = True
        return is_boundary

    def _ids_by_pieces(self, texts: pa.Array) -> Ragged:
        if (
            len(self._known) > _MAX_CACHED_PIECES
            or self._known.nbytes > _MAX_CACHED_BYTES
        ):
            self._forget_pieces()
        utf8 = Ragged.of_binary(texts)
        is_boundary = self._edges(utf8.values)
        is_boundary[utf8.offsets] = True
        pieces = Ragged(utf8.values, np.flatnonzero(is_boundary))
        # Cached pieces go first, so they keep their dictionary indices and new pieces are appended.
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays(
            [self._known, pieces.to_binary()]
        ).dictionary_encode()
        new_ids = self._encode_pieces(
            Ragged.of_binary(dict_encoded.dictionary[n_cached:])
        )
        self._known_ids = Ragged.of_lengths(
            np.concatenate([self._known_ids.values, new_ids.values]),
            np.concatenate([self._known_ids.lengths, new_ids.lengths]),
        )
        self._known = dict_encoded.dictionary
        ids = self._known_ids.take(dict_encoded.indices.to_numpy()[n_cached:])
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(pieces.offsets, utf8.offsets)]
        )

    def _encode_pieces(self, pieces: Ragged) -> Ragged:
        """Concatenate pieces that meet at a word boundary, encode them together, and split the ids by byte length."""
        can_concat = self._edges(pieces.values)[pieces.offsets]
        can_concat[1:] &= pieces.lengths > 1
        can_concat[:-1] &= pieces.lengths > 1
        can_concat[::_PIECES_PER_CALL] = False
        concatenated = (
            Ragged(pieces.values, pieces.offsets[~can_concat])
            .to_binary()
            .cast(pa.string())
        )
        ids = self._library_ids(concatenated.to_pylist()).values
        return Ragged(
            ids, np.searchsorted(prefix_sums(self._token_bytes[ids]), pieces.offsets)
        )

    def _library_ids(self, texts: list[str]) -> Ragged:
        rows = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        values = np.fromiter(itertools.chain.from_iterable(rows), ID_TYPE)
        return Ragged.of_lengths(values, np.fromiter(map(len, rows), np.int64))

    def _forget_pieces(self) -> None:
        self._known = pa.array([], pa.binary())
        self._known_ids = Ragged.of_rows([], ID_TYPE)


def _is_standalone_token(token: AddedToken) -> bool:
    """Return whether an added token, like ``<|end|>``, has no split boundary and matches regardless of context."""
    is_bracketed = re.fullmatch(r"[<\[][^\s,.]*[>\]]", token.content) is not None
    return is_bracketed and not (token.lstrip or token.rstrip or token.single_word)
