"""Lookup-based replacement of whole tokens in a single pass, regardless of lexicon size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelmill.functions.characters import (
    APOSTROPHE,
    CURLY_APOSTROPHE,
    NON_WORD,
    REST_OF_WORD,
    WORD,
)
from labelmill.functions.expressions import Lookup, let
from labelmill.functions.text import lowercase


@dataclass(frozen=True)
class TokenPattern:
    """Defines how tokens are matched and normalized into lookup keys.

    ``token`` matches one token, ``gap`` matches everything up to the next, and ``fold`` normalizes a token
    into its key. ``may_occur`` is an optional cheap pre-check that skips the scan for texts that cannot match.
    """

    token: str
    gap: str
    fold: Callable[[Column], Column]
    may_occur: Callable[[Column], Column] | None = None

    def keys(self, text: Column) -> Column:
        """Extract the normalized tokens in order."""
        tokens = F.regexp_extract_all(
            _prepend_space(text), F.lit(rf"\G{self.gap}({self.token})"), 1
        )
        return F.transform(tokens, self.fold)

    def replace(self, text: Column, lookup: Lookup) -> Column:
        """Replace each token found in ``lookup``. Replacement is not recursive."""

        def replace_segment(segment: Column, index: Column) -> Column:
            is_token = index % 2 == 1
            return F.coalesce(F.when(is_token, lookup(self.fold(segment))), segment)

        def replace_tokens(value: Column) -> Column:
            segments = F.regexp_extract_all(
                _prepend_space(value), F.lit(f"{self.token}|{self.gap}"), 0
            )
            return F.substr(
                F.array_join(F.transform(segments, replace_segment), ""), F.lit(2)
            )

        if self.may_occur is None:
            return replace_tokens(text)
        return let(
            text,
            lambda value: F.when(
                self.may_occur(value), replace_tokens(value)
            ).otherwise(value),
        )

    def count_known(self, text: Column, lookup: Lookup) -> Column:
        """Count the tokens that ``replace`` would replace. Null input returns 0."""
        matched_keys = F.filter(self.keys(text), lambda key: lookup(key).isNotNull())
        return F.coalesce(F.array_size(matched_keys), F.lit(0)).cast("long")


def _prepend_space(text: Column) -> Column:
    """Prepend a space so that gaps and tokens always alternate, starting with a gap."""
    return F.concat(F.lit(" "), text)


def _normalize_case_and_apostrophes(token: Column) -> Column:
    return F.replace(lowercase(token), F.lit(CURLY_APOSTROPHE), F.lit("'"))


def _has_apostrophe(text: Column) -> Column:
    return text.contains("'") | text.contains(CURLY_APOSTROPHE)


_WORD_PATTERN = WORD + REST_OF_WORD

# Runs of word characters.
PLAIN_WORDS = TokenPattern(token=_WORD_PATTERN, gap=f"{NON_WORD}++", fold=lowercase)

# Runs of word characters, optionally joined by single internal apostrophes.
JOINED_WORDS = TokenPattern(
    token=f"{_WORD_PATTERN}(?:{APOSTROPHE}{_WORD_PATTERN})*+",
    gap=f"{NON_WORD}++",
    fold=_normalize_case_and_apostrophes,
)

# Like JOINED_WORDS, but requires at least one internal apostrophe.
APOSTROPHE_WORDS = TokenPattern(
    token=f"{_WORD_PATTERN}(?:{APOSTROPHE}{_WORD_PATTERN})++",
    gap=f"(?:{NON_WORD}(?:{REST_OF_WORD}(?!{APOSTROPHE}{WORD})|))++",
    fold=_normalize_case_and_apostrophes,
    may_occur=_has_apostrophe,
)
