"""Term extraction for shallow models: lowercase unigrams of two or more characters, and their bigrams."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelmill.functions.characters import WORD
from labelmill.functions.expressions import let
from labelmill.functions.text import lowercase


def unigrams(text: Column) -> Column:
    """Extract lowercase unigrams in order. Null input returns an empty array."""
    return F.regexp_extract_all(
        lowercase(F.coalesce(text, F.lit(""))), F.lit(f"{WORD}{WORD}+"), 0
    )


def array_tail(items: Column) -> Column:
    """Return the array without its first element."""
    return F.slice(items, 2, F.size(items))


def bigrams(words: Column) -> Column:
    """Join each pair of adjacent words with a space."""
    return F.transform(
        array_tail(words),
        lambda word, prev_index: F.concat_ws(" ", words[prev_index], word),
    )


def with_bigrams(words: Column) -> Column:
    """Return the words followed by their bigrams."""
    return F.concat(words, bigrams(words))


def terms(text: Column) -> Column:
    """Extract all unigrams and bigrams, including duplicates."""
    return let(unigrams(text), with_bigrams)
