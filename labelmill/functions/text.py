"""Text transformations that need no lexicon. Null input returns null unless stated otherwise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelmill.functions.characters import (
    PUNCTUATION,
    PUNCTUATION_OR_SPACE,
    NON_SPACE,
    SENTENCE_TERMINATORS,
    SPACE,
    SPACE_CHARACTERS,
)

# Skip a single space before printable ASCII: it is already normalized and by far the most common case.
_NOT_SINGLE_SPACE_LOOKAHEAD = "(?!(?<= )[!-~])"


def text_length(text: Column) -> Column:
    """Return the text length in Unicode code points."""
    return F.length(text).cast("long")


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(NON_SPACE)


def lowercase(text: Column) -> Column:
    """Lowercase text using the locale-independent Unicode mapping.

    Without the collation, Spark uses the system locale, and a Turkish locale maps I to dotless i.
    """
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def squeeze_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return F.trim(
        F.regexp_replace(text, f"{SPACE}{_NOT_SINGLE_SPACE_LOOKAHEAD}{SPACE}*+", " ")
    )


def tidy_punctuation(text: Column) -> Column:
    """Collapse each run of ``.!?;,`` to its last character and add a space after it if missing."""
    collapsed = F.regexp_replace(text, f"{PUNCTUATION}(?={PUNCTUATION})", "")
    return F.regexp_replace(collapsed, f"{PUNCTUATION}(?={NON_SPACE})", "$0 ")


def normalize_whitespace_and_punctuation(text: Column) -> Column:
    """Compute ``tidy_punctuation(squeeze_whitespace(text))`` in one regex pass instead of three.

    Each run of punctuation and trailing whitespace is replaced by its last punctuation mark, if any, and one space.
    """
    punctuation_tail = f"(?:(?<={PUNCTUATION}){PUNCTUATION}*+(?<=({PUNCTUATION})))?+"
    pattern = f"{PUNCTUATION_OR_SPACE}{_NOT_SINGLE_SPACE_LOOKAHEAD}{punctuation_tail}{SPACE}*+"
    return F.trim(F.regexp_replace(text, pattern, "$1 "))


def remove_punctuation(text: Column) -> Column:
    """Replace all Unicode punctuation, including apostrophes, with spaces and collapse whitespace."""
    return squeeze_whitespace(F.regexp_replace(text, r"\p{P}", " "))


def _trim_end(text: Column) -> Column:
    return F.rtrim(text, F.lit(SPACE_CHARACTERS))


def lacks_terminator(text: Column) -> Column:
    """Return true if the text is not blank and its last non-whitespace character is not a sentence terminator."""
    last_char = F.substring(_trim_end(text), -1, 1)
    return text.isNotNull() & ~last_char.isin("", *SENTENCE_TERMINATORS)


def add_terminator(text: Column) -> Column:
    """If the text lacks a sentence terminator, trim trailing whitespace and append a period."""
    return F.when(
        lacks_terminator(text), F.concat(_trim_end(text), F.lit("."))
    ).otherwise(text)
