"""Lexicons for token replacement: contractions, misspellings and terms to mask.

A lexicon within the size limits is inlined in the query plan, so replacement needs no shuffle. A
larger one remains a DataFrame and is joined to the text tokens. Both produce the same result.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.bounded import collect_if_small, prepare_for_skewed_join, create_local_df
from labelmill.functions.characters import WORD
from labelmill.functions.contractions import ENGLISH_EXPANSIONS
from labelmill.functions.expressions import Lookup, evaluate_once, literal_lookup
from labelmill.functions.text import lowercase
from labelmill.functions.tokens import (
    APOSTROPHE_WORDS,
    JOINED_WORDS,
    PLAIN_WORDS,
    TokenPattern,
)

MAX_INLINE_ENTRIES = 50_000
MAX_INLINE_BYTES = 4_000_000
MASK = "***"

_WORKING_COLUMNS = ("_looked_up", "_digest", "_entries")


@dataclass(frozen=True)
class Lexicon(ABC):
    """Whole-token replacements for tokens matching the ``kind`` pattern."""

    kind: TokenPattern

    def replace(
        self,
        df: DataFrame,
        text: Column,
        output_col: str,
        count_col: str | None = None,
        then: Callable[[Column], Column] | None = None,
    ) -> DataFrame:
        """Write ``text`` with tokens replaced to ``output_col``, optionally counting them in ``count_col``.

        ``then`` is an optional post-processing step, applied to the result in the same projection.
        """
        df, text, lookup = self._attach(df, text)
        if count_col is None:
            rewritten = self.kind.replace(text, lookup)
        else:
            # Count matches first: it is cheaper than replacement, and most texts have nothing to replace.
            df = df.withColumn("_looked_up", text)
            text = F.col("_looked_up")
            df = df.withColumn(
                count_col, evaluate_once(self.kind.count_known(text, lookup))
            )
            rewritten = F.when(
                F.col(count_col) > 0, self.kind.replace(text, lookup)
            ).otherwise(text)
        result = evaluate_once(then(rewritten) if then else rewritten)
        return df.withColumn(output_col, result).drop(*_WORKING_COLUMNS)

    def count(self, df: DataFrame, text: Column, count_col: str) -> DataFrame:
        """Count the tokens that match the lexicon without replacing them."""
        df, text, lookup = self._attach(df, text)
        with_counts = df.withColumn(
            count_col, evaluate_once(self.kind.count_known(text, lookup))
        )
        return with_counts.drop(*_WORKING_COLUMNS)

    @abstractmethod
    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the entries as a DataFrame with ``key`` and ``value`` columns."""

    @abstractmethod
    def _attach(self, df: DataFrame, text: Column) -> tuple[DataFrame, Column, Lookup]:
        """Return the DataFrame, its text column and a lookup covering at least each row's tokens."""


@dataclass(frozen=True)
class InlineLexicon(Lexicon):
    """A small in-memory lexicon keyed by normalised token. Supports streaming and column expressions."""

    entries: Mapping[str, str]

    def as_table(self, spark: SparkSession) -> DataFrame:
        columns = {"key": list(self.entries), "value": list(self.entries.values())}
        return create_local_df(spark, columns, "key string, value string").coalesce(1)

    def rewrite(self, text: Column) -> Column:
        return self.kind.replace(text, literal_lookup(self.entries))

    def _attach(self, df: DataFrame, text: Column) -> tuple[DataFrame, Column, Lookup]:
        return df, text, literal_lookup(self.entries)


@dataclass(frozen=True)
class JoinedLexicon(Lexicon):
    """A lexicon of any size, backed by a DataFrame with ``key`` and ``value`` columns.

    Duplicate texts are looked up once, and each text collects only the entries for its own tokens.
    Adaptive query execution handles skew from hot tokens in the first join and hot texts in the second.
    """

    table: DataFrame

    def as_table(self, spark: SparkSession) -> DataFrame:
        return self.table

    def _attach(self, df: DataFrame, text: Column) -> tuple[DataFrame, Column, Lookup]:
        if df.isStreaming:
            raise ValueError(
                "A lexicon this large must be applied to a stream in foreachBatch"
            )
        source_text = F.col("_looked_up")
        hashed = df.withColumn("_looked_up", evaluate_once(text)).withColumn(
            "_digest", F.unhex(F.sha2(source_text, 256))
        )
        token_keys = hashed.select(
            "_digest", F.explode(self.kind.keys(source_text)).alias("key")
        ).distinct()
        matched_entries = (
            token_keys.join(self.table, "key")
            .groupBy("_digest")
            .agg(
                F.map_from_entries(F.collect_set(F.struct("key", "value"))).alias(
                    "_entries"
                )
            )
        )
        with_entries = hashed.join(
            prepare_for_skewed_join(matched_entries), "_digest", "left"
        )
        return with_entries, source_text, lambda key: F.col("_entries")[key]


ENGLISH_CONTRACTIONS = InlineLexicon(APOSTROPHE_WORDS, ENGLISH_EXPANSIONS)


def _load_lexicon(
    df: DataFrame, key: Column, value: Column, kind: TokenPattern
) -> Lexicon:
    entries = df.select(key.alias("key"), value.alias("value")).dropna()
    rows = collect_if_small(entries, MAX_INLINE_ENTRIES, MAX_INLINE_BYTES)
    return (
        JoinedLexicon(kind, entries)
        if rows is None
        else InlineLexicon(kind, dict(rows))
    )


def load_contraction_lexicon(df: DataFrame) -> Lexicon:
    """Load a lexicon mapping each lowercase ``contraction`` to its ``expansion``."""
    lexicon = _load_lexicon(df, F.col("contraction"), F.col("expansion"), JOINED_WORDS)
    if isinstance(lexicon, InlineLexicon) and all(
        "'" in key for key in lexicon.entries
    ):
        return InlineLexicon(APOSTROPHE_WORDS, lexicon.entries)
    return lexicon


def load_typo_lexicon(df: DataFrame) -> Lexicon:
    """Load a lexicon mapping each lowercase ``misspelling`` to its ``correction``."""
    return _load_lexicon(df, F.col("misspelling"), F.col("correction"), JOINED_WORDS)


def load_mask_lexicon(df: DataFrame, mask: str = MASK) -> Lexicon:
    """Load a manually maintained list of ``term`` values to mask. Only single-word terms are used."""
    words = df.where(F.col("term").rlike(rf"\A{WORD}++\z"))
    return _load_lexicon(words, lowercase(F.col("term")), F.lit(mask), PLAIN_WORDS)
