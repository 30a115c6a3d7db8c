"""Scan the full corpus for misspellings that the cleaner's word lists do not cover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelmill.bounded import broadcast_if_small
from labelmill.functions.expressions import let
from labelmill.functions.terms import bigrams
from labelmill.functions.text import lowercase
from labelmill.functions.tokens import JOINED_WORDS
from labelmill.names import TEXT
from labelmill.operators.cleaning import Cleaner
from labelmill.operators.vocabulary import term_occurrences
from labelmill.runtime import checkpoint_dataframe

# Patterns for candidate corrections. Shorter words are excluded: their typos are usually real words.
_WORD_PATTERN = r"\A\p{L}{4,40}\z"
_WORD_PAIR_PATTERN = r"\A\p{L}+ \p{L}+\z"

# English contractions that are also valid words without their apostrophe.
AMBIGUOUS_CONTRACTIONS = (
    "cant",
    "hell",
    "id",
    "ill",
    "its",
    "lets",
    "shed",
    "shell",
    "wed",
    "well",
    "were",
    "whore",
    "wont",
)


def missed_contractions(
    df: DataFrame, contractions: DataFrame, cleaner: Cleaner, text_col: str = TEXT
) -> DataFrame:
    """Count each ``contraction`` in ``contractions`` that still lacks its apostrophe after cleaning.

    A ``spelling`` omits the apostrophe or replaces it with a space, as in ``isnt`` and ``didn t``.
    Frequent spellings are candidates for a new rule, unless they are ``ambiguous``: valid words
    like ``its`` and ``well``.
    """
    variants = F.array(
        *[F.replace("contraction", F.lit("'"), F.lit(sep)) for sep in ("", " ")]
    )
    spellings = contractions.where(F.col("contraction").contains("'")).select(
        "contraction", F.explode(variants).alias("term")
    )
    return (
        term_occurrences(
            cleaner.normalize(df, text_col), _words_and_bigrams(F.col(text_col))
        )
        .join(broadcast_if_small(spellings), "term")
        .groupBy(F.col("term").alias("spelling"), "contraction")
        .agg(
            F.count("*").alias("n_matches"), F.count_if("once_per_text").alias("n_rows")
        )
        .withColumn("ambiguous", F.col("spelling").isin(*AMBIGUOUS_CONTRACTIONS))
    )


def suggest_typo_fixes(
    df: DataFrame, min_ratio: int = 20, text_col: str = TEXT
) -> DataFrame:
    """Suggest a ``correction`` for each ``misspelling``, in the schema ``load_typo_lexicon`` expects.

    A word is flagged if it results from a single edit to a term at least ``min_ratio`` times as
    frequent: a deleted, duplicated or transposed letter, or a missing space. Typo variants of the
    frequent terms are generated and joined to the word counts, avoiding pairwise comparisons. The
    most frequent matching term is chosen as the correction.
    """
    term, n = F.col("term"), F.col("n")
    occurrences = df.select(
        F.explode(_words_and_bigrams(lowercase(F.col(text_col)))).alias("term")
    )
    counts = checkpoint_dataframe(
        occurrences.groupBy(term).agg(F.count("*").alias("n"))
    )
    frequent_terms = counts.where(n >= min_ratio)
    letter_typos = (
        frequent_terms.where(term.rlike(_WORD_PATTERN))
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.length(term))))
        .select(
            term, n, F.explode(_typo_variants(term, F.col("at"))).alias("misspelling")
        )
    )
    missing_space_typos = frequent_terms.where(
        term.rlike(_WORD_PAIR_PATTERN)
    ).withColumn("misspelling", F.replace(term, F.lit(" ")))
    best_corrections = (
        letter_typos.unionByName(missing_space_typos)
        .groupBy("misspelling")
        .agg(
            F.min_by(term, F.struct(-n, term)).alias("correction"),
            F.max(n).alias("n_correct"),
        )
    )
    return (
        best_corrections.join(counts.toDF("misspelling", "n_misspelt"), "misspelling")
        .where(F.col("n_correct") >= min_ratio * F.col("n_misspelt"))
        .where(F.col("misspelling") != F.col("correction"))
    )


def _words_and_bigrams(text: Column) -> Column:
    tokens = F.regexp_extract_all(text, F.lit(JOINED_WORDS.token), 0)
    return let(tokens, lambda words: F.concat(words, bigrams(words)))


def _typo_variants(word: Column, pos: Column) -> Column:
    """Return variants of ``word`` with the letter at ``pos`` deleted, duplicated or swapped with the next."""
    letter = F.substr(word, pos, F.lit(1))
    next_letter = F.substr(word, pos + 1, F.lit(1))
    return F.array(
        F.overlay(word, F.lit(""), pos, 1),
        F.overlay(word, letter, pos, 0),
        F.overlay(word, F.concat(next_letter, letter), pos, 2),
    )
