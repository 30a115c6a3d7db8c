"""Queries that clean, filter and validate texts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.functions import contractions, text
from labelmill.names import KEY, LABEL, SPLIT, TEXT, TRAIN
from labelmill.operators import cleaning, filters, rules
from labelmill.plans.side_tables import (
    load_custom_cleaner,
    load_default_cleaner,
    stored_contractions,
    stored_masks,
    stored_typos,
)
from labelmill.sources.tables import read_table, read_texts


def _read_example_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_texts(spark, sf_dir, "examples").select(KEY, TEXT)


def _apply_step(
    spark: SparkSession, sf_dir: str, step: Callable[[Column], Column]
) -> DataFrame:
    return _read_example_texts(spark, sf_dir).withColumn(TEXT, step(F.col(TEXT)))


def coerce_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace null texts with empty strings, as the cleaner does before its first step."""
    examples = read_table(spark, sf_dir, "examples")
    return examples.select(KEY, filters.coerced_text(examples).alias(TEXT))


def text_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the length of each raw text in code points, or null if the text is null."""
    examples = read_table(spark, sf_dir, "examples")
    return examples.select(KEY, text.text_length(F.col(TEXT)).alias("text_length"))


def select_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the two published columns of the examples: text and emotion."""
    return filters.select_examples(read_table(spark, sf_dir, "examples"))


def filter_label(
    spark: SparkSession, sf_dir: str, split: str = TRAIN, emotion: str = "surprise"
) -> DataFrame:
    """Filter the examples to one split and emotion for inspection."""
    examples = read_table(spark, sf_dir, "examples")
    return filters.filter_label(filters.filter_splits(examples, split), emotion)


def drop_blank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the examples whose text is null, empty or only whitespace."""
    return filters.drop_blank(read_table(spark, sf_dir, "examples"))


def filter_length(
    spark: SparkSession,
    sf_dir: str,
    min_len: int = filters.MIN_LENGTH,
    max_len: int = filters.MAX_LENGTH,
) -> DataFrame:
    """Keep the examples whose raw text is within the length bounds, and add ``text_length``."""
    filtered = filters.filter_length(
        read_table(spark, sf_dir, "examples"), TEXT, min_len, max_len
    )
    return filtered.withColumn("text_length", text.text_length(F.col(TEXT)))


def repair_contractions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore missing apostrophes in contractions using the default rules."""
    return _apply_step(spark, sf_dir, contractions.repair_contractions)


def apply_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite each text with the stored rules, in rule order. An invalid rule fails the job."""
    rewrite_rules = rules.load_rules(read_table(spark, sf_dir, "rewrite_rules"))
    return rules.apply_rules(
        _read_example_texts(spark, sf_dir), rewrite_rules, F.col(TEXT), TEXT
    )


def expand_contractions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand contractions into full words, leaving possessives unchanged."""
    return stored_contractions(spark, sf_dir).replace(
        _read_example_texts(spark, sf_dir), F.col(TEXT), TEXT
    )


def lowercase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each text to lowercase."""
    examples = read_table(spark, sf_dir, "examples")
    return examples.select(KEY, text.lowercase(F.col(TEXT)).alias(TEXT))


def squeeze_whitespace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collapse and trim the whitespace in each text."""
    return _apply_step(spark, sf_dir, text.squeeze_whitespace)


def tidy_punctuation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collapse runs of punctuation marks and add a space after each mark where missing."""
    return _apply_step(spark, sf_dir, text.tidy_punctuation)


def strip_punctuation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all punctuation without splitting contractions."""
    return cleaning.strip_punctuation(
        _read_example_texts(spark, sf_dir), stored_contractions(spark, sf_dir)
    )


def fix_typos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correct known misspellings in each text and count the corrections."""
    return stored_typos(spark, sf_dir).replace(
        _read_example_texts(spark, sf_dir), F.col(TEXT), TEXT, "n_fixed"
    )


def mask_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mask the listed profanities in each text and count the replacements."""
    return stored_masks(spark, sf_dir).replace(
        _read_example_texts(spark, sf_dir), F.col(TEXT), TEXT, "n_masked"
    )


def add_terminator(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append a period to texts that lack terminal punctuation, and flag whether one was added."""
    return _read_example_texts(spark, sf_dir).select(
        KEY,
        text.add_terminator(F.col(TEXT)).alias(TEXT),
        text.lacks_terminator(F.col(TEXT)).alias("added"),
    )


def clean_table(
    spark: SparkSession,
    sf_dir: str,
    text_col: str = TEXT,
    min_len: int = filters.MIN_LENGTH,
    max_len: int = filters.MAX_LENGTH,
) -> DataFrame:
    """Clean the examples and drop those that end up blank, too short or too long."""
    cleaner = cleaning.Cleaner(
        stored_contractions(spark, sf_dir), min_len=min_len, max_len=max_len
    )
    return cleaner.clean(read_texts(spark, sf_dir, "examples"), text_col)


def validate_text(
    spark: SparkSession,
    sf_dir: str,
    min_len: int = filters.MIN_LENGTH,
    max_len: int = filters.MAX_LENGTH,
    strict: bool = False,
) -> DataFrame:
    """Clean the text of each inference request and report whether it is valid or why it was rejected."""
    cleaner = cleaning.Cleaner(
        stored_contractions(spark, sf_dir), min_len=min_len, max_len=max_len
    )
    validated = cleaner.validate(
        read_texts(spark, sf_dir, "text_requests"), strict=strict
    )
    return validated.select("request_id", "clean_text", "clean_length", "status")


def clean_with_custom_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean using the stored rules instead of the default repairs, with a limit of 500 code points."""
    return load_custom_cleaner(spark, sf_dir).clean(
        read_texts(spark, sf_dir, "examples")
    )


def clean_extended(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the examples, also correcting typos, masking terms and adding a trailing period."""
    return load_default_cleaner(spark, sf_dir).clean_extended(
        read_texts(spark, sf_dir, "examples").select(KEY, SPLIT, TEXT, LABEL),
        typos=stored_typos(spark, sf_dir),
        masks=stored_masks(spark, sf_dir),
    )


def clean_until_stable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean each text repeatedly until it stops changing, for at most ten iterations."""
    return load_default_cleaner(spark, sf_dir).clean_until_stable(
        _read_example_texts(spark, sf_dir)
    )
