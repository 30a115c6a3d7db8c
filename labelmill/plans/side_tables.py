"""Load lexicons, rewrite rules and vocabularies from a dataset folder's lookup tables."""

from pyspark.sql import SparkSession

from labelmill.operators import lexicon
from labelmill.operators.cleaning import Cleaner
from labelmill.operators.rules import load_rules
from labelmill.operators.subwords import SubwordEncoder
from labelmill.sources.tables import read_table


def stored_contractions(spark: SparkSession, sf_dir: str) -> lexicon.Lexicon:
    """Load the contraction lexicon from ``sf_dir``."""
    return lexicon.load_contraction_lexicon(
        read_table(spark, sf_dir, "contraction_forms")
    )


def stored_typos(spark: SparkSession, sf_dir: str) -> lexicon.Lexicon:
    """Load the typo correction lexicon from ``sf_dir``."""
    return lexicon.load_typo_lexicon(read_table(spark, sf_dir, "typo_fixes"))


def stored_masks(spark: SparkSession, sf_dir: str) -> lexicon.Lexicon:
    """Load the lexicon of terms to mask from ``sf_dir``."""
    return lexicon.load_mask_lexicon(read_table(spark, sf_dir, "masked_terms"))


def load_default_cleaner(spark: SparkSession, sf_dir: str) -> Cleaner:
    """Build the default cleaner with the contraction lexicon in ``sf_dir``."""
    return Cleaner(stored_contractions(spark, sf_dir))


def load_custom_cleaner(spark: SparkSession, sf_dir: str) -> Cleaner:
    """Build a cleaner with the contraction lexicon and rewrite rules in ``sf_dir``.

    The rules replace the built-in repairs, and the maximum text length is 500 code points.
    """
    rules = load_rules(read_table(spark, sf_dir, "rewrite_rules"))
    return Cleaner(stored_contractions(spark, sf_dir), rules, min_len=0, max_len=500)


def load_subword_encoder(spark: SparkSession, sf_dir: str) -> SubwordEncoder:
    """Build an encoder from the subword vocabulary in ``sf_dir``."""
    return SubwordEncoder.load(read_table(spark, sf_dir, "subword_vocab"))
