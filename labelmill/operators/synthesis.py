"""Oversample minority classes with synthetic texts, generated by splicing two texts of the same class."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.bounded import broadcast_if_small
from labelmill.functions.draws import SEED, draw, shuffle_sort_key, uniform
from labelmill.functions.text import is_blank, squeeze_whitespace
from labelmill.names import KEY, LABEL, TEXT
from labelmill.operators.filters import filter_labelled
from labelmill.operators.rebalancing import repeat_rows, allocate_copies

POOL_SIZE = 256


def synthesize(
    df: DataFrame,
    key_col: str = KEY,
    text_col: str = TEXT,
    label_col: str = LABEL,
    seed: int = SEED,
) -> DataFrame:
    """Generate exactly enough synthetic texts for each class to match the size of the largest class.

    Each synthetic text is a prefix of a parent text followed by a suffix of a partner text. At least
    half of the words of each are used, so class-indicative words are usually preserved. All non-blank
    texts of a class are used as parent equally often, to within one; classes with none are skipped.

    Returns ``key_col`` (the parent's key), ``copy_no``, ``partner_id``, the text and the label.
    """
    labelled = filter_labelled(df, label_col).select(key_col, text_col, label_col)
    has_text = ~is_blank(F.col(text_col))
    class_counts = labelled.groupBy(label_col).agg(
        F.count("*").alias("size"), F.count_if(has_text).alias("n_rows")
    )
    n_needed = class_counts.agg(F.max("size")).scalar() - F.col("size")
    targets = broadcast_if_small(
        class_counts.withColumn("target", n_needed).where("target > 0 AND n_rows > 0")
    )
    sort_key = shuffle_sort_key([key_col], seed, "parent")
    parents = allocate_copies(labelled.where(has_text), targets, sort_key, label_col)
    copies = repeat_rows(
        parents.withColumn(text_col, squeeze_whitespace(F.col(text_col))), [key_col]
    )

    copy_key = [key_col, "copy_no"]
    paired = _with_partner(
        copies.join(targets, label_col), copy_key, text_col, label_col, seed
    )
    tokenised = paired.withColumns(
        {
            "own": F.split(text_col, " "),
            "other": F.split(F.col("partner")[text_col], " "),
        }
    )
    spliced = _splice_texts(
        uniform(copy_key, seed, "head"), uniform(copy_key, seed, "tail")
    )
    return tokenised.select(
        *copy_key,
        F.col("partner")[key_col].alias("partner_id"),
        F.array_join(spliced, " ").alias(text_col),
        label_col,
    )


def with_synthetic_rows(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Return a class-balanced union of the labelled rows (``copy_no`` 0) and the synthetic rows."""
    originals = filter_labelled(df).select(KEY, F.lit(0).alias("copy_no"), TEXT, LABEL)
    balanced = synthesize(df, seed=seed).unionByName(
        originals, allowMissingColumns=True
    )
    return balanced.withColumn("synthetic", F.col("copy_no") > 0)


def _with_partner(
    copies: DataFrame, copy_key: list[str], text_col: str, label_col: str, seed: int
) -> DataFrame:
    """Hash each class into small buckets and pair each row with the next in its bucket, wrapping around."""
    bucket = F.pmod(draw(copy_key, seed, "pool"), F.ceil(F.col("target") / POOL_SIZE))
    window = Window.partitionBy(label_col, "pool").orderBy("seat")
    partner = F.struct(copy_key[0], text_col)
    bucketed = copies.withColumns(
        {"pool": bucket, "seat": shuffle_sort_key(copy_key, seed, "seat")}
    )
    return bucketed.withColumn(
        "partner",
        F.coalesce(F.lead(partner).over(window), F.first(partner).over(window)),
    )


def _splice_texts(prefix_rand: Column, suffix_rand: Column) -> Column:
    parent, partner = F.col("own"), F.col("other")

    def get_slice_length(words: Column, rand: Column) -> Column:
        return F.ceil(F.size(words) * (1 + rand) / 2).cast("int")

    n_suffix = get_slice_length(partner, suffix_rand)
    spliced = F.concat(
        F.slice(parent, 1, get_slice_length(parent, prefix_rand)),
        F.slice(partner, -n_suffix, n_suffix),
    )
    # A shared prefix or suffix can make the splice duplicate an input; concatenating both in full avoids that.
    return F.when(spliced.isin(parent, partner), F.concat(parent, partner)).otherwise(
        spliced
    )
