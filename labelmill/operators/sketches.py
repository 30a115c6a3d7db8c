"""Term statistics from fixed-size sketches, for corpora with too many distinct terms to shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.functions.expressions import evaluate_once, explode_records
from labelmill.functions.terms import bigrams, terms, unigrams
from labelmill.names import SPLIT, TEXT
from labelmill.runtime import checkpoint_dataframe

# Sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 512

# A frequent-items sketch with m slots has a maximum error of 3.5 / m of the total count, and a
# load factor of 3/4.
_SKETCH_ERROR_FACTOR = 3.5
_LOAD_FACTOR = 0.75
_CANDIDATES_PER_RANK = 50


def approx_distinct_terms(
    df: DataFrame, by: str = SPLIT, text_col: str = TEXT, precision_bits: int = 15
) -> DataFrame:
    """Count each group's unigrams and bigrams, and estimate their distinct counts with HyperLogLog.

    The standard error is about ``2 ** (-precision_bits / 2)``, 0.6% by default.
    """
    words = F.col("words")
    ngrams = explode_records(
        [{"ngram_size": 1, "terms": words}, {"ngram_size": 2, "terms": bigrams(words)}]
    )
    return (
        _with_merge_group(df)
        .select(by, "merge_group", unigrams(F.col(text_col)).alias("words"))
        .select(by, "merge_group", ngrams)
        .select(by, "merge_group", "ngram_size", F.explode_outer("terms").alias("term"))
        .groupBy(by, "ngram_size", "merge_group")
        .agg(
            F.count("term").alias("n"),
            F.hll_sketch_agg("term", precision_bits).alias("sketch"),
        )
        .groupBy(by, "ngram_size")
        .agg(
            F.sum("n").alias("n_occurrences"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def approx_top_terms(
    df: DataFrame, size: int = 1_000, error: float = 1e-5, text_col: str = TEXT
) -> DataFrame:
    """Rank the ``size`` most frequent terms, with counts accurate to ``error`` times the total.

    The sketch reports only terms whose counts exceed its error bound. If there are too few, the
    other terms are indistinguishable within that bound, so the remaining ranks are filled with the
    most frequent terms from a bounded set of candidates.
    """
    summary = checkpoint_dataframe(_sketch_frequent_terms(df, size, error, text_col))
    n_reported = F.aggregate(
        "leaders.minus_count", F.lit(0).cast("long"), lambda acc, x: acc - x
    )
    if incomplete := summary.where(
        (F.size("leaders") < size) & (n_reported < F.col("total_terms"))
    ).first():
        hash_modulus = max(1, incomplete.n_distinct // (_CANDIDATES_PER_RANK * size))
        summary = summary.withColumn(
            "fillers", _top_sampled_terms(df, size, hash_modulus, text_col).scalar()
        )
        fallback_terms = F.filter(
            "fillers", lambda entry: ~F.array_contains("leaders.term", entry["term"])
        )
        top_terms = F.sort_array(F.slice(F.concat("leaders", fallback_terms), 1, size))
        summary = summary.withColumn("leaders", evaluate_once(top_terms))
    return summary.select(
        "total_terms", F.posexplode("leaders").alias("position", "entry")
    ).select(
        (F.col("position") + 1).cast("long").alias("term_rank"),
        "entry.term",
        (-F.col("entry.minus_count")).alias("approx_count"),
        "total_terms",
    )


def _top_sampled_terms(
    df: DataFrame, size: int, hash_modulus: int, text_col: str
) -> DataFrame:
    """Hash-sample one in ``hash_modulus`` terms; return the top ``size`` as one array with exact counts."""
    occurrences = df.select(F.explode(terms(F.col(text_col))).alias("term"))
    counts = (
        occurrences.where(F.xxhash64("term") % hash_modulus == 0)
        .groupBy("term")
        .count()
    )
    entries = counts.select(
        F.struct((-F.col("count")).alias("minus_count"), "term").alias("entry")
    )
    return (
        entries.orderBy("entry").limit(size).agg(F.sort_array(F.collect_list("entry")))
    )


def _sketch_frequent_terms(
    df: DataFrame, size: int, error: float, text_col: str
) -> DataFrame:
    """Return one row with ``total_terms``, ``n_distinct`` and up to ``size`` top terms in ``leaders``.

    The result is empty if the corpus has no terms.
    """
    # Fetch extra candidates so that ties at the cutoff can be broken by term.
    n_candidates = 4 * size
    n_slots = 2 ** math.ceil(
        math.log2(max(_SKETCH_ERROR_FACTOR / error, n_candidates / _LOAD_FACTOR))
    )
    max_items_tracked = F.lit(int(n_slots * _LOAD_FACTOR))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("term"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    candidates = F.transform(
        F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(n_candidates)),
        lambda entry: F.struct(
            (-entry["count"]).alias("minus_count"), entry["item"].alias("term")
        ),
    )
    return (
        _with_merge_group(df)
        .select("merge_group", F.explode(terms(F.col(text_col))).alias("term"))
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("n"),
            sketch.alias("sketch"),
            F.hll_sketch_agg("term").alias("distinct"),
        )
        # Without a grouping key, an empty partition would emit an untyped sketch that Spark cannot merge.
        .groupBy(F.lit(True).alias("whole"))
        .agg(
            F.sum("n").alias("total_terms"),
            F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("n_distinct"),
            merged_sketch.alias("sketch"),
        )
        .select(
            "total_terms",
            "n_distinct",
            F.slice(F.sort_array(candidates), 1, size).alias("leaders"),
        )
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
