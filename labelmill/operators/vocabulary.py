"""TF-IDF features over the most frequent unigrams and bigrams.

Fitting runs two aggregations: one by hash bucket to prune most rare terms, then one by term over the rest.
The fitted vocabulary has a fixed size, so MLlib can then vectorise texts without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from labelmill.bounded import MAX_BROADCAST_BYTES, create_local_df
from labelmill.functions.expressions import sum_or_zero
from labelmill.functions.term_batches import count_terms, splittable, hash_terms
from labelmill.functions.terms import array_tail, terms, with_bigrams
from labelmill.limits import MAX_VOCABULARY_SIZE
from labelmill.names import KEY, SPLIT, TEXT

VOCABULARY_SIZE = 10_000
FEATURES = "features"

# Sentinel that never occurs in a text; used to key the document count and to pad an empty vocabulary.
_PLACEHOLDER_TERM = ""
_TERM_OVERHEAD_BYTES = 64
# Enough buckets that hash collisions with rare terms do not obscure a frequent term.
_BUCKETS_PER_RANK = 32
_MAX_BUCKETS = 2**22
_TOP_BUCKETS_PER_RANK = 2


def _extract_terms(df: DataFrame, text_col: str) -> Column:
    """Extract terms from a column of texts or of pre-tokenised ``unigrams``."""
    is_tokenised = isinstance(df.schema[text_col].dataType, ArrayType)
    return with_bigrams(F.col(text_col)) if is_tokenised else terms(F.col(text_col))


def term_batch_input(df: DataFrame, text_col: str = TEXT) -> Column:
    """Convert a column of texts or ``unigrams`` to the input format of ``labelmill.functions.term_batches``."""
    is_tokenised = isinstance(df.schema[text_col].dataType, ArrayType)
    return F.concat_ws(" ", text_col) if is_tokenised else splittable(F.col(text_col))


def term_occurrences(df: DataFrame, row_terms: Column) -> DataFrame:
    """Return one row per ``term`` occurrence, with ``once_per_text`` true once per distinct term in a text.

    Sorting a text's terms makes duplicates adjacent, so document frequency needs no distinct count.
    """
    adjacent_pairs = F.arrays_zip("term", array_tail(F.col("term")).alias("next"))
    return (
        df.select(F.sort_array(row_terms).alias("term"))
        .select(F.inline(adjacent_pairs))
        .select(
            "term", (~F.col("term").eqNullSafe(F.col("next"))).alias("once_per_text")
        )
    )


def top_terms(
    train: DataFrame, text_col: str = TEXT, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Rank the ``size`` most frequent terms, with their counts and smoothed IDF. Ties are broken by term.

    Most terms are rare, and counting them all would exhaust executor memory. A hash bucket's total is an
    upper bound on the count of any term in it, so an exact ranking needs only the highest-count buckets.
    """
    max_size = MAX_VOCABULARY_SIZE.of(train.sparkSession)
    if not 0 < size <= max_size:
        raise ValueError(f"A vocabulary holds from 1 to {max_size} terms, not {size}")

    texts = train.select(term_batch_input(train, text_col).alias(TEXT))
    totals = _bucket_totals(texts, min(_BUCKETS_PER_RANK * size, _MAX_BUCKETS))
    candidate_mask = totals >= np.sort(totals)[-_TOP_BUCKETS_PER_RANK * size :].min()
    ranked = _rank_terms(texts, candidate_mask, size).toArrow()
    # When counts are close, a pruned bucket may contain a term that outranks or ties the last ranked term.
    required_mask = totals >= (
        ranked["term_count"].to_numpy().min() if len(ranked) == size else 1
    )
    if (required_mask & ~candidate_mask).any():
        ranked = _rank_terms(texts, required_mask, size).toArrow()
    return train.sparkSession.createDataFrame(ranked)


def _bucket_totals(texts: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the total term occurrences per hash bucket."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_totals = np.zeros(n_buckets, np.int64)
        for batch in filter(len, batches):
            batch_terms, counts, _ = count_terms(batch[TEXT])
            np.add.at(partial_totals, hash_terms(batch_terms, n_buckets), counts)
        yield pa.record_batch(
            {
                "bucket": np.flatnonzero(partial_totals),
                "total": partial_totals[partial_totals > 0],
            }
        )

    per_partition = texts.mapInArrow(aggregate_partition, "bucket long, total long")
    nonempty_buckets = (
        per_partition.groupBy("bucket").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(n_buckets, np.int64)
    totals[nonempty_buckets["bucket"].to_numpy()] = nonempty_buckets["total"].to_numpy()
    return totals


def _rank_terms(texts: DataFrame, bucket_mask: np.ndarray, size: int) -> DataFrame:
    """Compute the ``top_terms`` within the hash buckets selected by ``bucket_mask``."""

    def count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = ["term", "term_count", "doc_freq"]
        for batch in filter(len, batches):
            batch_counts = pa.record_batch(list(count_terms(batch[TEXT])), column_names)
            yield batch_counts.filter(
                bucket_mask[hash_terms(batch_counts["term"], len(bucket_mask))]
            )
            yield pa.record_batch(
                [[_PLACEHOLDER_TERM], [len(batch)], [len(batch)]], column_names
            )

    counts = (
        texts.mapInArrow(
            count_in_batches, "term string, term_count long, doc_freq long"
        )
        .groupBy("term")
        .agg(
            F.sum("term_count").alias("term_count"), F.sum("doc_freq").alias("doc_freq")
        )
    )
    # Sort the document count row first so that the limit does not drop it.
    sort_keys = [
        F.col("term") != _PLACEHOLDER_TERM,
        -F.col("term_count"),
        F.col("term"),
    ]
    top_entries = F.sort_array(
        F.collect_list(F.struct(*sort_keys, "term_count", "doc_freq"))
    )
    return (
        counts.orderBy(*sort_keys)
        .limit(size + 1)
        .agg(top_entries.alias("leaders"))
        .withColumn("n_texts", F.get("leaders", 0)["doc_freq"])
        .select("n_texts", F.posexplode_outer("leaders").alias("term_rank", "entry"))
        .where(F.col("term_rank") > 0)
        .select(
            "entry.term",
            F.col("term_rank").cast("long"),
            "entry.term_count",
            "entry.doc_freq",
            (F.log((1 + F.col("n_texts")) / (1 + F.col("entry.doc_freq"))) + 1).alias(
                "idf"
            ),
        )
    )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Fitted terms and their IDF. A term's position is its index in a feature vector."""

    terms: list[str]
    idf: np.ndarray

    @classmethod
    def fit(
        cls, train: DataFrame, text_col: str = TEXT, size: int = VOCABULARY_SIZE
    ) -> "Vocabulary":
        """Fit on training texts only, to avoid leaking held-out data into the features."""
        table = top_terms(train, text_col, size).toArrow().sort_by("term_rank")
        return cls(table["term"].to_pylist(), table["idf"].to_numpy())

    def vectorize(self, df: DataFrame, text_col: str = TEXT) -> DataFrame:
        """Add ``features``: an L2-normalised sparse TF-IDF vector, all zeros if no term is in the vocabulary."""
        with_counts = self.count_terms(df, text_col)
        return self._weigher.transform(with_counts).drop(
            "_terms", "_counts", "_weights"
        )

    def count_terms(self, df: DataFrame, text_col: str = TEXT) -> DataFrame:
        """Add ``_terms``, all terms of the text, and ``_counts``, a count vector over the vocabulary."""
        return self._counter.transform(
            df.withColumn("_terms", _extract_terms(df, text_col))
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a lookup table of ``term_index`` and ``term`` for joins."""
        columns = {"term_index": range(len(self.terms)), "term": self.terms}
        return self.as_join_side(
            create_local_df(spark, columns, "term_index int, term string")
        )

    def as_join_side(self, table: DataFrame, rows_per_term: int = 1) -> DataFrame:
        """Hint a broadcast join for a per-term table if it is small enough, otherwise a sort-merge join."""
        n_bytes = rows_per_term * sum(
            len(term.encode()) + _TERM_OVERHEAD_BYTES for term in self.terms
        )
        return table.hint("broadcast" if n_bytes <= MAX_BROADCAST_BYTES else "merge")

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        return build_count_vectorizer(
            self.terms or [_PLACEHOLDER_TERM], "_terms", "_counts"
        )

    @cached_property
    def _weigher(self) -> PipelineModel:
        # MLlib's IDF stage omits the +1 that gives a non-zero weight to terms found in every text.
        idf = Vectors.dense(self.idf if self.terms else [1.0])
        return PipelineModel(
            [
                ElementwiseProduct(
                    scalingVec=idf, inputCol="_counts", outputCol="_weights"
                ),
                Normalizer(p=2.0, inputCol="_weights", outputCol=FEATURES),
            ]
        )


def build_count_vectorizer(
    vocab_terms: Sequence[str], input_col: str, output_col: str
) -> CountVectorizerModel:
    """Build a vectoriser without ``from_vocabulary``'s JVM call per term. Terms must not contain newlines."""
    jvm = SparkSession.active()._jvm
    vocabulary = jvm.java.util.regex.Pattern.compile("\n").split(
        "\n".join(vocab_terms), -1
    )
    model = CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(vocabulary)
    )
    return model.setInputCol(input_col).setOutputCol(output_col)


def vector_entries(vector_col: str = FEATURES) -> Column:
    """Convert a sparse vector to an array of (``term_index``, ``weight``) structs."""
    fields = F.unwrap_udt(vector_col)
    return F.arrays_zip(
        fields["indices"].alias("term_index"), fields["values"].alias("weight")
    )


def term_weights(
    df: DataFrame, vocabulary: Vocabulary, key_col: str = KEY, text_col: str = TEXT
) -> DataFrame:
    """Return the TF-IDF ``weight`` of each in-vocabulary ``term`` in each text."""
    entries = vocabulary.vectorize(df, text_col).select(
        key_col, F.inline(vector_entries())
    )
    with_terms = entries.join(vocabulary.table(df.sparkSession), "term_index")
    return with_terms.select(key_col, "term", "weight")


def vocabulary_coverage(
    df: DataFrame, vocabulary: Vocabulary, group_col: str = SPLIT, text_col: str = TEXT
) -> DataFrame:
    """Report each group's vocabulary coverage and its number of texts with no in-vocabulary term."""
    is_zero = F.size(F.unwrap_udt("_counts")["indices"]) == 0
    # Count each text once: on its first term, or on the null row emitted when it has no terms.
    is_first = F.coalesce("position", F.lit(0)) == 0
    per_term = (
        vocabulary.count_terms(df, text_col)
        .select(group_col, "_terms", is_zero.alias("is_zero"))
        .select(
            group_col, "is_zero", F.posexplode_outer("_terms").alias("position", "term")
        )
        .groupBy(group_col, "term")
        .agg(
            F.count("term").alias("occurrences"),
            F.count_if(is_first).alias("texts"),
            F.count_if(is_first & F.col("is_zero")).alias("zero_vectors"),
        )
    )
    in_vocabulary = F.col("term_index").isNotNull()
    n_terms = F.sum("occurrences")
    n_known = sum_or_zero(F.when(in_vocabulary, F.col("occurrences")))
    return (
        per_term.join(vocabulary.table(df.sparkSession), "term", "left")
        .groupBy(group_col)
        .agg(
            F.sum("texts").alias("n_rows"),
            n_terms.alias("n_terms"),
            n_known.alias("n_known"),
            F.try_divide(n_known, n_terms).alias("coverage"),
            F.count(F.when(~in_vocabulary, F.col("term"))).alias("n_unknown_distinct"),
            F.sum("zero_vectors").alias("n_zero_vectors"),
        )
    )
