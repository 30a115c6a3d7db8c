"""Explain any text classifier with a local linear surrogate (LIME; Ribeiro, Singh and Guestrin, 2016).

Each text is expanded into perturbed variants with some of its words deleted, the classifier scores them
like any other DataFrame, and a weighted least-squares fit turns the scores into one weight per word.

The design matrix depends only on the number of words, so the regression is solved once per word count,
and a word's weight reduces to a sum over the variants. Variants are therefore generated, scored and
aggregated within one task. Only the texts and the partial sums are shuffled, never the variants.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from labelmill.functions.characters import NON_WORD, WORD
from labelmill.functions.draws import SEED
from labelmill.functions.expressions import evaluate_once
from labelmill.functions.term_batches import splittable
from labelmill.names import KEY, TEXT
from labelmill.operators.deletions import DeletionScorer
from labelmill.operators.linear_model import PROBABILITIES, TIE_TOLERANCE
from labelmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Adds ``probabilities``, a map from class to probability, to rows with ``text``, keeping their other columns.
BlackBox = Callable[[DataFrame], DataFrame]

N_VARIANTS = 512
KERNEL_WIDTH = 0.25

_MIN_VARIANTS_PER_WORD = 8
_VARIANTS_PER_ROW = 32
_DESIGN_CACHE_SIZE = 64
# Weights are summed as fixed-point integers in this unit, so the result is independent of summation order.
_WEIGHT_UNIT = 2.0**-44


def surrogate_weights(
    df: DataFrame,
    classifier: BlackBox,
    n_variants: int = N_VARIANTS,
    seed: int = SEED,
    key_col: str = KEY,
    text_col: str = TEXT,
    deletions: DeletionScorer | None = None,
) -> DataFrame:
    """Compute a ``weight`` per distinct ``word`` of each text: its contribution to the ``predicted`` probability.

    A text with at most ``n_variants`` word subsets is explained exactly. Longer texts use a sample of
    ``n_variants`` variants, or eight per word if that is more. ``key_col`` must be unique.
    Texts with no words produce no rows. The result does not depend on the partitioning.

    ``deletions``, if given, is an equivalent scorer that evaluates all variants of a text at once.
    It yields the same variants and weights without materialising and re-tokenising each variant.
    """
    if n_variants < 1:
        raise ValueError(f"Expected at least one variant, not {n_variants}")
    spark = df.sparkSession
    # Set the partition count explicitly, since AQE would size partitions by the texts rather than their variants.
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    texts = df.select(F.col(key_col).alias("key"), F.col(text_col).alias(TEXT)).where(
        F.col(TEXT).rlike(WORD)
    )
    predictions = classifier(texts.repartition(n_partitions, "key")).select(
        "key", TEXT, _argmax_class().alias("predicted")
    )
    if deletions:
        return _weights_by_text(
            predictions, deletions, n_variants, seed
        ).withColumnRenamed("key", key_col)
    outcome = F.coalesce(F.col(PROBABILITIES)[F.col("predicted")], F.lit(0.0)).alias(
        "outcome"
    )
    scored = classifier(_generate_variants(predictions, n_variants, seed))
    sums = _partial_sums(
        scored.select("key", "predicted", "words", "n_words", "variant", outcome),
        n_variants,
        seed,
    )
    return (
        sums.select(
            "key", "predicted", F.posexplode("sums").alias("position", "sum"), "words"
        )
        .groupBy("key", "predicted", "position")
        .agg(
            F.max(F.get("words", F.col("position"))).alias("word"),
            (F.sum("sum") * _WEIGHT_UNIT).alias("weight"),
        )
        .select(F.col("key").alias(key_col), "word", "predicted", "weight")
    )


@dataclass(frozen=True, eq=False)
class _Design:
    """The design matrix ``kept[variant, word]``, with words indexed from 1, and each variant's sample weight.

    Column 0 is always true. It represents the intercept and the separators between words.
    """

    kept: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, n_words: int, n_variants: int, seed: int) -> "_Design":
        # Weight each subset size by its cosine distance from the full text; subsets of that size share the weight.
        distances = 1 - np.sqrt(np.arange(n_words + 1) / n_words)
        kernel = np.exp(-((distances / KERNEL_WIDTH) ** 2) / 2)
        if n_words < n_variants.bit_length():
            keep_mask = np.arange(1 << n_words)[:, None] >> np.arange(n_words) & 1 == 1
            weights = np.array(
                [
                    kernel[size] / math.comb(n_words, size)
                    for size in keep_mask.sum(axis=1)
                ]
            )
        else:
            n_samples = max(n_variants, _MIN_VARIANTS_PER_WORD * n_words)
            sizes = np.searchsorted(
                kernel.cumsum() / kernel.sum(), (np.arange(n_samples) + 0.5) / n_samples
            )
            keep_mask = np.random.default_rng([seed, n_words]).permuted(
                np.arange(n_words) < sizes[:, None], axis=1
            )
            weights = np.ones(n_samples)
        return cls(np.insert(keep_mask, 0, True, axis=1), weights)

    @cached_property
    def solver(self) -> np.ndarray:
        """The weighted least-squares matrix that maps variant outcomes to word coefficients."""
        weighted = self.kept.T * self.weights
        return (np.linalg.pinv(weighted @ self.kept, hermitian=True) @ weighted)[1:]

    def sums(self, variants: np.ndarray | slice, outcomes: np.ndarray) -> np.ndarray:
        """Return the given variants' contribution to each word's coefficient, in fixed-point units."""
        return (
            np.rint(self.solver[:, variants] * (outcomes / _WEIGHT_UNIT))
            .astype(np.int64)
            .sum(axis=1)
        )


def _cached_design_factory(n_variants: int, seed: int) -> Callable[[int], _Design]:
    return lru_cache(_DESIGN_CACHE_SIZE)(
        lambda n_words: _Design.of(n_words, n_variants, seed)
    )


def _argmax_class() -> Column:
    """Return the most probable class, breaking ties by taking the first in sort order."""
    threshold = F.array_max(F.map_values(PROBABILITIES)) * math.exp(-TIE_TOLERANCE)
    return F.array_min(
        F.map_keys(
            F.map_filter(PROBABILITIES, lambda _, probability: probability >= threshold)
        )
    )


def _generate_variants(predictions: DataFrame, n_variants: int, seed: int) -> DataFrame:
    """Explode each text into one row per ``variant``. ``words`` is null on all but the first variant."""
    n_words = F.size("words")
    variant_count = F.when(
        n_words < n_variants.bit_length(), F.pow(2, n_words).cast("int")
    ).otherwise(F.greatest(F.lit(n_variants), _MIN_VARIANTS_PER_WORD * n_words))
    texts = _make_delete_words_udf(n_variants, seed)("pieces", "word_numbers", "first")
    return (
        predictions.withColumn(
            "words", F.array_distinct(F.regexp_extract_all(TEXT, F.lit(f"{WORD}+"), 0))
        )
        .withColumn(
            "pieces", F.regexp_extract_all(TEXT, F.lit(f"{WORD}+|{NON_WORD}+"), 0)
        )
        .withColumn(
            "word_numbers",
            F.transform("pieces", lambda token: F.array_position("words", token)),
        )
        .withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(0), variant_count - 1, F.lit(_VARIANTS_PER_ROW))
            ),
        )
        .select(
            "key",
            "predicted",
            "words",
            "first",
            F.posexplode_outer(texts).alias("position", TEXT),
        )
        .withColumns(
            {"variant": F.col("first") + F.col("position"), "n_words": n_words}
        )
        .withColumn("words", F.when(F.col("variant") == 0, F.col("words")))
        .drop("first", "position")
    )


def _make_delete_words_udf(n_variants: int, seed: int) -> Callable[..., Column]:
    @F.arrow_udf("array<string>")
    def delete_words(
        tokens: pa.Array, word_indices: pa.Array, variant_offsets: pa.Array
    ) -> pa.Array:
        get_design = _cached_design_factory(n_variants, seed)
        flat_indices = word_indices.flatten().to_numpy()
        ends = word_indices.value_lengths().to_numpy().cumsum()
        token_positions, token_counts = [], []
        for start, end, offset in zip([0, *ends], ends, variant_offsets.to_pylist()):
            row_word_indices = flat_indices[start:end]
            mask = get_design(int(row_word_indices.max())).kept[
                offset : offset + _VARIANTS_PER_ROW, row_word_indices
            ]
            token_positions.append(start + np.nonzero(mask)[1])
            token_counts.append(mask.sum(axis=1))
        selected = tokens.flatten().take(np.concatenate(token_positions))
        texts = pc.binary_join(
            _to_list_array(selected, np.concatenate(token_counts)),
            pa.scalar("", selected.type),
        )
        return _to_list_array(texts, np.array(list(map(len, token_counts))))

    return delete_words


def _partial_sums(scored: DataFrame, n_variants: int, seed: int) -> DataFrame:
    """Aggregate each run of consecutive variants of a text into partial ``sums`` of its word weights."""

    def aggregate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_design = _cached_design_factory(n_variants, seed)
        for batch in filter(len, batches):
            n_words, variants, outcomes = (
                batch[name].to_numpy() for name in ("n_words", "variant", "outcome")
            )
            ends = pc.run_end_encode(batch["key"]).run_ends.to_pylist()
            first_variant_rows, sums = [], []
            for run in map(slice, [0, *ends], ends):
                sums.append(
                    get_design(int(n_words[run.start])).sums(
                        variants[run], outcomes[run]
                    )
                )
                first_variant_rows.append(run.start + variants[run].argmin())
            runs = batch.select(["key", "predicted", "words"]).take(first_variant_rows)
            yield runs.append_column(
                "sums",
                _to_list_array(
                    pa.array(np.concatenate(sums)), n_words[first_variant_rows]
                ),
            )

    return scored.mapInArrow(
        aggregate_runs, scored.schema[:3].add("sums", ArrayType(LongType()))
    )


def _weights_by_text(
    predictions: DataFrame, deletions: DeletionScorer, n_variants: int, seed: int
) -> DataFrame:
    """Score and aggregate all variants of a text in one step, returning one row per distinct word."""

    @F.arrow_udf("array<double>")
    def compute_weights(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_design = _cached_design_factory(n_variants, seed)
        for texts, word_indices, predicted in batches:
            starts = np.append(0, word_indices.value_lengths().to_numpy().cumsum()[:-1])
            n_words = np.maximum.reduceat(
                word_indices.flatten().to_numpy(), starts
            ).tolist()
            probabilities_by_text = deletions.probabilities(
                texts, word_indices, (get_design(n).kept for n in n_words)
            )
            sums = [
                get_design(n).sums(
                    slice(None), probabilities[deletions.classes.index(label)]
                )
                for n, probabilities, label in zip(
                    n_words, probabilities_by_text, predicted.to_pylist()
                )
            ]
            yield _to_list_array(
                pa.array(np.concatenate(sums) * _WEIGHT_UNIT), np.array(n_words)
            )

    word_indices = F.transform("pieces", lambda token: F.array_position("words", token))
    return (
        predictions.withColumn(
            "pieces", evaluate_once(F.regexp_extract_all(TEXT, F.lit(f"{WORD}+"), 0))
        )
        .withColumn("words", evaluate_once(F.array_distinct("pieces")))
        .withColumn(
            "weights",
            compute_weights(
                F.transform("pieces", splittable), word_indices, "predicted"
            ),
        )
        .select(
            "key",
            "predicted",
            F.inline_outer(F.arrays_zip("words", "weights")).alias("word", "weight"),
        )
        .select("key", "word", "predicted", "weight")
    )


def _to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )
