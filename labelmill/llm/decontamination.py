"""Detect benchmark contamination with greedy string tiling, which also finds reordered passages.

A seed is an n-gram of ``min_match`` words, and every tile consists of seeds. Each document is
therefore first reduced to an *excerpt*: the words covered by seeds that pass a bounded-size Bloom
filter of the benchmark. Excerpts and items are then joined on seeds, and each candidate pair is
tiled. Document texts are read once and never shuffled, and the benchmark can be of any size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, LongType

from labelmill.bounded import broadcast_if_small
from labelmill.functions.expressions import evaluate_once, sum_or_zero
from labelmill.llm.batches import Ragged, chunk_batches, concat_ranges
from labelmill.llm.corpus import row_key, row_struct, document_text
from labelmill.llm.steps import scratch_tables
from labelmill.llm.string_tiling import greedy_tiles
from labelmill.llm.words import plain_words, hash_shingles
from labelmill.runtime import checkpoint_dataframe

MIN_MATCH = 5
MIN_COVERAGE = 0.5

# Maximum number of 64-bit Bloom filter slots. A fuller filter has more false positives but no false negatives.
MAX_FILTER_SLOTS = 1 << 22
_SLOTS_PER_SEED = 4
_PROBE_SHIFTS = (40, 46, 52, 58)

_TILE_FIELDS = ("item_word", "doc_word", "length")


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``matches`` (highest coverage first) for each row.

    ``benchmark`` must have ``item_id`` and ``text``. Word comparison ignores case and punctuation. An
    item matches if tiles of at least ``min_match`` words cover at least ``min_coverage`` of its words.
    Each match has ``item_id``, ``coverage`` and ``tiles``. Each tile has the zero-based word offsets
    ``item_word`` and ``doc_word``, and a ``length``.

    Items and documents with fewer than ``min_match`` words, including null and empty ones, never
    match. Texts are not truncated. Duplicate documents get the same result, items are deduplicated,
    null ids are preserved, and other columns are ignored. Empty ``docs`` returns no rows, and an
    empty ``benchmark`` produces no matches. Coverage ties are ordered by ``item_id``.
    """
    results = _find_matches(docs, benchmark, min_match, min_coverage)
    return results.select(
        "key.doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows that ``find_benchmark_items`` flags as contaminated, preserving all columns."""
    results = _find_matches(docs, benchmark, min_match, min_coverage)
    contaminated_keys = broadcast_if_small(
        results.where(F.size("matches") > 0).select("key")
    )
    rows = docs.select(row_key().alias("key"), row_struct(docs).alias("row"))
    return rows.join(contaminated_keys, "key", "anti").select("row.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "Need a match of at least one word, and a coverage above 0 and at most 1"
        )
    with scratch_tables(docs.sparkSession, "tiling") as materialize:
        items = materialize(
            _prepare_benchmark_items(benchmark, min_match, min_coverage)
        )
        excerpts = materialize(
            _extract_excerpts(docs, _build_bloom_filter(items), min_match)
        )
        doc_seeds = excerpts.select("row", F.explode("seeds").alias("seed"))
        pairs = (
            doc_seeds.join(_select_rare_seeds(items, doc_seeds, min_match), "seed")
            .select("row", "item")
            .distinct()
        )
        tiled = (
            pairs.join(items.drop("seeds"), "item")
            .join(
                excerpts.where(F.length("words") > 0).select("row", "words", "places"),
                "row",
            )
            .select(
                "row",
                "item_id",
                "n_words",
                "needed",
                evaluate_once(_compute_match_tiles(min_match)).alias("tiles"),
            )
            .withColumn(
                "covered",
                F.aggregate(
                    "tiles.length", F.lit(0).cast("long"), lambda total, n: total + n
                ),
            )
        )
        match = F.struct(
            "item_id", (F.col("covered") / F.col("n_words")).alias("coverage"), "tiles"
        )
        sorted_matches = F.sort_array(
            F.collect_list(F.struct(-match["coverage"], match.alias("match")))
        )["match"]
        matches = (
            tiled.where(F.col("covered") >= F.col("needed"))
            .groupBy("row")
            .agg(sorted_matches.alias("matches"))
        )
        rows = excerpts.select("row", "key").join(matches, "row", "left")
        return checkpoint_dataframe(
            rows.select("key", F.coalesce("matches", F.array()).alias("matches"))
        )


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each distinct item's surrogate key, word hashes, ordered seeds and word count ``needed`` to match."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = plain_words(chunk["text"]).hashes
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"],
                    "n_words": words.lengths,
                    "item_words": words.to_binary(),
                    "seeds": _to_long_arrays(hash_shingles(words, min_match)),
                }
            )

    texts = benchmark.select("item_id", document_text()).distinct()
    schema = (
        texts.schema[:1]
        .add("n_words", "long")
        .add("item_words", "binary")
        .add("seeds", ArrayType(LongType()))
    )
    min_covered = F.ceil(
        F.col("n_words") * F.lit(min_coverage).cast("decimal(10,9)")
    ).cast("long")
    return texts.mapInArrow(tokenize_batches, schema).withColumns(
        {"item": F.monotonically_increasing_id(), "needed": min_covered}
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's low bits select a slot, and its high bits select four bits to set."""
    n_seeds = items.agg(sum_or_zero(F.size("seeds"))).first()[0]
    slots = np.zeros(
        min(MAX_FILTER_SLOTS, 1 << (n_seeds * _SLOTS_PER_SEED).bit_length()), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _PROBE_SHIFTS
    )
    seeds = items.select(F.explode("seeds").alias("seed"))
    slot_masks = (
        seeds.groupBy(F.col("seed").bitwiseAND(len(slots) - 1))
        .agg(F.bit_or(F.expr(mask_sql)))
        .toArrow()
    )
    slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return slots


def _probe_bloom_filter(seeds: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    seeds = seeds.view(np.int64)
    slot_masks = slots[seeds & (len(slots) - 1)]
    indices = np.flatnonzero(slot_masks)
    for shift in _PROBE_SHIFTS:
        indices = indices[
            slot_masks[indices] >> (seeds[indices] >> shift & 63) & 1 == 1
        ]
    return indices


def _extract_excerpts(
    docs: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Assign each row a surrogate key and extract its excerpt: ``words``, positions (``places``) and ``seeds``."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = plain_words(chunk["text"]).hashes
            seeds = hash_shingles(words, min_match)
            hit_indices = _probe_bloom_filter(seeds.values, broadcast_filter.value)
            candidate_seeds = Ragged(
                seeds.values[hit_indices], np.searchsorted(hit_indices, seeds.offsets)
            )
            seed_starts = (
                hit_indices
                + (words.offsets - seeds.offsets)[candidate_seeds.row_numbers()]
            )
            word_indices = np.unique(
                concat_ranges(seed_starts, np.full(len(hit_indices), min_match))
            )
            excerpt = Ragged(
                words.values[word_indices], np.searchsorted(word_indices, words.offsets)
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "words": excerpt.to_binary(),
                    "places": excerpt.with_values(
                        word_indices - words.offsets[excerpt.row_numbers()]
                    ).to_binary(),
                    "seeds": _to_long_arrays(candidate_seeds.distinct()),
                }
            )

    texts = docs.select(row_key().alias("key"), document_text())
    schema = (
        texts.schema[:1]
        .add("words", "binary")
        .add("places", "binary")
        .add("seeds", ArrayType(LongType()))
    )
    return texts.mapInArrow(extract, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _select_rare_seeds(
    items: DataFrame, doc_seeds: DataFrame, min_match: int
) -> DataFrame:
    """Select the seeds to use as join keys for each item (prefix filtering).

    The seeds with the highest document frequency are dropped as long as together they cover fewer
    words than a match requires. Every match must then contain a remaining seed, so none is missed,
    and a common phrase does not join every item to every document.
    """
    doc_freqs = doc_seeds.groupBy("seed").count()
    seeds = items.select(
        "item", "needed", F.posexplode("seeds").alias("place", "seed")
    ).join(doc_freqs, "seed")
    frequency_key = F.struct("count", "seed")
    covered_position = F.explode(F.sequence("place", F.col("place") + min_match - 1))
    word_freqs = (
        seeds.select(
            "item",
            "needed",
            frequency_key.alias("commonness"),
            covered_position.alias("word"),
        )
        .groupBy("item", "needed", "word")
        .agg(F.max("commonness").alias("commonest"))
    )
    n_covered = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("commonest"))
    )
    cutoffs = word_freqs.withColumn("n_covered", n_covered).where(
        F.col("n_covered") == F.col("needed")
    )
    rare_seeds = seeds.join(cutoffs.select("item", "commonest"), "item").where(
        frequency_key <= F.col("commonest")
    )
    return rare_seeds.select("item", "seed").distinct()


def _compute_match_tiles(min_match: int) -> Column:
    tile_type = pa.struct(dict.fromkeys(_TILE_FIELDS, pa.int64()))

    def tile_pair(
        item: np.ndarray, words: np.ndarray, positions: np.ndarray
    ) -> list[tuple[int, int, int]]:
        # Insert a sentinel that occurs in no item at each gap in the excerpt, so tiles cannot span gaps.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        words, positions = np.insert(words, gaps, 0), np.insert(positions, gaps, 0)
        return [
            (item_pos, int(positions[excerpt_pos]), length)
            for item_pos, excerpt_pos, length in greedy_tiles(item, words, min_match)
        ]

    def tile_batch(
        item_words: pa.Array, words: pa.Array, positions: pa.Array
    ) -> pa.Array:
        columns = Ragged.of_binary(item_words, np.uint64), Ragged.of_binary(
            words, np.uint64
        )
        return pa.array(
            list(map(tile_pair, *columns, Ragged.of_binary(positions, np.int64))),
            pa.list_(tile_type),
        )

    return F.arrow_udf(tile_batch, from_arrow_type(pa.list_(tile_type)))(
        "item_words", "words", "places"
    )


def _to_long_arrays(hashes: Ragged) -> pa.Array:
    return hashes.with_values(hashes.values.view(np.int64)).to_lists()
