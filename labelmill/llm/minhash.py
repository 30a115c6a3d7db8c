"""Near-duplicate document detection with MinHash LSH (Broder, 1997).

1. Compute a MinHash signature for each text using universal hashing. Texts with identical shingle
   sets are collapsed into one node, so exact duplicates add no further cost.
2. Assign nodes to the same bucket if their signatures match on an entire band.
3. Compare each bucket member with the most central one (the pivot). This resolves most buckets in linear time.
4. For buckets that still span several connected components, compare cross-component pairs in tiles.
   No bucket is capped or skipped.

Pairs are filtered by signature first; only the remaining candidates are verified on their full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelmill.bounded import broadcast_if_small
from labelmill.llm.batches import Ragged, chunk_batches, slice_by_size
from labelmill.llm.components import connected_components, with_component_id, with_root
from labelmill.llm.corpus import DOC_ID, row_key, row_struct, document_text
from labelmill.llm.steps import Materializer, join_aggregate, scratch_tables
from labelmill.llm.tiles import (
    LEFT,
    RIGHT,
    replicate_to_tiles,
    merge_components,
    iter_pair_blocks,
)
from labelmill.llm.words import hash_shingles, tokenize_on_whitespace
from labelmill.runtime import checkpoint_dataframe

_MINIMUM_TYPE = np.dtype("<u2")
_SHINGLES_IN_CACHE = 1 << 15
_PAIRS_AT_ONCE = 1 << 12


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. Two texts are near duplicates
    if the Jaccard similarity of their sets of ``shingle_size``-word shingles is at least ``threshold``.
    The number of bands is derived from ``miss_rate``: for a pair exactly at the threshold, banding and
    the signature check each have at most that false negative rate. Each block of a tile holds about
    ``block_members`` short texts or ``block_shingles`` shingles.
    """

    shingle_size: int = 5
    threshold: float = 0.8
    band_size: int = 6
    miss_rate: float = 1e-6
    seed: int = 0
    block_members: int = 500
    block_shingles: int = 250_000

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_size, self.band_size) > 0
        ):
            raise ValueError(
                "Need a threshold and a miss rate between 0 and 1, and positive sizes"
            )

    @property
    def n_bands(self) -> int:
        """The minimum number of bands needed to stay within ``miss_rate``."""
        band_miss_prob = 1 - self.threshold**self.band_size
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_size

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values: the binomial ``miss_rate`` quantile at the threshold."""
        pmf = np.ones(1)
        for _ in range(self.n_hashes):
            pmf = np.convolve(pmf, [1 - self.threshold, self.threshold])
        return int(np.searchsorted(np.cumsum(pmf), self.miss_rate, "right"))

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles. Texts shorter than a shingle yield one; blank texts yield none."""
        return hash_shingles(
            tokenize_on_whitespace(texts).hashes, self.shingle_size, keep_short=True
        ).distinct()

    def signatures(self, shingle_sets: Ragged) -> np.ndarray:
        """Compute each set's signature: the minimum of each multiply-add hash, truncated to its low 16 bits."""
        rng = np.random.RandomState(self.seed)
        factors, addends = rng.randint(0, 1 << 32, (2, self.n_hashes), np.uint32)
        keys = shingle_sets.values.astype(np.uint32)
        nonempty_rows = np.flatnonzero(shingle_sets.lengths)
        starts = shingle_sets.offsets[nonempty_rows]
        ends = shingle_sets.offsets[nonempty_rows + 1]
        minima = np.empty((self.n_hashes, len(nonempty_rows)), np.uint32)
        for chunk in slice_by_size(ends - starts, _SHINGLES_IN_CACHE):
            chunk_keys = keys[starts[chunk][0] : ends[chunk][-1]]
            chunk_offsets = starts[chunk] - starts[chunk][0]
            hashed = np.empty_like(chunk_keys)
            for factor, addend, chunk_minima in zip(
                factors | 1, addends, minima[:, chunk]
            ):
                np.multiply(chunk_keys, factor, out=hashed)
                hashed += addend
                np.minimum.reduceat(hashed, chunk_offsets, out=chunk_minima)
        signatures = np.zeros((len(shingle_sets), self.n_hashes), _MINIMUM_TYPE)
        signatures[nonempty_rows] = minima.T
        return signatures

    def reaches(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * threshold.denominator >= union * threshold.numerator


def find_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group near duplicates and return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and the document with that id is
    kept. Null, empty or blank texts have no shingles and match nothing. Long texts are never
    truncated. Duplicate rows get the same result. A row with a null id can still link documents, but
    supplies no component id: it is kept only if every id in its component is null. Columns other
    than ``doc_id`` and ``text`` are ignored, and empty input gives empty output.
    """
    return _assign_components(docs, minhash).select(
        "key.doc_id",
        "n_shingles",
        "component_id",
        F.col("key.doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_duplicate_groups``.

    Rows with the same id and text count as one document and are deduplicated to a single row. All
    input columns are preserved, regardless of their names.
    """
    kept_keys = (
        _assign_components(docs, minhash)
        .where(F.col("key") == F.col("first_key"))
        .select("key")
    )
    row_num = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    rows = docs.select(row_key().alias("key"), row_struct(docs).alias("row"))
    return (
        rows.withColumn("repeat", row_num)
        .where(F.col("repeat") == 1)
        .join(kept_keys, "key", "semi")
        .select("row.*")
    )


def _assign_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with the ``first_key`` and id of its connected component."""
    texts = docs.select(row_key().alias("key"), document_text())
    with scratch_tables(docs.sparkSession, "minhash") as materialize:
        sketches = materialize(_compute_sketches(texts, minhash))
        key_nulls_last = F.struct(
            F.col("key.doc_id").isNull().alias("has_no_id"), "key"
        )
        nodes = materialize(
            sketches.where(F.col("n_shingles") > 0)
            .groupBy("digest", "n_shingles", "signature")
            .agg(F.min(key_nulls_last).alias("first_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        roots = _find_component_roots(nodes, texts, minhash, materialize)
        node_components = with_component_id(
            nodes.select("node", "digest", "first_id"), roots
        )
        first_key = F.coalesce("component_id.key", "key")
        rows = sketches.join(
            node_components.select("digest", "component_id"), "digest", "left"
        )
        return checkpoint_dataframe(
            rows.select(
                "key",
                "n_shingles",
                first_key.alias("first_key"),
                first_key[DOC_ID].alias("component_id"),
            )
        )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            sets = minhash.sets(chunk["text"])
            signatures = Ragged.of_lengths(
                minhash.signatures(sets).ravel(), np.full(len(sets), minhash.n_hashes)
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "n_shingles": sets.lengths,
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "signature": signatures.to_binary(),
                }
            )

    schema = "key struct<doc_id: long, text_hash: long>, n_shingles long, digest binary, signature binary"
    return texts.mapInArrow(sketch_batches, schema)


def _find_component_roots(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, materialize: Materializer
) -> DataFrame:
    """Find component roots in two passes: link nodes to their bucket pivots, then link across components."""
    members = materialize(_find_shared_buckets(nodes, minhash))
    candidates = materialize(
        nodes.join(
            broadcast_if_small(members.select("node").distinct()), "node", "semi"
        )
    )
    candidate_texts = materialize(_get_node_texts(candidates, texts))
    non_pivots = materialize(
        _with_pivots(members).where(F.col("node") != F.col("pivot"))
    )

    def find_components(tiles: DataFrame) -> DataFrame:
        return connected_components(
            _find_verified_links(tiles, candidates, candidate_texts, minhash),
            materialize,
        )

    pivot_components = find_components(_build_pivot_tiles(non_pivots, minhash))
    merged = find_components(
        _crossing_tiles(materialize(with_root(non_pivots, pivot_components)), minhash)
    )
    remapped = with_root(pivot_components.toDF("follower", "node"), merged)
    return merged.union(remapped.select("follower", "root"))


def _find_shared_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each node's ``band``, ``bucket`` and bucket size ``n_members``, excluding singleton buckets."""
    band_bytes = minhash.band_size * _MINIMUM_TYPE.itemsize
    buckets = F.transform(
        F.sequence(F.lit(0), F.lit(minhash.n_bands - 1)),
        lambda band: F.xxhash64(
            band, F.substring("signature", band * band_bytes + 1, band_bytes)
        ),
    )
    entries = nodes.select(
        "node", "n_shingles", F.posexplode(buckets).alias("band", "bucket")
    )
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("n_members"))
    return join_aggregate(entries, bucket_sizes.where(F.col("n_members") > 1), "bucket")


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot``: the member with the most LSH collisions across all bands.

    Among many edited copies of a text this picks the original, which may be similar to every copy
    even when the copies are not similar to each other.
    """
    collision_counts = members.withColumn(
        "n_met", F.sum("n_members").over(Window.partitionBy("node"))
    )
    pivots = collision_counts.groupBy("bucket").agg(
        F.max(F.struct("n_met", "node"))["node"].alias("pivot")
    )
    return join_aggregate(members.drop("n_members"), pivots, "bucket")


def _get_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one representative ``text`` for each ``node``."""
    node_keys = broadcast_if_small(nodes.select("node", "first_id.key"))
    return texts.join(node_keys, "key").select("node", "text").distinct()


def _node_weight(minhash: MinHash) -> Column:
    """Return a node's weight for block sizing, measured in shingles."""
    min_weight = math.ceil(minhash.block_shingles / minhash.block_members)
    return F.least(
        F.greatest("n_shingles", F.lit(min_weight)), F.lit(minhash.block_shingles)
    )


def _build_pivot_tiles(non_pivots: DataFrame, minhash: MinHash) -> DataFrame:
    """Build tiles that pair a pivot (left side) with a block of nodes sharing a bucket with it (right side)."""
    pairs = non_pivots.select("pivot", "node", "n_shingles").distinct()
    n_blocks = F.ceil(F.sum(_node_weight(minhash)) / minhash.block_shingles)
    pivots = pairs.groupBy("pivot").agg(n_blocks.alias("n_blocks"))
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    left = pivots.select("pivot", all_blocks, "pivot", F.lit(LEFT))
    node_block = F.pmod(F.xxhash64("node"), "n_blocks")
    right = join_aggregate(pairs, pivots, "pivot").select(
        "pivot", node_block, "node", F.lit(RIGHT)
    )
    return (
        left.union(right)
        .toDF("pivot", "block", "node", "side")
        .withColumns(
            {
                "tile": F.struct("pivot", "block"),
                "root": F.col("node"),
                "band": F.lit(0),
            }
        )
    )


def _crossing_tiles(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except pairs within its largest component.

    The largest component is assigned the last blocks, which are not paired with each other.
    """
    components = members.groupBy("bucket", "root").agg(
        F.sum(_node_weight(minhash)).alias("load")
    )
    buckets = components.groupBy("bucket").agg(
        F.max(F.struct("load", "root"))["root"].alias("largest"),
        F.ceil(F.max("load") / minhash.block_shingles).alias("n_inside"),
        F.ceil((F.sum("load") - F.max("load")) / minhash.block_shingles).alias(
            "n_outside"
        ),
    )
    unresolved = join_aggregate(
        members, buckets.where(F.col("n_outside") > 0), "bucket"
    )
    in_largest = F.col("root") == F.col("largest")
    node_hash = F.xxhash64("node")
    n_outside = F.col("n_outside")
    block = F.when(in_largest, n_outside + F.pmod(node_hash, "n_inside")).otherwise(
        F.pmod(node_hash, n_outside)
    )
    n_paired_blocks = F.when(in_largest, n_outside).otherwise(
        n_outside + F.col("n_inside")
    )
    return replicate_to_tiles(unresolved, F.col("bucket"), block, n_paired_blocks)


def _find_verified_links(
    tiles: DataFrame, nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges between roots. Text is joined only for members that pass the signature check."""
    signatures = nodes.select("node", "n_shingles", "signature")
    members = tiles.select("tile", "side", "band", "node", "root").join(
        signatures, "node"
    )
    min_matches = minhash.least_agreement

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.take(np.unique(_candidate_pairs(tile, minhash, min_matches)))

    def verify_pairs(tile: pa.Table) -> pa.Table:
        left, right = _candidate_pairs(tile, minhash, min_matches)
        sets = minhash.sets(tile["text"])
        n_shared = _intersection_sizes(sets, left, right)
        is_match = minhash.reaches(
            n_shared, sets.lengths[left] + sets.lengths[right] - n_shared
        )
        roots, root_idx = np.unique(tile["root"].to_numpy(), return_inverse=True)
        min_roots = roots[
            merge_components(
                np.arange(len(roots)),
                root_idx[left[is_match]],
                root_idx[right[is_match]],
            )
        ]
        return pa.table(
            {"node": roots[min_roots != roots], "other": min_roots[min_roots != roots]}
        )

    candidates = members.groupBy("tile").applyInArrow(filter_candidates, members.schema)
    return (
        candidates.join(texts, "node")
        .groupBy("tile")
        .applyInArrow(verify_pairs, "node long, other long")
    )


def _candidate_pairs(tile: pa.Table, minhash: MinHash, min_matches: int) -> np.ndarray:
    """Return the row indices of cross-component pairs that pass the size and signature filters.

    Pairs that also collide in an earlier band are skipped, since that band handles them.
    """
    root = tile["root"].to_numpy()
    size = tile["n_shingles"].to_numpy()
    signatures = Ragged.of_binary(tile["signature"], _MINIMUM_TYPE).values.reshape(
        len(tile), -1
    )
    n_earlier_bands = int(tile["band"].to_numpy().min())
    candidates = [np.empty((2, 0), np.intp)]
    for left, right, is_pair in iter_pair_blocks(tile):
        smaller = np.minimum.outer(size[left], size[right])
        larger = np.maximum.outer(size[left], size[right])
        left_idx, right_idx = np.nonzero(
            is_pair
            & (root[left, None] != root[right])
            & minhash.reaches(smaller, larger)
        )
        split_points = range(_PAIRS_AT_ONCE, len(left_idx), _PAIRS_AT_ONCE)
        for pairs in np.split(
            np.stack([left[left_idx], right[right_idx]]), split_points, axis=1
        ):
            hash_matches = signatures[pairs[0]] == signatures[pairs[1]]
            similar_idx = np.flatnonzero(hash_matches.sum(axis=1) >= min_matches)
            by_band = hash_matches[similar_idx].reshape(
                len(similar_idx), minhash.n_bands, minhash.band_size
            )
            candidates.append(
                pairs[
                    :,
                    similar_idx[~by_band[:, :n_earlier_bands].all(axis=2).any(axis=1)],
                ]
            )
    pairs = np.concatenate(candidates, axis=1)
    return pairs[:, pairs[0].argsort(kind="stable")]


def _intersection_sizes(
    shingle_sets: Ragged, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of rows. ``left_rows`` must be sorted in ascending order."""
    encoded = pa.array(shingle_sets.values).dictionary_encode()
    encoded_sets = shingle_sets.with_values(encoded.indices.to_numpy())
    in_left = np.zeros(len(encoded.dictionary), bool)
    n_shared = np.zeros(len(left_rows), np.int64)
    rows, starts, counts = np.unique(left_rows, return_index=True, return_counts=True)
    for row, start, count in zip(rows, starts, counts):
        right_sets = encoded_sets.take(right_rows[start : start + count])
        in_left[encoded_sets[row]] = True
        n_shared[start : start + count] = right_sets.with_values(
            in_left[right_sets.values]
        ).sums()
        in_left[encoded_sets[row]] = False
    return n_shared
