"""Find near-duplicate vectors by cosine similarity, using an int8-quantised prefilter.

Identical vectors are deduplicated into one node. Each group's nodes are partitioned into blocks, and
each pair of blocks is multiplied as int8 codes, a quarter the size of float32. A unit vector ``u``
differs from its dequantised code by a residual of known norm ``e(u)``, so by Cauchy-Schwarz the error
of a quantised dot product is at most ``e(u) + e(v) + e(u) * e(v)``. Only pairs that could reach the
threshold within this bound are recomputed in double precision, and only their vectors are shuffled
for that step. The result equals that of an exact all-pairs comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.llm.batches import Ragged
from labelmill.llm.components import connected_components, with_component_id
from labelmill.llm.steps import join_aggregate, scratch_tables
from labelmill.llm.tiles import replicate_to_tiles, merge_components, iter_pair_blocks
from labelmill.runtime import checkpoint_dataframe

# Each vector is replicated once per block in its group, so past a limit, prefer larger blocks to more blocks.
MIN_BLOCK_SIZE = 1_500
PREFERRED_MAX_BLOCKS = 32
MAX_BLOCK_BYTES = 32 << 20

_MAX_QUANTISED_VALUE = 127
# Well above the rounding error of the prefilter's single-precision scaling.
_ROUNDING_TOLERANCE = 1e-5
_COMPONENTS_PER_BATCH = 1 << 20


def find_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    group_col: str | None = None,
    min_block_size: int = MIN_BLOCK_SIZE,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (number of other rows directly linked), ``component_id``
    (smallest id in its connected component) and ``kept`` (whether the row has that id). If
    ``group_col`` is set, rows are only compared within the same group.

    Rows are never linked if their group is null, or if their vector is null, empty, zero or contains
    a null or non-finite element. Vectors of different dimensions are not compared. Duplicate rows are
    linked to each other. A row with a null id counts as a link but never supplies the component id.
    Other columns are ignored, and empty input returns no rows. The cost is quadratic in the number of
    distinct vectors per group, so large datasets need to be grouped, for example by cluster.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    group = F.col(group_col) if group_col else F.lit(0)
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        group.alias("group"),
        F.col("embedding").cast("array<double>"),
    )
    with scratch_tables(vectors.sparkSession, "vectors") as materialize:
        serialized = materialize(_serialize_vectors(rows))
        nodes = materialize(
            serialized.where(F.col("digest").isNotNull())
            .groupBy("group", "digest", "vector")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        edges = materialize(_link_within_tiles(nodes, threshold, min_block_size))
        roots = connected_components(edges.select("node", "other"), materialize)
        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
        node_results = with_component_id(
            nodes.drop("vector").join(degrees, "node", "left"), roots
        ).select("group", "digest", n_links.alias("n_links"), "component_id")
        component_id = F.coalesce("component_id", "vec_id")
        return checkpoint_dataframe(
            serialized.join(node_results, ["group", "digest"], "left").select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def quantise(vectors: Ragged) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """L2-normalize each vector and quantise it to int8. Return the codes, scales and residual norms."""
    starts = vectors.offsets[:-1]
    row_indices = vectors.row_numbers()
    normalized = (
        vectors.values
        / np.sqrt(np.add.reduceat(vectors.values**2, starts))[row_indices]
    )
    scales = np.maximum.reduceat(np.abs(normalized), starts) / _MAX_QUANTISED_VALUE
    codes = np.rint(normalized / scales[row_indices])
    errors = np.sqrt(
        np.add.reduceat((normalized - codes * scales[row_indices]) ** 2, starts)
    )
    return vectors.with_values(codes.astype(np.int8)), scales, errors


def _serialize_vectors(df: DataFrame) -> DataFrame:
    """Serialize each vector to bytes and add a ``digest``, which is null if the vector cannot be linked."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("group").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    cleaned = df.withColumn(
        "embedding", F.when(is_valid, F.col("embedding")).otherwise(F.array(F.lit(0.0)))
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embeddings = batch["embedding"]
            vectors = Ragged.of_lengths(
                embeddings.flatten().to_numpy(), embeddings.value_lengths().to_numpy()
            )
            max_abs = np.maximum.reduceat(np.abs(vectors.values), vectors.offsets[:-1])
            # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
            scaled = vectors.with_values(
                np.ldexp(vectors.values, -np.frexp(max_abs)[1][vectors.row_numbers()])
                + 0.0
            )
            digests = pa.array(
                list(map(xxhash.xxh3_128_digest, scaled)),
                pa.binary(),
                mask=max_abs == 0,
            )
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "group": batch["group"],
                    "digest": digests,
                    "vector": scaled.to_binary(),
                }
            )

    return cleaned.mapInArrow(
        serialize_batches, df.schema[:2].add("digest", "binary").add("vector", "binary")
    )


def _link_within_tiles(
    nodes: DataFrame, threshold: float, min_block_size: int
) -> DataFrame:
    """Return each tile's linked nodes, with their ``n_links`` and smallest reachable node within that tile."""

    def quantise_batch(vectors: pa.Array) -> pa.Array:
        codes, scales, errors = quantise(Ragged.of_binary(vectors, np.float64))
        return pa.StructArray.from_arrays(
            [codes.to_binary(), scales, errors], ["code", "scale", "error"]
        )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        codes = Ragged.of_binary(tile["code"], np.int8)
        is_candidate = np.zeros(len(tile), bool)
        for pairs in _candidate_pairs(
            tile, codes, tile["scale"].to_numpy(), tile["error"].to_numpy(), threshold
        ):
            is_candidate[pairs] = True
        return tile.select(["tile", "side", "node"]).filter(is_candidate)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        vectors = Ragged.of_binary(tile["vector"], np.float64)
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        roots = np.arange(len(tile))
        n_links = np.zeros(len(tile), np.int64)
        for pairs in _candidate_pairs(tile, *quantise(vectors), threshold):
            left, right = pairs[
                :,
                _cosine_similarities(vectors.values.reshape(len(tile), -1), pairs)
                >= threshold,
            ]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = merge_components(roots, left, right)
        edges = pa.table(
            {"node": node_ids, "other": node_ids[roots], "n_links": n_links}
        )
        return edges.filter(n_links > 0)

    grouped = nodes.withColumn(
        "group", F.struct("group", F.length("vector").alias("n_bytes"))
    )
    preferred_blocks = F.least(
        F.ceil(F.count("*") / min_block_size), F.lit(PREFERRED_MAX_BLOCKS)
    )
    n_blocks = F.greatest(
        preferred_blocks, F.ceil(F.sum("group.n_bytes") / MAX_BLOCK_BYTES)
    )
    block_counts = grouped.groupBy("group").agg(n_blocks.alias("n_blocks"))
    code = F.arrow_udf(quantise_batch, "code binary, scale double, error double")(
        "vector"
    )
    quantised = join_aggregate(
        grouped.select("group", "node", code.alias("coded")), block_counts, "group"
    )
    tiles = replicate_to_tiles(
        quantised,
        F.col("group"),
        F.pmod(F.xxhash64("node"), "n_blocks"),
        F.col("n_blocks"),
    )
    tile_nodes = tiles.select("tile", "side", "node", "coded.*")
    candidates = tile_nodes.groupBy("tile").applyInArrow(
        filter_candidates, tile_nodes.schema[:3]
    )
    candidate_vectors = candidates.join(
        nodes.select("node", "copies", "vector"), "node"
    )
    return candidate_vectors.groupBy("tile").applyInArrow(
        verify_candidates, "node long, other long, n_links long"
    )


def _candidate_pairs(
    tile: pa.Table,
    codes: Ragged,
    scales: np.ndarray,
    errors: np.ndarray,
    threshold: float,
) -> Iterator[np.ndarray]:
    """Yield batches of row index pairs whose quantised dot product plus its error bound reaches the threshold."""
    matrix = codes.values.reshape(len(tile), -1)
    # BLAS has no integer matrix multiplication, but floating point is exact while the sums fit in the mantissa.
    exact_dtype = (
        np.float32
        if matrix.shape[1] * _MAX_QUANTISED_VALUE**2 < 1 << 24
        else np.float64
    )
    matrix, scales, error_factors = (
        values.astype(exact_dtype) for values in (matrix, scales, 1 + errors)
    )
    for left, right, is_pair in iter_pair_blocks(tile):
        upper_bound = matrix[left] @ matrix[right].T
        upper_bound *= np.outer(scales[left], scales[right])
        upper_bound += np.outer(error_factors[left], error_factors[right]) - 1
        left_indices, right_indices = np.nonzero(
            is_pair & (upper_bound >= threshold - _ROUNDING_TOLERANCE)
        )
        yield np.stack([left[left_indices], right[right_indices]])


def _cosine_similarities(matrix: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    cosines = np.empty(pairs.shape[1])
    dot = partial(np.einsum, "ij,ij->i")
    batch_size = max(1, _COMPONENTS_PER_BATCH // matrix.shape[1])
    for start in range(0, len(cosines), batch_size):
        left, right = matrix[pairs[:, start : start + batch_size]]
        cosines[start : start + batch_size] = dot(left, right) / np.sqrt(
            dot(left, left) * dot(right, right)
        )
    return cosines
