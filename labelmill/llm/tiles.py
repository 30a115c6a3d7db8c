"""Blockwise pairwise comparison within groups, so that no task has to load an entire group.

A tile is a pair of blocks. Each tile is compared in memory and emits at most one row per member,
regardless of how many pairs match.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEFT, BOTH, RIGHT = -1, 0, 1
PATCH_ROWS = 800


def replicate_to_tiles(
    members_df: DataFrame, group: Column, block: Column, n_blocks: Column
) -> DataFrame:
    """Replicate each row once per block from 0 to ``n_blocks - 1``, adding ``tile`` and ``side`` columns."""
    row_block = F.col("_block")
    other_block = F.col("_partner")
    other_blocks = F.explode(
        F.sequence(F.lit(0).cast("long"), n_blocks.cast("long") - 1)
    )
    tile = F.struct(
        group.alias("group"),
        F.least(row_block, other_block).alias("low"),
        F.greatest(row_block, other_block).alias("high"),
    )
    return (
        members_df.withColumn("_block", block.cast("long"))
        .withColumn("_partner", other_blocks)
        .withColumns(
            {"tile": tile, "side": F.sign(row_block - other_block).cast("int")}
        )
        .drop("_block", "_partner")
    )


def iter_pair_blocks(
    tile: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded chunks of a tile as left row indices, right row indices and a mask selecting each pair once."""
    side = tile["side"].to_numpy()
    indices_by_side = np.flatnonzero(side != RIGHT), np.flatnonzero(side != LEFT)
    chunks_by_side = [
        np.split(indices, range(PATCH_ROWS, len(indices), PATCH_ROWS))
        for indices in indices_by_side
    ]
    for left, right in itertools.product(*chunks_by_side):
        is_pair = (side[left] != BOTH)[:, None] | (left[:, None] < right)
        if is_pair.any():
            yield left, right, is_pair


def merge_components(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the components linked by ``src``-``dst`` edges and return each row's new root (lowest row index)."""
    root, src, dst = root.copy(), root[src], root[dst]
    while (roots_differ := src != dst).any():
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        src, dst = root[src], root[dst]
    return root
