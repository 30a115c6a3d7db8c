"""Connected components by alternating large-star and small-star.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014). Each step is a per-node
minimum with map-side partial aggregation, then a join, so no task collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.llm.steps import Materializer, join_aggregate


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` holds undirected edges as ``node`` and ``other``, and may contain duplicates or self-loops.
    Root nodes have no output row. Every step is materialised, so executor loss recomputes at most one step.
    """
    endpoints = F.col("node"), F.col("other")
    directed_edges = input_edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = materialize(directed_edges.where(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each ``node``, defaulting to the node itself if it has no match in ``roots``."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def with_component_id(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_id``: the smallest ``first_id`` among the nodes with the same root."""
    nodes_with_root = with_root(nodes, roots)
    component_ids = nodes_with_root.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return join_aggregate(nodes_with_root, component_ids, "root").drop("root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_df = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_aggregate(edges, min_df, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    edges_with_min = join_aggregate(edges, _min_neighbours(edges), "node")
    return edges_with_min.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("points") == 1) & (F.col("degree") > 1)).count() == 0
