"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tallygrad.llm.frames import Materializer
from tallygrad.plans.joins import lookup_join


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. no node with an outgoing edge has any other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg((F.max("points") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Map each node to the smallest node in its component, given (node, root) edges with node > root.

    Returns one (node, root) row per node, excluding the roots themselves. The number of iterations is
    logarithmic in the component size, and a node's neighbours are never collected in a single task.
    """

    def with_min_neighbour(
        edges_df: DataFrame, join_key: str, other_endpoint: str
    ) -> DataFrame:
        min_neighbours = checkpoint(
            edges_df.groupBy(col("node").alias(join_key)).agg(
                F.min("root").alias("lowest")
            )
        )
        return lookup_join(edges_df, min_neighbours, [join_key], other_endpoint, "left")

    edges = checkpoint(edges.distinct())
    while not _has_converged(edges):
        large_star_edges = with_min_neighbour(edges, "root", "node").select(
            "node", coalesce("lowest", "root").alias("root")
        )
        relinked_node = when(col("root") == col("lowest"), col("node")).otherwise(
            col("root")
        )
        small_star_edges = with_min_neighbour(large_star_edges, "node", "root").select(
            relinked_node.alias("node"), col("lowest").alias("root")
        )
        edges = checkpoint(small_star_edges.distinct())
    return edges
