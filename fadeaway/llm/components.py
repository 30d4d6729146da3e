"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps preserve connectivity and never increase the edge count. After a logarithmic number of steps, each component
converges to a star centred on its smallest node. Neighbourhoods are reduced by aggregation, so the edges of a
high-degree node are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.llm.frames import Materializer
from fadeaway.operators.joins import join_lookup


def _run_star_contraction(edges: DataFrame, active_nodes: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step."""
    joined_df = join_lookup(
        edges, active_nodes.toDF("root", "lowest"), ["root"], ["node"]
    )
    large_star = joined_df.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()
    min_roots = large_star.groupBy("node").agg(F.min("root").alias("lowest"))
    return (
        large_star.join(min_roots, "node")
        .selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def connected_components(
    input_edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component."""
    pairs = input_edges.toDF("one", "other").filter("one != other")
    edges = materializer(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while True:
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, neighbour)"
        )
        neighbour_bounds = symmetric_edges.groupBy("node").agg(
            F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest")
        )
        active_nodes = materializer(
            neighbour_bounds.filter("lowest < node AND lowest != highest").drop(
                "highest"
            )
        )
        if active_nodes.isEmpty():
            return edges
        edges = materializer(_run_star_contraction(edges, active_nodes))
