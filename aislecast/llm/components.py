"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from aislecast.llm.stages import Materializer, skew_aware_join


def find_connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of any orderable type. Each iteration reconnects edges to the smallest
    neighbour using a min aggregation and a salted join, so high-degree nodes are spread across tasks.
    The number of iterations is logarithmic in the component size, or log-squared in the worst case.
    """
    node, root = col("node"), col("root")
    edges = edges.toDF("node", "root")
    for is_large_star in cycle((True, False)):
        oriented_cols = [
            greatest(node, root).alias("node"),
            least(node, root).alias("root"),
        ]
        edges = materialize(
            edges.filter(node != root).select(*oriented_cols).distinct()
        )
        reversed_edges = edges.select(root.alias("node"), node.alias("root"))
        neighbours = edges.union(reversed_edges).groupBy("node")
        node_stats = materialize(
            neighbours.agg(F.min(root).alias("least"), count("*").alias("degree"))
        )
        if node_stats.filter("least < node AND degree > 1").isEmpty():
            break
        joined = skew_aware_join(
            reversed_edges if is_large_star else edges, node_stats, ["node"], "degree"
        )
        edges = joined.select(root.alias("node"), least(node, "least").alias("root"))
        if not is_large_star:
            edges = edges.union(
                node_stats.filter("least < node").select("node", "least")
            )
    return edges
