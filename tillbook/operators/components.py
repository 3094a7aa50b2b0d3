"""Connected components by iterative graph contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each node
picks the lowest-hashing of itself and its neighbours as its representative, and the graph is contracted
onto those representatives. Each iteration roughly halves a path and removes finished components, so the
iteration count is logarithmic in the longest path and the total work is linear in the number of edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import salted_join
from tillbook.scratch import checkpoint_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an edge (``node``, ``neighbour``) to another node.

    ``component`` is the ID of a representative node, shared by all nodes in that component.
    """
    forward = F.struct("node", "neighbour")
    backward = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    graph = _materialize_edges(edges.select(F.inline(F.array(forward, backward))))

    # Reseeding contracts paths fastest, but a hub merges with its neighbours only if a seed is used twice in a row.
    mappings = [_find_representatives(graph, order=0)]
    while not (
        graph := _materialize_edges(_contract_graph(graph, mappings[-1]))
    ).isEmpty():
        mappings.append(_find_representatives(graph, order=len(mappings) // 2))

    labels = mappings.pop()
    for representatives in reversed(mappings):
        final_labels = labels.toDF("leader", "last_leader")
        labels = salted_join(
            representatives, final_labels, ["leader"], "left", spread_by=["node"]
        ).select("node", F.coalesce("last_leader", "leader").alias("leader"))
    return labels.toDF("node", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return checkpoint_as_parquet(
        edges.filter(F.col("node") != F.col("neighbour")).distinct()
    )


def _find_representatives(graph: DataFrame, order: int) -> DataFrame:
    """Map each node to the lowest-hashing of itself and its neighbours, using ``order`` as the hash seed."""

    def build_sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(order), endpoint).alias("draw"),
            F.col(endpoint).alias("id"),
        )

    return graph.groupBy("node").agg(
        F.min(F.least(build_sort_key("node"), build_sort_key("neighbour")))["id"].alias(
            "leader"
        )
    )


def _contract_graph(graph: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their representatives: replace one, swap the endpoints, repeat."""
    # A hub's edges may become identical once one endpoint is replaced, so salt on a hash of the original pair.
    graph = graph.withColumn("edge", F.hash("node", "neighbour"))
    for _ in range(2):
        graph = salted_join(
            graph, representatives, ["node"], spread_by=["edge"]
        ).select(
            F.col("neighbour").alias("node"), F.col("leader").alias("neighbour"), "edge"
        )
    return graph.drop("edge")
