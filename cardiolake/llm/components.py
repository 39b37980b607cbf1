"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.sources.scratch import materialize_to_parquet


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` (the smallest node in its component) for every non-root node with an edge.

    ``pairs`` is an edge list with non-null columns ``one`` and ``other`` of any orderable type. Each edge is directed
    toward its smaller endpoint. In each iteration, a node keeps only the edge to its smallest neighbour, hooks the
    targets of its other edges to that neighbour, and applies pointer jumping to halve path lengths. High-degree nodes
    are only aggregated or joined with a materialized table, so their edges are never collected in a single task.
    """
    valid_pairs = pairs.filter(F.col("one") != F.col("other"))
    edges = valid_pairs.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    while True:
        parents = materialize_to_parquet(
            edges.groupBy("node").agg(F.min("root").alias("least")), "least-links"
        )
        to_hook = edges.join(parents, "node").filter(F.col("root") != F.col("least"))
        hooked = to_hook.select(
            F.col("root").alias("node"),
            F.col("least").alias("root"),
            F.lit(True).alias("moved"),
        )
        grandparents = parents.join(parents.toDF("least", "beyond"), "least", "left")
        compressed = grandparents.select(
            "node", F.coalesce("beyond", "least"), F.col("beyond").isNotNull()
        )
        edges = materialize_to_parquet(hooked.union(compressed).distinct(), "links")
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")
