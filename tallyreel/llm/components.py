"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyreel.operators.joins import join_lookup
from tallyreel.workspace import materialize_checkpoint


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum ID in its component.

    Roots have no row of their own. The input may contain duplicate edges, edges in either direction
    and self-loops. Each step is a min aggregation and a join, so no task holds a node's full
    adjacency list. Each step is also checkpointed, so losing an executor costs at most one step.
    """
    endpoints = (
        F.greatest(*pairs.columns).alias("node"),
        F.least(*pairs.columns).alias("root"),
    )
    edges = materialize_checkpoint(
        pairs.select(*endpoints).filter(F.col("node") != F.col("root")).distinct()
    )
    while not _has_converged(edges):
        edges = materialize_checkpoint(
            _small_star(materialize_checkpoint(_large_star(edges)))
        )
    return edges


def with_components(df: DataFrame, id_column: str, roots: DataFrame) -> DataFrame:
    """Add ``component_id`` from the result of :func:`connected_components`."""
    joined = df.join(roots.withColumnRenamed("node", id_column), id_column, "left")
    return joined.withColumn("component_id", F.coalesce("root", id_column)).drop("root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = join_lookup(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_lookup(edges, min_neighbours, ["node"])
    return joined.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("n"), F.max("is_larger").alias("is_leaf")
    )
    return degrees.filter((F.col("is_leaf") == 1) & (F.col("n") > 1)).count() == 0
