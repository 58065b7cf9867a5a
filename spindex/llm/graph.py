"""Connected components of link tables, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindex.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (columns a and b): the smallest id that its links lead to.

    In each round every node joins its smallest neighbour, and the links between the joined nodes
    go on to the next round, so the table shrinks by half or more; no links means no rows.
    """
    edges = materialize(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    both = lambda e: e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = both(edges).select(F.col("a").alias("id"), F.col("a").alias("component_id")).distinct()
    while not edges.isEmpty():
        parents = materialize(both(edges).groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("parent")), "parents")
        up = lambda name: parents.select(F.col("a").alias(name), F.col("parent").alias(f"{name}_parent"))
        labels = materialize(labels.join(up("component_id"), "component_id", "left").select(
            "id", F.coalesce("component_id_parent", "component_id").alias("component_id")), "labels")
        edges = edges.join(up("a"), "a").join(up("b"), "b").select(F.least("a_parent", "b_parent").alias("a"), F.greatest("a_parent", "b_parent").alias("b"))
        edges = materialize(edges.where("a < b").distinct(), "links")
    return labels
