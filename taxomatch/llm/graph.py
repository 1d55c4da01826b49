"""Connected components by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxomatch.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b); a component is named by its smallest id.

    Each round merges a vertex into its smallest neighbour if that is smaller,
    so the graph shrinks by about half or more until no edge is left.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    named = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        into = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("next"))
        # One jump ahead: where the smallest neighbour itself moves, follow it.
        ahead = into.select(F.col("id").alias("next"), F.col("next").alias("after"))
        into = stored(into.join(ahead, "next").select("id", F.col("after").alias("next")), "merged")
        if named is None:
            named = into.withColumnRenamed("next", "component")
        else:
            later = into.select(F.col("id").alias("component"), "next")
            named = stored(named.join(later, "component", "left").select("id", F.coalesce("next", "component").alias("component")), "components")
        a, b = (into.select(F.col("id").alias(c), F.col("next").alias(f"{c}2")) for c in "ab")
        moved = edges.join(a, "a").join(b, "b").select(F.greatest("a2", "b2").alias("a"), F.least("a2", "b2").alias("b"))
        edges = stored(moved.where("a > b").distinct(), "edges")
    if named is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return named
