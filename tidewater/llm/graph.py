"""Connected components of a graph held as an edge table, by repeated contraction.

Each round points every node at its least neighbour (or itself) and replaces the edges by edges between
those nodes. Paths and stars shrink by a constant factor, so the number of rounds grows with the
logarithm of the graph. At the end the pointers are followed from the last round back to the first.
Every table is written to the shared work folder, so both sides of each join are plain scans, in which
adaptive execution can split a node that holds very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the least node it can reach. Null ends and
    loops are no edges; repeated edges count once."""
    edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "edges")
    pointers: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.select(F.col("a").alias("node"), F.col("a").alias("least")).union(
            edges.select(F.col("b"), F.col("a")))
        pointer = stored(both.groupBy("node").agg(F.min("least").alias("component")), "pointers")
        pointers.append(pointer)
        # A node that is the least of all its edges points at itself, so an edge's lower end needs a look-up too.
        left = pointer.select(F.col("node").alias("a"), F.col("component").alias("p"))
        right = pointer.select(F.col("node").alias("b"), F.col("component").alias("q"))
        edges = stored(edges.join(left, "a").join(right, "b").where("p != q")
                       .select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b")).distinct(), "edges")
    if not pointers:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("component"))
    found = pointers.pop()
    while pointers:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("final"))
        found = stored(pointers.pop().join(later, "component", "left")
                       .select("node", F.coalesce("final", "component").alias("component")), "components")
    return found
