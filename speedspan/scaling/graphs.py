"""Connected components and pointer jumping on edge tables, in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedspan.workspace import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to the smallest node in its component, its ``root``.

    Root nodes have no output row. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), until every component is a star.
    """
    directed_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    while True:
        directed_edges = cut_lineage(directed_edges.distinct())
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges))


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve acyclic pointers (``node``, ``target``, ``hops``, ``final``) by pointer jumping.

    The target of every non-final pointer must itself be a node. In the result all pointers
    are final, and ``hops`` is the total path length.
    """
    while not pointers.filter(~F.col("final")).isEmpty():
        pointers = cut_lineage(advance(pointers, pointers))
    return pointers


def advance(pointers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Advance each non-final pointer by following its target's pointer in ``lookup``."""
    next_pointers = lookup.select(
        F.col("node").alias("target"),
        F.struct("target", "hops", "final").alias("onward"),
    )
    advanced = (
        pointers.filter(~F.col("final"))
        .join(next_pointers, "target")
        .select(
            "node",
            "onward.target",
            (F.col("hops") + F.col("onward.hops")).alias("hops"),
            "onward.final",
        )
    )
    return (
        pointers.filter(F.col("final")).select(*advanced.columns).unionByName(advanced)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    return (
        edges.select("root", F.explode(F.array("node", "root")).alias("centre"))
        .groupBy("centre")
        .agg(F.count("*").alias("degree"), F.min("root").alias("smallest"))
        .filter((F.col("degree") > 1) & (F.col("smallest") < F.col("centre")))
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        edges.join(
            _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
        )
        .select("node", F.coalesce("smallest", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(_min_neighbours(edges), "node").select(
        source_node.alias("node"), F.col("smallest").alias("root")
    )
