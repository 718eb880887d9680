"""Connected components of an edge list, distributed.

Records are linked through shared attribute values (a person number, an admission
number).  Links are first reduced to stars: every record holding a value links to
that value's least record, so a value shared by a million records yields a million
edges rather than all pairs.  Components are then found by the alternating
large-star / small-star algorithm (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): each round is a pair of grouped joins over the edge
list, rounds go on until every component is a single star, and every round's edges are
checkpointed to the shared folder so lineage stays short and a lost executor
recomputes only one round.  The least neighbour of every node is stored before it is
joined back: adaptive execution splits a hot node's rows only when neither side of the
join is computed in the same stage.  All these tables grow with the graph, so none is
broadcast: the joins ask for a sort-merge join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def star_edges(members: DataFrame, node: str, attribute: str) -> DataFrame:
    """Edges ``(src, dst)`` linking each holder of a non-NULL attribute value to the value's least holder."""
    ensure_checkpoint_dir(members.sparkSession)
    m = members.where(F.col(attribute).isNotNull() & F.col(node).isNotNull()).select(
        F.col(node).alias("n"), F.col(attribute).alias("a")
    ).distinct()
    hub = m.groupBy("a").agg(F.min("n").alias("hub")).checkpoint()
    return m.join(hub.hint("merge"), "a").where(F.col("n") != F.col("hub")).select(F.col("n").alias("src"), F.col("hub").alias("dst"))


def _large_star(edges: DataFrame) -> DataFrame:
    # each node links its larger neighbours to the least of its neighbourhood (itself included)
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    m = both.groupBy("src").agg(F.min("dst").alias("m")).select("src", F.least("m", "src").alias("m")).checkpoint()
    return (
        both.join(m.hint("merge"), "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # orient every edge from larger to smaller node; link each node's smaller
    # neighbours and itself to the least of them
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    m = oriented.groupBy("src").agg(F.min("dst").alias("m")).checkpoint()
    linked = oriented.join(m.hint("merge"), "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    self_link = m.select(F.col("src"), F.col("m").alias("dst"))
    return linked.unionByName(self_link).where(F.col("src") != F.col("dst")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node points to at most one other, which itself points nowhere."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    ends = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return ends.where("out > 1 or out = 1 and into = 1").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node, where component is the least node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    current = down.where("src != dst").distinct().checkpoint()
    while not _settled(current):
        # one checkpoint after both steps keeps lineage to a single round
        current = _small_star(_large_star(current)).checkpoint()
    # every edge now points from a node to its component's least node
    parent = current.withColumnRenamed("dst", "component")
    return (
        nodes.join(parent.hint("merge"), nodes["node"] == parent["src"], "left")
        .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
    )


def components_from_attributes(members: DataFrame, node: str, attributes: list[str]) -> DataFrame:
    """Components of nodes linked by sharing any of ``attributes``, with component sizes."""
    nodes = members.where(F.col(node).isNotNull()).select(F.col(node).alias("node")).distinct()
    edges = reduce(lambda a, b: a.unionByName(b), [star_edges(members, node, a) for a in attributes])
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes.hint("merge"), "component").select("node", "component", "component_size")
