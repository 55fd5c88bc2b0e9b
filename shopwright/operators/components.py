"""Connected components of a graph of any shape and size.

Edges are rewritten in two alternating steps until every component is a star around its
smallest node: each node hands its larger neighbours to the smallest node it knows, then
gathers its smaller neighbours under the smallest of them. A chain of nodes shrinks by a
constant factor in each round, so long chains need few rounds. The rewritten edges are
checkpointed each round, and no node's neighbours are ever gathered in one place. All joins are
sort-merge joins: a broadcast would build its table of edges in the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node of an undirected edge list; ``component`` is the smallest node it reaches.

    Edges with a null end are left out; an edge from a node to itself makes it a component
    of its own. An empty list gives no rows.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    links = edges.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    alone = links.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    stars, before = links.where("a > b"), None
    while (now := stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        nearest = stars.select("a", "b").union(stars.select("b", "a")).groupBy(F.col("a").alias("b")).agg(F.least(F.col("a"), F.min("b")).alias("low"))
        handed = stars.join(nearest.hint("merge"), "b").select("a", F.col("low").alias("b")).distinct()
        lowest = handed.groupBy("a").agg(F.min("b").alias("low"))
        gathered = handed.join(lowest.hint("merge"), "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = gathered.union(lowest).distinct().checkpoint()
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(stars.select(F.col("b").alias("node"), F.col("b").alias("component"))).union(alone).groupBy("node").agg(F.min("component").alias("component"))
