"""Connected components of an undirected graph given as an edge table.

Edge tables grow with the input and compress to a small part of their size in memory, so a
join that broadcasts one can fill the driver.  All joins here merge sorted sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(least.hint("merge"), "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least.hint("merge"), "u").where(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) for every node of
    ``edges``.

    Each round turns neighbourhoods into stars around their smallest node, which at least
    halves long chains, until every component is one star; the number of edges never
    grows.  There is no limit on the rounds.  Rounds are written below the shared folder,
    so a lost executor never replays earlier ones.  Self-links name a node without linking it; rows with a null
    end are ignored.
    """
    given = materialize(edges.select(F.col(left).alias("u"), F.col(right).alias("v")).dropna(), "component-edges")
    u, v = F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    links = given.where("u != v").select(u, v).distinct()

    def digest(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())

    seen = None
    while True:
        links = materialize(_small_star(_large_star(links)), "component-edges")
        now = digest(links)
        if now == seen:
            break
        seen = now
    nodes = given.select(F.col("u").alias("node")).union(given.select("v")).distinct()
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(stars.hint("merge"), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
