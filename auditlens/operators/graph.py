"""Connected components of large graphs, as rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.session import checkpointed


def _state(links: DataFrame) -> tuple:
    """Order-free digest of a set of links, to see whether a round changed any."""
    digest = F.xxhash64("child", "parent")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.shiftright(digest, 20)), F.bit_xor(digest)).first())


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the least member of the node's neighbourhood."""
    both = links.unionByName(links.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
    least = checkpointed(both.groupBy(F.col("child").alias("node"))
                         .agg(F.least(F.min("parent"), F.first("child")).alias("least")))
    return (links.join(least, F.col("parent") == F.col("node"))
            .select("child", F.col("least").alias("parent")).distinct())


def _to_least_parent(links: DataFrame) -> DataFrame:
    """Keep each node's least parent and hang its other parents on that one."""
    least = checkpointed(links.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("least")))
    moved = (links.join(least, F.col("child") == F.col("node")).where(F.col("parent") > F.col("least"))
             .select(F.col("parent").alias("child"), F.col("least").alias("parent")))
    return moved.unionByName(least.select(F.col("node").alias("child"), F.col("least").alias("parent"))).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 100) -> DataFrame:
    """One row per node that has an edge to another: ``node`` and ``component``, the least node it reaches.

    Alternates two steps that turn every component into a star around its
    least node: neighbours move to the least neighbour, then parents to the
    least parent. The number of rounds grows with the logarithm of the longest
    chain. Each round's minima are stored before they are joined, so adaptive
    execution may split the join at a node that has very many neighbours.
    Edges with a null end and loops are ignored.
    """
    links = checkpointed(edges.where(F.col(a) != F.col(b))
                         .select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct())
    before = _state(links)
    for _ in range(max_rounds if before[0] else 0):
        links = checkpointed(_to_least_parent(_to_least_neighbour(links)))
        after = _state(links)
        if after == before:
            break
        before = after
    else:
        if before[0]:
            raise RuntimeError(f"no stable components after {max_rounds} rounds")
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(roots)
