"""Connected components of a link table, computed by Spark.

Alternating large-star and small-star steps hang every node of a component
under its smallest node. Links never leave the executors, and a node with
very many links is only ever aggregated (a minimum) or joined, both of which
Spark spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.documents import checkpointed


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Every neighbour larger than a node moves to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _smallest_neighbour(both).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    low = _smallest_neighbour(down)
    moved = down.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return low.select("a", F.col("low").alias("b")).unionByName(moved).distinct()


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` holds pairs (a, b) of one ordered type without nulls; the result
    holds (node, component) for every node that is not its component's smallest.

    No links give no rows. Repeated links and links of a node to itself are harmless.
    """
    links = checkpointed(links.select("a", "b").where("a != b").distinct())
    state = _state(links)
    while state[0]:
        links = checkpointed(_small_star(_large_star(links)))
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
