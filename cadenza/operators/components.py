"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a long, b long); root is the smallest of its component.

    Each round links the neighbours of a node to the smallest of them, first the larger neighbours,
    then the smaller ones. This keeps components whole and turns them into stars within a few
    rounds. Minima are aggregated before the shuffle, so a node with very many links is no burden.
    Each round's links are stored, and only their number and checksum reach the driver.
    """

    def to_smallest(pairs: DataFrame, itself: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        joined = pairs.join(least, "a")
        out = joined.select(F.col("b").alias("a"), F.col("root").alias("b"))
        return out.union(least.select("a", F.col("root").alias("b"))) if itself else out

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first())

    pairs = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before, now = None, state(pairs)
    while now != before:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = to_smallest(both, False).where("a > b").union(both.groupBy("a").agg(F.min("b").alias("b")).where("a > b")).distinct()
        pairs = materialize(to_smallest(larger, True).where("a > b").distinct(), "links")
        before, now = now, state(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select("b", "b").distinct())
