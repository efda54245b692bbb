"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, over the
    undirected ``links`` (``a``, ``b``); roots themselves have no row.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour; the rounds needed grow with the logarithm of the
    longest chain.  All state is in stored tables."""
    up = _ordered(links)
    before = None
    while True:
        both = up.unionByName(up.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        up = _ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        hung = up.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        up = stored(_ordered(hung.unionByName(least.select("a", F.col("m").alias("b")))))
        now = up.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return up.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger end ``a`` to the smaller end ``b``."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
