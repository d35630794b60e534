"""Connected components of a graph too large for one machine.

Every node hands its larger neighbours, then its smaller ones, to the smallest
node it knows.  Chains shrink by a constant factor each time, so the rounds
grow with the logarithm of the longest one.  Each round is stored and read
again: a lost executor costs one round, and plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillage.sources.workspace import store


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component): the smallest node reachable over ``links`` (a, b), for every node linked to another one.

    Direction, repeated links and links of a node to itself change nothing;
    links with a null end take no part.  Rounds are written below ``folder``.
    """
    n = 0

    def stored(df: DataFrame) -> DataFrame:
        nonlocal n
        n += 1
        return store(df, f"{folder}/step={n}")

    # u is always the larger end
    pairs = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct())
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct())
        seen = state
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        larger = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = stored(larger.union(lowest.filter("low < u")).distinct())
        lowest = pairs.groupBy("u").agg(F.min("v").alias("low"))
        smaller = pairs.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).filter("u <> v")
        pairs = stored(smaller.union(lowest).distinct())
