"""Mixes sources to target weights and deals the mix out to shards.

Every source is shuffled by a hash and cut into blocks.  Its target says how
many whole passes over it the mix takes and how far into one more pass it
goes, so a source's blocks are drawn equally often, give or take one.

A splitting tree deals the drawn blocks to the output shards: at each node a
multivariate hypergeometric draw decides how many blocks of each source go to
the left half.  Shards then hold equally many blocks and, up to chance, the
same mix, while every source's quota is met exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sillage.llm.stored import stored
from sillage.llm.tables import corpus_table, free_name, whole_row

BLOCKS = 1024
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
SHARDS = 64


def targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Shares of the total size by weight; what a source cannot give in ``max_repeats`` passes goes to the others."""
    wanted, open_sources, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if unit * weights[i] >= max_repeats * sizes[i]}
        for i in full or open_sources:
            wanted[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(wanted[i] for i in full)
        open_sources -= full
    return wanted


def shard_quotas(draws: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Blocks of each source (column) for each shard (row), by recursive halving."""
    if shards == 1:
        return draws[None, :]
    half = shards // 2
    left = random.multivariate_hypergeometric(draws, int(draws.sum()) * half // shards, method="marginals")
    return np.concatenate((shard_quotas(left, half, random), shard_quotas(draws - left, shards - half, random)))


def mixing_plan(docs: DataFrame, weights: Sequence[int] = WEIGHTS, shards: int = SHARDS, seed: int = 11) -> DataFrame:
    """Per row of ``docs``: doc_id, source, size, source_size, target, place, and the shard of each copy that the mix takes.

    Sizes are words.  Sources take ``weights`` in turn, by code point, null
    last.  Texts without words are never taken.  The same rows give the same
    plan, however they are partitioned; repeated rows are taken alike.
    """
    spark = docs.sparkSession
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    n_words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", n_words.alias("size"), place.alias("place")).withColumn(
        "block", F.pmod("place", F.lit(BLOCKS)).cast("int")), "mixing")
    blocks = stored(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "mixing")
    totals = {r.source: r.words for r in blocks.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    wanted = targets([totals[s] for s in sources], [weights[i % len(weights)] for i in range(len(sources))])
    passes = [min(int(t // totals[s]), MAX_REPEATS) if totals[s] else 0 for s, t in zip(sources, wanted)]
    aims = spark.createDataFrame(
        [(s, totals[s], t, n, t - n * totals[s]) for s, t, n in zip(sources, wanted, passes)],
        "source string, source_size long, target double, passes int, part double")
    # the last, partial pass ends inside one block of each source
    before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    same_source = F.col("b.source").eqNullSafe(F.col("a.source"))
    ends = blocks.withColumn("before", before).alias("b").join(F.broadcast(aims).alias("a"), same_source).filter(
        "before < part").groupBy("a.source").agg(F.max_by(F.struct("block", "before"), "block").alias("x")).select(
        "source", F.col("x.block").alias("last_block"), F.col("x.before").alias("before"))
    last = {r.source: r.last_block for r in ends.collect()}
    draws = np.array([n * BLOCKS + last.get(s, -1) + 1 for s, n in zip(sources, passes)], np.int64)
    quotas = shard_quotas(draws, shards, np.random.default_rng(seed)) if len(draws) else np.zeros((shards, 0), np.int64)
    starts = np.cumsum(quotas, axis=0) - quotas
    dealt = spark.createDataFrame([(s, starts[:, i].tolist()) for i, s in enumerate(sources)],
                                  "source string, starts array<long>")
    rules = aims.alias("a").join(ends.alias("b"), same_source, "left").join(
        dealt.alias("d"), F.col("d.source").eqNullSafe(F.col("a.source"))).select(
        F.col("a.source").alias("of"), "source_size", "target", "passes", "part", "last_block", "before", "starts")
    planned = sized.join(F.broadcast(rules), F.col("source").eqNullSafe(F.col("of")))
    # inside that block rows are taken in order of their hash, while they fit
    so_far = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    ending = planned.filter("block = last_block").withColumn("so_far", so_far)
    others = planned.filter("last_block IS NULL OR block <> last_block").withColumn("so_far", F.when(
        F.col("block") < F.col("last_block"), F.lit(0)))
    planned = ending.unionByName(others).withColumn("fits", F.coalesce(F.col("so_far") <= F.col("part"), F.lit(False)))
    # one more row, the one that comes nearest to what is still missing, completes the source
    gaps = planned.groupBy("source").agg((F.first("part") - F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0))).alias("gap"))
    left = planned.filter("NOT fits AND size > 0").alias("a").join(
        F.broadcast(gaps).alias("g"), F.col("g.source").eqNullSafe(F.col("a.source")))
    away = F.abs(F.col("size") - F.col("gap"))
    closing = left.filter(away < F.col("gap")).groupBy("a.source").agg(
        F.min(F.struct(away.alias("away"), "place")).alias("x")).select(F.col("x.place").alias("closing"))
    planned = planned.join(F.broadcast(closing), F.col("place") == F.col("closing"), "left").withColumn(
        "extra", (F.col("fits") | F.col("closing").isNotNull()).cast("int"))
    copies = F.when(F.col("size") > 0, F.col("passes") + F.col("extra")).otherwise(0)

    def shard_of(copy: F.Column) -> F.Column:
        return F.size(F.filter("starts", lambda start: start <= copy * BLOCKS + F.col("block"))) - 1

    return planned.select(
        "doc_id", "source", "size", "source_size", "target", "place",
        F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), shard_of)).otherwise(
            F.array().cast("array<int>")).alias("shards"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and the shards that they go to."""
    return mixing_plan(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: each document once per copy taken, with its shard, in random order within the shard.

    The shard is in the column ``shard``, or ``shard_`` if the documents have a column of that name.
    """
    plan = mixing_plan(docs).filter("size(shards) > 0").select("doc_id", "place", "shards").distinct()
    keyed = docs.select(whole_row(docs), F.xxhash64(F.lit(11), "doc_id", "text").alias("place"))
    copies = keyed.join(plan.drop("doc_id"), "place").select("document", "place", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64("place", "copy")
    return copies.repartition("shard", F.pmod(order, F.lit(16))).sortWithinPartitions("shard", order).select(
        "document.*", F.col("shard").alias(free_name(docs, "shard")))
