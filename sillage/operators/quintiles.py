"""Exact equal-count buckets over a global order, without a single-task window.

``ntile`` over an unpartitioned window moves every row into one task.  Here
rows are range-partitioned on the sort key, sorted within each partition and
checkpointed so that partition boundaries and row order stay fixed.  Each
row's global position is then its partition's offset (from a per-partition
count, one small row per partition) plus its position inside the partition.
With ``n`` rows and ``k`` buckets the first ``n mod k`` buckets hold one
extra row, exactly as ``ntile`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillage.sources.workspace import ensure_checkpoint_dir

_LOCAL_BITS = 33


def _stable(df: DataFrame) -> DataFrame:
    """Cut lineage into the cluster's checkpoint folder so positions are fixed."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def global_position(df: DataFrame, order: Sequence[Column], name: str = "_pos",
                    partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order``."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _stable(df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order))
    ided = ranged.withColumn("_mid", F.monotonically_increasing_id())
    ided = ided.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    # one row per partition: a bounded, broadcast-safe offset table
    counts = ided.groupBy("_part").agg(F.count("*").alias("_cnt"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    out = ided.join(F.broadcast(offsets), "_part")
    out = out.withColumn(name, F.col("_off") + F.col("_local"))
    return out.drop("_mid", "_part", "_local", "_off")


def global_ntile(df: DataFrame, order: Sequence[Column], buckets: int, name: str) -> DataFrame:
    """Add ``name``: the 1-based ``ntile(buckets)`` of each row over ``order``."""
    pos = global_position(df, order, "_pos")
    n = F.col("_total")
    q = F.floor(n / buckets)
    rem = n - q * buckets
    big = rem * (q + 1)
    i = F.col("_pos")
    bucket = F.when(i < big, F.floor(i / (q + 1))).otherwise(
        rem + F.floor((i - big) / F.greatest(q, F.lit(1)))) + 1
    return pos.withColumn(name, bucket.cast("int")).drop("_pos", "_total")
