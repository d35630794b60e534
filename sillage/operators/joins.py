"""Joins against a small side whose size is checked, with a salted join beyond the bound.

Some joins have a key with very few distinct values (a note, a price tier,
a country): a hash join on it puts every row of a value into one task.  When
the other side is small (a catalog-sized mapping), broadcasting it avoids the
shuffle altogether; that is done only after counting its rows against
``max_rows``.  Above the bound both sides are shuffled, and keys with too many
rows on the large side are salted: these rows are spread over ``salts`` values
by a hash, and only the small side's rows of such keys are replicated once per
salt.  So no key lands in a single task, and the small side hardly grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 2_000_000
HOT_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, salts: int = 64, hot_rows: int = HOT_ROWS) -> DataFrame:
    """``big.join(small, on, how)`` that never funnels one key into one task.

    ``how`` is ``inner``, ``left`` (big side kept), ``left_semi`` or
    ``left_anti``; all keep the rows of ``big`` in their own tasks.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), list(on), how)
    # few keys can have so many rows, so they fit into every task
    hot = F.broadcast(big.select(*on).dropna().groupBy(*on).count().filter(F.col("count") > hot_rows).select(
        *on, F.lit(True).alias("_hot")))
    # rows with a null in the key match nothing, and may be many
    spread = F.col("_hot").isNotNull() | reduce(or_, (F.col(c).isNull() for c in on))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)).cast("int")
    big_s = big.join(hot, list(on), "left").select(*big.columns, F.when(spread, salt).otherwise(0).alias("_salt"))
    last = F.when(F.col("_hot"), salts - 1).otherwise(0)
    small_s = small.join(hot, list(on), "left").select(*small.columns, F.explode(F.sequence(F.lit(0), last)).alias("_salt"))
    return big_s.join(small_s, [*on, "_salt"], how).drop("_salt")
