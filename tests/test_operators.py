"""The distributed building blocks against their plain forms, including their fallback paths."""

import time

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from paths import data_dir
from oracle import compare
from sillage.operators.joins import join_small
from sillage.operators.quintiles import global_ntile
from sillage.sources.tables import Tables


def _owned(spark):
    p = Tables(spark, data_dir("sf0.01")).purchases.filter(F.col("user_id").isNotNull())
    return p.groupBy("user_id", "fragrance_id").agg(F.count("*").alias("k"))


def test_salted_join_equals_broadcast_join(spark):
    t = Tables(spark, data_dir("sf0.01"))
    big = t.ratings.select("user_id", "fragrance_id", "score")
    small = t.note_map.select("fragrance_id", "note_id")
    for how in ("inner", "left", "left_semi", "left_anti"):
        broadcast = join_small(big, small, ["fragrance_id"], how)
        salted = join_small(big, small, ["fragrance_id"], how, max_rows=0, salts=7)
        cols = broadcast.columns
        assert not compare(salted.select(*cols), broadcast.toPandas()), how


def test_only_frequent_keys_are_copied_for_the_salted_join(spark):
    # made-up rows: one key with many rows, others with few, and nulls
    big = spark.createDataFrame([(None if i % 7 == 0 else 1 if i % 2 else i, i) for i in range(200)], "k int, v int")
    small = spark.createDataFrame([(None, 0)] + [(i, i) for i in range(100)], "k int, w int")
    for how in ("inner", "left", "left_semi", "left_anti"):
        salted = join_small(big, small, ["k"], how, max_rows=0, salts=7, hot_rows=20)
        assert not compare(salted, big.join(small, "k", how).toPandas()), how


def test_quintiles_on_small_and_tied_inputs(spark):
    # made-up metric values for the test: ties, a NULL and sizes that do not divide by five
    for n in (1, 4, 7, 23):
        rows = [(i, (i * 7) % 3 if i % 5 else None) for i in range(n)]
        df = spark.createDataFrame(rows, "id bigint, v int")
        order = [F.asc_nulls_last("v"), F.asc("id")]
        mine = global_ntile(df, order, 5, "q").select("id", "q")
        plain = df.withColumn("q", F.ntile(5).over(Window.orderBy(*order))).select("id", "q")
        assert not compare(mine, plain.toPandas()), n


def test_comparison_notices_small_errors():
    exact = pd.DataFrame({"share": [0.0123456789, 0.5], "rounded": [0.25, 1.5]})
    assert not compare(exact, exact)
    assert not compare(exact.assign(rounded=[0.26, 1.5]), exact)
    assert compare(exact.assign(share=exact.share * 1.01), exact)
    assert compare(exact.assign(rounded=[0.27, 1.5]), exact)
