"""Ratings in portions, wishes that come back, and a second merge of accounts."""

import pytest
from pyspark.sql import functions as F

from oracle import compare
from paths import data_dir
from sillage.plans import upkeep
from sillage.sources.tables import SCHEMAS, Tables, load_table

ODD = data_dir("odd")


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, ODD)


def test_late_and_repeated_portions_give_the_same_ratings(spark, t, tmp_path):
    stores = [str(tmp_path / name) for name in ("whole", "portions")]
    whole = upkeep.load_ratings(spark, t.ratings, t.users, t.fragrances, stores[0])
    for part in (2, 0, 2, 1):  # one of them twice
        portion = t.ratings.filter(F.pmod(F.xxhash64("rating_id"), F.lit(3)) == part)
        portions = upkeep.load_ratings(spark, portion, t.users, t.fragrances, stores[1])
    assert not compare(portions, whole.toPandas())
    for name in ("history", "quarantine", "versions"):
        a, b = (spark.read.parquet(f"{store}/{name}") for store in stores)
        assert a.count() > 0 and not compare(a, b.toPandas())
    kept, refused = (spark.read.parquet(f"{stores[1]}/{name}").count() for name in ("versions", "quarantine"))
    assert kept + refused == t.ratings.count()


def test_each_change_of_score_is_kept(spark, tmp_path):
    # ratings made up for this test; the third one arrives last
    rows = [(1, 1, 1, 5, "x", "2025-01-01"), (2, 1, 1, 5, None, "2025-01-03"), (3, 1, 1, 9, "", "2025-01-02"),
            (4, 1, 1, 11, None, "2025-01-04"), (5, 7, 8, None, None, "2025-01-04")]
    ratings = spark.createDataFrame(rows, SCHEMAS["ratings"].replace("TIMESTAMP_NTZ", "STRING")).withColumn(
        "rated_at", F.col("rated_at").cast("timestamp_ntz"))
    users, products = spark.createDataFrame([(1,)], "user_id long"), spark.createDataFrame([(1,)], "fragrance_id long")
    upkeep.load_ratings(spark, ratings.filter("rating_id <> 3"), users, products, str(tmp_path))
    now = upkeep.load_ratings(spark, ratings.filter("rating_id = 3"), users, products, str(tmp_path)).collect()
    assert [(r.rating_id, r.score, r.review_text, r.n_ratings, r.n_changes) for r in now] == [(2, 5, None, 3, 2)]
    history = spark.read.parquet(f"{tmp_path}/history").orderBy("rating_id").collect()
    assert [(r.rating_id, r.old_score, r.new_score) for r in history] == [(2, 9, 5), (3, 5, 9)]
    refused = {r.rating_id: r.failed_rules for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()}
    assert refused == {4: ["score_range"], 5: ["unknown_user", "unknown_product", "score_range"]}


def test_a_wish_added_after_the_purchase_stays(spark, tmp_path):
    wishes = spark.sql("SELECT * FROM VALUES (1, 1, 1, timestamp_ntz'2025-01-01', 1), (2, 1, 1, timestamp_ntz'2025-01-05', NULL), "
                       "(3, 1, 1, timestamp_ntz'2025-01-09', 2), (4, 2, 1, timestamp_ntz'2025-01-01', 2) "
                       "AS t(wishlist_id, user_id, fragrance_id, added_at, priority)")
    bought = spark.sql("SELECT 1 AS user_id, 1 AS fragrance_id, timestamp_ntz'2025-01-05' AS loaded_at")
    assert {r.wishlist_id for r in upkeep.remove_fulfilled_wishes(spark, wishes, bought, str(tmp_path)).collect()} == {3, 4}


def test_merging_accounts_again_changes_nothing(spark, t, tmp_path):
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    first = upkeep.merge_duplicate_accounts(spark, ODD, once)
    second = upkeep.merge_duplicate_accounts(spark, once, twice)
    assert first.filter(F.size("accounts") > 1).count() > 0 and second.filter(F.size("accounts") > 1).isEmpty()
    assert not compare(second.drop("accounts"), first.drop("accounts").toPandas())
    for name, rows in (("users", None), ("purchases", t.purchases), ("ratings", t.ratings), ("wishlists", t.wishlists)):
        merged = load_table(spark, once, name)
        assert not compare(load_table(spark, twice, name), merged.toPandas())
        if rows is not None:
            assert not compare(merged.drop("user_id"), rows.drop("user_id").toPandas())
