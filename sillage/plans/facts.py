"""Per-user and per-product fact aggregates shared by the reports.

Every fact table is aggregated on its own key *before* it meets another one,
so no join multiplies rows of one fact by rows of another.  The frames carry
sums and counts, not only means, so that coarser grains (brand, country,
tier) can recombine them exactly.  Aggregation is partial + final, so a hot
key (one reseller makes a tenth of all purchases) is combined map-side and
never lands as raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def purchase_facts(purchases: DataFrame, key: str) -> DataFrame:
    """P, S, price count, first and last date per ``key`` of distinct purchases."""
    return (
        purchases.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("n_purchases"),
            F.sum("price_paid").alias("total_spent"),
            F.count("price_paid").alias("n_priced"),
            F.min("purchase_date").alias("first_purchase"),
            F.max("purchase_date").alias("last_purchase"),
        )
    )


def rating_facts(ratings: DataFrame, key: str) -> DataFrame:
    """R (rating rows), score sum and count, and mean score per ``key``."""
    return (
        ratings.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("n_ratings"),
            F.sum("score").alias("score_sum"),
            F.count("score").alias("n_scored"),
            F.avg("score").alias("avg_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
    )


def wish_facts(wishlists: DataFrame, key: str) -> DataFrame:
    return wishlists.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n_wishes"))


def with_facts(base: DataFrame, key: str, *facts: DataFrame) -> DataFrame:
    """Left-join aggregated facts onto a dimension; missing counts become 0."""
    out = base
    for f in facts:
        out = out.join(f, key, "left")
    for c in ("n_purchases", "n_priced", "n_ratings", "n_scored", "n_wishes"):
        if c in out.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out


def buyer_stats(purchases: DataFrame, ratings: DataFrame, wishlists: DataFrame) -> DataFrame:
    """One row per buyer (non-NULL user_id with a purchase) with P, S, R, W, A."""
    return with_facts(
        purchase_facts(purchases, "user_id"),
        "user_id",
        rating_facts(ratings, "user_id"),
        wish_facts(wishlists, "user_id"),
    )


def user_stats(users: DataFrame, purchases: DataFrame, ratings: DataFrame, wishlists: DataFrame) -> DataFrame:
    """One row per known user, buyers or not, with P, S, R, W, A."""
    return with_facts(
        users,
        "user_id",
        purchase_facts(purchases, "user_id"),
        rating_facts(ratings, "user_id"),
        wish_facts(wishlists, "user_id"),
    )


def product_stats(fragrances: DataFrame, purchases: DataFrame, ratings: DataFrame, wishlists: DataFrame) -> DataFrame:
    """One row per catalog product with P, S, buyers, R, W, A and score range."""
    sales = (
        purchases.groupBy("fragrance_id")
        .agg(
            F.count("*").alias("n_purchases"),
            F.sum("price_paid").alias("revenue"),
            F.count_distinct("user_id").alias("n_buyers"),
            F.min("purchase_date").alias("first_sale"),
            F.max("purchase_date").alias("last_sale"),
        )
    )
    out = with_facts(fragrances, "fragrance_id", sales, rating_facts(ratings, "fragrance_id"),
                     wish_facts(wishlists, "fragrance_id"))
    return out.withColumn("n_buyers", F.coalesce("n_buyers", F.lit(0)).cast("bigint"))
