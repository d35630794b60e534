"""Reporting views (daily and monthly KPIs, product, brand, customer, wish
demand) and the stored snapshots built on them.

The views are lazy DataFrames; ``sillage.plans.loading`` publishes them to
SQL and writes the snapshots as versioned tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sillage.functions.columns import (
    DEFAULT_AS_OF, as_timestamp, days_since, dec, exact_mean, exact_money_mean, ladder, least_of, ratio,
    round_half_up,
)
from sillage.plans.facts import product_stats, rating_facts, user_stats
from sillage.sources.tables import Tables

DEFAULT_REFRESH = "2026-01-01 00:00:00"


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales and rating figures with running revenue and orders.

    The running totals are a window over days, whose number the calendar
    bounds, so one task can carry it at any data size.
    """
    t = Tables(spark, data_dir)
    sales = t.purchases.groupBy(F.col("purchase_date").alias("day")).agg(
        F.count("*").alias("n_purchases"), F.count_distinct("user_id").alias("n_buyers"),
        F.sum("price_paid").cast("decimal(20,2)").alias("revenue"),
        F.avg(F.col("price_paid").cast("double")).alias("aov"))
    rates = t.ratings.groupBy(F.to_date("rated_at").alias("day")).agg(
        F.count("*").alias("n_ratings"), F.avg("score").alias("avg_score"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return sales.join(rates, "day", "left").select(
        "day", "n_purchases", "n_buyers", "revenue", "aov",
        F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
        F.coalesce("avg_score", F.lit(0.0)).alias("avg_score"),
        F.sum("revenue").over(w).cast("decimal(20,2)").alias("cum_revenue"),
        F.sum("n_purchases").over(w).alias("cum_purchases"),
    )


DAILY_KPIS_SQL = """
WITH s AS (SELECT purchase_date AS day, count(*) AS n_purchases, count(DISTINCT user_id) AS n_buyers,
                  sum(price_paid)::DECIMAL(20,2) AS revenue, avg(price_paid::DOUBLE) AS aov
           FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1),
r AS (SELECT rated_at::DATE AS day, count(*) AS n_ratings, avg(score) AS avg_score FROM ratings GROUP BY 1)
SELECT s.day, n_purchases, n_buyers, revenue, aov, coalesce(n_ratings, 0) AS n_ratings,
  coalesce(avg_score, 0) AS avg_score,
  (sum(revenue) OVER (ORDER BY s.day ROWS UNBOUNDED PRECEDING))::DECIMAL(20,2) AS cum_revenue,
  (sum(n_purchases) OVER (ORDER BY s.day ROWS UNBOUNDED PRECEDING))::BIGINT AS cum_purchases
FROM s LEFT JOIN r USING (day)
"""


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, growth over the previous month with sales, new and returning buyers."""
    p = Tables(spark, data_dir).purchases
    # one row per (user, day) before the join with each user's first day; NULL users stay in the totals
    days = p.groupBy("user_id", "purchase_date").agg(
        F.count("*").alias("_k"), F.sum("price_paid").alias("_s"),
        F.sum(F.col("price_paid").cast("double")).alias("_sd"), F.count("price_paid").alias("_np"))
    first = days.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("purchase_date").alias("_first"))
    x = days.join(first, "user_id", "left").withColumn("month", F.date_format("purchase_date", "yyyy-MM"))
    is_first_day = F.col("purchase_date") == F.col("_first")
    g = x.groupBy("month").agg(
        F.sum("_k").cast("bigint").alias("n_purchases"), F.count_distinct("user_id").alias("n_buyers"),
        F.sum("_s").cast("decimal(20,2)").alias("revenue"),
        ratio(F.sum("_sd"), F.sum("_np")).alias("aov"),
        F.count_distinct(F.when(is_first_day, F.col("user_id"))).alias("new_buyers"),
        F.count_distinct(F.when(F.col("purchase_date") > F.col("_first"), F.col("user_id"))).alias("returning_buyers"),
    )
    prev = F.lag("revenue").over(Window.orderBy("month"))
    growth = F.round(F.try_divide((F.col("revenue") - prev) * 100, prev), 1).cast("double")
    return g.select("month", "n_purchases", "n_buyers", "revenue", "aov", growth.alias("growth_pct"),
                    "new_buyers", "returning_buyers")


MONTHLY_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases),
f AS (SELECT user_id, min(purchase_date) AS fd FROM p WHERE user_id IS NOT NULL GROUP BY 1),
g AS (SELECT strftime(purchase_date, '%Y-%m') AS month, count(*) AS n_purchases, count(DISTINCT p.user_id) AS n_buyers,
        sum(price_paid)::DECIMAL(20,2) AS revenue, avg(price_paid::DOUBLE) AS aov,
        count(DISTINCT CASE WHEN purchase_date = fd THEN p.user_id END) AS new_buyers,
        count(DISTINCT CASE WHEN purchase_date > fd THEN p.user_id END) AS returning_buyers
      FROM p LEFT JOIN f USING (user_id) GROUP BY 1)
SELECT month, n_purchases, n_buyers, revenue, aov,
  round(100 * (revenue - lag(revenue) OVER (ORDER BY month)) / nullif(lag(revenue) OVER (ORDER BY month), 0), 1)::DOUBLE
    AS growth_pct, new_buyers, returning_buyers
FROM g
"""


def _performance_score(ps: DataFrame) -> F.Column:
    a5 = F.coalesce(exact_mean("score_sum", "n_scored"), F.lit(5))
    return F.round(dec(0.35) * a5 + dec(0.35) * F.col("n_purchases") + dec(0.2) * F.col("n_wishes")
                   + dec(0.1) * F.col("n_ratings"), 2).cast("double")


def _price_band(price: F.Column) -> F.Column:
    return ladder([(price < 100, "Accessible"), (price < 200, "Entry Luxury"), (price < 350, "Premium")],
                  "Ultra Luxury")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product sales, rating range, wishes, weighted score and price band."""
    t = Tables(spark, data_dir)
    ps = product_stats(t.fragrances, t.purchases, t.ratings, t.wishlists)
    return ps.select(
        "fragrance_id", "n_purchases", F.col("revenue").cast("decimal(20,2)"), "n_ratings",
        F.col("min_score").cast("int"), F.col("max_score").cast("int"), "n_wishes",
        _performance_score(ps).alias("score"), _price_band(F.col("price_usd")).alias("price_band"))


_PF_CTE = """
WITH p AS (SELECT fragrance_id, count(*) AS np, sum(price_paid) AS s FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1),
r AS (SELECT fragrance_id, count(*) AS nr, sum(score) AS ss, count(score) AS ns, min(score) AS mn, max(score) AS mx
      FROM ratings GROUP BY 1),
w AS (SELECT fragrance_id, count(*) AS nw FROM wishlists GROUP BY 1),
x AS (SELECT f.fragrance_id, f.price_usd, coalesce(np, 0) AS np, s, coalesce(nr, 0) AS nr, mn, mx, coalesce(nw, 0) AS nw,
        round(0.35 * coalesce((ss::HUGEINT * 1000000000000 // nullif(ns, 0))::DECIMAL(25,0) * 0.000000000001, 5)
              + 0.35 * coalesce(np, 0) + 0.2 * coalesce(nw, 0) + 0.1 * coalesce(nr, 0), 2)::DOUBLE AS score
      FROM fragrances f LEFT JOIN p USING (fragrance_id) LEFT JOIN r USING (fragrance_id) LEFT JOIN w USING (fragrance_id))
"""

PRODUCT_PERFORMANCE_SQL = _PF_CTE + """
SELECT fragrance_id, np AS n_purchases, s::DECIMAL(20,2) AS revenue, nr AS n_ratings, mn AS min_score, mx AS max_score,
  nw AS n_wishes, score, CASE WHEN price_usd < 100 THEN 'Accessible' WHEN price_usd < 200 THEN 'Entry Luxury'
  WHEN price_usd < 350 THEN 'Premium' ELSE 'Ultra Luxury' END AS price_band
FROM x
"""


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-brand catalog size, sales, buyers, ratings, wishes and positioning."""
    t = Tables(spark, data_dir)
    ps = product_stats(t.fragrances, t.purchases, t.ratings, t.wishlists)
    per_brand = ps.groupBy("brand_id").agg(
        F.count("*").alias("n_products"), F.sum("n_purchases").alias("n_purchases"),
        F.sum("revenue").alias("revenue"), F.sum("score_sum").alias("_ss"), F.sum("n_scored").alias("_ns"),
        F.sum("n_ratings").alias("n_ratings"), F.sum("n_wishes").alias("n_wishes"),
        F.avg(F.col("price_usd").cast("double")).alias("_mean_price"))
    # distinct (buyer, product) pairs first: repeat purchases never reach the catalog join
    owned = t.purchases.filter(F.col("user_id").isNotNull()).select("user_id", "fragrance_id").distinct()
    buyers = owned.join(t.fragrances.select("fragrance_id", "brand_id"), "fragrance_id").groupBy(
        "brand_id").agg(F.count_distinct("user_id").alias("n_buyers"))
    x = t.brands.select("brand_id").join(per_brand, "brand_id", "left").join(buyers, "brand_id", "left")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(20,2)")
    mp = F.col("_mean_price")
    return x.select(
        "brand_id", _zero("n_products").alias("n_products"), _zero("n_purchases").alias("n_purchases"),
        _zero("n_buyers").alias("n_buyers"), revenue.alias("revenue"),
        F.coalesce(ratio("_ss", "_ns"), F.lit(0.0)).alias("avg_score"),
        _zero("n_ratings").alias("n_ratings"), _zero("n_wishes").alias("n_wishes"),
        round_half_up(F.try_divide(revenue, F.col("n_products")), 2).alias("revenue_per_product"),
        ladder([(mp >= 400, "Ultra Luxury"), (mp >= 250, "Luxury"), (mp >= 100, "Designer")], "Accessible")
        .alias("positioning"),
    )


BRAND_PERFORMANCE_SQL = """
WITH fp AS (SELECT brand_id, count(*) AS n_products, avg(price_usd::DOUBLE) AS mp FROM fragrances GROUP BY 1),
p AS (SELECT f.brand_id, count(*) AS np, count(DISTINCT p.user_id) AS nb, sum(p.price_paid) AS s
      FROM (SELECT DISTINCT * FROM purchases) p JOIN fragrances f USING (fragrance_id) GROUP BY 1),
r AS (SELECT f.brand_id, count(*) AS nr, avg(r.score) AS a FROM ratings r JOIN fragrances f USING (fragrance_id) GROUP BY 1),
w AS (SELECT f.brand_id, count(*) AS nw FROM wishlists w JOIN fragrances f USING (fragrance_id) GROUP BY 1)
SELECT b.brand_id, coalesce(n_products, 0) AS n_products, coalesce(np, 0) AS n_purchases, coalesce(nb, 0) AS n_buyers,
  coalesce(s, 0)::DECIMAL(20,2) AS revenue, coalesce(a, 0) AS avg_score, coalesce(nr, 0) AS n_ratings,
  coalesce(nw, 0) AS n_wishes, round(coalesce(s, 0) / nullif(n_products, 0), 2)::DOUBLE AS revenue_per_product,
  CASE WHEN mp >= 400 THEN 'Ultra Luxury' WHEN mp >= 250 THEN 'Luxury' WHEN mp >= 100 THEN 'Designer'
       ELSE 'Accessible' END AS positioning
FROM brands b LEFT JOIN fp USING (brand_id) LEFT JOIN p USING (brand_id) LEFT JOIN r USING (brand_id)
  LEFT JOIN w USING (brand_id)
"""


def _tier_status(us: DataFrame, as_of) -> DataFrame:
    d = days_since("last_purchase", as_of)
    s = F.coalesce(F.col("total_spent"), F.lit(0))
    tier = ladder([(s >= 500, "Platinum"), (s >= 250, "Gold"), (s >= 100, "Silver"),
                   (F.col("n_purchases") > 0, "Bronze")], "Registered")
    status = ladder([(d.isNull(), "Never Purchased"), (d <= 30, "Active"), (d <= 90, "At Risk")], "Churned")
    return us.withColumn("days_since", d.cast("int")).withColumn("tier", tier).withColumn("status", status) \
        .withColumn("total_spent", s.cast("decimal(20,2)"))


def customer_profile(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Lifetime metrics per user with value tier and activity status."""
    t = Tables(spark, data_dir)
    us = _tier_status(user_stats(t.users, t.purchases, t.ratings, t.wishlists), as_of)
    return us.select("user_id", "n_purchases", "total_spent", "n_ratings", "n_wishes", "first_purchase",
                     "last_purchase", "days_since", "tier", "status")


_CUSTOMER_CTE = """
WITH p AS (SELECT user_id, count(*) AS np, sum(price_paid) AS s, min(purchase_date) AS fd, max(purchase_date) AS ld
           FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1),
r AS (SELECT user_id, count(*) AS nr FROM ratings GROUP BY 1),
w AS (SELECT user_id, count(*) AS nw FROM wishlists GROUP BY 1),
x AS (SELECT u.user_id, coalesce(np, 0) AS np, coalesce(s, 0)::DECIMAL(20,2) AS s, coalesce(nr, 0) AS nr,
        coalesce(nw, 0) AS nw, fd, ld, ('2026-01-01'::DATE - ld)::INT AS d
      FROM users u LEFT JOIN p USING (user_id) LEFT JOIN r USING (user_id) LEFT JOIN w USING (user_id)),
y AS (SELECT *, CASE WHEN s >= 500 THEN 'Platinum' WHEN s >= 250 THEN 'Gold' WHEN s >= 100 THEN 'Silver'
                     WHEN np > 0 THEN 'Bronze' ELSE 'Registered' END AS tier,
         CASE WHEN d IS NULL THEN 'Never Purchased' WHEN d <= 30 THEN 'Active' WHEN d <= 90 THEN 'At Risk'
              ELSE 'Churned' END AS status FROM x)
"""

CUSTOMER_PROFILE_SQL = _CUSTOMER_CTE + """
SELECT user_id, np AS n_purchases, s AS total_spent, nr AS n_ratings, nw AS n_wishes, fd AS first_purchase,
  ld AS last_purchase, d AS days_since, tier, status FROM y
"""


def wishlist_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wish-to-purchase conversion and unmet demand per wished catalog product."""
    t = Tables(spark, data_dir)
    w = t.wishlists.groupBy("fragrance_id").agg(
        F.count("*").alias("n_wishes"), F.avg("priority").alias("_prio"))
    wishers = t.wishlists.select("user_id", "fragrance_id").distinct()
    converted = t.purchases.join(wishers, ["user_id", "fragrance_id"], "left_semi").groupBy("fragrance_id").agg(
        F.count("*").alias("n_converted"))
    x = w.join(t.fragrances.select("fragrance_id", "price_usd"), "fragrance_id").join(converted, "fragrance_id", "left")
    x = x.withColumn("n_converted", F.coalesce("n_converted", F.lit(0)).cast("bigint"))
    unmet = F.col("n_wishes") - F.col("n_converted")
    return x.select(
        "fragrance_id", "n_wishes", "n_converted",
        F.round(F.col("n_converted") * 100.0 / F.col("n_wishes"), 1).alias("conversion_pct"),
        unmet.alias("unmet"), (unmet * F.col("price_usd")).cast("decimal(30,2)").alias("potential_revenue"),
        round_half_up("_prio", 2).alias("avg_priority"))


WISHLIST_DEMAND_SQL = """
WITH w AS (SELECT fragrance_id, count(*) AS nw, avg(priority) AS ap FROM wishlists GROUP BY 1),
c AS (SELECT p.fragrance_id, count(*) AS nc FROM (SELECT DISTINCT * FROM purchases) p
      WHERE EXISTS (SELECT 1 FROM wishlists x WHERE x.user_id = p.user_id AND x.fragrance_id = p.fragrance_id) GROUP BY 1)
SELECT w.fragrance_id, nw AS n_wishes, coalesce(nc, 0) AS n_converted,
  round(100.0 * coalesce(nc, 0) / nw, 1) AS conversion_pct, nw - coalesce(nc, 0) AS unmet,
  ((nw - coalesce(nc, 0)) * f.price_usd)::DECIMAL(30,2) AS potential_revenue, round(ap, 2) AS avg_priority
FROM w JOIN fragrances f USING (fragrance_id) LEFT JOIN c USING (fragrance_id)
"""


def product_snapshot_frame(t: Tables, as_of: str = DEFAULT_REFRESH) -> DataFrame:
    ps = product_stats(t.fragrances, t.purchases, t.ratings, t.wishlists)
    names = t.note_map.select("fragrance_id", "note_id").join(t.notes.select("note_id", "name"), "note_id") \
        .groupBy("fragrance_id").agg(F.array_join(F.array_sort(F.collect_set("name")), ", ").alias("notes"))
    x = ps.join(names, "fragrance_id", "left")
    return x.select(
        "fragrance_id", "n_purchases", "n_wishes",
        F.coalesce("min_score", F.lit(0)).cast("int").alias("min_score"),
        F.coalesce("max_score", F.lit(0)).cast("int").alias("max_score"),
        _performance_score(ps).alias("score"),
        F.round(F.try_divide(F.col("n_purchases") * 100.0, F.col("n_wishes")), 1).alias("conversion_pct"),
        "notes", as_timestamp(as_of).alias("refreshed_at"))


def product_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_REFRESH) -> DataFrame:
    """Product snapshot rows: performance, conversion, sorted note names, refresh time."""
    return product_snapshot_frame(Tables(spark, data_dir), as_of)


PRODUCT_SNAPSHOT_SQL = _PF_CTE + """,
n AS (SELECT m.fragrance_id, string_agg(DISTINCT n.name, ', ' ORDER BY n.name) AS notes
      FROM fragrance_note_map m JOIN notes n USING (note_id) GROUP BY 1)
SELECT fragrance_id, np AS n_purchases, nw AS n_wishes, coalesce(mn, 0) AS min_score, coalesce(mx, 0) AS max_score,
  score, round(100.0 * np / nullif(nw, 0), 1) AS conversion_pct, notes, TIMESTAMP '2026-01-01 00:00:00' AS refreshed_at
FROM x LEFT JOIN n USING (fragrance_id)
"""


def customer_snapshot_frame(t: Tables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    us = _tier_status(user_stats(t.users, t.purchases, t.ratings, t.wishlists), as_of)
    p1 = F.col("n_purchases") - 1
    span = F.datediff("last_purchase", "first_purchase")
    gap = F.when(p1 > 0, span.cast("decimal(20,0)") / p1)
    overdue = F.when(p1 > 0, F.round(F.try_divide((F.col("days_since") * p1).cast("decimal(20,0)"),
                                                  span.cast("decimal(20,0)")), 2))
    s = F.col("total_spent")
    health = F.least(12 * F.col("n_purchases") + 8 * F.col("n_ratings") + 5 * F.col("n_wishes")
                     + F.round(least_of(s / 20, 25), 0), F.lit(100))
    return us.select("user_id", "tier", "status", gap.cast("double").alias("mean_gap"),
                     overdue.cast("double").alias("overdue_ratio"), health.cast("int").alias("health"))


def customer_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customer snapshot rows: tier, status, purchase gap, overdue ratio and health."""
    return customer_snapshot_frame(Tables(spark, data_dir), as_of)


CUSTOMER_SNAPSHOT_SQL = _CUSTOMER_CTE + """
SELECT user_id, tier, status, CASE WHEN np > 1 THEN (ld - fd)::DOUBLE / (np - 1) END AS mean_gap,
  CASE WHEN np > 1 THEN round((d * (np - 1))::DECIMAL(20,0) / nullif(ld - fd, 0), 2)::DOUBLE END AS overdue_ratio,
  least(12 * np + 8 * nr + 5 * nw + round(least(s / 20, 25)), 100)::INT AS health
FROM y
"""


def brand_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_REFRESH) -> DataFrame:
    """Brand snapshot rows: the brand, its performance and mean list price, and the refresh time."""
    t = Tables(spark, data_dir)
    prices = t.fragrances.groupBy("brand_id").agg(F.round(F.coalesce(exact_money_mean(
        F.sum("price_usd"), F.count("price_usd")), F.lit(0)), 2).cast("double").alias("avg_price"))
    figures = brand_performance(spark, data_dir).dropDuplicates(["brand_id"]).join(prices, "brand_id", "left")
    figures = figures.withColumnRenamed("brand_id", "of")
    return t.brands.join(figures, F.col("brand_id").eqNullSafe(F.col("of"))).select(
        "brand_id", "name", "country", "founded_year", "n_products", "n_purchases", "n_buyers", "revenue",
        F.coalesce("avg_price", F.lit(0.0)).alias("avg_price"), F.round("avg_score", 2).alias("avg_score"), "n_ratings",
        "n_wishes", "revenue_per_product", "positioning", as_timestamp(as_of).alias("refreshed_at"))


BRAND_SNAPSHOT_SQL = f"""
WITH performance AS ({BRAND_PERFORMANCE_SQL}),
prices AS (SELECT brand_id, sum(price_usd) / count(price_usd) AS mean FROM fragrances GROUP BY 1)
SELECT b.brand_id, b.name, b.country, b.founded_year, n_products, n_purchases, n_buyers, revenue,
  coalesce(round(mean, 2), 0)::DOUBLE AS avg_price, round(avg_score, 2) AS avg_score, n_ratings, n_wishes,
  revenue_per_product, positioning, TIMESTAMP '2026-01-01 00:00:00' AS refreshed_at
FROM brands b JOIN (SELECT DISTINCT * FROM performance) USING (brand_id) LEFT JOIN prices USING (brand_id)
"""
