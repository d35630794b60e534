"""Country-level sales, preferences, price spread, market share and seasons.

A customer's country is ``users.country`` exactly as stored (no trimming or
case folding; NULL is its own group).  Market figures come from the market
document feed: per country, the document with the latest valid quarter.
The market table has a fixed size (one document per country and quarter),
so joining it is a small broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sillage.functions.columns import dec, exact_mean, ladder, ratio, round_half_up
from sillage.plans.documents import MARKETS_CTE
from sillage.plans.facts import purchase_facts, rating_facts, user_stats
from sillage.sources.documents import latest_markets, market_trend_frame
from sillage.sources.tables import Tables


def _country_stats(t: Tables) -> DataFrame:
    """Users' facts re-aggregated per country; sums and counts recombine exactly."""
    us = user_stats(t.users, t.purchases, t.ratings, t.wishlists)
    return us.groupBy("country").agg(
        F.count("*").alias("n_customers"), F.sum("n_purchases").alias("n_purchases"),
        F.sum("total_spent").cast("decimal(20,2)").alias("revenue"), F.sum("n_priced").alias("_np"),
        F.sum("n_ratings").alias("n_ratings"), F.sum("score_sum").alias("_ss"), F.sum("n_scored").alias("_ns"),
        F.sum("n_wishes").alias("n_wishes"))


def _markets(t: Tables) -> DataFrame:
    return F.broadcast(latest_markets(market_trend_frame(t.market_trends)))


def _per_customer(c: str) -> F.Column:
    return round_half_up(F.col(c) / F.col("n_customers"), 2)


def _fold(purchases: DataFrame, keys: list[str]) -> DataFrame:
    """Purchases folded per ``keys``: count, exact sum, sum as double and priced count.

    Folding before the join with users means the reseller's many purchases
    reach the join as one row per key, not as a skewed partition.
    """
    return purchases.filter(F.col("user_id").isNotNull()).groupBy(*keys).agg(
        F.count("*").alias("_k"), F.sum("price_paid").alias("_s"),
        F.sum(F.col("price_paid").cast("double")).alias("_sd"), F.count("price_paid").alias("_np"))


def country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, sales, ratings and wishes per country with per-customer figures."""
    c = _country_stats(Tables(spark, data_dir))
    return c.select(
        "country", "n_customers", F.col("n_purchases").cast("bigint"), "revenue",
        ratio("revenue", "_np").alias("aov"), F.col("n_ratings").cast("bigint"),
        F.coalesce(ratio("_ss", "_ns"), F.lit(0.0)).alias("avg_score"), F.col("n_wishes").cast("bigint"),
        _per_customer("revenue").alias("revenue_per_customer"), _per_customer("n_purchases").alias("purchases_per_customer"),
        round_half_up((F.col("n_ratings") + F.col("n_wishes")) / F.col("n_customers"), 2)
        .alias("engagement_per_customer"))


_COUNTRY_CTE = """
WITH p AS (SELECT user_id, count(*) AS np, sum(price_paid) AS s, count(price_paid) AS npr
           FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1),
r AS (SELECT user_id, count(*) AS nr, sum(score) AS ss, count(score) AS ns FROM ratings GROUP BY 1),
w AS (SELECT user_id, count(*) AS nw FROM wishlists GROUP BY 1),
c AS (SELECT u.country, count(*) AS n_customers, sum(coalesce(np, 0)) AS np, sum(s)::DECIMAL(20,2) AS revenue,
        sum(npr) AS npr, sum(coalesce(nr, 0)) AS nr, sum(ss) AS ss, sum(ns) AS ns, sum(coalesce(nw, 0)) AS nw
      FROM users u LEFT JOIN p USING (user_id) LEFT JOIN r USING (user_id) LEFT JOIN w USING (user_id) GROUP BY 1)
"""

COUNTRY_PERFORMANCE_SQL = _COUNTRY_CTE + """
SELECT country, n_customers, np::BIGINT AS n_purchases, revenue, revenue::DOUBLE / nullif(npr, 0) AS aov,
  nr::BIGINT AS n_ratings, coalesce(ss::DOUBLE / nullif(ns, 0), 0) AS avg_score, nw::BIGINT AS n_wishes,
  round(revenue / n_customers, 2)::DOUBLE AS revenue_per_customer, round(np / n_customers, 2) AS purchases_per_customer,
  round((nr + nw) / n_customers, 2) AS engagement_per_customer
FROM c
"""


def country_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per country, gender target and concentration, with the buyers' own scores."""
    t = Tables(spark, data_dir)
    own = t.ratings.groupBy("user_id", "fragrance_id").agg(
        F.sum("score").alias("_ss"), F.count("score").alias("_ns"))
    # purchases are folded to one row per (user, product) before they meet users, ratings and the catalog
    folded = _fold(t.purchases, ["user_id", "fragrance_id"])
    x = (folded.join(t.users.select("user_id", "country"), "user_id")
         .join(t.fragrances.select("fragrance_id", "gender_target", "concentration"), "fragrance_id")
         .join(own, ["user_id", "fragrance_id"], "left"))
    k = F.col("_k")
    g = x.groupBy("country", "gender_target", "concentration").agg(
        F.sum(k).cast("bigint").alias("n_purchases"), F.sum("_s").cast("decimal(20,2)").alias("revenue"),
        ratio(F.sum("_sd"), F.sum("_np")).alias("aov"),
        F.coalesce(ratio(F.sum(k * F.col("_ss")), F.sum(k * F.col("_ns"))), F.lit(0.0)).alias("avg_score"))
    share = F.round(F.col("n_purchases") * 100.0 / F.sum("n_purchases").over(Window.partitionBy("country")), 1)
    return g.withColumn("share_pct", share)


COUNTRY_PREFERENCES_SQL = """
WITH o AS (SELECT user_id, fragrance_id, sum(score) AS ss, count(score) AS ns FROM ratings GROUP BY 1, 2),
g AS (SELECT u.country, f.gender_target, f.concentration, count(*) AS n_purchases,
        sum(p.price_paid)::DECIMAL(20,2) AS revenue, avg(p.price_paid::DOUBLE) AS aov,
        coalesce(sum(o.ss)::DOUBLE / nullif(sum(o.ns), 0), 0) AS avg_score
      FROM (SELECT DISTINCT * FROM purchases) p JOIN users u USING (user_id) JOIN fragrances f USING (fragrance_id)
      LEFT JOIN o ON o.user_id = p.user_id AND o.fragrance_id = p.fragrance_id GROUP BY 1, 2, 3)
SELECT *, round(100.0 * n_purchases / sum(n_purchases) OVER (PARTITION BY country), 1) AS share_pct FROM g
"""


def country_price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of buyers' order values per country."""
    t = Tables(spark, data_dir)
    b = _fold(t.purchases, ["user_id"]).join(t.users.select("user_id", "country"), "user_id").select(
        "user_id", "country", ratio("_sd", "_np").alias("aov"), F.col("_sd").alias("s"))
    g = b.groupBy("country").agg(
        F.avg("s").alias("_s"), F.avg("aov").alias("_a"), F.min("aov").alias("_mn"), F.max("aov").alias("_mx"),
        F.stddev_samp("aov").alias("_sd"))
    sd, a = F.col("_sd"), F.col("_a")
    return g.select(
        "country", round_half_up("_s", 2).alias("avg_spend"), round_half_up("_a", 2).alias("avg_aov"),
        round_half_up("_mn", 2).alias("min_aov"), round_half_up("_mx", 2).alias("max_aov"),
        round_half_up("_sd", 2).alias("stddev_aov"),
        ladder([(sd < 50, "Consistent"), (sd < 150, "Mixed")], "Varied").alias("consistency"),
        ladder([(a >= 300, "Premium"), (a >= 150, "Mid")], "Accessible").alias("level"))


COUNTRY_PRICE_SENSITIVITY_SQL = """
WITH b AS (SELECT u.country, p.user_id, avg(price_paid::DOUBLE) AS aov, sum(price_paid::DOUBLE) AS s
           FROM (SELECT DISTINCT * FROM purchases) p JOIN users u USING (user_id) GROUP BY 1, 2),
g AS (SELECT country, avg(s) AS s, avg(aov) AS a, min(aov) AS mn, max(aov) AS mx, stddev_samp(aov) AS sd FROM b GROUP BY 1)
SELECT country, round(s, 2) AS avg_spend, round(a, 2) AS avg_aov, round(mn, 2) AS min_aov, round(mx, 2) AS max_aov,
  round(sd, 2) AS stddev_aov, CASE WHEN sd < 50 THEN 'Consistent' WHEN sd < 150 THEN 'Mixed' ELSE 'Varied' END AS consistency,
  CASE WHEN a >= 300 THEN 'Premium' WHEN a >= 150 THEN 'Mid' ELSE 'Accessible' END AS level
FROM g
"""

_LATEST_MARKET = """,
lm AS (SELECT country, arg_max(market_size_usd_millions, (substr(period, 4, 4)::INT, substr(period, 2, 1)::INT, doc_id))
                AS market_size,
              arg_max(yoy_growth_percent, (substr(period, 4, 4)::INT, substr(period, 2, 1)::INT, doc_id)) AS growth
       FROM markets WHERE regexp_full_match(period, 'Q[1-4]-\\d{4}') AND country IS NOT NULL GROUP BY 1)
"""


def market_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Our revenue as a share of each country's market, with a growth outlook."""
    t = Tables(spark, data_dir)
    rev = _fold(t.purchases, ["user_id"]).join(t.users.select("user_id", "country"), "user_id").groupBy(
        "country").agg(F.sum("_s").cast("decimal(20,2)").alias("revenue"))
    x = rev.join(_markets(t), "country", "left")
    g = F.col("growth")
    return x.select(
        "country", "revenue", "market_size",
        F.round(F.col("revenue").cast("double") * 100 / (F.col("market_size") * 1e6), 6).alias("penetration_pct"),
        ladder([(g >= 10, "High"), (g >= 5, "Steady")], "Slow").alias("outlook"))


MARKET_PENETRATION_SQL = MARKETS_CTE + _LATEST_MARKET + """,
rv AS (SELECT u.country, sum(p.price_paid)::DECIMAL(20,2) AS revenue
       FROM (SELECT DISTINCT * FROM purchases) p JOIN users u USING (user_id) GROUP BY 1)
SELECT rv.country, revenue, market_size, round(revenue::DOUBLE * 100 / (market_size * 1e6), 6) AS penetration_pct,
  CASE WHEN growth >= 10 THEN 'High' WHEN growth >= 5 THEN 'Steady' ELSE 'Slow' END AS outlook
FROM rv LEFT JOIN lm ON lm.country = rv.country
"""


def seasonal_patterns(spark: SparkSession, data_dir: str, southern: Sequence[str] = ("Australia",)) -> DataFrame:
    """Sales per country and calendar month with the local season."""
    t = Tables(spark, data_dir)
    monthly = t.purchases.withColumn("month", F.month("purchase_date"))
    folded = _fold(monthly, ["user_id", "month", "fragrance_id"])
    x = (folded.join(t.users.select("user_id", "country"), "user_id")
         .join(t.fragrances.select("fragrance_id", "gender_target"), "fragrance_id", "left"))
    g = x.groupBy("country", "month").agg(
        F.sum("_k").cast("bigint").alias("n_purchases"), F.sum("_s").cast("decimal(20,2)").alias("revenue"),
        ratio(F.sum("_sd"), F.sum("_np")).alias("aov"),
        F.array_sort(F.collect_set("gender_target")).alias("_g"))
    m = F.col("month")
    north = ladder([(m.isin(12, 1, 2), "Winter"), (m.isin(3, 4, 5), "Spring"), (m.isin(6, 7, 8), "Summer")], "Autumn")
    south = ladder([(m.isin(12, 1, 2), "Summer"), (m.isin(3, 4, 5), "Autumn"), (m.isin(6, 7, 8), "Winter")], "Spring")
    season = F.when(F.col("country").isin(*southern), south).otherwise(north)
    return g.select("country", F.col("month").cast("int"), "n_purchases", "revenue", "aov",
                    F.when(F.size("_g") > 0, F.array_join("_g", ", ")).alias("genders"), season.alias("season"))


SEASONAL_PATTERNS_SQL = """
WITH q AS (SELECT p.*, month(p.purchase_date)::INT AS m FROM (SELECT DISTINCT * FROM purchases) p)
SELECT u.country, m AS month, count(*) AS n_purchases, sum(p.price_paid)::DECIMAL(20,2) AS revenue,
  avg(p.price_paid::DOUBLE) AS aov, string_agg(DISTINCT f.gender_target, ', ' ORDER BY f.gender_target) AS genders,
  CASE WHEN u.country IN ('Australia') THEN
    CASE WHEN m IN (12, 1, 2) THEN 'Summer' WHEN m IN (3, 4, 5) THEN 'Autumn' WHEN m IN (6, 7, 8) THEN 'Winter'
         ELSE 'Spring' END
  ELSE CASE WHEN m IN (12, 1, 2) THEN 'Winter' WHEN m IN (3, 4, 5) THEN 'Spring' WHEN m IN (6, 7, 8) THEN 'Summer'
         ELSE 'Autumn' END END AS season
FROM q p JOIN users u USING (user_id) LEFT JOIN fragrances f USING (fragrance_id)
GROUP BY u.country, m
"""


def regional_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers whose order value stands out against their country's purchase prices.

    Country mean and sample deviation come from per-buyer sums, counts and
    sums of squares (exact decimals), so no per-country window holds rows.
    """
    t = Tables(spark, data_dir)
    per_user = t.purchases.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("price_paid").alias("s"), F.count("price_paid").alias("n"),
        F.sum(F.col("price_paid") * F.col("price_paid")).alias("sq"))
    b = per_user.join(t.users.select("user_id", "country"), "user_id")
    c = b.groupBy("country").agg(F.sum("s").alias("cs"), F.sum("n").alias("cn"), F.sum("sq").alias("csq"))
    cn = F.col("cn")
    var = F.try_divide((F.col("csq") - F.try_divide(F.col("cs") * F.col("cs"), cn)).cast("double"),
                       (cn - 1).cast("double"))
    c = c.select(F.col("country").alias("c_country"), ratio("cs", "cn").alias("caov"),
                 F.when(cn > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("csd"))
    x = b.join(c, F.col("country").eqNullSafe(F.col("c_country")))
    aov = ratio("s", "n")
    z = F.round(F.try_divide(aov - F.col("caov"), F.col("csd")), 2)
    out = x.select("user_id", "country", aov.alias("aov"), F.when(F.col("csd") != 0, z).alias("z_score"))
    zc = F.col("z_score")
    return out.withColumn("class", ladder([(zc >= 1.5, "VIP"), (zc >= 0.5, "Above"), (zc >= -0.5, "Average")], "Below"))


REGIONAL_HIGH_VALUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases),
c AS (SELECT u.country, avg(price_paid::DOUBLE) AS caov, stddev_samp(price_paid::DOUBLE) AS csd
      FROM p JOIN users u USING (user_id) GROUP BY 1),
b AS (SELECT p.user_id, u.country, avg(price_paid::DOUBLE) AS aov FROM p JOIN users u USING (user_id) GROUP BY 1, 2),
z AS (SELECT b.user_id, b.country, b.aov, round((b.aov - c.caov) / nullif(c.csd, 0), 2) AS z_score
      FROM b JOIN c ON b.country IS NOT DISTINCT FROM c.country)
SELECT *, CASE WHEN z_score >= 1.5 THEN 'VIP' WHEN z_score >= 0.5 THEN 'Above' WHEN z_score >= -0.5 THEN 'Average'
  ELSE 'Below' END AS class
FROM z
"""


def expansion_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where to expand: a country score from market size, growth, rating and order value.

    A country without a market document is scored with a size of 50 and a
    growth of 3.
    """
    t = Tables(spark, data_dir)
    c = _country_stats(t)
    x = c.join(_markets(t).withColumn("_has", F.lit(True)), "country", "left")
    has = F.col("_has").isNotNull()
    size = F.when(has, F.col("market_size")).otherwise(F.lit(50.0))
    growth = F.when(has, F.col("growth")).otherwise(F.lit(3.0))
    a5 = F.coalesce(exact_mean("_ss", "_ns"), F.lit(5)).cast("double")
    aov = F.coalesce(F.try_divide(F.col("revenue").cast("double"), F.col("_np")), F.lit(0.0))
    score = F.round(0.0035 * size + 0.35 * growth + 0.2 * a5 + 0.01 * aov, 2)
    plan = ladder([(size > 1000, "Priority"), (growth >= 10, "Growth")], "Maintain")
    return x.select("country", score.alias("score"), plan.alias("plan"))


EXPANSION_SCORE_SQL = _COUNTRY_CTE.rstrip() + "," + MARKETS_CTE.strip()[len("WITH "):] + _LATEST_MARKET + """,
y AS (SELECT c.country, CASE WHEN lm.country IS NULL THEN 50 ELSE lm.market_size END AS size,
        CASE WHEN lm.country IS NULL THEN 3 ELSE lm.growth END AS growth,
        coalesce(ss::DOUBLE / nullif(ns, 0), 5) AS a5, coalesce(revenue::DOUBLE / nullif(npr, 0), 0) AS aov
      FROM c LEFT JOIN lm ON lm.country = c.country)
SELECT country, round(0.0035 * size + 0.35 * growth + 0.2 * a5 + 0.01 * aov, 2) AS score,
  CASE WHEN size > 1000 THEN 'Priority' WHEN growth >= 10 THEN 'Growth' ELSE 'Maintain' END AS plan
FROM y
"""


def geographic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, sales, ratings, wishes and market size per country."""
    t = Tables(spark, data_dir)
    c = _country_stats(t).join(_markets(t), "country", "left")
    return c.select(
        "country", "n_customers", F.col("n_purchases").cast("bigint"), "revenue", ratio("revenue", "_np").alias("aov"),
        F.coalesce(ratio("_ss", "_ns"), F.lit(0.0)).alias("avg_score"), F.col("n_wishes").cast("bigint"),
        round_half_up(F.col("revenue") / F.col("n_customers"), 2).alias("revenue_per_customer"), "market_size")


GEOGRAPHIC_SUMMARY_SQL = _COUNTRY_CTE.rstrip() + "," + MARKETS_CTE.strip()[len("WITH "):] + _LATEST_MARKET + """
SELECT c.country, n_customers, np::BIGINT AS n_purchases, revenue, revenue::DOUBLE / nullif(npr, 0) AS aov,
  coalesce(ss::DOUBLE / nullif(ns, 0), 0) AS avg_score, nw::BIGINT AS n_wishes,
  round(revenue / n_customers, 2)::DOUBLE AS revenue_per_customer, lm.market_size
FROM c LEFT JOIN lm ON lm.country = c.country
"""


def cold_start_by_country(spark: SparkSession, data_dir: str, min_score: int = 7) -> DataFrame:
    """Products rated at least ``min_score`` by a country's users, for newcomers there."""
    t = Tables(spark, data_dir)
    r = t.ratings.filter(F.col("score") >= min_score).join(t.users.select("user_id", "country"), "user_id")
    return r.groupBy("country", "fragrance_id").agg(F.avg("score").alias("avg_score"), F.count("*").alias("n_ratings"))


COLD_START_BY_COUNTRY_SQL = """
SELECT u.country, r.fragrance_id, avg(r.score) AS avg_score, count(*) AS n_ratings
FROM ratings r JOIN users u USING (user_id) WHERE r.score >= 7 GROUP BY 1, 2
"""
