"""Core catalog and customer reports, and the shop's table functions.

Each job aggregates every fact table on its own key first and only then joins
the aggregates, so a purchase is never counted once per rating or wish.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sillage.functions.columns import dec, exact_mean, ladder, ratio, round_half_up
from sillage.operators.unseen import score_unseen
from sillage.plans.facts import product_stats, purchase_facts, rating_facts, user_stats, wish_facts
from sillage.sources.tables import Tables


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated catalog products with their mean score, best first."""
    t = Tables(spark, data_dir)
    r = rating_facts(t.ratings, "fragrance_id").filter(F.col("n_scored") > 0)
    return (
        r.join(t.fragrances.select("fragrance_id", "name"), "fragrance_id")
        .select(
            "fragrance_id", "name",
            round_half_up("avg_score", 2).alias("avg_score"),
            F.col("n_scored").cast("bigint").alias("n_ratings"),
        )
        .orderBy(F.desc("avg_score"), "fragrance_id")
    )


TOP_RATED_PRODUCTS_SQL = """
SELECT f.fragrance_id, f.name, round(avg(r.score), 2)::DOUBLE AS avg_score, count(r.score) AS n_ratings
FROM ratings r JOIN fragrances f USING (fragrance_id)
WHERE r.score IS NOT NULL
GROUP BY f.fragrance_id, f.name
"""


def most_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and revenue per catalog product that sold at least once."""
    t = Tables(spark, data_dir)
    sales = t.purchases.groupBy("fragrance_id").agg(
        F.count("*").alias("n_purchases"), F.sum("price_paid").alias("revenue"))
    return sales.join(t.fragrances.select("fragrance_id", "name"), "fragrance_id").select(
        "fragrance_id", "name", "n_purchases", "revenue")


MOST_PURCHASED_PRODUCTS_SQL = """
SELECT f.fragrance_id, f.name, count(*) AS n_purchases, sum(p.price_paid) AS revenue
FROM (SELECT DISTINCT * FROM purchases) p JOIN fragrances f USING (fragrance_id)
GROUP BY f.fragrance_id, f.name
"""


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase beside the buyer's own score(s) for that product."""
    t = Tables(spark, data_dir)
    scores = t.ratings.select("user_id", "fragrance_id", "score")
    return (
        t.purchases.join(t.users.select("user_id", "username"), "user_id")
        .join(t.fragrances.select("fragrance_id", F.col("name").alias("fragrance_name")), "fragrance_id")
        .join(scores, ["user_id", "fragrance_id"], "left")
        .select("purchase_id", "username", "fragrance_name", "purchase_date", "price_paid", "score")
    )


PURCHASE_HISTORY_SQL = """
SELECT p.purchase_id, u.username, f.name AS fragrance_name, p.purchase_date, p.price_paid, r.score
FROM (SELECT DISTINCT * FROM purchases) p
JOIN users u USING (user_id)
JOIN fragrances f USING (fragrance_id)
LEFT JOIN ratings r ON r.user_id = p.user_id AND r.fragrance_id = p.fragrance_id
"""


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog size, mean rating and revenue per brand."""
    t = Tables(spark, data_dir)
    ps = product_stats(t.fragrances, t.purchases, t.ratings, t.wishlists)
    per_brand = ps.groupBy("brand_id").agg(
        F.count("*").alias("n_products"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("n_scored").alias("n_scored"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )
    return (
        t.brands.select("brand_id", "name")
        .join(per_brand, "brand_id")
        .select(
            "brand_id", "name", "n_products",
            ratio("score_sum", "n_scored").alias("avg_score"),
            "revenue",
        )
        .orderBy(F.desc_nulls_first("avg_score"), "brand_id")
    )


BRAND_SUMMARY_SQL = """
WITH prod AS (SELECT brand_id, count(*) AS n_products FROM fragrances GROUP BY brand_id),
rat AS (SELECT f.brand_id, avg(r.score) AS avg_score FROM ratings r JOIN fragrances f USING (fragrance_id) GROUP BY f.brand_id),
rev AS (SELECT f.brand_id, sum(p.price_paid) AS revenue FROM (SELECT DISTINCT * FROM purchases) p JOIN fragrances f USING (fragrance_id) GROUP BY f.brand_id)
SELECT b.brand_id, b.name, prod.n_products, rat.avg_score, coalesce(rev.revenue, 0)::DECIMAL(20,2) AS revenue
FROM brands b JOIN prod USING (brand_id) LEFT JOIN rat USING (brand_id) LEFT JOIN rev USING (brand_id)
"""


def buyers_without_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known users who bought something but never rated anything."""
    t = Tables(spark, data_dir)
    bought = purchase_facts(t.purchases, "user_id").select("user_id", "n_purchases")
    raters = t.ratings.select("user_id").filter(F.col("user_id").isNotNull())
    return (
        t.users.select("user_id", "username")
        .join(bought, "user_id")
        .join(raters, "user_id", "left_anti")
        .select("user_id", "username", "n_purchases")
    )


BUYERS_WITHOUT_RATINGS_SQL = """
SELECT u.user_id, u.username, count(*) AS n_purchases
FROM users u JOIN (SELECT DISTINCT * FROM purchases) p USING (user_id)
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id)
GROUP BY u.user_id, u.username
"""


def revenue_rank_in_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each sold product by revenue within its (known) brand."""
    t = Tables(spark, data_dir)
    sales = t.purchases.groupBy("fragrance_id").agg(F.sum("price_paid").alias("revenue"))
    w = Window.partitionBy("brand_id").orderBy(F.desc_nulls_last("revenue"))
    return (
        sales.join(t.fragrances.select("fragrance_id", "brand_id"), "fragrance_id")
        .join(t.brands.select("brand_id"), "brand_id", "left_semi")
        .select("fragrance_id", "brand_id", "revenue", F.rank().over(w).cast("int").alias("rank_in_brand"))
    )


REVENUE_RANK_IN_BRAND_SQL = """
WITH s AS (
  SELECT f.fragrance_id, f.brand_id, sum(p.price_paid) AS revenue
  FROM (SELECT DISTINCT * FROM purchases) p JOIN fragrances f USING (fragrance_id)
  WHERE f.brand_id IN (SELECT brand_id FROM brands)
  GROUP BY f.fragrance_id, f.brand_id)
SELECT fragrance_id, brand_id, revenue,
       (rank() OVER (PARTITION BY brand_id ORDER BY revenue DESC NULLS LAST))::INT AS rank_in_brand
FROM s
"""


def product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog row with brand name, mean score and purchase count."""
    t = Tables(spark, data_dir)
    ps = product_stats(t.fragrances, t.purchases, t.ratings, t.wishlists)
    return ps.join(t.brands.select("brand_id", F.col("name").alias("brand_name")), "brand_id", "left").select(
        "fragrance_id", "name", "concentration", "price_usd", "brand_name",
        F.col("avg_score").cast("double"), "n_purchases",
    )


PRODUCT_PROFILE_SQL = """
SELECT f.fragrance_id, f.name, f.concentration, f.price_usd, b.name AS brand_name,
       (SELECT avg(score) FROM ratings r WHERE r.fragrance_id = f.fragrance_id) AS avg_score,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases) p WHERE p.fragrance_id = f.fragrance_id) AS n_purchases
FROM fragrances f LEFT JOIN brands b USING (brand_id)
"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, ratings, wishes, mean score and spend per known user."""
    t = Tables(spark, data_dir)
    us = user_stats(t.users, t.purchases, t.ratings, t.wishlists)
    return us.select(
        "user_id", "username", "n_purchases", "n_ratings", "n_wishes",
        F.col("avg_score").cast("double"), "total_spent",
    )


USER_ACTIVITY_SQL = """
SELECT u.user_id, u.username,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases) p WHERE p.user_id = u.user_id) AS n_purchases,
  (SELECT count(*) FROM ratings r WHERE r.user_id = u.user_id) AS n_ratings,
  (SELECT count(*) FROM wishlists w WHERE w.user_id = u.user_id) AS n_wishes,
  (SELECT avg(score) FROM ratings r WHERE r.user_id = u.user_id) AS avg_score,
  (SELECT sum(price_paid) FROM (SELECT DISTINCT * FROM purchases) p WHERE p.user_id = u.user_id) AS total_spent
FROM users u
"""


def spend_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who both bought and rated: total spend beside mean score."""
    t = Tables(spark, data_dir)
    us = user_stats(t.users, t.purchases, t.ratings, t.wishlists)
    return us.filter((F.col("n_purchases") > 0) & (F.col("n_ratings") > 0)).select(
        "user_id", "username", "total_spent", F.col("avg_score").cast("double").alias("avg_score"))


SPEND_VS_RATING_SQL = """
SELECT u.user_id, u.username, p.s AS total_spent, r.a AS avg_score
FROM users u JOIN (SELECT user_id, sum(price_paid) AS s FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1) p USING (user_id)
JOIN (SELECT user_id, avg(score) AS a FROM ratings GROUP BY 1) r USING (user_id)
"""


def note_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of product mappings per note that is used at least once."""
    t = Tables(spark, data_dir)
    counts = t.note_map.groupBy("note_id").agg(F.count("*").alias("n_products"))
    return t.notes.select("note_id", "name", "family").join(counts, "note_id").select(
        "note_id", "name", "family", "n_products")


NOTE_POPULARITY_SQL = """
SELECT n.note_id, n.name, n.family, count(*) AS n_products
FROM notes n JOIN fragrance_note_map m USING (note_id)
GROUP BY n.note_id, n.name, n.family
"""


def note_family_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score over (note mapping, rating) pairs and rated products per family.

    Ratings are first reduced to one row per product, so the join to the note
    map carries at most one row per mapping instead of one per rating.
    """
    t = Tables(spark, data_dir)
    per_product = rating_facts(t.ratings, "fragrance_id").select("fragrance_id", "score_sum", "n_scored")
    fam = t.note_map.select("fragrance_id", "note_id").join(t.notes.select("note_id", "family"), "note_id")
    return (
        fam.join(per_product, "fragrance_id")
        .groupBy("family")
        .agg(
            ratio(F.sum("score_sum"), F.sum("n_scored")).alias("avg_score"),
            F.count_distinct("fragrance_id").alias("n_rated_products"),
        )
    )


NOTE_FAMILY_RATINGS_SQL = """
SELECT n.family, avg(r.score) AS avg_score, count(DISTINCT r.fragrance_id) AS n_rated_products
FROM notes n JOIN fragrance_note_map m USING (note_id) JOIN ratings r ON r.fragrance_id = m.fragrance_id
GROUP BY n.family
"""


def expensive_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean list price of what each known buyer bought."""
    t = Tables(spark, data_dir)
    return (
        t.purchases.select("user_id", "fragrance_id")
        .join(t.fragrances.select("fragrance_id", "price_usd"), "fragrance_id")
        .groupBy("user_id")
        .agg(F.avg(F.col("price_usd").cast("double")).alias("avg_list_price"), F.count("*").alias("n_purchases"))
        .join(t.users.select("user_id", "username"), "user_id")
        .select("user_id", "username", "avg_list_price", "n_purchases")
    )


EXPENSIVE_TASTE_SQL = """
SELECT u.user_id, u.username, avg(f.price_usd::DOUBLE) AS avg_list_price, count(*) AS n_purchases
FROM (SELECT DISTINCT * FROM purchases) p JOIN fragrances f USING (fragrance_id) JOIN users u USING (user_id)
GROUP BY u.user_id, u.username
"""


def open_wishlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wishes for products the user has not bought, by priority."""
    t = Tables(spark, data_dir)
    owned = t.purchase_feed.select("user_id", "fragrance_id")
    return (
        t.wishlists.join(owned, ["user_id", "fragrance_id"], "left_anti")
        .join(t.users.select("user_id", "username"), "user_id")
        .join(t.fragrances.select("fragrance_id", F.col("name").alias("fragrance_name")), "fragrance_id")
        .select("wishlist_id", "username", "fragrance_name", "priority", "added_at")
        .orderBy(F.asc_nulls_last("priority"), "wishlist_id")
    )


OPEN_WISHLIST_SQL = """
SELECT w.wishlist_id, u.username, f.name AS fragrance_name, w.priority, w.added_at
FROM wishlists w JOIN users u USING (user_id) JOIN fragrances f USING (fragrance_id)
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.user_id = w.user_id AND p.fragrance_id = w.fragrance_id)
"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, revenue and average order value per calendar month."""
    t = Tables(spark, data_dir)
    return (
        t.purchases.groupBy(F.date_format("purchase_date", "yyyy-MM").alias("month"))
        .agg(
            F.count("*").alias("n_purchases"),
            F.sum("price_paid").alias("revenue"),
            round_half_up(F.avg("price_paid"), 2).alias("aov"),
        )
        .orderBy("month")
    )


MONTHLY_TREND_SQL = """
SELECT strftime(purchase_date, '%Y-%m') AS month, count(*) AS n_purchases, sum(price_paid) AS revenue,
       round(avg(price_paid), 2)::DOUBLE AS aov
FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1
"""


def running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative spend per user in date order; same-day purchases share a value.

    The running sum is taken over per-(user, day) totals, whose number per
    user is bounded by the calendar, and joined back on (user, day).  A user
    with millions of purchases therefore never becomes one huge window task.
    """
    t = Tables(spark, data_dir)
    buys = t.purchases.filter(F.col("user_id").isNotNull())
    daily = buys.groupBy("user_id", "purchase_date").agg(F.sum("price_paid").alias("day_total"))
    w = Window.partitionBy("user_id").orderBy("purchase_date").rowsBetween(Window.unboundedPreceding, 0)
    cum = daily.select("user_id", "purchase_date", F.sum("day_total").over(w).alias("running_total"))
    return buys.join(cum, ["user_id", "purchase_date"]).select(
        "purchase_id", "user_id", "purchase_date", "price_paid",
        F.col("running_total").cast("decimal(20,2)").alias("running_total"))


RUNNING_SPEND_SQL = """
SELECT purchase_id, user_id, purchase_date, price_paid,
       (sum(price_paid) OVER (PARTITION BY user_id ORDER BY purchase_date
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(20,2) AS running_total
FROM (SELECT DISTINCT * FROM purchases) WHERE user_id IS NOT NULL
"""


def spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase count and spend per user plus one overall row (user_id NULL)."""
    t = Tables(spark, data_dir)
    per_user = purchase_facts(t.purchases, "user_id").select(
        "user_id", "n_purchases", F.col("total_spent").cast("decimal(20,2)"), F.lit(None).cast("double").alias("aov"))
    total = t.purchases.agg(
        F.lit(None).cast("bigint").alias("user_id"),
        F.count("*").alias("n_purchases"),
        F.sum("price_paid").cast("decimal(20,2)").alias("total_spent"),
        F.avg(F.col("price_paid").cast("double")).alias("aov"),
    )
    return per_user.unionByName(total)


SPEND_TOTALS_SQL = """
SELECT user_id, count(*) AS n_purchases, sum(price_paid)::DECIMAL(20,2) AS total_spent, NULL::DOUBLE AS aov
FROM (SELECT DISTINCT * FROM purchases) WHERE user_id IS NOT NULL GROUP BY user_id
UNION ALL
SELECT NULL, count(*), sum(price_paid)::DECIMAL(20,2), avg(price_paid::DOUBLE) FROM (SELECT DISTINCT * FROM purchases)
"""


def note_recommendations(spark: SparkSession, data_dir: str, min_score: int = 8) -> DataFrame:
    """Unrated products ranked by how many of their notes the user loves.

    Liked notes are the distinct notes of products the user scored at least
    ``min_score``.  Products already bought but not rated stay in.  Notes
    are few, so the (user, note) rows meet the catalog's note map through a
    size-checked broadcast instead of a shuffle on the note.
    """
    t = Tables(spark, data_dir)
    note_pairs = t.note_map.filter(F.col("note_id").isNotNull()).select("fragrance_id", "note_id").distinct()
    liked = (
        t.ratings.filter(F.col("score") >= min_score).select("user_id", "fragrance_id")
        .join(note_pairs, "fragrance_id").select("user_id", "note_id").distinct()
    )
    candidates = note_pairs.join(t.fragrances.select("fragrance_id"), "fragrance_id", "left_semi")
    scored = score_unseen(liked, candidates, "note_id", t.ratings, F.count("note_id").alias("matching_notes"))
    return scored.sortWithinPartitions("user_id", F.desc("matching_notes"), "fragrance_id")


NOTE_RECOMMENDATIONS_SQL = """
WITH nm AS (SELECT DISTINCT fragrance_id, note_id FROM fragrance_note_map WHERE note_id IS NOT NULL),
liked AS (SELECT DISTINCT r.user_id, nm.note_id FROM ratings r JOIN nm USING (fragrance_id) WHERE r.score >= 8)
SELECT l.user_id, nm.fragrance_id, count(*) AS matching_notes
FROM liked l JOIN nm USING (note_id)
WHERE nm.fragrance_id IN (SELECT fragrance_id FROM fragrances)
  AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = l.user_id AND r.fragrance_id = nm.fragrance_id)
GROUP BY l.user_id, nm.fragrance_id
"""


def _monthly_rate(n, span):
    return n.cast("double") / F.greatest(span.cast("double") / 30.0, F.lit(1.0))


def user_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase frequency, projected annual value and value tier per buyer."""
    t = Tables(spark, data_dir)
    b = purchase_facts(t.purchases, "user_id")
    span = F.datediff("last_purchase", "first_purchase")
    freq = _monthly_rate(F.col("n_purchases"), span)
    months = F.greatest(span.cast("decimal(20,0)") / 30, F.lit(1))
    s = F.col("total_spent")
    # AOV * freq * 12 = S / P * P / months * 12, kept exact in decimals
    annual = F.try_divide(s * 12, months)
    return b.select(
        "user_id", "n_purchases", F.col("total_spent").cast("decimal(20,2)"),
        round_half_up(freq, 2).alias("purchase_frequency"),
        round_half_up(annual, 2).alias("annual_value"),
        ladder([(s > 500, "Platinum"), (s > 250, "Gold"), (s > 100, "Silver")], "Bronze").alias("tier"),
    )


USER_LTV_SQL = """
WITH b AS (
  SELECT user_id, count(*) AS n, sum(price_paid) AS s, (max(purchase_date) - min(purchase_date)) AS span
  FROM (SELECT DISTINCT * FROM purchases) WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, n AS n_purchases, s::DECIMAL(20,2) AS total_spent,
  round(n::DOUBLE / greatest(span / 30.0, 1), 2) AS purchase_frequency,
  round((s::DOUBLE / n) * (n::DOUBLE / greatest(span / 30.0, 1)) * 12, 2) AS annual_value,
  CASE WHEN s > 500 THEN 'Platinum' WHEN s > 250 THEN 'Gold' WHEN s > 100 THEN 'Silver' ELSE 'Bronze' END AS tier
FROM b
"""


def product_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted score from rating, sales and wishes, with a catalog action."""
    t = Tables(spark, data_dir)
    ps = product_stats(t.fragrances, t.purchases, t.ratings, t.wishlists)
    a0 = F.coalesce(exact_mean("score_sum", "n_scored"), F.lit(0))
    score = F.round(dec(0.4) * a0 + dec(0.3) * F.col("n_purchases") + dec(0.2) * F.col("n_wishes")
                    + dec(0.1) * F.col("n_ratings"), 2)
    out = ps.select("fragrance_id", score.cast("double").alias("score"), "n_purchases", "n_wishes")
    return out.select(
        "fragrance_id", "score",
        ladder([
            (F.col("score") >= 7, "Feature"),
            (F.col("score") >= 4, "Maintain"),
            ((F.col("n_purchases") == 0) & (F.col("n_wishes") == 0), "Discontinue"),
        ], "Monitor").alias("action"),
    )


PRODUCT_SCORE_SQL = """
WITH s AS (
  SELECT f.fragrance_id,
    round(0.4 * coalesce((SELECT (sum(score)::HUGEINT * 1000000000000 // count(score))::DECIMAL(25,0) * 0.000000000001
                          FROM ratings r WHERE r.fragrance_id = f.fragrance_id), 0)
      + 0.3 * (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases) p WHERE p.fragrance_id = f.fragrance_id)
      + 0.2 * (SELECT count(*) FROM wishlists w WHERE w.fragrance_id = f.fragrance_id)
      + 0.1 * (SELECT count(*) FROM ratings r WHERE r.fragrance_id = f.fragrance_id), 2)::DOUBLE AS score,
    (SELECT count(*) FROM purchases p WHERE p.fragrance_id = f.fragrance_id) AS np,
    (SELECT count(*) FROM wishlists w WHERE w.fragrance_id = f.fragrance_id) AS nw
  FROM fragrances f)
SELECT fragrance_id, score,
  CASE WHEN score >= 7 THEN 'Feature' WHEN score >= 4 THEN 'Maintain'
       WHEN np = 0 AND nw = 0 THEN 'Discontinue' ELSE 'Monitor' END AS action
FROM s
"""


def forecast_demand(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Projected units per product over ``days`` from its historic monthly rate."""
    t = Tables(spark, data_dir)
    ps = product_stats(t.fragrances, t.purchases, t.ratings, t.wishlists)
    span = F.coalesce(F.datediff("last_sale", "first_sale"), F.lit(0))
    rate = _monthly_rate(F.col("n_purchases"), span)
    p = F.col("n_purchases")
    return ps.select(
        "fragrance_id", "n_purchases",
        round_half_up(rate, 2).alias("monthly_rate"),
        round_half_up(rate * days / 30.0, 2).alias("forecast_units"),
        ladder([(p >= 10, "High"), (p >= 5, "Medium"), (p >= 2, "Low")], "Insufficient").alias("confidence"),
    )


FORECAST_DEMAND_SQL = """
WITH s AS (
  SELECT f.fragrance_id, count(p.purchase_id) AS n,
         coalesce(max(p.purchase_date) - min(p.purchase_date), 0) AS span
  FROM fragrances f LEFT JOIN (SELECT DISTINCT * FROM purchases) p USING (fragrance_id)
  GROUP BY f.fragrance_id)
SELECT fragrance_id, n AS n_purchases,
  round(n::DOUBLE / greatest(span / 30.0, 1), 2) AS monthly_rate,
  round(n::DOUBLE / greatest(span / 30.0, 1) * 30 / 30.0, 2) AS forecast_units,
  CASE WHEN n >= 10 THEN 'High' WHEN n >= 5 THEN 'Medium' WHEN n >= 2 THEN 'Low' ELSE 'Insufficient' END AS confidence
FROM s
"""


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price per rating point, classed from Exceptional to Premium."""
    t = Tables(spark, data_dir)
    r = rating_facts(t.ratings, "fragrance_id").select("fragrance_id", "avg_score")
    per_point = F.round(F.try_divide(F.col("price_usd").cast("double"), F.col("avg_score")), 2).cast("double")
    out = t.fragrances.join(r, "fragrance_id", "left").select("fragrance_id", per_point.alias("price_per_point"))
    x = F.col("price_per_point")
    return out.select(
        "fragrance_id", "price_per_point",
        ladder([(x < 15, "Exceptional"), (x < 25, "Good"), (x < 40, "Fair")], "Premium").alias("value_class"),
    )


PRICE_SENSITIVITY_SQL = """
WITH a AS (SELECT f.fragrance_id,
   round(f.price_usd::DOUBLE / nullif((SELECT avg(score) FROM ratings r WHERE r.fragrance_id = f.fragrance_id), 0), 2) AS x
   FROM fragrances f)
SELECT fragrance_id, x AS price_per_point,
  CASE WHEN x < 15 THEN 'Exceptional' WHEN x < 25 THEN 'Good' WHEN x < 40 THEN 'Fair' ELSE 'Premium' END AS value_class
FROM a
"""


def month_close_report(spark: SparkSession, data_dir: str, grace_days: int = 5) -> DataFrame:
    """How much each month's revenue changed after its books closed, because purchases arrived late.

    Books close ``grace_days`` days into the next month.
    """
    p = Tables(spark, data_dir).purchases
    month = F.trunc("purchase_date", "month")
    closes = F.date_add(F.add_months(month, 1), grace_days).cast("timestamp_ntz")
    late = ~F.coalesce(F.col("loaded_at") < closes, F.lit(False))
    counted = p.filter("purchase_date IS NOT NULL").select("price_paid", "loaded_at", month.alias("month"), late.alias("late"))

    def revenue(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("price_paid"))), F.lit(0)).cast("decimal(20,2)")

    months = counted.groupBy("month").agg(
        F.count_if(~F.col("late")).alias("n_on_time"), revenue(~F.col("late")).alias("revenue_at_close"),
        F.count_if("late").alias("n_late"), revenue(F.col("late")).alias("revenue_late"), F.max("loaded_at").alias("last_arrival"))
    at_close = F.col("revenue_at_close").cast("double")
    change = F.when(at_close != 0, 100 * F.col("revenue_late").cast("double") / at_close)
    return months.select(F.date_format("month", "yyyy-MM").alias("month"), "n_on_time", "revenue_at_close", "n_late",
                         "revenue_late", change.alias("change_pct"), "last_arrival")


MONTH_CLOSE_REPORT_SQL = """
WITH p AS (SELECT *, loaded_at < date_trunc('month', purchase_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS in_time
  FROM (SELECT DISTINCT * FROM purchases)),
m AS (SELECT strftime(purchase_date, '%Y-%m') AS month, count(*) FILTER (in_time) AS n_on_time,
    coalesce(sum(price_paid) FILTER (in_time), 0)::DECIMAL(20,2) AS revenue_at_close, count(*) FILTER (NOT in_time) AS n_late,
    coalesce(sum(price_paid) FILTER (NOT in_time), 0)::DECIMAL(20,2) AS revenue_late, max(loaded_at) AS last_arrival
  FROM p GROUP BY 1)
SELECT month, n_on_time, revenue_at_close, n_late, revenue_late,
  100 * revenue_late::DOUBLE / nullif(revenue_at_close, 0)::DOUBLE AS change_pct, last_arrival FROM m
"""
