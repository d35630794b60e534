"""Graph pattern reports: who bought, rated and wished what, read as paths over typed edges.

Edges are the rows of the fact tables whose two ends exist (a purchase of a
known user and a known product, and so on), exactly as the graph rebuild
stores them.  Each report is a short chain of joins over those edges;
parallel edges (repeat purchases) stay separate where a report counts
paths, and are folded to counts first where only the count is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.functions.columns import ladder, round_half_up
from sillage.operators.pairs import group_pairs
from sillage.operators.joins import join_small
from sillage.operators.unseen import tasks_for_matches
from sillage.sources.tables import Tables
from sillage.sources.workspace import new_folder, store


def _known(rows: DataFrame, t: Tables) -> DataFrame:
    """Fact rows whose user and product both exist."""
    return rows.join(t.users.select("user_id"), "user_id", "left_semi").join(
        t.fragrances.select("fragrance_id"), "fragrance_id", "left_semi")


def purchase_edges(t: Tables, user_id: int | None = None) -> DataFrame:
    """PURCHASED edges: de-duplicated purchases of a known user (or only ``user_id``) and a known product."""
    return _known(t.purchases if user_id is None else t.purchases_where(F.col("user_id") == user_id), t)


def folded_purchase_edges(t: Tables) -> DataFrame:
    """Purchase edges folded to one row per (user, product) with their count ``k``.

    Reports that only count purchase edges use this form: the reseller's
    purchases reach the joins with users and the catalog as one row per product.
    """
    folded = t.purchases.filter(F.col("user_id").isNotNull()).groupBy("user_id", "fragrance_id").agg(
        F.count("*").alias("k"))
    return _known(folded, t)


def rating_edges(t: Tables) -> DataFrame:
    """RATED edges: ratings of a known user and a known product."""
    return _known(t.ratings, t)


def wish_edges(t: Tables) -> DataFrame:
    """WISHLISTED edges: wishlist rows of a known user and a known product."""
    return _known(t.wishlists, t)


def _for_user(df: DataFrame, user_id: int | None) -> DataFrame:
    return df if user_id is None else df.filter(F.col("user_id") == user_id)


def user_purchases(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """Products each user bought, with list price (one row per purchase edge)."""
    t = Tables(spark, data_dir)
    p = purchase_edges(t, user_id)
    return p.join(t.fragrances.select("fragrance_id", "name", "price_usd"), "fragrance_id").select(
        "user_id", "purchase_id", "fragrance_id", "name", "price_usd", "purchase_date")


USER_PURCHASES_SQL = """
SELECT p.user_id, p.purchase_id, p.fragrance_id, f.name, f.price_usd, p.purchase_date
FROM (SELECT DISTINCT * FROM purchases) p JOIN fragrances f USING (fragrance_id)
WHERE p.user_id IN (SELECT user_id FROM users)
"""


def user_open_wishes(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """Wish edges of products the user has not bought."""
    t = Tables(spark, data_dir)
    w = _for_user(wish_edges(t), user_id)
    return w.join(t.purchase_feed.select("user_id", "fragrance_id"), ["user_id", "fragrance_id"], "left_anti").select(
        "user_id", "wishlist_id", "fragrance_id", "priority")


USER_OPEN_WISHES_SQL = """
SELECT w.user_id, w.wishlist_id, w.fragrance_id, w.priority FROM wishlists w
WHERE w.user_id IN (SELECT user_id FROM users) AND w.fragrance_id IN (SELECT fragrance_id FROM fragrances)
  AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.user_id = w.user_id AND p.fragrance_id = w.fragrance_id)
"""


def bought_and_loved(spark: SparkSession, data_dir: str, min_score: int = 8, user_id: int | None = None) -> DataFrame:
    """(purchase, rating) paths where the buyer rated the product at least ``min_score``."""
    t = Tables(spark, data_dir)
    # the ratings' ends are the purchases' ends; copies of a purchase meet where it is joined
    p = _for_user(t.purchase_feed, user_id).select("user_id", "fragrance_id", "purchase_id").repartition(
        "user_id", "fragrance_id").dropDuplicates()
    r = _for_user(rating_edges(t), user_id).filter(F.col("score") >= min_score).select(
        "user_id", "fragrance_id", "rating_id", "score", "review_text")
    return p.join(r, ["user_id", "fragrance_id"]).select(
        "user_id", "fragrance_id", "purchase_id", "rating_id", "score", "review_text")


BOUGHT_AND_LOVED_SQL = """
SELECT p.user_id, p.fragrance_id, p.purchase_id, r.rating_id, r.score, r.review_text
FROM (SELECT DISTINCT * FROM purchases) p JOIN ratings r ON r.user_id = p.user_id AND r.fragrance_id = p.fragrance_id
WHERE r.score >= 8 AND p.user_id IN (SELECT user_id FROM users) AND p.fragrance_id IN (SELECT fragrance_id FROM fragrances)
"""


def note_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per used note (HAS_NOTE edges between known products and notes), with the family."""
    t = Tables(spark, data_dir)
    edges = t.note_map.join(t.fragrances.select("fragrance_id"), "fragrance_id", "left_semi")
    per_note = edges.groupBy("note_id").agg(F.count("*").alias("n_products"))
    return t.notes.select("note_id", "name", "family").join(per_note, "note_id")


NOTE_CONNECTIVITY_SQL = """
SELECT n.note_id, n.name, n.family, count(*) AS n_products
FROM notes n JOIN fragrance_note_map m USING (note_id)
WHERE m.fragrance_id IN (SELECT fragrance_id FROM fragrances) GROUP BY 1, 2, 3
"""


def brand_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: products, distinct raters and the raters' mean age weighted by their ratings."""
    t = Tables(spark, data_dir)
    made = t.fragrances.select("fragrance_id", "brand_id").join(t.brands.select("brand_id"), "brand_id", "left_semi")
    products = made.groupBy("brand_id").agg(F.count("*").alias("n_products"))
    raters = rating_edges(t).select("user_id", "fragrance_id").join(made, "fragrance_id").join(
        t.users.select("user_id", "age"), "user_id")
    per_brand = raters.groupBy("brand_id").agg(F.count_distinct("user_id").alias("unique_raters"),
                                               F.avg("age").alias("_age"))
    x = t.brands.select("brand_id", "name").join(products, "brand_id").join(per_brand, "brand_id", "left")
    return x.select("brand_id", "name", "n_products",
                    F.coalesce("unique_raters", F.lit(0)).cast("bigint").alias("unique_raters"),
                    round_half_up("_age", 1).alias("avg_rater_age"))


BRAND_COMMUNITY_SQL = """
WITH made AS (SELECT fragrance_id, brand_id FROM fragrances WHERE brand_id IN (SELECT brand_id FROM brands)),
r AS (SELECT m.brand_id, r.user_id, u.age FROM ratings r JOIN made m USING (fragrance_id) JOIN users u USING (user_id))
SELECT b.brand_id, b.name, (SELECT count(*) FROM made WHERE made.brand_id = b.brand_id) AS n_products,
  (SELECT count(DISTINCT user_id) FROM r WHERE r.brand_id = b.brand_id) AS unique_raters,
  round((SELECT avg(age) FROM r WHERE r.brand_id = b.brand_id), 1)::DOUBLE AS avg_rater_age
FROM brands b WHERE b.brand_id IN (SELECT brand_id FROM made)
"""


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taste links between known users, with both names and the stored overlap score."""
    t = Tables(spark, data_dir)
    names = t.users.select("user_id", "username")
    links = t.graph_links.filter(F.col("kind") == "SIMILAR_TASTE").select(
        "link_id", F.col("src_user_id").alias("user_id"), F.col("dst_user_id").alias("neighbour_id"),
        F.col("score").alias("overlap_score"), "reason")
    x = links.join(names, "user_id").join(
        names.select(F.col("user_id").alias("neighbour_id"), F.col("username").alias("neighbour_name")),
        "neighbour_id")
    return x.select("link_id", "user_id", "username", "neighbour_id", "neighbour_name", "overlap_score", "reason")


SIMILAR_USERS_SQL = """
SELECT l.link_id, l.src_user_id AS user_id, a.username, l.dst_user_id AS neighbour_id, b.username AS neighbour_name,
  l.score AS overlap_score, l.reason
FROM graph_links l JOIN users a ON a.user_id = l.src_user_id JOIN users b ON b.user_id = l.dst_user_id
WHERE l.kind = 'SIMILAR_TASTE'
"""


def country_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user country: distinct buyers, purchases and the mean list price of what they bought."""
    t = Tables(spark, data_dir)
    x = folded_purchase_edges(t).join(t.users.select("user_id", "country"), "user_id").join(
        t.fragrances.select("fragrance_id", "price_usd"), "fragrance_id")
    k = F.col("k")
    mean_price = F.try_divide(F.sum(F.col("price_usd") * k), F.sum(F.when(F.col("price_usd").isNotNull(), k)))
    return x.groupBy("country").agg(F.count_distinct("user_id").alias("active_buyers"),
                                    F.sum(k).cast("bigint").alias("total_purchases"),
                                    round_half_up(mean_price, 2).alias("avg_fragrance_price"))


COUNTRY_ACTIVITY_SQL = """
SELECT u.country, count(DISTINCT p.user_id) AS active_buyers, count(*) AS total_purchases,
  round(avg(f.price_usd), 2)::DOUBLE AS avg_fragrance_price
FROM (SELECT DISTINCT * FROM purchases) p JOIN users u USING (user_id) JOIN fragrances f USING (fragrance_id)
GROUP BY 1
"""


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: wish edges of users who have not bought it themselves."""
    t = Tables(spark, data_dir)
    open_w = wish_edges(t).join(t.purchase_feed.select("user_id", "fragrance_id"), ["user_id", "fragrance_id"],
                                "left_anti")
    per = open_w.groupBy("fragrance_id").agg(F.count("*").alias("users_wanting_it"))
    return t.fragrances.select("fragrance_id", "name", "price_usd").join(per, "fragrance_id")


UNMET_DEMAND_SQL = """
SELECT f.fragrance_id, f.name, f.price_usd, count(*) AS users_wanting_it
FROM wishlists w JOIN fragrances f USING (fragrance_id)
WHERE w.user_id IN (SELECT user_id FROM users)
  AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.user_id = w.user_id AND p.fragrance_id = w.fragrance_id)
GROUP BY 1, 2, 3
"""


def wishlist_churn(spark: SparkSession, data_dir: str, since: str = "2024-04-01") -> DataFrame:
    """Users with unbought wishes and no purchase on or after ``since``: count and products."""
    t = Tables(spark, data_dir)
    bought = purchase_edges(t)
    open_w = wish_edges(t).join(bought.select("user_id", "fragrance_id"), ["user_id", "fragrance_id"], "left_anti")
    recent = bought.filter(F.col("purchase_date") >= F.lit(since).cast("date")).select("user_id")
    x = open_w.join(recent, "user_id", "left_anti")
    return x.groupBy("user_id").agg(F.count("*").alias("open_wishes"),
                                    F.array_sort(F.collect_list("fragrance_id")).alias("products"))


WISHLIST_CHURN_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases WHERE user_id IN (SELECT user_id FROM users)
           AND fragrance_id IN (SELECT fragrance_id FROM fragrances))
SELECT w.user_id, count(*) AS open_wishes, list(w.fragrance_id ORDER BY w.fragrance_id) AS products
FROM wishlists w
WHERE w.user_id IN (SELECT user_id FROM users) AND w.fragrance_id IN (SELECT fragrance_id FROM fragrances)
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = w.user_id AND p.fragrance_id = w.fragrance_id)
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = w.user_id AND p.purchase_date >= DATE '2024-04-01')
GROUP BY 1
"""


def brands_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand pairs (by name order) bought by one user: one row per pair and user, with the purchase-pair paths."""
    t = Tables(spark, data_dir)
    made = t.fragrances.select("fragrance_id", "brand_id").join(t.brands.select("brand_id", "name"), "brand_id")
    per = purchase_edges(t).join(made, "fragrance_id").groupBy("user_id", "name").agg(F.count("*").alias("k"))
    pairs = group_pairs(per, "user_id", "name", carry=["k"])
    return pairs.select(F.col("a").alias("brand_a"), F.col("b").alias("brand_b"), "user_id",
                        (F.col("k_a") * F.col("k_b")).alias("purchase_pairs"))


BRANDS_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT x.user_id, x.purchase_id, b.name FROM purchases x JOIN fragrances f USING (fragrance_id)
           JOIN brands b USING (brand_id) WHERE x.user_id IN (SELECT user_id FROM users))
SELECT a.name AS brand_a, c.name AS brand_b, a.user_id, count(*) AS purchase_pairs
FROM p a JOIN p c ON a.user_id = c.user_id AND a.name < c.name GROUP BY 1, 2, 3
"""


def influence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who bought and rated: mean score, ratings, purchases and 0.4*A + 0.4*P + 0.2*R."""
    t = Tables(spark, data_dir)
    r = rating_edges(t).groupBy("user_id").agg(F.avg("score").alias("_a"), F.count("*").alias("ratings_given"))
    p = folded_purchase_edges(t).groupBy("user_id").agg(F.sum("k").cast("bigint").alias("collection_size"))
    x = r.join(p, "user_id")
    score = round_half_up(F.lit(0.4) * F.col("_a") + F.lit(0.4) * F.col("collection_size")
                          + F.lit(0.2) * F.col("ratings_given"), 2)
    return x.select("user_id", round_half_up("_a", 2).alias("avg_rating"), "ratings_given", "collection_size",
                    score.alias("influence_score"))


INFLUENCE_SCORE_SQL = """
WITH r AS (SELECT user_id, avg(score) AS a, count(*) AS n FROM ratings WHERE user_id IN (SELECT user_id FROM users)
           AND fragrance_id IN (SELECT fragrance_id FROM fragrances) GROUP BY 1),
p AS (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT * FROM purchases) WHERE user_id IN (SELECT user_id FROM users)
      AND fragrance_id IN (SELECT fragrance_id FROM fragrances) GROUP BY 1)
SELECT r.user_id, round(r.a, 2)::DOUBLE AS avg_rating, r.n AS ratings_given, p.n AS collection_size,
  round(0.4 * r.a + 0.4 * p.n + 0.2 * r.n, 2)::DOUBLE AS influence_score
FROM r JOIN p USING (user_id)
"""


def spending_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: cheapest, dearest and mean list price bought, purchases and a spending tier."""
    t = Tables(spark, data_dir)
    x = folded_purchase_edges(t).join(t.fragrances.select("fragrance_id", "price_usd"), "fragrance_id")
    k = F.col("k")
    g = x.groupBy("user_id").agg(
        F.min("price_usd").alias("cheapest_bought"), F.max("price_usd").alias("most_expensive_bought"),
        F.try_divide(F.sum(F.col("price_usd") * k), F.sum(F.when(F.col("price_usd").isNotNull(), k))).alias("_avg"),
        F.sum(k).cast("bigint").alias("total_purchases"))
    a = F.col("_avg")
    tier = ladder([(a > 300, "Ultra Premium"), (a > 150, "Premium"), (a > 80, "Mid Range")], "Entry")
    return g.select("user_id", "cheapest_bought", "most_expensive_bought", round_half_up(a, 2).alias("avg_price"),
                    "total_purchases", tier.alias("spending_tier"))


SPENDING_TIERS_SQL = """
WITH g AS (SELECT p.user_id, min(f.price_usd) AS lo, max(f.price_usd) AS hi, avg(f.price_usd) AS a, count(*) AS n
  FROM (SELECT DISTINCT * FROM purchases) p JOIN fragrances f USING (fragrance_id)
  WHERE p.user_id IN (SELECT user_id FROM users) GROUP BY 1)
SELECT user_id, lo AS cheapest_bought, hi AS most_expensive_bought, round(a, 2)::DOUBLE AS avg_price, n AS total_purchases,
  CASE WHEN a > 300 THEN 'Ultra Premium' WHEN a > 150 THEN 'Premium' WHEN a > 80 THEN 'Mid Range'
       ELSE 'Entry' END AS spending_tier
FROM g
"""


def same_brand_cross_sell(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """Unbought products of brands the user already bought: (user, owned product, candidate)."""
    t = Tables(spark, data_dir)
    made = t.fragrances.select("fragrance_id", "brand_id").join(t.brands.select("brand_id"), "brand_id", "left_semi")
    owned = purchase_edges(t, user_id).select("user_id", "fragrance_id").distinct().join(made, "fragrance_id")
    # a user's products of a brand, owned and met, are brought together once; the candidates arise beside them
    owned = store(owned, new_folder(spark, "cross-sell"))
    tasks = tasks_for_matches(owned, made, ["brand_id"])
    feed = t.purchase_feed if user_id is None else t.purchase_feed.filter(F.col("user_id") == user_id)
    met = feed.select("user_id", "fragrance_id").dropna().distinct().join(made, "fragrance_id")
    per_brand = owned.withColumn("owned", F.lit(True)).unionByName(met, allowMissingColumns=True).repartition(
        tasks, "user_id", "brand_id").groupBy("user_id", "brand_id").agg(
        F.collect_list(F.when(F.col("owned"), F.col("fragrance_id"))).alias("owned"), F.collect_set("fragrance_id").alias("met"))
    catalog = made.groupBy("brand_id").agg(F.collect_list("fragrance_id").alias("made"))
    new = F.filter("made", lambda c: ~F.array_contains("met", c))
    return join_small(per_brand, catalog, ["brand_id"]).select(
        "user_id", "brand_id", "owned", F.explode(new).alias("candidate_id")).select(
        "user_id", "brand_id", F.explode("owned").alias("owned_id"), "candidate_id")


SAME_BRAND_CROSS_SELL_SQL = """
WITH made AS (SELECT fragrance_id, brand_id FROM fragrances WHERE brand_id IN (SELECT brand_id FROM brands)),
o AS (SELECT DISTINCT p.user_id, p.fragrance_id, m.brand_id FROM purchases p JOIN made m USING (fragrance_id)
      WHERE p.user_id IN (SELECT user_id FROM users))
SELECT o.user_id, o.brand_id, o.fragrance_id AS owned_id, c.fragrance_id AS candidate_id
FROM o JOIN made c ON c.brand_id = o.brand_id AND c.fragrance_id <> o.fragrance_id
WHERE NOT EXISTS (SELECT 1 FROM purchases q WHERE q.user_id = o.user_id AND q.fragrance_id = c.fragrance_id)
"""


def country_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and rating count per (rater country, product)."""
    t = Tables(spark, data_dir)
    x = rating_edges(t).join(t.users.select("user_id", "country"), "user_id")
    return x.groupBy("country", "fragrance_id").agg(round_half_up(F.avg("score"), 2).alias("avg_rating"),
                                                    F.count("*").alias("rating_count"))


COUNTRY_RATINGS_SQL = """
SELECT u.country, r.fragrance_id, round(avg(r.score), 2)::DOUBLE AS avg_rating, count(*) AS rating_count
FROM ratings r JOIN users u USING (user_id) WHERE r.fragrance_id IN (SELECT fragrance_id FROM fragrances)
GROUP BY 1, 2
"""


def country_note_families(spark: SparkSession, data_dir: str, min_score: int = 8) -> DataFrame:
    """Per (rater country, note family): high-rating-to-note paths and the loved products."""
    t = Tables(spark, data_dir)
    loved = rating_edges(t).filter(F.col("score") >= min_score).join(t.users.select("user_id", "country"), "user_id")
    per_rating = loved.groupBy("country", "fragrance_id").agg(F.count("*").alias("_r"))
    notes = t.note_map.join(t.notes.select("note_id", "family"), "note_id").groupBy("fragrance_id", "family").agg(
        F.count("*").alias("_m"))
    x = per_rating.join(notes, "fragrance_id")
    return x.groupBy("country", F.col("family").alias("note_family")).agg(
        F.sum(F.col("_r") * F.col("_m")).cast("bigint").alias("high_ratings"),
        F.array_sort(F.collect_set("fragrance_id")).alias("products"))


COUNTRY_NOTE_FAMILIES_SQL = """
SELECT u.country, n.family AS note_family, count(*) AS high_ratings, list(DISTINCT r.fragrance_id ORDER BY r.fragrance_id) AS products
FROM ratings r JOIN users u USING (user_id) JOIN fragrance_note_map m ON m.fragrance_id = r.fragrance_id
JOIN notes n ON n.note_id = m.note_id
WHERE r.score >= 8 AND r.fragrance_id IN (SELECT fragrance_id FROM fragrances) GROUP BY 1, 2
"""


def _count_by_user(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("user_id")).agg(F.count("*").alias(name))


def user_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing purchase, rating, wish and taste edges of each user, and the total."""
    t = Tables(spark, data_dir)
    users = t.users.select("user_id")
    taste = t.graph_links.filter(F.col("kind") == "SIMILAR_TASTE").join(
        users.withColumnRenamed("user_id", "dst_user_id"), "dst_user_id", "left_semi")
    x = users
    purchases = folded_purchase_edges(t).groupBy("user_id").agg(F.sum("k").cast("bigint").alias("purchases"))
    for part in (purchases,
                 _count_by_user(rating_edges(t), "user_id", "ratings"),
                 _count_by_user(wish_edges(t), "user_id", "wishes"),
                 _count_by_user(taste, "src_user_id", "similar_taste")):
        x = x.join(part, "user_id", "left")
    cols = ["purchases", "ratings", "wishes", "similar_taste"]
    x = x.select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
    total: Column = F.lit(0)
    for c in cols:
        total = total + F.col(c)
    return x.withColumn("total", total)


USER_DEGREE_SQL = """
WITH k AS (SELECT fragrance_id FROM fragrances), v AS (SELECT user_id FROM users),
p AS (SELECT user_id, count(*) AS n FROM (SELECT DISTINCT * FROM purchases) WHERE fragrance_id IN (SELECT * FROM k) GROUP BY 1),
r AS (SELECT user_id, count(*) AS n FROM ratings WHERE fragrance_id IN (SELECT * FROM k) GROUP BY 1),
w AS (SELECT user_id, count(*) AS n FROM wishlists WHERE fragrance_id IN (SELECT * FROM k) GROUP BY 1),
s AS (SELECT src_user_id AS user_id, count(*) AS n FROM graph_links WHERE kind = 'SIMILAR_TASTE'
      AND dst_user_id IN (SELECT * FROM v) GROUP BY 1)
SELECT u.user_id, coalesce(p.n, 0) AS purchases, coalesce(r.n, 0) AS ratings, coalesce(w.n, 0) AS wishes,
  coalesce(s.n, 0) AS similar_taste, coalesce(p.n, 0) + coalesce(r.n, 0) + coalesce(w.n, 0) + coalesce(s.n, 0) AS total
FROM users u LEFT JOIN p USING (user_id) LEFT JOIN r USING (user_id) LEFT JOIN w USING (user_id) LEFT JOIN s USING (user_id)
"""


def network_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and the number of purchase, rating, wish, similarity and taste edges."""
    from sillage.plans.graph import graph_edges

    t = Tables(spark, data_dir)
    users = t.users.agg(F.lit("users").alias("metric"), F.count("*").alias("value"))
    names = {"PURCHASED": "purchase_edges", "RATED": "rating_edges", "WISHLISTED": "wish_edges",
             "SIMILAR_TO": "similarity_edges", "SIMILAR_TASTE": "taste_edges"}
    every = spark.createDataFrame(list(names.items()), "edge_type string, metric string")
    counts = graph_edges(t).filter(F.col("edge_type").isin(list(names))).groupBy("edge_type").agg(
        F.count("*").alias("value"))
    edges = every.join(counts, "edge_type", "left").select("metric", F.coalesce("value", F.lit(0)).alias("value"))
    return users.unionByName(edges)


def _network_health_sql() -> str:
    from sillage.plans.graph import _EDGES_SQL, _KNOWN_CTE

    return "WITH" + _KNOWN_CTE + ", e AS (" + _EDGES_SQL + """)
SELECT 'users' AS metric, count(*) AS value FROM users
UNION ALL SELECT t.metric, count(e.edge_type) FROM (VALUES ('PURCHASED', 'purchase_edges'), ('RATED', 'rating_edges'),
  ('WISHLISTED', 'wish_edges'), ('SIMILAR_TO', 'similarity_edges'), ('SIMILAR_TASTE', 'taste_edges')) t(edge_type, metric)
  LEFT JOIN e ON e.edge_type = t.edge_type GROUP BY t.metric
"""


NETWORK_HEALTH_SQL = _network_health_sql()
