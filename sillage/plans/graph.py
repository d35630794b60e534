"""The shop as a property graph: nodes, typed edges, traversals and graph reports.

Nodes are users, fragrances, notes and brands keyed by their ids.  Edges
come from the fact tables (PURCHASED, RATED, WISHLISTED), the catalog
(HAS_NOTE, MADE_BY) and the hand-entered links (SIMILAR_TO,
SIMILAR_TASTE).  The graph is kept as two tables (nodes and edges) and every
traversal is a join: a pattern of k hops is k joins on node keys, a
breadth-first search is one join per level against the edge table.

Hot nodes (a reseller with a tenth of all purchases, a best-selling product)
are the rule, not the exception.  Traversals therefore fold parallel edges
to counts before expanding, build pair patterns with the salted pair
operator, and leave the remaining skew to adaptive query execution, which
splits skewed join partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.functions.columns import round_half_up
from sillage.operators.joins import join_small
from sillage.operators.common_groups import common_groups
from sillage.operators.pairs import pair_totals
from sillage.operators.reach import members_reached
from sillage.operators.unseen import score_unseen, unseen_of_neighbours
from sillage.sources.tables import Tables
from sillage.sources.workspace import ensure_checkpoint_dir, new_folder, read_or_empty

EDGE_TYPES = ["PURCHASED", "RATED", "WISHLISTED", "HAS_NOTE", "MADE_BY", "SIMILAR_TO", "SIMILAR_TASTE"]
NODE_LABELS = ["User", "Fragrance", "Brand", "Note"]
# Label of the source and the target node of each edge type.
EDGE_ENDS = {
    "PURCHASED": ("User", "Fragrance"),
    "RATED": ("User", "Fragrance"),
    "WISHLISTED": ("User", "Fragrance"),
    "HAS_NOTE": ("Fragrance", "Note"),
    "MADE_BY": ("Fragrance", "Brand"),
    "SIMILAR_TO": ("Fragrance", "Fragrance"),
    "SIMILAR_TASTE": ("User", "User"),
}


def _ids(df: DataFrame, col: str, name: str) -> DataFrame:
    return df.select(F.col(col).alias(name)).filter(F.col(name).isNotNull())


def _both_known(rows: DataFrame, src: str, dst: str, src_nodes: DataFrame, dst_nodes: DataFrame) -> DataFrame:
    """Rows whose two ends exist as nodes (semi-joins keep each row once)."""
    return rows.join(_ids(src_nodes, "id", src), src, "left_semi").join(_ids(dst_nodes, "id", dst), dst, "left_semi")


def graph_nodes(t: Tables) -> DataFrame:
    """(label, node_id) for every user, fragrance, brand and note."""
    parts = [t.users.select(F.lit("User").alias("label"), F.col("user_id").alias("node_id")),
             t.fragrances.select(F.lit("Fragrance").alias("label"), F.col("fragrance_id").alias("node_id")),
             t.brands.select(F.lit("Brand").alias("label"), F.col("brand_id").alias("node_id")),
             t.notes.select(F.lit("Note").alias("label"), F.col("note_id").alias("node_id"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("node_id").isNotNull())


def _label_ids(t: Tables) -> dict[str, DataFrame]:
    return {"User": t.users.select(F.col("user_id").alias("id")),
            "Fragrance": t.fragrances.select(F.col("fragrance_id").alias("id")),
            "Brand": t.brands.select(F.col("brand_id").alias("id")),
            "Note": t.notes.select(F.col("note_id").alias("id"))}


def graph_edges(t: Tables) -> DataFrame:
    """(edge_type, edge_id, src_id, dst_id): one row per edge whose two ends exist."""
    nodes = _label_ids(t)
    links = t.graph_links
    sources = {
        "PURCHASED": t.purchases.select(F.col("purchase_id").alias("edge_id"), F.col("user_id").alias("src_id"),
                                        F.col("fragrance_id").alias("dst_id")),
        "RATED": t.ratings.select(F.col("rating_id").alias("edge_id"), F.col("user_id").alias("src_id"),
                                  F.col("fragrance_id").alias("dst_id")),
        "WISHLISTED": t.wishlists.select(F.col("wishlist_id").alias("edge_id"), F.col("user_id").alias("src_id"),
                                         F.col("fragrance_id").alias("dst_id")),
        "HAS_NOTE": t.note_map.select(F.col("map_id").alias("edge_id"), F.col("fragrance_id").alias("src_id"),
                                      F.col("note_id").alias("dst_id")),
        "MADE_BY": t.fragrances.select(F.col("fragrance_id").alias("edge_id"), F.col("fragrance_id").alias("src_id"),
                                       F.col("brand_id").alias("dst_id")),
        "SIMILAR_TO": links.filter(F.col("kind") == "SIMILAR_TO").select(
            F.col("link_id").alias("edge_id"), F.col("src_fragrance_id").alias("src_id"),
            F.col("dst_fragrance_id").alias("dst_id")),
        "SIMILAR_TASTE": links.filter(F.col("kind") == "SIMILAR_TASTE").select(
            F.col("link_id").alias("edge_id"), F.col("src_user_id").alias("src_id"),
            F.col("dst_user_id").alias("dst_id")),
    }
    out = None
    for etype in EDGE_TYPES:
        s_label, d_label = EDGE_ENDS[etype]
        part = _both_known(sources[etype], "src_id", "dst_id", nodes[s_label], nodes[d_label]).select(
            F.lit(etype).alias("edge_type"), "edge_id", "src_id", "dst_id")
        out = part if out is None else out.unionByName(part)
    return out


def build_product_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the whole graph: write node tables per label and edge tables per type.

    Edges with a missing end are dropped.  The tables are written under
    ``out_dir`` (a new folder in the shared workspace by default) as
    ``nodes/label=<Label>`` and ``edges/edge_type=<TYPE>``; the edge list is
    returned as read back from what was written.
    """
    t = Tables(spark, data_dir)
    root = new_folder(spark, "graph", out_dir)
    graph_nodes(t).write.mode("overwrite").partitionBy("label").parquet(f"{root}/nodes")
    graph_edges(t).write.mode("overwrite").partitionBy("edge_type").parquet(f"{root}/edges")
    edges = read_or_empty(spark, f"{root}/edges", "edge_id bigint, src_id bigint, dst_id bigint, edge_type string")
    return edges.select("edge_type", "edge_id", "src_id", "dst_id")


_KNOWN_CTE = """
u AS (SELECT user_id AS id FROM users), f AS (SELECT fragrance_id AS id FROM fragrances),
b AS (SELECT brand_id AS id FROM brands), n AS (SELECT note_id AS id FROM notes)
"""

_EDGES_SQL = """
SELECT 'PURCHASED' AS edge_type, purchase_id AS edge_id, user_id AS src_id, fragrance_id AS dst_id
FROM (SELECT DISTINCT * FROM purchases) WHERE user_id IN (SELECT id FROM u) AND fragrance_id IN (SELECT id FROM f)
UNION ALL SELECT 'RATED', rating_id, user_id, fragrance_id FROM ratings
  WHERE user_id IN (SELECT id FROM u) AND fragrance_id IN (SELECT id FROM f)
UNION ALL SELECT 'WISHLISTED', wishlist_id, user_id, fragrance_id FROM wishlists
  WHERE user_id IN (SELECT id FROM u) AND fragrance_id IN (SELECT id FROM f)
UNION ALL SELECT 'HAS_NOTE', map_id, fragrance_id, note_id FROM fragrance_note_map
  WHERE fragrance_id IN (SELECT id FROM f) AND note_id IN (SELECT id FROM n)
UNION ALL SELECT 'MADE_BY', fragrance_id, fragrance_id, brand_id FROM fragrances WHERE brand_id IN (SELECT id FROM b)
UNION ALL SELECT 'SIMILAR_TO', link_id, src_fragrance_id, dst_fragrance_id FROM graph_links
  WHERE kind = 'SIMILAR_TO' AND src_fragrance_id IN (SELECT id FROM f) AND dst_fragrance_id IN (SELECT id FROM f)
UNION ALL SELECT 'SIMILAR_TASTE', link_id, src_user_id, dst_user_id FROM graph_links
  WHERE kind = 'SIMILAR_TASTE' AND src_user_id IN (SELECT id FROM u) AND dst_user_id IN (SELECT id FROM u)
"""

BUILD_PRODUCT_GRAPH_SQL = "WITH" + _KNOWN_CTE + _EDGES_SQL


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node count per label and edge count per type."""
    t = Tables(spark, data_dir)
    nodes = graph_nodes(t).groupBy(F.col("label").alias("item")).agg(F.count("*").alias("n"))
    edges = graph_edges(t).groupBy(F.col("edge_type").alias("item")).agg(F.count("*").alias("n"))
    every = t.spark.createDataFrame([(x,) for x in NODE_LABELS + EDGE_TYPES], "item string")
    return every.join(nodes.unionByName(edges), "item", "left").select(
        "item", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


GRAPH_COUNTS_SQL = "WITH" + _KNOWN_CTE + """,
e AS (""" + _EDGES_SQL + """)
SELECT 'User' AS item, count(*) AS n FROM u WHERE id IS NOT NULL
UNION ALL SELECT 'Fragrance', count(*) FROM f WHERE id IS NOT NULL
UNION ALL SELECT 'Brand', count(*) FROM b WHERE id IS NOT NULL
UNION ALL SELECT 'Note', count(*) FROM n WHERE id IS NOT NULL
UNION ALL SELECT t.x, count(e.edge_type) FROM (VALUES ('PURCHASED'), ('RATED'), ('WISHLISTED'), ('HAS_NOTE'), ('MADE_BY'),
  ('SIMILAR_TO'), ('SIMILAR_TASTE')) t(x) LEFT JOIN e ON e.edge_type = t.x GROUP BY t.x
"""


# ---------------------------------------------------------------- recommendations


def _taste_links(t: Tables, known: bool) -> DataFrame:
    links = t.graph_links.filter((F.col("kind") == "SIMILAR_TASTE") & F.col("src_user_id").isNotNull()
                                 & F.col("dst_user_id").isNotNull()).select(
        "link_id", F.col("src_user_id").alias("user_id"), F.col("dst_user_id").alias("neighbour_id"))
    if known:
        users = t.users.select("user_id")
        links = links.join(users, "user_id", "left_semi").join(
            users.withColumnRenamed("user_id", "neighbour_id"), "neighbour_id", "left_semi")
    return links


def _owned(purchases: DataFrame) -> DataFrame:
    """Distinct (user, product) pairs bought."""
    return purchases.filter(F.col("user_id").isNotNull()).select("user_id", "fragrance_id").distinct()


def collaborative_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products a taste neighbour bought that the user neither bought nor rated."""
    t = Tables(spark, data_dir)
    bought = _both_known(t.purchases, "user_id", "fragrance_id", t.users.select(F.col("user_id").alias("id")),
                         t.fragrances.select(F.col("fragrance_id").alias("id")))
    owned = _owned(bought)
    links = _taste_links(t, known=True).select("user_id", "neighbour_id").distinct()
    seen = t.purchase_feed.select("user_id", "fragrance_id").unionByName(t.ratings.select("user_id", "fragrance_id"))
    return unseen_of_neighbours(links, owned, seen)


COLLABORATIVE_RECOMMENDATIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT DISTINCT l.src_user_id AS user_id, p.fragrance_id, l.dst_user_id AS neighbour_id
FROM graph_links l JOIN p ON p.user_id = l.dst_user_id
WHERE l.kind = 'SIMILAR_TASTE' AND l.src_user_id IN (SELECT user_id FROM users)
  AND l.dst_user_id IN (SELECT user_id FROM users) AND p.fragrance_id IN (SELECT fragrance_id FROM fragrances)
  AND NOT EXISTS (SELECT 1 FROM p q WHERE q.user_id = l.src_user_id AND q.fragrance_id = p.fragrance_id)
  AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = l.src_user_id AND r.fragrance_id = p.fragrance_id)
"""


def note_path_recommendations(spark: SparkSession, data_dir: str, min_score: int = 8) -> DataFrame:
    """Unbought, unrated products reached from loved products through shared notes.

    n_paths counts (loved rating, note row of the loved product, note row of
    the candidate) paths.  Paths are counted by multiplying folded counts:
    loved ratings per (user, product), note rows per (product, note), so the
    pattern is never expanded row by row.  A candidate the user rated is
    excluded anyway, so paths through the candidate itself never count.
    """
    t = Tables(spark, data_dir)
    nm = t.note_map.filter(F.col("note_id").isNotNull()).join(t.fragrances.select("fragrance_id"), "fragrance_id",
                                                              "left_semi")
    m = nm.groupBy("fragrance_id", "note_id").agg(F.count("*").alias("_m"))
    loved = t.ratings.filter(F.col("score") >= min_score).groupBy("user_id", "fragrance_id").agg(
        F.count("*").alias("_r"))
    per_note = join_small(loved, m, ["fragrance_id"]).groupBy("user_id", "note_id").agg(
        F.sum(F.col("_r") * F.col("_m")).alias("_w"))
    seen = t.purchase_feed.select("user_id", "fragrance_id").unionByName(t.ratings.select("user_id", "fragrance_id"))
    return score_unseen(per_note, m, "note_id", seen, F.sum(F.col("_w") * F.col("_m")).cast("bigint").alias("n_paths"))


NOTE_PATH_RECOMMENDATIONS_SQL = """
WITH m AS (SELECT * FROM fragrance_note_map WHERE note_id IS NOT NULL AND fragrance_id IN (SELECT fragrance_id FROM fragrances))
SELECT r.user_id, c.fragrance_id, count(*) AS n_paths
FROM ratings r JOIN m a ON a.fragrance_id = r.fragrance_id JOIN m c ON c.note_id = a.note_id
WHERE r.score >= 8 AND c.fragrance_id <> r.fragrance_id
  AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.user_id = r.user_id AND p.fragrance_id = c.fragrance_id)
  AND NOT EXISTS (SELECT 1 FROM ratings q WHERE q.user_id = r.user_id AND q.fragrance_id = c.fragrance_id)
GROUP BY 1, 2
"""


def similar_product_recommendations(spark: SparkSession, data_dir: str, score: int = 9) -> DataFrame:
    """Similarity links out of products the user scored exactly ``score``, to products not bought."""
    t = Tables(spark, data_dir)
    liked = t.ratings.filter(F.col("score") == score).select("user_id", F.col("fragrance_id").alias("src")).distinct()
    links = t.graph_links.filter(F.col("kind") == "SIMILAR_TO").select(
        "link_id", F.col("src_fragrance_id").alias("src"), F.col("dst_fragrance_id").alias("fragrance_id"),
        "reason", F.col("score").alias("similarity"))
    cand = liked.join(links, "src")
    return cand.join(_owned(t.purchases), ["user_id", "fragrance_id"], "left_anti").select(
        "user_id", "link_id", "fragrance_id", "reason", "similarity")


SIMILAR_PRODUCT_RECOMMENDATIONS_SQL = """
SELECT DISTINCT r.user_id, l.link_id, l.dst_fragrance_id AS fragrance_id, l.reason, l.score AS similarity
FROM ratings r JOIN graph_links l ON l.kind = 'SIMILAR_TO' AND l.src_fragrance_id = r.fragrance_id
WHERE r.score = 9 AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.user_id = r.user_id AND p.fragrance_id = l.dst_fragrance_id)
"""


def similarity_reach(links: DataFrame, hops: int) -> DataFrame:
    """(src, dst) pairs joined by 1..hops directed SIMILAR_TO links.

    Reachability is over the catalog only (links are product to product), so
    each level is a distinct-pair join over a catalog-sized table.
    """
    step = links.filter((F.col("kind") == "SIMILAR_TO") & F.col("src_fragrance_id").isNotNull()
                        & F.col("dst_fragrance_id").isNotNull()).select(
        F.col("src_fragrance_id").alias("src"), F.col("dst_fragrance_id").alias("dst")).distinct()
    reach, frontier = step, step
    for _ in range(hops - 1):
        frontier = frontier.withColumnRenamed("dst", "mid").join(
            step.withColumnRenamed("src", "mid"), "mid").select("src", "dst").distinct()
        reach = reach.unionByName(frontier)
    return reach.distinct()


def discover_within_hops(spark: SparkSession, data_dir: str, hops: int = 2) -> DataFrame:
    """Unbought products within ``hops`` similarity steps of anything the user bought."""
    t = Tables(spark, data_dir)
    owned = _owned(t.purchases)
    reach = similarity_reach(t.graph_links, hops)
    found = owned.withColumnRenamed("fragrance_id", "src").join(reach, "src").select(
        "user_id", F.col("dst").alias("fragrance_id")).distinct()
    return found.join(owned, ["user_id", "fragrance_id"], "left_anti")


DISCOVER_WITHIN_HOPS_SQL = """
WITH s AS (SELECT DISTINCT src_fragrance_id AS a, dst_fragrance_id AS b FROM graph_links
           WHERE kind = 'SIMILAR_TO' AND src_fragrance_id IS NOT NULL AND dst_fragrance_id IS NOT NULL),
r AS (SELECT a, b FROM s UNION SELECT s1.a, s2.b FROM s s1 JOIN s s2 ON s1.b = s2.a),
o AS (SELECT DISTINCT user_id, fragrance_id FROM purchases WHERE user_id IS NOT NULL)
SELECT DISTINCT o.user_id, r.b AS fragrance_id FROM o JOIN r ON r.a = o.fragrance_id
WHERE NOT EXISTS (SELECT 1 FROM o q WHERE q.user_id = o.user_id AND q.fragrance_id = r.b)
"""


def friend_nudges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wished, unbought products that a taste neighbour owns."""
    t = Tables(spark, data_dir)
    wished = t.wishlists.select("user_id", "fragrance_id").distinct()
    owned = _owned(t.purchases)
    open_wishes = wished.join(owned, ["user_id", "fragrance_id"], "left_anti")
    links = _taste_links(t, known=False).select("user_id", "neighbour_id").distinct()
    x = open_wishes.join(links, "user_id").join(
        owned.withColumnRenamed("user_id", "neighbour_id"), ["neighbour_id", "fragrance_id"], "left_semi")
    return x.select("user_id", "fragrance_id", "neighbour_id")


FRIEND_NUDGES_SQL = """
SELECT DISTINCT w.user_id, w.fragrance_id, l.dst_user_id AS neighbour_id
FROM wishlists w JOIN graph_links l ON l.kind = 'SIMILAR_TASTE' AND l.src_user_id = w.user_id
JOIN purchases p ON p.user_id = l.dst_user_id AND p.fragrance_id = w.fragrance_id
WHERE NOT EXISTS (SELECT 1 FROM purchases q WHERE q.user_id = w.user_id AND q.fragrance_id = w.fragrance_id)
"""


# ---------------------------------------------------------------- pattern reports


def product_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known buyers, raters and wishers per catalog product."""
    t = Tables(spark, data_dir)
    users = t.users.select("user_id")

    def distinct_users(df: DataFrame, name: str) -> DataFrame:
        return df.select("user_id", "fragrance_id").join(users, "user_id", "left_semi").groupBy(
            "fragrance_id").agg(F.count_distinct("user_id").alias(name))

    x = t.fragrances.select("fragrance_id")
    for df, name in ((t.purchases, "n_buyers"), (t.ratings, "n_raters"), (t.wishlists, "n_wishers")):
        x = x.join(distinct_users(df, name), "fragrance_id", "left")
    cols = ["n_buyers", "n_raters", "n_wishers"]
    x = x.select("fragrance_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
    return x.withColumn("total", F.col("n_buyers") + F.col("n_raters") + F.col("n_wishers"))


PRODUCT_ENGAGEMENT_SQL = """
WITH u AS (SELECT user_id FROM users),
b AS (SELECT fragrance_id, count(DISTINCT user_id) AS n FROM purchases WHERE user_id IN (SELECT user_id FROM u) GROUP BY 1),
r AS (SELECT fragrance_id, count(DISTINCT user_id) AS n FROM ratings WHERE user_id IN (SELECT user_id FROM u) GROUP BY 1),
w AS (SELECT fragrance_id, count(DISTINCT user_id) AS n FROM wishlists WHERE user_id IN (SELECT user_id FROM u) GROUP BY 1)
SELECT f.fragrance_id, coalesce(b.n, 0) AS n_buyers, coalesce(r.n, 0) AS n_raters, coalesce(w.n, 0) AS n_wishers,
  coalesce(b.n, 0) + coalesce(r.n, 0) + coalesce(w.n, 0) AS total
FROM fragrances f LEFT JOIN b USING (fragrance_id) LEFT JOIN r USING (fragrance_id) LEFT JOIN w USING (fragrance_id)
"""


def shared_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of users with a product in common, the products both bought."""
    pairs = common_groups(_owned(Tables(spark, data_dir).purchase_feed), "fragrance_id", "user_id")
    return pairs.select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), F.col("groups").alias("products"),
                        F.size("groups").cast("long").alias("n_products"))


SHARED_PURCHASES_SQL = """
WITH o AS (SELECT DISTINCT user_id, fragrance_id FROM purchases WHERE user_id IS NOT NULL)
SELECT x.user_id AS user_a, y.user_id AS user_b, list(x.fragrance_id ORDER BY x.fragrance_id) AS products,
  count(*) AS n_products
FROM o x JOIN o y ON x.fragrance_id = y.fragrance_id AND x.user_id < y.user_id GROUP BY 1, 2
"""


def _of_known(t: Tables, facts: DataFrame) -> DataFrame:
    """Facts whose user and product both exist."""
    return _both_known(facts, "user_id", "fragrance_id", t.users.select(F.col("user_id").alias("id")),
                       t.fragrances.select(F.col("fragrance_id").alias("id")))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought by one user, counted as (purchase, purchase) paths."""
    t = Tables(spark, data_dir)
    counts = _of_known(t, t.purchases).groupBy("user_id", "fragrance_id").agg(F.count("*").alias("k"))
    return pair_totals(counts, ["user_id"], "fragrance_id", [
        F.sum(F.col("k_a") * F.col("k_b")).alias("n_paths"), F.array_sort(F.collect_list("user_id")).alias("buyers")],
        carry=["k"]).withColumnsRenamed({"a": "product_a", "b": "product_b"})


BOUGHT_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases WHERE user_id IN (SELECT user_id FROM users)
  AND fragrance_id IN (SELECT fragrance_id FROM fragrances))
SELECT x.fragrance_id AS product_a, y.fragrance_id AS product_b, count(*) AS n_paths,
  list(DISTINCT x.user_id ORDER BY x.user_id) AS buyers
FROM p x JOIN p y ON x.user_id = y.user_id AND x.fragrance_id < y.fragrance_id GROUP BY 1, 2
"""


def influencers(spark: SparkSession, data_dir: str, min_score: int = 8) -> DataFrame:
    """Users whose highly rated products other users wish for.

    The wishers of a user's products are counted by combining the products'
    wishers, not by pairing every fan of a best-seller with every wisher.
    """
    t = Tables(spark, data_dir)
    loved = t.ratings.filter(F.col("score") >= min_score).select("user_id", "fragrance_id").dropna().distinct()
    wishes = t.wishlists.select("user_id", "fragrance_id").dropna().distinct()
    wishers = wishes.groupBy("fragrance_id").agg(F.count("*").alias("wishers"))
    own = F.coalesce("own", F.lit(0))
    wished = join_small(loved, wishers, ["fragrance_id"]).join(
        wishes.withColumn("own", F.lit(1)), ["user_id", "fragrance_id"], "left").filter(F.col("wishers") > own)
    products = wished.groupBy("user_id").agg(F.array_sort(F.collect_set("fragrance_id")).alias("products"),
                                             F.max(own).alias("own"))
    reached = members_reached(wished, wishes.withColumnRenamed("user_id", "wisher"), "user_id", "fragrance_id", "wisher")
    return products.join(reached, "user_id").select(
        "user_id", (F.col("n_members") - F.col("own")).alias("n_influenced"), "products")


INFLUENCERS_SQL = """
SELECT r.user_id, count(DISTINCT w.user_id) AS n_influenced, list(DISTINCT r.fragrance_id ORDER BY r.fragrance_id) AS products
FROM ratings r JOIN wishlists w ON w.fragrance_id = r.fragrance_id AND w.user_id <> r.user_id
WHERE r.score >= 8 GROUP BY r.user_id
"""


def _similar_links(t: Tables) -> DataFrame:
    """SIMILAR_TO links whose two ends are catalog products."""
    ids = t.fragrances.select(F.col("fragrance_id").alias("id"))
    links = t.graph_links.filter(F.col("kind") == "SIMILAR_TO").select(
        "link_id", F.col("src_fragrance_id").alias("src"), F.col("dst_fragrance_id").alias("dst"))
    return _both_known(links, "src", "dst", ids, ids)


def product_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming purchase, rating and wish edges and similarity links of each product."""
    t = Tables(spark, data_dir)

    def incoming(df: DataFrame, name: str) -> DataFrame:
        return _of_known(t, df).groupBy("fragrance_id").agg(F.count("*").alias(name))

    links = _similar_links(t)
    ends = links.select("link_id", F.explode(F.array_distinct(F.array("src", "dst"))).alias("fragrance_id"))
    sim = ends.groupBy("fragrance_id").agg(F.count("*").alias("similar"))
    x = t.fragrances.select("fragrance_id")
    for part in (incoming(t.purchases, "purchases"), incoming(t.ratings, "ratings"),
                 incoming(t.wishlists, "wishes"), sim):
        x = x.join(part, "fragrance_id", "left")
    cols = ["purchases", "ratings", "wishes", "similar"]
    x = x.select("fragrance_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
    return x.withColumn("total", F.col("purchases") + F.col("ratings") + F.col("wishes") + F.col("similar"))


PRODUCT_DEGREE_SQL = """
WITH p AS (SELECT fragrance_id, count(*) AS n FROM (SELECT DISTINCT * FROM purchases) WHERE user_id IN (SELECT user_id FROM users) GROUP BY 1),
r AS (SELECT fragrance_id, count(*) AS n FROM ratings WHERE user_id IN (SELECT user_id FROM users) GROUP BY 1),
w AS (SELECT fragrance_id, count(*) AS n FROM wishlists WHERE user_id IN (SELECT user_id FROM users) GROUP BY 1),
l AS (SELECT * FROM graph_links WHERE kind = 'SIMILAR_TO' AND src_fragrance_id IN (SELECT fragrance_id FROM fragrances)
      AND dst_fragrance_id IN (SELECT fragrance_id FROM fragrances)),
s AS (SELECT f.fragrance_id, count(*) AS n FROM fragrances f JOIN l ON l.src_fragrance_id = f.fragrance_id
        OR l.dst_fragrance_id = f.fragrance_id GROUP BY 1)
SELECT f.fragrance_id, coalesce(p.n, 0) AS purchases, coalesce(r.n, 0) AS ratings, coalesce(w.n, 0) AS wishes,
  coalesce(s.n, 0) AS similar, coalesce(p.n, 0) + coalesce(r.n, 0) + coalesce(w.n, 0) + coalesce(s.n, 0) AS total
FROM fragrances f LEFT JOIN p USING (fragrance_id) LEFT JOIN r USING (fragrance_id) LEFT JOIN w USING (fragrance_id)
  LEFT JOIN s USING (fragrance_id)
"""


def centrality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each product from its mean score, rating count and incoming similarity."""
    t = Tables(spark, data_dir)
    r = _of_known(t, t.ratings).groupBy("fragrance_id").agg(F.avg("score").alias("_a"), F.count("*").alias("_r"))
    links = _similar_links(t)
    ins = links.groupBy(F.col("dst").alias("fragrance_id")).agg(F.count("*").alias("in_similar"))
    outs = links.groupBy(F.col("src").alias("fragrance_id")).agg(F.count("*").alias("out_similar"))
    x = t.fragrances.select("fragrance_id").join(r, "fragrance_id", "left").join(ins, "fragrance_id", "left").join(
        outs, "fragrance_id", "left")
    a0, rr = F.coalesce("_a", F.lit(0.0)), F.coalesce("_r", F.lit(0))
    i, o = F.coalesce("in_similar", F.lit(0)).cast("bigint"), F.coalesce("out_similar", F.lit(0)).cast("bigint")
    score = round_half_up(F.lit(0.4) * a0 + F.lit(0.3) * rr + F.lit(0.3) * i, 3)
    return x.select("fragrance_id", score.alias("score"), i.alias("in_similar"), o.alias("out_similar"))


CENTRALITY_SCORE_SQL = """
WITH r AS (SELECT fragrance_id, avg(score) AS a, count(*) AS n FROM ratings WHERE user_id IN (SELECT user_id FROM users) GROUP BY 1),
l AS (SELECT * FROM graph_links WHERE kind = 'SIMILAR_TO' AND src_fragrance_id IN (SELECT fragrance_id FROM fragrances)
      AND dst_fragrance_id IN (SELECT fragrance_id FROM fragrances)),
i AS (SELECT dst_fragrance_id AS fragrance_id, count(*) AS n FROM l GROUP BY 1),
o AS (SELECT src_fragrance_id AS fragrance_id, count(*) AS n FROM l GROUP BY 1)
SELECT f.fragrance_id, round(0.4 * coalesce(r.a, 0) + 0.3 * coalesce(r.n, 0) + 0.3 * coalesce(i.n, 0), 3)::DOUBLE AS score,
  coalesce(i.n, 0) AS in_similar, coalesce(o.n, 0) AS out_similar
FROM fragrances f LEFT JOIN r USING (fragrance_id) LEFT JOIN i USING (fragrance_id) LEFT JOIN o USING (fragrance_id)
"""


def taste_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(taste link, product, purchase by one end, purchase by the other) where both ends bought it."""
    t = Tables(spark, data_dir)
    links = _taste_links(t, known=False)
    p = t.purchases.filter(F.col("user_id").isNotNull()).select("purchase_id", "user_id", "fragrance_id")
    x = links.join(p.withColumnRenamed("purchase_id", "src_purchase"), "user_id").join(
        p.select(F.col("user_id").alias("neighbour_id"), "fragrance_id",
                 F.col("purchase_id").alias("dst_purchase")), ["neighbour_id", "fragrance_id"])
    return x.select("link_id", "fragrance_id", "src_purchase", "dst_purchase")


TASTE_TRIANGLES_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases)
SELECT l.link_id, a.fragrance_id, a.purchase_id AS src_purchase, b.purchase_id AS dst_purchase
FROM graph_links l JOIN p a ON a.user_id = l.src_user_id JOIN p b ON b.user_id = l.dst_user_id AND b.fragrance_id = a.fragrance_id
WHERE l.kind = 'SIMILAR_TASTE'
"""


def bridge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose co-buyer pairs include pairs with no taste link either way.

    The unlinked pairs are all pairs minus the linked ones: n*(n-1)/2 from
    the buyer count, less the taste-linked user pairs that both bought the
    product.  Only linked pairs are ever materialised, never all co-buyers.
    """
    t = Tables(spark, data_dir)
    owned = _owned(t.purchases)
    buyers = owned.groupBy("fragrance_id").agg(F.count("*").alias("_n"))
    links = _taste_links(t, known=False).filter(F.col("user_id") != F.col("neighbour_id"))
    linked = links.select(F.least("user_id", "neighbour_id").alias("ua"),
                          F.greatest("user_id", "neighbour_id").alias("ub")).distinct()
    # of two linked users, the products of the one who has fewer are looked up among the other's
    sizes = owned.groupBy("user_id").agg(F.count("*").alias("n"))
    ends = linked.join(sizes.toDF("ua", "na"), "ua").join(sizes.toDF("ub", "nb"), "ub").select(
        F.when(F.col("na") < F.col("nb"), F.struct(F.col("ua").alias("few"), F.col("ub").alias("many"))).otherwise(
            F.struct(F.col("ub").alias("few"), F.col("ua").alias("many"))).alias("link")).select("link.*")
    both = ends.join(owned.toDF("few", "fragrance_id"), "few").select(F.col("many").alias("user_id"), "fragrance_id").join(
        owned, ["user_id", "fragrance_id"])
    n_linked = both.groupBy("fragrance_id").agg(F.count("*").alias("_l"))
    n = F.col("_n")
    x = buyers.join(n_linked, "fragrance_id", "left").select(
        "fragrance_id", (n * (n - 1) / 2 - F.coalesce("_l", F.lit(0))).cast("bigint").alias("n_pairs"))
    return x.filter(F.col("n_pairs") > 0)


BRIDGE_PRODUCTS_SQL = """
WITH o AS (SELECT DISTINCT user_id, fragrance_id FROM purchases WHERE user_id IS NOT NULL)
SELECT x.fragrance_id, count(*) AS n_pairs
FROM o x JOIN o y ON x.fragrance_id = y.fragrance_id AND x.user_id < y.user_id
WHERE NOT EXISTS (SELECT 1 FROM graph_links l WHERE l.kind = 'SIMILAR_TASTE' AND
  ((l.src_user_id = x.user_id AND l.dst_user_id = y.user_id) OR (l.src_user_id = y.user_id AND l.dst_user_id = x.user_id)))
GROUP BY 1
"""


def bridge_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes on two or more products, with how many product pairs they connect."""
    nm = Tables(spark, data_dir).note_map.filter(F.col("note_id").isNotNull())
    x = nm.groupBy("note_id").agg(F.count_distinct("fragrance_id").alias("n_products"))
    n = F.col("n_products")
    return x.filter(n >= 2).select("note_id", "n_products", (n * (n - 1) / 2).cast("bigint").alias("n_pairs"))


BRIDGE_NOTES_SQL = """
SELECT note_id, count(DISTINCT fragrance_id) AS n_products,
  (count(DISTINCT fragrance_id) * (count(DISTINCT fragrance_id) - 1) / 2)::BIGINT AS n_pairs
FROM fragrance_note_map WHERE note_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT fragrance_id) >= 2
"""


# ---------------------------------------------------------------- shortest paths


def _undirected(edges: DataFrame) -> DataFrame:
    """Each edge in both directions as (from_label, from_id, to_label, to_id, edge_type, edge_id)."""
    ends = F.create_map(*[x for et, (s, d) in EDGE_ENDS.items() for x in (F.lit(et), F.array(F.lit(s), F.lit(d)))])
    e = edges.withColumn("_labels", ends[F.col("edge_type")])
    fwd = e.select(F.col("_labels")[0].alias("from_label"), F.col("src_id").alias("from_id"),
                   F.col("_labels")[1].alias("to_label"), F.col("dst_id").alias("to_id"), "edge_type", "edge_id")
    back = e.select(F.col("_labels")[1].alias("from_label"), F.col("dst_id").alias("from_id"),
                    F.col("_labels")[0].alias("to_label"), F.col("src_id").alias("to_id"), "edge_type", "edge_id")
    return fwd.unionByName(back)


def _default_pair(t: Tables, label: str) -> tuple[int | None, int | None]:
    """The lowest and highest id of ``label`` that has an edge (one small aggregate)."""
    ids = {"Fragrance": t.purchase_feed.select(F.col("fragrance_id").alias("id")),
           "User": t.purchase_feed.select(F.col("user_id").alias("id"))}[label]
    row = ids.join(_label_ids(t)[label], "id", "left_semi").agg(F.min("id"), F.max("id")).first()
    return row[0], row[1]


def _one_node(spark: SparkSession, node: tuple[str, int]) -> DataFrame:
    label, node_id = node
    return spark.range(1).select(F.lit(label).alias("label"), F.lit(node_id).cast("bigint").alias("id"))


def search_levels(adj: DataFrame, source: tuple[str, int], target: tuple[str, int],
                  max_hops: int | None = None) -> tuple[list[DataFrame], list[DataFrame]] | None:
    """Nodes by distance from ``source`` and from ``target``, until the two searches meet.

    Each step extends the side whose last level has fewer edges, so a hub on
    one side is only entered when the other side has grown as large.  The last
    levels of both lists share the nodes in the middle of all shortest paths.
    A level is a join of the one before with the edges; a neighbour of one
    level can only be in that level, the one before or the next, so no list of
    all visited nodes is kept.  None if no path of up to ``max_hops`` exists.
    """
    spark = adj.sparkSession
    ensure_checkpoint_dir(spark)
    node = ["label", "id"]
    sides = [[_one_node(spark, end).checkpoint()] for end in (source, target)]

    def edges_of(level: DataFrame) -> DataFrame:
        return adj.join(level.toDF("from_label", "from_id"), ["from_label", "from_id"], "left_semi")

    ahead = [edges_of(side[0]).count() for side in sides]
    while sides[0][-1].join(sides[1][-1], node, "left_semi").isEmpty():
        if max_hops is not None and len(sides[0]) + len(sides[1]) - 2 >= max_hops:
            return None
        k = 0 if ahead[0] <= ahead[1] else 1
        side = sides[k]
        level = edges_of(side[-1]).select(F.col("to_label").alias("label"), F.col("to_id").alias("id")).distinct()
        for known in side[-2:]:
            level = level.join(known, node, "left_anti")
        level = level.checkpoint()
        if level.isEmpty():
            return None
        side.append(level)
        ahead[k] = edges_of(level).count()
    return sides[0], sides[1]


def _path_steps(spark: SparkSession, data_dir: str, source: tuple[str, int | None], target: tuple[str, int | None],
                max_hops: int | None) -> tuple[tuple[str, int], list[DataFrame] | None]:
    """The source, and for each hop the edges on some shortest path (None: not connected)."""
    t = Tables(spark, data_dir)
    s_label, s_id = source
    d_label, d_id = target
    if s_id is None or d_id is None:
        s_id = _default_pair(t, s_label)[0] if s_id is None else s_id
        d_id = _default_pair(t, d_label)[1] if d_id is None else d_id
    ensure_checkpoint_dir(spark)
    adj = _undirected(graph_edges(t)).checkpoint(eager=True)
    levels = search_levels(adj, (s_label, s_id), (d_label, d_id), max_hops)
    return (s_label, s_id), levels and _path_edges(adj, *levels)


def _path_edges(adj: DataFrame, from_source: list[DataFrame], from_target: list[DataFrame]) -> list[DataFrame]:
    """For each hop the edges on some shortest path, walking from the middle back to the source and on to the target."""
    middle = from_source[-1].join(from_target[-1], ["label", "id"], "left_semi").checkpoint()

    def walk(levels: list[DataFrame], near: str, far: str) -> list[DataFrame]:
        """Edges from the middle (``near``) to ever lower levels (``far``)."""
        here, steps = middle, []
        for level in reversed(levels[:-1]):
            near_cols, far_cols = [f"{near}_label", f"{near}_id"], [f"{far}_label", f"{far}_id"]
            steps.append(adj.join(level.toDF(*far_cols), far_cols, "left_semi").join(
                here.toDF(*near_cols), near_cols, "left_semi").checkpoint())
            here = steps[-1].select(*far_cols).distinct()
        return steps

    return walk(from_source, "to", "from")[::-1] + walk(from_target, "from", "to")


_PATH_SCHEMA = ("path_id bigint, hops int, node_labels array<string>, node_ids array<bigint>, "
                "edge_types array<string>, edge_ids array<bigint>")


def _extend(paths: DataFrame, step: DataFrame) -> DataFrame:
    x = paths.join(step, (paths["_last_label"] == step["from_label"]) & (paths["_last_id"] == step["from_id"]))
    return x.select(F.concat("node_labels", F.array("to_label")).alias("node_labels"),
                    F.concat("node_ids", F.array("to_id")).alias("node_ids"),
                    F.concat("edge_types", F.array("edge_type")).alias("edge_types"),
                    F.concat("edge_ids", F.array("edge_id")).alias("edge_ids"),
                    F.col("to_label").alias("_last_label"), F.col("to_id").alias("_last_id"))


def _paths(spark: SparkSession, steps: list[DataFrame], source: tuple[str, int]) -> DataFrame:
    paths = spark.createDataFrame([source], "_last_label string, _last_id bigint").select(
        F.array("_last_label").alias("node_labels"), F.array("_last_id").alias("node_ids"),
        F.array().cast("array<string>").alias("edge_types"), F.array().cast("array<bigint>").alias("edge_ids"),
        "_last_label", "_last_id")
    for step in steps:
        paths = _extend(paths, step)
    return paths


def shortest_path(spark: SparkSession, data_dir: str, source: tuple[str, int | None] = ("Fragrance", None),
                  target: tuple[str, int | None] = ("Fragrance", None), max_hops: int | None = None) -> DataFrame:
    """One shortest path between two nodes over all edge types, ignoring direction.

    Nodes are (label, id).  By default the lowest and the highest product id
    that was ever bought.  The search goes level by level from both ends until
    they meet; the path then takes at each step the smallest (edge type, edge
    id) that leads toward the target.  No row when the two nodes are not
    connected.
    """
    src, steps = _path_steps(spark, data_dir, source, target, max_hops)
    if steps is None:
        return spark.createDataFrame([], _PATH_SCHEMA)
    # keep one edge per step: walking forward, the smallest edge that continues a shortest path
    chosen = []
    here = spark.createDataFrame([src], "from_label string, from_id bigint")
    for step in steps:
        pick = step.join(here, ["from_label", "from_id"], "left_semi").orderBy(
            "edge_type", "edge_id", "to_label", "to_id").limit(1).checkpoint(eager=True)
        chosen.append(pick)
        here = pick.select(F.col("to_label").alias("from_label"), F.col("to_id").alias("from_id"))
    out = _paths(spark, chosen, src)
    return out.select(F.lit(1).cast("bigint").alias("path_id"), F.lit(len(steps)).cast("int").alias("hops"),
                      "node_labels", "node_ids", "edge_types", "edge_ids")


def all_shortest_paths(spark: SparkSession, data_dir: str, source: tuple[str, int | None] = ("User", None),
                       target: tuple[str, int | None] = ("User", None), max_hops: int | None = None) -> DataFrame:
    """Every shortest path between two nodes; parallel edges give separate paths.

    After the search from both ends, only edges that lie on some shortest path
    are kept (walking out from where the searches met), so every partial path
    that is extended ends at the target: the work is proportional to the answer.
    By default the lowest and the highest id of a user who bought something.
    """
    src, steps = _path_steps(spark, data_dir, source, target, max_hops)
    if steps is None:
        return spark.createDataFrame([], _PATH_SCHEMA)
    paths = _paths(spark, steps, src)
    return paths.select(F.xxhash64("edge_types", "edge_ids").alias("path_id"), F.lit(len(steps)).cast("int").alias("hops"),
                        "node_labels", "node_ids", "edge_types", "edge_ids")


# ---------------------------------------------------------------- graph loading


def check_edge_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each end of every purchase edge exists, and whether the edge can load."""
    t = Tables(spark, data_dir)
    users = t.users.select("user_id").withColumn("user_ok", F.lit(True))
    prods = t.fragrances.select("fragrance_id").withColumn("product_ok", F.lit(True))
    x = t.purchases.select("purchase_id", "user_id", "fragrance_id").join(users, "user_id", "left").join(
        prods, "fragrance_id", "left")
    u, p = F.coalesce("user_ok", F.lit(False)), F.coalesce("product_ok", F.lit(False))
    return x.select("purchase_id", u.alias("user_ok"), p.alias("product_ok"),
                    F.when(u & p, "OK").otherwise("SKIP").alias("status"))


CHECK_EDGE_ENDPOINTS_SQL = """
SELECT purchase_id, user_id IN (SELECT user_id FROM users) IS TRUE AS user_ok,
  fragrance_id IN (SELECT fragrance_id FROM fragrances) IS TRUE AS product_ok,
  CASE WHEN user_id IN (SELECT user_id FROM users) AND fragrance_id IN (SELECT fragrance_id FROM fragrances)
       THEN 'OK' ELSE 'SKIP' END AS status
FROM (SELECT DISTINCT * FROM purchases)
"""


def plan_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incoming buyer id, whether loading it updates or creates a user node."""
    t = Tables(spark, data_dir)
    incoming = t.purchase_feed.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    x = incoming.join(t.users.select("user_id", "username", F.lit(True).alias("_known")), "user_id", "left")
    return x.select("user_id", F.when(F.col("_known"), "update").otherwise("create").alias("plan"), "username")


PLAN_IMPORT_SQL = """
SELECT i.user_id, CASE WHEN u.user_id IS NULL THEN 'create' ELSE 'update' END AS plan, u.username
FROM (SELECT DISTINCT user_id FROM purchases WHERE user_id IS NOT NULL) i LEFT JOIN users u USING (user_id)
"""


def incomplete_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and product nodes missing a key attribute."""
    t = Tables(spark, data_dir)
    u = t.users.filter(F.col("username").isNull() | F.col("country").isNull() | F.col("collector_level").isNull())
    f = t.fragrances.filter(F.col("name").isNull() | F.col("brand_id").isNull() | F.col("price_usd").isNull())
    return u.select(F.lit("User").alias("label"), F.col("user_id").alias("node_id")).unionByName(
        f.select(F.lit("Fragrance").alias("label"), F.col("fragrance_id").alias("node_id")))


INCOMPLETE_NODES_SQL = """
SELECT 'User' AS label, user_id AS node_id FROM users WHERE username IS NULL OR country IS NULL OR collector_level IS NULL
UNION ALL
SELECT 'Fragrance', fragrance_id FROM fragrances WHERE name IS NULL OR brand_id IS NULL OR price_usd IS NULL
"""


def duplicate_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase ids that arrive in more than one feed row, with their occurrence count."""
    feed = Tables(spark, data_dir).purchase_feed
    return feed.groupBy("purchase_id").agg(F.count("*").alias("occurrences")).filter(F.col("occurrences") > 1)


DUPLICATE_NODES_SQL = """
SELECT purchase_id, count(*) AS occurrences FROM purchases GROUP BY 1 HAVING count(*) > 1
"""
