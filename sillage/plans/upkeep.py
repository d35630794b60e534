"""Jobs that keep stored tables in order: current ratings with their history, the wishlist, and one account per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sillage.functions.columns import DEFAULT_AS_OF
from sillage.operators.joins import join_small
from sillage.plans import feed
from sillage.plans.loading import latest_version
from sillage.sources.tables import SCHEMAS, Tables, load_table, table_path
from sillage.sources.workspace import new_folder, read_or_empty

# ---------------------------------------------------------------- ratings

#: Pairs of user and product are dealt to so many partitions.  One task works out each, so take more for large tables.
RATING_BUCKETS = 16
_PAIR = "user_id bigint, fragrance_id bigint"
CURRENT_RATINGS = f"{_PAIR}, rating_id bigint, score int, review_text string, rated_at timestamp_ntz, n_ratings bigint, n_changes bigint"
SCORE_HISTORY = f"{_PAIR}, rating_id bigint, old_score int, new_score int, changed_at timestamp_ntz"


def ratings_with_failed_rules(ratings: DataFrame, users: DataFrame, fragrances: DataFrame) -> DataFrame:
    """Add ``failed_rules``: the names of the rules that a rating breaks (none: an empty list)."""
    known_u = users.select("user_id", F.lit(True).alias("_u"))
    known_f = fragrances.select("fragrance_id", F.lit(True).alias("_f"))
    rules = {"unknown_user": F.col("_u").isNull(), "unknown_product": F.col("_f").isNull(),
             "score_range": ~F.coalesce(F.col("score").between(1, 10), F.lit(False))}
    failed = F.array_compact(F.array(*(F.when(broken, F.lit(name)) for name, broken in rules.items())))
    return ratings.join(known_u, "user_id", "left").join(known_f, "fragrance_id", "left").select(
        *ratings.columns, failed.alias("failed_rules"))


def load_ratings(spark: SparkSession, portion: DataFrame, users: DataFrame, fragrances: DataFrame, store: str,
                 buckets: int = RATING_BUCKETS) -> DataFrame:
    """Add a portion of the rating feed to the tables under ``store``; the current ratings after it.

    ``versions`` keeps every accepted rating, ``quarantine`` every rejected one
    with its failed rules.  ``current`` (the last rating of each user and
    product) and ``history`` (the changes of score) are worked out anew from
    the versions for the partitions that the portion touches.  So portions may
    come late, in any order or twice, and a load that stopped halfway is
    finished by running it again.  A store keeps its number of ``buckets``.
    """
    bucket = F.pmod(F.xxhash64("user_id", "fragrance_id"), F.lit(buckets)).cast("int")
    flagged = ratings_with_failed_rules(portion.dropDuplicates(["rating_id"]), users, fragrances).withColumn("bucket", bucket)
    good, bad = flagged.filter(F.size("failed_rules") == 0).drop("failed_rules"), flagged.filter(F.size("failed_rules") > 0)
    schemas = {"versions": f"{SCHEMAS['ratings']}, bucket int",
               "quarantine": f"{SCHEMAS['ratings']}, failed_rules array<string>, bucket int"}
    for name, rows in (("quarantine", bad), ("versions", good)):
        known = read_or_empty(spark, f"{store}/{name}", schemas[name]).join(
            F.broadcast(rows.select("bucket").distinct()), "bucket", "left_semi")  # at most a row per bucket
        rows.join(known.select("rating_id"), "rating_id", "left_anti").repartition("bucket").write.mode("append").partitionBy(
            "bucket").parquet(f"{store}/{name}")

    # dealt by bucket once, so that neither the chains nor the tables need another shuffle
    versions = read_or_empty(spark, f"{store}/versions", schemas["versions"]).join(
        F.broadcast(good.select("bucket").distinct()), "bucket", "left_semi").repartition("bucket")
    pair = ["bucket", "user_id", "fragrance_id"]
    in_order = Window.partitionBy(*pair).orderBy("rated_at", "rating_id")
    chained = versions.withColumn("old_score", F.lag("score").over(in_order))
    changed = F.col("old_score") != F.col("score")
    last = F.max_by(F.struct("rating_id", "score", "review_text", "rated_at"), F.struct("rated_at", "rating_id"))
    current = chained.groupBy(*pair).agg(last.alias("last"), F.count("*").alias("n_ratings"), F.count_if(changed).alias("n_changes"))
    history = chained.filter(changed).select(
        *pair, "rating_id", "old_score", F.col("score").alias("new_score"), F.col("rated_at").alias("changed_at"))
    for name, rows in (("history", history), ("current", current.select(*pair, "last.*", "n_ratings", "n_changes"))):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{store}/{name}")
    return read_or_empty(spark, f"{store}/current", f"{CURRENT_RATINGS}, bucket int").drop("bucket")


def ingest_rating_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the rating feed into one current rating per user and product, with a history and a quarantine."""
    t = Tables(spark, data_dir)
    return load_ratings(spark, t.ratings, t.users, t.fragrances, new_folder(spark, "rating-store", out_dir))


INGEST_RATING_FEED_SQL = """
WITH v AS (SELECT *, lag(score) OVER w AS old, row_number() OVER (PARTITION BY user_id, fragrance_id
    ORDER BY rated_at DESC, rating_id DESC) AS k
  FROM ratings WHERE user_id IN (SELECT user_id FROM users) AND fragrance_id IN (SELECT fragrance_id FROM fragrances)
    AND score BETWEEN 1 AND 10 WINDOW w AS (PARTITION BY user_id, fragrance_id ORDER BY rated_at, rating_id)),
n AS (SELECT user_id, fragrance_id, count(*) AS n_ratings, count(*) FILTER (WHERE old <> score) AS n_changes FROM v GROUP BY 1, 2)
SELECT user_id, fragrance_id, rating_id, score, review_text, rated_at, n_ratings, n_changes
FROM v JOIN n USING (user_id, fragrance_id) WHERE k = 1
"""

# ---------------------------------------------------------------- wishlist


def remove_fulfilled_wishes(spark: SparkSession, wishlists: DataFrame, purchases: DataFrame, table_dir: str) -> DataFrame:
    """Write the wishes that no purchase fulfilled as the wishlist's next version, and return them.

    A purchase fulfils the wishes of its user for its product that stood when
    it arrived (``loaded_at``).  Only the last arrival matters, so purchases
    may come in portions, each applied to the version before it.
    """
    arrived = purchases.filter("user_id IS NOT NULL").groupBy("user_id", "fragrance_id").agg(F.max("loaded_at").alias("arrived"))
    left = wishlists.join(arrived, ["user_id", "fragrance_id"], "left").filter(
        F.coalesce(F.col("arrived") < F.col("added_at"), F.lit(True))).select(*wishlists.columns)
    path = f"{table_dir}/version={latest_version(spark, table_dir) + 1}"
    left.write.mode("overwrite").parquet(path)
    return spark.read.schema(wishlists.schema).parquet(path)


def clean_wishlist(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The wishlist without the wishes that an accepted purchase fulfilled."""
    t = Tables(spark, data_dir)
    bought = feed.accepted(feed.with_failed_rules(t.purchases, t.users, t.fragrances, as_of))
    return remove_fulfilled_wishes(spark, t.wishlists, bought, new_folder(spark, "wishlist", out_dir))


CLEAN_WISHLIST_SQL = """
SELECT * FROM wishlists w WHERE NOT EXISTS (SELECT 1 FROM purchases p
  WHERE p.user_id = w.user_id AND p.fragrance_id = w.fragrance_id AND p.loaded_at >= w.added_at
    AND p.user_id IN (SELECT user_id FROM users) AND p.fragrance_id IN (SELECT fragrance_id FROM fragrances)
    AND p.price_paid > 0 AND (p.bottle_size_ml IS NULL OR p.bottle_size_ml BETWEEN 1 AND 1000)
    AND p.purchase_date <= DATE '2026-01-01')
"""

# ---------------------------------------------------------------- accounts


def customers_of(users: DataFrame) -> DataFrame:
    """One row per customer: its first account's row, its id as ``user_id``, and all its ``accounts``.

    Accounts are one customer's if their emails are equal but for case and
    surrounding white space; without an at-sign an email identifies nobody.
    """
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    person = F.when(email.contains("@"), email).otherwise(F.col("user_id").cast("string"))
    return users.groupBy(person.alias("person")).agg(
        F.min_by(F.struct(*users.columns), "user_id").alias("first"),
        F.sort_array(F.collect_list("user_id")).alias("accounts")).select("first.*", "accounts")


def merge_duplicate_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge accounts with one email into one customer, with all purchases, ratings and wishes.

    The merged users, purchases, ratings and wishlists are written under the
    names and with the columns of the shop's tables, so jobs can run on them,
    this one included.  Facts of unknown users keep their user_id.
    """
    t = Tables(spark, data_dir)
    merged_dir = new_folder(spark, "merged-accounts", out_dir)
    customers = customers_of(t.users)
    customers.write.mode("overwrite").parquet(f"{merged_dir}/accounts")
    customers = spark.read.schema(customers.schema).parquet(f"{merged_dir}/accounts")
    customers.drop("accounts").write.mode("overwrite").parquet(table_path(merged_dir, "users"))
    moved = customers.filter(F.size("accounts") > 1).select(
        F.col("user_id").alias("customer_id"), F.explode("accounts").alias("user_id")).filter("user_id <> customer_id")

    result = customers.select(F.col("user_id").alias("customer_id"), "accounts")
    money = F.sum("price_paid").cast("decimal(20,2)").alias("total_spent")
    for name, rows, sums in (("purchases", t.purchases, [F.count("*").alias("n_purchases"), money]),
                             ("ratings", t.ratings, [F.count("*").alias("n_ratings")]),
                             ("wishlists", t.wishlists, [F.count("*").alias("n_wishes")])):
        owner = F.coalesce("customer_id", "user_id").alias("user_id")
        join_small(rows, moved, ["user_id"], "left").select(
            *(owner if c == "user_id" else c for c in rows.columns)).write.mode("overwrite").parquet(table_path(merged_dir, name))
        facts = load_table(spark, merged_dir, name).groupBy(F.col("user_id").alias("customer_id")).agg(*sums)
        result = result.join(facts, "customer_id", "left")
    return result.fillna(0, ["n_purchases", "n_ratings", "n_wishes"]).select(
        "customer_id", "accounts", "n_purchases",
        F.coalesce("total_spent", F.lit(0).cast("decimal(20,2)")).alias("total_spent"), "n_ratings", "n_wishes")


MERGE_DUPLICATE_ACCOUNTS_SQL = r"""
WITH e AS (SELECT user_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e FROM users),
c AS (SELECT user_id, min(user_id) OVER (PARTITION BY CASE WHEN e LIKE '%@%' THEN e ELSE user_id::VARCHAR END) AS customer_id FROM e),
p AS (SELECT customer_id, count(*) AS n, sum(price_paid) AS s FROM (SELECT DISTINCT * FROM purchases) JOIN c USING (user_id) GROUP BY 1),
r AS (SELECT customer_id, count(*) AS n FROM ratings JOIN c USING (user_id) GROUP BY 1),
w AS (SELECT customer_id, count(*) AS n FROM wishlists JOIN c USING (user_id) GROUP BY 1)
SELECT customer_id, a.accounts, coalesce(p.n, 0) AS n_purchases, coalesce(p.s, 0)::DECIMAL(20,2) AS total_spent,
  coalesce(r.n, 0) AS n_ratings, coalesce(w.n, 0) AS n_wishes
FROM (SELECT customer_id, list(user_id ORDER BY user_id) AS accounts FROM c GROUP BY 1) a
  LEFT JOIN p USING (customer_id) LEFT JOIN r USING (customer_id) LEFT JOIN w USING (customer_id)
"""
