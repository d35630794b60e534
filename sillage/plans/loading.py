"""Loading and maintenance jobs: batch application, graph upserts, import logs,
snapshots, published views and change history.

Every job that writes keeps its tables under one folder (``out_dir``, or a
new folder in the shared workspace) and is safe to re-run: a re-run either
finds its own committed output and leaves it as it is, or replaces the
partitions it owns.  Nothing is read back to the driver but small status
rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.functions.columns import DEFAULT_AS_OF, as_date, as_timestamp, ladder, quarter_text
from sillage.plans import feed, geo, views
from sillage.plans.feed import PURCHASE_COLUMNS
from sillage.sources.tables import SCHEMAS, Tables
from sillage.sources.workspace import ensure_checkpoint_dir, new_folder
from sillage.streaming.purchases import AUDIT_SCHEMA, feed_stream, run_audit_log, run_daily_revenue


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None  # not written yet


def _frozen(df: DataFrame) -> DataFrame:
    """Checkpoint into the shared folder, so a table can be rewritten from its own rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- purchase batches

_STORED_PURCHASES = SCHEMAS["purchases"] + ", quarter string, batch string"
_AUDIT_BY_KEY = AUDIT_SCHEMA.replace("batch bigint", "batch string")


def apply_batch(spark: SparkSession, batch: DataFrame, store: str, batch_key: str, users: DataFrame,
                fragrances: DataFrame, limit: int = 3, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Apply one batch of purchases to the store under ``store``; the batch's audit entries.

    The store holds ``purchases`` (by quarter and batch), ``wishes_removed``
    (the ids of deleted wishes), ``audit`` and ``quarantine`` (by batch).
    Accepted purchases are appended; the wishes of their user for their
    product are removed, later wishes are not; INSERT, TRANSACTION_COMPLETE, AUTO_DELETE and
    SUSPICIOUS_PATTERN entries are written; rejected rows go to quarantine.
    The batch counts as applied once its entry in ``applied`` is written
    (last); re-running an applied batch changes nothing, and re-running an
    interrupted one replaces its partial output.
    """
    applied = _read_or_none(spark, f"{store}/applied", "batch string")
    if applied is not None and not applied.filter(F.col("batch") == batch_key).isEmpty():
        return _batch_audit(spark, store, batch_key)
    stored = _read_or_none(spark, f"{store}/purchases", _STORED_PURCHASES)
    fresh = batch.dropDuplicates(["purchase_id"])
    if stored is not None:
        quarters = fresh.select(quarter_text("purchase_date").alias("quarter")).distinct()
        others = stored.filter(F.col("batch") != batch_key).join(quarters, "quarter", "left_semi")
        fresh = fresh.join(others.select("purchase_id"), "purchase_id", "left_anti")
    flagged = _frozen(feed.with_failed_rules(fresh, users, fragrances, as_of))
    good = feed.accepted(flagged)
    pairs = good.filter(F.col("user_id").isNotNull()).select("user_id", "fragrance_id").distinct()
    history = None
    if stored is not None:
        history = (stored.filter(F.col("batch") != batch_key).join(pairs, ["user_id", "fragrance_id"], "left_semi")
                   .groupBy("user_id", "fragrance_id").agg(F.count("*").alias("n_before")))
    wishes = spark.read.schema(SCHEMAS["wishlists"]).parquet(f"{store}/wishlists")
    removed = _read_or_none(spark, f"{store}/wishes_removed", "wishlist_id bigint, batch string")
    if removed is not None:
        wishes = wishes.join(removed.filter(F.col("batch") != batch_key), "wishlist_id", "left_anti")
    deletes = feed.wish_removal_entries(good, wishes)
    entries = (feed.insert_entries(good).unionByName(deletes)
               .unionByName(feed.repeat_entries(good, history, limit)))
    key = F.lit(batch_key)
    _overwrite_batch(feed.with_quarter(good).withColumn("batch", key), f"{store}/purchases", ["quarter", "batch"])
    _overwrite_batch(wishes.join(pairs, ["user_id", "fragrance_id"], "left_semi").select("wishlist_id", key.alias("batch")),
                     f"{store}/wishes_removed", ["batch"])
    _overwrite_batch(entries.withColumn("batch", key), f"{store}/audit", ["batch"])
    _overwrite_batch(feed.rejected(flagged).withColumn("batch", key), f"{store}/quarantine", ["batch"])
    spark.createDataFrame([(batch_key,)], "batch string").write.mode("append").parquet(f"{store}/applied")
    return _batch_audit(spark, store, batch_key)


def _overwrite_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def _batch_audit(spark: SparkSession, store: str, batch_key: str) -> DataFrame:
    log = spark.read.schema(_AUDIT_BY_KEY).parquet(f"{store}/audit")
    return log.filter(F.col("batch") == batch_key).drop("batch")


def seed_store(spark: SparkSession, t: Tables, store: str, before: str) -> None:
    """Start a store from the shop tables: purchases loaded before ``before`` and all wishlist rows."""
    history = t.purchases_where(F.col("loaded_at") < as_date(before))
    _overwrite_batch(feed.with_quarter(history).withColumn("batch", F.lit("history")), f"{store}/purchases",
                     ["quarter", "batch"])
    t.wishlists.write.mode("overwrite").parquet(f"{store}/wishlists")


def remaining_wishes(spark: SparkSession, store: str) -> DataFrame:
    """The wishlist of a store without the wishes that its batches removed."""
    wishes = spark.read.schema(SCHEMAS["wishlists"]).parquet(f"{store}/wishlists")
    removed = _read_or_none(spark, f"{store}/wishes_removed", "wishlist_id bigint, batch string")
    return wishes if removed is None else wishes.join(removed, "wishlist_id", "left_anti")


def apply_purchase_batch(spark: SparkSession, data_dir: str, batch_day: str = "2025-06-01", limit: int = 3,
                         as_of: str = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Apply the purchases loaded on ``batch_day`` to a store seeded with everything loaded before it."""
    t = Tables(spark, data_dir)
    store = new_folder(spark, "purchase-store", out_dir)
    if _read_or_none(spark, f"{store}/wishlists", SCHEMAS["wishlists"]) is None:
        seed_store(spark, t, store, batch_day)
    batch = t.purchases_where((F.col("loaded_at") >= as_date(batch_day)) &
                              (F.col("loaded_at") < F.date_add(as_date(batch_day), 1)))
    return apply_batch(spark, batch, store, batch_day, t.users, t.fragrances, limit, as_of)


def audit_trail(spark: SparkSession, data_dir: str, limit: int = 3, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Audit entries of the whole de-duplicated feed applied as one batch, with the user's name and country and a priority."""
    t = Tables(spark, data_dir)
    good = feed.accepted(feed.with_failed_rules(t.purchases, t.users, t.fragrances, as_of))
    entries = (feed.insert_entries(good).unionByName(feed.wish_removal_entries(good, t.wishlists))
               .unionByName(feed.repeat_entries(good, None, limit)))
    action = F.col("action")
    priority = ladder([(action == "SUSPICIOUS_PATTERN", "high"), (action == "AUTO_DELETE", "low"),
                       (action == "TRANSACTION_COMPLETE", "info")], "normal")
    return entries.join(t.users.select("user_id", "username", "country"), "user_id", "left").select(
        *entries.columns, "username", "country", priority.alias("priority"))


def streaming_daily_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily purchase count and revenue maintained from the purchase feed read as a stream."""
    root = new_folder(spark, "daily-revenue", out_dir)
    return run_daily_revenue(spark, feed_stream(spark, data_dir), root)


STREAMING_DAILY_REVENUE_SQL = """
SELECT purchase_date, count(*) AS n_purchases, sum(price_paid)::DECIMAL(20,2) AS revenue
FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1
"""


def streaming_audit_log(spark: SparkSession, data_dir: str, limit: int = 3, out_dir: str | None = None) -> DataFrame:
    """Audit, wishlist-cleanup and repeat-purchase entries applied to each micro-batch of the feed stream."""
    t = Tables(spark, data_dir)
    root = new_folder(spark, "audit-stream", out_dir)
    log = run_audit_log(spark, feed_stream(spark, data_dir), t.wishlists, t.users, t.fragrances, root, limit)
    return log.select("action", "ref_id", "user_id", "fragrance_id")


_ACCEPTED_CTE = """
WITH a AS (SELECT * FROM (SELECT DISTINCT * FROM purchases) p
  WHERE (user_id IS NULL OR user_id IN (SELECT user_id FROM users)) AND fragrance_id IN (SELECT fragrance_id FROM fragrances)
    AND price_paid > 0 AND (bottle_size_ml IS NULL OR bottle_size_ml BETWEEN 1 AND 1000)
    AND purchase_date <= DATE '2026-01-01')
"""

STREAMING_AUDIT_LOG_SQL = _ACCEPTED_CTE + """
SELECT 'INSERT' AS action, purchase_id AS ref_id, user_id, fragrance_id FROM a
UNION ALL SELECT 'TRANSACTION_COMPLETE', purchase_id, user_id, fragrance_id FROM a
UNION ALL SELECT 'AUTO_DELETE', min(purchase_id), user_id, fragrance_id FROM a
  WHERE user_id IS NOT NULL AND EXISTS (SELECT 1 FROM wishlists w WHERE w.user_id = a.user_id AND w.fragrance_id = a.fragrance_id)
  GROUP BY user_id, fragrance_id
UNION ALL SELECT 'SUSPICIOUS_PATTERN', purchase_id, user_id, fragrance_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, fragrance_id ORDER BY purchase_date, purchase_id) AS k
  FROM a WHERE user_id IS NOT NULL) WHERE k > 3
"""

APPLY_PURCHASE_BATCH_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases),
a AS (SELECT * FROM p WHERE loaded_at::DATE = DATE '2025-06-01'
    AND (user_id IS NULL OR user_id IN (SELECT user_id FROM users)) AND fragrance_id IN (SELECT fragrance_id FROM fragrances)
    AND price_paid > 0 AND (bottle_size_ml IS NULL OR bottle_size_ml BETWEEN 1 AND 1000)
    AND purchase_date <= DATE '2026-01-01'),
h AS (SELECT user_id, fragrance_id, count(*) AS n FROM p WHERE loaded_at::DATE < DATE '2025-06-01' GROUP BY 1, 2)
SELECT 'INSERT' AS action, purchase_id AS ref_id, user_id, fragrance_id,
  format('user {} bought fragrance {} for {}', coalesce(user_id::VARCHAR, 'NULL'), fragrance_id,
         coalesce(price_paid::VARCHAR, 'NULL')) AS details FROM a
UNION ALL SELECT 'TRANSACTION_COMPLETE', purchase_id, user_id, fragrance_id, format('purchase {} recorded', purchase_id) FROM a
UNION ALL SELECT 'AUTO_DELETE', min(purchase_id), user_id, fragrance_id,
  format('removed fragrance {} from the wishlist of user {} after purchase', fragrance_id, user_id) FROM a
  WHERE user_id IS NOT NULL AND EXISTS (SELECT 1 FROM wishlists w WHERE w.user_id = a.user_id AND w.fragrance_id = a.fragrance_id)
  GROUP BY user_id, fragrance_id
UNION ALL SELECT 'SUSPICIOUS_PATTERN', purchase_id, user_id, fragrance_id,
  format('user {} has now purchased fragrance {} {} times; review recommended', user_id, fragrance_id, c) FROM (
  SELECT a.*, coalesce(h.n, 0) + row_number() OVER (PARTITION BY a.user_id, a.fragrance_id
      ORDER BY a.purchase_date, a.purchase_id) AS c
  FROM a LEFT JOIN h ON h.user_id = a.user_id AND h.fragrance_id = a.fragrance_id WHERE a.user_id IS NOT NULL) WHERE c > 3
"""


AUDIT_TRAIL_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases),
a AS (SELECT * FROM p WHERE (user_id IS NULL OR user_id IN (SELECT user_id FROM users))
    AND fragrance_id IN (SELECT fragrance_id FROM fragrances)
    AND price_paid > 0 AND (bottle_size_ml IS NULL OR bottle_size_ml BETWEEN 1 AND 1000)
    AND purchase_date <= DATE '2026-01-01'),
e AS (
SELECT 'INSERT' AS action, purchase_id AS ref_id, user_id, fragrance_id,
  format('user {} bought fragrance {} for {}', coalesce(user_id::VARCHAR, 'NULL'), fragrance_id,
         coalesce(price_paid::VARCHAR, 'NULL')) AS details FROM a
UNION ALL SELECT 'TRANSACTION_COMPLETE', purchase_id, user_id, fragrance_id, format('purchase {} recorded', purchase_id) FROM a
UNION ALL SELECT 'AUTO_DELETE', min(purchase_id), user_id, fragrance_id,
  format('removed fragrance {} from the wishlist of user {} after purchase', fragrance_id, user_id) FROM a
  WHERE user_id IS NOT NULL AND EXISTS (SELECT 1 FROM wishlists w WHERE w.user_id = a.user_id AND w.fragrance_id = a.fragrance_id)
  GROUP BY user_id, fragrance_id
UNION ALL SELECT 'SUSPICIOUS_PATTERN', purchase_id, user_id, fragrance_id,
  format('user {} has now purchased fragrance {} {} times; review recommended', user_id, fragrance_id, c) FROM (
  SELECT a.*, row_number() OVER (PARTITION BY a.user_id, a.fragrance_id ORDER BY a.purchase_date, a.purchase_id) AS c
  FROM a WHERE a.user_id IS NOT NULL) WHERE c > 3)
SELECT e.*, username, country, CASE action WHEN 'SUSPICIOUS_PATTERN' THEN 'high' WHEN 'AUTO_DELETE' THEN 'low'
  WHEN 'TRANSACTION_COMPLETE' THEN 'info' ELSE 'normal' END AS priority
FROM e LEFT JOIN users USING (user_id)
"""


# ---------------------------------------------------------------- graph upserts and import logs


def latest_version(spark: SparkSession, table_dir: str) -> int:
    """Number of the newest version folder (``version=<n>``) under ``table_dir``; 0 when there is none."""
    stored = _read_or_none(spark, table_dir, "version int")
    if stored is None:
        return 0
    return stored.agg(F.max("version")).first()[0] or 0


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest complete version of a versioned table."""
    n = latest_version(spark, table_dir)
    return spark.read.parquet(f"{table_dir}/version={n}")


def merge_nodes(spark: SparkSession, current: DataFrame, batch: DataFrame, key: str, fields: list[str],
                on_match: list[str], source: str | None, as_of: str, table_dir: str) -> DataFrame:
    """Merge a batch of node records into a node table and write the result as a new version.

    New keys take ``fields`` from the batch, created_at = ``as_of`` and the
    source; known keys keep their fields except ``on_match`` (taken from the
    batch), take the source and last_synced_at = ``as_of``; keys absent from
    the batch are unchanged, and so are those that a run with this ``as_of``
    created: running a batch again changes nothing.  Without a ``source`` the
    table has no import_source.  The merge is a full outer join on the key.
    Versions are written to new folders, so ``current`` may be read from the
    table's own newest version.
    """
    ts = as_timestamp(as_of)
    b = batch.dropDuplicates([key]).select(key, *[F.col(f).alias(f"_b_{f}") for f in fields],
                                           F.lit(True).alias("_in"))
    x = current.withColumn("_known", F.lit(True)).join(b, key, "full")
    known = F.col("_known").isNotNull()
    incoming = F.col("_in").isNotNull() & ~F.coalesce(known & (F.col("created_at") == ts), F.lit(False))

    def field(f: str) -> Column:
        keep = F.when(known & incoming, F.col(f"_b_{f}")) if f in on_match else None
        value = F.when(known, F.col(f)).otherwise(F.col(f"_b_{f}"))
        return (keep.otherwise(value) if keep is not None else value).alias(f)

    merged = x.select(
        key, *[field(f) for f in fields],
        F.when(known, F.col("created_at")).otherwise(ts).alias("created_at"),
        *([] if source is None else
          [F.when(incoming, F.lit(source)).otherwise(F.col("import_source")).alias("import_source")]),
        F.when(known & incoming, ts).otherwise(F.col("last_synced_at")).alias("last_synced_at"),
    )
    version = latest_version(spark, table_dir) + 1
    merged.write.mode("overwrite").parquet(f"{table_dir}/version={version}")
    return spark.read.parquet(f"{table_dir}/version={version}")


def merge_user_nodes(spark: SparkSession, current: DataFrame, batch: DataFrame, source: str, as_of: str,
                     table_dir: str) -> DataFrame:
    """Merge incoming user records (username, country) into the user node table."""
    return merge_nodes(spark, current, batch, "user_id", ["username", "country"], [], source, as_of, table_dir)


def merge_product_nodes(spark: SparkSession, current: DataFrame, batch: DataFrame, as_of: str, table_dir: str) -> DataFrame:
    """Merge incoming catalog records into the product node table; products already there only take the new price."""
    fields = ["name", "brand", "concentration", "gender_target", "price_usd", "release_year"]
    return merge_nodes(spark, current, batch, "fragrance_id", fields, ["price_usd"], None, as_of, table_dir)


def upsert_purchase_edge_table(spark: SparkSession, purchases: DataFrame, users: DataFrame, fragrances: DataFrame,
                               table_dir: str, as_of: str) -> DataFrame:
    """Merge purchases into PURCHASED edges keyed by (user, product, date).

    Each stored edge keeps the ids of the purchases folded into it, and the
    merge takes the union of id sets, so folding the same purchase twice is
    a no-op: replaying a feed leaves every edge as it was.  The table is
    partitioned by quarter and a merge rewrites only the quarters it
    touches (from a checkpointed copy, never from the files it replaces).
    """
    ts = as_timestamp(as_of)
    known = purchases.join(users.select("user_id"), "user_id", "left_semi").join(
        fragrances.select("fragrance_id"), "fragrance_id", "left_semi")
    delta = known.groupBy("user_id", "fragrance_id", "purchase_date").agg(
        F.array_sort(F.collect_set("purchase_id")).alias("_new")).withColumn("quarter", quarter_text("purchase_date"))
    schema = ("user_id bigint, fragrance_id bigint, purchase_date date, purchase_ids array<bigint>, "
              "last_verified_at timestamp_ntz, quarter string")
    stored = _read_or_none(spark, table_dir, schema)
    keys = ["user_id", "fragrance_id", "purchase_date", "quarter"]
    if stored is None:
        merged = delta.select(*keys, F.col("_new").alias("purchase_ids"), ts.alias("last_verified_at"))
    else:
        touched = stored.join(delta.select("quarter").distinct(), "quarter", "left_semi")
        x = touched.join(delta, keys, "full")
        merged = x.select(*keys, F.array_sort(F.array_union(F.coalesce("purchase_ids", F.array().cast("array<bigint>")),
                                                            F.coalesce("_new", F.array().cast("array<bigint>"))))
                          .alias("purchase_ids"),
                          F.when(F.col("_new").isNotNull(), ts).otherwise(F.col("last_verified_at"))
                          .alias("last_verified_at"))
        merged = _frozen(merged)
    _overwrite_batch(merged.select("user_id", "fragrance_id", "purchase_date", "purchase_ids", "last_verified_at",
                                   "quarter"), table_dir, ["quarter"])
    return spark.read.schema(schema).parquet(table_dir)


def upsert_purchase_edges(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01 00:00:00",
                          out_dir: str | None = None) -> DataFrame:
    """Merge the purchase feed into PURCHASED edges keyed by user, product and date."""
    t = Tables(spark, data_dir)
    table_dir = new_folder(spark, "purchase-edges", out_dir)
    edges = upsert_purchase_edge_table(spark, t.purchases, t.users, t.fragrances, table_dir, as_of)
    return edges.select("user_id", "fragrance_id", "purchase_date", F.size("purchase_ids").cast("bigint")
                        .alias("n_folded"), "last_verified_at")


UPSERT_PURCHASE_EDGES_SQL = """
SELECT user_id, fragrance_id, purchase_date, count(*) AS n_folded, TIMESTAMP '2026-01-01 00:00:00' AS last_verified_at
FROM (SELECT DISTINCT * FROM purchases)
WHERE user_id IN (SELECT user_id FROM users) AND fragrance_id IN (SELECT fragrance_id FROM fragrances)
GROUP BY 1, 2, 3
"""


def import_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One log row per import batch (the purchases loaded on one day), appended once per batch id."""
    t = Tables(spark, data_dir)
    log_dir = new_folder(spark, "import-log", out_dir)
    users = t.users.select("user_id", F.lit(True).alias("_u"))
    prods = t.fragrances.select("fragrance_id", F.lit(True).alias("_f"))
    # one row per (batch, user, product) before the existence checks, so repeat purchases are counted, not joined
    folded = t.purchases.groupBy(F.date_format("loaded_at", "yyyy-MM-dd").alias("batch_id"), "user_id",
                                 "fragrance_id").agg(
        F.count("*").alias("_k"), F.min("loaded_at").alias("_start"), F.max("loaded_at").alias("_end"))
    x = folded.join(users, "user_id", "left").join(prods, "fragrance_id", "left")
    ok = F.col("_u").isNotNull() & F.col("_f").isNotNull()
    runs = x.groupBy("batch_id").agg(
        F.min("_start").alias("started_at"), F.max("_end").alias("completed_at"),
        F.sum("_k").cast("bigint").alias("attempted"),
        F.coalesce(F.sum(F.when(ok, F.col("_k"))), F.lit(0)).cast("bigint").alias("succeeded"))
    runs = runs.withColumn("failed", F.col("attempted") - F.col("succeeded")).withColumn(
        "status", F.when(F.col("failed") == 0, "completed").otherwise("partial"))
    schema = ("batch_id string, started_at timestamp_ntz, completed_at timestamp_ntz, attempted bigint, "
              "succeeded bigint, failed bigint, status string")
    logged = _read_or_none(spark, log_dir, schema)
    if logged is not None:
        runs = runs.join(logged.select("batch_id"), "batch_id", "left_anti")
    runs.write.mode("append").parquet(log_dir)
    return spark.read.schema(schema).parquet(log_dir)


IMPORT_LOG_SQL = """
SELECT strftime(loaded_at, '%Y-%m-%d') AS batch_id, min(loaded_at) AS started_at, max(loaded_at) AS completed_at,
  count(*) AS attempted,
  count(*) FILTER (WHERE user_id IN (SELECT user_id FROM users) AND fragrance_id IN (SELECT fragrance_id FROM fragrances)) AS succeeded,
  count(*) - count(*) FILTER (WHERE user_id IN (SELECT user_id FROM users) AND fragrance_id IN (SELECT fragrance_id FROM fragrances)) AS failed,
  CASE WHEN count(*) = count(*) FILTER (WHERE user_id IN (SELECT user_id FROM users)
    AND fragrance_id IN (SELECT fragrance_id FROM fragrances)) THEN 'completed' ELSE 'partial' END AS status
FROM (SELECT DISTINCT * FROM purchases) GROUP BY 1
"""


# ---------------------------------------------------------------- rating history


def score_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """History rows for ratings whose score differs between two versions (NULL on either side: none)."""
    o = old.select("rating_id", F.col("score").alias("old_score"))
    n = new.select("rating_id", F.col("score").alias("new_score"))
    return o.join(n, "rating_id").filter(F.col("old_score") != F.col("new_score")).select(
        "rating_id", "old_score", "new_score")


# ---------------------------------------------------------------- reporting views and snapshots

REPORTING_VIEWS = {
    "vw_daily_kpis": views.daily_kpis,
    "vw_monthly_summary": views.monthly_summary,
    "vw_product_performance": views.product_performance,
    "vw_brand_performance": views.brand_performance,
    "vw_customer_profile": views.customer_profile,
    "vw_geographic_summary": geo.geographic_summary,
    "vw_wishlist_demand": views.wishlist_demand,
    "vw_audit_trail": audit_trail,
}


def publish_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register every reporting view under its fixed name for SQL users; one row per view.

    Views are lazy plans, so publishing runs no query; each SQL read of a
    view plans its job against the current tables.
    """
    for name, job in REPORTING_VIEWS.items():
        job(spark, data_dir).createOrReplaceTempView(name)
    shown = spark.sql("SHOW VIEWS").select(F.col("viewName").alias("view_name"))
    return shown.filter(F.col("view_name").isin(list(REPORTING_VIEWS)))


SNAPSHOTS = {
    "product_snapshot": (views.product_snapshot, "fragrance_id"),
    "customer_snapshot": (views.customer_snapshot, "user_id"),
    "brand_snapshot": (views.brand_snapshot, "brand_id"),
}

_VERSIONS_SCHEMA = "snapshot string, version bigint, path string, n_rows bigint, refreshed_at timestamp_ntz"


def current_snapshot(spark: SparkSession, root: str, snapshot: str) -> DataFrame:
    """The newest complete version of a snapshot, as listed in the version log."""
    log = spark.read.schema(_VERSIONS_SCHEMA).parquet(f"{root}/_versions").filter(F.col("snapshot") == snapshot)
    path = log.orderBy(F.desc("version")).select("path").first()[0]
    return spark.read.parquet(path)


def refresh_snapshots(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01 00:00:00",
                      out_dir: str | None = None) -> DataFrame:
    """Write new versions of the product, customer and brand snapshots and switch readers to them.

    Each version goes to its own folder; only after the write commits is it
    added to the version log, and readers take the newest logged version, so
    they see the old or the new complete snapshot, never a mix.  Earlier
    versions stay in place and readable.
    """
    root = new_folder(spark, "snapshots", out_dir)
    log = _read_or_none(spark, f"{root}/_versions", _VERSIONS_SCHEMA)
    rows = []
    for name, (job, key) in SNAPSHOTS.items():
        last = 0 if log is None else (log.filter(F.col("snapshot") == name).agg(F.max("version")).first()[0] or 0)
        version = last + 1
        path = f"{root}/{name}/v={version:06d}"
        # a folder left by an interrupted refresh was never logged, so no reader sees it: replace it
        moment = as_of[:10] if name == "customer_snapshot" else as_of
        job(spark, data_dir, moment).write.mode("overwrite").parquet(path)
        n = spark.read.parquet(path).count()
        rows.append((name, version, path, n))
    ts = as_timestamp(as_of)
    entries = spark.createDataFrame(rows, "snapshot string, version bigint, path string, n_rows bigint").withColumn(
        "refreshed_at", ts)
    entries.write.mode("append").parquet(f"{root}/_versions")
    return entries.select("snapshot", "n_rows", "refreshed_at")


def snapshot_staleness(spark: SparkSession, data_dir: str, as_of: str = "2026-01-02 06:00:00",
                       root: str | None = None, refreshed_at: str = "2026-01-01 00:00:00") -> DataFrame:
    """Hours since each snapshot's newest version and a freshness status.

    Reads the version log under ``root``; without one, the snapshots are
    first refreshed into a new folder as of ``refreshed_at``.
    """
    if root is None:
        root = new_folder(spark, "snapshots")
        refresh_snapshots(spark, data_dir, refreshed_at, out_dir=root).collect()
    log = spark.read.schema(_VERSIONS_SCHEMA).parquet(f"{root}/_versions")
    last = log.groupBy("snapshot").agg(F.max("refreshed_at").alias("refreshed_at"))
    hours = (F.unix_micros(F.to_timestamp(as_timestamp(as_of))) - F.unix_micros(F.to_timestamp("refreshed_at"))) / 3.6e9
    h = F.col("hours_since")
    return last.withColumn("hours_since", F.round(hours, 1)).withColumn(
        "status", F.when(h <= 24, "Fresh").when(h <= 48, "Acceptable").otherwise("Stale"))


def needing_sync(nodes: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """Nodes never synced, or last synced more than ``hours`` before ``as_of``."""
    cutoff = as_timestamp(as_of) - F.make_dt_interval(hours=F.lit(hours))
    return nodes.filter(F.col("last_synced_at").isNull() | (F.col("last_synced_at") < cutoff))


def recent_imports(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ``k`` latest import runs by start time (a top-k report over the import log)."""
    return import_log(spark, data_dir, out_dir).orderBy(F.desc("started_at"), F.desc("batch_id")).limit(k)


RECENT_IMPORTS_SQL = IMPORT_LOG_SQL + " ORDER BY started_at DESC, batch_id DESC LIMIT 10"


REFRESH_SNAPSHOTS_SQL = """
SELECT 'product_snapshot' AS snapshot, count(*) AS n_rows, TIMESTAMP '2026-01-01 00:00:00' AS refreshed_at FROM fragrances
UNION ALL SELECT 'customer_snapshot', count(*), TIMESTAMP '2026-01-01 00:00:00' FROM users
UNION ALL SELECT 'brand_snapshot', count(*), TIMESTAMP '2026-01-01 00:00:00' FROM brands
"""


PUBLISH_REPORTING_VIEWS_SQL = """
SELECT view_name FROM (VALUES ('vw_daily_kpis'), ('vw_monthly_summary'), ('vw_product_performance'),
  ('vw_brand_performance'), ('vw_customer_profile'), ('vw_geographic_summary'), ('vw_wishlist_demand'),
  ('vw_audit_trail')) t(view_name)
"""


SNAPSHOT_STALENESS_SQL = """
SELECT snapshot, TIMESTAMP '2026-01-01 00:00:00' AS refreshed_at, 30.0::DOUBLE AS hours_since, 'Acceptable' AS status
FROM (VALUES ('product_snapshot'), ('customer_snapshot'), ('brand_snapshot')) t(snapshot)
"""
