"""Partitioned layouts, stream restarts and replays of the loading jobs.

Every writing job is run into a fresh temporary folder; replaying a job into
the same folder must leave its tables as they were.
"""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from paths import data_dir
from oracle import compare, duck
from sillage.plans import loading
from sillage.sources.tables import Tables

ODD = data_dir("odd")


def _landing(tmp_path):
    """Split the odd feed into three arrival files; the last one replays rows of the first."""
    feed = pq.read_table(os.path.join(ODD, "purchases.parquet")).sort_by("loaded_at")
    land = tmp_path / "landing"
    land.mkdir()
    half = feed.num_rows // 2
    parts = [feed.slice(0, half), feed.slice(half), feed.slice(0, 10)]
    for i, part in enumerate(parts):
        pq.write_table(part, land / f"purchases-{i}.parquet")
    return str(land)


def test_apply_batch_replay_changes_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    first = loading.apply_purchase_batch(spark, ODD, out_dir=store)
    assert not compare(first, duck(ODD, loading.APPLY_PURCHASE_BATCH_SQL))
    stored = spark.read.parquet(f"{store}/purchases").count()
    again = loading.apply_purchase_batch(spark, ODD, out_dir=store)
    assert not compare(again, duck(ODD, loading.APPLY_PURCHASE_BATCH_SQL))
    assert spark.read.parquet(f"{store}/purchases").count() == stored


def test_edge_upsert_replay_leaves_edges_unchanged(spark, tmp_path):
    table = str(tmp_path / "edges")
    first = loading.upsert_purchase_edges(spark, ODD, out_dir=table).toPandas()
    again = loading.upsert_purchase_edges(spark, ODD, out_dir=table)
    assert not compare(again, first)


def test_import_log_appends_each_batch_once(spark, tmp_path):
    log = str(tmp_path / "log")
    loading.import_log(spark, ODD, out_dir=log).collect()
    again = loading.import_log(spark, ODD, out_dir=log)
    assert not compare(again, duck(ODD, loading.IMPORT_LOG_SQL))


def test_snapshots_keep_previous_version(spark, tmp_path):
    root = str(tmp_path / "snap")
    first = {r.snapshot: r.n_rows for r in loading.refresh_snapshots(spark, ODD, out_dir=root).collect()}
    loading.refresh_snapshots(spark, ODD, out_dir=root).collect()
    assert os.path.isdir(os.path.join(root, "product_snapshot", "v=000001"))
    assert os.path.isdir(os.path.join(root, "product_snapshot", "v=000002"))
    assert spark.read.parquet(os.path.join(root, "product_snapshot", "v=000001")).count() == first["product_snapshot"]
    current = loading.current_snapshot(spark, root, "customer_snapshot")
    assert current.count() == first["customer_snapshot"] == Tables(spark, ODD).users.count()


def test_published_views_answer_sql(spark):
    names = {r.view_name for r in loading.publish_reporting_views(spark, ODD).collect()}
    assert names == set(loading.REPORTING_VIEWS)
    assert spark.sql("SELECT count(*) AS n FROM vw_daily_kpis").first().n >= 0
    assert spark.sql("SELECT count(*) AS n FROM vw_audit_trail").first().n > 0


def test_node_merge_replay_gives_the_same_nodes(spark, tmp_path):
    users = Tables(spark, ODD).users
    current = users.filter("user_id % 3 = 0").select(
        "user_id", "username", "country", F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("string").alias("import_source"), F.lit(None).cast("timestamp_ntz").alias("last_synced_at"))
    table = str(tmp_path / "nodes")
    first = loading.merge_user_nodes(spark, current, users, "crm", "2026-01-01 00:00:00", table).toPandas()
    # replaying the same batch on the same current table writes a second, identical version
    again = loading.merge_user_nodes(spark, current, users, "crm", "2026-01-01 00:00:00", table)
    assert loading.latest_version(spark, table) == 2
    assert not compare(again, first)
    assert not compare(loading.read_latest(spark, table), first)
    # and so does running it on the merged table
    merged = loading.read_latest(spark, table)
    assert not compare(loading.merge_user_nodes(spark, merged, users, "crm", "2026-01-01 00:00:00", table), first)
    assert len(first) == users.select("user_id").distinct().count()


def test_known_products_only_take_the_new_price(spark, tmp_path):
    fields = "fragrance_id bigint, name string, brand string, concentration string, gender_target string, price_usd decimal(10,2), release_year int"
    current = spark.createDataFrame([(1, "old", "b", None, None, Decimal(5), 2000, None, None), (3, "gone", None, None, None, None, None, None, None)],
                                    f"{fields}, created_at timestamp_ntz, last_synced_at timestamp_ntz")
    batch = spark.createDataFrame([(1, "new", "c", "EDP", "Male", None, 2001), (2, " x ", None, None, None, Decimal(7), None)], fields)
    table, day = str(tmp_path / "products"), dt.datetime(2026, 1, 1)
    for _ in range(2):
        merged = loading.merge_product_nodes(spark, current, batch, "2026-01-01 00:00:00", table)
        assert {r.fragrance_id: (r.name, r.brand, r.price_usd, r.created_at, r.last_synced_at) for r in merged.collect()} == {
            1: ("old", "b", None, None, day), 2: (" x ", None, Decimal(7), day, None), 3: ("gone", None, None, None, None)}
        current = loading.read_latest(spark, table)


def test_a_wish_added_again_is_not_removed_with_the_first(spark, tmp_path):
    store, t = str(tmp_path / "store"), Tables(spark, ODD)
    wish = "SELECT {} AS wishlist_id, 2L AS user_id, 1L AS fragrance_id, timestamp_ntz'2025-01-01' AS added_at, 1 AS priority"
    spark.sql(wish.format("1L")).write.parquet(f"{store}/wishlists")
    for i in (1, 2):
        # one made-up purchase of the wished product in each batch
        batch = t.purchases.limit(1).withColumns({
            "purchase_id": F.lit(900000 + i), "user_id": F.lit(2), "fragrance_id": F.lit(1), "price_paid": F.lit(9).cast("decimal(10,2)"),
            "purchase_date": F.lit("2025-06-01").cast("date"), "bottle_size_ml": F.lit(50)})
        entries = loading.apply_batch(spark, batch, store, f"batch {i}", t.users, t.fragrances)
        assert entries.filter("action = 'AUTO_DELETE'").count() == 1
        assert loading.remaining_wishes(spark, store).isEmpty()
        spark.sql(wish.format("2L")).write.mode("append").parquet(f"{store}/wishlists")


def test_rejected_batch_rows_get_no_audit_entries(spark, tmp_path):
    store = str(tmp_path / "store")
    t = Tables(spark, ODD)
    # a made-up batch for the test: two good purchases and three that break one rule each
    rows = [(900001, 2, 1, "2025-06-01", "50.00", 100), (900002, None, 1, "2025-06-01", "60.00", None),
            (900003, 2, 1, "2025-06-01", "0.00", 100), (900004, 2, 1, "2025-06-01", "70.00", 5000),
            (900005, 2, 1, "2027-06-01", "80.00", 100)]
    batch = spark.createDataFrame(rows, "purchase_id bigint, user_id bigint, fragrance_id bigint, d string, "
                                        "p string, bottle_size_ml int").select(
        "purchase_id", "user_id", "fragrance_id", F.to_date("d").alias("purchase_date"),
        F.col("p").cast("decimal(10,2)").alias("price_paid"), "bottle_size_ml",
        F.lit("2025-06-01 10:00:00").cast("timestamp_ntz").alias("loaded_at"))
    users = spark.createDataFrame([(2,)], "user_id bigint")
    products = spark.createDataFrame([(1,)], "fragrance_id bigint")
    t.wishlists.limit(0).write.parquet(f"{store}/wishlists")
    log = loading.apply_batch(spark, batch, store, "b1", users, products)
    refs = {r.ref_id for r in log.collect()}
    assert refs == {900001, 900002}
    bad = {r.purchase_id: list(r.failed_rules) for r in spark.read.parquet(f"{store}/quarantine").collect()}
    assert bad == {900003: ["price_not_positive"], 900004: ["bottle_size_range"], 900005: ["future_date"]}
