"""Typed scans of the shop's relational tables and raw document feeds.

Each table is read with a fixed schema so that a drifting file cannot change
column types under a job, and so that Parquet column pruning and filter
pushdown always apply.  ``Tables`` is a lazy holder: a table is only scanned
when a job touches it, and the scan is shared by every use within one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "brands": "brand_id BIGINT, name STRING, country STRING, founded_year INT, tier STRING",
    "fragrances": (
        "fragrance_id BIGINT, name STRING, brand_id BIGINT, concentration STRING, "
        "release_year INT, price_usd DECIMAL(10,2), gender_target STRING"
    ),
    "notes": "note_id BIGINT, name STRING, category STRING, family STRING",
    "fragrance_note_map": "map_id BIGINT, fragrance_id BIGINT, note_id BIGINT, note_type STRING",
    "users": (
        "user_id BIGINT, username STRING, email STRING, age INT, country STRING, "
        "joined_date DATE, collector_level STRING"
    ),
    "purchases": (
        "purchase_id BIGINT, user_id BIGINT, fragrance_id BIGINT, purchase_date DATE, "
        "price_paid DECIMAL(10,2), bottle_size_ml INT, loaded_at TIMESTAMP_NTZ"
    ),
    "ratings": (
        "rating_id BIGINT, user_id BIGINT, fragrance_id BIGINT, score INT, "
        "review_text STRING, rated_at TIMESTAMP_NTZ"
    ),
    "wishlists": (
        "wishlist_id BIGINT, user_id BIGINT, fragrance_id BIGINT, added_at TIMESTAMP_NTZ, priority INT"
    ),
    "wear_sessions": "doc_id BIGINT, received_at TIMESTAMP_NTZ, body STRING",
    "preference_logs": "doc_id BIGINT, received_at TIMESTAMP_NTZ, body STRING",
    "market_trends": "doc_id BIGINT, body STRING",
    "graph_links": (
        "link_id BIGINT, kind STRING, src_user_id BIGINT, dst_user_id BIGINT, "
        "src_fragrance_id BIGINT, dst_fragrance_id BIGINT, reason STRING, score DOUBLE"
    ),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """One row per purchase_id.

    The feed replays rows as exact copies, so any copy is the purchase.  The
    aggregate keeps the first value of each column, which lets Spark combine
    copies map-side before the single shuffle on purchase_id.
    """
    return purchases.dropDuplicates(["purchase_id"])


class Tables:
    """Lazy, typed access to the shop tables stored under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.data_dir, name)

    @cached_property
    def brands(self) -> DataFrame:
        return self.table("brands")

    @cached_property
    def fragrances(self) -> DataFrame:
        return self.table("fragrances")

    @cached_property
    def notes(self) -> DataFrame:
        return self.table("notes")

    @cached_property
    def note_map(self) -> DataFrame:
        return self.table("fragrance_note_map")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def purchase_feed(self) -> DataFrame:
        """The purchase feed as received, replays included."""
        return self.table("purchases")

    @cached_property
    def purchases(self) -> DataFrame:
        """Purchases with replayed copies removed: one row per purchase_id."""
        return distinct_purchases(self.purchase_feed)

    def purchases_where(self, condition: Column) -> DataFrame:
        """Distinct purchases that meet ``condition``.

        It is applied before replays are removed, so it reaches the scan and
        only the rows that meet it are shuffled.  Copies are exact, so the
        order of the two steps does not change the result.
        """
        return distinct_purchases(self.purchase_feed.filter(condition))

    @cached_property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @cached_property
    def wishlists(self) -> DataFrame:
        return self.table("wishlists")

    @cached_property
    def wear_sessions(self) -> DataFrame:
        return self.table("wear_sessions")

    @cached_property
    def preference_logs(self) -> DataFrame:
        return self.table("preference_logs")

    @cached_property
    def market_trends(self) -> DataFrame:
        return self.table("market_trends")

    @cached_property
    def graph_links(self) -> DataFrame:
        return self.table("graph_links")
