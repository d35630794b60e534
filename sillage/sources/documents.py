"""Typed reads of the JSON document feeds.

A document body is parsed once into a VARIANT.  Each field is then taken
only if its JSON type is the declared one, so an absent field, a JSON null
and a wrongly typed value (a duration sent as text, a number inside a list of
note names) all become NULL instead of being coerced.  Everything is a
built-in expression; no document passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def json_kind(v: Column, path: str) -> Column:
    """JSON type name of ``path`` (``BIGINT``, ``STRING``, ``OBJECT<...>``, ``VOID``, ...), NULL if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_integer(kind: Column) -> Column:
    return kind.isin(*_INTEGER_TYPES)


def is_number(kind: Column) -> Column:
    return is_integer(kind) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def is_string(kind: Column) -> Column:
    return kind == "STRING"


def is_array(kind: Column) -> Column:
    return kind.startswith("ARRAY")


def is_object(kind: Column) -> Column:
    return kind.startswith("OBJECT")


def json_integer(v: Column, path: str) -> Column:
    return F.when(is_integer(json_kind(v, path)), F.try_variant_get(v, path, "bigint"))


def json_number(v: Column, path: str) -> Column:
    return F.when(is_number(json_kind(v, path)), F.try_variant_get(v, path, "double"))


def json_string(v: Column, path: str) -> Column:
    return F.when(is_string(json_kind(v, path)), F.try_variant_get(v, path, "string"))


def json_string_array(v: Column, path: str) -> Column:
    """String elements of a JSON array in order; other elements are dropped."""
    arr = F.try_variant_get(v, path, "array<variant>")
    strings = F.filter(arr, lambda e: F.schema_of_variant(e) == "STRING")
    return F.when(is_array(json_kind(v, path)), F.transform(strings, lambda e: F.try_variant_get(e, "$", "string")))


def iso_date(text: Column) -> Column:
    """Date from ``YYYY-MM-DD`` text; any other shape or an impossible date is NULL."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def parsed(df: DataFrame) -> Column:
    """The body as a VARIANT when it is a JSON object, else NULL."""
    v = F.try_parse_json("body")
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def spread(raw: DataFrame) -> DataFrame:
    """Spread a document feed stored in fewer splits than the cluster has cores.

    Parsing JSON is CPU-bound.  A feed written as one large row group is read
    by one task, so when the scan has fewer partitions than the default
    parallelism, the raw documents are hash-spread over that many tasks
    first.  A large feed already has more splits than cores and is left as it
    is, so no shuffle is added at scale.
    """
    spark = raw.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        return raw.repartition(cores)
    return raw


def wear_session_frame(raw: DataFrame) -> DataFrame:
    """One typed row per wear-session document."""
    v = F.col("_v")
    body = spread(raw).withColumn("_v", parsed(raw))
    extra = F.when(is_object(json_kind(v, "$.extra_data")), F.get_json_object("body", "$.extra_data"))
    return body.select(
        "doc_id", "received_at",
        json_integer(v, "$.user_id").alias("user_id"),
        json_string(v, "$.username").alias("username"),
        json_integer(v, "$.fragrance_id").alias("fragrance_id"),
        json_string(v, "$.fragrance_name").alias("fragrance_name"),
        iso_date(json_string(v, "$.date")).alias("session_date"),
        json_string(v, "$.occasion").alias("occasion"),
        json_string(v, "$.mood").alias("mood"),
        json_string(v, "$.weather").alias("weather"),
        json_integer(v, "$.temperature_celsius").try_cast("int").alias("temperature_celsius"),
        json_number(v, "$.duration_hours").alias("duration_hours"),
        json_integer(v, "$.compliments_received").try_cast("int").alias("compliments_received"),
        json_string(v, "$.notes").alias("notes"),
        extra.alias("extra_data"),
    )


def preference_log_frame(raw: DataFrame) -> DataFrame:
    """One typed row per stated-preference document."""
    v = F.col("_v")
    body = spread(raw).withColumn("_v", parsed(raw))
    budget = F.when(is_object(json_kind(v, "$.budget_range_usd")), F.lit(True))
    return body.select(
        "doc_id", "received_at",
        json_integer(v, "$.user_id").alias("user_id"),
        json_string(v, "$.username").alias("username"),
        iso_date(json_string(v, "$.logged_at")).alias("logged_date"),
        json_string_array(v, "$.favorite_notes").alias("favorite_notes"),
        json_string_array(v, "$.disliked_notes").alias("disliked_notes"),
        json_string_array(v, "$.preferred_occasions").alias("preferred_occasions"),
        json_string(v, "$.preferred_concentration").alias("preferred_concentration"),
        F.when(budget, json_number(v, "$.budget_range_usd.min")).alias("budget_min"),
        F.when(budget, json_number(v, "$.budget_range_usd.max")).alias("budget_max"),
        json_integer(v, "$.current_collection_size").try_cast("int").alias("current_collection_size"),
    )


def _category(e: Column) -> Column:
    cat = F.when(F.schema_of_variant(F.try_variant_get(e, "$.category", "variant")) == "STRING",
                 F.try_variant_get(e, "$.category", "string"))
    share_kind = F.schema_of_variant(F.try_variant_get(e, "$.market_share_percent", "variant"))
    share = F.when(is_number(share_kind), F.try_variant_get(e, "$.market_share_percent", "double"))
    return F.struct(cat.alias("category"), share.alias("market_share_percent"))


def market_trend_frame(raw: DataFrame) -> DataFrame:
    """One typed row per market document, categories kept in document order."""
    v = F.col("_v")
    body = raw.withColumn("_v", parsed(raw))
    cats = F.when(is_array(json_kind(v, "$.top_selling_categories")),
                  F.transform(F.try_variant_get(v, "$.top_selling_categories", "array<variant>"), _category))
    demo = F.when(is_object(json_kind(v, "$.consumer_demographics")),
                  F.try_variant_get(v, "$.consumer_demographics", "map<string,int>"))
    return body.select(
        "doc_id",
        json_string(v, "$.region").alias("region"),
        json_string(v, "$.country").alias("country"),
        json_string(v, "$.period").alias("period"),
        json_number(v, "$.market_size_usd_millions").alias("market_size_usd_millions"),
        json_number(v, "$.yoy_growth_percent").alias("yoy_growth_percent"),
        json_number(v, "$.avg_spend_per_customer_usd").alias("avg_spend_per_customer_usd"),
        cats.alias("top_selling_categories"),
        demo.alias("consumer_demographics"),
        json_string_array(v, "$.emerging_trends").alias("emerging_trends"),
        json_string(v, "$.data_quality").alias("data_quality"),
    )


def latest_markets(markets: DataFrame) -> DataFrame:
    """Each country's market document with the latest valid ``Qn-YYYY`` period.

    Ties on the period go to the highest doc_id.  Markets are a small, fixed
    feed (one document per country and quarter).
    """
    valid = markets.filter(F.col("period").rlike(r"^Q[1-4]-\d{4}$") & F.col("country").isNotNull())
    key = F.struct(F.substring("period", 4, 4).cast("int"), F.substring("period", 2, 1).cast("int"), F.col("doc_id"))
    return valid.groupBy("country").agg(
        F.max_by(F.struct("market_size_usd_millions", "yoy_growth_percent"), key).alias("m")
    ).select("country", F.col("m.market_size_usd_millions").alias("market_size"),
             F.col("m.yoy_growth_percent").alias("growth"))
