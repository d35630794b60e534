"""Rule checks on the raw JSON document feeds, with a tagging and a quarantine mode.

Each document body is parsed once into a VARIANT and every rule is a
built-in expression over it, so validation is one narrow, codegen'd pass
per feed with no Python per document.  A rule on an optional field applies
only when the field is present; a field present with JSON null breaks its
type rule.  ``broken_rules`` lists the rules a document breaks;
``split_valid`` writes failing documents (with their rules) to a quarantine
folder and returns the passing ones, which is the error mode.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.sources.documents import is_integer, is_number, is_object, is_string, json_kind, spread
from sillage.sources.tables import Tables
from sillage.sources.workspace import new_folder

# Allowed values of the enumerated fields, as the feeds define them.
OCCASIONS = ["Wedding", "Office", "Date Night", "Casual", "Gym", "Formal", "Evening", "Travel", "Outdoor",
             "Special Event"]
WEATHERS = ["Hot", "Warm", "Mild", "Cool", "Cold", "Rainy", "Humid"]
CONCENTRATIONS = ["EDT", "EDP", "Parfum", "EDC", "Solid"]
REGIONS = ["Middle East", "South Asia", "Western Europe", "Eastern Europe", "North America", "South America",
           "Oceania", "East Asia", "Southeast Asia", "Africa"]
DATA_QUALITY = ["verified", "estimated", "preliminary", "unverified"]

_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
_PERIOD_TEXT = r"^Q[1-4]-\d{4}$"


def _doc() -> Column:
    """The parsed body of the document being checked."""
    return F.col("_v")


def _present(field: str) -> Column:
    return json_kind(_doc(), f"$.{field}").isNotNull()


def _get(field: str, type_name: str) -> Column:
    return F.try_variant_get(_doc(), f"$.{field}", type_name)


def _int_in(field: str, lo: int | None, hi: int | None) -> Column:
    """Breaks when present and not an integer within [lo, hi]."""
    ok = is_integer(json_kind(_doc(), f"$.{field}"))
    value = _get(field, "decimal(38,0)")
    if lo is not None:
        ok = ok & (value >= lo)
    if hi is not None:
        ok = ok & (value <= hi)
    return _present(field) & ~F.coalesce(ok, F.lit(False))


def _number_in(field: str, lo: float | None, hi: float | None) -> Column:
    ok = is_number(json_kind(_doc(), f"$.{field}"))
    value = _get(field, "double")
    if lo is not None:
        ok = ok & (value >= lo)
    if hi is not None:
        ok = ok & (value <= hi)
    return _present(field) & ~F.coalesce(ok, F.lit(False))


def _string_where(field: str, test: Callable[[Column], Column]) -> Column:
    ok = is_string(json_kind(_doc(), f"$.{field}")) & test(_get(field, "string"))
    return _present(field) & ~F.coalesce(ok, F.lit(False))


def _one_of(field: str, values: list[str]) -> Column:
    return _string_where(field, lambda s: s.isin(*values))


def _string_array(field: str) -> Column:
    """Breaks when present and not an array of non-empty strings."""
    arr = _get(field, "array<variant>")
    good = F.forall(arr, lambda e: (F.schema_of_variant(e) == "STRING")
                    & (F.length(F.try_variant_get(e, "$", "string")) > 0))
    ok = json_kind(_doc(), f"$.{field}").startswith("ARRAY") & good
    return _present(field) & ~F.coalesce(ok, F.lit(False))


def _body_object() -> Column:
    return ~F.coalesce(is_object(F.schema_of_variant(_doc())), F.lit(False))


def _parse(raw: DataFrame) -> DataFrame:
    return spread(raw).withColumn("_v", F.try_parse_json("body"))


def wear_session_rules() -> dict[str, Column]:
    """Rule name -> condition that is true when a wear-session document breaks it."""
    rules = {f"present_{f}": ~_present(f) for f in
             ("user_id", "username", "fragrance_id", "fragrance_name", "date", "occasion")}
    rules.update({
        "user_id_type": _int_in("user_id", 1, None),
        "fragrance_id_type": _int_in("fragrance_id", 1, None),
        "username_type": _string_where("username", lambda s: (F.length(s) >= 1) & (F.length(s) <= 100)),
        "fragrance_name_type": _string_where("fragrance_name", lambda s: F.length(s) >= 1),
        "date_format": _string_where("date", lambda s: s.rlike(_DATE_TEXT)),
        "occasion_value": _one_of("occasion", OCCASIONS),
        "mood_type": _string_where("mood", lambda s: s.isNotNull()),
        "weather_value": _one_of("weather", WEATHERS),
        "temperature_range": _int_in("temperature_celsius", -20, 55),
        "duration_range": _number_in("duration_hours", 0, 24),
        "compliments_range": _int_in("compliments_received", 0, 50),
        "notes_length": _string_where("notes", lambda s: F.length(s) <= 1000),
        "extra_data_type": _present("extra_data") & ~F.coalesce(is_object(json_kind(_doc(), "$.extra_data")), F.lit(False)),
    })
    return rules


def preference_log_rules() -> dict[str, Column]:
    """Rule name -> condition that is true when a preference-log document breaks it."""
    rules = {f"present_{f}": ~_present(f) for f in ("user_id", "username", "logged_at")}
    budget_ok = (is_object(json_kind(_doc(), "$.budget_range_usd"))
                 & is_number(json_kind(_doc(), "$.budget_range_usd.min"))
                 & is_number(json_kind(_doc(), "$.budget_range_usd.max"))
                 & (_get("budget_range_usd.min", "double") >= 0) & (_get("budget_range_usd.max", "double") >= 0))
    rules.update({
        "user_id_type": _int_in("user_id", 1, None),
        "username_type": _string_where("username", lambda s: F.length(s) >= 1),
        "logged_at_format": _string_where("logged_at", lambda s: s.rlike(_DATE_TEXT)),
        "favorite_notes_type": _string_array("favorite_notes"),
        "disliked_notes_type": _string_array("disliked_notes"),
        "preferred_occasions_type": _string_array("preferred_occasions"),
        "concentration_value": _one_of("preferred_concentration", CONCENTRATIONS),
        "budget_range": _present("budget_range_usd") & ~F.coalesce(budget_ok, F.lit(False)),
        "collection_size_range": _int_in("current_collection_size", 0, 10000),
    })
    return rules


def market_trend_rules() -> dict[str, Column]:
    """Rule name -> condition that is true when a market document breaks it."""
    rules = {f"present_{f}": ~_present(f) for f in
             ("region", "country", "period", "market_size_usd_millions", "yoy_growth_percent")}
    cats = _get("top_selling_categories", "array<variant>")

    def good_category(e: Column) -> Column:
        cat_kind = F.schema_of_variant(F.try_variant_get(e, "$.category", "variant"))
        share_kind = F.schema_of_variant(F.try_variant_get(e, "$.market_share_percent", "variant"))
        share = F.try_variant_get(e, "$.market_share_percent", "double")
        return (is_string(cat_kind) & (F.length(F.try_variant_get(e, "$.category", "string")) > 0)
                & is_number(share_kind) & (share >= 0) & (share <= 100))

    cats_ok = json_kind(_doc(), "$.top_selling_categories").startswith("ARRAY") & F.forall(cats, good_category)
    rules.update({
        "region_value": _one_of("region", REGIONS),
        "country_type": _string_where("country", lambda s: F.length(s) >= 2),
        "period_format": _string_where("period", lambda s: s.rlike(_PERIOD_TEXT)),
        "market_size_range": _number_in("market_size_usd_millions", 0, None),
        "growth_range": _number_in("yoy_growth_percent", -100, 200),
        "avg_spend_range": _number_in("avg_spend_per_customer_usd", 0, None),
        "categories_type": _present("top_selling_categories") & ~F.coalesce(cats_ok, F.lit(False)),
        "data_quality_value": _one_of("data_quality", DATA_QUALITY),
    })
    return rules


def broken_rules(raw: DataFrame, rules: dict[str, Column], object_rule: bool = True) -> DataFrame:
    """Add ``broken_rules`` (names of the rules the document breaks) to each raw document.

    With ``object_rule`` a body that is not a JSON object breaks only the
    object rule; the field rules are not evaluated on it.
    """
    names = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
                     lambda n: n.isNotNull())
    if object_rule:
        names = F.when(_body_object(), F.array(F.lit("body_object"))).otherwise(names)
    return _parse(raw).withColumn("broken_rules", names).drop("_v")


def tag_result(checked: DataFrame) -> DataFrame:
    """Tag mode: per document, the number of broken rules and whether it is valid."""
    n = F.size("broken_rules").cast("int")
    return checked.select("doc_id", n.alias("n_violations"), (n == 0).alias("valid"))


def split_valid(checked: DataFrame, quarantine_dir: str) -> DataFrame:
    """Error mode: write failing documents and their rules to ``quarantine_dir``; the passing ones."""
    checked.filter(F.size("broken_rules") > 0).write.mode("overwrite").parquet(quarantine_dir)
    return checked.filter(F.size("broken_rules") == 0).drop("broken_rules")


def _validate(raw: DataFrame, rules: dict[str, Column], object_rule: bool, mode: str,
              quarantine_dir: str | None, job: str) -> DataFrame:
    checked = broken_rules(raw, rules, object_rule)
    if mode == "tag":
        return tag_result(checked)
    if mode != "error":
        raise ValueError(f"mode must be 'tag' or 'error', not {mode!r}")
    folder = new_folder(raw.sparkSession, f"{job}-quarantine", quarantine_dir)
    passed = split_valid(checked, folder)
    return passed.select("doc_id", F.lit(0).alias("n_violations"), F.lit(True).alias("valid"))


def validate_wear_sessions(spark: SparkSession, data_dir: str, mode: str = "tag",
                           quarantine_dir: str | None = None) -> DataFrame:
    """Number of session rules each wear-session document breaks, and whether it is valid.

    In ``error`` mode failing documents are written, with their broken
    rules, to a quarantine folder and only the passing documents are returned.
    """
    return _validate(Tables(spark, data_dir).wear_sessions, wear_session_rules(), True, mode, quarantine_dir,
                     "wear-sessions")


def validate_preference_logs(spark: SparkSession, data_dir: str, mode: str = "tag",
                             quarantine_dir: str | None = None) -> DataFrame:
    """Number of preference rules each preference-log document breaks, and whether it is valid."""
    return _validate(Tables(spark, data_dir).preference_logs, preference_log_rules(), True, mode, quarantine_dir,
                     "preference-logs")


def validate_market_trends(spark: SparkSession, data_dir: str, mode: str = "tag",
                           quarantine_dir: str | None = None) -> DataFrame:
    """Number of market rules each market document breaks, and whether it is valid."""
    return _validate(Tables(spark, data_dir).market_trends, market_trend_rules(), False, mode, quarantine_dir,
                     "market-trends")
