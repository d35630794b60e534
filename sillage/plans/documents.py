"""Jobs over the wear-session, preference and market document feeds.

Documents are first read into typed frames (``sillage.sources.documents``);
aggregates then skip NULL fields in means and value counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.functions.columns import dec, ladder, round_half_even, sorted_set
from sillage.operators.joins import join_small
from sillage.sources.documents import market_trend_frame, preference_log_frame, wear_session_frame
from sillage.sources.tables import Tables


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return wear_session_frame(Tables(spark, data_dir).wear_sessions)


def preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return preference_log_frame(Tables(spark, data_dir).preference_logs)


def markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_trend_frame(Tables(spark, data_dir).market_trends)


def parse_wear_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wear-session JSON as a typed table; absent or mistyped fields are NULL."""
    return sessions(spark, data_dir)


def parse_preference_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated-preference JSON as a typed table."""
    return preferences(spark, data_dir)


def parse_market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market JSON as a typed table with nested categories and a label-to-number map."""
    return markets(spark, data_dir)


_INT = "('BIGINT','UBIGINT')"
_NUM = "('BIGINT','UBIGINT','DOUBLE')"

SESSIONS_CTE = f"""
WITH sd AS (SELECT doc_id, received_at, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM wear_sessions),
se AS (SELECT doc_id, received_at, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS b FROM sd),
sessions AS (SELECT doc_id, received_at,
  CASE WHEN json_type(b, '$.user_id') IN {_INT} THEN (b->>'$.user_id')::BIGINT END AS user_id,
  CASE WHEN json_type(b, '$.username') = 'VARCHAR' THEN b->>'$.username' END AS username,
  CASE WHEN json_type(b, '$.fragrance_id') IN {_INT} THEN (b->>'$.fragrance_id')::BIGINT END AS fragrance_id,
  CASE WHEN json_type(b, '$.fragrance_name') = 'VARCHAR' THEN b->>'$.fragrance_name' END AS fragrance_name,
  CASE WHEN json_type(b, '$.date') = 'VARCHAR' AND regexp_full_match(b->>'$.date', '\\d{{4}}-\\d{{2}}-\\d{{2}}')
       THEN try_strptime(b->>'$.date', '%Y-%m-%d')::DATE END AS session_date,
  CASE WHEN json_type(b, '$.occasion') = 'VARCHAR' THEN b->>'$.occasion' END AS occasion,
  CASE WHEN json_type(b, '$.mood') = 'VARCHAR' THEN b->>'$.mood' END AS mood,
  CASE WHEN json_type(b, '$.weather') = 'VARCHAR' THEN b->>'$.weather' END AS weather,
  CASE WHEN json_type(b, '$.temperature_celsius') IN {_INT} THEN (b->>'$.temperature_celsius')::INT END AS temperature_celsius,
  CASE WHEN json_type(b, '$.duration_hours') IN {_NUM} THEN (b->>'$.duration_hours')::DOUBLE END AS duration_hours,
  CASE WHEN json_type(b, '$.compliments_received') IN {_INT} THEN (b->>'$.compliments_received')::INT END AS compliments_received,
  CASE WHEN json_type(b, '$.notes') = 'VARCHAR' THEN b->>'$.notes' END AS notes,
  CASE WHEN json_type(b, '$.extra_data') = 'OBJECT' THEN json_extract(b, '$.extra_data')::VARCHAR END AS extra_data
FROM se)
"""

PARSE_WEAR_SESSIONS_SQL = SESSIONS_CTE + "SELECT * FROM sessions"


def _str_list(path):
    return (f"CASE WHEN json_type(b, '{path}') = 'ARRAY' THEN list_transform(list_filter(json_extract(b, '{path}[*]'),"
            f" lambda x: json_type(x) = 'VARCHAR'), lambda x: x->>'$') END")


PREFERENCES_CTE = f"""
WITH pd AS (SELECT doc_id, received_at, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM preference_logs),
pe AS (SELECT doc_id, received_at, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS b FROM pd),
prefs AS (SELECT doc_id, received_at,
  CASE WHEN json_type(b, '$.user_id') IN {_INT} THEN (b->>'$.user_id')::BIGINT END AS user_id,
  CASE WHEN json_type(b, '$.username') = 'VARCHAR' THEN b->>'$.username' END AS username,
  CASE WHEN json_type(b, '$.logged_at') = 'VARCHAR' AND regexp_full_match(b->>'$.logged_at', '\\d{{4}}-\\d{{2}}-\\d{{2}}')
       THEN try_strptime(b->>'$.logged_at', '%Y-%m-%d')::DATE END AS logged_date,
  {_str_list('$.favorite_notes')} AS favorite_notes,
  {_str_list('$.disliked_notes')} AS disliked_notes,
  {_str_list('$.preferred_occasions')} AS preferred_occasions,
  CASE WHEN json_type(b, '$.preferred_concentration') = 'VARCHAR' THEN b->>'$.preferred_concentration' END
    AS preferred_concentration,
  CASE WHEN json_type(b, '$.budget_range_usd') = 'OBJECT' AND json_type(b, '$.budget_range_usd.min') IN {_NUM}
       THEN (b->>'$.budget_range_usd.min')::DOUBLE END AS budget_min,
  CASE WHEN json_type(b, '$.budget_range_usd') = 'OBJECT' AND json_type(b, '$.budget_range_usd.max') IN {_NUM}
       THEN (b->>'$.budget_range_usd.max')::DOUBLE END AS budget_max,
  CASE WHEN json_type(b, '$.current_collection_size') IN {_INT} THEN (b->>'$.current_collection_size')::INT END
    AS current_collection_size
FROM pe)
"""

PARSE_PREFERENCE_LOGS_SQL = PREFERENCES_CTE + "SELECT * FROM prefs"

MARKETS_CTE = f"""
WITH md AS (SELECT doc_id, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM market_trends),
me AS (SELECT doc_id, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS b FROM md),
markets AS (SELECT doc_id,
  CASE WHEN json_type(b, '$.region') = 'VARCHAR' THEN b->>'$.region' END AS region,
  CASE WHEN json_type(b, '$.country') = 'VARCHAR' THEN b->>'$.country' END AS country,
  CASE WHEN json_type(b, '$.period') = 'VARCHAR' THEN b->>'$.period' END AS period,
  CASE WHEN json_type(b, '$.market_size_usd_millions') IN {_NUM} THEN (b->>'$.market_size_usd_millions')::DOUBLE END
    AS market_size_usd_millions,
  CASE WHEN json_type(b, '$.yoy_growth_percent') IN {_NUM} THEN (b->>'$.yoy_growth_percent')::DOUBLE END
    AS yoy_growth_percent,
  CASE WHEN json_type(b, '$.avg_spend_per_customer_usd') IN {_NUM} THEN (b->>'$.avg_spend_per_customer_usd')::DOUBLE END
    AS avg_spend_per_customer_usd,
  CASE WHEN json_type(b, '$.top_selling_categories') = 'ARRAY' THEN list_transform(
      json_extract(b, '$.top_selling_categories[*]'),
      lambda x: {{'category': CASE WHEN json_type(x, '$.category') = 'VARCHAR' THEN x->>'$.category' END,
            'market_share_percent': CASE WHEN json_type(x, '$.market_share_percent') IN {_NUM}
                                         THEN (x->>'$.market_share_percent')::DOUBLE END}}) END AS top_selling_categories,
  CASE WHEN json_type(b, '$.consumer_demographics') = 'OBJECT' THEN map_from_entries(list_transform(
      json_keys(b, '$.consumer_demographics'),
      lambda k: {{'k': k, 'v': (json_extract(b, '$.consumer_demographics') ->> k)::INT}})) END AS consumer_demographics,
  {_str_list('$.emerging_trends')} AS emerging_trends,
  CASE WHEN json_type(b, '$.data_quality') = 'VARCHAR' THEN b->>'$.data_quality' END AS data_quality
FROM me)
"""

PARSE_MARKET_TRENDS_SQL = MARKETS_CTE + "SELECT * FROM markets"


def sessions_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session count and mean compliments per product."""
    return sessions(spark, data_dir).groupBy("fragrance_id").agg(
        F.count("*").alias("n_sessions"), F.avg("compliments_received").alias("avg_compliments"))


SESSIONS_BY_PRODUCT_SQL = SESSIONS_CTE + """
SELECT fragrance_id, count(*) AS n_sessions, avg(compliments_received) AS avg_compliments FROM sessions GROUP BY 1
"""


def occasion_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session count and mean wearing time per occasion text."""
    return sessions(spark, data_dir).groupBy("occasion").agg(
        F.count("*").alias("n_sessions"), F.avg("duration_hours").alias("avg_duration"))


OCCASION_POPULARITY_SQL = SESSIONS_CTE + """
SELECT occasion, count(*) AS n_sessions, avg(duration_hours) AS avg_duration FROM sessions GROUP BY 1
"""


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration and compliments, and session count, per weather."""
    return sessions(spark, data_dir).groupBy("weather").agg(
        F.avg("duration_hours").alias("avg_duration"), F.avg("compliments_received").alias("avg_compliments"),
        F.count("*").alias("n_sessions"))


WEATHER_SUMMARY_SQL = SESSIONS_CTE + """
SELECT weather, avg(duration_hours) AS avg_duration, avg(compliments_received) AS avg_compliments, count(*) AS n_sessions
FROM sessions GROUP BY 1
"""


def long_sessions(spark: SparkSession, data_dir: str, hours: float = 5) -> DataFrame:
    """Sessions that lasted strictly longer than ``hours``."""
    return sessions(spark, data_dir).filter(F.col("duration_hours") > hours).select(
        "doc_id", "user_id", "fragrance_id", "duration_hours")


LONG_SESSIONS_SQL = SESSIONS_CTE + """
SELECT doc_id, user_id, fragrance_id, duration_hours FROM sessions WHERE duration_hours > 5
"""


def preference_lookups(spark: SparkSession, data_dir: str, concentration: str = "EDP",
                       floor: float = 200) -> DataFrame:
    """Logs preferring ``concentration`` with a budget floor of at least ``floor``."""
    p = preferences(spark, data_dir)
    return p.filter((F.col("preferred_concentration") == concentration) & (F.col("budget_min") >= floor)).select(
        "doc_id", "user_id", "budget_min")


PREFERENCE_LOOKUPS_SQL = PREFERENCES_CTE + """
SELECT doc_id, user_id, budget_min FROM prefs WHERE preferred_concentration = 'EDP' AND budget_min >= 200
"""


def market_lookups(spark: SparkSession, data_dir: str, growth: float = 10, pattern: str = "oud",
                   quality: str = "verified") -> DataFrame:
    """Markets growing fast, selling a category matching ``pattern`` (any case), or of a given quality."""
    m = markets(spark, data_dir)
    matches = F.filter("top_selling_categories", lambda c: c["category"].rlike("(?i)" + pattern))
    x = m.withColumn("first_match", F.get(matches, 0)["category"])
    keep = (F.col("yoy_growth_percent") >= growth) | F.col("first_match").isNotNull() | (F.col("data_quality") == quality)
    return x.filter(keep).select("doc_id", "country", "yoy_growth_percent", "first_match", "data_quality")


MARKET_LOOKUPS_SQL = MARKETS_CTE + """,
x AS (SELECT *, list_filter(top_selling_categories, lambda c: regexp_matches(c.category, 'oud', 'i'))[1].category AS first_match
      FROM markets)
SELECT doc_id, country, yoy_growth_percent, first_match, data_quality FROM x
WHERE yoy_growth_percent >= 10 OR first_match IS NOT NULL OR data_quality = 'verified'
"""


def region_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and total market size, mean customer spend and document count per region."""
    return markets(spark, data_dir).groupBy("region").agg(
        F.avg("market_size_usd_millions").alias("avg_size"), F.sum("market_size_usd_millions").alias("total_size"),
        F.avg("avg_spend_per_customer_usd").alias("avg_spend"), F.count("*").alias("n_documents"))


REGION_MARKET_SIZE_SQL = MARKETS_CTE + """
SELECT region, avg(market_size_usd_millions) AS avg_size, sum(market_size_usd_millions) AS total_size,
  avg(avg_spend_per_customer_usd) AS avg_spend, count(*) AS n_documents FROM markets GROUP BY 1
"""


def _means(**columns: str) -> list[Column]:
    """Two means of each column: an exact one, NULL if a value does not fit a decimal, and one of doubles."""
    out = []
    for name, c in columns.items():
        exact = F.col(c).try_cast("decimal(28,12)")
        out += [F.when(F.count(exact) == F.count(c), F.avg(exact)).alias(name), F.avg(F.col(c).cast("double")).alias(f"{name}_double")]
    return out


def _rounded(formula: Callable[..., Column], *means: str) -> Column:
    """``formula`` of the means, half to even; of exact means where there are any, so that ties are ties."""
    return F.coalesce(round_half_even(formula(*map(F.col, means)), 2),
                      round_half_even(formula(*(F.col(f"{m}_double") for m in means)), 2))


def weather_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted product performance per weather, rounded half to even."""
    g = sessions(spark, data_dir).groupBy("fragrance_id", "weather").agg(
        F.count("*").alias("n_sessions"),
        *_means(compliments="compliments_received", duration="duration_hours", temperature="temperature_celsius"))
    score = _rounded(lambda c, d: dec(0.5) * c + dec(0.3) * d + dec(0.2) * F.col("n_sessions"), "compliments", "duration")
    return g.select("fragrance_id", "weather", "n_sessions", score.alias("score"),
                    _rounded(lambda t: t, "temperature").alias("avg_temperature"))


WEATHER_PERFORMANCE_SQL = SESSIONS_CTE + """
SELECT fragrance_id, weather, count(*) AS n_sessions,
  round_even(0.5 * avg(compliments_received) + 0.3 * avg(duration_hours) + 0.2 * count(*), 2) AS score,
  round_even(avg(temperature_celsius), 2) AS avg_temperature
FROM sessions GROUP BY 1, 2
"""


def earliest_logs(prefs: DataFrame) -> DataFrame:
    """Each user's earliest preference log by (logged_date, doc_id); undated logs last."""
    order = F.struct(F.coalesce("logged_date", F.lit("9999-12-31").cast("date")), F.col("doc_id"))
    return prefs.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min_by(F.struct("favorite_notes", "preferred_concentration"), order).alias("log"))


def taste_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed wearing behaviour beside the earliest stated preferences, per user."""
    s = sessions(spark, data_dir).filter(F.col("user_id").isNotNull())
    seen = s.groupBy("user_id").agg(
        F.count("*").alias("n_sessions"), F.avg("duration_hours").alias("avg_duration"),
        F.avg("compliments_received").alias("avg_compliments"),
        sorted_set("fragrance_id").alias("products"), sorted_set("weather").alias("weathers"),
        sorted_set("mood").alias("moods"))
    logs = earliest_logs(preferences(spark, data_dir))
    x = seen.join(logs, "user_id", "left")
    return x.select(
        "user_id", "n_sessions", "avg_duration", "avg_compliments", "products", "weathers", "moods",
        F.col("log.favorite_notes").alias("favorite_notes"),
        F.col("log.preferred_concentration").alias("preferred_concentration"),
        F.when(F.col("log").isNotNull(), "Full").otherwise("Partial").alias("profile"))


_EARLIEST_LOG = """
lg AS (SELECT user_id, arg_min_null(favorite_notes, (coalesce(logged_date, DATE '9999-12-31'), doc_id)) AS favorite_notes,
          arg_min_null(preferred_concentration, (coalesce(logged_date, DATE '9999-12-31'), doc_id)) AS preferred_concentration
       FROM prefs WHERE user_id IS NOT NULL GROUP BY user_id)"""

TASTE_PROFILES_SQL = SESSIONS_CTE.rstrip() + ",\n" + PREFERENCES_CTE.strip()[len("WITH "):] + "," + _EARLIEST_LOG + """,
sv AS (SELECT user_id, count(*) AS n_sessions, avg(duration_hours) AS avg_duration,
          avg(compliments_received) AS avg_compliments, list_sort(list_distinct(list(fragrance_id))) AS products,
          list_sort(list_distinct(list(weather))) AS weathers, list_sort(list_distinct(list(mood))) AS moods
       FROM sessions WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT sv.*, lg.favorite_notes, lg.preferred_concentration,
  CASE WHEN lg.user_id IS NOT NULL THEN 'Full' ELSE 'Partial' END AS profile
FROM sv LEFT JOIN lg USING (user_id)
"""


def session_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sessions, reach, mean duration and compliments per session."""
    s = sessions(spark, data_dir)
    g = s.groupBy(F.date_format("session_date", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("n_sessions"), F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("fragrance_id").alias("n_products"), *_means(duration="duration_hours"),
        F.sum("compliments_received").alias("total_compliments"))
    return g.select(
        "month", "n_sessions", "n_users", "n_products", _rounded(lambda d: d, "duration").alias("avg_duration"),
        F.col("total_compliments").cast("bigint"),
        round_half_even(F.col("total_compliments").cast("decimal(20,0)") / F.col("n_sessions"), 2)
        .alias("compliments_per_session"))


SESSION_TIME_SERIES_SQL = SESSIONS_CTE + """
SELECT strftime(session_date, '%Y-%m') AS month, count(*) AS n_sessions, count(DISTINCT user_id) AS n_users,
  count(DISTINCT fragrance_id) AS n_products, round_even(avg(duration_hours), 2) AS avg_duration,
  sum(compliments_received)::BIGINT AS total_compliments,
  round_even(sum(compliments_received) / count(*), 2) AS compliments_per_session
FROM sessions GROUP BY 1
"""


def occasion_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occasion: sessions, reach, product set, duration and compliments."""
    s = sessions(spark, data_dir)
    g = s.groupBy("occasion").agg(
        F.count("*").alias("n_sessions"), F.count_distinct("user_id").alias("n_users"),
        sorted_set("fragrance_id").alias("products"), F.count_distinct("fragrance_id").alias("n_products"),
        F.avg("duration_hours").alias("avg_duration"),
        F.sum("compliments_received").cast("bigint").alias("total_compliments"),
        F.avg("compliments_received").alias("avg_compliments"))
    return g.withColumn("compliments_per_session", F.col("total_compliments") / F.col("n_sessions"))


OCCASION_INTELLIGENCE_SQL = SESSIONS_CTE + """
SELECT occasion, count(*) AS n_sessions, count(DISTINCT user_id) AS n_users,
  list_sort(list_distinct(list(fragrance_id))) AS products, count(DISTINCT fragrance_id) AS n_products,
  avg(duration_hours) AS avg_duration, sum(compliments_received)::BIGINT AS total_compliments,
  avg(compliments_received) AS avg_compliments, sum(compliments_received) / count(*) AS compliments_per_session
FROM sessions GROUP BY 1
"""


def preference_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated likes beside observed wearing for each user with a preference log."""
    p = preferences(spark, data_dir).filter(F.col("user_id").isNotNull())
    order = F.struct(F.coalesce("logged_date", F.lit("9999-12-31").cast("date")), F.col("doc_id"))
    logs = p.groupBy("user_id").agg(F.min_by("favorite_notes", order).alias("favorite_notes"))
    seen = sessions(spark, data_dir).groupBy("user_id").agg(
        sorted_set("fragrance_id").alias("products_worn"), sorted_set("occasion").alias("occasions_worn"),
        F.count("*").alias("n_sessions"), F.avg("duration_hours").alias("avg_duration"))
    x = logs.join(seen, "user_id", "left").withColumn("n_sessions", F.coalesce("n_sessions", F.lit(0)).cast("bigint"))
    return x.select("user_id", "favorite_notes", "products_worn", "occasions_worn", "n_sessions", "avg_duration",
                    F.when(F.col("n_sessions") > 2, "Sufficient").otherwise("Limited").alias("evidence"))


PREFERENCE_GAP_SQL = SESSIONS_CTE.rstrip() + ",\n" + PREFERENCES_CTE.strip()[len("WITH "):] + "," + _EARLIEST_LOG + """,
sv AS (SELECT user_id, list_sort(list_distinct(list(fragrance_id))) AS products_worn,
          list_sort(list_distinct(list(occasion))) AS occasions_worn, count(*) AS n_sessions,
          avg(duration_hours) AS avg_duration FROM sessions GROUP BY user_id)
SELECT lg.user_id, lg.favorite_notes, sv.products_worn, sv.occasions_worn, coalesce(sv.n_sessions, 0) AS n_sessions,
  sv.avg_duration, CASE WHEN coalesce(sv.n_sessions, 0) > 2 THEN 'Sufficient' ELSE 'Limited' END AS evidence
FROM lg LEFT JOIN sv USING (user_id)
"""


def trend_signals(spark: SparkSession, data_dir: str, min_markets: int = 1) -> DataFrame:
    """Emerging trends by how many market documents mention them."""
    m = markets(spark, data_dir)
    mentions = m.select("doc_id", "country", "region", "yoy_growth_percent",
                        F.explode(F.array_distinct("emerging_trends")).alias("trend"))
    g = mentions.groupBy("trend").agg(
        sorted_set("country").alias("countries"), sorted_set("region").alias("regions"),
        F.count("*").alias("mentions"), F.count_distinct("country").alias("_nc"),
        F.avg("yoy_growth_percent").alias("_g"))
    g = g.filter(F.col("mentions") >= min_markets)
    nc = F.col("_nc")
    return g.select("trend", "countries", "regions", "mentions", (nc * F.col("_g")).alias("strength"),
                    ladder([(nc >= 3, "Global"), (nc >= 2, "Regional")], "Single").alias("reach"))


TREND_SIGNALS_SQL = MARKETS_CTE + """,
t AS (SELECT doc_id, country, region, yoy_growth_percent, unnest(list_distinct(emerging_trends)) AS trend FROM markets)
SELECT trend, list_sort(list_distinct(list(country))) AS countries, list_sort(list_distinct(list(region))) AS regions,
  count(*) AS mentions, count(DISTINCT country) * avg(yoy_growth_percent) AS strength,
  CASE WHEN count(DISTINCT country) >= 3 THEN 'Global' WHEN count(DISTINCT country) >= 2 THEN 'Regional'
       ELSE 'Single' END AS reach
FROM t GROUP BY trend
"""


def market_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunity score per region and product category over category entries."""
    m = markets(spark, data_dir)
    cats = m.select("region", "country", "market_size_usd_millions", "yoy_growth_percent",
                    "avg_spend_per_customer_usd", F.explode("top_selling_categories").alias("c"))
    g = cats.groupBy("region", F.col("c.category").alias("category")).agg(
        *_means(growth="yoy_growth_percent", spend="avg_spend_per_customer_usd", share="c.market_share_percent"),
        F.sum("market_size_usd_millions").alias("total_size"),
        sorted_set("country").alias("countries"))
    score = _rounded(lambda g, s, m: dec(0.4) * g + dec(0.035) * s + dec(0.25) * m, "growth", "spend", "share")
    return g.select("region", "category", score.alias("score"), "total_size", "countries")


MARKET_OPPORTUNITY_SQL = MARKETS_CTE + """,
c AS (SELECT region, country, market_size_usd_millions, yoy_growth_percent, avg_spend_per_customer_usd,
             unnest(top_selling_categories) AS c FROM markets)
SELECT region, c.category AS category,
  round_even(0.4 * avg(yoy_growth_percent) + 0.035 * avg(avg_spend_per_customer_usd) + 0.25 * avg(c.market_share_percent), 2)
    AS score,
  sum(market_size_usd_millions) AS total_size, list_sort(list_distinct(list(country))) AS countries
FROM c GROUP BY 1, 2
"""


def sessions_for_user(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """Typed wear sessions of one user (all users when ``user_id`` is None)."""
    s = sessions(spark, data_dir)
    s = s if user_id is None else s.filter(F.col("user_id") == user_id)
    return s.select("doc_id", "user_id", "fragrance_id", "session_date", "occasion", "duration_hours",
                    "compliments_received")


SESSIONS_FOR_USER_SQL = SESSIONS_CTE + """
SELECT doc_id, user_id, fragrance_id, session_date, occasion, duration_hours, compliments_received FROM sessions
"""


def largest_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preference logs that state a collection size, largest first."""
    p = preferences(spark, data_dir).filter(F.col("current_collection_size").isNotNull())
    return p.select("doc_id", "user_id", "username", "current_collection_size").orderBy(
        F.desc("current_collection_size"), "doc_id")


LARGEST_COLLECTIONS_SQL = PREFERENCES_CTE + """
SELECT doc_id, user_id, username, current_collection_size FROM prefs WHERE current_collection_size IS NOT NULL
"""


def cost_per_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each bought product cost its buyer for every time it was worn; purchases and wears are counted apart."""
    pair = ["user_id", "fragrance_id"]
    bought = Tables(spark, data_dir).purchases.filter("user_id IS NOT NULL").groupBy(*pair).agg(
        F.count("*").alias("n_purchases"),
        F.coalesce(F.sum("price_paid"), F.lit(0)).cast("decimal(20,2)").alias("total_spent"))
    worn = sessions(spark, data_dir).groupBy(*pair).agg(F.count("*").alias("n_wears"), F.max("session_date").alias("last_worn"))
    return bought.join(worn, pair, "left").select(
        *pair, "n_purchases", "total_spent", F.coalesce("n_wears", F.lit(0)).alias("n_wears"), "last_worn",
        (F.col("total_spent").cast("double") / F.col("n_wears")).alias("cost_per_wear"))


COST_PER_WEAR_SQL = SESSIONS_CTE + """,
b AS (SELECT user_id, fragrance_id, count(*) AS n, coalesce(sum(price_paid), 0) AS s FROM (SELECT DISTINCT * FROM purchases)
  WHERE user_id IS NOT NULL GROUP BY 1, 2),
w AS (SELECT user_id, fragrance_id, count(*) AS n, max(session_date) AS last_worn FROM sessions GROUP BY 1, 2)
SELECT user_id, fragrance_id, b.n AS n_purchases, b.s::DECIMAL(20,2) AS total_spent, coalesce(w.n, 0) AS n_wears, last_worn,
  b.s::DOUBLE / w.n AS cost_per_wear
FROM b LEFT JOIN w USING (user_id, fragrance_id)
"""


def _status(given: str, found: str, given_name: str, known_name: str) -> Column:
    """Whether the id a document names exists, and under the name it gives."""
    return F.when(F.col(given).isNull(), "missing").when(F.col(found).isNull(), "unknown").when(
        F.col(given_name) != F.col(known_name), "renamed").otherwise("ok")


def reconcile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the users and products that documents name agree with the shop's own tables."""
    t = Tables(spark, data_dir)
    users = t.users.select("user_id", F.col("user_id").alias("known_user"), F.col("username").alias("known_username"))
    products = t.fragrances.select("fragrance_id", F.col("fragrance_id").alias("known_product"), F.col("name").alias("known_name"))
    user_status = _status("user_id", "known_user", "username", "known_username").alias("user_status")
    pair = ["user_id", "fragrance_id"]
    bought = t.purchase_feed.select(*pair).dropna().distinct().withColumn("bought", F.lit(True))
    worn = join_small(join_small(sessions(spark, data_dir).select("doc_id", *pair, "username", "fragrance_name"), users, ["user_id"],
                                 "left"), products, ["fragrance_id"], "left").join(bought, pair, "left")
    logs = join_small(preferences(spark, data_dir).select("doc_id", "user_id", "username"), users, ["user_id"], "left")
    return worn.select(
        F.lit("wear_sessions").alias("source"), "doc_id", user_status,
        _status("fragrance_id", "known_product", "fragrance_name", "known_name").alias("product_status"),
        F.coalesce("bought", F.lit(False)).alias("bought")).union(logs.select(
            F.lit("preference_logs"), "doc_id", user_status, F.lit(None).cast("string"), F.lit(None).cast("boolean")))


RECONCILE_DOCUMENTS_SQL = SESSIONS_CTE + "," + PREFERENCES_CTE.replace("WITH", "", 1) + """,
d AS (SELECT 'wear_sessions' AS source, doc_id, user_id, username, fragrance_id, fragrance_name FROM sessions
  UNION ALL SELECT 'preference_logs', doc_id, user_id, username, NULL, NULL FROM prefs)
SELECT source, doc_id,
  CASE WHEN d.user_id IS NULL THEN 'missing' WHEN d.user_id NOT IN (SELECT user_id FROM users) THEN 'unknown'
    WHEN d.username <> u.username THEN 'renamed' ELSE 'ok' END AS user_status,
  CASE WHEN source = 'preference_logs' THEN NULL WHEN d.fragrance_id IS NULL THEN 'missing'
    WHEN d.fragrance_id NOT IN (SELECT fragrance_id FROM fragrances) THEN 'unknown'
    WHEN d.fragrance_name <> f.name THEN 'renamed' ELSE 'ok' END AS product_status,
  CASE WHEN source = 'wear_sessions' THEN EXISTS (SELECT 1 FROM purchases p WHERE p.user_id = d.user_id
    AND p.fragrance_id = d.fragrance_id) END AS bought
FROM d LEFT JOIN users u ON u.user_id = d.user_id LEFT JOIN fragrances f ON f.fragrance_id = d.fragrance_id
"""
