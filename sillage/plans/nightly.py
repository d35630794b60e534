"""The recommendation lists that the shop shows: the best products each user does not know yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sillage.operators.grid import grid_join
from sillage.operators.joins import join_small
from sillage.operators.quintiles import global_position
from sillage.sources.tables import Tables
from sillage.sources.workspace import new_folder, store

#: Neighbours with more products are not met product by product.
LARGE_OWNER = 1_000
#: Folders that the lists are dealt to by user, so that a page view opens one of them.
USER_GROUPS = 64


def _group(user_id: Column) -> Column:
    return F.pmod(F.xxhash64(user_id.cast("long")), F.lit(USER_GROUPS)).cast("int")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    return store(rows, new_folder(rows.sparkSession, name))


def _best_first(products: DataFrame, by_country: DataFrame, by_circle: DataFrame, circles: DataFrame) -> DataFrame:
    """(list, place, fragrance_id): every product in the list '', each country's sold ones and each circle's in their own."""
    circle = join_small(circles.distinct().join(by_circle, "circle").join(products, "fragrance_id"), by_country,
                        ["country", "fragrance_id"], "left").withColumn("n_country_buyers", F.coalesce("n_country_buyers", F.lit(0)))
    rows = products.select(F.lit("").alias("list"), "fragrance_id", F.lit(0).alias("n"), F.lit(0).alias("n_country_buyers"), "n_buyers").union(
        by_country.join(products, "fragrance_id").select(_own_list(), "fragrance_id", F.lit(0), "n_country_buyers", "n_buyers")).union(
        circle.select(_circle_list(), "fragrance_id", "n_in_circle", "n_country_buyers", "n_buyers"))
    placed = global_position(rows, [F.col("list"), F.desc("n"), F.desc("n_country_buyers"), F.desc("n_buyers"), F.col("fragrance_id")])
    starts = placed.groupBy("list").agg(F.min("_pos").alias("start"))
    return join_small(placed, starts, ["list"]).select("list", (F.col("_pos") - F.col("start")).alias("place"), "fragrance_id")


def _own_list() -> Column:
    return F.concat(F.lit("in "), "country").alias("list")


def _circle_list() -> Column:
    return F.when(F.col("circle").isNotNull(), F.concat_ws(" in ", F.concat(F.lit("of "), "circle"), "country")).alias("list")


def recommendation_lists(users: DataFrame, fragrances: DataFrame, purchases: DataFrame, ratings: DataFrame,
                         taste_links: DataFrame, k: int = 10, large_owner: int = LARGE_OWNER) -> DataFrame:
    """The ``k`` best products for every user, among those that the user neither bought nor rated.

    Products bought by more of the user's taste neighbours come first, then
    those with more buyers in the user's country, then with more buyers.

    No user meets the whole catalog.  A product that no neighbour bought can
    only be in the list if it is among the first ``k`` unknown ones of the
    country's or of all best-sellers, so a user who knows n products needs
    k + n places of each.  The same holds for neighbours with more than
    ``large_owner`` products, such as resellers: users of one country with the
    same ones (a circle) share a list of what these bought.
    """
    people = users.select("user_id", "country")
    ids = people.select("user_id")
    pair = ["user_id", "fragrance_id"]
    bought = purchases.select(*pair).distinct().join(ids, "user_id", "left_semi").join(
        fragrances.select("fragrance_id"), "fragrance_id", "left_semi")
    known = bought.union(ratings.select(*pair).join(ids, "user_id", "left_semi").join(
        fragrances.select("fragrance_id"), "fragrance_id", "left_semi")).distinct()
    buyers = bought.groupBy("fragrance_id").agg(F.count("*").alias("n_buyers"))
    products = fragrances.select("fragrance_id").join(buyers, "fragrance_id", "left").select(
        "fragrance_id", F.coalesce("n_buyers", F.lit(0)).alias("n_buyers"))
    by_country = bought.join(people.dropna(), "user_id").groupBy("country", "fragrance_id").agg(
        F.count("*").alias("n_country_buyers"))

    neighbours = taste_links.select(F.col("src_user_id").alias("reader"), F.col("dst_user_id").alias("user_id")).distinct().join(
        ids.withColumnRenamed("user_id", "reader"), "reader", "left_semi")
    large = _stored(bought.groupBy("user_id").count().filter(F.col("count") > large_owner).select("user_id"), "owners")
    by_neighbours = grid_join(join_small(neighbours, large, ["user_id"], "left_anti"), bought, ["user_id"]).groupBy(
        F.col("reader").alias("user_id"), "fragrance_id").agg(F.count("*").alias("n_neighbours"))
    in_circle = join_small(neighbours, large, ["user_id"], "left_semi").groupBy(F.col("reader").alias("user_id")).agg(
        F.sort_array(F.collect_set("user_id")).alias("owners")).withColumn("circle", F.array_join("owners", " "))
    people = _stored(people.join(in_circle, "user_id", "left"), "readers")
    circles = people.filter("circle IS NOT NULL").select("circle", "country", "owners")
    by_circle = _stored(grid_join(circles.select("circle", F.explode("owners").alias("user_id")).distinct(), bought, ["user_id"]).groupBy(
        "circle", "fragrance_id").agg(F.count("*").alias("n_in_circle")), "circles")

    lists = people.join(known.groupBy("user_id").agg(F.count("*").alias("n_known")), "user_id", "left").select(
        "user_id", "n_known", F.explode(F.array_compact(F.array(F.lit(""), _own_list(), _circle_list()))).alias("list"))
    places = lists.select("user_id", "list", F.explode(F.sequence(
        F.lit(0), F.coalesce("n_known", F.lit(0)) + (k - 1))).alias("place"))
    listed = join_small(places, _best_first(products, by_country, by_circle, circles.select("circle", "country")), [
        "list", "place"]).select(*pair, F.lit(0).alias("n_neighbours"))

    unknown = by_neighbours.union(listed).groupBy(*pair).agg(F.max("n_neighbours").alias("n_neighbours")).join(
        known, pair, "left_anti")
    wanted = join_small(unknown.join(people.drop("owners"), "user_id"), by_circle, ["circle", "fragrance_id"], "left").withColumn(
        "n_neighbours", F.col("n_neighbours") + F.coalesce("n_in_circle", F.lit(0)))
    counted = join_small(join_small(wanted, products, ["fragrance_id"]), by_country, ["country", "fragrance_id"], "left").withColumn(
        "n_country_buyers", F.coalesce("n_country_buyers", F.lit(0)))
    best = Window.partitionBy("user_id").orderBy(
        F.desc("n_neighbours"), F.desc("n_country_buyers"), F.desc("n_buyers"), "fragrance_id")
    return counted.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= k).select(
        "user_id", "position", "fragrance_id", "n_neighbours", "n_country_buyers", "n_buyers")


def list_of_user(spark: SparkSession, table_dir: str, user_id: int) -> DataFrame:
    """One user's stored list; reads one folder, and in it only the parts whose range of ids holds the user."""
    return spark.read.parquet(table_dir).filter((F.col("user_group") == _group(F.lit(user_id))) & (F.col("user_id") == user_id)).drop(
        "user_group").orderBy("position")


def nightly_recommendations(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Write every user's ``k`` recommendations as a table from which ``list_of_user`` reads one list alone."""
    t = Tables(spark, data_dir)
    lists = recommendation_lists(t.users, t.fragrances, t.purchase_feed, t.ratings,
                                 t.graph_links.filter(F.col("kind") == "SIMILAR_TASTE"), k)
    table_dir = new_folder(spark, "recommendations", out_dir)
    grouped = lists.withColumn("user_group", _group(F.col("user_id")))
    grouped.repartitionByRange("user_group", "user_id").sortWithinPartitions("user_group", "user_id", "position").write.partitionBy(
        "user_group").parquet(table_dir)
    return spark.read.schema(grouped.schema).parquet(table_dir).drop("user_group")


NIGHTLY_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT user_id, fragrance_id FROM purchases WHERE user_id IN (SELECT user_id FROM users)),
known AS (SELECT user_id, fragrance_id FROM b UNION SELECT user_id, fragrance_id FROM ratings),
n AS (SELECT l.src_user_id AS user_id, b.fragrance_id, count(DISTINCT b.user_id) AS n FROM graph_links l
  JOIN b ON b.user_id = l.dst_user_id WHERE l.kind = 'SIMILAR_TASTE' GROUP BY 1, 2),
c AS (SELECT u.country, b.fragrance_id, count(*) AS n FROM b JOIN users u USING (user_id) GROUP BY 1, 2),
a AS (SELECT fragrance_id, count(*) AS n FROM b GROUP BY 1),
r AS (SELECT u.user_id, f.fragrance_id, coalesce(n.n, 0) AS n_neighbours, coalesce(c.n, 0) AS n_country_buyers,
    coalesce(a.n, 0) AS n_buyers
  FROM users u CROSS JOIN fragrances f LEFT JOIN n ON n.user_id = u.user_id AND n.fragrance_id = f.fragrance_id
  LEFT JOIN c ON c.country = u.country AND c.fragrance_id = f.fragrance_id LEFT JOIN a ON a.fragrance_id = f.fragrance_id
  ANTI JOIN known k ON k.user_id = u.user_id AND k.fragrance_id = f.fragrance_id),
o AS (SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n_neighbours DESC, n_country_buyers DESC, n_buyers DESC,
    fragrance_id) AS position, fragrance_id, n_neighbours, n_country_buyers, n_buyers FROM r)
SELECT * FROM o WHERE position <= 10
"""
