"""How likely each buyer is to buy again soon, learned from what earlier buyers went on to do."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.operators.quintiles import global_ntile
from sillage.sources.tables import Tables
from sillage.sources.workspace import new_folder

#: Days that a prediction looks ahead.
HORIZON = 90
_RECENT = (30, 90, 180, 365)
FEATURES = ["often", "since_last", "since_first", "pace", "days", *(f"last_{d}" for d in _RECENT)]


def buying_histories(purchases: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """One row per buyer and cutoff with a purchase known by then: its features, and ``again``.

    A purchase is known at a cutoff if it was made and had arrived before it.
    ``again`` is 1 if the buyer bought in the 90 days from the cutoff on.
    """
    at = purchases.filter("user_id IS NOT NULL").select(
        "user_id", "purchase_date", "loaded_at", F.explode(F.array(*map(F.lit, cutoffs))).alias("cutoff"))
    known = (F.col("purchase_date") < F.col("cutoff")) & (F.col("loaded_at") < F.col("cutoff").cast("timestamp_ntz"))
    age = F.date_diff("cutoff", "purchase_date")

    def log_count(rows: Column) -> Column:
        return F.log1p(F.count_if(rows).cast("double"))

    soon = (age <= 0) & (age > -HORIZON)
    rows = at.groupBy("user_id", "cutoff").agg(
        F.count_if(known).alias("n"), F.max(soon.cast("int")).cast("double").alias("again"),
        F.min(F.when(known, age)).alias("last"), F.max(F.when(known, age)).alias("first"),
        log_count(known).alias("often"), F.log1p(F.count_distinct(F.when(known, F.col("purchase_date")))).alias("days"),
        *(log_count(known & (age <= d)).alias(f"last_{d}") for d in _RECENT)).filter("n > 0")
    usual_gap = F.col("first") / F.col("n")
    return rows.select("user_id", "cutoff", "again", "often", "days", *(f"last_{d}" for d in _RECENT),
                       F.log("last").alias("since_last"), F.log("first").alias("since_first"),
                       F.log((F.col("last") + 1) / (usual_gap + 1)).alias("pace"))


def repeat_model(histories: DataFrame):
    """A function that adds ``probability`` to histories, learned from those given."""
    counts = histories.agg(F.count("*").alias("n"), F.coalesce(F.sum("again"), F.lit(0.0)).alias("again")).first()
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    if counts.again in (0, counts.n):  # nothing to tell apart
        return lambda rows: vector.transform(rows).withColumn("probability", F.lit((counts.again + 1) / (counts.n + 2)))
    model = LogisticRegression(labelCol="again", regParam=1e-4, probabilityCol="both").fit(vector.transform(histories))
    inside = F.least(F.greatest(vector_to_array("both")[1], F.lit(1e-9)), F.lit(1 - 1e-9))
    return lambda rows: model.transform(vector.transform(rows)).withColumn("probability", inside)


def prediction_quality(predicted: DataFrame) -> DataFrame:
    """Per fifth of the buyers, least likely first: mean probability and the share that bought again.

    ``ranked_right`` is the share of pairs, one who bought again and one who
    did not, in which the first had the higher probability.
    """
    ranked_right = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="again").evaluate(predicted)
    fifths = global_ntile(predicted.select("user_id", "probability", "again"), [F.col("probability"), F.col("user_id")], 5, "fifth")
    return fifths.groupBy("fifth").agg(
        F.count("*").alias("n_buyers"), F.avg("probability").alias("mean_probability"), F.avg("again").alias("share_again")).select(
        "*", F.lit(ranked_right).alias("ranked_right"))


def predict_repeat_buyers(spark: SparkSession, data_dir: str, as_of: str = "2025-07-01", out_dir: str | None = None) -> DataFrame:
    """Probability that each buyer buys again in the 90 days from ``as_of`` on; only what was known before is used.

    Buying changes with the season and the shop's age, so the model learns from
    the latest 90 days alone.  One that learned from the 90 days before them
    predicts them, as a test; how well is written to ``quality`` in the job's
    folder, as ``prediction_quality`` describes.
    """
    day = dt.date.fromisoformat(as_of)
    folder = new_folder(spark, "repeat-buyers", out_dir)
    known = Tables(spark, data_dir).purchases_where(
        (F.col("purchase_date") < F.lit(day)) & (F.col("loaded_at") < F.lit(day).cast("timestamp_ntz")))
    cutoffs = [day - dt.timedelta(days=HORIZON * k) for k in range(3)]
    histories = buying_histories(known, cutoffs)
    histories.write.parquet(f"{folder}/histories")
    histories = spark.read.schema(histories.schema).parquet(f"{folder}/histories")
    now, latest, before = (histories.filter(F.col("cutoff") == F.lit(c)) for c in cutoffs)
    prediction_quality(repeat_model(before)(latest)).write.parquet(f"{folder}/quality")
    return repeat_model(latest)(now).select("user_id", "probability")
