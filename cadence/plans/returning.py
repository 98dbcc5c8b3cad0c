"""Predicts which listeners play something in the coming week.

The model learns from the last known week: what each listener did before it,
and whether they came back in it.  It is then asked about the week after.  For
a test, that is the latest week of the plays, which the model never sees.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.parse import user_id_int

DAY = 86_400_000
WEEK = 7 * DAY
#: Days before the predicted week whose plays are counted apart.
SPANS = (2, 7, 14)
_log = logging.getLogger(__name__)


def habits(plays: DataFrame, until: int) -> DataFrame:
    """What each user played up to a time in epoch milliseconds, one row per user with a play."""
    ago = F.lit(until) - F.col("ts")
    recent = [F.log1p(F.count_if(ago < days * DAY)).alias(f"plays_{days}") for days in SPANS]
    seen = plays.where(F.col("ts") <= until).groupBy("user_id").agg(
        *recent, F.log1p(F.count("*")).alias("plays"), F.log1p(F.min(ago) / DAY).alias("last_play"), (F.max(ago) / DAY).alias("first_play"),
        F.count_distinct(F.floor(ago / DAY)).cast("double").alias("days"), F.log1p(F.count_distinct("sessionId")).alias("sessions"),
        (F.max(F.struct("ts", "level"))["level"] == "paid").cast("double").alias("paid"))
    return seen.withColumn("days_share", F.col("days") / (F.col("first_play") + 1))


def came_back(users: DataFrame, plays: DataFrame, since: int) -> DataFrame:
    """``users`` with ``label`` 1.0 for those who play within a week after a time, and 0.0 for the others."""
    later = plays.where((F.col("ts") > since) & (F.col("ts") <= since + WEEK)).select("user_id").distinct()
    return users.join(later.withColumn("label", F.lit(1.0)), "user_id", "left").fillna(0.0, ["label"])


def predict_returning(clean: DataFrame, path: str) -> DataFrame:
    """user_id, probability of a play in the latest week, for every user with an earlier play.

    ``clean`` are clean plays; those without a numeric user id are left out.
    The trained model is stored under ``path``/model, and its mean squared error
    in the latest week, beside that of the best single probability for
    everybody, under ``path``/report.  If the week that it learns from shows
    only one outcome, or none, everybody gets that outcome's share, or one half.
    """
    spark = clean.sparkSession
    plays = clean.select(user_id_int("userId").alias("user_id"), "ts", "sessionId", "level").where("user_id is not null")
    plays.write.parquet(f"{path}/plays")
    plays = spark.read.schema(plays.schema).parquet(f"{path}/plays")
    latest = plays.agg(F.max("ts")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "user_id int, probability double")
    start = latest - WEEK
    known = came_back(habits(plays, start - WEEK), plays, start - WEEK)
    users, returned = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    asked = habits(plays, start)
    if 0 < returned < users:
        features = [c for c in asked.columns if c != "user_id"]
        steps = [VectorAssembler(inputCols=features, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                 LogisticRegression(regParam=0.01)]
        Pipeline(stages=steps).fit(known).write().save(f"{path}/model")
        scored = PipelineModel.load(f"{path}/model").transform(asked)
        found = scored.select("user_id", vector_to_array("probability")[1].alias("probability"))
    else:
        found = asked.select("user_id", F.lit(returned / users if users else 0.5).alias("probability"))
    found.write.parquet(f"{path}/predictions")
    found = spark.read.schema(found.schema).parquet(f"{path}/predictions")

    share = F.avg("label")
    report = came_back(found, plays, start).agg(
        F.count("*").alias("users"), F.avg((F.col("probability") - F.col("label")) ** 2).alias("error"), (share * (1 - share)).alias("same_for_all"))
    report.write.parquet(f"{path}/report")
    _log.info("predicted the latest week's listeners: %s", spark.read.parquet(f"{path}/report").first())
    return found
