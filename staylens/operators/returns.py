"""Which past guests are likely to stay again next month, learnt from what they did this month."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["stays", "recent", "spend", "nights", "away"]


def completed_stays(clean: DataFrame, as_of: str) -> DataFrame:
    """Stays of identified guests that began by ``as_of``; nothing later is ever looked at."""
    return (clean.where("status = 'stayed' and guest_id is not null").where(F.col("check_in_date") <= F.lit(as_of).cast("date"))
            .select("guest_id", "check_in_date", "check_out_date", "nights", "realized_amount"))


def guest_snapshot(stays: DataFrame, day: Column) -> DataFrame:
    """What was known on ``day`` of every guest who had left by then.

    Counts are per month on record, so that snapshots after a longer record stay comparable.
    """
    past = stays.where(F.col("check_in_date") <= day)
    begin = F.lit(past.agg(F.min("check_in_date")).first()[0]).cast("date")
    months = (F.datediff(day, begin) + 1) / 30
    guests = past.groupBy("guest_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("check_in_date") > F.date_sub(day, 31)).alias("lately"),
        F.sum("realized_amount").cast("double").alias("spent"), F.sum("nights").alias("slept"),
        F.min("check_out_date").alias("first_out"), F.max("check_out_date").alias("last_out"))
    return guests.where(F.col("first_out") <= day).select(
        "guest_id", F.log(F.col("n") / months).alias("stays"), F.log1p("lately").alias("recent"),
        F.log1p(F.col("spent") / months).alias("spend"), F.log(F.col("slept") / months).alias("nights"),
        F.log1p(F.greatest(F.datediff(day, F.col("last_out")), F.lit(0))).alias("away"))


def return_propensity(stays: DataFrame, as_of: str) -> DataFrame:
    """``guest_id, p_return`` for every guest who has left by ``as_of``.

    The model sees the guests known a month earlier and who of them stayed in the month up
    to ``as_of``.  If all or none did, there is nothing to learn and everyone gets their share.
    """
    now = F.lit(as_of).cast("date")
    before = F.last_day(F.add_months(now, -1))
    returned = stays.where(F.col("check_in_date") > before).select("guest_id", F.lit(1.0).alias("label")).distinct()
    train = guest_snapshot(stays, before).join(returned, "guest_id", "left").fillna(0.0, ["label"])
    guests = guest_snapshot(stays, now)
    share = train.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return guests.select("guest_id", F.lit(float(share)).alias("p_return"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LogisticRegression(regParam=0.001, maxIter=50)]).fit(train)
    return model.transform(guests).select("guest_id", vector_to_array("probability")[1].alias("p_return"))
