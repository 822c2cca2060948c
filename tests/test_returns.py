"""Return chances: quality on a month the model never saw, and months that teach nothing."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from staylens.operators import returns
from staylens.plans.propensity import guest_return_propensity
from staylens.plans.star_schema import Star
from tests.conftest import data_dir
from tests.fixtures import D


def test_ranks_guests_by_what_they_did_next(spark):
    folder = data_dir("sf0.01")
    found = guest_return_propensity(spark, folder)
    august = (Star(spark, folder).clean.where("status = 'stayed' and check_in_date between '2024-08-01' and '2024-08-31'")
              .select("guest_id", F.lit(1.0).alias("label")).distinct())
    scored = found.join(august, "guest_id", "left").fillna(0.0, ["label"]).cache()
    area = BinaryClassificationEvaluator(rawPredictionCol="p_return").evaluate(scored)
    mean, share, n, guests = scored.agg(F.avg("p_return"), F.avg("label"), F.count("*"), F.count_distinct("guest_id")).first()
    print("area", area, "mean", mean, "share", share)
    assert n == guests and area >= 0.75 and abs(mean - share) <= 0.08


def test_months_without_returns(spark):
    # Made-up stays; guest 2 has not left yet.
    stays = spark.createDataFrame([(1, D("2024-06-01"), D("2024-06-02"), 1, 10), (2, D("2024-07-30"), D("2024-08-02"), 3, 10)],
                                  "guest_id long, check_in_date date, check_out_date date, nights int, realized_amount long")
    assert [tuple(r) for r in returns.return_propensity(stays, "2024-07-31").collect()] == [(1, 0.0)]
    assert returns.return_propensity(stays.where("false"), "2024-07-31").isEmpty()
