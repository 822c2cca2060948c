"""Jobs that learn from past reservations: cancellations and returning guests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import returns
from staylens.operators.propensity import USED, booking_features, fit_and_score
from staylens.plans.star_schema import Star
from staylens.session import new_run_folder

TRAIN_UNTIL = "2024-07-31"
SCORE_FROM = "2024-08-01"
SCORE_TO = "2024-08-31"


def cancellation_propensity(spark: SparkSession, root: str, train_until: str = TRAIN_UNTIL,
                            score_from: str = SCORE_FROM, score_to: str = SCORE_TO) -> DataFrame:
    """Probability that each upcoming reservation is cancelled.

    The fitted model is stored with its training cutoff, and the validation
    figures (area under ROC, mean score against the actual cancellation
    share) are written beside it.
    """
    out = new_run_folder(spark, "cancellation_model")
    s = Star(spark, root)
    s.clean_with_channels().select(*USED).write.parquet(f"{out}/bookings")
    booking_features(spark.read.parquet(f"{out}/bookings"), s.hotels).write.parquet(f"{out}/features")
    feats = spark.read.parquet(f"{out}/features")
    result = fit_and_score(feats, train_until, score_from, score_to)
    result.model.write().overwrite().save(f"{out}/model")
    spark.createDataFrame(
        [(train_until, score_from, score_to, result.auc, result.mean_p, result.actual_share)],
        "training_cutoff string, scored_from string, scored_to string, auc double, "
        "mean_p_cancel double, actual_share double",
    ).write.mode("overwrite").parquet(f"{out}/validation")
    scores_path = f"{out}/scores"
    result.scores.select("booking_id", "p_cancel").write.mode("overwrite").parquet(scores_path)
    result.scores.unpersist()
    return spark.read.parquet(scores_path)


def guest_return_propensity(spark: SparkSession, root: str, as_of: str = "2024-07-31") -> DataFrame:
    """Chance that each past guest stays again in the month after ``as_of``, a month's last day."""
    path = new_run_folder(spark, "guest_stays") + "/stays"
    returns.completed_stays(Star(spark, root).clean, as_of).write.parquet(path)
    return returns.return_propensity(spark.read.parquet(path), as_of)
