"""Cancellation model: its scores and the stored pipeline agree, and only scores are kept."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array

from staylens.operators.propensity import fit_and_score


def test_scores_are_those_of_the_whole_pipeline(spark, scratch):
    # Made-up reservations; the last city appears only after the training period.
    (spark.range(600).selectExpr(
        "concat('b', id) as booking_id", "date_add(date'2024-07-01', cast(id % 60 as int)) as check_in_date",
        "if(id % 7 < 2 or id % 5 = 0, 1.0D, 0.0D) as label", "cast(id % 7 as double) as lead_days", "1.0D + id % 3 as nights",
        "ln(100.0D + id) as log_nightly_price", "cast(id % 2 as double) as prior_bookings", "1.0D as has_guest",
        "if(id % 5 = 0, 'STD', 'DLX') as room_id", "'web' as channel", "'direct' as channel_type",
        "if(id % 60 > 50, 'new', 'old') as city", "'Resort' as category", "cast(id % 7 as string) as check_in_dow")
     .write.parquet(f"{scratch}/features"))
    features = spark.read.parquet(f"{scratch}/features")
    result = fit_and_score(features, "2024-07-31", "2024-08-01", "2024-08-31")
    assert result.scores.columns == ["booking_id", "label", "p_cancel"]
    scores = {r.booking_id: r.p_cancel for r in result.scores.collect()}
    whole = result.model.transform(features.where("check_in_date > '2024-07-31'"))
    expected = {r[0]: r[1] for r in whole.select("booking_id", vector_to_array("probability")[1]).collect()}
    assert len(scores) == 290 and scores == pytest.approx(expected)
    assert result.auc > 0.9
    result.scores.unpersist()
