"""Jobs whose result has no exact SQL form, checked against brute force:
sketch estimates against exact counts and ranks, the cancellation model by
its held-out quality, and the SQL views by the tables behind them."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from staylens.plans import guests, propensity
from staylens.plans.star_schema import Star
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_approx_distinct_guests_close_to_exact(spark, folder):
    est = guests.approx_distinct_guests(spark, folder)
    clean = Star(spark, folder).clean.filter(F.col("guest_id").isNotNull())
    exact = (clean.groupBy("property_id", F.trunc("check_in_date", "month").alias("month_start"))
                  .agg(F.countDistinct("guest_id").alias("exact")))
    rows = est.join(exact, ["property_id", "month_start"], "full").collect()
    assert rows and all(r.guests_est is not None and r.exact is not None for r in rows)
    for r in rows:
        if r.exact < 100:
            assert r.guests_est == r.exact
        else:
            assert abs(r.guests_est - r.exact) <= 0.05 * r.exact


def _check_ranks(values, result, by, qs, names, count_name, col):
    """Each returned quantile occurs in its group and its rank is within 1%
    of the group's size of the exact rank ceil(q * n)."""
    joined = values.join(result, by)
    aggs = [F.count("*").alias("n")]
    for n in names:
        aggs += [F.count_if(F.col(col) < F.col(n)).alias(f"{n}_lo"),
                 F.count_if(F.col(col) == F.col(n)).alias(f"{n}_eq")]
    stats = joined.groupBy(*by, count_name, *names).agg(*aggs).collect()
    assert len(stats) == result.count()
    for r in stats:
        n = r["n"]
        assert r[count_name] == n
        for q, name in zip(qs, names):
            lo, eq = r[f"{name}_lo"], r[f"{name}_eq"]
            assert eq > 0, f"{name}={r[name]} does not occur in its group"
            target = -(-q * n // 1)
            assert lo + 1 <= target + 0.01 * n and lo + eq >= target - 0.01 * n
        assert r[names[0]] <= r[names[1]] <= r[names[2]]


def test_lead_time_quantiles_within_rank_error(spark, folder):
    result = guests.approx_lead_time_quantiles(spark, folder)
    values = Star(spark, folder).clean_with_channels().select(
        "channel_type", F.datediff("check_in_date", "booking_date").alias("lead_days"))
    _check_ranks(values, result, ["channel_type"], (0.5, 0.9, 0.99), ("p50", "p90", "p99"),
                 "bookings", "lead_days")


def test_nightly_rate_quartiles_within_rank_error(spark, folder):
    result = guests.approx_nightly_rate_quantiles(spark, folder)
    s = Star(spark, folder)
    stays = (s.clean.filter(F.col("status") == "stayed")
             .join(s.hotels.select("property_id", "city"), "property_id", "left")
             .select("city", "room_id",
                     (F.col("realized_amount").cast("double") / F.col("nights"))
                     .alias("nightly_price")))
    _check_ranks(stays, result, ["city", "room_id"], (0.25, 0.5, 0.75), ("p25", "p50", "p75"),
                 "stays", "nightly_price")


def _auc(scores: pd.DataFrame) -> float:
    """Area under ROC by the rank-sum formula, ties given their mean rank."""
    ranks = scores["p_cancel"].rank(method="average")
    pos = scores["label"] == 1
    n_pos, n_neg = int(pos.sum()), int((~pos).sum())
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_cancellation_propensity_held_out_quality(spark, folder):
    scores = propensity.cancellation_propensity(spark, folder)
    clean = Star(spark, folder).clean
    scored = clean.filter(F.col("check_in_date").between(F.lit("2024-08-01").cast("date"),
                                                         F.lit("2024-08-31").cast("date")))
    joined = scores.join(scored.select("booking_id", (F.col("status") == "cancelled")
                                       .cast("int").alias("label")), "booking_id", "full")
    pdf = joined.toPandas()
    assert len(pdf) == scored.count() > 0
    assert pdf["p_cancel"].notna().all() and pdf["label"].notna().all()
    assert pdf["booking_id"].is_unique
    assert pdf["p_cancel"].between(0.0, 1.0).all()
    assert _auc(pdf) >= 0.55
    assert abs(pdf["p_cancel"].mean() - pdf["label"].mean()) <= 0.05
