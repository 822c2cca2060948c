"""Hand-checked values on a tiny made-up chain of three hotels and eight bookings."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staylens.operators.nights import stay_nights as expand_nights
from staylens.plans import actions, bookings, occupancy, quality
from staylens.plans.star_schema import Star
from tests import fixtures


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return fixtures.write_folder(spark, str(tmp_path_factory.mktemp("golden")))


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_room_nights_per_hotel(spark, golden):
    rows = by_key(occupancy.unused_capacity(spark, golden), "property_id")
    assert {k: v["available"] for k, v in rows.items()} == {1: 12, 2: 8, 3: 4}
    assert {k: v["occupied"] for k, v in rows.items()} == {1: 6, 2: 2, 3: 0}
    assert rows[3]["unsold"] == 4 and rows[3]["empty_rows"] == 4


def test_nightly_room_revenue_and_cent_split(spark, golden):
    daily = Star(spark, golden).daily
    per_night = {r.stay_date.isoformat(): r.rev for r in
                 daily.groupBy("stay_date").agg(F.sum("room_revenue").alias("rev")).collect()}
    assert per_night == {"2022-07-29": Decimal("113.34"), "2022-07-30": Decimal("83.33"),
                         "2022-07-31": Decimal("133.33"), "2022-08-01": Decimal("140.00")}
    b1 = (expand_nights(Star(spark, golden).clean).filter(F.col("booking_id") == "b1")
          .orderBy("night_no").collect())
    assert [r.nightly_amount for r in b1] == [Decimal("33.34"), Decimal("33.33"), Decimal("33.33")]


def test_booking_measures(spark, golden):
    summary = by_key(bookings.booking_summary(spark, golden), "property_id")
    assert (summary[1]["bookings"], summary[1]["cancelled"]) == (4, 1)
    assert (summary[2]["bookings"], summary[2]["cancelled"], summary[2]["no_show"]) == (4, 1, 1)
    assert 3 not in summary
    real = by_key(bookings.revenue_realization(spark, golden), "property_id")
    assert real[1]["booked_revenue"] == Decimal("470.00")
    assert real[2]["realized_revenue"] == Decimal("190.00")
    total = sum(r["realized_revenue"] for r in real.values()) / sum(
        r["booked_revenue"] for r in real.values())
    assert float(total) == pytest.approx(0.7125)
    ratings = by_key(bookings.service_rating(spark, golden), "property_id")
    assert ratings[1]["mean_rating"] == pytest.approx(4.5)
    assert ratings[2]["mean_rating"] == pytest.approx(2.5)


def test_commission_and_leakage(spark, golden):
    fees = {r.channel: r.commission for r in bookings.commission_cost(spark, golden).collect()}
    assert sum(fees.values()) == Decimal("63.50")
    leak = {r.cause: r.amount for r in bookings.revenue_leakage(spark, golden).collect()}
    assert leak == {"cancellation": Decimal("150.00"), "no_show": Decimal("70.00"),
                    "discount": Decimal("10.00"), "commission": Decimal("63.50"),
                    "net_revenue": Decimal("506.50")}
    assert sum(leak.values()) == Decimal("800.00")


def test_recommendation_targets(spark, golden):
    direct = actions.direct_booking_targets(spark, golden).collect()
    assert [r.property_id for r in direct] == [1]
    assert direct[0].ota_commission == Decimal("49.50")
    assert direct[0].chain_ota_share == pytest.approx(5 / 8)
    loyal = actions.loyalty_candidates(spark, golden, as_of="2022-08-02").collect()
    assert [(r.guest_id, r.stays, r.spend) for r in loyal] == [(1, 3, Decimal("340.00"))]
    assert [r.property_id for r in actions.service_targets(spark, golden).collect()] == [2]
    cities = actions.low_demand_cities(spark, golden).collect()
    assert [(r.city, r.unsold) for r in cities] == [("Eastvale", 4)]
    acts = actions.action_list(spark, golden).collect()
    assert sorted((r.action, r.entity_id) for r in acts) == [
        ("city_marketing", "Eastvale"), ("improve_service", "2"), ("loyalty_offer", "1"),
        ("strengthen_direct", "1")]


def test_name_and_city_is_not_a_key(spark, golden):
    dup = quality.duplicate_hotel_names(spark, golden).collect()
    assert [(r.property_name, r.city, r.properties, r.property_ids) for r in dup] == [
        ("Harbor", "Northport", 2, [1, 2])]


def test_day_types(spark, golden):
    rows = by_key(occupancy.day_type_comparison(spark, golden), "property_id")
    # Friday 29 July and Monday 1 August are weekdays; 30 and 31 July the weekend.
    assert rows[1]["weekday_occupancy"] == pytest.approx(2 / 6)
    assert rows[1]["weekend_occupancy"] == pytest.approx(4 / 6)
