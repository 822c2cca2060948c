"""Checked refreshes, front-desk stays, overbooking limits and split forecasts on made-up data."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from staylens.operators import demand
from staylens.plans import occupancy, publishing, warehouse
from tests import fixtures
from tests.fixtures import D, booking


def test_only_sound_versions_are_published(spark, tmp_path):
    out = str(tmp_path / "out")
    folder = fixtures.write_folder(spark, str(tmp_path / "data"))
    assert publishing.published_version(spark, out) is None
    checks = {r.check_name: tuple(r)[1:] for r in publishing.refresh_checked(spark, folder, out).collect()}
    assert checks == {"reservations": (8, 8, True, True), "nights": (8, 8, True, True), "revenue": (570, 570, True, True),
                      "capacity": (24, 24, True, True), "rejects": (0, 0, True, True)}
    first = publishing.published_version(spark, out)
    assert occupancy.city_month_occupancy(spark, first).count() == 4
    # A reservation with an unknown channel is rejected, which is more than 5 % of nine.
    spoilt = booking("bad", 1, "STD", 1, "2022-07-01", "2022-07-29", "2022-07-30", "fax", "stayed", None, 1, 1)
    folder = fixtures.write_folder(spark, str(tmp_path / "data2"), bookings=[*fixtures.BOOKINGS, spoilt])
    checks = {r.check_name: (r.passed, r.published) for r in publishing.refresh_checked(spark, folder, out).collect()}
    assert checks["rejects"] == (False, False) and checks["reservations"] == (True, False)
    assert publishing.published_version(spark, out) == first
    publishing.refresh_checked(spark, folder, out, max_reject_share=0.2)
    assert publishing.published_version(spark, out) != first


def test_desk_stays_join_the_nightly_fact(spark, tmp_path):
    head = "booking_id,property_id,room_id,check_in_date,check_out_date,status,rating,booked_amount,guest_note"
    lines = [head, "d1,1,std,29-Jul-22,31-Jul-22,Stayed,,25.01,", "b1,1,STD,29-Jul-22,31-Jul-22,stayed,,10,",
             "d2,9,STD,29-Jul-22,31-Jul-22,stayed,,10,", "d3,1,STD,29-Jul-22,30-Jul-22,stayed,4,10,", ",1,STD,29-Jul-22,30-Jul-22,stayed,4,10,",
             "d3,1,STD,29-Jul-22,30-Jul-22,stayed,9,10,", "d4,1,DLX,,30-Jul-22,stayed,,10,", "d5,1,DLX,29-Jul-22,30-Jul-22,cancelled,,10,"]
    folder = fixtures.write_folder(spark, str(tmp_path), desk_lines=[("f.csv", n, line) for n, line in enumerate(lines, 1)])
    found = {tuple(r) for r in warehouse.desk_backfill(spark, folder).collect()}
    assert found == {(1, "STD", D("2022-07-29"), 2, 1, Decimal("12.51"), 2, Decimal("45.85"), False),
                     (1, "STD", D("2022-07-30"), 2, 1, Decimal("12.50"), 3, Decimal("95.83"), True)}


def test_reservation_limits(spark):
    pairs = [(10, 0.8), (1, 0.5), (0, 0.3), (40, 1.0), (3000, 0.9), (5, 0.01)]
    found = spark.createDataFrame(pairs, "capacity int, rate double").withColumn("n", demand.most_reservations(0.05)("capacity", "rate"))

    def too_many(n, rooms, rate):
        return sum(math.comb(n, k) * rate ** k * (1 - rate) ** (n - k) for k in range(rooms + 1, n + 1))
    limits = {(r.capacity, r.rate): r.n for r in found.collect()}
    assert limits[40, 1.0] == 40 and 3000 < limits[3000, 0.9] < 3000 / 0.9
    for rooms, rate in [(10, 0.8), (1, 0.5), (0, 0.3), (5, 0.01)]:
        n = limits[rooms, rate]
        assert too_many(n, rooms, rate) <= 0.05 < too_many(n + 1, rooms, rate)
