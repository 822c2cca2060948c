"""Figures that late booking versions change: the refreshed KPI cube and closed months."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from staylens.operators.cleaning import clean_bookings
from staylens.plans import closing, cube_store
from staylens.plans.star_schema import Star
from tests import fixtures
from tests.conftest import data_dir
from tests.fixtures import D, booking, money

# Versions written after the chain's own, all made up: b1 moves to August, b4 arrives as an exact copy,
# and n1 is new and runs into September.
LATE = [
    booking("b1", 1, "STD", 1, "2022-07-01", "2022-08-02", "2022-08-04", "ota_a", "stayed", 4, 100, 90,
            updated="2022-12-05T00:00:00"),
    fixtures.BOOKINGS[3],
    booking("n1", 3, "STD", 9, "2022-08-01", "2022-08-31", "2022-09-02", "agent", "stayed", None, 70, 70,
            updated="2022-12-01T00:00:00"),
]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def _months(files):
    return {part for f in files for part in f.split(os.sep) if part.startswith("month=")}


def test_a_large_month_is_stored_by_several_tasks(spark, tmp_path):
    rows = [booking(f"m{k:03}", 1, "STD", k, "2022-06-01", "2022-07-10", "2022-07-12", "agent", "stayed", None, 60, 60)
            for k in range(400)]
    folder = fixtures.write_folder(spark, str(tmp_path / "data"), bookings=rows)
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(joined)
    spark.conf.set(joined, "false")
    try:
        cube_store.CubeStore(spark, folder, str(tmp_path / "store")).load(fixtures.frame(spark, "bookings", rows))
    finally:
        spark.conf.set(joined, before)
    stored = spark.read.parquet(str(tmp_path / "store" / "versions")).where("booking_id is not null")
    parts = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert sum(parts) == 400 and max(parts) <= 200


def test_restatement_by_hand(spark, tmp_path):
    # July 2022 closes on 10 August, August on 10 September.
    rows = [
        booking("same", 1, "STD", 1, "2022-07-01", "2022-07-10", "2022-07-11", "agent", "stayed", None, 50, 50),
        booking("moved", 1, "STD", 1, "2022-07-01", "2022-07-10", "2022-07-11", "agent", "stayed", None, 40, 40),
        booking("moved", 1, "STD", 1, "2022-07-01", "2022-08-10", "2022-08-11", "agent", "stayed", None, 40, 40,
                updated="2022-09-10T00:00:00"),
        booking("fixed", 1, "STD", 1, "2022-07-01", "2022-07-10", "2022-07-11", "agent", "stayed", None, 30, 30,
                updated="2022-08-09T23:59:59"),
        booking("fixed", 1, "STD", 1, "2022-07-01", "2022-07-10", "2022-07-11", "agent", "stayed", None, 30, 20,
                updated="2022-08-10T00:00:00"),
        booking("spoilt", 2, "STD", 1, "2022-07-01", "2022-07-10", "2022-07-11", "agent", "stayed", None, 9, 9),
        booking("spoilt", 2, "STD", 1, "2022-07-01", "2022-07-10", "2022-07-11", "fax", "stayed", None, 9, 9,
                updated="2022-10-10T00:00:00"),
    ]
    folder = fixtures.write_folder(spark, str(tmp_path), bookings=[*rows, rows[1], rows[2]])
    july, august = D("2022-07-01"), D("2022-08-01")
    assert _rows(closing.month_close_restatement(spark, folder)) == _rows_of([
        (1, july, money(120), money(70), money(-50), 0, 1, 1), (1, august, money(0), money(40), money(40), 1, 0, 0),
        (2, july, money(9), money(0), money(-9), 0, 1, 0)])


def _rows_of(rows):
    return sorted(rows, key=str)


def test_restatement_matches_cleaning_each_month_at_its_closing(spark):
    folder = data_dir("sf0.001")
    raw = Star(spark, folder).raw
    month = F.trunc("check_in_date", "month").alias("month_start")

    def clean(rows):
        return clean_bookings(rows, raw.hotels, raw.room_types, raw.channels).select(
            "booking_id", "property_id", month, "realized_amount")
    now = {(r.booking_id, r.property_id, r.month_start): r.realized_amount for r in clean(raw.bookings).collect()}
    closed = {}
    for start in {m for _, _, m in now}:
        following = (start + dt.timedelta(days=31)).replace(day=1)
        close = dt.datetime.combine(following + dt.timedelta(days=9), dt.time(), dt.timezone.utc)
        for r in clean(raw.bookings.where(F.col("updated_at") < F.lit(close))).where(F.col("month_start") == start).collect():
            closed[r.booking_id, r.property_id, r.month_start] = r.realized_amount
    want = {}
    for key in {*now, *closed}:
        sums = want.setdefault(key[1:], [0, 0, 0, 0, 0])
        sums[0] += closed.get(key, 0)
        sums[1] += now.get(key, 0)
        sums[2] += key not in closed
        sums[3] += key not in now
        sums[4] += key in closed and key in now and closed[key] != now[key]
    got = {(r.property_id, r.month_start): [r.closed_revenue, r.current_revenue, r.added, r.removed, r.changed]
           for r in closing.month_close_restatement(spark, folder).collect()}
    assert got == want
    assert sum(v[2] for v in want.values()) > 0
