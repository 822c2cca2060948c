"""Streaming jobs: the current state survives stops and restarts, and later
versions (including cancellations) replace earlier ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from staylens.operators.cleaning import latest_versions
from staylens.plans import streams
from staylens.streaming.changelog import current_state
from tests import fixtures
from tests.fixtures import booking

# First load: two reservations, b9 still confirmed and holding two nights.
FIRST = [
    booking("b1", 1, "STD", 1, "2022-07-01", "2022-07-29", "2022-08-01", "ota_a", "stayed", 4,
            100, 100, updated="2022-08-01T09:00:00"),
    booking("b9", 2, "STD", 6, "2022-07-01", "2022-07-30", "2022-08-01", "Direct_Web ",
            "Confirmed", None, 90, 0, updated="2022-07-02T09:00:00"),
]
# Second load: b9 is cancelled, b1 arrives again as an exact copy, and an
# older b9 version arrives late and must not win.
SECOND = [
    booking("b9", 2, "STD", 6, "2022-07-01", "2022-07-30", "2022-08-01", "direct_web",
            "cancelled", None, 90, 0, updated="2022-07-20T09:00:00"),
    FIRST[0],
    booking("b9", 2, "STD", 6, "2022-07-01", "2022-07-30", "2022-08-01", "direct_web",
            "confirmed", None, 85, 0, updated="2022-07-01T09:00:00"),
]


def _state(df):
    return {r.booking_id: (r.status, r.updated_at.isoformat()[:19])
            for r in df.select("booking_id", "status", "updated_at").collect()}


def _append_bookings(spark, folder, rows):
    fixtures.frame(spark, "bookings", rows).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "bookings.parquet"))


def test_upsert_resumes_after_restart(spark, tmp_path):
    folder = fixtures.write_folder(spark, str(tmp_path / "data"), bookings=FIRST)
    out = str(tmp_path / "out")
    first = streams.booking_stream_upsert(spark, folder, out=out)
    assert _state(first) == {"b1": ("stayed", "2022-08-01T09:00:00"),
                             "b9": ("confirmed", "2022-07-02T09:00:00")}
    _append_bookings(spark, folder, SECOND)
    second = streams.booking_stream_upsert(spark, folder, out=out)
    assert second.count() == 2
    assert _state(second) == {"b1": ("stayed", "2022-08-01T09:00:00"),
                              "b9": ("cancelled", "2022-07-20T09:00:00")}
    # The stream's state equals the batch cleaning of the whole log.
    batch = latest_versions(spark.read.parquet(os.path.join(folder, "bookings.parquet")))
    assert _state(second) == _state(batch)
    # A rerun with nothing new changes nothing and doubles nothing.
    again = streams.booking_stream_upsert(spark, folder, out=out)
    assert sorted(again.collect()) == sorted(second.collect())


def test_rooms_on_books_retracts_cancellations(spark, tmp_path):
    folder = fixtures.write_folder(spark, str(tmp_path / "data"), bookings=FIRST)
    out = str(tmp_path / "out")
    before = streams.stream_rooms_on_books(spark, folder, out=out)
    held = {(r.property_id, r.stay_date.isoformat()): r.rooms
            for r in before.filter(F.col("property_id") == 2).collect()}
    assert held == {(2, "2022-07-30"): 1, (2, "2022-07-31"): 1}
    _append_bookings(spark, folder, SECOND)
    after = streams.stream_rooms_on_books(spark, folder, out=out)
    assert after.filter(F.col("property_id") == 2).count() == 0
    assert after.filter(F.col("property_id") == 1).agg(F.sum("rooms")).first()[0] == 3


def test_status_changes_counted_once_per_version(spark, tmp_path):
    # The change log arrives in updated_at order; the second load repeats a
    # version of the first as an exact copy, which must count once.
    early = [booking("b9", 2, "STD", 6, "2022-07-01", "2022-07-30", "2022-08-01", "Direct_Web ",
                     "Confirmed", None, 90, 0, updated="2022-07-02T09:00:00"),
             booking("b1", 1, "STD", 1, "2022-07-01", "2022-07-29", "2022-08-01", "ota_a",
                     "stayed", 4, 100, 100, updated="2022-07-10T09:00:00")]
    late = [early[1],
            booking("b9", 2, "STD", 6, "2022-07-01", "2022-07-30", "2022-08-01", "direct_web",
                    "cancelled", None, 90, 0, updated="2022-07-20T09:00:00")]
    folder = fixtures.write_folder(spark, str(tmp_path / "data"), bookings=early)
    out = str(tmp_path / "out")
    streams.stream_status_changes_daily(spark, folder, out=out)
    _append_bookings(spark, folder, late)
    daily = streams.stream_status_changes_daily(spark, folder, out=out)
    got = {(r.day.isoformat(), r.channel, r.status): r.changes for r in daily.collect()}
    assert got == {("2022-07-02", "direct_web", "confirmed"): 1,
                   ("2022-07-10", "ota_a", "stayed"): 1,
                   ("2022-07-20", "direct_web", "cancelled"): 1}


def test_status_changes_count_rows_that_arrive_late(spark, tmp_path):
    # One file for each batch, and the newest version comes first.
    rows = [booking(f"b{n}", 1, "STD", 1, "2022-07-01", "2022-07-29", "2022-08-01", "ota_a",
                    "stayed", 4, 100, 100, updated=f"2022-{month}-10T09:00:00")
            for n, month in enumerate(("12", "07", "09", "08"))]
    folder = fixtures.write_folder(spark, str(tmp_path / "data"), bookings=rows[:1])
    out = str(tmp_path / "out")
    for row in rows[1:]:
        streams.stream_status_changes_daily(spark, folder, out=out)
        _append_bookings(spark, folder, [row])
    daily = streams.stream_status_changes_daily(spark, folder, out=out)
    assert {r.day.isoformat()[5:7]: r.changes for r in daily.collect()} == {
        "12": 1, "07": 1, "09": 1, "08": 1}


def test_replayed_and_unfinished_batches(spark, tmp_path):
    def version(k, day, status):
        return booking(f"k{k}", 1, "STD", 1, "2022-07-01", "2022-07-29", "2022-08-01", "ota_a", status, None, 9, 9,
                       updated=f"2022-08-{day:02}T00:00:00")
    batches = [fixtures.frame(spark, "bookings", rows) for rows in (
        [version(k, 1, "confirmed") for k in range(200)],
        [version(1, 2, "stayed"), version(2, 2, "stayed"), version(2, 2, "stayed")],
        [version(1, 1, "confirmed"), version(3, 3, "cancelled")])]
    path = str(tmp_path / "table")
    table = current_state(spark, path)

    def statuses():
        rows = current_state(spark, path).read().collect()
        assert len(rows) == 200 == len({r.booking_id for r in rows})
        return {r.booking_id: r.status for r in rows if r.status != "confirmed"}

    def folders():
        return {d for d, _, files in os.walk(tmp_path / "table" / "rows") if "bucket=" in d and files}
    table.merge(batches[0], 0)
    first = folders()
    table.merge(batches[1], 1)
    assert statuses() == {"k1": "stayed", "k2": "stayed"}
    # Only the buckets of the two bookings were written again.
    assert 1 <= len(folders() - first) <= 2 and first <= folders()
    # A batch that failed before its commit was complete is not seen, and its replay starts over.
    os.remove(tmp_path / "table" / "commits" / "1" / "_SUCCESS")
    assert statuses() == {}
    restarted = current_state(spark, path)
    restarted.merge(batches[1], 1)
    restarted.merge(batches[1], 1)
    restarted.merge(batches[2], 2)
    assert statuses() == {"k1": "stayed", "k2": "stayed", "k3": "cancelled"}
    # An empty batch commits the same rows.
    restarted.merge(batches[2].where("false"), 3)
    assert statuses() == {"k1": "stayed", "k2": "stayed", "k3": "cancelled"}


def test_no_input_gives_an_empty_table(spark, tmp_path):
    assert current_state(spark, str(tmp_path / "none")).read().isEmpty()


def test_overdue_alerts_do_not_depend_on_arrival(spark, tmp_path):
    def version(name, updated, status="confirmed", leaves="2022-08-01"):
        return booking(name, 1, "STD", 1, "2022-07-01", "2022-07-29", leaves, "ota_a", status, None, 9, 9, updated=updated)
    # Made-up histories; stays end on 1 August, so alerts fall due on 15 August.
    rows = [version("settled", "2022-07-02T00:00:00"), version("settled", "2022-08-15T00:00:00", "Stayed"),
            version("late", "2022-07-02T00:00:00"), version("late", "2022-08-15T00:00:01", "No-Show"),
            version("open", "2022-07-02T00:00:00"), version("open", "2022-09-01T00:00:00", " Confirmed"),
            version("endless", "2022-07-02T00:00:00", leaves=None), version("future", "2022-07-02T00:00:00", leaves="2022-08-20")]
    results = []
    for n, order in enumerate((rows, rows[::-1])):
        folder, out = str(tmp_path / f"data{n}"), str(tmp_path / f"out{n}")
        fixtures.write_folder(spark, folder, bookings=order[:3])
        streams.overdue_reservations(spark, folder, out=out)
        _append_bookings(spark, folder, [*order[3:], order[0]])
        found = streams.overdue_reservations(spark, folder, out=out)
        results.append(sorted((r.booking_id, r.due_at.isoformat()[:19], r.withdrawn_at and r.withdrawn_at.isoformat()[:19])
                              for r in found.collect()))
    assert results[0] == results[1] == [
        ("late", "2022-08-15T00:00:00", "2022-08-15T00:00:01"), ("open", "2022-08-15T00:00:00", "2022-09-01T00:00:00"),
        ("open", "2022-09-01T00:00:00", None)]
