"""Operators on small made-up inputs with hand-worked answers, including dirty rows."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens import schemas
from staylens.functions.labels import standardize_labels, status_label
from staylens.operators import cleaning, forecast, star
from staylens.operators.calendar import build_calendar, parse_calendar
from staylens.sources.tables import quarantine_malformed, read_csv_checked, read_table
from tests import fixtures

D = dt.date.fromisoformat


def test_calendar_parse_and_weeks(spark):
    raw = spark.createDataFrame(
        [("01-May-22", "May 22", "W 19", "weekend"), ("06-May-22", "May 22", "W 19", "weekeday"),
         ("07-May-22", "May 22", "W 19", "weekend"), ("08-May-22", "May 22", "W 20", "weekend"),
         ("01-Jun-22", "Jun 22", "W 23", "weekeday"), ("31-Jul-22", "Jul 22", "W 32", "weekend"),
         ("31-Jun-22", "Jun 22", "W 27", " Weekeday ")],
        schemas.CALENDAR_DAYS)
    rows = {r.day_text: r for r in parse_calendar(raw).collect()}
    assert rows["01-May-22"].week_no == 19 and rows["01-May-22"].week_start == D("2022-05-01")
    assert rows["06-May-22"].day_type == "weekday"
    assert rows["08-May-22"].week_start == D("2022-05-08")
    assert rows["01-Jun-22"].week_start == D("2022-05-29")
    assert rows["31-Jul-22"].week_start == D("2022-07-31")
    bad = rows["31-Jun-22"]
    assert bad.date is None and bad.month_start is None and bad.week_start is None
    assert bad.week_no == 27 and bad.day_type == "weekday"


def test_generated_calendar_follows_sunday_weeks(spark):
    cal = {r.date: r for r in build_calendar(spark, "2022-05-01", "2022-07-31").collect()}
    assert len(cal) == 92
    assert cal[D("2022-05-07")].week_no == 19 and cal[D("2022-05-08")].week_no == 20
    assert cal[D("2022-07-31")].week_no == 32
    assert cal[D("2022-05-06")].day_type == "weekday"
    assert sum(r.day_type == "weekend" for r in cal.values()) == 27


def test_labels(spark):
    df = spark.createDataFrame([(" Weekeday ",), ("weekend",), ("  ",)], "t string")
    out = [r.t for r in df.select(standardize_labels(F.col("t"), {"weekeday": "weekday"})
                                  .alias("t")).collect()]
    assert out == ["weekday", "weekend", None]
    st = spark.createDataFrame([(" No Show",), ("no-show",), ("CANCELED",), ("Stayed ",)], "s string")
    assert [r.s for r in st.select(status_label(F.col("s")).alias("s")).collect()] == [
        "no_show", "no_show", "cancelled", "stayed"]


def test_csv_header_check_and_malformed_lines(spark, scratch):
    good = os.path.join(scratch, "rooms.csv")
    with open(good, "w") as f:
        f.write("room_id,room_class,max_guests\nSTD,Standard,2\nDLX,Deluxe,2,extra\n")
    df = read_csv_checked(spark, good, schemas.ROOM_TYPES)
    assert [r.room_id for r in df.select("room_id").collect()] == ["STD"]
    assert df.count() == 1
    stored = quarantine_malformed(spark, good, schemas.ROOM_TYPES, os.path.join(scratch, "bad"))
    assert [tuple(r) for r in stored.collect()] == [("DLX", "DLX,Deluxe,2,extra")]
    swapped = os.path.join(scratch, "swapped.csv")
    with open(swapped, "w") as f:
        f.write("room_class,room_id,max_guests\nStandard,STD,2\n")
    with pytest.raises(ValueError):
        read_csv_checked(spark, swapped, schemas.ROOM_TYPES)


def test_malformed_booking_lines_are_no_clean_bookings(spark, scratch):
    names = ",".join(schemas.BOOKINGS.fieldNames())
    # Made-up reservations: a sound one, one with two fields too many, one with a word as rating.
    line = "{},1,STD,1,2022-07-01,2022-07-29,2022-08-01,ota_a,stayed,{},100.00,100.00,,2022-08-05T10:00:00Z{}"
    with open(os.path.join(scratch, "bookings.csv"), "w") as f:
        f.write("\n".join([names, line.format("b1", 4, ""), line.format("b2", 4, ",x,y"), line.format("b3", "four", "")]))
    bookings = read_table(spark, scratch, "bookings", "csv")
    clean = cleaning.clean_bookings(bookings, *_dims(spark))
    assert [r.booking_id for r in clean.select("booking_id").collect()] == ["b1"]


def test_csv_part_with_other_column_order_fails(spark, scratch):
    os.mkdir(os.path.join(scratch, "room_types.csv"))
    for part, text in (("a", "room_id,room_class,max_guests\nSTD,Standard,2\n"),
                       ("b", "room_class,room_id,max_guests\nDeluxe,DLX,2\n")):
        with open(os.path.join(scratch, "room_types.csv", f"{part}.csv"), "w") as f:
            f.write(text)
    with pytest.raises(Exception, match="(?i)header"):
        read_table(spark, scratch, "room_types", "csv").collect()


def _dims(spark):
    return (fixtures.frame(spark, "hotels", fixtures.HOTELS),
            fixtures.frame(spark, "room_types", fixtures.ROOM_TYPES),
            fixtures.frame(spark, "channels", fixtures.CHANNELS))


def test_validation_reports_every_reason(spark):
    bad = fixtures.booking("b2", 1, " std", 2, "2022-07-30", "2022-07-30", "2022-07-30",
                           "Direct_Web ", "Stayed", 9, 50, 50)
    orphan = fixtures.booking("b9", 99, "STD", 2, "2022-07-30", "2022-07-30", "2022-07-31",
                              "direct_web", "stayed", None, 50, 50)
    older_ok = fixtures.booking("b3", 1, "DLX", 1, "2022-07-20", "2022-07-31", "2022-08-02",
                                "ota_a", "confirmed", None, 200, None, updated="2022-07-20T09:00:00")
    b = fixtures.frame(spark, "bookings", [bad, bad, orphan, fixtures.BOOKINGS[0],
                                           fixtures.BOOKINGS[0], older_ok])
    validated = cleaning.validate_bookings(cleaning.latest_versions(b), *_dims(spark))
    clean, rejects = cleaning.split_valid(validated)
    rej = {r.booking_id: r.reasons for r in rejects.collect()}
    assert rej == {"b2": ["bad_rating", "bad_stay"], "b9": ["unknown_property"],
                   "b3": ["bad_amount", "unknown_status"]}
    assert [r.booking_id for r in clean.collect()] == ["b1"]


def test_a_valid_older_version_never_stands_in(spark):
    good_old = fixtures.booking("b1", 1, "STD", 1, "2022-07-01", "2022-07-29", "2022-08-01",
                                "ota_a", "stayed", 4, 100, 100, updated="2022-08-01T00:00:00")
    bad_new = fixtures.booking("b1", 1, "STD", 1, "2022-07-01", "2022-07-29", "2022-08-01",
                               "ota_a", "refunded", 4, 100, 100, updated="2022-08-09T00:00:00")
    b = fixtures.frame(spark, "bookings", [good_old, bad_new])
    clean, rejects = cleaning.split_valid(
        cleaning.validate_bookings(cleaning.latest_versions(b), *_dims(spark)))
    assert clean.count() == 0
    assert [(r.raw_status, r.reasons) for r in rejects.collect()] == [("refunded", ["unknown_status"])]


def test_duplicates_and_dependencies(spark):
    h = spark.createDataFrame(
        [(1, "Brand", "Luxury", " Aria ", None), (2, "Brand", "luxury ", "aria", None),
         (3, "Brand", "BUSINESS", "Aria", None), (4, "Other", None, "ARIA", None)],
        schemas.HOTELS)
    cur = {r.property_id: r for r in cleaning.curate_hotels(h).collect()}
    assert {r.city for r in cur.values()} == {"Aria"}
    assert cur[2].category == "Luxury" and cur[4].category is None
    v = cleaning.dependency_violations(cleaning.curate_hotels(h), "property_name", "category",
                                       "property_id").collect()
    assert [(r.property_id, r.expected_category) for r in v] == [(3, "Luxury")]


def test_overbooking_is_flagged_not_clipped(spark):
    stays = [fixtures.booking(f"x{i}", 3, "STD", i, "2022-07-01", "2022-07-29", "2022-07-30",
                              "direct_web", "stayed", None, 80, 80) for i in range(2)]
    b = fixtures.frame(spark, "bookings", stays)
    clean, _ = cleaning.split_valid(cleaning.validate_bookings(cleaning.latest_versions(b),
                                                               *_dims(spark)))
    inv = fixtures.frame(spark, "inventory", [(3, "STD", D("2022-07-29"), 1),
                                              (3, "STD", D("2022-07-29"), 1),
                                              (3, "STD", D("2022-07-30"), None)])
    daily = star.daily_performance(clean, inv).collect()
    assert [(r.stay_date, r.capacity, r.occupied, r.overbooked) for r in daily] == [
        (D("2022-07-29"), 1, 2, True)]


def _daily(spark, rows):
    return spark.createDataFrame(
        rows, "property_id long, room_id string, stay_date date, capacity int, occupied long, "
              "room_revenue decimal(28,2)")


def test_seasonal_forecast_recovers_weekday_pattern(spark):
    start = D("2022-06-05")
    rows = []
    for i in range(28):
        d = start + dt.timedelta(days=i)
        occ = 16 if d.weekday() >= 5 else 10
        rows.append((1, "STD", d, 30, occ, Decimal("0.00")))
    out = forecast.forecast_seasonal(_daily(spark, rows), start + dt.timedelta(days=27), 14, 4)
    for r in out.collect():
        assert r.forecast == (16 if r.target_date.weekday() >= 5 else 10)


def test_trend_forecast_extends_the_line(spark):
    rows = [(1, "STD", D("2024-05-01") + dt.timedelta(days=t), 100, 5 + t, Decimal("0.00"))
            for t in range(28)]
    out = forecast.forecast_trend(_daily(spark, rows), "2024-05-28", 14).collect()
    first = [r for r in out if r.target_date == D("2024-05-29")][0]
    assert first.forecast == pytest.approx(33.0)
    assert first.slope == pytest.approx(1.0)


def test_pickup_forecast(spark):
    # Past Saturdays had 6 rooms booked a week ahead and ended with 9; the
    # target Saturday has 4 booked a week ahead.
    as_of = D("2022-07-02")
    past = [as_of - dt.timedelta(days=7 * k) for k in range(4)]
    target = as_of + dt.timedelta(days=7)
    rows, daily_rows = [], []
    n = 0
    for s in past:
        for i in range(9):
            booked = s - dt.timedelta(days=10 if i < 6 else 2)
            rows.append(fixtures.booking(f"p{n}", 1, "STD", None, booked.isoformat(),
                                         s.isoformat(), (s + dt.timedelta(days=1)).isoformat(),
                                         "direct_web", "stayed", None, 50, 50))
            n += 1
        daily_rows.append((1, "STD", s, 20, 9, Decimal("450.00")))
    for i in range(4):
        rows.append(fixtures.booking(f"t{i}", 1, "STD", None, "2022-06-20", target.isoformat(),
                                     (target + dt.timedelta(days=1)).isoformat(), "direct_web",
                                     "stayed", None, 50, 50))
    b = fixtures.frame(spark, "bookings", rows)
    clean, _ = cleaning.split_valid(cleaning.validate_bookings(cleaning.latest_versions(b),
                                                               *_dims(spark)))
    out = forecast.forecast_pickup(clean, _daily(spark, daily_rows), as_of, 14, 4)
    hit = out.filter(F.col("target_date") == F.lit(target)).collect()[0]
    assert hit.booked_now == 4 and hit.forecast == pytest.approx(7.0)


def test_backtest_scores(spark):
    f = spark.createDataFrame([("m", D("2022-07-01"), 1, "STD", D("2022-07-02"), 12.0),
                               ("m", D("2022-07-01"), 1, "STD", D("2022-07-03"), 6.0),
                               ("m", D("2022-07-01"), 1, "STD", D("2022-07-04"), None)],
                              "method string, as_of date, property_id long, room_id string, "
                              "target_date date, forecast double")
    d = _daily(spark, [(1, "STD", D("2022-07-02"), 20, 10, Decimal("0")),
                       (1, "STD", D("2022-07-03"), 20, 10, Decimal("0")),
                       (1, "STD", D("2022-07-04"), 20, 10, Decimal("0"))])
    r = forecast.backtest(f, d).collect()[0]
    assert (r.pairs, r.mae, r.bias, r.relative_error) == (2, 3.0, -1.0, pytest.approx(0.3))
