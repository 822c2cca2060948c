"""Stored star schema and front-desk files."""

import datetime as dt
from decimal import Decimal

import pytest

from staylens import schemas
from staylens.operators.desk import DESK_COLUMNS, parse_desk_lines
from staylens.plans import bookings, market, occupancy, warehouse
from tests import fixtures

HEADER = ",".join(DESK_COLUMNS)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return fixtures.write_folder(spark, str(tmp_path_factory.mktemp("warehouse")))


@pytest.mark.parametrize("job", [occupancy.city_month_occupancy, bookings.channel_mix])
def test_jobs_give_equal_rows_from_stored_tables(spark, golden, scratch, job):
    first = warehouse.store_star_schema(spark, golden, scratch)
    again = warehouse.store_star_schema(spark, golden, scratch)
    wanted = sorted(map(str, job(spark, golden).collect()))
    for stored in (first, again):
        found = job(spark, stored)
        assert sorted(map(str, found.collect())) == wanted
        assert not any(golden in f for f in found.inputFiles())


def parse(spark, *files):
    lines = [(name, n, line) for name, rows in files for n, line in rows]
    return {(r.file_name, r.line_no): r for r in
            parse_desk_lines(spark.createDataFrame(lines, schemas.DESK_LINES)).collect()}


# The reservations in these tests are made up.
def test_desk_lines_are_typed_by_their_own_header(spark):
    names = list(reversed(DESK_COLUMNS))
    rows = parse(spark, ("a", [(1, HEADER), (2, '7Q-1,5000000001,STD,04-Jun-24,06-Jun-24,stayed,,120.5,"late, ""very"" late"')]),
                 ("b", [(1, ",".join(" " + n.upper() for n in names)), (2, " ,80,4,stayed,06-Jun-24,04-Jun-24,DLX,7,8R-2 "),
                        (2, " ,80,4,stayed,06-Jun-24,04-Jun-24,DLX,7,8R-2 ")]))
    one, other = rows["a", 2], rows["b", 2]
    assert (one.booking_id, one.property_id, one.check_in_date) == ("7Q-1", 5000000001, dt.date(2024, 6, 4))
    assert (one.rating, one.booked_amount, one.guest_note) == (None, Decimal("120.50"), 'late, "very" late')
    assert (other.booking_id, other.rating, other.guest_note, other.reason) == ("8R-2", 4, None, None)


@pytest.mark.parametrize("line, reason", [
    ('1,2,STD,04-Jun-24,06-Jun-24,stayed,4,10,"open', "open_quote"),
    ("", "field_count"),
    ("1,2,STD,04-Jun-24,06-Jun-24,stayed,4,10,note,more", "field_count"),
    ("1,2,STD,31-Jun-24,06-Jul-24,stayed,4,10,", "bad_value"),
    ("1,2,STD,04-Jun-24,06-Jun-24,stayed,four,10,", "bad_value"),
    ("1,2,STD,04-Jun-24,06-Jun-24,stayed,4,10.123,", "bad_value"),
    ("1,2,STD,04-Jun-24,06-Jun-24,stayed,99999999999,10,", "bad_value"),
])
def test_malformed_desk_lines_keep_nothing_but_a_reason(spark, line, reason):
    row = parse(spark, ("a", [(1, HEADER), (2, line)]))["a", 2]
    assert row.reason == reason and row.line == line
    assert all(row[c] is None for c in DESK_COLUMNS)


def test_desk_files_without_a_full_header(spark):
    rows = parse(spark, ("a", [(2, "x")]), ("b", [(1, "booking_id,rating"), (2, '"')]))
    assert {r.reason for r in rows.values()} == {"no_header"} and len(rows) == 2


def test_blocks_count_nights_of_their_own_members(spark, golden):
    rows = {r.block_id: tuple(r)[2:] for r in market.allotment_use(spark, golden).collect()}
    # b1 sleeps both nights, b3 one; b4 was cancelled after the release date.
    assert rows == {10: (6, 3, 3, 0.5, 3, 1, 1), 11: (1, 0, 1, 0.0, 1, 1, None), 12: (0, 0, 0, None, 0, 0, 0)}


def test_market_share_by_hand(spark, golden):
    rows = {(r.city, r.month_start.month): r for r in market.market_share(spark, golden).collect()}
    july, august = rows["Northport", 7], rows["Northport", 8]
    assert (july.chain_sold, july.chain_rooms, july.market_sold, july.market_rooms) == (6, 15, 12, 25)
    assert august.share_change == pytest.approx(2 / 7 - 6 / 12)
    assert rows["Eastvale", 7].fair_share == 1.0 and rows["Eastvale", 7].share is None


def test_deposit_profile_by_hand(spark, golden):
    rows = {(r.channel, r.bucket): tuple(r)[2:] for r in market.cancellation_lead_profile(spark, golden).collect()}
    # b4: 58 days ahead, 120 booked, 30 kept; b1 and b7: 28 and 21 days, b7 lost all of its 60.
    assert rows["ota_a", "31-90"] == (1, 1, 1.0, Decimal("90.00"), 0.25)
    assert rows["ota_a", "8-30"] == (3, 1, pytest.approx(1 / 3), Decimal("60.00"), 0.0)
