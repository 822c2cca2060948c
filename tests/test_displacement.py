"""Displaced guests, worked out by hand."""

import pytest

from staylens.plans import displacement
from tests import fixtures
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.fixtures import D, booking


def _stay(name, booked_on, channel, amount, nights=1, room="DLX"):
    return booking(name, 1, room, None, booked_on, "2022-07-29", f"2022-07-{29 + nights}", channel, "stayed", None, amount, amount)


def test_later_guests_who_paid_more(spark, tmp_path):
    # Made-up stays in one room type with three rooms; the second night is not sold out.
    stays = [_stay("tour", "2022-06-01", "direct_web", 100, nights=2), _stay("ota", "2022-07-01", "ota_a", 60),
             _stay("early", "2022-07-01", "direct_web", 500), _stay("late", "2022-07-02", "direct_web", 80),
             # The same price does not displace, nor do bookings of the same day.
             _stay("equal", "2022-07-01", "ota_b", 80), _stay("same day", "2022-07-02", "ota_b", 10)]
    folder = fixtures.write_folder(spark, str(tmp_path), bookings=stays, group_members=[("tour", 1), ("tour", 1)],
                                   inventory=[(1, "DLX", D("2022-07-29"), 3), (1, "DLX", D("2022-07-30"), 3)])
    found = displacement.displacement_report(spark, folder).collect()
    assert [tuple(r)[:7] for r in found] == [(1, "DLX", D("2022-07-29"), 3, 6, 1, 1)]
    # The tour paid 50 a night against (500 + 80) / 2, the agency guest 60 against 80.
    assert found[0].lost_revenue == pytest.approx(240 + 20)


def test_matches_all_pairs_on_more_data(spark):
    folder = data_dir("sf0.01")
    assert assert_same_rows(displacement.displacement_report(spark, folder), displacement.DISPLACEMENT_REPORT_SQL, folder) > 0
