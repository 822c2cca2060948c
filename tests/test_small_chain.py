"""Job results worked out by hand on the made-up chain of ``tests.fixtures``."""

from decimal import Decimal

import pytest

from staylens.plans import actions, bookings, guests, market, occupancy, quality
from tests import fixtures
from tests.fixtures import D, booking

JULY, AUGUST = D("2022-07-01"), D("2022-08-01")


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    return fixtures.write_folder(spark, str(tmp_path_factory.mktemp("chain")))


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    """The chain with unknown keys, a late version and gaps, all made up for the test."""
    first = booking("x1", 9, "std", 1, "2022-07-01", "2022-07-09", "2022-07-10", "fax", "No-Show",
                    None, 10, 10, updated="2022-07-24T00:00:00")
    second = booking("x1", 9, "std", 1, "2022-07-01", "2022-07-09", "2022-07-10", "fax", "Canceled",
                     None, 10, 10, updated="2022-07-24T00:00:01")
    other = booking("x2", 9, "zzz", 1, "2022-07-01", "2022-08-02", "2022-08-03", "FAX ", "stayed",
                    None, 10, 10)
    stock = [(p, r, n, None if (p, n) == (2, D("2022-07-29")) else c)
             for p, r, n, c in fixtures.INVENTORY if r != "DLX"]
    days = [("30-Jul-22", "Jul 22", "W 31", "weekend"), ("01-Aug-22", "Aug 22", "W 32", "weekday"),
            ("03-Aug-22", "Aug 22", "W 32", "weekday")]
    return fixtures.write_folder(spark, str(tmp_path_factory.mktemp("faulty")), inventory=stock,
                                 calendar_days=days,
                                 bookings=[*fixtures.BOOKINGS, first, first, second, other])


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_revenue_by_city(spark, chain):
    assert rows(bookings.revenue_summary(spark, chain)) == {
        ("Northport", Decimal("800.00"), Decimal("570.00"), 1.0)}


def test_cancellations_by_channel_and_month(spark, chain):
    assert rows(bookings.cancellation_rate(spark, chain)) == {
        ("ota_a", JULY, 4, 2, 0, 0.5, 0.0), ("ota_a", AUGUST, 1, 0, 0, 0.0, 0.0),
        ("direct_web", JULY, 2, 0, 1, 0.0, 0.5), ("agent", JULY, 1, 0, 0, 0.0, 0.0)}


def test_channel_types_of_a_city(spark, chain):
    found = {r.channel_type: r for r in bookings.channel_mix(spark, chain).collect()}
    assert {k: (r.city, r.bookings, r.realized_revenue, r.booking_share) for k, r in found.items()} == {
        "ota": ("Northport", 5, 370, 5 / 8), "direct": ("Northport", 2, 120, 2 / 8),
        "other": ("Northport", 1, 80, 1 / 8)}
    assert found["ota"].revenue_share == pytest.approx(370 / 570)


def test_revenue_change_between_months(spark, chain):
    found = {(r.property_id, r.month_start): r for r in bookings.monthly_revenue_change(spark, chain).collect()}
    assert {k: (r.realized_revenue, r.prev_revenue) for k, r in found.items()} == {
        (1, JULY): (380, None), (2, JULY): (150, None), (2, AUGUST): (40, 150)}
    assert found[1, JULY].change_ratio is None
    assert found[2, AUGUST].change_ratio == pytest.approx(-110 / 150)


def test_best_properties_of_a_city(spark, chain):
    assert rows(bookings.top_properties_by_city(spark, chain)) == {("Northport", 1, 1, 380), ("Northport", 2, 2, 190)}


def test_lead_times(spark, chain):
    assert rows(guests.lead_time_distribution(spark, chain)) == {
        ("ota", "8-30", 3, 0.6), ("ota", "31-90", 1, 0.2), ("ota", "1-7", 1, 0.2),
        ("direct", "0", 1, 0.5), ("direct", "1-7", 1, 0.5), ("other", "1-7", 1, 1.0)}


def test_lengths_of_stay(spark, chain):
    assert rows(guests.length_of_stay_distribution(spark, chain)) == {
        ("STD", 1, 3, 3), ("STD", 3, 1, 3), ("DLX", 2, 1, 2)}


def test_returning_guests(spark, chain):
    assert rows(guests.guest_repeat_rate(spark, chain)) == {(1, 2, 1, 0.5), (2, 2, 0, 0.0)}
    assert rows(guests.guest_cohort_retention(spark, chain)) == {(JULY, 0, 3, 3, 1.0), (JULY, 1, 3, 1, 1 / 3)}


def test_booking_pace(spark, chain):
    made = {r.days_before: r.on_books for r in guests.booking_pace_curve(spark, chain).collect()
            if r.property_id == 1}
    assert [made[d] for d in (0, 1, 11, 12, 28, 29, 58, 59, 120)] == [4, 3, 3, 2, 2, 1, 1, 0, 0]


def test_keys_missing_from_dimensions(spark, faulty):
    assert rows(quality.orphan_bookings(spark, faulty)) == {("property", "9", 2), ("room", "ZZZ", 1), ("channel", "fax", 2)}


def test_nights_and_dates_without_a_row(spark, faulty):
    assert rows(quality.nights_without_inventory(spark, faulty)) == {
        (1, "DLX", D("2022-07-31"), 1), (1, "DLX", AUGUST, 1), (2, "STD", D("2022-07-29"), 1)}
    assert rows(quality.calendar_gaps(spark, faulty)) == {
        (D("2022-07-29"), 3), (D("2022-07-31"), 4), (D("2022-08-02"), 0)}


def test_late_versions_and_status_changes(spark, faulty):
    late = quality.late_rows_report(spark, faulty).select("booking_id", "days_late", "is_latest")
    assert rows(late) == {("x1", 14, True)}
    assert rows(quality.status_transitions(spark, faulty)) == {
        ("new", "stayed", 6), ("new", "cancelled", 2), ("new", "no_show", 2), ("no_show", "cancelled", 1)}


def test_attributes_of_a_booking(spark, chain):
    found = {r.booking_id: r for r in bookings.enrich_bookings(spark, chain).collect()}
    assert len(found) == 8
    assert tuple(found["b1"]) == (
        "b1", 1, "Harbor", "Luxury", "Northport", "Standard", "ota_a", "ota", Decimal("0.1500"), D("2022-07-29"), JULY,
        D("2022-07-24"), "weekday", 28, "stayed", 100, 100)
    # Sunday, 31 July begins a week.
    assert (found["b3"].room_class, found["b3"].week_start, found["b3"].day_type) == ("Deluxe", D("2022-07-31"), "weekend")


def test_rates_of_a_property_and_month(spark, chain):
    assert rows(occupancy.rate_metrics(spark, chain)) == {
        (1, JULY, 250, 5, 9, 50.0, 250 / 9), (1, AUGUST, 100, 1, 3, 100.0, 100 / 3), (2, JULY, 80, 1, 6, 80.0, 80 / 6),
        (2, AUGUST, 40, 1, 2, 40.0, 20.0), (3, JULY, 0, 0, 3, None, 0.0), (3, AUGUST, 0, 0, 1, None, 0.0)}


def test_rates_beside_competitors(spark, chain):
    first, second, third, last = fixtures.NIGHTS
    found = {r for r in rows(market.competitor_rate_position(spark, chain)) if r[0] == 1}
    # The second competitor is of another category.
    assert found == {(1, first, 90, 1, 80.0, 90 / 80, 1 / 3), (1, second, 110, 0, None, None, 2 / 3),
                     (1, third, 110, 0, None, None, 2 / 3), (1, last, 110, 0, None, None, 1 / 3)}


def test_channels_that_sold_at_different_prices(spark, chain):
    (found,) = market.rate_parity_gaps(spark, chain).collect()
    assert tuple(found)[:-1] == (1, "STD", D("2022-07-30"), "ota_a", Decimal("33.33"), "direct_web", 50)
    assert found.gap == pytest.approx(16.67 / 50)


def test_guests_to_win_back(spark, tmp_path):
    # Made-up stays: Eastvale sells less than the chain; guest 8 left too late, and 1 stayed elsewhere.
    extra = [booking(f"e{n}", 3, "STD", guest, "2022-06-01", start, end, "agent", "stayed", None, 40 + n, 40 + n)
             for n, (guest, start, end) in enumerate([(7, "2022-06-10", "2022-06-12"), (7, "2022-06-20", "2022-06-21"),
                                                      (8, "2022-07-10", "2022-08-02")])]
    folder = fixtures.write_folder(spark, str(tmp_path), bookings=[*fixtures.BOOKINGS, *extra],
                                   inventory=[*fixtures.INVENTORY, *((3, "STD", D(f"2022-09-{d:02}"), 5) for d in range(1, 20))])
    assert rows(actions.campaign_audience(spark, folder, as_of="2022-08-01")) == {(7, "Eastvale", 2, 81, D("2022-06-21"))}
