"""Overlapping stays against a comparison of all pairs, also for a very frequent guest."""

from __future__ import annotations

import datetime as dt
import random

from staylens.operators.guests import overlapping_stays


def test_matches_all_pairs(spark):
    draw = random.Random(2)
    stays = []
    for k in range(2500):
        guest = draw.choice([None, 1, 1, 1, 1, 1, 2, draw.randrange(3, 300)])
        start = dt.date(2020, 1, 1) + dt.timedelta(days=draw.randrange(4000))
        stays.append((f"s{k}", guest, draw.randrange(3), start, start + dt.timedelta(days=draw.randint(1, 9)),
                      draw.choice(["stayed", "stayed", "cancelled"])))
    frame = spark.createDataFrame(stays, "booking_id string, guest_id long, property_id long, check_in_date date, check_out_date date, status string")
    want = {}
    valid = [s for s in stays if s[1] is not None and s[5] == "stayed"]
    for a in valid:
        others = [b for b in valid if b[0] != a[0] and b[1] == a[1] and a[3] < b[4] and b[3] < a[4]]
        if others:
            want[a[0]] = (len(others), sum(b[2] != a[2] for b in others))
    got = {r.booking_id: (r.overlaps, r.elsewhere) for r in overlapping_stays(frame).collect()}
    assert got == want and len(want) > 100


def test_a_guest_with_very_many_stays_is_counted_by_day(spark):
    draw = random.Random(5)
    stays = []
    for k in range(600):
        start = dt.date(2024, 5, 1) + dt.timedelta(days=draw.randrange(90))
        stays.append((f"s{k}", draw.choice([1, 1, 1, 2, 3]), draw.randrange(4), start,
                      start + dt.timedelta(days=draw.randint(1, 5)), "stayed"))
    frame = spark.createDataFrame(stays, "booking_id string, guest_id long, property_id long, check_in_date date, check_out_date date, status string")
    want = {}
    for a in stays:
        others = [b for b in stays if b[0] != a[0] and b[1] == a[1] and a[3] < b[4] and b[3] < a[4]]
        if others:
            want[a[0]] = (len(others), sum(b[2] != a[2] for b in others))
    found = overlapping_stays(frame, frequent=200)
    assert found.columns == [*frame.columns[:5], "overlaps", "elsewhere"]
    got = [(r.booking_id, (r.overlaps, r.elsewhere)) for r in found.collect()]
    assert len(got) == len(want) and dict(got) == want
