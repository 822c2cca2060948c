"""Hidden demand, level shifts and forecasts that add up, on made-up series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from staylens.operators import demand, shifts
from staylens.operators.reconcile import reconcile

DAILY = "property_id long, room_id string, stay_date date, capacity int, occupied long"
MONDAY = dt.date(2024, 1, 1)


def _days(n, weekday):
    days = (MONDAY + dt.timedelta(days=k) for k in range(10 * n))
    return [d for d in days if (d.weekday() < 5) == weekday][:n]


def test_demand_of_cut_off_nights_is_recovered(spark):
    rng = np.random.default_rng(5)
    wanted = np.rint(rng.normal(60, 12, 400)).astype(int)
    rows = [(1, "STD", d, 65, int(min(w, 65))) for d, w in zip(_days(400, True), wanted)]
    found = demand.unconstrained_demand(spark.createDataFrame(rows, DAILY)).orderBy("stay_date").collect()
    assert all(r.demand == r.occupied for r in found if not r.sold_out)
    full = [r.demand for r in found if r.sold_out]
    assert len(full) > 100 and min(full) >= 65
    truth = wanted[wanted >= 65].mean()
    assert abs(np.mean(full) - truth) < 1.5 < truth - 65
    # Far closer to what was wanted over all nights than the mean of sales.
    assert abs(np.mean([r.demand for r in found]) - wanted.mean()) < 0.5 < wanted.mean() - np.minimum(wanted, 65).mean()


def test_fit_has_the_greatest_likelihood(spark):
    open_nights, full = [3, 5, 5, 8, 9], [8, 10, 10]
    rows = [(1, "STD", d, 10 if k < 5 else s, s) for k, (d, s) in enumerate(zip(_days(8, False), open_nights + full))]
    found = {r.occupied: r.demand for r in demand.unconstrained_demand(spark.createDataFrame(rows, DAILY)).where("sold_out").collect()}

    def tail(x, m, s):
        return math.erfc((x - m) / s / math.sqrt(2)) / 2

    def likelihood(m, s):
        return (sum(-math.log(s) - ((x - m) / s) ** 2 / 2 for x in open_nights) + sum(math.log(tail(x, m, s)) for x in full))
    m, s, step = 7.0, 3.0, 1.0
    while step > 1e-10:
        m2, s2 = max(((m + a * step, s + b * step) for a in (-1, 0, 1) for b in (-1, 0, 1) if s + b * step > 0.1),
                     key=lambda p: likelihood(*p))
        if (m2, s2) == (m, s):
            step /= 2
        m, s = m2, s2
    for x in (8, 10):
        density = math.exp(-((x - m) / s) ** 2 / 2) / math.sqrt(2 * math.pi)
        assert found[x] == pytest.approx(m + s * density / tail(x, m, s), abs=1e-5)


def test_groups_that_tell_nothing(spark):
    days = _days(6, True)
    rows = [(1, "STD", days[0], 5, 5), (1, "STD", days[1], 5, 3), (1, "STD", days[2], 5, 3),
            (2, "STD", days[0], 5, 6), (3, "STD", days[0], 0, 0), (3, "STD", days[1], 4, 1)]
    found = {(r.property_id, r.stay_date): r.demand for r in demand.unconstrained_demand(spark.createDataFrame(rows, DAILY)).collect()}
    assert found == {(1, days[0]): None, (1, days[1]): 3.0, (1, days[2]): 3.0, (2, days[0]): None, (3, days[1]): 1.0}


def test_planted_shifts_are_found(spark):
    # Made-up weeks: property 1 drops after 8 weeks and rises after 16; 2 only wavers; 3 never changes; 4 has few weeks.
    rng, rows = np.random.default_rng(8), []
    sunday = dt.date(2024, 1, 7)
    for week in range(24):
        level = {1: 80 if week < 8 else 50 if week < 16 else 70, 2: 60, 3: 60, 4: 10 * week}
        for p, sold in level.items():
            if p < 4 or week < 3:
                noise = 0 if p == 3 else int(rng.integers(-3, 4))
                rows += [(p, "STD", sunday + dt.timedelta(days=7 * week + d), 100, sold + noise) for d in range(7)]
    rows.append((3, "STD", sunday - dt.timedelta(days=1), 100, 0))
    found = shifts.occupancy_shifts(spark.createDataFrame(rows, DAILY)).orderBy("week_start").collect()
    assert [(r.property_id, (r.week_start - sunday).days // 7) for r in found] == [(1, 8), (1, 16)]
    assert [round(r.change, 1) for r in found] == [-0.3, 0.2]


def test_reconciled_levels_match_the_constrained_optimum(spark):
    day = dt.date(2024, 8, 18)
    parts = {("a", 1): 10.0, ("a", 2): 30.0, ("a", 3): 0.0, ("b", 4): 20.0, ("c", 5): 5.0, ("d", 6): 7.0}
    cities = {"a": 50.0, "b": 14.0, "c": None, "d": 0.0}
    found = reconcile(spark.createDataFrame([(day, c, p, b) for (c, p), b in parts.items()], "target_date date, city string, property_id long, base double"),
                      spark.createDataFrame([(day, c, b) for c, b in cities.items()], "target_date date, city string, base double"),
                      spark.createDataFrame([(day, 90.0)], "target_date date, base double")).collect()
    got = {(r.level, r.city, r.property_id): r.forecast for r in found}
    # Least squares over the properties that may change: each row of the sum is a weighted equation.
    free = [k for k, b in parts.items() if b and cities[k[0]] != 0]
    equations = [([float(k == f) for f in free], parts[k]) for k in free]
    equations += [([float(f[0] == c) for f in free], b) for c, b in cities.items() if b]
    equations.append(([1.0] * len(free), 90.0))
    best = np.linalg.lstsq(np.array([np.array(row) / b ** 0.5 for row, b in equations]), np.array([b ** 0.5 for _, b in equations]), rcond=None)[0]
    want = {("property", *k): 0.0 for k in parts} | {("property", *k): v for k, v in zip(free, best)}
    assert {k: got[k] for k in want} == pytest.approx(want)
    for c in cities:
        assert got["city", c, None] == pytest.approx(sum(v for k, v in want.items() if k[1] == c))
    assert got["chain", None, None] == pytest.approx(sum(best))
