"""Guest segments: their quality on sample data, and odd inputs."""

from __future__ import annotations

import numpy as np

from staylens.operators import segments
from staylens.plans import guests
from tests.conftest import data_dir


def test_segments_are_tight_and_ordered_by_spend(spark):
    rows = guests.guest_segments(spark, data_dir("sf0.01")).collect()
    assert len({r.guest_id for r in rows}) == len(rows)
    x = np.array([[np.log1p(r.stays), np.log1p(float(r.spend)), r.ota_share] for r in rows])
    x = (x - x.mean(0)) / x.std(0)
    segment = np.array([r.segment for r in rows])
    assert set(segment) == {1, 2, 3, 4, 5}
    centres = np.array([x[segment == s].mean(0) for s in range(1, 6)])
    distance = ((x[:, None] - centres) ** 2).sum(2)
    own = distance[np.arange(len(x)), segment - 1]
    assert (own <= distance.min(1) + 1e-9).mean() >= 0.98
    assert own.sum() <= 0.3 * (x ** 2).sum()
    spend = [np.mean([float(r.spend) for r in rows if r.segment == s]) for s in range(1, 6)]
    assert spend == sorted(spend, reverse=True)


def test_few_and_no_guests(spark):
    # Made-up guests; a constant share takes no part.
    habits = spark.createDataFrame([(1, 9, 900, 0.1), (2, 1, 10, 0.1), (3, 1, 10, 0.1)],
                                   "guest_id long, stays long, spend long, ota_share double")
    found = {r.guest_id: r.segment for r in segments.segment_guests(habits).collect()}
    assert found == {1: 1, 2: 2, 3: 2}
    assert segments.segment_guests(habits.where("false")).isEmpty()


def test_search_sees_similar_guests_as_one_point(spark, monkeypatch):
    # Made-up guests, each with another spend.
    habits = spark.range(4000).selectExpr("id as guest_id", "1 + id % 3 as stays", "1000 + id as spend", "id % 2 * 1.0D as ota_share")
    seen, fit = [], segments.KMeans.fit

    def counted(self, points, params=None):
        seen.append(points.selectExpr("count(*) as points", "sum(_weight) as guests").first())
        return fit(self, points, params)

    monkeypatch.setattr(segments.KMeans, "fit", counted)
    monkeypatch.setattr(segments, "EXACT_GUESTS", 1000)
    rows = segments.segment_guests(habits).collect()
    assert len(rows) == 4000 and {r.segment for r in rows} == {1, 2, 3, 4, 5}
    assert seen and all(s.guests == 4000 and s.points < 2000 for s in seen)


def test_guests_that_differ_little_beside_a_distant_one(spark, monkeypatch):
    monkeypatch.setattr(segments, "EXACT_GUESTS", 0)
    # Made-up guests; the spread comes from the first one, who spends next to nothing.
    habits = spark.createDataFrame([(0, 1, 1, 0.0)] + [(i, 1, 1_000_000 + 5_000 * i, 0.0) for i in range(1, 5)],
                                   "guest_id long, stays long, spend long, ota_share double")
    found = {r.guest_id: r.segment for r in segments.segment_guests(habits).collect()}
    assert found == {0: 5, 1: 4, 2: 3, 3: 2, 4: 1}
