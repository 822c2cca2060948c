"""Weeks in which a property's occupancy moved to another level and stayed there."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import week_start
from staylens.functions.measures import ratio


def weekly_occupancy(daily: DataFrame) -> DataFrame:
    """Occupancy of each property in full weeks from Sunday to Saturday."""
    return (daily.groupBy("property_id", week_start(F.col("stay_date")).alias("week_start"))
            .agg(F.count_distinct("stay_date").alias("nights"), F.sum("occupied").alias("occupied"),
                 F.sum("capacity").alias("capacity"))
            .where("nights = 7 and capacity > 0")
            .select("property_id", "week_start", ratio(F.col("occupied"), F.col("capacity")).alias("occupancy")))


def _finder(least_weeks: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Everything a worker needs lies inside, so it does not import this package."""
    def find(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week_start")
        y = weeks["occupancy"].to_numpy()
        n = len(y)
        price = 4 * np.mean(np.diff(y) ** 2) / 2 * math.log(n) if n > 1 else 0.0
        sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (y - y.mean(), (y - y.mean()) ** 2))
        # Best division of the first k weeks: cost, number of cuts, cuts.  Rounding makes equal costs tie.
        best: list[tuple | None] = [(-price, -1, ())] + [None] * n
        for k in range(least_weeks, n + 1):
            starts = [i for i in range(k - least_weeks + 1) if best[i] is not None]
            best[k] = min((round(best[i][0] + price + squares[k] - squares[i] - (sums[k] - sums[i]) ** 2 / (k - i), 12),
                           best[i][1] + 1, best[i][2] + (i,)) for i in starts)
        edges = [*best[n][2], n] if best[n] else []
        means = [float(y[a:b].mean()) for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({"property_id": weeks["property_id"].iloc[0], "week_start": weeks["week_start"].iloc[edges[1:-1]].to_numpy(),
                             "occupancy_before": means[:-1], "occupancy_after": means[1:]})
    return find


def occupancy_shifts(daily: DataFrame, least_weeks: int = 3) -> DataFrame:
    """Cut each property's weekly occupancy into runs of level occupancy; one row per cut.

    A cut has to lower the squared distance from the runs' means by more than chance would,
    judged by how much neighbouring weeks differ.  A run lasts ``least_weeks`` weeks at least.
    """
    found = weekly_occupancy(daily).groupBy("property_id").applyInPandas(
        _finder(least_weeks), "property_id long, week_start date, occupancy_before double, occupancy_after double")
    return found.withColumn("change", F.col("occupancy_after") - F.col("occupancy_before"))
