"""Demand behind sold-out nights, where sales only show that it reached capacity."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.dates import day_type

GROUP = ["property_id", "room_id", "day_type"]


def _fitter() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Everything a worker needs lies inside, so it does not import this package."""
    def hazard(a: np.ndarray) -> np.ndarray:
        """Normal density at ``a`` over the probability of exceeding it."""
        far = np.maximum(a, 35.0)
        near = [math.exp(-x * x / 2) / math.sqrt(math.pi / 2) / math.erfc(x / math.sqrt(2)) for x in np.minimum(a, 35.0)]
        return np.where(a < 35, near, far + 1 / far - 2 / far ** 3)

    def log_tail(a: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of exceeding ``a``."""
        far = np.maximum(a, 5.0)
        near = [math.log(math.erfc(x / math.sqrt(2)) / 2) for x in np.minimum(a, 5.0)]
        return np.where(a < 5, near, -far * far / 2 - np.log(hazard(far) * math.sqrt(2 * math.pi)))

    def fit(levels: pd.DataFrame) -> pd.DataFrame:
        """Estimate a group's demand from how often each number of rooms was sold.

        With t = 1 / deviation and d = mean / deviation the log-likelihood is concave, so
        Newton steps, halved while they lead down, reach its only maximum.
        """
        full = levels["sold_out"].to_numpy()
        sold, n = levels["occupied"].to_numpy(float), levels["nights"].to_numpy(float)
        demand = np.where(full, np.nan, sold)
        if full.any() and len(set(sold[~full])) > 1:
            shift, scale = np.average(sold, weights=n), sold.std() or 1.0
            x, nx, c, nc = (sold[~full] - shift) / scale, n[~full], (sold[full] - shift) / scale, n[full]

            def likelihood(t, d):
                return -math.inf if t <= 0 else nx @ (math.log(t) - (t * x - d) ** 2 / 2) + nc @ log_tail(t * c - d)
            mean = np.average(x, weights=nx)
            t = 1 / math.sqrt(np.average((x - mean) ** 2, weights=nx))
            d, best = t * mean, likelihood(t, t * mean)
            for _ in range(100):
                a = t * c - d
                h = hazard(a)
                bend = nc * h * (h - a)
                slope = np.array([nx @ (1 / t - (t * x - d) * x) - nc @ (h * c), nx @ (t * x - d) + nc @ h])
                curve = np.array([[nx @ (1 / t ** 2 + x * x) + bend @ (c * c), -(nx @ x + bend @ c)],
                                  [-(nx @ x + bend @ c), nx.sum() + bend.sum()]])
                step = np.linalg.solve(curve, slope)
                while likelihood(t + step[0], d + step[1]) < best and abs(step).max() > 1e-14:
                    step /= 2
                t, d = t + step[0], d + step[1]
                best = likelihood(t, d)
                if abs(step).max() < 1e-12:
                    break
            demand[full] = np.maximum(shift + scale * (d + hazard(t * c - d)) / t, sold[full])
        return levels.assign(demand=demand).drop(columns="nights")
    return fit


def unconstrained_demand(daily: DataFrame) -> DataFrame:
    """Rooms wanted each night, estimated where every room was taken.

    The nights of a property, room type and kind of day share a normal distribution of
    demand, fitted to open nights and to the fact that a sold-out night wanted at least
    what it sold.  A sold-out night gets what is expected above that, or null if the group's
    open nights tell nothing about the spread.  Workers receive counts, not nights, so a
    group stays small however long its history is.
    """
    nights = (daily.where("capacity > 0").withColumn("sold_out", F.col("occupied") >= F.col("capacity"))
              .withColumn("day_type", day_type(F.col("stay_date"))))
    levels = nights.groupBy(*GROUP, "sold_out", "occupied").agg(F.count("*").alias("nights"))
    fitted = levels.groupBy(*GROUP).applyInPandas(
        _fitter(), "property_id long, room_id string, day_type string, sold_out boolean, occupied long, demand double")
    return (nights.join(fitted, [*GROUP, "sold_out", "occupied"])
            .select("property_id", "room_id", "stay_date", "capacity", "occupied", "sold_out",
                    F.when(~F.isnan("demand"), F.col("demand")).alias("demand")))


def most_reservations(risk: float) -> Callable:
    """Column function of capacity and show rate: how many reservations can be accepted.

    The more there are, the likelier more guests than rooms show up.  The chance that the
    first guest too many is the n-th reservation adds up over n until it exceeds ``risk``.
    """
    def limit(rooms: int, rate: float) -> int:
        if rate >= 1:
            return rooms
        n = np.arange(rooms + 1, int((rooms + 1 + 10 * math.sqrt(rooms + 1) + 50) / rate) + 1)
        steps = np.log(n[1:] - 1) - np.log(n[1:] - 1 - rooms) + math.log1p(-rate)
        chance = np.exp((rooms + 1) * math.log(rate) + np.concatenate([[0.0], np.cumsum(steps)]))
        return rooms + int(np.searchsorted(np.cumsum(chance), risk, "right"))

    def limits(capacity: pd.Series, show_rate: pd.Series) -> pd.Series:
        return pd.Series([limit(int(c), r) for c, r in zip(capacity, show_rate)], dtype="int64")
    return F.pandas_udf(limits, "long")
