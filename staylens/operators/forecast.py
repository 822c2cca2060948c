"""Demand forecasts per series (property and room type) and their backtest.

Every method accepts one cutoff (``as_of``) or several.  With several, each
training row is paired only with the cutoffs it precedes, and the cutoff
becomes part of the series key, so a whole backtest is one Spark plan whose
aggregations and joins run once for all cutoffs.  All series are fitted
together by grouped aggregates; nothing loops on the driver.  Training rows
are those with ``stay_date <= as_of``, so outcomes after a cutoff never
change its forecast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.nights import stay_nights

SERIES = ["property_id", "room_id"]
TREND_ORIGIN = "2024-05-01"

Cutoffs = dt.date | str | Sequence[dt.date | str]


def _cutoff_list(as_of: Cutoffs) -> list[str]:
    if isinstance(as_of, (str, dt.date)):
        return [str(as_of)]
    return [str(a) for a in as_of]


def _cutoff_array(as_of: Cutoffs) -> Column:
    return F.array(*[F.to_date(F.lit(a)) for a in _cutoff_list(as_of)])


def training_rows(daily: DataFrame, as_of: Cutoffs) -> DataFrame:
    """Daily rows paired with every cutoff on or after their night."""
    valid = F.filter(_cutoff_array(as_of), lambda c: c >= F.col("stay_date"))
    return daily.select("*", F.explode(valid).alias("as_of"))


def targets(series: DataFrame, horizon: int) -> DataFrame:
    """Target nights as_of + 1 to as_of + horizon for each (series, as_of)."""
    return series.select(
        "*", F.explode(F.sequence(F.date_add("as_of", 1), F.date_add("as_of", horizon)))
        .alias("target_date"))


def recent_same_weekday(train: DataFrame, weeks: int) -> DataFrame:
    """For each (series, as_of, weekday) the ``weeks`` latest training nights."""
    w = (Window.partitionBy(*SERIES, "as_of", "dow").orderBy(F.col("stay_date").desc()))
    return (train.withColumn("dow", F.dayofweek("stay_date"))
                 .withColumn("_rn", F.row_number().over(w))
                 .filter(F.col("_rn") <= weeks).drop("_rn"))


def forecast_seasonal(daily: DataFrame, as_of: Cutoffs = "2024-08-17", horizon: int = 14,
                      weeks: int = 4) -> DataFrame:
    """Mean occupied rooms over the ``weeks`` latest nights sharing the target's
    weekday; NULL when the series has no such night."""
    train = training_rows(daily.select(*SERIES, "stay_date", "occupied"), as_of)
    means = (recent_same_weekday(train, weeks)
             .groupBy(*SERIES, "as_of", "dow").agg(F.avg("occupied").alias("forecast")))
    t = targets(train.select(*SERIES, "as_of").distinct(), horizon) \
        .withColumn("dow", F.dayofweek("target_date"))
    return (t.join(means, [*SERIES, "as_of", "dow"], "left")
             .select(*SERIES, "as_of", "target_date", F.col("forecast").cast("double")))


def forecast_trend(daily: DataFrame, as_of: Cutoffs = "2024-08-17", horizon: int = 14,
                   origin: str = TREND_ORIGIN) -> DataFrame:
    """Least-squares line in days since ``origin`` plus the mean residual of the
    target's weekday, floored at 0.  A series with one distinct day has slope 0
    and its mean as intercept.

    The weekday's mean residual equals mean(y) - intercept - slope * mean(x)
    over that weekday's rows, so it comes from per-weekday sums and the
    training rows are aggregated only once per grain.
    """
    x0 = F.to_date(F.lit(origin))
    train = (training_rows(daily.select(*SERIES, "stay_date", "occupied"), as_of)
             .select(*SERIES, "as_of", F.datediff("stay_date", x0).cast("double").alias("x"),
                     F.col("occupied").cast("double").alias("y"),
                     F.dayofweek("stay_date").alias("dow")))
    fit = (train.groupBy(*SERIES, "as_of")
                .agg(F.regr_slope("y", "x").alias("_slope"), F.regr_intercept("y", "x").alias("_icpt"),
                     F.avg("y").alias("_ymean"), F.min("x").alias("_xmin"), F.max("x").alias("_xmax")))
    constant_x = F.col("_xmin") == F.col("_xmax")
    fit = fit.select(*SERIES, "as_of",
                     F.when(constant_x, F.lit(0.0)).otherwise(F.col("_slope")).alias("slope"),
                     F.when(constant_x, F.col("_ymean")).otherwise(F.col("_icpt")).alias("intercept"))
    by_dow = train.groupBy(*SERIES, "as_of", "dow").agg(F.avg("y").alias("_y"), F.avg("x").alias("_x"))
    t = (targets(fit, horizon).withColumn("dow", F.dayofweek("target_date"))
         .join(by_dow, [*SERIES, "as_of", "dow"], "left"))
    resid = F.coalesce(F.col("_y") - F.col("intercept") - F.col("slope") * F.col("_x"), F.lit(0.0))
    line = F.col("intercept") + F.col("slope") * F.datediff("target_date", x0).cast("double")
    return t.select(*SERIES, "as_of", "target_date", "slope", "intercept",
                    F.greatest(line + resid, F.lit(0.0)).alias("forecast"))


def on_books_by_lead(bookings: DataFrame, horizon: int, last_night: Column | None = None) -> DataFrame:
    """Rooms on the books per series and night, for each lead from 1 to ``horizon``.

    Element L of the array ``on_books`` counts the bookings (any status) covering the
    night that were made at least L days before it.  The leads stay in one row, so
    joins meet each night once.
    """
    b = bookings
    if last_night is not None:
        b = b.filter(F.col("check_in_date") <= last_night)
    nights = stay_nights(b, None, keep=["booking_date"])
    lead = F.datediff("stay_date", "booking_date")
    if last_night is not None:
        nights = nights.filter(F.col("stay_date") <= last_night)
    return nights.groupBy(*SERIES, "stay_date").agg(
        F.array(*[F.count_if(lead >= L) for L in range(1, horizon + 1)]).alias("on_books"))


def forecast_pickup(bookings: DataFrame, daily: DataFrame, as_of: Cutoffs = "2024-08-17",
                    horizon: int = 14, weeks: int = 4) -> DataFrame:
    """Rooms already on the books plus the mean pickup at the same lead.

    For target t with lead L = t - as_of, ``booked_now`` is the bookings made
    by as_of that cover t.  Pickup of a past night s is its final occupied
    rooms minus the rooms on the books L days before s, averaged over the
    ``weeks`` latest nights sharing t's weekday (0 when there are none).
    """
    last = F.date_add(F.array_max(_cutoff_array(as_of)), horizon)
    ob = on_books_by_lead(bookings, horizon, last)
    at_lead = F.coalesce(F.element_at("on_books", F.col("lead")), F.lit(0))
    train = training_rows(daily.select(*SERIES, "stay_date", "occupied"), as_of)
    recent = recent_same_weekday(train, weeks)
    t = (targets(train.select(*SERIES, "as_of").distinct(), horizon)
         .withColumn("dow", F.dayofweek("target_date"))
         .withColumn("lead", F.datediff("target_date", "as_of")))
    booked_now = (t.join(ob.withColumnRenamed("stay_date", "target_date"),
                         [*SERIES, "target_date"], "left")
                   .select(*SERIES, "as_of", "target_date", "dow", "lead",
                           at_lead.cast("long").alias("booked_now")))
    pairs = (t.join(recent, [*SERIES, "as_of", "dow"])
              .join(ob, [*SERIES, "stay_date"], "left")
              .select(*SERIES, "as_of", "target_date",
                      (F.col("occupied") - at_lead).alias("pickup")))
    mean_pickup = pairs.groupBy(*SERIES, "as_of", "target_date").agg(F.avg("pickup").alias("mp"))
    return (booked_now.join(mean_pickup, [*SERIES, "as_of", "target_date"], "left")
            .select(*SERIES, "as_of", "target_date", "booked_now",
                    F.greatest(F.col("booked_now") + F.coalesce("mp", F.lit(0.0)), F.lit(0.0))
                    .cast("double").alias("forecast")))


def forecast_pickup_by_channel(bookings: DataFrame, daily: DataFrame, channel_types: Sequence[str],
                               as_of: dt.date | str = "2024-08-17", horizon: int = 14, weeks: int = 4) -> DataFrame:
    """The pickup forecast split by channel type; over all types, its parts add up to it.

    ``bookings`` carry ``channel_type``.  Past nights are those of :func:`forecast_pickup`,
    so a channel that sold nothing on one of them counts with 0.
    """
    last = F.date_add(F.to_date(F.lit(str(as_of))), horizon)
    lead = F.datediff("stay_date", "booking_date")
    nights = (stay_nights(bookings.where(F.col("check_in_date") <= last), None, keep=["booking_date", "channel_type", "status"])
              .where(F.col("stay_date") <= last).groupBy(*SERIES, "stay_date", "channel_type")
              .agg(F.array(*[F.count_if(lead >= L) for L in range(1, horizon + 1)]).alias("on_books"),
                   F.count_if(F.col("status") == "stayed").alias("stayed")))
    at_lead = F.element_at("on_books", F.col("lead"))
    train = training_rows(daily.select(*SERIES, "stay_date", "occupied"), as_of)
    t = (targets(train.select(*SERIES, "as_of").distinct(), horizon).withColumn("dow", F.dayofweek("target_date"))
         .withColumn("lead", F.datediff("target_date", "as_of")))
    past = (t.join(recent_same_weekday(train, weeks).drop("occupied"), [*SERIES, "as_of", "dow"])
            .withColumn("n", F.count("*").over(Window.partitionBy(*SERIES, "target_date"))))
    key = [*SERIES, "target_date", "channel_type"]
    gained = past.join(nights, [*SERIES, "stay_date"]).groupBy(*key).agg(
        (F.sum(F.col("stayed") - at_lead) / F.first("n")).alias("pickup"))
    booked = t.join(nights.withColumnRenamed("stay_date", "target_date"), [*SERIES, "target_date"]).select(
        *key, at_lead.alias("booked_now"))
    types = F.explode(F.array(*map(F.lit, channel_types))).alias("channel_type")
    out = t.select(*SERIES, "target_date", types).join(booked, key, "left").join(gained, key, "left")
    now, pickup = F.coalesce("booked_now", F.lit(0)).cast("long"), F.coalesce("pickup", F.lit(0.0))
    return out.select(*key, now.alias("booked_now"), pickup.alias("pickup"), F.greatest(now + pickup, F.lit(0.0)).alias("forecast"))


def backtest(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Score forecasts (method, as_of, series, target_date, forecast) against
    actual occupied rooms: pairs, mean absolute error, bias and total absolute
    error over total actuals."""
    actual = daily.select(*SERIES, F.col("stay_date").alias("target_date"),
                          F.col("occupied").alias("actual"))
    scored = (forecasts.filter(F.col("forecast").isNotNull())
              .join(actual, [*SERIES, "target_date"]))
    err = F.col("forecast") - F.col("actual")
    return (scored.groupBy("method", F.col("as_of").alias("cutoff"))
                  .agg(F.count("*").alias("pairs"), F.avg(F.abs(err)).alias("mae"),
                       F.avg(err).alias("bias"), F.sum(F.abs(err)).alias("_abs"),
                       F.sum("actual").alias("_act"))
                  .select("method", "cutoff", "pairs", "mae", "bias",
                          F.try_divide(F.col("_abs"), F.col("_act").cast("double"))
                          .alias("relative_error")))
