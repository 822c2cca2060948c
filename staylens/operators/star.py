"""Star schema: enrichment with dimensions, orphan checks and the nightly fact."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.labels import channel_label, room_label
from staylens.operators.calendar import with_calendar
from staylens.operators.cleaning import dedupe_inventory
from staylens.operators.joins import bounded_broadcast, spread_join
from staylens.operators.nights import stay_nights

DAILY_KEY = ["property_id", "room_id", "stay_date"]


def room_dim(room_types: DataFrame) -> DataFrame:
    """Room types keyed by the normalized room id, broadcast while its size
    is under the checked bound."""
    return bounded_broadcast(room_types.select(room_label(F.col("room_id")).alias("room_id"),
                                               "room_class", "max_guests"))


def channel_dim(channels: DataFrame) -> DataFrame:
    """Channels keyed by the normalized code; broadcast like :func:`room_dim`."""
    return bounded_broadcast(channels.select(channel_label(F.col("channel")).alias("channel"),
                                             "channel_type", "commission_rate"))


def with_channels(bookings: DataFrame, channels: DataFrame) -> DataFrame:
    return bookings.join(channel_dim(channels), "channel", "left")


def enrich_bookings(clean: DataFrame, hotels: DataFrame, room_types: DataFrame,
                    channels: DataFrame) -> DataFrame:
    """Clean bookings with property, room, channel and check-in calendar
    attributes.  Dimension keys are unique, so the row count is unchanged.

    Calendar attributes are computed from the check-in date in place rather
    than joined from a calendar table.
    """
    h = hotels.select("property_id", "property_name", "category", "city")
    b = (spread_join(clean, h, "property_id", "booking_id")
              .join(room_dim(room_types).select("room_id", "room_class"), "room_id", "left")
              .join(channel_dim(channels), "channel", "left"))
    b = with_calendar(b, "check_in_date")
    return b.select(
        "booking_id", "property_id", "property_name", "category", "city", "room_class",
        "channel", "channel_type", "commission_rate", "check_in_date", "month_start",
        "week_start", "day_type",
        F.datediff("check_in_date", "booking_date").alias("lead_days"),
        "status", "booked_amount", "realized_amount")


def orphan_keys(versions: DataFrame, hotels: DataFrame, room_types: DataFrame,
                channels: DataFrame) -> DataFrame:
    """Property, room and channel values of reservations missing from their
    dimension, with the number of reservations holding each."""
    checks = [
        ("property", F.col("property_id").cast("string"),
         versions.select("booking_id", "property_id")
         .join(hotels.select("property_id"), "property_id", "left_anti")),
        ("room", F.col("room_id"),
         versions.select("booking_id", "room_id")
         .join(room_dim(room_types).select("room_id"), "room_id", "left_anti")),
        ("channel", F.col("channel"),
         versions.select("booking_id", "channel")
         .join(channel_dim(channels).select("channel"), "channel", "left_anti")),
    ]
    parts = [df.groupBy(F.lit(name).alias("dimension"), value.alias("value"))
               .agg(F.count("*").alias("bookings"))
             for name, value, df in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nightly_sales(clean: DataFrame) -> DataFrame:
    """Stayed room-nights per property, room type and night, with revenue."""
    return (stay_nights(clean, ("stayed",))
            .groupBy(*DAILY_KEY)
            .agg(F.count("*").alias("occupied"),
                 F.sum("nightly_amount").cast("decimal(28,2)").alias("room_revenue")))


def daily_performance(clean: DataFrame, inventory: DataFrame) -> DataFrame:
    """The nightly fact: one row per usable inventory row with capacity,
    occupied rooms, room revenue and an overbooking flag.

    Both sides are aggregated to the fact's key before they meet, so the join
    pairs at most one row with one row and cannot skew; the aggregations'
    hash partitioning on the key is reused by the join.  Nights without
    inventory drop out (see :func:`nights_without_inventory`); nights without
    stays count 0 rooms.  Overbooking is flagged, never clipped.
    """
    inv = dedupe_inventory(inventory)
    sold = nightly_sales(clean)
    return (inv.join(sold, DAILY_KEY, "left")
               .select(*DAILY_KEY, "capacity",
                       F.coalesce("occupied", F.lit(0)).cast("long").alias("occupied"),
                       F.coalesce("room_revenue", F.lit(0).cast("decimal(28,2)"))
                       .cast("decimal(28,2)").alias("room_revenue"))
               .withColumn("overbooked", F.col("occupied") > F.col("capacity")))


def nights_without_inventory(clean: DataFrame, inventory: DataFrame) -> DataFrame:
    """Stayed room-nights with no usable inventory row, with the rooms sold."""
    sold = nightly_sales(clean).select(*DAILY_KEY, F.col("occupied").alias("rooms"))
    return sold.join(dedupe_inventory(inventory).select(*DAILY_KEY), DAILY_KEY, "left_anti")


def calendar_gaps(calendar: DataFrame, clean: DataFrame) -> DataFrame:
    """Dates inside the calendar's span, or nights of some clean booking,
    that the parsed calendar lacks; with the booking-nights on each."""
    cal = calendar.filter(F.col("date").isNotNull()).select("date").distinct()
    span = (cal.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
               .filter(F.col("lo").isNotNull())
               .select(F.explode(F.sequence("lo", "hi")).alias("date"))
               .withColumn("n", F.lit(0).cast("long")))
    nights = (stay_nights(clean, None).groupBy(F.col("stay_date").alias("date"))
              .agg(F.count("*").alias("n")))
    needed = span.unionByName(nights).groupBy("date").agg(F.sum("n").alias("booking_nights"))
    return needed.join(bounded_broadcast(cal), "date", "left_anti")


def slice_by(daily: DataFrame, cities: Sequence[str] | None = None,
             room_classes: Sequence[str] | None = None, day_type: str | None = None,
             start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Filter enriched nightly rows as a dashboard slicer does.

    City and room class compare without regard to case or surrounding spaces;
    ``None`` keeps every value.  Dates are inclusive.
    """
    out = daily
    if cities is not None:
        out = out.filter(F.lower(F.trim("city")).isin([c.strip().lower() for c in cities]))
    if room_classes is not None:
        out = out.filter(F.lower(F.trim("room_class"))
                         .isin([c.strip().lower() for c in room_classes]))
    if day_type is not None:
        out = out.filter(F.col("day_type") == day_type)
    if start is not None:
        out = out.filter(F.col("stay_date") >= F.to_date(F.lit(str(start))))
    if end is not None:
        out = out.filter(F.col("stay_date") <= F.to_date(F.lit(str(end))))
    return out
