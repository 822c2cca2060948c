"""Stays expanded into room-nights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.measures import cents_share, to_cents


def stay_nights(bookings: DataFrame, statuses: Sequence[str] | None = ("stayed",),
                keep: Sequence[str] = ()) -> DataFrame:
    """One row per booking and night, with the night's exact share of money.

    ``night_no`` runs from 0 to nights - 1 and ``stay_date`` is check-in plus
    ``night_no``.  ``realized_amount`` is split into whole cents as evenly as
    possible, the earliest nights taking one extra cent each, so the nights
    of a booking add up to it exactly.  ``statuses=None`` keeps every status.
    Bookings must have ``nights`` of at least 1, as clean bookings do.
    """
    b = bookings
    if statuses is not None:
        b = b.filter(F.col("status").isin(*statuses))
    b = b.filter(F.col("nights") >= 1)
    exploded = b.select(
        "booking_id", "property_id", "room_id", "check_in_date", "nights",
        "realized_amount", *keep,
        F.explode(F.sequence(F.lit(0), F.col("nights") - 1)).alias("night_no"))
    amount = (cents_share(to_cents(F.col("realized_amount")), F.col("nights"), F.col("night_no"))
              / 100).cast("decimal(18,2)")
    return exploded.select(
        "booking_id",
        F.col("night_no").cast("int").alias("night_no"),
        F.date_add("check_in_date", F.col("night_no")).alias("stay_date"),
        "property_id", "room_id",
        amount.alias("nightly_amount"),
        *keep)
