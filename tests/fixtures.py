"""Small hand-built tables for tests.

All hotels, guests and bookings here are made up for the tests; the values
are small enough to check by hand.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from staylens import schemas

D = dt.date.fromisoformat


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


HOTELS = [
    (1, "Harbor", "Luxury", "Northport", D("2010-01-01")),
    (2, "Harbor", "Luxury", "Northport", D("2012-01-01")),
    (3, "Summit", "Business", "Eastvale", D("2015-01-01")),
]

ROOM_TYPES = [("STD", "Standard", 2), ("DLX", "Deluxe", 2)]

CHANNELS = [
    ("ota_a", "ota", Decimal("0.1500")),
    ("ota_b", "ota", Decimal("0.1800")),
    ("ota_c", "ota", Decimal("0.2000")),
    ("direct_web", "direct", Decimal("0.0000")),
    ("agent", "other", Decimal("0.1000")),
]

# Nights from Friday 2022-07-29 to Monday 2022-08-01.
NIGHTS = [D("2022-07-29") + dt.timedelta(days=i) for i in range(4)]
CAPACITY = {(1, "STD"): 2, (1, "DLX"): 1, (2, "STD"): 2, (3, "STD"): 1}
INVENTORY = [(p, r, n, c) for (p, r), c in CAPACITY.items() for n in NIGHTS]


def booking(bid, prop, room, guest, booked_on, check_in, check_out, channel, status, rating,
            booked, realized, updated="2022-08-05T10:00:00", note=None):
    return (bid, prop, room, guest, D(booked_on), D(check_in),
            None if check_out is None else D(check_out), channel, status, rating,
            money(booked), money(realized), note, ts(updated))


BOOKINGS = [
    booking("b1", 1, "STD", 1, "2022-07-01", "2022-07-29", "2022-08-01", "ota_a", "stayed", 4,
            100, 100),
    booking("b2", 1, "STD", 2, "2022-07-30", "2022-07-30", "2022-07-31", "direct_web", "stayed",
            None, 50, 50),
    booking("b3", 1, "DLX", 1, "2022-07-20", "2022-07-31", "2022-08-02", "ota_a", "stayed", 5,
            200, 200),
    booking("b4", 1, "STD", 3, "2022-06-01", "2022-07-29", "2022-07-31", "ota_a", "cancelled",
            None, 120, 30),
    booking("b5", 2, "STD", 4, "2022-07-25", "2022-07-29", "2022-07-30", "agent", "stayed", 2,
            80, 80),
    booking("b6", 2, "STD", 2, "2022-07-28", "2022-07-30", "2022-08-01", "direct_web", "no_show",
            None, 140, 70),
    booking("b7", 2, "STD", 5, "2022-07-10", "2022-07-31", "2022-08-01", "ota_a", "cancelled",
            None, 60, 0),
    booking("b8", 2, "STD", 1, "2022-07-31", "2022-08-01", "2022-08-02", "ota_a", "stayed", 3,
            50, 40),
]

RATE_CARDS = [(1, "STD", D("2022-01-01"), money(90)), (1, "STD", D("2022-07-30"), money(110))]

CALENDAR_DAYS = [
    ("29-Jul-22", "Jul 22", "W 31", "weekday"),
    ("30-Jul-22", "Jul 22", "W 31", "weekend"),
    ("31-Jul-22", "Jul 22", "W 32", "weekend"),
    ("01-Aug-22", "Aug 22", "W 32", " Weekeday "),
]

GROUP_BLOCKS = [
    (10, 1, "tour", D("2022-07-30"), D("2022-07-31"), 3, D("2022-07-20")),
    (11, 2, None, D("2022-07-29"), D("2022-07-29"), 1, None),
    (12, 2, "crew", D("2022-08-02"), D("2022-08-01"), 4, D("2022-07-01")),
]
# b1 twice, b5 of another property, and one that no reservation has.
GROUP_MEMBERS = [("b1", 10), ("b1", 10), ("b3", 10), ("b4", 10), ("b5", 10), ("b7", 11), ("none", 11)]

# Competitor 90 twice; 91 does not report its sales on one night.
MARKET_NIGHTS = [
    (90, " northport", "Luxury", D("2022-07-29"), 10, 6, money(80)),
    (90, " northport", "Luxury", D("2022-07-29"), 10, 6, money(80)),
    (91, "Northport", "Resort", D("2022-07-30"), 5, None, money(70)),
    (91, "Northport", "Resort", D("2022-08-01"), 5, 5, None),
]


def frame(spark: SparkSession, table: str, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.RAW_TABLES[table])


def write_folder(spark: SparkSession, folder: str, **overrides) -> str:
    """Write the golden tables (or ``overrides`` of them) as a data folder."""
    tables = {"hotels": HOTELS, "room_types": ROOM_TYPES, "channels": CHANNELS,
              "calendar_days": CALENDAR_DAYS, "rate_cards": RATE_CARDS,
              "inventory": INVENTORY, "bookings": BOOKINGS, "group_blocks": GROUP_BLOCKS,
              "group_members": GROUP_MEMBERS, "market_nights": MARKET_NIGHTS}
    tables.update(overrides)
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
