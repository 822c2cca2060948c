"""Declared schemas of the raw extracts.

Scans always pass a schema, so a renamed or retyped source column fails the
read instead of silently changing results.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 4)

HOTELS = T.StructType([
    T.StructField("property_id", T.LongType()),
    T.StructField("property_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("opened_on", T.DateType()),
])

ROOM_TYPES = T.StructType([
    T.StructField("room_id", T.StringType()),
    T.StructField("room_class", T.StringType()),
    T.StructField("max_guests", T.IntegerType()),
])

CHANNELS = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("channel_type", T.StringType()),
    T.StructField("commission_rate", RATE),
])

CALENDAR_DAYS = T.StructType([
    T.StructField("day_text", T.StringType()),
    T.StructField("month_text", T.StringType()),
    T.StructField("week_text", T.StringType()),
    T.StructField("day_type", T.StringType()),
])

RATE_CARDS = T.StructType([
    T.StructField("property_id", T.LongType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("effective_from", T.DateType()),
    T.StructField("base_rate", MONEY),
])

INVENTORY = T.StructType([
    T.StructField("property_id", T.LongType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("stay_date", T.DateType()),
    T.StructField("capacity", T.IntegerType()),
])

BOOKINGS = T.StructType([
    T.StructField("booking_id", T.StringType()),
    T.StructField("property_id", T.LongType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("guest_id", T.LongType()),
    T.StructField("booking_date", T.DateType()),
    T.StructField("check_in_date", T.DateType()),
    T.StructField("check_out_date", T.DateType()),
    T.StructField("channel", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("booked_amount", MONEY),
    T.StructField("realized_amount", MONEY),
    T.StructField("guest_note", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

GROUP_BLOCKS = T.StructType([
    T.StructField("block_id", T.LongType()),
    T.StructField("property_id", T.LongType()),
    T.StructField("group_kind", T.StringType()),
    T.StructField("first_night", T.DateType()),
    T.StructField("last_night", T.DateType()),
    T.StructField("rooms_held", T.IntegerType()),
    T.StructField("release_date", T.DateType()),
])

GROUP_MEMBERS = T.StructType([
    T.StructField("booking_id", T.StringType()),
    T.StructField("block_id", T.LongType()),
])

MARKET_NIGHTS = T.StructType([
    T.StructField("competitor_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("stay_date", T.DateType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("rooms_sold", T.IntegerType()),
    T.StructField("lowest_rate", MONEY),
])

DESK_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

RAW_TABLES = {
    "hotels": HOTELS,
    "room_types": ROOM_TYPES,
    "channels": CHANNELS,
    "calendar_days": CALENDAR_DAYS,
    "rate_cards": RATE_CARDS,
    "inventory": INVENTORY,
    "bookings": BOOKINGS,
    "group_blocks": GROUP_BLOCKS,
    "group_members": GROUP_MEMBERS,
    "market_nights": MARKET_NIGHTS,
    "desk_lines": DESK_LINES,
}
