"""The cleaned star schema of one data folder, derived lazily.

Each property is a DataFrame plan, not cached data: a job composes the ones
it needs and Spark optimizes the whole plan at once (pruning unused columns,
pushing filters into the scans and reusing identical shuffles).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import dates
from staylens.operators import cleaning, star
from staylens.operators.calendar import parse_calendar
from staylens.session import new_run_folder
from staylens.sources.tables import RawTables, load_raw


class StoredStar(str):
    """Folder of a stored star schema (see :mod:`staylens.plans.warehouse`).

    Any job that is given one as its data folder reads the stored tables instead of
    cleaning the raw extracts.  Jobs on versions, raw inventory or rate cards need the
    raw folder.
    """


# Curated tables and the names under which they are stored.
STORED_AS = {"clean": "bookings", "rejects": "rejects", "daily": "daily", "hotels": "hotels",
             "calendar": "calendar"}
MONTH = "month"


def _curated(build: Callable[["Star"], DataFrame]) -> cached_property:
    """A table built on first use, or read where the folder is a stored star schema."""
    @wraps(build)
    def table(self: "Star") -> DataFrame:
        if isinstance(self.root, StoredStar):
            return self.spark.read.parquet(f"{self.root}/{STORED_AS[build.__name__]}").drop(MONTH)
        return build(self)
    return cached_property(table)


class Star:
    """Raw tables of ``root`` and the curated tables built from them."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 raw: RawTables | None = None):
        self.spark = spark
        self.root = root
        self.raw = raw or load_raw(spark, root, fmt)

    @cached_property
    def versions(self) -> DataFrame:
        """Normalized latest version of every reservation."""
        return cleaning.latest_versions(self.raw.bookings)

    @cached_property
    def validated(self) -> DataFrame:
        return cleaning.validate_bookings(self.versions, self.raw.hotels,
                                          self.raw.room_types, self.raw.channels)

    @_curated
    def clean(self) -> DataFrame:
        return cleaning.split_valid(self.validated)[0]

    @_curated
    def rejects(self) -> DataFrame:
        return cleaning.split_valid(self.validated)[1]

    @_curated
    def hotels(self) -> DataFrame:
        return cleaning.curate_hotels(self.raw.hotels)

    @_curated
    def calendar(self) -> DataFrame:
        return parse_calendar(self.raw.calendar_days)

    @cached_property
    def rooms(self) -> DataFrame:
        return star.room_dim(self.raw.room_types)

    @cached_property
    def channels(self) -> DataFrame:
        return star.channel_dim(self.raw.channels)

    @_curated
    def daily(self) -> DataFrame:
        return star.daily_performance(self.clean, self.raw.inventory)

    def daily_between(self, start: str | None, end: str | None) -> DataFrame:
        """The nightly fact from ``start`` to ``end``, built from the stays that touch
        these dates alone.  ``None`` leaves a side open."""
        first, last = F.lit(start or "0001-01-01").cast("date"), F.lit(end or "9999-12-31").cast("date")
        daily = self.daily
        if not isinstance(self.root, StoredStar):
            touching = (F.col("check_in_date") <= last) & (F.col("check_out_date") > first)
            daily = star.daily_performance(self.clean.filter(touching), self.raw.inventory)
        return daily.filter(F.col("stay_date").between(first, last))

    @cached_property
    def inventory(self) -> DataFrame:
        return cleaning.dedupe_inventory(self.raw.inventory)

    def staged(self, *names: str) -> "Star":
        """Store the named tables (``clean``, ``daily``) once as Parquet in a
        fresh folder under the checkpoint root and read them back.

        Jobs that use a table several times then scan the stored copy, with
        column pruning, instead of rebuilding it from the raw change log in
        every branch; the write also cuts the lineage, so a lost executor
        never replays the whole cleaning.
        """
        folder = new_run_folder(self.spark, "staged")
        for name in names:
            path = f"{folder}/{name}"
            getattr(self, name).write.mode("overwrite").parquet(path)
            self.__dict__[name] = self.spark.read.parquet(path)
        return self

    def clean_with_channels(self) -> DataFrame:
        """Clean bookings with ``channel_type`` and ``commission_rate``."""
        return star.with_channels(self.clean, self.raw.channels)

    def with_hotel(self, df: DataFrame, *cols: str) -> DataFrame:
        """Add curated hotel attributes to rows keyed by ``property_id``."""
        return df.join(self.hotels.select("property_id", *cols), "property_id", "left")

    def daily_by_property_month(self) -> DataFrame:
        """The nightly fact summed to property and stay month."""
        return (self.daily.groupBy("property_id",
                                   dates.month_start(F.col("stay_date")).alias("month_start"))
                .agg(F.sum("occupied").cast("long").alias("occupied"),
                     F.sum("capacity").cast("long").alias("available"),
                     F.sum("room_revenue").cast("decimal(28,2)").alias("room_revenue")))


# Reference SQL (DuckDB dialect) for the cleaned star schema over the raw
# tables registered under their own names.  Query modules append a final
# SELECT to these common table expressions to state what a job returns.
STAR_SCHEMA_CTES = """
latest AS (
  SELECT * FROM bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1
),
versions AS (
  SELECT booking_id, property_id, upper(trim(room_id)) AS room_id, guest_id, booking_date,
         check_in_date, check_out_date,
         CAST(date_diff('day', check_in_date, check_out_date) AS INTEGER) AS nights,
         lower(trim(channel)) AS channel,
         CASE WHEN regexp_replace(lower(trim(status)), '[ -]', '_', 'g') = 'canceled'
              THEN 'cancelled'
              ELSE regexp_replace(lower(trim(status)), '[ -]', '_', 'g') END AS status,
         status AS raw_status, rating, booked_amount, realized_amount, updated_at
  FROM latest
),
checked AS (
  SELECT v.*, list_sort(list_filter([
    CASE WHEN v.status IS NULL OR v.status NOT IN ('stayed', 'cancelled', 'no_show')
         THEN 'unknown_status' END,
    CASE WHEN v.property_id NOT IN (SELECT property_id FROM hotels) THEN 'unknown_property' END,
    CASE WHEN v.room_id IS NULL OR v.room_id NOT IN (SELECT upper(trim(room_id)) FROM room_types)
         THEN 'unknown_room' END,
    CASE WHEN v.channel IS NULL OR v.channel NOT IN (SELECT lower(trim(channel)) FROM channels)
         THEN 'unknown_channel' END,
    CASE WHEN v.check_out_date IS NULL OR v.nights < 1 OR v.nights > 365 THEN 'bad_stay' END,
    CASE WHEN v.booking_date > v.check_in_date THEN 'booked_after_check_in' END,
    CASE WHEN v.rating IS NOT NULL AND (v.rating < 1 OR v.rating > 5) THEN 'bad_rating' END,
    CASE WHEN v.booked_amount IS NULL OR v.realized_amount IS NULL OR v.realized_amount < 0
              OR v.realized_amount > v.booked_amount THEN 'bad_amount' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM versions v
),
clean AS (
  SELECT booking_id, property_id, room_id, guest_id, booking_date, check_in_date, check_out_date,
         nights, channel, status, rating, booked_amount, realized_amount, updated_at
  FROM checked WHERE len(reasons) = 0
),
chan AS (
  SELECT lower(trim(channel)) AS channel, channel_type, commission_rate FROM channels
),
clean_ch AS (
  SELECT c.*, ch.channel_type, ch.commission_rate FROM clean c LEFT JOIN chan ch USING (channel)
),
hotels_t AS (
  SELECT property_id, trim(property_name) AS property_name,
         CASE WHEN category IS NULL THEN NULL
              ELSE upper(substr(trim(category), 1, 1)) || lower(substr(trim(category), 2)) END
           AS category,
         trim(city) AS spelling, lower(trim(city)) AS city_key, opened_on
  FROM hotels
),
city_canon AS (
  SELECT city_key, spelling AS city
  FROM (SELECT city_key, spelling, count(*) AS n FROM hotels_t GROUP BY city_key, spelling)
  QUALIFY row_number() OVER (PARTITION BY city_key ORDER BY n DESC, spelling) = 1
),
hotels_c AS (
  SELECT h.property_id, h.property_name, h.category, c.city, h.opened_on
  FROM hotels_t h LEFT JOIN city_canon c USING (city_key)
),
inv AS (
  SELECT property_id, room_id, stay_date, max(capacity) AS capacity FROM inventory
  WHERE capacity IS NOT NULL AND capacity >= 0 GROUP BY property_id, room_id, stay_date
),
nights_all AS (
  SELECT booking_id, property_id, room_id, booking_date, status, night_no,
         check_in_date + CAST(night_no AS INTEGER) AS stay_date,
         CAST(CAST(cents // nights + CASE WHEN night_no < cents % nights THEN 1 ELSE 0 END
                   AS DECIMAL(18, 2)) * 0.01 AS DECIMAL(18, 2)) AS nightly_amount
  FROM (SELECT *, CAST(realized_amount * 100 AS BIGINT) AS cents,
               unnest(range(0, nights)) AS night_no FROM clean)
),
sold AS (
  SELECT property_id, room_id, stay_date, count(*) AS occupied, sum(nightly_amount) AS room_revenue
  FROM nights_all WHERE status = 'stayed' GROUP BY property_id, room_id, stay_date
),
daily AS (
  SELECT i.property_id, i.room_id, i.stay_date, i.capacity,
         CAST(coalesce(s.occupied, 0) AS BIGINT) AS occupied,
         CAST(coalesce(s.room_revenue, 0) AS DECIMAL(28, 2)) AS room_revenue,
         coalesce(s.occupied, 0) > i.capacity AS overbooked
  FROM inv i LEFT JOIN sold s USING (property_id, room_id, stay_date)
)
"""


def star_sql(tail: str) -> str:
    """A full reference query: the star schema CTEs, then ``tail``.  ``tail``
    is a final SELECT, or further CTEs (``name AS (...), ...``) and then one."""
    tail = tail.strip()
    joiner = "\n" if tail.lower().startswith("select") else ",\n"
    return "WITH " + STAR_SCHEMA_CTES.strip() + joiner + tail
