"""Curation and data-quality jobs over the dimensions and the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import dates
from staylens.operators import cleaning, star
from staylens.plans.star_schema import Star, star_sql
from staylens.session import new_run_folder
from staylens.sources.sinks import write_curated

DAILY_COLUMNS = ["property_id", "room_id", "stay_date", "capacity", "occupied",
                 "room_revenue", "overbooked"]


def curate_hotels(spark: SparkSession, root: str) -> DataFrame:
    """Clean property dimension, stored as a table and read back."""
    path = new_run_folder(spark, "hotels") + "/hotels"
    Star(spark, root).hotels.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def curate_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Typed date dimension from the spreadsheet calendar; an impossible day
    keeps its row with a NULL date."""
    return Star(spark, root).calendar


def daily_performance(spark: SparkSession, root: str) -> DataFrame:
    """The nightly fact, stored partitioned by stay month and read back."""
    path = new_run_folder(spark, "daily") + "/daily_performance"
    daily = Star(spark, root).daily.withColumn(
        "stay_month", dates.month_start(F.col("stay_date")))
    write_curated(daily, path, ["stay_month"], cluster_by=["property_id", "room_id", "stay_date"])
    return spark.read.parquet(path).select(*DAILY_COLUMNS)


def duplicate_hotel_names(spark: SparkSession, root: str) -> DataFrame:
    """(name, city) pairs held by several property ids."""
    return cleaning.duplicate_keys(Star(spark, root).hotels, ["property_name", "city"],
                                   "property_id")


def brand_category_violations(spark: SparkSession, root: str) -> DataFrame:
    """Properties whose category differs from the one most of their brand carry."""
    v = cleaning.dependency_violations(Star(spark, root).hotels, "property_name", "category",
                                       "property_id")
    return v.select("property_id", "property_name", "city", "category", "expected_category")


def orphan_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Reservations whose property, room type or channel is missing from its
    dimension, counted per missing value."""
    s = Star(spark, root)
    return star.orphan_keys(s.versions, s.raw.hotels, s.raw.room_types, s.raw.channels)


def nights_without_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Stayed room-nights with no usable inventory row."""
    s = Star(spark, root)
    return star.nights_without_inventory(s.clean, s.raw.inventory)


def calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Dates the calendar's span or some stay needs but the calendar lacks."""
    s = Star(spark, root)
    return star.calendar_gaps(s.calendar, s.clean)


def late_rows_report(spark: SparkSession, root: str, grace_days: int = 14) -> DataFrame:
    """Booking versions written more than ``grace_days`` after check-out."""
    return cleaning.late_rows(Star(spark, root).raw.bookings, grace_days)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How reservations move between statuses across successive versions."""
    return cleaning.status_transitions(Star(spark, root).raw.bookings)


# Reference SQL (DuckDB) stating what each job returns.
CURATE_HOTELS_SQL = star_sql("SELECT * FROM hotels_c")

CURATE_CALENDAR_SQL = """
SELECT day_text, d AS date, date_trunc('month', d)::DATE AS month_start,
       TRY_CAST(regexp_extract(week_text, '(\\d+)', 1) AS INTEGER) AS week_no,
       (d - CAST(dayofweek(d) AS INTEGER)) AS week_start,
       CASE WHEN lower(trim(day_type)) = 'weekeday' THEN 'weekday' ELSE lower(trim(day_type)) END
         AS day_type
FROM (SELECT *, CAST(try_strptime(trim(day_text), '%d-%b-%y') AS DATE) AS d FROM calendar_days)
"""

DAILY_PERFORMANCE_SQL = star_sql("SELECT * FROM daily")

DUPLICATE_HOTEL_NAMES_SQL = star_sql("""
SELECT property_name, city, count(*) AS properties, list_sort(list(property_id)) AS property_ids
FROM hotels_c GROUP BY property_name, city HAVING count(*) >= 2
""")

BRAND_CATEGORY_VIOLATIONS_SQL = star_sql("""
votes AS (
  SELECT property_name, category, count(*) AS n FROM hotels_c
  WHERE category IS NOT NULL GROUP BY 1, 2
),
expected AS (
  SELECT property_name, category AS expected_category FROM votes
  QUALIFY row_number() OVER (PARTITION BY property_name ORDER BY n DESC, category) = 1
)
SELECT h.property_id, h.property_name, h.city, h.category, e.expected_category
FROM hotels_c h JOIN expected e USING (property_name)
WHERE h.category IS NOT NULL AND h.category <> e.expected_category
""")

ORPHAN_BOOKINGS_SQL = star_sql("""
SELECT 'property' AS dimension, CAST(property_id AS VARCHAR) AS value, count(*) AS bookings
FROM versions WHERE property_id NOT IN (SELECT property_id FROM hotels) GROUP BY 2
UNION ALL
SELECT 'room', room_id, count(*) FROM versions
WHERE room_id NOT IN (SELECT upper(trim(room_id)) FROM room_types) GROUP BY 2
UNION ALL
SELECT 'channel', channel, count(*) FROM versions
WHERE channel NOT IN (SELECT channel FROM chan) GROUP BY 2
""")

NIGHTS_WITHOUT_INVENTORY_SQL = star_sql("""
SELECT s.property_id, s.room_id, s.stay_date, s.occupied AS rooms
FROM sold s ANTI JOIN inv i USING (property_id, room_id, stay_date)
""")

CALENDAR_GAPS_SQL = star_sql("""
cal AS (
  SELECT DISTINCT CAST(try_strptime(trim(day_text), '%d-%b-%y') AS DATE) AS date
  FROM calendar_days WHERE try_strptime(trim(day_text), '%d-%b-%y') IS NOT NULL
),
span AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM cal
),
nb AS (SELECT stay_date AS date, count(*) AS n FROM nights_all GROUP BY 1),
needed AS (SELECT date FROM span UNION SELECT date FROM nb)
SELECT n.date, coalesce(nb.n, 0) AS booking_nights
FROM needed n LEFT JOIN nb USING (date)
WHERE n.date NOT IN (SELECT date FROM cal)
""")

LATE_ROWS_REPORT_SQL = """
WITH v AS (SELECT DISTINCT booking_id, updated_at, check_out_date FROM bookings),
lt AS (SELECT booking_id, max(updated_at) AS mx FROM v GROUP BY 1)
SELECT v.booking_id, v.updated_at, v.check_out_date,
       CAST(date_diff('day', v.check_out_date, CAST(timezone('UTC', v.updated_at) AS DATE))
            AS INTEGER) AS days_late,
       v.updated_at = lt.mx AS is_latest
FROM v JOIN lt USING (booking_id)
WHERE v.check_out_date IS NOT NULL
  AND v.updated_at > timezone('UTC', CAST(v.check_out_date + 14 AS TIMESTAMP))
"""

STATUS_TRANSITIONS_SQL = """
WITH v AS (
  SELECT DISTINCT booking_id, updated_at,
    CASE WHEN regexp_replace(lower(trim(status)), '[ -]', '_', 'g') = 'canceled' THEN 'cancelled'
         ELSE regexp_replace(lower(trim(status)), '[ -]', '_', 'g') END AS status
  FROM bookings
)
SELECT from_status, status AS to_status, count(*) AS transitions FROM (
  SELECT status, lag(status, 1, 'new') OVER (PARTITION BY booking_id ORDER BY updated_at)
    AS from_status FROM v)
GROUP BY 1, 2
"""
