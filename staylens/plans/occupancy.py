"""Room-night jobs: occupancy, unused capacity, rates and overbooking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.measures import ratio
from staylens.operators import kpis
from staylens.plans.star_schema import Star, star_sql


def city_month_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy of each city, month by month: occupied over available
    room-nights, overbooked nights counted in full.

    The nightly fact is summed to property and month before the hotel
    attributes are attached, so the join sees one row per property-month.
    """
    s = Star(spark, root)
    pm = s.with_hotel(s.daily_by_property_month(), "city")
    return (pm.groupBy("city", "month_start")
              .agg(F.sum("occupied").cast("long").alias("occupied"),
                   F.sum("available").cast("long").alias("available"))
              .withColumn("occupancy", ratio(F.col("occupied"), F.col("available"))))


def unused_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Unsold room-nights per property with counts of empty and overbooked nights."""
    return kpis.unused_capacity(Star(spark, root).daily)


def rate_metrics(spark: SparkSession, root: str) -> DataFrame:
    """ADR and RevPAR per property and stay month."""
    pm = Star(spark, root).daily_by_property_month()
    return pm.select("property_id", "month_start", "room_revenue", "occupied", "available",
                     ratio(F.col("room_revenue"), F.col("occupied")).alias("adr"),
                     ratio(F.col("room_revenue"), F.col("available")).alias("revpar"))


def day_type_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Weekend beside weekday occupancy and ADR per property."""
    return kpis.day_type_comparison(Star(spark, root).daily)


def overbooking_report(spark: SparkSession, root: str) -> DataFrame:
    """Property, room type and nights that sold more stays than rooms."""
    d = Star(spark, root).daily
    return (d.filter(F.col("occupied") > F.col("capacity"))
             .select("property_id", "room_id", "stay_date", "capacity", "occupied",
                     (F.col("occupied") - F.col("capacity")).alias("excess")))


# Reference SQL (DuckDB) stating what each job returns.
CITY_MONTH_OCCUPANCY_SQL = star_sql("""
SELECT h.city, date_trunc('month', d.stay_date)::DATE AS month_start,
       CAST(sum(d.occupied) AS BIGINT) AS occupied, CAST(sum(d.capacity) AS BIGINT) AS available,
       CAST(sum(d.occupied) AS DOUBLE) / nullif(sum(d.capacity), 0) AS occupancy
FROM daily d LEFT JOIN hotels_c h USING (property_id)
GROUP BY 1, 2
""")

UNUSED_CAPACITY_SQL = star_sql("""
SELECT property_id, CAST(sum(capacity) AS BIGINT) AS available,
       CAST(sum(occupied) AS BIGINT) AS occupied,
       CAST(sum(greatest(capacity - occupied, 0)) AS BIGINT) AS unsold,
       count(*) FILTER (WHERE capacity > 0 AND occupied = 0) AS empty_rows,
       count(*) FILTER (WHERE occupied > capacity) AS overbooked_rows
FROM daily GROUP BY property_id
""")

RATE_METRICS_SQL = star_sql("""
SELECT property_id, date_trunc('month', stay_date)::DATE AS month_start,
       CAST(sum(room_revenue) AS DECIMAL(28, 2)) AS room_revenue,
       CAST(sum(occupied) AS BIGINT) AS occupied, CAST(sum(capacity) AS BIGINT) AS available,
       CAST(sum(room_revenue) AS DOUBLE) / nullif(sum(occupied), 0) AS adr,
       CAST(sum(room_revenue) AS DOUBLE) / nullif(sum(capacity), 0) AS revpar
FROM daily GROUP BY 1, 2
""")

DAY_TYPE_COMPARISON_SQL = star_sql("""
SELECT property_id,
  CAST(sum(occupied) FILTER (WHERE dayofweek(stay_date) NOT IN (0, 6)) AS DOUBLE)
    / nullif(sum(capacity) FILTER (WHERE dayofweek(stay_date) NOT IN (0, 6)), 0) AS weekday_occupancy,
  CAST(sum(occupied) FILTER (WHERE dayofweek(stay_date) IN (0, 6)) AS DOUBLE)
    / nullif(sum(capacity) FILTER (WHERE dayofweek(stay_date) IN (0, 6)), 0) AS weekend_occupancy,
  CAST(sum(room_revenue) FILTER (WHERE dayofweek(stay_date) NOT IN (0, 6)) AS DOUBLE)
    / nullif(sum(occupied) FILTER (WHERE dayofweek(stay_date) NOT IN (0, 6)), 0) AS weekday_adr,
  CAST(sum(room_revenue) FILTER (WHERE dayofweek(stay_date) IN (0, 6)) AS DOUBLE)
    / nullif(sum(occupied) FILTER (WHERE dayofweek(stay_date) IN (0, 6)), 0) AS weekend_adr
FROM daily GROUP BY property_id
""")

OVERBOOKING_REPORT_SQL = star_sql("""
SELECT property_id, room_id, stay_date, capacity, occupied,
       CAST(occupied - capacity AS BIGINT) AS excess
FROM daily WHERE occupied > capacity
""")
