"""Guest, booking-curve and approximate-statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import dates
from staylens.operators import approx, guests, segments
from staylens.operators.joins import spread_join
from staylens.plans.star_schema import Star, star_sql
from staylens.session import new_run_folder


def guest_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each property's identified guests who stayed more than once."""
    return guests.guest_repeat_rate(Star(spark, root).clean)


def lead_time_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How far ahead guests book, by channel type, in fixed lead-time buckets."""
    return guests.lead_time_distribution(Star(spark, root).clean_with_channels())


def length_of_stay_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of stay lengths per room type for stays that happened."""
    return guests.length_of_stay_distribution(Star(spark, root).clean)


def guest_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts of first stays and how many guests stayed again later."""
    return guests.guest_cohort_retention(Star(spark, root).clean)


def guest_segments(spark: SparkSession, root: str) -> DataFrame:
    """Five segments of identified guests with similar habits, as a basis for loyalty tiers."""
    path = new_run_folder(spark, "guest_habits") + "/habits"
    segments.guest_habits(Star(spark, root).clean_with_channels()).write.parquet(path)
    return segments.segment_guests(spark.read.parquet(path)).select("guest_id", "segment", "stays", "spend", "ota_share")


def overlapping_stays(spark: SparkSession, root: str) -> DataFrame:
    """Stays of one guest that overlap in time, a sign of double entries or shared profiles."""
    path = new_run_folder(spark, "guest_stays") + "/stays"
    (Star(spark, root).clean.select("booking_id", "guest_id", "property_id", "check_in_date", "check_out_date", "status")
     .write.parquet(path))
    return guests.overlapping_stays(spark.read.parquet(path))


def booking_pace_curve(spark: SparkSession, root: str, max_days: int = 120) -> DataFrame:
    """Share of final reservations on the books at each day before check-in."""
    return guests.booking_pace_curve(Star(spark, root).clean, max_days)


def approx_distinct_guests(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct identified guests per property and check-in month."""
    b = Star(spark, root).clean.withColumn("month_start",
                                           dates.month_start(F.col("check_in_date")))
    return approx.approx_distinct(b, ["property_id", "month_start"], "guest_id", "guests_est")


def approx_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile lead time per channel type."""
    b = Star(spark, root).clean_with_channels().withColumn(
        "lead_days", F.datediff("check_in_date", "booking_date"))
    return approx.approx_quantiles(b, ["channel_type"], "lead_days", (0.5, 0.9, 0.99),
                                   ("p50", "p90", "p99"), "bookings", "int")


def approx_nightly_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of the nightly price paid per city and room type."""
    s = Star(spark, root)
    stays = (s.clean.filter(F.col("status") == "stayed")
             .withColumn("nightly_price",
                         F.col("realized_amount").cast("double") / F.col("nights")))
    stays = spread_join(stays, s.hotels.select("property_id", "city"), "property_id", "booking_id")
    return approx.approx_quantiles(stays, ["city", "room_id"], "nightly_price",
                                   (0.25, 0.5, 0.75), ("p25", "p50", "p75"), "stays")


# Reference SQL (DuckDB) stating what each exact job returns.
GUEST_REPEAT_RATE_SQL = star_sql("""
pg AS (
  SELECT property_id, guest_id, count(*) AS n FROM clean
  WHERE status = 'stayed' AND guest_id IS NOT NULL GROUP BY 1, 2
)
SELECT property_id, count(*) AS guests, count(*) FILTER (WHERE n >= 2) AS repeat_guests,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM pg GROUP BY 1
""")

LEAD_TIME_DISTRIBUTION_SQL = star_sql("""
lb AS (
  SELECT channel_type,
         CASE WHEN l = 0 THEN '0' WHEN l <= 7 THEN '1-7' WHEN l <= 30 THEN '8-30'
              WHEN l <= 90 THEN '31-90' ELSE '91+' END AS bucket
  FROM (SELECT channel_type, date_diff('day', booking_date, check_in_date) AS l FROM clean_ch)
)
SELECT channel_type, bucket, count(*) AS bookings,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY channel_type) AS share
FROM lb GROUP BY 1, 2
""")

LENGTH_OF_STAY_DISTRIBUTION_SQL = star_sql("""
SELECT room_id, nights, count(*) AS stays, CAST(count(*) * nights AS BIGINT) AS room_nights
FROM clean WHERE status = 'stayed' GROUP BY 1, 2
""")

GUEST_COHORT_RETENTION_SQL = star_sql("""
gm AS (
  SELECT DISTINCT guest_id, date_trunc('month', check_in_date)::DATE AS m FROM clean
  WHERE status = 'stayed' AND guest_id IS NOT NULL
),
f AS (SELECT guest_id, min(m) AS cohort FROM gm GROUP BY 1),
sz AS (SELECT cohort, count(*) AS guests FROM f GROUP BY 1),
grid AS (
  SELECT cohort, guests,
         unnest(range(0, date_diff('month', cohort, (SELECT max(m) FROM gm)) + 1)) AS months_after
  FROM sz
),
act AS (
  SELECT f.cohort, date_diff('month', f.cohort, gm.m) AS months_after, count(*) AS retained
  FROM gm JOIN f USING (guest_id) GROUP BY 1, 2
)
SELECT g.cohort AS cohort_month, CAST(g.months_after AS INTEGER) AS months_after, g.guests,
       CAST(coalesce(a.retained, 0) AS BIGINT) AS retained,
       CAST(coalesce(a.retained, 0) AS DOUBLE) / g.guests AS retention
FROM grid g LEFT JOIN act a ON a.cohort = g.cohort AND a.months_after = g.months_after
""")

BOOKING_PACE_CURVE_SQL = star_sql("""
pl AS (SELECT property_id, date_diff('day', booking_date, check_in_date) AS l FROM clean),
tot AS (SELECT property_id, count(*) AS total FROM pl GROUP BY 1),
grid AS (SELECT property_id, total, unnest(range(0, 121)) AS d FROM tot)
SELECT g.property_id, CAST(g.d AS INTEGER) AS days_before, count(pl.l) AS on_books,
       CAST(count(pl.l) AS DOUBLE) / g.total AS share
FROM grid g LEFT JOIN pl ON pl.property_id = g.property_id AND pl.l >= g.d
GROUP BY g.property_id, g.d, g.total
""")

OVERLAPPING_STAYS_SQL = star_sql("""
SELECT a.booking_id, a.guest_id, a.property_id, a.check_in_date, a.check_out_date, count(*) AS overlaps,
       count(*) FILTER (WHERE b.property_id <> a.property_id) AS elsewhere
FROM clean a JOIN clean b ON a.guest_id = b.guest_id AND a.booking_id <> b.booking_id
  AND a.check_in_date < b.check_out_date AND b.check_in_date < a.check_out_date
WHERE a.status = 'stayed' AND b.status = 'stayed' GROUP BY 1, 2, 3, 4, 5
""")
