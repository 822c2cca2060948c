"""Booking jobs: curation, enrichment and reservation KPIs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions import dates
from staylens.functions.measures import commission, money_sum, ratio
from staylens.operators import kpis, star
from staylens.operators.cleaning import CLEAN_COLUMNS
from staylens.operators.nights import stay_nights as expand_nights
from staylens.plans.star_schema import Star, star_sql
from staylens.session import new_run_folder
from staylens.sources.sinks import write_curated

MONTH_COL = "check_in_month"


@dataclass(frozen=True)
class CuratedPaths:
    bookings: str
    rejects: str


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH_COL, dates.month_start(F.col("check_in_date")))


def store_bookings(clean: DataFrame, path: str) -> None:
    """Write curated bookings partitioned by check-in month; a rerun with
    some months replaces only those months."""
    write_curated(_with_month(clean), path, [MONTH_COL], cluster_by=["booking_id"])


def curate_bookings(spark: SparkSession, root: str, out: str | None = None) -> CuratedPaths:
    """Validate the change log and store the curated bookings and the
    quarantine of rejected latest versions side by side.

    The validated versions feed two writes, so they are stored first.
    """
    out = out or new_run_folder(spark, "curated")
    paths = CuratedPaths(f"{out}/bookings", f"{out}/booking_rejects")
    s = Star(spark, root).staged("validated")
    store_bookings(s.clean, paths.bookings)
    s.rejects.write.mode("overwrite").parquet(paths.rejects)
    return paths


def clean_bookings(spark: SparkSession, root: str) -> DataFrame:
    """One validated, normalized current row per reservation, read back from
    the curated table."""
    paths = curate_bookings(spark, root)
    return spark.read.parquet(paths.bookings).select(*CLEAN_COLUMNS)


def booking_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Reservations whose latest version fails validation, with every reason,
    read back from the quarantine table."""
    paths = curate_bookings(spark, root)
    return spark.read.parquet(paths.rejects)


INCREMENTAL_COLUMNS = ["booking_id", "property_id", "room_id", "check_in_date", "status",
                       "booked_amount", "realized_amount", "updated_at"]


def incremental_month_reload(spark: SparkSession, root: str, month: str = "2024-07-01",
                             reruns: int = 2) -> DataFrame:
    """Write curated bookings in full, then reload one check-in month
    ``reruns`` times; the table must come out equal to a single full load."""
    path = new_run_folder(spark, "incremental") + "/bookings"
    clean = Star(spark, root).staged("clean").clean
    store_bookings(clean, path)
    in_month = dates.month_start(F.col("check_in_date")) == F.to_date(F.lit(month))
    for _ in range(reruns):
        store_bookings(clean.filter(in_month), path)
    return spark.read.parquet(path).select(*INCREMENTAL_COLUMNS)


def stay_nights(spark: SparkSession, root: str) -> DataFrame:
    """Each stayed booking expanded into nights with its exact share of money."""
    return expand_nights(Star(spark, root).clean, ("stayed",))


def enrich_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Clean bookings with property, room, channel and check-in calendar attributes."""
    s = Star(spark, root)
    return star.enrich_bookings(s.clean, s.hotels, s.raw.room_types, s.raw.channels)


def booking_summary(spark: SparkSession, root: str) -> DataFrame:
    """Reservations per property by status, distinct guests, mean nights and lead."""
    return kpis.booking_summary(Star(spark, root).clean)


def revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Booked and realized revenue per city with its share of the chain's."""
    s = Star(spark, root)
    per_property = (s.clean.groupBy("property_id")
                    .agg(F.sum("booked_amount").alias("booked_amount"),
                         F.sum("realized_amount").alias("realized_amount")))
    return kpis.revenue_summary(s.with_hotel(per_property, "city"), ["city"])


def cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation and no-show rates by channel and check-in month."""
    return kpis.cancellation_rate(Star(spark, root).clean)


def revenue_realization(spark: SparkSession, root: str) -> DataFrame:
    """Realized over booked money per property."""
    return kpis.revenue_realization(Star(spark, root).clean)


def revenue_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Booked revenue of each brand split into leakage causes and net revenue."""
    s = Star(spark, root)
    fee = commission(F.col("realized_amount"), F.coalesce("commission_rate", F.lit(0)))
    lost = F.col("booked_amount") - F.col("realized_amount")
    per_property = (s.clean_with_channels()
                    .groupBy("property_id")
                    .agg(F.sum("booked_amount").alias("booked_amount"),
                         F.sum(F.when(F.col("status") == "cancelled", lost).otherwise(0))
                         .alias("cancellation"),
                         F.sum(F.when(F.col("status") == "no_show", lost).otherwise(0))
                         .alias("no_show"),
                         F.sum(F.when(F.col("status") == "stayed", lost).otherwise(0))
                         .alias("discount"),
                         F.sum(fee).alias("commission"),
                         F.sum(F.col("realized_amount") - fee).alias("net_revenue")))
    wide = (s.with_hotel(per_property, "property_name")
             .groupBy("property_name")
             .agg(*[money_sum(F.col(c)).alias(c) for c in kpis.LEAKAGE_CAUSES]))
    return wide.unpivot(["property_name"], list(kpis.LEAKAGE_CAUSES), "cause", "amount")


def channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Shares of bookings and realized revenue per channel type within each city."""
    s = Star(spark, root)
    per_property = (s.clean_with_channels()
                    .groupBy("property_id", "channel_type")
                    .agg(F.count("*").alias("n"),
                         F.sum("realized_amount").alias("realized_amount")))
    agg = (s.with_hotel(per_property, "city")
            .groupBy("city", "channel_type")
            .agg(F.sum("n").alias("bookings"),
                 money_sum(F.col("realized_amount")).alias("realized_revenue")))
    w = Window.partitionBy("city")
    return (agg.withColumn("booking_share", ratio(F.col("bookings"), F.sum("bookings").over(w)))
               .withColumn("revenue_share",
                           ratio(F.col("realized_revenue"), F.sum("realized_revenue").over(w))))


def commission_cost(spark: SparkSession, root: str) -> DataFrame:
    """Commission, net revenue and effective commission rate per channel."""
    return kpis.commission_cost(Star(spark, root).clean_with_channels())


def service_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating of rated stays and the share of stays rated, per property."""
    return kpis.service_rating(Star(spark, root).clean)


def monthly_revenue_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-on-month change in realized revenue per property."""
    b = Star(spark, root).clean
    agg = (b.groupBy("property_id", dates.month_start(F.col("check_in_date")).alias("month_start"))
            .agg(money_sum(F.col("realized_amount")).alias("realized_revenue")))
    w = Window.partitionBy("property_id").orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev_rev = F.lag("realized_revenue").over(w)
    is_adjacent = prev_month == F.add_months(F.col("month_start"), -1)
    out = agg.withColumn("prev_revenue", F.when(is_adjacent, prev_rev))
    return out.withColumn(
        "change_ratio",
        ratio(F.col("realized_revenue") - F.col("prev_revenue"), F.col("prev_revenue")))


def top_properties_by_city(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` properties with the highest realized revenue in each city."""
    s = Star(spark, root)
    per_property = (s.clean.groupBy("property_id")
                    .agg(money_sum(F.col("realized_amount")).alias("realized_revenue")))
    ranked = s.with_hotel(per_property, "city")
    w = Window.partitionBy("city").orderBy(F.col("realized_revenue").desc(), "property_id")
    return (ranked.withColumn("position", F.row_number().over(w))
                  .filter(F.col("position") <= k)
                  .select("city", F.col("position").cast("int").alias("position"),
                          "property_id", "realized_revenue"))


# Reference SQL (DuckDB) stating what each job returns.
CLEAN_BOOKINGS_SQL = star_sql("SELECT * FROM clean")

BOOKING_REJECTS_SQL = star_sql("""
SELECT booking_id, reasons, raw_status, updated_at FROM checked WHERE len(reasons) > 0
""")

INCREMENTAL_MONTH_RELOAD_SQL = star_sql("""
SELECT booking_id, property_id, room_id, check_in_date, status, booked_amount, realized_amount,
       updated_at
FROM clean
""")

STAY_NIGHTS_SQL = star_sql("""
SELECT booking_id, CAST(night_no AS INTEGER) AS night_no, stay_date, property_id, room_id,
       nightly_amount
FROM nights_all WHERE status = 'stayed'
""")

ENRICH_BOOKINGS_SQL = star_sql("""
SELECT c.booking_id, c.property_id, h.property_name, h.category, h.city, r.room_class,
       c.channel, c.channel_type, c.commission_rate, c.check_in_date,
       date_trunc('month', c.check_in_date)::DATE AS month_start,
       (c.check_in_date - CAST(dayofweek(c.check_in_date) AS INTEGER)) AS week_start,
       CASE WHEN dayofweek(c.check_in_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(date_diff('day', c.booking_date, c.check_in_date) AS INTEGER) AS lead_days,
       c.status, c.booked_amount, c.realized_amount
FROM clean_ch c
LEFT JOIN hotels_c h USING (property_id)
LEFT JOIN (SELECT upper(trim(room_id)) AS room_id, room_class FROM room_types) r USING (room_id)
""")

BOOKING_SUMMARY_SQL = star_sql("""
SELECT property_id, count(*) AS bookings,
       count(*) FILTER (WHERE status = 'stayed') AS stayed,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'no_show') AS no_show,
       count(DISTINCT guest_id) AS distinct_guests,
       avg(nights) AS avg_nights,
       avg(date_diff('day', booking_date, check_in_date)) AS avg_lead_days
FROM clean GROUP BY property_id
""")

REVENUE_SUMMARY_SQL = star_sql("""
SELECT h.city, CAST(sum(c.booked_amount) AS DECIMAL(28, 2)) AS booked_revenue,
       CAST(sum(c.realized_amount) AS DECIMAL(28, 2)) AS realized_revenue,
       CAST(sum(c.realized_amount) AS DOUBLE)
         / nullif(CAST((SELECT sum(realized_amount) FROM clean) AS DOUBLE), 0) AS realized_share
FROM clean c LEFT JOIN hotels_c h USING (property_id) GROUP BY h.city
""")

CANCELLATION_RATE_SQL = star_sql("""
SELECT channel, date_trunc('month', check_in_date)::DATE AS month_start, count(*) AS bookings,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'no_show') AS no_show,
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS DOUBLE) / count(*) AS cancellation_rate,
       CAST(count(*) FILTER (WHERE status = 'no_show') AS DOUBLE) / count(*) AS no_show_rate
FROM clean GROUP BY 1, 2
""")

REVENUE_REALIZATION_SQL = star_sql("""
SELECT property_id, CAST(sum(booked_amount) AS DECIMAL(28, 2)) AS booked_revenue,
       CAST(sum(realized_amount) AS DECIMAL(28, 2)) AS realized_revenue,
       CAST(sum(realized_amount) AS DOUBLE) / nullif(CAST(sum(booked_amount) AS DOUBLE), 0)
         AS realization
FROM clean GROUP BY property_id
""")

REVENUE_LEAKAGE_SQL = star_sql("""
per AS (
  SELECT h.property_name, c.status, c.booked_amount, c.realized_amount,
         CAST(round(c.realized_amount * c.commission_rate, 2) AS DECIMAL(18, 2)) AS fee
  FROM clean_ch c LEFT JOIN hotels_c h USING (property_id)
),
wide AS (
  SELECT property_name,
    sum(CASE WHEN status = 'cancelled' THEN booked_amount - realized_amount ELSE 0 END) AS cancellation,
    sum(CASE WHEN status = 'no_show' THEN booked_amount - realized_amount ELSE 0 END) AS no_show,
    sum(CASE WHEN status = 'stayed' THEN booked_amount - realized_amount ELSE 0 END) AS discount,
    sum(fee) AS commission,
    sum(realized_amount - fee) AS net_revenue
  FROM per GROUP BY property_name
)
SELECT property_name, cause, CAST(amount AS DECIMAL(28, 2)) AS amount FROM wide
UNPIVOT (amount FOR cause IN (cancellation, no_show, discount, commission, net_revenue))
""")

CHANNEL_MIX_SQL = star_sql("""
agg AS (
  SELECT h.city, c.channel_type, count(*) AS bookings,
         CAST(sum(c.realized_amount) AS DECIMAL(28, 2)) AS realized_revenue
  FROM clean_ch c LEFT JOIN hotels_c h USING (property_id) GROUP BY 1, 2
)
SELECT city, channel_type, bookings, realized_revenue,
       CAST(bookings AS DOUBLE) / nullif(sum(bookings) OVER (PARTITION BY city), 0) AS booking_share,
       CAST(realized_revenue AS DOUBLE)
         / nullif(CAST(sum(realized_revenue) OVER (PARTITION BY city) AS DOUBLE), 0) AS revenue_share
FROM agg
""")

COMMISSION_COST_SQL = star_sql("""
per AS (
  SELECT channel, realized_amount,
         CAST(round(realized_amount * commission_rate, 2) AS DECIMAL(18, 2)) AS fee
  FROM clean_ch
)
SELECT channel, CAST(sum(realized_amount) AS DECIMAL(28, 2)) AS realized_revenue,
       CAST(sum(fee) AS DECIMAL(28, 2)) AS commission,
       CAST(sum(realized_amount) - sum(fee) AS DECIMAL(28, 2)) AS net_revenue,
       CAST(sum(fee) AS DOUBLE) / nullif(CAST(sum(realized_amount) AS DOUBLE), 0) AS effective_rate
FROM per GROUP BY channel
""")

SERVICE_RATING_SQL = star_sql("""
SELECT property_id, count(*) AS stays, count(rating) AS rated,
       avg(rating) AS mean_rating, CAST(count(rating) AS DOUBLE) / count(*) AS rated_share
FROM clean WHERE status = 'stayed' GROUP BY property_id
""")

MONTHLY_REVENUE_CHANGE_SQL = star_sql("""
agg AS (
  SELECT property_id, date_trunc('month', check_in_date)::DATE AS month_start,
         CAST(sum(realized_amount) AS DECIMAL(28, 2)) AS realized_revenue
  FROM clean GROUP BY 1, 2
)
SELECT a.property_id, a.month_start, a.realized_revenue, p.realized_revenue AS prev_revenue,
       CAST(a.realized_revenue - p.realized_revenue AS DOUBLE)
         / nullif(CAST(p.realized_revenue AS DOUBLE), 0) AS change_ratio
FROM agg a LEFT JOIN agg p
  ON p.property_id = a.property_id AND p.month_start = (a.month_start - INTERVAL 1 MONTH)::DATE
""")

TOP_PROPERTIES_BY_CITY_SQL = star_sql("""
per AS (
  SELECT h.city, c.property_id, CAST(sum(c.realized_amount) AS DECIMAL(28, 2)) AS realized_revenue
  FROM clean c LEFT JOIN hotels_c h USING (property_id) GROUP BY 1, 2
)
SELECT city, CAST(position AS INTEGER) AS position, property_id, realized_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY realized_revenue DESC, property_id)
    AS position FROM per)
WHERE position <= 3
""")
