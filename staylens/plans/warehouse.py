"""Loads that store tables for other jobs: the star schema and the front desks' files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import dates
from staylens.operators import cleaning, desk, star
from staylens.plans.star_schema import MONTH, STORED_AS, Star, StoredStar, star_sql
from staylens.session import new_run_folder
from staylens.sources.sinks import write_curated
from staylens.sources.tables import read_table

# Unchanged dimensions, stored under the names that raw tables have.
DIMENSIONS = ("room_types", "channels")


def store_star_schema(spark: SparkSession, root: str, out: str) -> StoredStar:
    """Clean the raw tables of ``root`` once and store the star schema below ``out``.

    Bookings are stored by check-in month and the nightly fact by month; rejected
    reservations keep their reasons.  Every load writes a complete new version in a folder
    of its own, so a rerun never doubles rows or disturbs jobs that read the version
    before.  Any job runs on the result:
    ``city_month_occupancy(spark, store_star_schema(spark, root, out))``.
    """
    out = f"{out}/load-{uuid.uuid4().hex[:12]}"
    s = Star(spark, root).staged("validated")
    stored = StoredStar(out)

    def by_month(df: DataFrame, day: str, table: str, *cluster_by: str) -> None:
        write_curated(df.withColumn(MONTH, dates.month_start(F.col(day))), f"{out}/{STORED_AS[table]}",
                      [MONTH], cluster_by)

    by_month(s.clean, "check_in_date", "clean", "booking_id")
    by_month(star.daily_performance(Star(spark, stored).clean, s.raw.inventory), "stay_date", "daily",
             "property_id")
    for name in ("rejects", "hotels", "calendar"):
        getattr(s, name).write.parquet(f"{out}/{STORED_AS[name]}")
    for name in DIMENSIONS:
        s.raw.table(name).write.parquet(f"{out}/{name}.parquet")
    return stored


def star_schema_load(spark: SparkSession, root: str) -> DataFrame:
    """Store the star schema in a fresh folder and report each table's rows and dates."""
    raw = Star(spark, root).raw
    stored = Star(spark, store_star_schema(spark, root, new_run_folder(spark, "star")))
    day = F.lit(None).cast("date")
    tables = [("bookings", raw.bookings, stored.clean, F.col("check_in_date")),
              ("rejects", raw.bookings, stored.rejects, day),
              ("daily", raw.inventory, stored.daily, F.col("stay_date")),
              ("hotels", raw.hotels, stored.hotels, day),
              ("calendar", raw.table("calendar_days"), stored.calendar, F.col("date")),
              *((name, raw.table(name), stored.raw.table(name), day) for name in DIMENSIONS)]
    counts = None
    for name, source, table, date in tables:
        for rows, column, when in ((source, "source_rows", day), (table, "stored_rows", date)):
            part = rows.agg(F.count("*").alias("n"), F.min(when).alias("lo"), F.max(when).alias("hi")).select(
                F.lit(name).alias("table_name"), F.lit(column).alias("kind"), "n", "lo", "hi")
            counts = part if counts is None else counts.union(part)
    return counts.groupBy("table_name").agg(
        *(F.sum(F.when(F.col("kind") == kind, F.col("n"))).alias(kind) for kind in ("source_rows", "stored_rows")),
        F.min("lo").alias("first_date"), F.max("hi").alias("last_date"))


def desk_csv_intake(spark: SparkSession, root: str) -> DataFrame:
    """Load the front desks' CSV lines; store reservations typed and malformed lines as received."""
    parsed = desk.parse_desk_lines(read_table(spark, root, "desk_lines"))
    folder = new_run_folder(spark, "desk")
    parsed.where("reason is null").drop("reason", "line").write.parquet(f"{folder}/reservations")
    (parsed.where("reason is not null").select("file_name", "line_no", "line", "reason")
     .write.parquet(f"{folder}/quarantine"))
    loaded = spark.read.parquet(f"{folder}/reservations").withColumn("reason", F.lit(None).cast("string"))
    return loaded.unionByName(spark.read.parquet(f"{folder}/quarantine").drop("line"), allowMissingColumns=True)


def desk_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Add stays typed at front desks during outages to the nightly fact.

    A line counts if the booking log lacks its reservation and it keeps the rules of clean
    bookings; desks write no channel and no booking date.  Of lines that share a reservation
    the last counts.  The fact with these stays is stored, and lines that do not count are
    quarantined.  Returns the nights that gained a stay.
    """
    raw = Star(spark, root).raw
    folder = new_run_folder(spark, "desk_backfill")
    lines = desk.parse_desk_lines(read_table(spark, root, "desk_lines")).where("reason is null and booking_id is not null")
    place = F.struct("file_name", "line_no")
    last = lines.groupBy("booking_id").agg(F.max_by(F.struct(*(c for c in lines.columns if c != "booking_id")), place).alias("l"))
    typed = (last.select("booking_id", "l.*").drop("reason")
             .withColumns({"channel": F.lit(None).cast("string"), "booking_date": F.col("check_in_date"),
                           "realized_amount": F.col("booked_amount")}))
    known = raw.bookings.select("booking_id", F.lit(True).alias("known")).distinct()
    checked = (cleaning.validate_bookings(cleaning.normalize_bookings(typed), raw.hotels, raw.room_types, raw.channels)
               .join(known, "booking_id", "left"))
    broken = F.size(F.array_remove("reasons", "unknown_channel")) > 0
    checked.withColumn("accepted", ~broken & F.col("nights").isNotNull() & F.col("known").isNull()).write.parquet(f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")
    checked.where("not accepted").select("file_name", "line_no", "booking_id", "line", "reasons", "known").write.parquet(
        f"{folder}/quarantine")
    added = star.nightly_sales(checked.where("accepted")).select(
        *star.DAILY_KEY, F.col("occupied").alias("desk_rooms"), F.col("room_revenue").alias("desk_revenue"))
    rooms, revenue = F.coalesce("desk_rooms", F.lit(0)), F.coalesce("desk_revenue", F.lit(0).cast("decimal(28,2)"))
    both = (Star(spark, root).daily.join(added, star.DAILY_KEY, "left")
            .withColumns({"occupied": F.col("occupied") + rooms, "room_revenue": (F.col("room_revenue") + revenue).cast("decimal(28,2)")})
            .withColumn("overbooked", F.col("occupied") > F.col("capacity")))
    both.write.parquet(f"{folder}/daily")
    return spark.read.parquet(f"{folder}/daily").where("desk_rooms > 0").select(
        *star.DAILY_KEY, "capacity", "desk_rooms", "desk_revenue", "occupied", "room_revenue", "overbooked")


# Reference SQL (DuckDB) stating what the load reports.
STAR_SCHEMA_LOAD_SQL = star_sql("""
days AS (SELECT try_strptime(trim(day_text), '%d-%b-%y')::DATE AS d FROM calendar_days)
SELECT 'bookings' AS table_name, (SELECT count(*) FROM bookings) AS source_rows, count(*) AS stored_rows,
       min(check_in_date) AS first_date, max(check_in_date) AS last_date FROM clean
UNION ALL SELECT 'rejects', (SELECT count(*) FROM bookings), count(*), NULL, NULL FROM checked WHERE len(reasons) > 0
UNION ALL SELECT 'daily', (SELECT count(*) FROM inventory), count(*), min(stay_date), max(stay_date) FROM daily
UNION ALL SELECT 'hotels', count(*), count(*), NULL, NULL FROM hotels
UNION ALL SELECT 'calendar', count(*), count(*), min(d), max(d) FROM days
UNION ALL SELECT 'room_types', count(*), count(*), NULL, NULL FROM room_types
UNION ALL SELECT 'channels', count(*), count(*), NULL, NULL FROM channels
""")
