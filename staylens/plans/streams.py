"""Streaming jobs over the booking change log, run until the log is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.labels import HOLDING_STATUSES
from staylens.operators.cleaning import MAX_NIGHTS, validate_bookings
from staylens.plans.star_schema import Star, star_sql
from staylens.session import new_run_folder
from staylens.streaming import changelog

UPSERT_COLUMNS = ["booking_id", "property_id", "room_id", "check_in_date", "check_out_date",
                  "channel", "status", "booked_amount", "realized_amount", "updated_at",
                  "is_valid"]


def ingest_current_state(spark: SparkSession, root: str, out: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the booking change log of ``root`` into the keyed table at
    ``out`` (resuming from its checkpoint) and return the current state."""
    source, file_glob = changelog.table_source(spark, root, "bookings")
    stream = changelog.read_booking_stream(spark, source, file_glob, max_files_per_trigger)
    table = changelog.current_state(spark, f"{out}/table")
    changelog.run_to_end(changelog.normalize_labels(stream), table.merge, f"{out}/checkpoint")
    return table.read()


def with_validity(spark: SparkSession, root: str, state: DataFrame) -> DataFrame:
    """The current state with ``is_valid``: whether it passes every cleaning rule."""
    s = Star(spark, root)
    v = state.withColumn("nights", F.datediff("check_out_date", "check_in_date"))
    checked = validate_bookings(v, s.raw.hotels, s.raw.room_types, s.raw.channels)
    return checked.withColumn("is_valid", F.size("reasons") == 0).select(*UPSERT_COLUMNS)


def booking_stream_upsert(spark: SparkSession, root: str, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Current-state table, one row per reservation, kept by a stream."""
    out = out or new_run_folder(spark, "booking_stream")
    state = ingest_current_state(spark, root, out, max_files_per_trigger)
    return with_validity(spark, root, state)


def rooms_on_books(state: DataFrame) -> DataFrame:
    """Rooms held per property, room type and night by the current versions.

    A version holds its nights while its status is confirmed, stayed or
    no-show; a cancellation in a later version removes it from every night.
    """
    nights = F.datediff("check_out_date", "check_in_date")
    holding = state.filter(F.col("status").isin(*HOLDING_STATUSES)
                           & F.col("check_out_date").isNotNull()
                           & nights.between(1, MAX_NIGHTS))
    per_night = holding.select(
        "property_id", "room_id",
        F.explode(F.sequence(F.col("check_in_date"), F.date_sub("check_out_date", 1)))
        .alias("stay_date"))
    return (per_night.groupBy("property_id", "room_id", "stay_date")
                     .agg(F.count("*").alias("rooms")))


def stream_rooms_on_books(spark: SparkSession, root: str, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Live count of reserved rooms per property, room type and night."""
    out = out or new_run_folder(spark, "rooms_on_books")
    state = ingest_current_state(spark, root, out, max_files_per_trigger)
    return rooms_on_books(state)


def stream_status_changes_daily(spark: SparkSession, root: str, out: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Booking status changes per UTC day, channel and status."""
    out = out or new_run_folder(spark, "status_changes")
    source, file_glob = changelog.table_source(spark, root, "bookings")
    stream = changelog.read_booking_stream(spark, source, file_glob, max_files_per_trigger)
    changelog.run_to_end(changelog.daily_status_changes(stream), changelog.batch_folder_sink(f"{out}/table"),
                         f"{out}/checkpoint")
    return changelog.read_daily_changes(spark, f"{out}/table")


def overdue_alerts(histories: DataFrame, grace_days: int) -> DataFrame:
    """Alerts that follow from booking histories, as of the newest version in any of them.

    A confirmed version falls due ``grace_days`` after check-out, or when it was written if
    that is later.  It raises an alert if nothing newer was written until then, and the next
    version withdraws it.
    """
    now = F.lit(histories.agg(F.max(F.element_at("versions", -1)["updated_at"])).first()[0])
    versions = histories.select("booking_id", "versions", F.posexplode("versions").alias("n", "v"))
    midnight = F.timestamp_seconds(F.unix_date(F.date_add("v.check_out_date", grace_days)).cast("long") * 86400)
    following = F.get("versions", F.col("n") + 1)["updated_at"]
    return (versions.where("v.status = 'confirmed' and v.check_out_date is not null")
            .select("booking_id", F.greatest(midnight, "v.updated_at").alias("due_at"), "v.property_id", "v.check_out_date",
                    following.alias("withdrawn_at"))
            .where((F.col("due_at") <= now) & (F.col("withdrawn_at").isNull() | (F.col("withdrawn_at") > F.col("due_at")))))


def overdue_reservations(spark: SparkSession, root: str, out: str | None = None, grace_days: int = 14,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Reservations still only confirmed long after check-out, from the booking stream."""
    out = out or new_run_folder(spark, "overdue")
    source, file_glob = changelog.table_source(spark, root, "bookings")
    stream = changelog.read_booking_stream(spark, source, file_glob, max_files_per_trigger)
    table = changelog.history_table(spark, f"{out}/table")
    changelog.run_to_end(changelog.histories(stream), table.merge, f"{out}/checkpoint")
    return overdue_alerts(table.read(), grace_days)


# Reference SQL (DuckDB): what the streams hold once the whole log is read.
_STATE_CTE = """
WITH st AS (
  SELECT booking_id, property_id, upper(trim(room_id)) AS room_id, check_in_date, check_out_date,
         lower(trim(channel)) AS channel,
         CASE WHEN regexp_replace(lower(trim(status)), '[ -]', '_', 'g') = 'canceled'
              THEN 'cancelled'
              ELSE regexp_replace(lower(trim(status)), '[ -]', '_', 'g') END AS status,
         booked_amount, realized_amount, updated_at
  FROM bookings
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) = 1
)
"""

STREAM_ROOMS_ON_BOOKS_SQL = _STATE_CTE + """
SELECT property_id, room_id, stay_date, count(*) AS rooms FROM (
  SELECT property_id, room_id,
         CAST(unnest(generate_series(check_in_date, check_out_date - 1, INTERVAL 1 DAY)) AS DATE)
           AS stay_date
  FROM st
  WHERE status IN ('confirmed', 'stayed', 'no_show') AND check_out_date IS NOT NULL
    AND date_diff('day', check_in_date, check_out_date) BETWEEN 1 AND 365)
GROUP BY 1, 2, 3
"""

STREAM_STATUS_CHANGES_DAILY_SQL = """
WITH v AS (
  SELECT DISTINCT booking_id, updated_at, lower(trim(channel)) AS channel,
    CASE WHEN regexp_replace(lower(trim(status)), '[ -]', '_', 'g') = 'canceled' THEN 'cancelled'
         ELSE regexp_replace(lower(trim(status)), '[ -]', '_', 'g') END AS status
  FROM bookings
)
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, channel, status, count(*) AS changes
FROM v GROUP BY 1, 2, 3
"""

BOOKING_STREAM_UPSERT_SQL = star_sql("""
SELECT booking_id, property_id, room_id, check_in_date, check_out_date, channel, status,
       booked_amount, realized_amount, updated_at, len(reasons) = 0 AS is_valid
FROM checked
""")

OVERDUE_RESERVATIONS_SQL = """
WITH v AS (
  SELECT DISTINCT booking_id, updated_at, lower(trim(status)) AS status, property_id, check_out_date FROM bookings
),
n AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY booking_id ORDER BY updated_at) AS withdrawn_at,
         greatest(timezone('UTC', CAST(check_out_date + 14 AS TIMESTAMP)), updated_at) AS due_at
  FROM v
)
SELECT booking_id, due_at, property_id, check_out_date, withdrawn_at FROM n
WHERE status = 'confirmed' AND check_out_date IS NOT NULL AND due_at <= (SELECT max(updated_at) FROM bookings)
  AND (withdrawn_at IS NULL OR withdrawn_at > due_at)
"""
