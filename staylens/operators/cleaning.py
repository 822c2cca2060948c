"""Cleaning of the raw extracts: latest versions, validation, dimensions.

The booking extract is a change log.  Every job that reads bookings starts
from :func:`latest_versions`, one row per reservation, and
:func:`validate_bookings`, which attaches the sorted list of failed rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.dates import utc_date
from staylens.functions.labels import (FINAL_STATUSES, capitalized, channel_label,
                                       room_label, status_label)
from staylens.operators.joins import bounded_broadcast, spread_join

# Columns of a curated booking, in order.
CLEAN_COLUMNS = ["booking_id", "property_id", "room_id", "guest_id", "booking_date",
                 "check_in_date", "check_out_date", "nights", "channel", "status",
                 "rating", "booked_amount", "realized_amount", "updated_at"]

# Codes of the validation rules, as reported in ``reasons``.
REASON_CODES = ("unknown_status", "unknown_property", "unknown_room", "unknown_channel",
                "bad_stay", "booked_after_check_in", "bad_rating", "bad_amount")

MAX_NIGHTS = 365


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_col: str,
                   keep: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Rows tied on ``order_col`` must be exact copies, so any of them may win.
    Few rows of a change log repeat, so the rows are shuffled by key first and
    both steps of the aggregation share one sort after that.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in (keep or df.columns) if c not in keys and c != order_col]
    latest = (df.select(*keys, order_col, *rest).repartition(*keys)
              .groupBy(*keys).agg(F.max(F.struct(order_col, *rest)).alias("_v")))
    return latest.select(*keys, "_v.*")


def normalize_bookings(df: DataFrame) -> DataFrame:
    """Normalize labels of booking versions and add ``nights``.

    ``raw_status`` keeps the status exactly as stored.
    """
    return (df.withColumn("raw_status", F.col("status"))
              .withColumn("status", status_label(F.col("status")))
              .withColumn("channel", channel_label(F.col("channel")))
              .withColumn("room_id", room_label(F.col("room_id")))
              .withColumn("nights", F.datediff("check_out_date", "check_in_date")))


def latest_versions(bookings: DataFrame) -> DataFrame:
    """The normalized latest version of every reservation in the change log.

    ``guest_note`` is never carried, so the scan does not read it.
    """
    cols = [c for c in bookings.columns if c not in ("booking_id", "guest_note")]
    return normalize_bookings(latest_per_key(bookings, "booking_id", "updated_at", cols))


def _known(df: DataFrame, keys: DataFrame, col: str, flag: str, small: bool) -> DataFrame:
    """Left join a membership flag; the keys are made distinct, so the row
    count is unchanged.  ``small`` dimensions are broadcast after a size
    check; the others are joined with each key's bookings split into parts."""
    keys = keys.dropna().distinct().withColumn(flag, F.lit(True))
    if small:
        joined = df.join(bounded_broadcast(keys), col, "left")
    else:
        joined = spread_join(df, keys, col, "booking_id")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def validate_bookings(versions: DataFrame, hotels: DataFrame, room_types: DataFrame,
                      channels: DataFrame) -> DataFrame:
    """Attach ``reasons``: the sorted codes of every rule a version fails.

    Room types and channels have few keys, so they are broadcast after a
    size check rather than shuffle-joined.  The hotel table grows with the
    chain and has many keys, so the planner decides how to join it; if it
    shuffles, the flagship property's bookings are split over several tasks.
    """
    v = _known(versions, hotels.select("property_id"), "property_id", "_hotel", small=False)
    v = _known(v, room_types.select(room_label(F.col("room_id")).alias("room_id")),
               "room_id", "_room", small=True)
    v = _known(v, channels.select(channel_label(F.col("channel")).alias("channel")),
               "channel", "_channel", small=True)
    rules: list[tuple[str, Column]] = [
        ("unknown_status", ~F.coalesce(F.col("status").isin(*FINAL_STATUSES), F.lit(False))),
        ("unknown_property", ~F.col("_hotel")),
        ("unknown_room", ~F.col("_room")),
        ("unknown_channel", ~F.col("_channel")),
        ("bad_stay", F.col("check_out_date").isNull() | (F.col("nights") < 1)
         | (F.col("nights") > MAX_NIGHTS)),
        ("booked_after_check_in", F.coalesce(F.col("booking_date") > F.col("check_in_date"),
                                             F.lit(False))),
        ("bad_rating", F.col("rating").isNotNull() & ~F.col("rating").between(1, 5)),
        ("bad_amount", F.col("booked_amount").isNull() | F.col("realized_amount").isNull()
         | (F.col("realized_amount") < 0) | (F.col("realized_amount") > F.col("booked_amount"))),
    ]
    # Sorting the rules once saves sorting the codes of every reservation.
    reasons = F.array_compact(F.array(
        *[F.when(cond, F.lit(code)) for code, cond in sorted(rules, key=lambda rule: rule[0])]))
    return v.withColumn("reasons", reasons).drop("_hotel", "_room", "_channel")


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejects) from the output of :func:`validate_bookings`."""
    clean = validated.filter(F.size("reasons") == 0).select(*CLEAN_COLUMNS)
    rejects = (validated.filter(F.size("reasons") > 0)
               .select("booking_id", "reasons", "raw_status", "updated_at"))
    return clean, rejects


def clean_bookings(bookings: DataFrame, hotels: DataFrame, room_types: DataFrame,
                   channels: DataFrame) -> DataFrame:
    """One validated, normalized current row per reservation.

    A reservation whose latest version fails a rule is left out even when an
    older version was valid.
    """
    validated = validate_bookings(latest_versions(bookings), hotels, room_types, channels)
    return split_valid(validated)[0]


def booking_rejects(bookings: DataFrame, hotels: DataFrame, room_types: DataFrame,
                    channels: DataFrame) -> DataFrame:
    validated = validate_bookings(latest_versions(bookings), hotels, room_types, channels)
    return split_valid(validated)[1]


def curate_hotels(hotels: DataFrame) -> DataFrame:
    """Hotel dimension with names trimmed, categories capitalized and city
    spellings merged.

    Cities equal after lower-casing take the spelling most rows use after
    trimming, ties going to the smallest string.  Properties are never merged.
    """
    h = hotels.select(
        "property_id",
        F.trim("property_name").alias("property_name"),
        capitalized(F.col("category")).alias("category"),
        F.trim("city").alias("_spelling"),
        "opened_on",
    ).withColumn("_city_key", F.lower("_spelling"))
    canon = (h.groupBy("_city_key", "_spelling").agg(F.count("*").alias("_n"))
              .groupBy("_city_key")
              .agg(F.min_by("_spelling", F.struct((-F.col("_n")).alias("n"),
                                                  F.col("_spelling"))).alias("city")))
    return (h.join(canon, "_city_key", "left")
             .select("property_id", "property_name", "category", "city", "opened_on"))


def duplicate_keys(df: DataFrame, key: Sequence[str], id_col: str) -> DataFrame:
    """Key values held by several rows, with the count and the sorted ids."""
    return (df.groupBy(*key)
              .agg(F.count("*").alias("properties"),
                   F.array_sort(F.collect_list(id_col)).alias("property_ids"))
              .filter(F.col("properties") >= 2))


def dependency_violations(df: DataFrame, determinant: str, dependent: str,
                          id_col: str) -> DataFrame:
    """Rows whose ``dependent`` differs from the most common non-null value of
    their ``determinant`` group (ties to the smallest value).  Rows with a NULL
    ``dependent`` neither vote nor appear."""
    voted = df.filter(F.col(dependent).isNotNull())
    expected = (voted.groupBy(determinant, dependent).agg(F.count("*").alias("_n"))
                .groupBy(determinant)
                .agg(F.min_by(dependent, F.struct((-F.col("_n")).alias("n"),
                                                  F.col(dependent))).alias(f"expected_{dependent}")))
    return (voted.join(expected, determinant)
                 .filter(F.col(dependent) != F.col(f"expected_{dependent}")))


def dedupe_inventory(inventory: DataFrame) -> DataFrame:
    """Usable inventory: one row per property, room type and night.

    Rows with NULL or negative capacity are ignored; repeated rows count once
    with the largest capacity.
    """
    return (inventory.filter(F.col("capacity").isNotNull() & (F.col("capacity") >= 0))
                     .groupBy("property_id", "room_id", "stay_date")
                     .agg(F.max("capacity").alias("capacity")))


def dedupe_rate_cards(rate_cards: DataFrame) -> DataFrame:
    """One rate card per property, room type and start date."""
    return (rate_cards.groupBy("property_id", "room_id", "effective_from")
                      .agg(F.max("base_rate").alias("base_rate")))


def distinct_versions(bookings: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct (booking_id, updated_at) versions with ``cols``.

    Rows equal in booking_id and updated_at are exact copies, so a distinct
    over the selected columns keeps one row per version.
    """
    keep = [c for c in cols if c not in ("booking_id", "updated_at")]
    return bookings.select("booking_id", "updated_at", *keep).distinct()


def late_rows(bookings: DataFrame, grace_days: int = 14) -> DataFrame:
    """Versions written more than ``grace_days`` after check-out.

    A version is late when its ``updated_at`` is after UTC midnight starting
    the day ``grace_days`` after check-out; ``days_late`` counts whole days
    from check-out to the UTC date of ``updated_at``.
    """
    v = distinct_versions(bookings, ["check_out_date"])
    latest = v.groupBy("booking_id").agg(F.max("updated_at").alias("_latest"))
    grace_end = F.unix_date(F.date_add("check_out_date", grace_days)).cast("long") * 86400
    late = v.filter(F.col("check_out_date").isNotNull()
                    & (F.unix_micros("updated_at") > grace_end * 1000000))
    return (late.join(latest, "booking_id")
                .select("booking_id", "updated_at", "check_out_date",
                        F.datediff(utc_date(F.col("updated_at")), F.col("check_out_date"))
                        .alias("days_late"),
                        (F.col("updated_at") == F.col("_latest")).alias("is_latest")))


def status_transitions(bookings: DataFrame) -> DataFrame:
    """Counts of status moves between consecutive versions of a reservation;
    a reservation's first version moves from 'new'."""
    v = distinct_versions(bookings, ["status"]).withColumn("status", status_label(F.col("status")))
    w = Window.partitionBy("booking_id").orderBy("updated_at")
    return (v.withColumn("from_status", F.lag("status", 1, "new").over(w))
             .groupBy("from_status", F.col("status").alias("to_status"))
             .agg(F.count("*").alias("transitions")))
