"""What changed in a month's revenue after its books were closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions import dates
from staylens.functions.measures import money_sum
from staylens.operators.cleaning import normalize_bookings, validate_bookings
from staylens.plans.star_schema import Star

DAY_MICROS = 86_400_000_000


def month_close_restatement(spark: SparkSession, root: str, close_days: int = 10) -> DataFrame:
    """Each property's revenue by check-in month, as closed and as known now.

    A month's books close ``close_days`` after its last day, at midnight UTC.  Every version
    of a reservation was in force from its ``updated_at`` until the next one's, so one pass
    over the change log tells which version each month was closed with, for all months
    at once.  Exact copies of a version are in force for no time at all and drop out.
    """
    raw = Star(spark, root).raw
    written = F.unix_micros("updated_at")
    closing = F.unix_date(F.date_add(F.last_day("check_in_date"), close_days)).cast("long") * DAY_MICROS
    replaced = F.lead(written).over(Window.partitionBy("booking_id").orderBy("updated_at"))
    versions = (raw.bookings.drop("guest_note").withColumn("replaced", replaced)
                .withColumn("current", F.col("replaced").isNull())
                .withColumn("closed", (written < closing) & (F.col("current") | (F.col("replaced") >= closing)))
                .where("closed or current"))
    valid = validate_bookings(normalize_bookings(versions), raw.hotels, raw.room_types, raw.channels).where("size(reasons) = 0")

    def amount(side: str):
        return F.max(F.when(F.col(side), F.col("realized_amount"))).alias(side)

    month = dates.month_start(F.col("check_in_date")).alias("month_start")
    both = valid.groupBy("booking_id", "property_id", month).agg(amount("closed"), amount("current"))
    zero = F.lit(0).cast("decimal(28,2)")
    return (both.groupBy("property_id", "month_start")
            .agg(F.coalesce(money_sum(F.col("closed")), zero).alias("closed_revenue"),
                 F.coalesce(money_sum(F.col("current")), zero).alias("current_revenue"),
                 F.count_if(F.col("closed").isNull()).alias("added"), F.count_if(F.col("current").isNull()).alias("removed"),
                 F.count_if(F.col("closed") != F.col("current")).alias("changed"))
            .select("property_id", "month_start", "closed_revenue", "current_revenue",
                    (F.col("current_revenue") - F.col("closed_revenue")).cast("decimal(28,2)").alias("restated"),
                    "added", "removed", "changed"))
