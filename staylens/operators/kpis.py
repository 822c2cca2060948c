"""Booking and room-night KPIs.

Every ratio is a ratio of sums at the requested grain, a fraction rather
than a percentage, and NULL when its denominator is 0.  Aggregations run on
the finest grain first and attach dimension attributes to the aggregated
rows, so joins see few rows and the big shuffles carry partial aggregates.
Chain-wide totals are scalar subqueries: Spark computes them in a separate
small job and uses the value as a literal, with no cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import dates
from staylens.functions.measures import commission, money_sum, ratio

LEAKAGE_CAUSES = ("cancellation", "no_show", "discount", "commission", "net_revenue")


def portfolio_profile(hotels: DataFrame, by: Sequence[str] = ("city", "category")) -> DataFrame:
    """Number of properties and of distinct brands per group."""
    return (hotels.groupBy(*by)
                  .agg(F.count("property_id").alias("properties"),
                       F.countDistinct("property_name").alias("brands")))


def booking_summary(clean: DataFrame, by: Sequence[str] = ("property_id",)) -> DataFrame:
    """Reservations by status, distinct guests, mean nights and mean lead days."""
    return (clean.groupBy(*by)
                 .agg(F.count("*").alias("bookings"),
                      F.count_if(F.col("status") == "stayed").alias("stayed"),
                      F.count_if(F.col("status") == "cancelled").alias("cancelled"),
                      F.count_if(F.col("status") == "no_show").alias("no_show"),
                      F.countDistinct("guest_id").alias("distinct_guests"),
                      F.avg("nights").cast("double").alias("avg_nights"),
                      F.avg(F.datediff("check_in_date", "booking_date")).cast("double")
                      .alias("avg_lead_days")))


def revenue_summary(clean: DataFrame, by: Sequence[str] = ("city",)) -> DataFrame:
    """Booked and realized revenue per group, with the group's share of the
    realized total of all rows."""
    agg = (clean.groupBy(*by)
                .agg(money_sum(F.col("booked_amount")).alias("booked_revenue"),
                     money_sum(F.col("realized_amount")).alias("realized_revenue")))
    total = clean.agg(F.sum("realized_amount")).scalar()
    return agg.withColumn("realized_share", ratio(F.col("realized_revenue"), total))


def unused_capacity(daily: DataFrame, by: Sequence[str] = ("property_id",)) -> DataFrame:
    """Unsold room-nights (floored at 0 per row), empty and overbooked rows."""
    return (daily.groupBy(*by)
                 .agg(F.sum("capacity").cast("long").alias("available"),
                      F.sum("occupied").cast("long").alias("occupied"),
                      F.sum(F.greatest(F.col("capacity") - F.col("occupied"), F.lit(0)))
                      .cast("long").alias("unsold"),
                      F.count_if((F.col("capacity") > 0) & (F.col("occupied") == 0))
                      .alias("empty_rows"),
                      F.count_if(F.col("occupied") > F.col("capacity")).alias("overbooked_rows")))


def cancellation_rate(clean: DataFrame, by: Sequence[str] = ("channel", "month_start")) -> DataFrame:
    """Cancelled and no-show shares of all reservations per group."""
    b = clean
    if "month_start" in by and "month_start" not in clean.columns:
        b = clean.withColumn("month_start", dates.month_start(F.col("check_in_date")))
    return (b.groupBy(*by)
             .agg(F.count("*").alias("bookings"),
                  F.count_if(F.col("status") == "cancelled").alias("cancelled"),
                  F.count_if(F.col("status") == "no_show").alias("no_show"))
             .withColumn("cancellation_rate", ratio(F.col("cancelled"), F.col("bookings")))
             .withColumn("no_show_rate", ratio(F.col("no_show"), F.col("bookings"))))


def revenue_realization(clean: DataFrame, by: Sequence[str] = ("property_id",)) -> DataFrame:
    """Realized over booked money per group."""
    return (clean.groupBy(*by)
                 .agg(money_sum(F.col("booked_amount")).alias("booked_revenue"),
                      money_sum(F.col("realized_amount")).alias("realized_revenue"))
                 .withColumn("realization",
                             ratio(F.col("realized_revenue"), F.col("booked_revenue"))))


def commission_cost(bookings: DataFrame, by: Sequence[str] = ("channel",)) -> DataFrame:
    """Commission (half-up to cents per booking), net revenue and the
    effective rate per group.  Needs ``commission_rate`` on every row."""
    fee = commission(F.col("realized_amount"), F.coalesce("commission_rate", F.lit(0)))
    return (bookings.groupBy(*by)
                    .agg(money_sum(F.col("realized_amount")).alias("realized_revenue"),
                         money_sum(fee).alias("commission"))
                    .withColumn("net_revenue",
                                (F.col("realized_revenue") - F.col("commission"))
                                .cast("decimal(28,2)"))
                    .withColumn("effective_rate",
                                ratio(F.col("commission"), F.col("realized_revenue"))))


def service_rating(clean: DataFrame, by: Sequence[str] = ("property_id",)) -> DataFrame:
    """Mean rating of rated stays and the share of stays rated."""
    return (clean.filter(F.col("status") == "stayed").groupBy(*by)
                 .agg(F.count("*").alias("stays"),
                      F.count("rating").alias("rated"),
                      F.avg("rating").cast("double").alias("mean_rating"))
                 .withColumn("rated_share", ratio(F.col("rated"), F.col("stays"))))


def day_type_comparison(daily: DataFrame, by: Sequence[str] = ("property_id",)) -> DataFrame:
    """Weekend beside weekday occupancy and ADR (Saturday and Sunday are the
    weekend)."""
    weekend = F.dayofweek("stay_date").isin(1, 7)
    cols = []
    for name, cond in (("weekday", ~weekend), ("weekend", weekend)):
        occ = F.sum(F.when(cond, F.col("occupied")))
        cap = F.sum(F.when(cond, F.col("capacity")))
        rev = F.sum(F.when(cond, F.col("room_revenue")))
        cols += [ratio(occ, cap).alias(f"{name}_occupancy"),
                 ratio(rev, occ).alias(f"{name}_adr")]
    agg = daily.groupBy(*by).agg(*cols)
    return agg.select(*by, "weekday_occupancy", "weekend_occupancy", "weekday_adr", "weekend_adr")
