"""Recommendation targets and the combined action list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.measures import commission, money_sum, ratio

ACTION_COLUMNS = ["action", "entity_type", "entity_id", "metric", "value", "benchmark"]


def direct_booking_targets(bookings: DataFrame) -> DataFrame:
    """Properties whose OTA share of bookings is above the chain's, with the
    OTA commission they pay.  Needs ``channel_type`` and ``commission_rate``."""
    ota = F.col("channel_type") == "ota"
    per = (bookings.groupBy("property_id")
                   .agg(F.count("*").alias("bookings"),
                        F.count_if(ota).alias("ota_bookings"),
                        money_sum(F.when(ota, commission(F.col("realized_amount"),
                                                         F.col("commission_rate"))))
                        .alias("ota_commission")))
    chain = per.agg(ratio(F.sum("ota_bookings"), F.sum("bookings"))).scalar()
    out = (per.withColumn("ota_share", ratio(F.col("ota_bookings"), F.col("bookings")))
              .withColumn("chain_ota_share", chain)
              .filter(F.col("ota_share") > F.col("chain_ota_share")))
    return out.select("property_id", "bookings", "ota_bookings", "ota_share", "chain_ota_share",
                      F.coalesce("ota_commission", F.lit(0).cast("decimal(28,2)"))
                      .alias("ota_commission"))


def loyalty_candidates(bookings: DataFrame, as_of: dt.date | str = "2024-09-01",
                       min_stays: int = 2) -> DataFrame:
    """Repeat guests with at least half their completed stays booked through an
    OTA.  Needs ``channel_type``.  Rows without a guest never form a guest."""
    as_of_d = F.to_date(F.lit(str(as_of)))
    stays = bookings.filter((F.col("status") == "stayed") & F.col("guest_id").isNotNull()
                            & (F.col("check_out_date") <= as_of_d))
    per = (stays.groupBy("guest_id")
                .agg(F.count("*").alias("stays"),
                     F.count_if(F.col("channel_type") == "ota").alias("ota_stays"),
                     money_sum(F.col("realized_amount")).alias("spend"),
                     F.max("check_out_date").alias("last_check_out")))
    return (per.filter((F.col("stays") >= min_stays) & (2 * F.col("ota_stays") >= F.col("stays")))
               .withColumn("recency_days", F.datediff(as_of_d, F.col("last_check_out"))))


def service_targets(per_property: DataFrame, daily_totals_chain, rating_chain) -> DataFrame:
    """Properties below the chain on both RevPAR and mean rating.

    ``per_property`` has revpar and mean_rating per property; the chain
    figures are scalar columns.
    """
    out = (per_property.withColumn("chain_revpar", daily_totals_chain)
                       .withColumn("chain_rating", rating_chain))
    return out.filter((F.col("revpar") < F.col("chain_revpar"))
                      & (F.col("mean_rating") < F.col("chain_rating")))


def low_demand_cities(city_nights: DataFrame) -> DataFrame:
    """Cities with occupancy below the chain's, with unsold room-nights.

    ``city_nights`` holds occupied, capacity and unsold sums per city.
    """
    chain = city_nights.agg(ratio(F.sum("occupied"), F.sum("capacity"))).scalar()
    out = (city_nights.withColumn("occupancy", ratio(F.col("occupied"), F.col("capacity")))
                      .withColumn("chain_occupancy", chain))
    return (out.filter(F.col("occupancy") < F.col("chain_occupancy"))
               .select("city", "occupancy", "chain_occupancy",
                       F.col("unsold").cast("long").alias("unsold")))


def as_actions(df: DataFrame, action: str, entity_type: str, entity_col: str, metric: str,
               value_col: str, benchmark) -> DataFrame:
    bench = benchmark if not isinstance(benchmark, (int, float)) else F.lit(float(benchmark))
    return df.select(F.lit(action).alias("action"), F.lit(entity_type).alias("entity_type"),
                     F.col(entity_col).cast("string").alias("entity_id"),
                     F.lit(metric).alias("metric"),
                     F.col(value_col).cast("double").alias("value"),
                     bench.cast("double").alias("benchmark"))


def action_list(*targets: DataFrame) -> DataFrame:
    """Union of target lists already shaped by :func:`as_actions`."""
    out = targets[0]
    for t in targets[1:]:
        out = out.unionByName(t)
    return out
