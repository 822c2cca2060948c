"""Forecasts of properties, cities and the chain that add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _usable(base: Column) -> Column:
    return F.coalesce(base, F.lit(0.0)) > 0


def reconcile(properties: DataFrame, cities: DataFrame, chain: DataFrame) -> DataFrame:
    """Adjust the levels' own forecasts so that properties add up to cities and cities to the chain.

    Each table has ``target_date`` and ``base``, cities also ``city``, and properties
    ``city`` and ``property_id``.  The squared changes, each relative to its base, have the
    least sum, which leads to fixed shares: within a city all properties change by the same
    factor.  A city alone would settle between its own forecast and its properties' sum; the
    chain then moves all cities in proportion to how little they resist.  Rows with base 0
    stay 0, and a null base has no say.
    """
    sums = properties.groupBy("target_date", "city").agg(F.sum("base").alias("parts"))
    b, parts = F.col("base"), F.col("parts")
    # A city without a forecast of its own follows its properties; one with 0 stays 0.
    room = F.when(~_usable(parts) | (b == 0), 0.0).when(b.isNull(), parts).otherwise(b * parts / (b + parts))
    alone = F.when(b.isNull(), room).otherwise(2 * room)
    cities = sums.join(cities, ["target_date", "city"], "left").withColumns({"room": room, "alone": alone})
    top = (cities.groupBy("target_date").agg(F.sum("room").alias("rooms"), F.sum("alone").alias("sum"))
           .join(chain.withColumnRenamed("base", "own"), "target_date", "left"))
    own = F.col("own")
    push = F.try_divide(own - F.col("sum"), own + F.col("rooms"))
    top = top.select("target_date", "own", F.coalesce(push, F.lit(0.0)).alias("push"))
    cities = (cities.join(top, "target_date")
              .withColumn("forecast", F.greatest(F.lit(0.0), F.when(F.col("own") == 0, 0.0).otherwise(
                  F.col("alone") + F.col("room") * F.col("push")))))
    share = F.coalesce(F.try_divide(F.col("forecast"), parts), F.lit(0.0))
    factors = cities.select("target_date", "city", share.alias("factor"))
    levels = [
        properties.join(factors, ["target_date", "city"])
        .select(F.lit("property").alias("level"), "city", "property_id", "target_date", "base", (b * F.col("factor")).alias("forecast")),
        cities.select(F.lit("city").alias("level"), "city", "target_date", "base", "forecast"),
        cities.groupBy("target_date").agg(F.first("own").alias("base"), F.sum("forecast").alias("forecast"))
        .withColumn("level", F.lit("chain"))]
    return levels[0].unionByName(levels[1], allowMissingColumns=True).unionByName(levels[2], allowMissingColumns=True)
