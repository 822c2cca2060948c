"""Guests grouped by habits with k-means, fitted on all of them by Spark."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEEDS = (1, 2, 3)
# Beyond this many guests, those whose features agree to about CELL standard deviations are clustered as one point.
EXACT_GUESTS = 100_000
CELL = 0.02


def standardized(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add each column shifted to mean 0 and scaled to standard deviation 1; constant ones become 0."""
    stats = df.agg(*(f(c).alias(f"{name}_{f.__name__}") for name, c in columns.items() for f in (F.avg, F.stddev_pop))).first()
    scaled = {}
    for name, column in columns.items():
        mean, spread = stats[f"{name}_avg"], stats[f"{name}_stddev_pop"]
        # Rounding leaves a constant column a tiny spread.
        constant = not spread or spread < 1e-9 * max(1.0, abs(mean))
        scaled[name] = F.lit(0.0) if constant else (column - F.lit(mean)) / F.lit(spread)
    return df.withColumns(scaled)


def guest_habits(stays: DataFrame) -> DataFrame:
    """Per guest: completed stays, money spent and the share booked through travel agencies."""
    return (stays.where("status = 'stayed' and guest_id is not null").groupBy("guest_id")
            .agg(F.count("*").alias("stays"), F.sum("realized_amount").cast("decimal(28,2)").alias("spend"),
                 F.avg(F.when(F.col("channel_type") == "ota", 1.0).otherwise(0.0)).alias("ota_share")))


def _similar_guests(points: DataFrame, features: list[str]) -> DataFrame:
    """The mean of the guests in each cell of a fine grid, with their number as its weight."""
    return (points.groupBy(*(F.floor(F.col(f) / CELL).alias(f"{f}_cell") for f in features))
            .agg(*(F.avg(f).alias(f) for f in features), F.count("*").alias("_weight")))


def segment_guests(habits: DataFrame, k: int = 5) -> DataFrame:
    """Add ``segment``: 1 for the guests who spend most on average, up to ``k``.

    Segments are clusters of guests that are alike in the logarithms of stays and spend and
    in ``ota_share``.  Clusters found from several starting points compete, and the tightest
    win.  Every guest counts, but among very many those with nearly the same habits as one weighted
    point, so the search hardly grows with the number of guests.  With fewer than ``k`` different
    guests there are fewer segments, without guests none.  ``habits`` is read many times, so it
    should be a stored table.
    """
    features = {"_stays": F.log1p("stays"), "_spend": F.log1p(F.col("spend").cast("double")), "_ota": F.col("ota_share")}
    points = standardized(habits, features).withColumn("_features", array_to_vector(F.array(*features)))
    # Guests with the same habits are one point with a weight.
    weighted = points.groupBy(*features).agg(F.count("*").alias("_weight"))
    if habits.count() > EXACT_GUESTS:
        similar = _similar_guests(points, list(features))
        # Where a few guests lie very far away, all others may share a cell.
        if similar.limit(k).count() == k:
            weighted = similar
    weighted = weighted.withColumn("_features", array_to_vector(F.array(*features))).persist()
    k = min(k, weighted.count())
    if k < 2:
        return habits.withColumn("segment", F.lit(1))
    kmeans = KMeans(k=k, featuresCol="_features", predictionCol="_cluster", weightCol="_weight", maxIter=100, tol=1e-5,
                    initSteps=5)
    model = min((kmeans.setSeed(seed).fit(weighted) for seed in SEEDS), key=lambda m: m.summary.trainingCost)
    weighted.unpersist()
    found = model.transform(points)
    by_spend = found.groupBy("_cluster").agg(F.avg("spend").alias("mean")).orderBy(F.desc("mean"), "_cluster").collect()
    number = F.create_map(*(F.lit(v) for n, row in enumerate(by_spend, 1) for v in (row["_cluster"], n)))
    return found.select(*habits.columns, number[F.col("_cluster")].alias("segment"))
