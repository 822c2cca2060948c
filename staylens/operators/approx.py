"""Approximate aggregates that stay cheap at chain scale.

Distinct guests use HyperLogLog sketches, whose size does not grow with the group.
Quantiles use Spark's Greenwald-Khanna summaries, which return values that
occur in the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the number of HLL buckets: relative standard error about
# 1.04 / sqrt(2^14), under 1%.
HLL_LG_K = 14
# Quantile summaries keep rank error within 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10000
# Up to here a sketch lists its values' hashes, and two values with one hash count once.
LISTED = 150


def approx_distinct(df: DataFrame, by: Sequence[str], col: str, name: str) -> DataFrame:
    """Estimated distinct ``col`` per group, a whole number.

    Small groups are counted by two sketches over different hashes.  Either can only
    miss values there, when two share a hash, so the larger one is the count.
    """
    known = df.filter(F.col(col).isNotNull()).withColumn("_again", F.xxhash64(col))
    first, second = F.hll_sketch_estimate("_first"), F.hll_sketch_estimate("_second")
    return (known.groupBy(*by).agg(F.hll_sketch_agg(col, HLL_LG_K).alias("_first"),
                                   F.hll_sketch_agg("_again", HLL_LG_K).alias("_second"))
            .select(*by, F.when(first < LISTED, F.greatest(first, second)).otherwise(first)
                    .cast("double").alias(name)))


def approx_quantiles(df: DataFrame, by: Sequence[str], col: str,
                     qs: Sequence[float], names: Sequence[str], count_name: str,
                     cast: str | None = None) -> DataFrame:
    """Exact row count and approximate quantiles of ``col`` per group."""
    agg = df.groupBy(*by).agg(
        F.count("*").alias(count_name),
        F.percentile_approx(col, list(qs), QUANTILE_ACCURACY).alias("_q"))
    cols = []
    for i, n in enumerate(names):
        c = F.col("_q")[i]
        cols.append((c.cast(cast) if cast else c).alias(n))
    return agg.select(*by, count_name, *cols)
