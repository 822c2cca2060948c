"""Mixing sources to target weights by Poisson replication.

A source that should make up more of the mix than it does is repeated, one that
should make up less is thinned out.  Each document draws its number of copies
from a Poisson distribution whose mean is its source's repetition rate, so every
task decides on its own documents alone, and the draw depends only on the
document and the seed: a lost task draws the same again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.storage import RunTables
from staylens.operators.joins import bounded_broadcast

# A Poisson draw of a large mean is the sum of draws with means up to this.
MEAN_PER_DRAW = 16.0
# Terms of the distribution kept for such a draw; the rest weighs less than 1e-20.
TERMS = 80


def _cumulative(mean: Column) -> Column:
    """P(N <= k) for k = 0, 1, ... of a Poisson variable."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def add(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.array_append(acc["sums"], F.element_at(acc["sums"], -1) + p).alias("sums"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(TERMS)), start, add, lambda acc: acc["sums"])


def _draw(cumulative: Column, draws: Column, key: Column) -> Column:
    """Invert the distribution at hashed points between 0 and 1, once for each draw, and add up."""
    def one(total: Column, k: Column) -> Column:
        point = (F.shiftrightunsigned(F.xxhash64(key, k), 11) + 0.5) / float(1 << 53)
        return total + F.size(F.filter(cumulative, lambda c: c < point))
    return F.when(draws > 0, F.aggregate(F.sequence(F.lit(1), F.greatest(draws, F.lit(1))), F.lit(0), one)).otherwise(0)


def repetition_rates(spark: SparkSession, docs: DataFrame, weights: dict[str | None, float] | None = None,
                     smoothing: float = 0.7, epochs: float = 1.0, source: str = "source",
                     text: str = "text") -> DataFrame:
    """``source, size, rate``: how often a source's documents should appear on average.

    A source's size is its number of characters plus one for each document.  The
    rates give each source its share by ``weights`` of a mix ``epochs`` times as
    large as the input.  Without ``weights``, shares are proportional to size to
    the power ``smoothing``: small sources gain, large ones lose.  A source that
    ``weights`` leaves out has rate 0.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.length(text), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(smoothing))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), float(value)).otherwise(weight)
    weighed = RunTables(spark, "mixing").store(sizes.withColumn("weight", weight), "sizes")
    total, weight_sum = weighed.agg(F.sum("size"), F.sum("weight")).first()
    unit = epochs * total / weight_sum if weight_sum else 0.0
    return weighed.select("source", "size", (unit * F.col("weight") / F.col("size")).alias("rate"))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: dict[str | None, float] | None = None,
                smoothing: float = 0.7, epochs: float = 1.0, seed: int = 11, doc_id: str = "doc_id",
                source: str = "source", text: str = "text", copy: str | None = "copy") -> DataFrame:
    """Repeat and drop documents so that sources reach their target shares, in random order.

    Returns the input's columns and ``copy``, which counts a document's copies from
    1 (None leaves it out; it replaces an input column of that name).  A null source
    is a source of its own.  Rows with equal id and text get equal counts.  See
    ``repetition_rates`` for the targets.
    """
    rates = repetition_rates(spark, docs, weights, smoothing, epochs, source, text)
    draws = F.ceil(F.col("rate") / MEAN_PER_DRAW).cast("int")
    tables = rates.select(F.col("source").alias("of"), draws.alias("draws"),
                          _cumulative(F.col("rate") / F.greatest(draws, F.lit(1))).alias("cumulative"))
    keyed = docs.select(F.struct("*").alias("doc"), F.col(source).alias("from"),
                        F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias("key"))
    copies = (keyed.join(bounded_broadcast(tables), F.col("from").eqNullSafe(F.col("of")))
              .select("doc", "key", _draw(F.col("cumulative"), F.col("draws"), F.col("key")).alias("n"))
              .where("n > 0").select("doc", "key", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
              .select("doc", "copy", F.xxhash64("key", "copy").alias("place")))
    shuffled = copies.repartition("place").sortWithinPartitions("place")
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name != copy]
    return shuffled.select(*kept, *([F.col("copy").alias(copy)] if copy else []))


def mixed_documents(spark: SparkSession, data: str) -> DataFrame:
    """The documents mixed so that small sources weigh more than their size."""
    return mix_sources(spark, spark.read.parquet(f"{data}/documents.parquet"))
