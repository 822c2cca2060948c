"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.storage import RunTables


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a`` and ``b``).

    The component is named by its smallest node.  Each round points every node
    at the smallest node among its neighbours, first for larger and then for
    smaller neighbours (the alternating star method), so a component turns into
    a star within a few rounds even if it is a long chain.  Rounds store their
    links, so each starts from a table; no node's neighbours are ever gathered
    in one place.  Links with a null end or from a node to itself are ignored.
    """
    run = RunTables(spark, "components")
    stars = run.store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a <> b").distinct(), "links0")
    done = _state(stars)
    step = 0
    while done[0]:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        larger = (both.where("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
        step += 1
        stars = run.store(smaller.select("l.a", "l.b").where("a <> b").distinct(), f"links{step}")
        before, done = done, _state(stars)
        run.drop(f"links{step - 1}")
        if done == before:
            break
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(links: DataFrame) -> tuple[int, int]:
    """Number of links and a checksum that does not depend on their order."""
    row = links.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
                                             F.lit(0))).first()
    return row[0], int(row[1])
