"""Exact search for the vectors with the largest inner products, by pivots and distances.

One more coordinate gives every stored vector the same length, so that a larger
inner product with a query means a smaller distance.  Each vector is keyed by its
nearest pivot and the distance to it.  Vectors next to each other in that order
form an annulus: a block with a known range of distances from its pivot.  By the
triangle inequality a query's own distance from that pivot bounds what any
vector of the annulus can score.  A query first scores its most promising annuli and
then only those whose bound reaches its k-th best score so far.  Queries travel in
blocks, so a pair of blocks is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.storage import RunTables
from staylens.llm.workers import ship_package

PIVOTS = 32
ANNULUS_VECTORS = 1024
QUERY_BLOCK = 256
FIRST_ANNULI = 2
BLOCK = "pivot int, near double, far double, ids array<long>, vectors array<long>"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _distances(vectors: np.ndarray, longest: float, pivots: np.ndarray, queries: bool) -> np.ndarray:
    """Distances from the pivots once stored vectors are lifted to one length; queries are not."""
    x, p = vectors.astype(float), pivots.astype(float)
    length, pivot_length = (x * x).sum(1), (p * p).sum(1)
    lift = np.zeros(len(x)) if queries else np.sqrt(np.maximum(longest - length, 0))
    pivot_lift = np.sqrt(np.maximum(longest - pivot_length, 0))
    square = length[:, None] + pivot_length - 2 * x @ p.T + (lift[:, None] - pivot_lift) ** 2
    return np.sqrt(np.maximum(square, 0))


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; exact in floating point while they stay below 2**53."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 1 << 53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """The k best other vectors of a block for each query, ties to smaller ids."""
    order = np.argsort(ids)
    ids, scores = ids[order], _scores(queries, vectors[order])
    lowest = np.iinfo(np.int64).min
    scores[query_ids[:, None] == ids] = lowest
    top = np.argsort(~scores, axis=1, kind="stable")[:, :k]  # ~ turns the order round without overflow
    value = np.take_along_axis(scores, top, 1)
    row, column = np.nonzero(value > lowest)
    return query_ids[row], ids[top[row, column]], value[row, column]


def _score_pairs(k: int, width: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i) for i in range(4)]
            for i in range(batch.num_rows):
                query_ids, queries, ids, vectors = (c[i].values.to_numpy() for c in columns)
                found = _best(query_ids, queries.reshape(-1, width), ids, vectors.reshape(-1, width), k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])
    return score


def _blocks(size: int, width: int):
    """Cut sorted rows into blocks of one pivot each."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot = batch.column(0).to_numpy()
            edges = np.flatnonzero(np.diff(pivot)) + 1
            starts = np.unique(np.concatenate(
                [np.arange(a, b, size) for a, b in zip(np.append(0, edges), np.append(edges, len(pivot)))]))
            ends = np.append(starts[1:], len(pivot))
            far, ids = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            vectors = _matrix(batch.column(3), width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pivot[starts], pa.int32()), pa.array(far[starts]), pa.array(far[ends - 1]),
                 pa.array([ids[a:b] for a, b in zip(starts, ends)], pa.list_(pa.int64())),
                 pa.array([vectors[a:b].ravel() for a, b in zip(starts, ends)], pa.list_(pa.int64()))],
                ["pivot", "near", "far", "ids", "vectors"])
    return cut


def top_inner_products(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5,
                       seed: int = 3) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` largest inner products.

    Both inputs have ``vec_id long`` and ``vector array<long>``.  A query never finds
    its own id; ties go to the smaller id.  Shorter vectors are filled up with zeros.
    Null ids and vectors take no part, and an id that repeats counts once, with its
    smallest vector.  Scores must fit into 64 bits.  The pivots come from a sample of
    at most a few hundred vectors; they affect only how many blocks are skipped.
    """
    ship_package(spark)
    run = RunTables(spark, "top-k")
    width = max(vectors.select(F.size("vector").alias("n")).union(queries.select(F.size("vector").alias("n")))
                .agg(F.max("n")).first()[0] or 1, 1)

    def even(df: DataFrame) -> DataFrame:
        filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
        return (df.where("vec_id is not null and vector is not null")
                .groupBy("vec_id").agg(F.min("vector").alias("vector")).select("vec_id", filled.alias("vector")))

    stored, asked = run.store(even(vectors), "vectors"), run.store(even(queries), "queries")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, longest = stored.agg(F.count("*"), F.max(square)).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = stored.sample(min(1.0, 8 * PIVOTS / n), seed).limit(16 * PIVOTS).collect() or stored.limit(1).collect()
    pivots = np.array(sorted({tuple(r["vector"]) for r in sample}), np.int64)
    pivots = pivots[np.linspace(0, len(pivots) - 1, min(PIVOTS, len(pivots))).astype(int)]

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = _distances(_matrix(batch.column(1), width), longest, pivots, False)
            nearest = distance.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nearest, pa.int32()), pa.array(distance[np.arange(len(nearest)), nearest]),
                 batch.column(0), batch.column(1)], ["pivot", "distance", "vec_id", "vector"])

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x = batch.column(0).to_numpy(), _matrix(batch.column(1), width)
            distance = _distances(x, longest, pivots, True)
            order = np.argsort(distance.argmin(1), kind="stable")
            parts = [order[a:a + QUERY_BLOCK] for a in range(0, len(order), QUERY_BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[p] for p in parts], pa.list_(pa.int64())),
                 pa.array([x[p].ravel() for p in parts], pa.list_(pa.int64())),
                 pa.array([distance[p].min(0) for p in parts], pa.list_(pa.float64())),
                 pa.array([distance[p].max(0) for p in parts], pa.list_(pa.float64())),
                 pa.array([float((x[p].astype(float) ** 2).sum(1).max()) for p in parts])],
                ["query_ids", "queries", "least", "most", "length"])

    annuli = run.store(
        stored.mapInArrow(key, "pivot int, distance double, vec_id long, vector array<long>")
        .repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")
        .mapInArrow(_blocks(ANNULUS_VECTORS, width), BLOCK)
        .withColumn("annulus", F.monotonically_increasing_id()), "annuli")
    groups = run.store(
        asked.mapInArrow(group, "query_ids array<long>, queries array<long>, least array<double>, "
                                "most array<double>, length double")
        .withColumn("block", F.monotonically_increasing_id()), "groups")
    # The closest any query of the block can be to any vector of the annulus.
    gap = F.greatest(F.lit(0.0), F.col("d.least") - F.col("far"), F.col("near") - F.col("d.most"))
    bound = (F.col("length") + longest - gap * gap) / 2 * (1 + 1e-9) + 1
    pairs = run.store(
        groups.select("block", "length", F.posexplode(F.arrays_zip("least", "most")).alias("pivot", "d"))
        .join(annuli.select("annulus", "pivot", "near", "far"), "pivot")
        .select("block", "annulus", bound.alias("bound")), "pairs")
    order = F.row_number().over(Window.partitionBy("block").orderBy(F.desc("bound"), "annulus"))
    first = run.store(pairs.withColumn("turn", order).where(F.col("turn") <= FIRST_ANNULI), "first")

    def scored(chosen: DataFrame) -> DataFrame:
        return (chosen.select("block", "annulus").join(groups.select("block", "query_ids", "queries"), "block")
                .join(annuli.select("annulus", "ids", "vectors"), "annulus")
                .select("query_ids", "queries", "ids", "vectors")
                .mapInArrow(_score_pairs(k, width), "query_id long, vec_id long, score long"))

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    early = run.store(scored(first), "early")
    # A block must go on wherever the query with the weakest k-th score could still gain.
    reached = (early.withColumn("rank", rank).where(F.col("rank") == k).select("query_id", "score"))
    floor = (groups.select("block", F.explode("query_ids").alias("query_id")).join(reached, "query_id", "left")
             .groupBy("block").agg(F.min(F.coalesce("score", F.lit(-(1 << 63)))).alias("floor")))
    later = (pairs.join(first.select("block", "annulus"), ["block", "annulus"], "left_anti")
             .join(floor, "block").where("bound >= floor"))
    return (early.union(scored(later)).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, in whole numbers."""
    rows = spark.read.parquet(f"{data}/embeddings.parquet")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.where(sound).select("vec_id", whole.alias("vector"))
    return top_inner_products(spark, vectors, vectors.where("vec_id % 50 = 0"))
