"""Language identification by nearest centroid.

A text becomes a vector of its byte trigrams, hashed into a fixed number of
buckets, weighted by TF-IDF and scaled to length 1.  Each language has several
centroids, found by spherical k-means, so that different kinds of text in one
language need not share a mean.  A text takes the language of the centroid with
the highest cosine; if even that one is farther away than almost all training
texts of its language are from theirs, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import textspans
from staylens.llm.workers import ship_package

BUCKETS = 8192
# Cells of a dense block of vectors: 256 texts at most.
BLOCK_TEXTS = 256
# Shorter texts hold too few trigrams to tell an unknown language from chance.
LEAST_BYTES_TO_REJECT = 120
UNKNOWN = "und"
PREDICTION = "language string, similarity double, accepted boolean"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    least_similarity: np.ndarray


def _letters_only() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for code in range(128):
        if not chr(code).isalpha():
            table[code] = 32
    return table


_LETTERS = _letters_only()


def _trigram_counts(texts: pa.Array) -> np.ndarray:
    """Trigram counts by bucket; ASCII characters other than letters count as spaces."""
    data, offsets = textspans.raw_bytes(pc.utf8_lower(texts))
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    if len(data) < 3:
        return counts
    code = _LETTERS[data]
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    gram = (code[:-2] << 16) | (code[1:-1] << 8) | code[2:]
    inside = (owner[:-2] == owner[2:]) & (gram != 0x202020)
    bucket = ((gram * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1))
    cell = owner[:-2][inside] * BUCKETS + bucket[inside]
    return np.bincount(cell, minlength=counts.size).astype(np.float32).reshape(counts.shape)


def _vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(_trigram_counts(texts)) * idf
    norm = np.sqrt(np.einsum("ij,ij->i", x, x))
    return x / np.maximum(norm, 1e-12)[:, None]


def _text_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, n = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for _, texts in textspans.blocks(batch.column(0), max_texts=BLOCK_TEXTS):
            seen += (_trigram_counts(texts) > 0).sum(0)
            n += len(texts)
    rows = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(rows, -1)), pa.array(np.append(seen[rows], n))], ["bucket", "texts"])


def _inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """IDF of each bucket over all the texts; only per-bucket sums reach the driver."""
    rows = (texts.mapInArrow(_text_frequencies, "bucket long, texts long")
            .groupBy("bucket").agg(F.sum("texts").alias("texts")).collect())
    found = {r["bucket"]: r["texts"] for r in rows}
    seen = np.array([found.get(k, 0) for k in range(BUCKETS)], float)
    return (np.log((1 + found.get(-1, 0)) / (1 + seen)) + 1).astype(np.float32)


def _cluster(x: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by spherical k-means, and each vector's best cosine.

    A vector is held against its own centroid as that would be without it, so the
    cosines are like those of texts the centroids have not seen.
    """
    first = int(np.argmax(x @ x.mean(0)))
    chosen = [first]
    while len(chosen) < min(k, len(x)):  # the next start is the vector farthest from the others
        chosen.append(int(np.argmin((x @ x[chosen].T).max(1))))
    centroids = x[chosen]
    for _ in range(rounds):
        nearest = (x @ centroids.T).argmax(1)
        sums = np.stack([x[nearest == j].sum(0) for j in range(len(centroids))])
        sums = sums[np.linalg.norm(sums, axis=1) > 0]
        centroids = sums / np.linalg.norm(sums, axis=1)[:, None]
    cosine = x @ centroids.T
    nearest, each = cosine.argmax(1), np.arange(len(x))
    others = np.stack([x[nearest == j].sum(0) for j in range(len(centroids))])[nearest] - x
    size = np.linalg.norm(others, axis=1)
    cosine[each, nearest] = np.where(size > 1e-3, np.einsum("ij,ij->i", x, others) / np.maximum(size, 1e-3), 0)
    return centroids, cosine.max(1)


def fit_languages(spark: SparkSession, labelled: DataFrame, text: str = "text", lang: str = "lang",
                  centroids: int = 4, sample_per_language: int = 600,
                  outliers: float = 0.002, seed: int = 17) -> LanguageModel:
    """Learn centroids from labelled texts.

    The trigram statistics cover every labelled text.  The centroids are fitted
    on a sample of about ``sample_per_language`` texts for each language, which
    bounds the work of a language's task.  A text is later rejected if its
    cosine is below what all but a share ``outliers`` of its language's sample
    reach, or less if the sample is too small to tell.  Texts too short to be rejected do not count there, unless the sample
    has no others.  Rows without a text or a language teach nothing.  Without any
    labelled text the model knows no language and calls every text unknown.
    """
    ship_package(spark)
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.ones(BUCKETS, np.float32), np.zeros((0, BUCKETS), np.float32),
                             np.zeros(0, int), np.zeros(0))
    idf = _inverse_frequencies(known.select("text"))
    idf_sent = spark.sparkContext.broadcast(idf)

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(rows["text"], pa.string())
        x = np.concatenate([_vectors(part, idf_sent.value)
                            for _, part in textspans.blocks(texts, max_texts=BLOCK_TEXTS)])
        lettered = np.einsum("ij,ij->i", x, x) > 0
        x, size = x[lettered], np.diff(textspans.raw_bytes(texts)[1])[lettered]
        if not len(x):
            return pd.DataFrame({"lang": [], "least": [], "centroid": []})
        found, best = _cluster(x, centroids)
        long = size >= LEAST_BYTES_TO_REJECT
        usual = best[long] if long.any() else best
        # A small sample may hold no outlier.  The one-sided tolerance limit of a normal
        # distribution (95 % confidence) tells where they would lie, the lower the fewer texts.
        z, n = NormalDist().inv_cdf(1 - outliers), len(usual)
        reach = z + NormalDist().inv_cdf(0.95) * np.sqrt(1 / n + z * z / (2 * max(n - 1, 1)))
        least = min(np.quantile(usual, outliers), usual.mean() - reach * usual.std())
        return pd.DataFrame({"lang": rows["lang"].iloc[0],
                             "least": float(least),
                             "centroid": [c.tolist() for c in found]})

    sample = known.sampleBy("lang", {k: min(1.0, sample_per_language / n) for k, n in sizes.items()}, seed)
    rows = sample.groupBy("lang").applyInPandas(
        cluster, "lang string, least double, centroid array<float>").collect()
    rows.sort(key=lambda r: (r["lang"], r["centroid"]))
    names = sorted({r["lang"] for r in rows})
    return LanguageModel(names, idf, np.array([r["centroid"] for r in rows], np.float32).reshape(-1, BUCKETS),
                         np.array([names.index(r["lang"]) for r in rows], int),
                         np.array([r["least"] for r in rows], float))


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of language, similarity (0 to 1) and whether the text is accepted.

    A null text and one without a letter have the language ``und``, similarity 0,
    and are rejected.  A text below ``LEAST_BYTES_TO_REJECT`` with letters is
    always accepted.  Ties go to the language that comes first by name.
    """
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = sent.value
        for column in columns:
            names, scores, accepted = [], [], []
            for _, texts in textspans.blocks(column, max_texts=BLOCK_TEXTS):
                lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
                if len(m.languages):
                    cosine = _vectors(texts, m.idf) @ m.centroids.T
                    best = cosine.argmax(1)
                    score = np.clip(cosine[np.arange(len(texts)), best], 0, 1).astype(float)
                else:
                    best, score, lettered = np.zeros(len(texts), int), np.zeros(len(texts)), lettered & False
                names += [m.languages[m.owner[b]] if ok else UNKNOWN for b, ok in zip(best, lettered)]
                scores.append(np.where(lettered, score, 0.0))
                near = score >= m.least_similarity[best] if len(m.languages) else lettered
                short = np.diff(textspans.raw_bytes(texts)[1]) < LEAST_BYTES_TO_REJECT
                accepted.append(lettered & (near | short))
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.concatenate([[], *scores]), pa.float64()),
                 pa.array(np.concatenate([np.zeros(0, bool), *accepted]), pa.bool_())],
                names=["language", "similarity", "accepted"])

    return F.arrow_udf(predict, PREDICTION)(text)


def held_out(doc_id: Column, folds: int, fold: int = 2) -> Column:
    """Whether a document is kept out of training: the CRC-32 of its id picks the fold."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data}/documents.parquet")
    marked = docs.select("doc_id", "text", "lang", held_out(F.col("doc_id"), 4).alias("held_out"))
    model = fit_languages(spark, marked.where("not held_out"))
    return (marked.select("doc_id", "held_out", predict_language(spark, model, F.col("text")).alias("p"))
            .select("doc_id", "held_out", F.col("p.language").alias("lang_pred"),
                    F.col("p.similarity").alias("score"), F.col("p.accepted")))
