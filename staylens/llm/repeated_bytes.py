"""Removal of every byte that lies in a long enough string which occurs twice, by suffix arrays.

A suffix array of all texts at once would not fit anywhere, so texts are dealt to many small ones:

1. Of the short strings (grams) in a window of ``window`` bytes, the one with the least hash stands
   for the window.  Equal windows have equal grams.  Neighbouring windows mostly share theirs and
   form a run, so a text turns into few runs.
2. Windows whose gram occurs nowhere else occur once.  Runs with equal grams and equal bytes repeat
   as a whole.  What is left are runs that share a gram but differ somewhere, and those that hold
   theirs several times, as lines of dashes do.
3. One copy of each goes to a shard by its gram.  The shard's suffix array puts equal windows next
   to each other.
4. Where very many different runs share a gram, as at the ends of a passage that countless texts
   contain, a shard would grow without bound.  Their windows are counted one by one instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm import textspans
from staylens.llm.membership import perhaps_among
from staylens.llm.storage import RunTables
from staylens.llm.suffix_arrays import sort_suffixes
from staylens.llm.workers import ship_package

# Window starts looked at in one go; a run ends there at the latest.
PIECE = 1 << 20
# Bytes of a shard on average, and of the runs of one gram beyond which windows are counted.
SHARD_BYTES = 1 << 17
GRAM_BYTES = 1 << 18
TEXT = ["doc", "print"]
_CODES = textspans.mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x5851F42D4C957F2D
    steps = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64).repeat(size, 1)
    steps[:, 0] = 1
    up, down = np.cumprod(steps, 1)
    return up, down


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    up, down = _powers(2 * PIECE)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * up[:len(data)])])
    return textspans.mix((sums[gram:] - sums[:-gram]) * down[:len(data) - gram + 1])


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def find_runs(data: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, first byte and end of every run, the hash of its gram, and whether it holds that several times."""
    begins = np.zeros(len(data) + 1, np.int8)
    long = np.flatnonzero(np.diff(offsets) >= window)
    begins[offsets[long]] += 1
    begins[offsets[long + 1] - window + 1] -= 1
    begins = np.cumsum(begins[:-1], dtype=np.int8).astype(bool)
    for low in range(0, len(data) - window + 1, PIECE):
        piece = data[low:low + PIECE + window - 1]
        at = np.flatnonzero(begins[low:low + len(piece) - window + 1])
        if not len(at):
            continue
        hashes = _gram_hashes(piece, gram)
        key = _least(hashes, window - gram + 1)[at]
        first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (np.diff(at) != 1)]))
        last = np.append(first[1:], len(at)) - 1
        start, end, key = at[first], at[last] + window, key[first]
        several = [np.count_nonzero(hashes[a:b - gram + 1] == k) > 1 for a, b, k in zip(start.tolist(), end.tolist(), key)]
        yield np.searchsorted(offsets, start + low, "right") - 1, start + low, end + low, key, np.array(several)


def _run_lister(window: int, gram: int):
    def list_runs(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            lists: list[list[dict]] = [[] for _ in range(len(column))]
            for base, texts in textspans.blocks(column):
                data, offsets = textspans.raw_bytes(texts)
                for found in find_runs(data, offsets, window, gram):
                    for text, start, end, key, several in zip(*(f.tolist() for f in found)):
                        digest = hashlib.blake2b(data[start:end], digest_size=8).digest()
                        lists[base + text].append({
                            "start": start - int(offsets[text]), "length": end - start,
                            "gram": key - (1 << 63), "digest": int.from_bytes(digest, "little", signed=True), "several": several})
            yield pa.array(lists, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()),
                                                      ("gram", pa.int64()), ("digest", pa.int64()), ("several", pa.bool_())])))
    return F.arrow_udf(list_runs, "array<struct<start: long, length: long, gram: long, digest: long, several: boolean>>")


def repeated_ranges(runs: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run, first byte and end of each range whose windows all occur in another place of these runs."""
    ends = np.cumsum([len(r) for r in runs])
    order, rank = sort_suffixes(b"".join(runs), window)
    run = np.searchsorted(ends, order, "right")
    inside = order + window <= ends[run]
    order, run = order[inside], run[inside]
    same = np.concatenate([[False], rank[order[1:]] == rank[order[:-1]], [False]])
    repeated = same[1:] | same[:-1]
    at, run = order[repeated], run[repeated]
    ascending = np.argsort(at)
    at, run = at[ascending], run[ascending]
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(run) != 0)) + 1
    first, last = np.append(0, breaks)[:len(at)], np.append(breaks, len(at))[:len(at)] - 1
    begins = ends - [len(r) for r in runs]
    return run[first], at[first] - begins[run[first]], at[last] - begins[run[last]] + window


def _shard_searcher(window: int):
    def search(table: pa.Table) -> pa.Table:
        run, start, end = repeated_ranges(table["bytes"].to_pylist(), window)
        found = table.select([*TEXT, "start"]).take(pa.array(run))
        before = found["start"].to_numpy()
        return pa.table({**{c: found[c] for c in TEXT}, "start": before + start, "end": before + end})
    return search


def _counted_windows(run: RunTables, hot: DataFrame, window: int) -> DataFrame:
    """Windows that occur in several of the runs, found by their hashes."""
    one = F.substring("bytes", F.col("at") + 1, F.lit(window))
    windows = run.store(hot.select("*", F.explode(F.sequence(F.lit(0), F.length("bytes") - window)).alias("at"))
                        .select(*TEXT, (F.col("start") + F.col("at")).alias("start"), F.xxhash64(one).alias("high"),
                                F.hash(one, "gram").alias("low")), "windows")
    several = windows.groupBy("high", "low").agg(F.count("*").alias("n")).where("n > 1").select("high", "low")
    return windows.join(several, ["high", "low"], "left_semi").select(*TEXT, "start", (F.col("start") + window).alias("end"))


def _merged(ranges: DataFrame) -> DataFrame:
    """``spans`` of each text: its ranges in order, those that overlap or touch as one."""
    before = Window.partitionBy(*TEXT).orderBy("start", "end")
    opens = F.coalesce(F.col("start") > F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (ranges.withColumn("opens", opens.cast("int")).withColumn("span", F.sum("opens").over(before))
            .groupBy(*TEXT, "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy(*TEXT).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))


def _without(data: Column, spans: Column) -> Column:
    """Binary ``data`` without the bytes in ``spans``.  Casts to string and back keep every byte."""
    starts = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data).cast("long")))
    pieces = F.transform(starts, lambda start, k: F.substring(
        data, (start + 1).cast("int"), (F.get(ends, k) - start).cast("int")).cast("string"))
    return F.array_join(pieces, "").cast("binary")


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          window: int = 400, gram: int = 128) -> DataFrame:
    """Remove each byte covered by a string of ``window`` bytes that also starts anywhere else.

    Texts count as UTF-8 bytes.  Strings never cross texts; they may overlap, also with their own
    copies, and are judged on the input, so no occurrence stays.  Returns one row per input row:
    its id, ``text``, ``kept`` (the remaining bytes, which may cut a character) and ``spans`` (start
    and end of each removed run).  Null texts count as empty.  Repeated rows are copies of each other
    like any other equal texts, and null ids are allowed.
    """
    ship_package(spark)
    run = RunTables(spark, "repeated-bytes")
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text")).select(
        "id", F.coalesce(F.xxhash64("id"), F.lit(0)).alias("doc"), F.xxhash64("text").alias("print"), "text")
    runs = run.store(texts.where(F.octet_length("text") >= window)
                     .select(*TEXT, F.explode(_run_lister(window, gram)("text")).alias("run")).select(*TEXT, "run.*"), "runs")
    grams = run.store(runs.groupBy("gram").agg(F.count("*").alias("n"), F.max("several").alias("several"))
                      .where("n > 1 or several").select("gram"), "grams")
    company = run.store(perhaps_among(runs, grams, "gram").join(grams, "gram", "left_semi"), "company")
    different = run.store(company.groupBy("gram", "digest").agg(
        F.count("*").alias("copies"), F.max("several").alias("several"), F.min(F.struct(*TEXT, "start", "length")).alias("first")), "different")
    whole = company.join(different.where("copies > 1").select("gram", "digest"), ["gram", "digest"], "left_semi")

    mixed = (different.groupBy("gram").agg(F.count("*").alias("n"), F.sum("first.length").alias("size"),
                                          F.max("several").alias("several"))
             .where("n > 1 or several").select("gram", "size"))
    compared = run.store(different.join(mixed, "gram").select("gram", "size", "first.*"), "compared")
    wanted = compared.groupBy(*TEXT).agg(F.collect_list(F.struct("gram", "size", "start", "length")).alias("runs"))
    # Rows that agree in id and text have the same runs; one of them is enough.
    pieces = (perhaps_among(texts, wanted, "print").join(wanted, TEXT).dropDuplicates(TEXT)
              .select(*TEXT, F.col("text").cast("binary").alias("data"), F.explode("runs").alias("run"))
              .select(*TEXT, "run.gram", "run.size", "run.start",
                      F.substring("data", (F.col("run.start") + 1).cast("int"), F.col("run.length").cast("int")).alias("bytes")))
    pieces = run.store(pieces, "pieces")
    cold = pieces.where(F.col("size") <= GRAM_BYTES)
    total = cold.agg(F.sum(F.length("bytes"))).first()[0] or 0
    found = (cold.withColumn("shard", F.pmod("gram", F.lit(total // SHARD_BYTES + 1))).groupBy("shard")
             .applyInArrow(_shard_searcher(window), "doc long, print long, start long, end long"))
    counted = _counted_windows(run, pieces.where(F.col("size") > GRAM_BYTES), window)
    ranges = whole.select(*TEXT, "start", (F.col("start") + F.col("length")).alias("end")).union(found).union(counted)
    spans = F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>"))
    return (texts.join(_merged(ranges), TEXT, "left").select("id", "text", spans.alias("spans"))
            .select(F.col("id").alias(doc_id), "text", _without(F.col("text").cast("binary"), F.col("spans")).alias("kept"), "spans"))


def documents_without_repeated_bytes(spark: SparkSession, data: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur twice."""
    out = remove_repeated_bytes(spark, spark.read.parquet(f"{data}/documents.parquet"))
    n_bytes = F.octet_length("text").cast("long")
    return out.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
