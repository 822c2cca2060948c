"""WARC archives on Spark, and a Merkle audit that locates damage between replicas.

Every record is hashed.  Hashes of neighbouring byte ranges are combined level by
level into a tree for each segment of an archive.  An audit compares the roots of two
replicas and descends only where branches differ, down to the damaged records.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.storage import RunTables
from staylens.llm.workers import ship_package

BREAK = "\r\n\r\n"
# Records that start in the same range of this many bytes share a lowest branch.
RANGE_BYTES = 1 << 18
BRANCHES = 64
LEVELS = 3


def write_warc(records: DataFrame, path: str, segments: int, compression: str = "gzip") -> None:
    """Write ``record_id, uri, payload`` (strings) as a WARC archive of ``segments`` files.

    A record goes to a segment by the hash of its id, and a segment is sorted by id and
    content, so equal records give equal files, also where ids repeat.  Null payloads are
    empty, null ids are written as empty ones, and null URIs are left out.
    """
    payload, name = F.coalesce("payload", F.lit("")), F.coalesce("record_id", F.lit(""))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"), F.lit("WARC-Type: resource"), F.concat(F.lit("WARC-Record-ID: <urn:record:"), name, F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), "uri"), F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(payload).cast("string")))
    (records.select(F.pmod(F.xxhash64(name), F.lit(segments)).alias("segment"), name.alias("record_id"),
                    F.concat(header, F.lit(BREAK), payload).alias("value"))
     .repartition(segments, "segment").sortWithinPartitions("segment", "record_id", F.xxhash64("value")).drop("record_id")
     .write.partitionBy("segment").option("lineSep", BREAK).option("compression", compression).text(path))


_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.IGNORECASE)
_ID = re.compile(rb"\r\nWARC-Record-ID: *<(?:urn:record:)?([^>]*)>", re.IGNORECASE)


def _hash_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put records together from their pieces between blank lines, and hash them.

    ``Content-Length`` says where a payload ends, so blank lines inside it do no harm.  A
    record that is shorter than it says ends at the next record's header.
    """
    gap = BREAK.encode()
    segment, at, head, body, need = None, 0, None, [], 0

    def finished() -> tuple:
        nonlocal head, body, at
        whole = gap.join([head, *body])
        name = _ID.search(head)
        row = (segment, at, len(whole), name[1].decode("utf-8", "replace") if name else None,
               hashlib.sha256(whole).hexdigest())
        at += len(whole) + len(gap)
        head, body = None, []
        return row

    for batch in batches:
        rows = []
        for now, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if head is not None and (now != segment or (body and need > 0 and piece.startswith(b"WARC/1.0\r\n")
                                                        and _ID.search(piece) and len(piece) + len(gap) > need)):
                rows.append(finished())
            if now != segment:
                segment, at = now, 0
            if head is None:
                head = piece
                size = _LENGTH.search(piece)
                need = int(size[1]) if size else 0
                continue
            need -= len(piece) + (len(gap) if body else 0)
            body.append(piece)
            if need <= 0:
                rows.append(finished())
        yield _as_batch(rows)
    if head is not None:
        yield _as_batch([finished()])


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 5
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["segment", "at", "length", "record_id", "digest"])


def fixity_records(spark: SparkSession, path: str) -> DataFrame:
    """``segment, at, length, record_id, digest`` of every record of a gzipped archive.

    A compressed file is read by one task from start to end, so offsets are exact.
    """
    ship_package(spark)
    pieces = spark.read.schema("value string, segment long").option("lineSep", BREAK).text(path)
    return pieces.select("segment", F.col("value").cast("binary")).mapInArrow(
        _hash_records, "segment long, at long, length long, record_id string, digest string")


def _combined(place: Column) -> Column:
    return F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(place.alias("place"), F.col("digest")))),
                                           lambda x: x["digest"]), ""), 256).alias("digest")


def merkle_tree(records: DataFrame) -> DataFrame:
    """``segment, level, branch, digest``: level 0 holds byte ranges, the last level one root."""
    level = (records.groupBy("segment", F.floor(F.col("at") / RANGE_BYTES).alias("branch"))
             .agg(_combined(F.col("at"))))
    tree = level.withColumn("level", F.lit(0))
    for number in range(1, LEVELS + 1):
        above = F.floor(F.col("branch") / BRANCHES) if number < LEVELS else F.lit(0).cast("long")
        level = level.groupBy("segment", above.alias("above")).agg(_combined(F.col("branch"))).withColumnRenamed("above", "branch")
        tree = tree.union(level.withColumn("level", F.lit(number)).select(tree.columns))
    return tree


def _numbered(records: DataFrame, *keys: str) -> DataFrame:
    """Number the records that agree in ``keys`` by their offsets."""
    return records.withColumn("number", F.row_number().over(Window.partitionBy(*keys).orderBy("at")))


def _same(*columns: str) -> Column:
    """Whether ``s`` and ``t`` agree in all columns, nulls included."""
    return reduce(and_, (F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")) for c in columns))


def audit_replicas(spark: SparkSession, original: str, replica: str) -> DataFrame:
    """Records in which ``replica`` differs from ``original``, both archives' paths.

    Returns ``segment, record_id, finding`` (changed, missing or extra), and the record's
    offset and length in both.  A record that only moved because another one before it
    changed its length is sound.  Of records that share an id, those with equal content are
    matched first and the others in their order.
    """
    run = RunTables(spark, "warc-audit")
    records = [run.store(fixity_records(spark, path), name) for name, path in (("original", original), ("replica", replica))]
    trees = [run.store(merkle_tree(r), f"tree{k}") for k, r in enumerate(records)]

    def differing(level: int, within: DataFrame | None) -> DataFrame:
        sides = [t.where(F.col("level") == level).select("segment", "branch", "digest") for t in trees]
        if within is not None:
            above = F.floor(F.col("branch") / BRANCHES) if level < LEVELS - 1 else F.lit(0).cast("long")
            sides = [s.withColumn("above", above).join(
                within.withColumnRenamed("branch", "above"), ["segment", "above"], "left_semi").drop("above") for s in sides]
        one, other = sides
        return (one.join(other.withColumnRenamed("digest", "found"), ["segment", "branch"], "full")
                .where(~F.col("digest").eqNullSafe(F.col("found"))).select("segment", "branch"))

    branches = None
    for level in range(LEVELS, -1, -1):
        branches = run.store(differing(level, branches), f"level{level}")
    suspects = [r.withColumn("branch", F.floor(F.col("at") / RANGE_BYTES)).join(
        branches, ["segment", "branch"], "left_semi").drop("branch") for r in records]
    numbered = [run.store(_numbered(s, "segment", "record_id", "digest"), f"suspects{k}") for k, s in enumerate(suspects)]
    unmatched = [_numbered(s.alias("s").join(t.alias("t"), _same("segment", "record_id", "digest", "number"), "left_anti"),
                           "segment", "record_id") for s, t in (numbered, numbered[::-1])]
    one, other = (s.select("segment", "record_id", "number",
                           *(F.col(c).alias(f"{side}_{c}") for c in ("at", "length", "digest")))
                  for side, s in zip(("original", "replica"), unmatched))
    finding = (F.when(F.col("replica_digest").isNull(), "missing").when(F.col("original_digest").isNull(), "extra")
               .otherwise("changed"))
    return (one.alias("s").join(other.alias("t"), _same("segment", "record_id", "number"), "full")
            .select(F.coalesce("s.segment", "t.segment").alias("segment"),
                    F.coalesce("s.record_id", "t.record_id").alias("record_id"), finding.alias("finding"),
                    "original_at", "original_length", "replica_at", "replica_length"))
