"""How document filters interact: what each removes, alone and after others, in every order.

Filters with a condition look at one document.  The duplicate filter compares all texts, with
radix tries.  Each task first inserts its own texts into small tries and marks those that an
earlier document there has, so that of a text with millions of copies only a few travel.  The
others are partitioned by ranges of text prefixes: bounds lie as deep in the texts as their
density asks, and where long beginnings agree, a hash of the whole text continues the order.
Equal texts thus meet in one trie, whose terminals hold the smallest id.

A document's failures form a bit mask.  Everything else follows from how many documents
of a part have each mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.workers import ship_package

# Bytes of text after which a new trie begins.
TRIE_BYTES = 32 << 20
# Bytes of text by which ranges are bounded, before its hash.
PREFIX = 256


class Node:
    """A node of a compressed trie: edges by first byte, and the smallest id of a text that ends here."""

    __slots__ = ("edges", "least")

    def __init__(self):
        self.edges: dict[int, list] = {}
        self.least: float = float("inf")


def _common(a: bytes, b: bytes) -> int:
    """Length of the common beginning of two different texts."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, text: bytes, doc: float) -> Node:
    """Add a text and its id; returns the node where the text ends."""
    node, at = root, 0
    while at < len(text):
        edge = node.edges.get(text[at])
        if edge is None:
            node.edges[text[at]] = [text[at:], Node()]
            node, at = node.edges[text[at]][1], len(text)
        elif text.startswith(edge[0], at):
            node, at = edge[1], at + len(edge[0])
        else:
            label, below = edge
            same = _common(label, text[at:at + len(label)])
            fork = Node()
            fork.edges[label[same]] = [label[same:], below]
            edge[:] = label[:same], fork
            node, at = fork, at + same
    node.least = min(node.least, doc)
    return node


def _number(doc: int | None) -> float:
    return float("inf") if doc is None else doc


def _insert_all(rows: list[dict], bit: int) -> list[dict]:
    """Mark the rows whose text a smaller id has; rows that agree in all else become one with their number."""
    root = Node()
    ends = [insert(root, row["text"], _number(row["doc"])) for row in rows]
    first: dict[tuple, dict] = {}
    for row, end in zip(rows, ends):
        if _number(row["doc"]) > end.least:
            row["mask"] |= bit
            row["text"] = None
        elif (same := first.setdefault((id(end), row["part"]), row)) is not row:
            same["n"] += row["n"]
            row["n"] = 0
    return [row for row in rows if row["n"]]


def _marker(bit: int, sorted_texts: bool):
    """Fill one trie after another.  Sorted texts change tries only where a new text begins."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, schema = [], 0, None
        for batch in batches:
            schema = batch.schema
            known = pc.is_null(batch["text"])
            yield batch.filter(known)
            for row in batch.filter(pc.invert(known)).to_pylist():
                if held > TRIE_BYTES and not (sorted_texts and row["text"] == rows[-1]["text"]):
                    yield pa.RecordBatch.from_pylist(_insert_all(rows, bit), schema)
                    rows, held = [], 0
                rows.append(row)
                held += len(row["text"])
        if rows:
            yield pa.RecordBatch.from_pylist(_insert_all(rows, bit), schema)
    return mark


def _failures(spark: SparkSession, docs: DataFrame, filters: dict[str, Column], duplicates: str, doc_id: str,
              text: str, part: str) -> DataFrame:
    """``doc, part, mask, n``: the filters each document fails, and how many equal rows it stands for."""
    ship_package(spark)
    names = [*filters, duplicates]
    mask = F.lit(0)
    for k, condition in enumerate(filters.values()):
        mask = mask + F.when(condition, 1 << k).otherwise(0)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       mask.alias("mask"), F.lit(1).cast("long").alias("n"),
                       F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    bit = 1 << names.index(duplicates)
    schema = "doc long, part string, mask int, n long, text binary"
    few = rows.mapInArrow(_marker(bit, sorted_texts=False), schema)
    # Rows marked already have no text and may go anywhere, so they spread by id.
    place = F.coalesce(F.substring("text", 1, PREFIX), F.unhex(F.hex(F.xxhash64("doc"))))
    ranged = (few.select("*", place.alias("place"), F.xxhash64("text").alias("print"))
              .repartitionByRange("place", "print").sortWithinPartitions("place", "print", "text").select(few.columns))
    return ranged.mapInArrow(_marker(bit, sorted_texts=True), schema).drop("text")


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame, filters: dict[str, Column],
                  duplicates: str, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """What every filter removes in every order of the filters, for each part of the documents.

    ``filters`` maps one-letter names to the condition under which a document fails; a null
    condition counts as passed.  ``duplicates`` names the filter that fails documents whose
    text a smaller id has anywhere in the table.  A document without an id counts as larger than
    all others, a null text as empty, a null part as the empty string, and every repeated
    row as a document.  ``labels`` holds ``doc_id``, ``quality`` and ``toxic`` (0 or 1) of some documents.

    Returns one row per ``part``, ``filter_order`` and ``step``, whose filter is the letter at
    that place: ``kept`` after the step, ``removed`` in it, ``redundant`` (failing it, but
    removed before), ``unique_fails`` (failing nothing else), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, its filter's removals summed over all orders.
    An empty table gives no rows.
    """
    names = [*filters, duplicates]
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = (_failures(spark, docs, filters, duplicates, doc_id, text, part).join(known, "doc", "left")
              .groupBy("part", "mask").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
                                           F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")))
    masks = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    orders = ["".join(order) for order in permutations(names)]
    steps = (masks.withColumn("filter_order", F.explode(F.split(F.lit(",".join(orders)), ",")))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names))))))

    def bits(letters: Column) -> Column:
        return sum((F.when(F.contains(letters, F.lit(name)), 1 << k).otherwise(0) for k, name in enumerate(names)), F.lit(0))

    steps = steps.select("*", bits(F.substring("filter_order", F.lit(1), F.col("step") - 1)).alias("before"),
                         bits(F.substring("filter_order", F.col("step"), F.lit(1))).alias("own"))
    before, own = F.col("before"), F.col("own")

    def total(condition, value=lambda m: m["n"]) -> Column:
        return F.aggregate(F.filter("masks", condition), F.lit(0).cast("long"), lambda have, m: have + value(m))

    def fails(m: Column, some: Column) -> Column:
        return m["mask"].bitwiseAND(some) != 0

    def removed(m: Column) -> Column:
        return fails(m, own) & ~fails(m, before)

    return steps.select(
        "part", "filter_order", "step", total(lambda m: ~fails(m, before + own)).alias("kept"), total(removed).alias("removed"),
        total(lambda m: fails(m, own) & fails(m, before)).alias("redundant"),
        total(lambda m: m["mask"] == own).alias("unique_fails"), total(removed, lambda m: m["good"]).alias("good_lost"),
        total(removed, lambda m: m["toxic"]).alias("toxic_lost"),
        # Of the filters a document fails, each comes first in the same number of orders.
        total(lambda m: fails(m, own), lambda m: m["n"] * (F.lit(len(orders)) / F.bit_count(m["mask"])).cast("long"))
        .alias("shapley"))


def document_filters(spark: SparkSession, data: str) -> DataFrame:
    """Five common filters on the documents: length, repeated words, capitals, symbols and duplicates."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    filters = {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    docs, labels = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(spark, docs, labels, filters, duplicates="E")
