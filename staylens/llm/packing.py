"""Packing of tokenized documents into training sequences by hierarchical best fit.

Every task tokenizes its documents and packs them by best fit on its own.  Nearly
full sequences are final.  The others become items themselves: they are merged
across tasks, round by round in ever fewer tasks, and packed by best fit again.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import textspans
from staylens.llm.storage import RunTables
from staylens.llm.tokens import TokenIds
from staylens.llm.workers import ship_package

# Tokens a task packs at once, and open sequences one task merges: both bound its memory.
TOKENS_AT_ONCE = 1 << 22
BINS_PER_TASK = 20_000
# A sequence this full is final.
NEARLY_FULL = 0.995
END_OF_TEXT = 0


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each item: largest first, each into the fullest bin that has room."""
    bins = np.empty(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin with room r is open
    made = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = open_bins[room].pop()
            if not open_bins[room]:
                rooms &= ~(1 << room)
        else:
            room, number = capacity, made
            made += 1
        bins[item] = number
        if room > size:
            open_bins[room - size].append(number)
            rooms |= 1 << (room - size)
    return bins


def _grouped(bins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items ordered by bin, where each bin begins among them, and each item's offset in its bin."""
    order = np.argsort(bins, kind="stable")
    starts = np.flatnonzero(np.diff(bins[order], prepend=-1))
    ends = np.cumsum(sizes[order])
    before = ends - sizes[order]
    return order, starts, before - np.repeat(before[starts], np.diff(starts, append=len(order)))


def _packer(tokenizer: str, capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = TokenIds.load(tokenizer)
        next_id = TaskContext.get().partitionId() << 40
        docs, pieces, tokens = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            owner = np.concatenate([p[0] + shift for p, shift in
                                    zip(pieces, np.cumsum([0] + [len(d) for d in docs[:-1]]))])
            number, start, size = (np.concatenate([p[k] for p in pieces]) for k in (1, 2, 3))
            ids = pa.array([x for p in pieces for x in p[4]], pa.binary())
            order, starts, offset = _grouped(best_fit(size, capacity), size)
            rows = pa.StructArray.from_arrays(
                [pa.concat_arrays(docs).take(pa.array(owner[order])), pa.array(number[order], pa.int32()),
                 pa.array(start[order]), pa.array(size[order]), pa.array(offset), ids.take(pa.array(order))],
                names=["doc", "piece", "start", "length", "offset", "token_ids"])
            fill = np.add.reduceat(size[order], starts)
            names = np.arange(next_id, next_id + len(starts))
            next_id += len(starts)
            return pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array(fill),
                 pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), rows)],
                ["bin", "fill", "pieces"])

        for batch in batches:
            for at, texts in textspans.blocks(batch.column(1)):
                ids, sizes = ids_of.of(texts)
                ends = np.cumsum(sizes)
                ids = np.insert(ids, ends, END_OF_TEXT).astype("<u4")
                sizes = sizes + 1
                counts = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(texts)), counts)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = number * capacity
                length = np.minimum(capacity, sizes[owner] - start)
                begin = (np.cumsum(sizes) - sizes)[owner] + start
                docs.append(batch.column(0).slice(at, len(texts)))
                pieces.append((owner, number, start, length,
                               [ids[b:b + n].tobytes() for b, n in zip(begin, length)]))
                tokens += len(ids)
                if tokens >= TOKENS_AT_ONCE:
                    yield packed()
                    docs, pieces, tokens = [], [], 0
        if pieces:
            yield packed()
    return pack


def _merger(capacity: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = list(batches)
        if not sum(map(len, waiting)):
            return
        table = pa.Table.from_batches(waiting).sort_by("bin").combine_chunks()
        fill = table["fill"].to_numpy()
        order, starts, offset = _grouped(best_fit(fill, capacity), fill)
        parts = table["parts"].combine_chunks().take(pa.array(order))
        shift = np.repeat(offset, np.diff(parts.offsets.to_numpy()))
        flat = parts.flatten()
        moved = pa.StructArray.from_arrays(
            [flat.field(0), pa.array(flat.field(1).to_numpy() + shift)], names=["bin", "shift"])
        yield pa.RecordBatch.from_arrays(
            [table["bin"].combine_chunks().take(pa.array(order[starts])), pa.array(np.add.reduceat(fill[order], starts)),
             pa.ListArray.from_arrays(parts.offsets.take(pa.array(np.append(starts, len(order)))), moved)],
            ["bin", "fill", "parts"])
    return merge


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, doc_id: str = "doc_id",
                   text: str = "text", capacity: int = 2048) -> DataFrame:
    """Cut documents into token sequences of at most ``capacity`` and pack these.

    ``tokenizer`` is the path of a tokenizer file that executors can read.  A
    document's ids end with ``END_OF_TEXT``; a null text is an empty one.  Only
    documents longer than ``capacity`` are cut.  One row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit numbers), ``sequence_id`` and
    ``offset``, the piece's place in its sequence, without gaps.
    """
    ship_package(spark)
    run = RunTables(spark, "packing")
    kind = docs.schema[doc_id].dataType.simpleString()
    local = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).mapInArrow(
        _packer(tokenizer, capacity),
        f"bin long, fill long, pieces array<struct<doc: {kind}, piece: int, start: long, length: long, "
        "offset: long, token_ids: binary>>")
    local = run.store(local, "local")
    is_open = F.col("fill") < math.floor(capacity * NEARLY_FULL)
    waiting = local.where(is_open).select(
        "bin", "fill", F.array(F.struct("bin", F.lit(0).cast("long").alias("shift"))).alias("parts"))
    final = []
    count, step = waiting.count(), 0
    while count:
        tasks = -(-count // BINS_PER_TASK)
        merged = run.store(waiting.repartition(tasks, F.xxhash64("bin", F.lit(step)))
                           .mapInArrow(_merger(capacity), waiting.schema), f"merged{step}")
        smallest, left = merged.agg(F.min("fill"), F.count("*")).first()
        # What cannot take even the smallest sequence has no partner anywhere.
        partnered = is_open & (F.col("fill") <= capacity - smallest)
        waiting, before = merged.where(partnered), count
        count = waiting.count()
        step += 1
        if tasks == 1 or left > 0.99 * before:
            final.append(merged)
            break
        final.append(merged.where(~partnered))
    rows = local.select("bin", F.explode("pieces").alias("p"))
    if not final:
        return _placed(rows.withColumns({"sequence": F.col("bin"), "shift": F.lit(0)}), doc_id)
    moves = final[0]
    for more in final[1:]:
        moves = moves.union(more)
    moves = moves.select(F.col("bin").alias("sequence"), F.explode("parts").alias("m")).select(
        "sequence", F.col("m.bin").alias("bin"), F.col("m.shift").alias("shift"))
    return _placed(rows.join(moves, "bin", "left"), doc_id)


def _placed(rows: DataFrame, doc_id: str) -> DataFrame:
    return rows.select(
        F.col("p.doc").alias(doc_id), "p.piece", "p.start", "p.length", "p.token_ids",
        F.coalesce("sequence", "bin").alias("sequence_id"),
        (F.col("p.offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def packed_documents(spark: SparkSession, data: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document lies in the packed sequences, with a checksum of its ids.

    Without ``tokenizer``, the file ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark, spark.read.parquet(f"{data}/documents.parquet"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "sequence_id", "offset")
