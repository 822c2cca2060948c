"""A Merkle manifest of a dataset: one digest vouches for every row, and a short proof checks one.

Every row is a leaf.  The leaves of a part (a source, say) in the order of their keys form a
tree in which three neighbours become one node; the parts' roots form another tree, whose root
stands for the whole dataset.

A tree is stored as aligned subtrees, each one row of a table: those at the bottom hold up to
``FANOUT ** HEIGHT`` leaves, their roots are the leaves of the next ones, and so on.  Within a row, digests
lie in the van Emde Boas layout: the upper half of a subtree's levels comes first, then the
subtrees below it one after another, each laid out the same way.  ``address`` finds a node by
arithmetic alone, both when the tree is built and when a row's siblings are looked up.  However
large a part is, a task handles one subtree at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.storage import RunTables
from staylens.llm.workers import ship_package

FANOUT = 3
# Levels between a stored subtree's root and its leaves: it has room for 2187 leaves.
HEIGHT = 7
DIGEST = 64
BLOCK = "tree string, block long, leaves long, width int, nodes binary, digest string"
STEPS = "array<struct<place: int, others: string>>"


@dataclass(frozen=True)
class Manifest:
    """Stored tables of a manifest; ``root`` is None for an empty dataset."""

    leaves: DataFrame
    blocks: DataFrame
    root: str | None
    height: int


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields: ``-`` for null, else the value's size in bytes, a colon and the value."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text)), 256)


def size(levels: int) -> int:
    """Nodes of a full subtree with this many levels."""
    return (FANOUT ** levels - 1) // (FANOUT - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes ``index`` of one depth lie in a subtree of this many levels."""
    place = np.zeros_like(index)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        below = FANOUT ** (depth - upper)
        place += size(upper) + index // below * size(levels - upper)
        index, depth, levels = index % below, depth - upper, levels - upper
    return place


def _levels(leaves: int, height: int) -> int:
    """Levels above a subtree's leaves: a tree that fits ends at its root, others fill the subtree's height."""
    levels = 0
    while levels < height and FANOUT ** levels < leaves:
        levels += 1
    return levels


def _build_block(table: pa.Table, height: int) -> pa.Table:
    table = table.sort_by("at")
    height = _levels(table["leaves"][0].as_py(), height)
    nodes = np.zeros(size(height + 1), f"S{DIGEST}")
    level = np.array(table["digest"].to_pylist(), nodes.dtype)
    for depth in range(height, -1, -1):
        nodes[address(depth, np.arange(len(level)), height + 1)] = level
        if depth:
            level = np.array([hashlib.sha256(level[k:k + FANOUT].tobytes()).hexdigest()
                              for k in range(0, len(level), FANOUT)], nodes.dtype)
    return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "leaves": table["leaves"][:1],
                     "width": pa.array([table.num_rows], pa.int32()), "nodes": pa.array([nodes.tobytes()], pa.binary()),
                     "digest": pa.array([level[0].decode()])})


def _steps(block: dict, height: int) -> list[list[tuple[int, str]]]:
    """For every leaf of a subtree, level by level upwards: its node's place in the run and the run's other digests."""
    width, height = block["width"], _levels(block["leaves"], height)
    nodes = np.frombuffer(block["nodes"], f"S{DIGEST}")
    steps = [[] for _ in range(width)]
    for depth in range(height, 0, -1):
        below = FANOUT ** (height - depth)
        level = nodes[address(depth, np.arange(-(-width // below)), height + 1)].astype(str).tolist()
        level = [(k % FANOUT, "".join(level[k - k % FANOUT:k] + level[k + 1:k - k % FANOUT + FANOUT]))
                 for k in range(len(level))]
        for leaf in range(width):
            steps[leaf].append(level[leaf // below])
    return steps


def _open_blocks(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    """The way from every leaf of the subtrees to the top, one row each."""
    for batch in batches:
        for block in batch.to_pylist():
            above = [(s["place"], s["others"]) for s in block["above"]]
            ways = [[{"place": p, "others": o} for p, o in steps + above] for steps in _steps(block, height)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block["tree"]] * len(ways)), pa.array(np.arange(len(ways)) + block["block"] * FANOUT ** height),
                 pa.array(ways, pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())])))],
                ["tree", "at", "above"])


def _fold_rows(rows: pa.Table, blocks: pa.Table, height: int) -> pa.Table:
    """Each row's proof, and the root that its present digest leads to."""
    proofs, folded = [], []
    if rows.num_rows:
        block = blocks.to_pylist()[0]
        above = [(s["place"], s["others"]) for s in block["above"]]
        steps = _steps(block, height)
        for at, digest in zip(rows["at"].to_pylist(), rows["now"].to_pylist()):
            way = steps[at % FANOUT ** height] + above
            for place, others in way:
                cut = place * DIGEST
                digest = hashlib.sha256((others[:cut] + digest + others[cut:]).encode()).hexdigest()
            proofs.append("".join(others for _, others in way))
            folded.append(digest)
    return (rows.drop_columns(["block", "at", "now"]).append_column("proof", pa.array(proofs, pa.string()))
            .append_column("folded_root", pa.array(folded, pa.string())))


def _numbered(run: RunTables, rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``at``, each row's number in its tree from 0, and ``leaves``, the tree's size."""
    # Sorted ranges of all trees: a large tree spreads over many tasks.
    spread = run.store(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumn("spot", F.monotonically_increasing_id()), f"{name}_sorted")
    piece = F.shiftright("spot", 33).alias("piece")
    of_tree = Window.partitionBy("tree")
    before = of_tree.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (spread.groupBy("tree", piece).agg(F.min("spot").alias("first"), F.count("*").alias("n"))
              .select("tree", "piece", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("n").over(of_tree).alias("leaves")))
    return (spread.withColumn("piece", piece).join(pieces, ["tree", "piece"])
            .withColumn("at", F.col("spot") + F.col("shift")).drop("piece", "spot", "shift"))


def _ways(blocks: DataFrame, height: int) -> DataFrame:
    return blocks.mapInArrow(lambda batches: _open_blocks(batches, height), f"tree string, at long, above {STEPS}")


def _grow(run: RunTables, nodes: DataFrame, height: int, name: str) -> tuple[DataFrame, DataFrame]:
    """The lowest subtrees with the way from their root to their tree's, and every tree's root."""
    width = FANOUT ** height
    most = nodes.agg(F.max("leaves")).first()[0] or 0
    levels = []
    while True:
        blocks = nodes.select("tree", "at", "leaves", "digest", F.floor(F.col("at") / width).alias("block"))
        levels.append(run.store(blocks.groupBy("tree", "block").applyInArrow(
            lambda table: _build_block(table, height), BLOCK), f"{name}_{len(levels)}"))
        if most <= width:
            break
        most = -(-most // width)
        nodes = levels[-1].where(F.col("leaves") > width).select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("leaves") / width).alias("leaves"), "digest")
    roots = [b.where(F.col("leaves") <= width).select("tree", "digest") for b in levels]
    nothing = F.array().cast(STEPS)
    found = levels.pop().withColumn("above", nothing)
    while levels:
        ways = _ways(found, height).withColumnRenamed("at", "block")
        found = levels.pop().join(ways, ["tree", "block"], "left").withColumn("above", F.coalesce("above", nothing))
    every = roots[0]
    for more in roots[1:]:
        every = every.union(more)
    return found, every


def _keyed(rows: DataFrame, key: str, part: str, fields: list[str], digest: str) -> DataFrame:
    """Rows with their digest; ``copy`` numbers those that share a part and a key."""
    keyed = rows.select(F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("")).alias("tree"),
                        F.col(key).alias("key"), F.col(part).alias("part"),
                        row_digest(*(F.col(f) for f in fields)).alias(digest))
    # Rows without a key are never looked up, so they need no number and no common task.
    nth = F.row_number().over(Window.partitionBy("tree", "key", F.when(F.col("key").isNull(), F.col(digest))).orderBy(digest))
    return keyed.withColumn("copy", nth)


def build_manifest(spark: SparkSession, rows: DataFrame, fields: list[str], key: str = "doc_id",
                   part: str = "source", height: int = HEIGHT) -> Manifest:
    """Build the manifest of ``rows`` over ``fields``; stored subtrees have ``height`` levels below their root.

    Parts are ordered by name, nulls first, and a part's rows by key.  Rows that share
    both are ordered by digest, and rows without a key come first.  An empty table has
    no root.  Columns other than those named take no part.
    """
    ship_package(spark)
    run = RunTables(spark, "merkle-manifest")
    leaves = run.store(_numbered(run, _keyed(rows, key, part, fields, "digest"), ["key", "digest"], "rows"), "leaves")
    blocks, roots = _grow(run, leaves, height, "parts")
    subroots = _numbered(run, roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"], "roots")
    subroots = run.store(subroots, "subroots")
    top, root = _grow(run, subroots, height, "top")
    ways = (_ways(top, height).join(subroots, ["tree", "at"])
            .select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("above").alias("rest")))
    blocks = run.store(blocks.join(ways, "tree").withColumn("above", F.concat("above", "rest")).drop("rest"), "blocks")
    root = root.first()
    return Manifest(leaves, blocks, root and root.digest, height)


def check_rows(spark: SparkSession, manifest: Manifest, rows: DataFrame, fields: list[str], key: str = "doc_id",
               part: str = "source") -> DataFrame:
    """Check rows as they are now against the manifest.

    Returns for each row ``key``, ``part``, ``leaf`` (the recorded digest), ``subroot``,
    ``root``, ``proof`` (its siblings' digests from its run up to the top), ``folded_root``
    (what its present digest and the proof give) and ``verified``.  Rows that the manifest
    does not hold, and rows without a key, come back unverified with nulls.  Of rows that
    share part and key, the n-th by digest is checked against the n-th recorded one.
    """
    run = RunTables(spark, "merkle-check")
    known = manifest.leaves.select("tree", "key", "copy", "at", F.col("digest").alias("leaf"))
    found = run.store(_keyed(rows, key, part, fields, "now").join(known, ["tree", "key", "copy"], "left")
                      .withColumn("block", F.floor(F.col("at") / FANOUT ** manifest.height)), "found")
    lost = found.where("at is null").select("key", "part")
    height, root = manifest.height, F.lit(manifest.root).cast("string")
    held = found.where("at is not null").select("tree", "block", "key", "part", "leaf", "at", "now")
    kinds = {f.name: f.dataType.simpleString() for f in held.schema}
    folded = held.groupBy("tree", "block").cogroup(manifest.blocks.drop("subroot", "digest").groupBy("tree", "block")).applyInArrow(
        lambda rows, blocks: _fold_rows(rows, blocks, height), f"tree string, key {kinds['key']}, part {kinds['part']}, leaf string, proof string, folded_root string")
    subroots = manifest.blocks.where("block = 0").select("tree", "subroot")
    checked = (folded.join(subroots, "tree").select("key", "part", "leaf", "subroot", root.alias("root"), "proof", "folded_root")
               .withColumn("verified", F.col("folded_root") == F.col("root")))
    return (checked.unionByName(lost.withColumn("verified", F.lit(False)), allowMissingColumns=True)
            .withColumnsRenamed({"key": key, "part": part}))
