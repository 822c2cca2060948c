"""Near-duplicate documents by MinHash signatures in an LSH forest.

1. Every text is sketched: the size and a 128-bit digest of its set of word
   shingles, and a MinHash signature.  Texts with equal sets form one class and
   go on as its smallest document.
2. The signature is cut into ``TREES`` sorted orders of ``DEPTH`` values each.  A
   region of an order holds the documents that share a prefix.  Depth adapts to
   density: a document is followed down every prefix it shares with others, to
   the longest common one, and at each depth meets the region's hub, a document
   from the region's most crowded spot.  The candidates grow with the number of
   documents, however large a region is, and a large group of near copies links
   through its hubs instead of through all its pairs.
3. A few bits of the signatures drop candidates that are far from similar enough; the rest are
   confirmed on the full shingle sets.  A link lost here is found again in the last step.
4. Confirmed links are joined into components.
5. An exact join finds the links that are still missing between components.  All
   shingles have one common order, rare ones first.  Two sets that are similar enough
   share a shingle among the first few of each, and enough shingles are left in both from
   the first shared one on.  So only documents that meet at such places, and are not in one
   component yet, are compared, and of these only pairs whose parities, a few bits for each
   set, do not prove already that too many shingles differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import textspans
from staylens.llm.components import connected_components
from staylens.llm.membership import perhaps_among
from staylens.llm.storage import RunTables
from staylens.llm.workers import ship_package

TREES, DEPTH = 16, 8
# Documents that share fewer leading values than this are not compared in an order.
LEAST_DEPTH = 4
SIGNATURE = TREES * DEPTH
# Two bits of each signature value estimate similarity with a standard error of about
# 0.04; a candidate is dropped only if it lies this far below the threshold.
MARGIN = 0.2
# Shingles are counted by this many bits of their hash.  The counts only order them.
COUNTED_BITS = 24
COUNTED_AT_ONCE = 1 << 16
SKETCH = ("n_shingles long, set_high long, set_low long, regions array<long>, signature binary, bits binary, "
          "rare array<long>, parities binary")

_CONSTANTS = textspans.mix(np.arange(1, 2 * SIGNATURE + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_FLIPS, _FACTORS = _CONSTANTS[:SIGNATURE], _CONSTANTS[SIGNATURE:] | np.uint64(1)


def _signatures(h: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values of hash sets that lie one after another, as unsigned 32-bit numbers."""
    out = np.empty((len(starts), SIGNATURE), np.uint32)
    for k in range(SIGNATURE):
        out[:, k] = np.minimum.reduceat((h ^ _FLIPS[k]) * _FACTORS[k], starts) >> np.uint64(32)
    return out


def _prefixes(signatures: np.ndarray) -> np.ndarray:
    """Keys of each order's prefixes, by document, order and depth from ``LEAST_DEPTH``."""
    values = signatures.reshape(-1, TREES, DEPTH).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, TREES + 1, dtype=np.uint64), values.shape[:2])
    keys = []
    for depth in range(DEPTH):
        key = textspans.mix(key * np.uint64(0x9E3779B97F4A7C15) + values[:, :, depth])
        keys.append(key)
    return np.stack(keys[LEAST_DEPTH - 1:], axis=2).view(np.int64)


def _commonness(docs: DataFrame, size: int) -> np.ndarray:
    """How common shingles are, by the first bits of their hashes, on a logarithmic scale from 0 to 255.

    A task counts into one array of bytes, where 255 also stands for more, and sends it in
    compressed pieces; pieces are added up as they arrive.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTED_BITS, np.uint8)
        for batch in batches:
            for _, texts in textspans.blocks(batch.column(0)):
                _, h = textspans.shingles(textspans.words(texts, fold_case=True), size)
                slots, n = np.unique(_slots(h), return_counts=True)
                total[slots] = np.minimum(total[slots] + n, 255)
        pieces = total.reshape(-1, COUNTED_AT_ONCE)
        used = np.flatnonzero(pieces.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array([pa.compress(pieces[k].tobytes(), "zstd", asbytes=True) for k in used], pa.binary())],
            ["piece", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.frombuffer(pa.decompress(counts, COUNTED_AT_ONCE, "zstd"), np.uint8)
                sums[piece] = sums.get(piece, np.float32(0)) + found.astype(np.float32)
        scaled = [np.minimum(8 * np.log2(1 + n), 255).astype(np.uint8).tobytes() for n in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(scaled, pa.binary())],
                                         ["piece", "counts"])

    kind = "piece long, counts binary"
    sums = docs.select("text").mapInArrow(count, kind).repartition("piece").mapInArrow(add, kind).toArrow()
    out = np.zeros(((1 << COUNTED_BITS) // COUNTED_AT_ONCE, COUNTED_AT_ONCE), np.uint8)
    for piece, counts in zip(sums["piece"].to_pylist(), sums["counts"].to_pylist()):
        out[piece] = np.frombuffer(counts, np.uint8)
    return out.ravel()


def _slots(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)


def _rarest(owner: np.ndarray, h: np.ndarray, n: np.ndarray, common: np.ndarray, percent: int) -> pa.Array:
    """The first shingles of each set in the common order: all but as many as a similar set must share, and one.

    Sets so small that one more shingle makes them too different have none.
    """
    order = np.lexsort((h, common[_slots(h)], owner))
    wanted = np.where(100 * n >= percent * (n + 1), n + (-percent * n // 100) + 1, 0)
    place = np.arange(len(h)) - np.repeat(np.cumsum(n) - n, n)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(wanted)]), pa.int32()),
                                    pa.array(h[order][place < np.repeat(wanted, n)].view(np.int64)))


def _parities(owner: np.ndarray, h: np.ndarray, n: np.ndarray) -> pa.Array:
    """Each set's shingles dealt by hash to more counters than it has shingles; of each counter, the last bit."""
    size = np.maximum(64, 1 << np.frexp(n)[1].astype(np.int64))
    ends = np.cumsum(size)
    counter = (ends - size)[owner] + (textspans.mix(h) % size[owner].astype(np.uint64)).astype(np.int64)
    odd = np.packbits(np.bincount(counter, minlength=size.sum()) % 2 == 1)
    offsets = np.concatenate([[0], ends // 8]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(odd)])


def _least_difference(one: bytes, other: bytes) -> int:
    """How many shingles differ at least between two sets with these parities."""
    a, b = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def _least_differences(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for one, other in columns:
        yield pa.array(map(_least_difference, one.to_pylist(), other.to_pylist()), pa.int64())


def _sketcher(size: int, percent: int, sent):
    def sketch(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = []
            for _, texts in textspans.blocks(column):
                owner, h = textspans.shingles(textspans.words(texts, fold_case=True), size)
                present, starts, counts = np.unique(owner, return_index=True, return_counts=True)
                n = np.zeros(len(texts), np.int64)
                n[present] = counts
                digest = np.zeros((2, len(texts)), np.int64)
                signature = np.full(len(texts), None, object)
                regions, bits = np.full(len(texts), None, object), np.full(len(texts), None, object)
                if len(h):
                    for k in range(2):
                        digest[k, present] = np.add.reduceat(
                            textspans.mix(h + np.uint64(k + 1)), starts).view(np.int64)
                    found = _signatures(h, starts)
                    signature[present] = [row.tobytes() for row in found]
                    bits[present] = [row.tobytes() for row in _low_bits(found)]
                    first = np.ascontiguousarray(_prefixes(found)[:, :, 0])
                    for at, row in zip(present, first):
                        regions[at] = row
                rows.append(pa.StructArray.from_arrays(
                    [pa.array(n), pa.array(digest[0]), pa.array(digest[1]),
                     pa.array(regions, pa.list_(pa.int64())), pa.array(signature, pa.binary()),
                     pa.array(bits, pa.binary()), _rarest(owner, h, n, sent.value, percent),
                     _parities(owner, h, n)],
                    names=["n_shingles", "set_high", "set_low", "regions", "signature", "bits", "rare", "parities"]))
            yield pa.concat_arrays(rows) if rows else pa.array([], pa.struct(
                [("n_shingles", pa.int64()), ("set_high", pa.int64()), ("set_low", pa.int64()),
                 ("regions", pa.list_(pa.int64())), ("signature", pa.binary()), ("bits", pa.binary()),
                 ("rare", pa.list_(pa.int64())), ("parities", pa.binary())]))
    return F.arrow_udf(sketch, SKETCH)


def _low_bits(signatures: np.ndarray) -> np.ndarray:
    """The two lowest bits of every signature value, packed."""
    return np.packbits(np.stack([signatures & 1, (signatures >> 1) & 1], axis=1).astype(bool).reshape(
        len(signatures), -1), axis=1)


def _order_keys(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Prefix keys of each signature, one list for each order."""
    for column in columns:
        keys = _prefixes(np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, SIGNATURE))
        n, trees, depths = keys.shape
        inner = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, depths), pa.int32()),
                                         pa.array(keys.ravel()))
        yield pa.ListArray.from_arrays(pa.array(np.arange(0, n * trees + 1, trees), pa.int32()), inner)


def _estimates(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Estimated similarities: of unequal values, one in four agrees in two bits by chance."""
    for one, other in columns:
        a, b = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, SIGNATURE // 4) for c in (one, other))
        differing = np.unpackbits((a ^ b)[:, :SIGNATURE // 8] | (a ^ b)[:, SIGNATURE // 8:], axis=1).mean(1)
        yield pa.array(1 - differing * 4 / 3)


def _confirmer(size: int, percent: int):
    """Whether two texts' full shingle sets are similar enough."""
    def sets(column: pa.Array) -> list[np.ndarray]:
        out = []
        for _, texts in textspans.blocks(column):
            owner, h = textspans.shingles(textspans.words(texts, fold_case=True), size)
            out += np.split(h, np.searchsorted(owner, np.arange(1, len(texts))))
        return out

    def confirm(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for one, other in columns:
            hubs = other.dictionary_encode()
            hub_sets = sets(hubs.dictionary)
            similar = []
            for a, b in zip(sets(one), hubs.indices.to_pylist()):
                hub = hub_sets[b]
                if 100 * min(len(a), len(hub)) < percent * max(len(a), len(hub)):
                    similar.append(False)
                    continue
                common = len(np.intersect1d(a, hub, assume_unique=True))
                similar.append(100 * common >= percent * (len(a) + len(hub) - common))
            yield pa.array(similar, pa.bool_())
    return F.arrow_udf(confirm, "boolean")


def _candidates(run: RunTables, classes: DataFrame) -> DataFrame:
    """Pairs (a, hub) of documents that share a region of some order."""
    leaves = classes.select("doc", F.explode("regions").alias("region"))
    shared = leaves.groupBy("region").agg(F.count("*").alias("n")).where("n > 1").select("region")
    company = leaves.join(shared, "region", "left_semi").select("doc").distinct()
    keys = F.arrow_udf(_order_keys, "array<array<long>>")("signature")
    live = run.store(classes.join(company, "doc", "left_semi").select("doc", F.explode(keys).alias("keys")), "live")
    spot = F.element_at("keys", -1)
    crowd = live.groupBy(spot.alias("spot")).agg(F.count("*").alias("crowd")).where("crowd > 1")
    regions = (live.withColumn("spot", spot).join(crowd, "spot", "left")
               .select("doc", F.coalesce("crowd", F.lit(1)).alias("crowd"), F.explode("keys").alias("key")))
    hubs = (regions.groupBy("key").agg(F.min(F.struct(-F.col("crowd"), F.col("doc"))).alias("hub"),
                                       F.count("*").alias("n"))
            .where("n > 1").select("key", F.col("hub.doc").alias("hub")))
    return (regions.join(hubs, "key").where("doc <> hub")
            .select(F.col("doc").alias("a"), F.col("hub").alias("b")).distinct())


def _apart(run: RunTables, sketches: DataFrame, classes: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents in different components that share one of their rarest shingles."""
    places = sketches.select("doc", F.col("n_shingles").alias("n"), F.posexplode("rare").alias("before", "shingle"))
    # The smaller of two similar sets has their first shared shingle early enough for a set of its own size.
    early = (100 + percent) * (F.col("n") - F.col("before")) >= 2 * percent * F.col("n")
    shared = run.store(places.groupBy("shingle").agg(F.min("doc").alias("low"), F.max("doc").alias("high"),
                                                     F.max(early).alias("early"))
                       .where("low < high and early").select("shingle"), "shared")
    members = run.store(perhaps_among(places, shared, "shingle").join(classes.select("doc"), "doc", "left_semi")
                        .join(found, F.col("doc") == F.col("node"), "left")
                        .select("shingle", "doc", "n", (F.col("n") - F.col("before")).alias("rest"),
                                F.coalesce("component", "doc").alias("component")), "members")
    # Of two components at a shingle, one at least is not its largest.
    largest = (members.groupBy("shingle", "component").agg(F.count("*").alias("size"))
               .groupBy("shingle").agg(F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("k"))
               .where("k > 1").select("shingle", F.col("top.component").alias("largest")))
    meeting = run.store(members.join(largest, "shingle"), "meeting")
    other = meeting.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("doc", "n", "rest", "component")))
    # At the first shingle two sets share, what is left of each must hold all they have in common.
    enough = (100 + percent) * F.least("rest", "other_rest") >= percent * (F.col("n") + F.col("other_n"))
    return (meeting.where("component <> largest").join(other, "shingle")
            .where((F.col("component") != F.col("other_component")) & enough)
            .select(F.greatest("doc", "other_doc").alias("a"), F.least("doc", "other_doc").alias("b")).distinct())


def near_duplicates(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least the threshold.

    Returns one row per document: its id, ``n_shingles`` (size of its set of
    shingles), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept``, true for one document of each component.  A-Z count
    as a-z.  A text shorter than a shingle is one shingle as a whole.  Null texts
    and texts without words have no shingles and are linked with nothing.  Rows
    that share an id count as one document.
    """
    ship_package(spark)
    run = RunTables(spark, "near-duplicates")
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    common = spark.sparkContext.broadcast(_commonness(docs, shingle_words))
    sketch = _sketcher(shingle_words, similarity_percent, common)
    sketches = run.store(docs.select("doc", sketch("text").alias("s")).select("doc", "s.*"), "sketches")
    same_set = ["n_shingles", "set_high", "set_low"]
    groups = sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc").alias("least"))
    classes = (sketches.where("n_shingles > 0").join(groups.select(F.col("least").alias("doc")), "doc", "left_semi")
               .select("doc", "regions", "signature"))
    bits = sketches.select("doc", "bits")
    close = F.arrow_udf(_estimates, "double")("one", "other") >= similarity_percent / 100 - MARGIN

    def perhaps_similar(pairs: DataFrame) -> DataFrame:
        return (pairs.join(bits.select(F.col("doc").alias("a"), F.col("bits").alias("one")), "a")
                .join(bits.select(F.col("doc").alias("b"), F.col("bits").alias("other")), "b")
                .where(close).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def not_too_different(pairs: DataFrame) -> DataFrame:
        sets = perhaps_among(sketches.select("doc", "n_shingles", "parities"),
                             pairs.select(F.explode(F.array("a", "b")).alias("doc")), "doc")
        differing = F.arrow_udf(_least_differences, "long")("one", "other")
        return (pairs.join(sets.toDF("a", "n", "one"), "a").join(sets.toDF("b", "other_n", "other"), "b")
                .where((100 + similarity_percent) * differing <= (100 - similarity_percent) * (F.col("n") + F.col("other_n")))
                .select("a", "b").distinct())

    def links(likely: DataFrame) -> DataFrame:
        """The pairs that are similar enough."""
        texts = perhaps_among(docs, likely.select(F.explode(F.array("a", "b")).alias("doc")), "doc")
        return (likely.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("one")), "a")
                .join(texts.select(F.col("doc").alias("b"), F.col("text").alias("other")), "b")
                .where(_confirmer(shingle_words, similarity_percent)("one", "other")).select("a", "b"))

    # A document that shares its id with others may stand for several sets.
    copies = (sketches.where("n_shingles > 0").join(groups, same_set).where("doc <> least")
              .select(F.col("doc").alias("a"), F.col("least").alias("b")))
    near_hubs = run.store(perhaps_similar(run.store(_candidates(run, classes), "hub_pairs")), "near_hubs")
    found = connected_components(spark, links(near_hubs).union(copies))
    apart = run.store(_apart(run, sketches, classes, found, similarity_percent), "apart")
    missing = links(run.store(not_too_different(apart), "perhaps_missing"))
    found = connected_components(spark, found.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                 .union(missing))
    component = F.coalesce("component", "doc")
    return (sketches.join(found, F.col("doc") == F.col("node"), "left")
            .select(F.col("doc").alias(doc_id), "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept")))


def document_near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their pairs of neighbouring words."""
    return near_duplicates(spark, spark.read.parquet(f"{data}/documents.parquet"), shingle_words=2)
