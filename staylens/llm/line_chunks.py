"""Removal of passages that repeat across documents, by overlapping chunks of lines.

Every two neighbouring lines form a chunk, and so does a single line of 50 words.  A
shared passage of several lines thus consists of shared chunks, wherever it stands and
whatever surrounds it.  Chunks that occur more than once are compared byte by byte, and
all but the first occurrence are removed.  Lines of white space are not counted as lines:
they go with the line before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.membership import perhaps_among
from staylens.llm.storage import RunTables

# A line of this many words is a passage of its own.
PASSAGE_WORDS = 50


def _chunks(lines: Column, full: Column) -> Column:
    """Chunks of the lines numbered in ``full``: their first and last line, the lines to remove, a hash."""
    def chunk(first: Column, last: Column, after: Column, text_hash: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"),
                        F.when(first == F.get(full, F.lit(0)), 1).otherwise(first).alias("start"),
                        F.coalesce(after - 1, F.size(lines)).alias("end"), text_hash.alias("hash"))

    def pair(last: Column, k: Column) -> Column:
        first = F.get(full, k)
        return chunk(first, last, F.get(full, k + 2), F.xxhash64(F.get(lines, first - 1), F.get(lines, last - 1)))

    def is_passage(i: Column) -> Column:
        line = F.get(lines, i - 1)
        return (F.length(line) >= 2 * PASSAGE_WORDS - 1) & (F.size(F.split(line, " ")) >= PASSAGE_WORDS)

    def single(i: Column) -> Column:
        return chunk(i, i, F.get(full, F.array_position(full, i).cast("int")), F.xxhash64(F.get(lines, i - 1)))

    return F.concat(F.transform(F.slice(full, F.lit(2), F.size(full)), pair),
                    F.transform(F.filter(full, is_passage), single))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id",
                             text: str = "text", removed: str | None = "removed_lines") -> DataFrame:
    """Remove passages of several lines, and single lines of 50 words or more, that occurred before.

    A line goes if it and a neighbouring line stood together before.  The first
    occurrence stays: the one in the smallest document id, and there the first; a line
    that has never occurred before always stays.  Returns the input's columns with
    ``text`` shortened and ``removed``, the number of lines taken out (None leaves it
    out).  Other texts come back unchanged, null and empty ones too.  Rows that share
    an id count as one document, so copies of a row keep what the first of them keeps.
    """
    run = RunTables(spark, "line-chunks")
    texts = docs.where(F.length(text) > 0).select(F.col(doc_id).alias("doc"), F.split(text, "\n", -1).alias("lines"))
    full = F.filter(F.transform("lines", lambda line, i: F.when(line.rlike(r"\S"), i + 1)), lambda i: i.isNotNull())
    chunks = run.store(texts.select("doc", "lines", full.alias("full"))
                       .select("doc", F.explode(_chunks(F.col("lines"), F.col("full"))).alias("c"))
                       .select("doc", "c.*"), "chunks")
    repeated = run.store(chunks.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated")
    suspects = run.store(perhaps_among(chunks, repeated, "hash").join(repeated, "hash", "left_semi"), "suspects")
    by_doc = suspects.groupBy("doc").agg(F.collect_list(F.struct("first", "last", "hash")).alias("chunks"))
    line = F.get("lines", F.col("c.first") - 1)
    occurrences = (perhaps_among(texts, suspects.select("doc"), "doc").join(by_doc, "doc")
                   .select("doc", "lines", F.explode("chunks").alias("c"))
                   .select("doc", "c.first", "c.last", "c.hash",
                           F.when(F.col("c.first") == F.col("c.last"), line)
                           .otherwise(F.concat(line, F.lit("\n"), F.get("lines", F.col("c.last") - 1))).alias("passage")))
    # Equal smallest and largest texts: all occurrences of the hash agree in every byte.
    originals = (occurrences.groupBy("hash")
                 .agg(F.min(F.struct("doc", "first", "last")).alias("original"), F.min("passage").alias("low"),
                      F.max("passage").alias("high"))
                 .where("low = high").select("hash", "original"))
    # Where a line repeats itself, a copy may begin inside the original.
    inside = (F.col("doc") == F.col("original.doc")) & (F.col("start") <= F.col("original.last"))
    copies = (suspects.join(originals, "hash").where("struct(doc, first) <> struct(original.doc, original.first)")
              .select("doc", F.when(inside, F.col("original.last") + 1).otherwise(F.col("start")).alias("start"), "end")
              .groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("copies")))
    wrapped = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"))
    joined = wrapped.join(copies, F.col("id") == F.col("doc"), "left")
    old = F.col("row")[text]
    gone = F.array_distinct(F.flatten(F.transform("copies", lambda c: F.sequence(c["start"], c["end"]))))
    left = F.array_join(F.filter(F.split(old, "\n", -1), lambda line, i: ~F.array_contains(gone, i + 1)), "\n")
    columns = [(F.when(F.col("copies").isNull(), old).otherwise(left) if name == text
                else F.col("row")[name]).alias(name) for name in docs.columns if name != removed]
    count = F.coalesce(F.size(gone), F.lit(0)) if removed else None
    return joined.select(*columns, *([F.when(F.col("copies").isNull(), 0).otherwise(count).alias(removed)]
                                     if removed else []))


def documents_without_repeats(spark: SparkSession, data: str) -> DataFrame:
    """The documents without passages that an earlier document has."""
    return remove_repeated_passages(spark, spark.read.parquet(f"{data}/documents.parquet"))
