"""Quality rules applied as a short-circuit cascade.

Every rule looks only at the texts that all rules before it let pass.  The order
is learned: each rule's running time and rejections are measured on a sample,
and the rules with the most rejections per second go first.  The order changes
the cost alone; a text is kept if it passes every rule, whatever the order.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import textspans
from staylens.llm.workers import ship_package

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 3


def _flags(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


# Bytes that begin a character inside a word: neither a space nor a continuation byte.
_WORD_CHARS = np.array([not (c & 0xC0 == 0x80 or c == 32 or 9 <= c <= 13) for c in range(256)])


def _repeats(owner: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by (owner, hash), and for each row whether it equals the one before it."""
    order = np.lexsort((h, owner))
    same = np.zeros(len(h), bool)
    same[1:] = (h[order][1:] == h[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    return order, same


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows."""
    words, lines = textspans.words(texts), textspans.lines(texts)
    at, h = words.windows(REPEAT_WINDOW)
    order, same = _repeats(words.text[at], h)
    twice = same.copy()
    twice[:-1] |= same[1:]
    repeated = np.zeros(len(words.hash), bool)
    for k in range(REPEAT_WINDOW):
        repeated[at[order[twice]] + k] = True
    line_order, line_same = _repeats(lines.text, lines.hash)
    n = len(texts)
    return {
        "n_words": words.counts(),
        "word_chars": textspans.count_bytes(texts, _WORD_CHARS),
        "n_symbols": textspans.count_bytes(texts, _flags(SYMBOLS)),
        "n_dup_lines": np.bincount(lines.text[line_order[line_same]], minlength=n),
        "n_repeat_words": np.bincount(words.text[repeated], minlength=n),
    }


@dataclass(frozen=True)
class Rule:
    """``passes`` takes texts and their counts and marks those that pass."""

    name: str
    passes: Callable[[pa.Array, dict[str, np.ndarray]], np.ndarray]


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or more than half of them in repeated windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def _share_matching(texts: pa.Array, pattern: str, counts: dict[str, np.ndarray]) -> np.ndarray:
    found = pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    return found / np.maximum(counts["n_words"], 1)


def _upper_share(texts: pa.Array, counts: dict[str, np.ndarray]) -> np.ndarray:
    """Share of ASCII letters in upper case."""
    upper = textspans.count_bytes(texts, _flags(bytes(range(65, 91))))
    lower = textspans.count_bytes(texts, _flags(bytes(range(97, 123))))
    return upper / np.maximum(upper + lower, 1)


RULES = (
    Rule("word_length", lambda t, c: (c["word_chars"] >= 2 * c["n_words"])
         & (c["word_chars"] <= 15 * c["n_words"])),
    Rule("symbols", lambda t, c: 10 * c["n_symbols"] <= c["n_words"]),
    Rule("repeated_lines", lambda t, c: (c["n_dup_lines"] < 3)
         | (10 * c["n_dup_lines"] <= 3 * textspans.lines(t).counts())),
    Rule("upper_case", lambda t, c: _upper_share(t, c) <= 0.5),
    Rule("exclamations", lambda t, c: _share_matching(t, r"[!?]{2,}", c) <= 0.1),
    Rule("lettered_words", lambda t, c: _share_matching(t, r"[^\x00-\x20]*\p{L}[^\x00-\x20]*", c) >= 0.7),
)


def _rule_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cost = {rule.name: [0.0, 0] for rule in RULES}
    for batch in batches:
        for _, texts in textspans.blocks(batch.column(0)):
            counts = text_counts(texts)
            for rule in RULES:
                began = time.perf_counter()
                passed = rule.passes(texts, counts)
                cost[rule.name][0] += time.perf_counter() - began
                cost[rule.name][1] += int((~passed).sum())
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(cost)), pa.array([x[0] for x in cost.values()], pa.float64()),
         pa.array([x[1] for x in cost.values()], pa.int64())], ["rule", "seconds", "rejected"])


def order_rules(spark: SparkSession, texts: DataFrame, sample: int = 2000, seed: int = 5) -> list[str]:
    """Names of the rules by rejections per second on about ``sample`` texts, most first."""
    ship_package(spark)
    fraction = min(1.0, sample / max(1, texts.count()))
    rows = (texts.sample(fraction, seed).mapInArrow(_rule_costs, "rule string, seconds double, rejected long")
            .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
            .collect())
    gain = {r["rule"]: (-r["rejected"] / max(r["seconds"], 1e-9), r["seconds"]) for r in rows}
    return sorted((r.name for r in RULES), key=lambda name: gain.get(name, (0.0, 0.0)))


def judge(spark: SparkSession, order: list[str], text: Column) -> Column:
    """A struct of the text's counts, whether it fails the base check, and whether it is kept.

    A null text counts as an empty one: no words, so it fails the base check.
    """
    ship_package(spark)

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = {rule.name: rule for rule in RULES}
        for column in columns:
            parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in COUNTS]
            failed, kept = [np.zeros(0, bool)], [np.zeros(0, bool)]
            for _, texts in textspans.blocks(column):
                counts = text_counts(texts)
                for part, name in zip(parts, COUNTS):
                    part.append(counts[name])
                failed.append(base_failed(counts))
                alive = np.flatnonzero(~failed[-1])
                for name in order:
                    if not len(alive):
                        break
                    left = texts.take(pa.array(alive))
                    alive = alive[rules[name].passes(left, {k: v[alive] for k, v in counts.items()})]
                kept.append(np.isin(np.arange(len(texts)), alive))
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(p).astype(np.int64)) for p in parts]
                + [pa.array(np.concatenate(failed)), pa.array(np.concatenate(kept))],
                names=[*COUNTS, "base_failed", "kept"])

    kind = ", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, kept boolean"
    return F.arrow_udf(apply, kind)(text)


def document_quality(spark: SparkSession, data: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text")
    order = order_rules(spark, docs.select("text"))
    return docs.select("doc_id", judge(spark, order, F.col("text")).alias("q")).select("doc_id", "q.*")
