"""A hidden Markov language model trained by Baum-Welch, with exact text scores.

Frequent words have emission probabilities of their own in every state.  All other
words share one emission class, inside which a word's probability follows its
count in the corpus.  Word counts, and the expected state counts of each training
round, are added up by Spark across all training texts; only sums of bounded size
reach the driver.  A text's score is its exact likelihood by the scaled forward
recursion over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import textspans
from staylens.llm.language import held_out as held_out_fold
from staylens.llm.storage import RunTables
from staylens.llm.workers import ship_package

STATES = 8
# Words with emissions of their own: this bounds the model and what is broadcast.
OWN_WORDS = 20_000
RARE, END = OWN_WORDS, OWN_WORDS + 1
CLASSES = OWN_WORDS + 2
# Training cuts texts into runs of this many tokens; scoring never does.
TRAINING_RUN = 256
ROWS_AT_ONCE = 2048
# Texts for the first guess, which is refined on the driver before the rounds over all texts.
FIRST_TEXTS = 600
# Weight, in tokens, of the plain word frequencies in each state's emissions.
SMOOTHING = 200.0


@dataclass(frozen=True)
class Parameters:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # class by state


def _padded(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of classes as columns of a matrix, longest first, and their lengths."""
    runs = sorted(runs, key=len, reverse=True)
    sizes = np.array([len(r) for r in runs])
    out = np.zeros((sizes[0], len(runs)), np.int64)
    for k, r in enumerate(runs):
        out[:len(r), k] = r
    return out, sizes


def expected_counts(runs: list[np.ndarray], p: Parameters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of the states over some runs (one Baum-Welch step)."""
    starts, moves, emits = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))
    for at in range(0, len(runs), ROWS_AT_ONCE):
        words, sizes = _padded(runs[at:at + ROWS_AT_ONCE])
        length = len(words)
        active = np.searchsorted(-sizes, -np.arange(length), "left")  # runs longer than t
        ahead = np.zeros((length, len(sizes), STATES))
        scale = np.ones((length, len(sizes)))
        for t in range(length):
            n = active[t]
            a = (p.start if t == 0 else ahead[t - 1, :n] @ p.move) * p.emit[words[t, :n]]
            scale[t, :n] = a.sum(1)
            ahead[t, :n] = a / scale[t, :n, None]
        back = np.ones((len(sizes), STATES))
        for t in range(length - 1, -1, -1):
            n = active[t]
            state = ahead[t, :n] * back[:n]
            ahead[t, :n] = state / state.sum(1, keepdims=True)
            if t:
                # ahead[t - 1] still holds the forward values, ahead[t] by now the posteriors.
                later = p.emit[words[t, :n]] * back[:n] / scale[t, :n, None]
                moves += p.move * (ahead[t - 1, :n].T @ later)
                back[:n] = later @ p.move.T
        starts += ahead[0].sum(0)
        inside = np.arange(length)[:, None] < sizes
        seen = words[inside]
        for s in range(STATES):
            emits[:, s] += np.bincount(seen, ahead[:, :, s][inside], CLASSES)
    return starts, moves, emits


def improved(counts: tuple[np.ndarray, np.ndarray, np.ndarray], frequency: np.ndarray) -> Parameters:
    """Parameters from expected counts, smoothed so that nothing is impossible."""
    starts, moves, emits = counts
    emits = emits + SMOOTHING * frequency[:, None]
    return Parameters((starts + 1) / (starts + 1).sum(), (moves + 1) / (moves + 1).sum(1, keepdims=True),
                      emits / emits.sum(0))


def log10_likelihood(texts: list[np.ndarray], p: Parameters) -> np.ndarray:
    """Exact log10 probability of each sequence of classes."""
    out = np.zeros(len(texts))
    order = np.argsort([-len(t) for t in texts], kind="stable")
    sizes = np.array([len(texts[k]) for k in order])
    joined = np.concatenate([texts[k] for k in order]).astype(np.int64)
    begin = np.cumsum(sizes) - sizes
    state, total = None, np.zeros(len(texts))
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
    for t in range(sizes[0]):
        n = active[t]
        state = (p.start if t == 0 else state[:n] @ p.move) * p.emit[joined[begin[:n] + t]]
        scale = state.sum(1)
        total[:n] += np.log10(scale)
        state = state / scale[:, None]
    out[order] = total
    return out


def _runs(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16) for x in column.to_pylist()]


def _training_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    return [t[k:k + TRAINING_RUN] for t in texts for k in range(0, len(t), TRAINING_RUN)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [np.unique(textspans.words(texts, fold_case=True).hash, return_counts=True)
                 for _, texts in textspans.blocks(batch.column(0))]
        word, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        n = np.bincount(which, np.concatenate([p[1] for p in parts]), len(word)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


def _encoder(own: np.ndarray):
    """Classes of a text's words and its end, and the rare words with their counts."""
    order = np.argsort(own)
    known = own[order]

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            classes, rare_words, rare_counts = [], [], []
            for _, texts in textspans.blocks(column):
                words = textspans.words(texts, fold_case=True)
                kind = np.full(len(words.hash), RARE, np.uint16)
                if len(known):
                    at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
                    found = known[at] == words.hash
                    kind[found] = order[at[found]]
                ends = np.cumsum(words.counts())
                with_end = np.insert(kind, ends, END)
                classes += [part.tobytes() for part in np.split(with_end, (ends + np.arange(1, len(ends) + 1))[:-1])]
                rare = kind == RARE
                owner, h = words.text[rare], words.hash[rare]
                by = np.lexsort((h, owner))
                owner, h = owner[by], h[by]
                first = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])])[:len(h)])
                cut = np.searchsorted(owner[first], np.arange(1, len(texts)))
                rare_words += np.split(h[first].view(np.int64), cut)
                rare_counts += np.split(np.diff(np.append(first, len(h))), cut)
            yield pa.StructArray.from_arrays(
                [pa.array(classes, pa.binary()), pa.array(rare_words, pa.list_(pa.int64())),
                 pa.array(rare_counts, pa.list_(pa.int64()))], names=["classes", "rare_words", "rare_counts"])
    return F.arrow_udf(encode, "classes binary, rare_words array<long>, rare_counts array<long>")


def _train(spark: SparkSession, texts: DataFrame, frequency: np.ndarray, rounds: int, seed: int) -> Parameters:
    """Baum-Welch: a first guess from a few texts, then ``rounds`` rounds over all texts."""
    n = texts.count()
    sample = texts.sample(min(1.0, FIRST_TEXTS / max(n, 1)), seed).limit(2 * FIRST_TEXTS).collect()
    first = _training_runs([np.frombuffer(r[0], np.uint16) for r in sample])
    rng = np.random.default_rng(seed)
    # Random emissions break the symmetry; states last for a while at first.
    p = Parameters(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.02 / (STATES - 1)),
                   frequency[:, None] * rng.uniform(0.5, 1.5, (CLASSES, STATES)))
    np.fill_diagonal(p.move, 0.98)
    p = Parameters(p.start, p.move, p.emit / p.emit.sum(0))
    for _ in range(12 if first else 0):
        p = improved(expected_counts(first, p), frequency)
    for _ in range(rounds if n else 0):
        sent = spark.sparkContext.broadcast((p.start, p.move, p.emit))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now = Parameters(*sent.value)
            total = np.zeros((CLASSES + STATES + 1, STATES))
            for batch in batches:
                starts, moves, emits = expected_counts(_training_runs(_runs(batch.column(0))), now)
                total += np.concatenate([emits, moves, starts[None]])
            rows = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows)] + [pa.array(total[rows, s]) for s in range(STATES)],
                ["row", *(f"s{s}" for s in range(STATES))])

        names = [f"s{s}" for s in range(STATES)]
        sums = (texts.mapInArrow(count, "row long, " + ", ".join(f"{x} double" for x in names))
                .groupBy("row").agg(*(F.sum(x).alias(x) for x in names)).toArrow())
        total = np.zeros((CLASSES + STATES + 1, STATES))
        total[sums["row"].to_numpy()] = np.stack([sums[x].to_numpy() for x in names], 1)
        p = improved((total[-1], total[CLASSES:-1], total[:CLASSES]), frequency)
    return p


def score_texts(spark: SparkSession, docs: DataFrame, held_out: Column, doc_id: str = "doc_id",
                text: str = "text", rounds: int = 2, seed: int = 7) -> DataFrame:
    """Score every text by a model learned from those that are not held out.

    A-Z count as a-z.  A text's tokens are its words and one end; a null text is an
    empty one.  Returns the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by word counts alone,
    each raised by one) and ``score`` (log10 probability by the hidden Markov model).
    Words are told apart by 64-bit hashes.
    """
    ship_package(spark)
    run = RunTables(spark, "hidden-markov")
    docs = docs.select(F.col(doc_id).alias("doc"), held_out.alias("held_out"), F.col(text).alias("text"))
    training = docs.where("not held_out")
    counts = run.store(training.select("text").mapInArrow(_count_words, "word long, n long")
                       .groupBy("word").agg(F.sum("n").alias("n")), "counts")
    ends = training.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, vocabulary = words + ends, distinct + (ends > 0)
    own = counts.orderBy(F.desc("n"), "word").limit(OWN_WORDS).toArrow()
    own_words, own_counts = own["word"].to_numpy().view(np.uint64), own["n"].to_numpy()
    # Rare words share their class by count, with one part left for all unseen words.
    rare_mass = words - int(own_counts.sum()) + distinct - len(own_words) + 1
    frequency = np.zeros(CLASSES)
    frequency[:len(own_counts)], frequency[RARE], frequency[END] = own_counts, rare_mass, ends + 1
    frequency[frequency == 0] = 1e-3
    frequency /= frequency.sum()

    encoded = run.store(docs.select("doc", "held_out", _encoder(own_words)("text").alias("e"))
                        .select(F.monotonically_increasing_id().alias("row"), "doc", "held_out", "e.*"), "encoded")
    model = _train(spark, encoded.where("not held_out").select("classes"), frequency, rounds, seed)

    base = tokens + vocabulary + 1
    own_logs = np.zeros(CLASSES)
    own_logs[:len(own_counts)] = np.log10((own_counts + 1) / base)
    own_logs[END] = np.log10((ends + 1) / base)
    sent = spark.sparkContext.broadcast((model.start, model.move, model.emit, own_logs))

    def likelihood(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        start, move, emit, logs = sent.value
        for column in columns:
            texts = _runs(column)
            scores = [log10_likelihood(texts[k:k + ROWS_AT_ONCE], Parameters(start, move, emit))
                      for k in range(0, len(texts), ROWS_AT_ONCE)]
            yield pa.StructArray.from_arrays(
                [pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([int((t == RARE).sum()) for t in texts], pa.int64()),
                 pa.array([float(logs[t].sum()) for t in texts], pa.float64()),
                 pa.array(np.concatenate([[], *scores]))], names=["n_tokens", "n_rare", "base", "score"])

    rare = (encoded.select("row", F.explode(F.arrays_zip("rare_words", "rare_counts")).alias("r"))
            .select("row", F.col("r.rare_words").alias("word"), F.col("r.rare_counts").alias("times"))
            .join(counts, "word", "left").groupBy("row")
            .agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_log"),
                 F.sum(F.when(F.col("n").isNull(), F.col("times")).otherwise(0)).alias("unseen")))
    kind = "n_tokens long, n_rare long, base double, score double"
    scored = encoded.select("row", "doc", "held_out", F.arrow_udf(likelihood, kind)("classes").alias("m")).select(
        "row", "doc", "held_out", "m.*")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    unseen_end = 0 if ends else 1
    return scored.join(rare, "row", "left").select(
        F.col("doc").alias(doc_id), "held_out", "n_tokens",
        (F.col("n_tokens") - F.coalesce("unseen", F.lit(0)) - unseen_end).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rare_log - F.col("n_rare") * float(np.log10(base))).alias("base_score"),
        (F.col("score") + rare_log - F.col("n_rare") * float(np.log10(rare_mass))).alias("score"))


def document_scores(spark: SparkSession, data: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them."""
    return score_texts(spark, spark.read.parquet(f"{data}/documents.parquet"), held_out_fold(F.col("doc_id"), 7))
