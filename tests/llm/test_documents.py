"""Operators on documents against brute force, round trips and held-out texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylens.llm import (hidden_markov, language, line_chunks, mixing, near_duplicates, packing,
                          quality_rules, textspans)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, copy string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _prose(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts in two invented languages, with copies, nulls and odd white space."""
    rng = random.Random(4)
    rows = []
    for n in range(60):
        name, syllables = (("aa", ["ka", "lo", "mi", "tu"]), ("bb", ["ströh", "wenz", "pfu", "gart"]))[n % 2]
        text = "\n".join(_prose(rng, syllables, rng.randint(5, 40)) + "." for _ in range(rng.randint(1, 6)))
        rows.append((n, text, name, f"s{n % 3}"))
    near = rows[4][1].split(" ")
    near[len(near) // 2] = "changed"
    passage = "\n".join(_prose(rng, ["zo", "na", "ri"], 30) for _ in range(9))
    rows += [(60, rows[0][1], "aa", "s0"), (61, rows[0][1].upper(), "aa", None), (62, " ".join(near), "aa", "s1"),
             (63, None, "aa", "s0"), (64, "", None, "s0"), (65, " \n\t ", "bb", "s9"), (66, "one", "aa", "s0"),
             (67, "12 34 !!", "aa", "s0"), (68, "long " * 30000, "aa", "s1"), (69, "a\x0bb\x0cc\r\nd é f", None, "s0"),
             (70, "first own line\n" + passage + "\nlast own line", "aa", "s0"),
             (71, "other line here\n" + passage, "aa", "s1"), (3, rows[3][1], "bb", "s0")]
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3).cache()


def _texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_words_do_not_depend_on_block_size(monkeypatch):
    texts = pa.array(["ab cd", "", "x" * 50, "e f  g", "é ü\nß", "last"])
    whole = textspans.words(texts)
    monkeypatch.setattr(textspans, "BLOCK_BYTES", 8)
    small = textspans.words(texts)
    for name in ("text", "start", "end", "hash"):
        assert np.array_equal(getattr(whole, name), getattr(small, name))


def test_quality_counts_match_a_plain_count(spark, docs):
    order = quality_rules.order_rules(spark, docs.select("text"))
    assert sorted(order) == sorted(r.name for r in quality_rules.RULES)
    got = {r.doc_id: r.q for r in docs.select("doc_id", quality_rules.judge(spark, order, F.col("text")).alias("q")).collect()}
    back = docs.select("doc_id", quality_rules.judge(spark, order[::-1], F.col("text")).alias("q")).collect()
    assert {r.doc_id: r.q.kept for r in back} == {k: q.kept for k, q in got.items()}
    for doc, text in _texts(docs):
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert tuple(got[doc])[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                       len(lines) - len(set(lines)), len(repeated))
        assert got[doc].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def _shingles(text, size):
    words = text.encode().lower().split()
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(spark, docs, size):
    sets = {doc: _shingles(text, size) for doc, text in _texts(docs)}
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = near_duplicates.near_duplicates(spark, docs, shingle_words=size).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_parities_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    for n in [1, 5, 63, 64, 300, 5000]:
        drawn = rng.integers(0, 1 << 63, 3 * n, dtype=np.uint64)
        sets = [drawn[:n], drawn[n // 9:n + n // 5], drawn[n:]]
        owner = np.repeat(np.arange(3), [len(s) for s in sets])
        base, near, far = near_duplicates._parities(owner, np.concatenate(sets), np.bincount(owner)).to_pylist()
        assert near_duplicates._least_difference(base, base) == 0
        assert near_duplicates._least_difference(base, near) <= n // 9 + n // 5
        assert near_duplicates._least_difference(base, far) <= 3 * n
        assert n < 64 or 180 * near_duplicates._least_difference(base, far) > 20 * 3 * n


def test_near_duplicates_inside_a_family_of_similar_texts(spark):
    """Pairs at 0.8 or more among texts that share two thirds of their words with all others."""
    rng = random.Random(8)
    common = [f"c{k}" for k in range(160)]
    rows = []
    for n in range(0, 1200, 2):
        own = [f"w{n}x{k}" for k in range(40)]
        rows += [(n, " ".join(common + own)), (n + 1, " ".join(common + own[:24] + [f"v{n}x{k}" for k in range(16)]))]
    rng.shuffle(rows)
    sets = {n: _shingles(text, 1) for n, text in rows}
    assert 0.8 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) and len(sets[0] & sets[2]) / len(sets[0] | sets[2]) < 0.7
    got = near_duplicates.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1)
    assert {r.doc_id: r.component_id for r in got.collect()} == {n: n - n % 2 for n in sets}


def test_repeated_passages_stay_once(spark, docs):
    out = {r.doc_id: r for r in line_chunks.remove_repeated_passages(spark, docs).collect()}
    before = dict(_texts(docs))
    assert out[63].text is None and out[64].text == "" and out[0].text == before[0]
    assert out[70].text == before[70] and out[70].copy == "clash"
    assert out[71].removed_lines >= 3 and out[71].text.startswith("other line here")
    assert all(line in before[71].split("\n") for line in out[71].text.split("\n"))
    for doc in range(1, 60):
        assert out[doc].text == before[doc] and out[doc].removed_lines == 0


@pytest.mark.parametrize("length", [2, 3, 4, 6])
def test_short_passages_go_whatever_surrounds_them(spark, length):
    rng = random.Random(length)
    rows = []
    for n in range(0, 80, 2):
        passage = [_prose(rng, ["zo", "na", "ri", "pe"], 26) for _ in range(length)]
        for doc in (n, n + 1):
            rows.append((doc, "\n".join([f"before {doc}", "", *passage, "", f"after {doc}", "same closing line"])))
    rows += [(90, "again\nagain\nagain\nagain"), (91, rows[0][1].split("\n", 2)[2].split("\n\n")[0] + "\n")]
    out = {r.doc_id: r.text for r in line_chunks.remove_repeated_passages(
        spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc, text in rows[:80]:
        assert out[doc] == (f"before {doc}\n\nafter {doc}\nsame closing line" if doc % 2 else text)
    assert out[90] == "again\nagain" and out[91] == ""


def test_sources_reach_their_weights(spark):
    many = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"),
                                     F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 == 1, None)
                                     .otherwise("large").alias("source"))
    out = mixing.mix_sources(spark, many, {"small": 3, "large": 1, None: 1}).cache()
    share = {r.source: r["count"] / 20000 for r in out.groupBy("source").count().collect()}
    assert share == pytest.approx({"small": 0.6, "large": 0.2, None: 0.2}, rel=0.06)
    copies = out.where("source = 'small'").groupBy("doc_id").count().groupBy("count").count().collect()
    found = {r[0]: r[1] / 2000 for r in copies}
    for k in range(3, 10):  # the mean is 6
        assert found[k] == pytest.approx(math.exp(-6) * 6 ** k / math.factorial(k), abs=0.03)
    again = mixing.mix_sources(spark, many.repartition(7), {"small": 3, "large": 1, None: 1})
    assert again.exceptAll(out).isEmpty()


def test_packing_keeps_every_token_once(spark, docs):
    rows = packing.pack_documents(spark, docs, TOKENIZER, capacity=128).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = Counter()
    for _, text in _texts(docs):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        want.update(tuple(ids[k:k + 128]) for k in range(0, len(ids), 128))
    assert Counter(tuple(np.frombuffer(r.token_ids, "<u4").tolist()) for r in rows) == want
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in map(sorted, sequences.values()):
        assert [o for o, _ in places] == np.cumsum([0] + [n for _, n in places])[:-1].tolist()
        assert sum(n for _, n in places) <= 128
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 128 + 1


def test_special_tokens_inside_a_text_are_encoded_as_the_tokenizer_does(spark):
    # Made-up text with a control token of the tokenizer in the middle of a word.
    text = "be<|endoftext|>fore Don't 3.5"
    row = packing.pack_documents(spark, spark.createDataFrame([(1, text)], "doc_id long, text string"), TOKENIZER).first()
    ids = Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(row.token_ids, "<u4").tolist() == ids + [0]


def test_language_of_held_out_texts(spark, docs):
    held = language.held_out(F.col("doc_id"), 4)
    model = language.fit_languages(spark, docs.where(~held))
    rows = docs.withColumn("p", language.predict_language(spark, model, F.col("text"))).collect()
    for r in rows:
        if not re.search(r"[^\W\d_]", r.text or ""):
            assert tuple(r.p) == ("und", 0.0, False)
        elif r.doc_id < 60:
            assert r.p.language == r.lang and 0 < r.p.similarity <= 1 and r.p.accepted
    nothing = language.fit_languages(spark, docs.where("false"))
    assert docs.select(language.predict_language(spark, nothing, F.col("text"))["language"]).distinct().count() == 1


def test_texts_in_an_unknown_language_are_rejected(spark):
    """Each of three invented languages is left out in turn; short texts are among the labelled ones."""
    rng = random.Random(6)
    syllables = {"aa": ["ka", "lo", "mi", "tu", "sen"], "bb": ["ströh", "wenz", "pfu", "gart", "en"],
                 "cc": ["qui", "veau", "dré", "sen", "oux"]}
    rows = [(n, _prose(rng, syllables[name], rng.choice([1, 2, 60, 150])), name)
            for n, name in enumerate(sorted(syllables) * 200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").cache()
    for name in syllables:
        held = language.held_out(F.col("doc_id"), 4)
        model = language.fit_languages(spark, table.where(~held & (F.col("lang") != name)))
        found = (table.where(held & (F.octet_length("text") >= language.LEAST_BYTES_TO_REJECT))
                 .select("lang", language.predict_language(spark, model, F.col("text"))["accepted"].alias("ok")).collect())
        assert not any(r.ok for r in found if r.lang == name)
        known = [r.ok for r in found if r.lang != name]
        assert sum(known) >= 0.95 * len(known)


def test_likelihood_matches_summing_over_all_paths():
    rng = np.random.default_rng(1)
    p = hidden_markov.Parameters(*(x / x.sum(axis, keepdims=True) for x, axis in (
        (rng.random(hidden_markov.STATES), 0), (rng.random((hidden_markov.STATES,) * 2), 1),
        (rng.random((hidden_markov.CLASSES, hidden_markov.STATES)), 0))))
    texts = [np.array(t, np.uint16) for t in ([3], [5, 9, 2], [7, 7])]
    for text, score in zip(texts, hidden_markov.log10_likelihood(texts, p)):
        total = 0.0
        for path in np.ndindex(*(hidden_markov.STATES,) * len(text)):
            chance = p.start[path[0]] * p.emit[text[0], path[0]]
            for t in range(1, len(text)):
                chance *= p.move[path[t - 1], path[t]] * p.emit[text[t], path[t]]
            total += chance
        assert score == pytest.approx(math.log10(total))
    before = sum(hidden_markov.log10_likelihood(texts, p))
    flat = np.full(hidden_markov.CLASSES, 1e-9)
    better = hidden_markov.improved(hidden_markov.expected_counts(texts, p), flat)
    assert sum(hidden_markov.log10_likelihood(texts, better)) > before


def test_scores_beat_word_counts_on_held_out_texts(spark, docs):
    rows = hidden_markov.score_texts(spark, docs, language.held_out(F.col("doc_id"), 7)).collect()
    known = Counter(w for r in rows if not r.held_out for w in [*_words(docs, r.doc_id), 0])
    assert len(rows) == docs.count() and rows[0].train_tokens == sum(known.values())
    total, distinct = sum(known.values()), len(known)
    for r in rows:
        tokens = [*_words(docs, r.doc_id), 0]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(known[t] > 0 for t in tokens))
        assert r.base_score == pytest.approx(sum(math.log10((known[t] + 1) / (total + distinct + 1)) for t in tokens))
    fresh = [r for r in rows if r.held_out and r.doc_id < 60]
    assert fresh and sum(r.score for r in fresh) > sum(r.base_score for r in fresh)


_cache: dict[int, list[bytes]] = {}


def _words(docs, doc_id):
    if not _cache:
        _cache.update({d: t.encode().lower().split() for d, t in _texts(docs)})
    return _cache[doc_id]


def test_empty_table(spark, docs):
    none = docs.where("false")
    assert near_duplicates.near_duplicates(spark, none).isEmpty()
    assert line_chunks.remove_repeated_passages(spark, none).isEmpty()
    assert mixing.mix_sources(spark, none).isEmpty()
    assert packing.pack_documents(spark, none, TOKENIZER).isEmpty()
    assert hidden_markov.score_texts(spark, none, F.lit(False)).isEmpty()
