"""Suffix arrays against sorting, and removal against a search for every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from staylens.llm import repeated_bytes
from staylens.llm.suffix_arrays import sort_suffixes, suffix_array


def test_suffix_arrays_match_sorting():
    draw = random.Random(3)
    texts = [bytes(draw.choices(b"abc"[:draw.randint(1, 3)], k=draw.randint(0, 40))) for _ in range(2000)]
    for text in [*texts, b"a" * 2000, b"ab" * 900, bytes(range(256)) * 4, b"\xff\x00" * 50]:
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("depth", [1, 5, 7, 8, 20, 30])
def test_suffixes_are_sorted_no_further_than_asked(depth):
    draw = random.Random(depth)
    for text in [bytes(draw.choices(b"ab\x00", k=60)) * draw.randint(1, 3) for _ in range(200)]:
        order, rank = sort_suffixes(text, depth)
        heads = [text[i:i + depth] for i in range(len(text))]
        assert sorted(order.tolist()) == list(range(len(text)))
        assert [heads[i] for i in order] == sorted(heads)
        assert rank.tolist() == [1 + sum(other < head for other in heads) for head in heads]


def _expected(texts, window):
    """Bytes left and removed runs of each text, found by listing every window."""
    seen = Counter(t[k:k + window] for t in texts for k in range(len(t) - window + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - window + 1):
            if seen[t[k:k + window]] > 1:
                gone[k:k + window] = [True] * window
        edges = [k for k in range(len(t) + 1) if (k > 0 and gone[k - 1]) != (k < len(t) and gone[k])]
        out.append((bytes(b for b, g in zip(t, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return out


def _texts():
    draw = random.Random(7)

    def prose(n):
        return " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 8))) for _ in range(n))
    passage, page = prose(30), prose(200)
    texts = [prose(draw.randint(0, 80)) for _ in range(60)]
    texts += [prose(5) + passage + prose(draw.randint(0, 20)) for _ in range(40)]
    texts += [page, page, page[:300] + "changed" + page[310:], page[:100], "", None, "ab" * 300, "x" * 70, prose(10) + "x" * 200]
    return texts + [passage[3:] + passage]


@pytest.mark.parametrize("gram_bytes", [1 << 18, 500])
def test_removal_matches_a_search_for_every_window(spark, monkeypatch, gram_bytes):
    monkeypatch.setattr(repeated_bytes, "GRAM_BYTES", gram_bytes)
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", 4000)
    texts = _texts()
    ids = [*range(len(texts) - 2), None, None]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in zip(ids, texts)], "doc_id long, text string, spans string")
    got = repeated_bytes.remove_repeated_bytes(spark, docs, window=60, gram=16).collect()
    want = [(i, t or "", *e) for i, t, e in zip(ids, texts, _expected([(t or "").encode() for t in texts], 60))]
    assert sorted(((r.doc_id, r.text, bytes(r.kept), [tuple(s) for s in r.spans]) for r in got), key=str) == sorted(want, key=str)
    assert sum(len(w[3]) for w in want) > 40


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "same text " * 9), (1, "same text " * 9), (2, "short")], "doc_id long, text string")
    got = repeated_bytes.remove_repeated_bytes(spark, docs, window=60, gram=16).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in got) == [(1, b""), (1, b""), (2, b"short")]
    assert repeated_bytes.remove_repeated_bytes(spark, docs.where("false")).isEmpty()
