"""The audit against a direct count, and tries against a dictionary."""

from __future__ import annotations

import random
from itertools import permutations

from pyspark.sql import functions as F

from staylens.llm import filter_audit


def test_tries_hold_the_smallest_id_of_each_text():
    draw = random.Random(4)
    texts = ["".join(draw.choices("ab", k=draw.randint(0, 9))).encode() for _ in range(600)]
    texts += [b"x" * 5000, b"x" * 4999 + b"y", b"x" * 5000, b"x" * 2000, bytes(range(256))]
    root = filter_audit.Node()
    ends = [filter_audit.insert(root, t, 1000 - k) for k, t in enumerate(texts)]
    least = {}
    for k, t in enumerate(texts):
        least[t] = min(least.get(t, 1e9), 1000 - k)
    assert [e.least for e in ends] == [least[t] for t in texts]


def test_audit_matches_direct_counts(spark):
    draw = random.Random(1)
    words = ["plain", "Upper", "sign#", "é", ""]
    rows = [(k, draw.choice(["one", "two", None]), " ".join(draw.choices(words, k=draw.randint(0, 3)))) for k in range(300)]
    rows += [(3, "one", rows[3][2]), (500, "two", None), (None, "two", None), (None, "two", "only without id"), (-1, "two", "Z" * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("mask", F.lit("clash"))
    labels = spark.createDataFrame([(k, int(k % 3 == 0), int(k % 5 == 0)) for k in range(0, 300, 2)] + [(0, 0, 0)],
                                   "doc_id long, quality int, toxic int")
    filters = {"A": F.length("text") < 6, "B": F.col("text").contains("U"), "C": F.col("text").contains("#")}
    got = filter_audit.audit_filters(spark, docs, labels, filters, duplicates="D").collect()
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got}

    docs = []
    for doc, part, text in rows:
        smaller = [o for o, _, t in rows if o is not None and (doc is None or o < doc) and (t or "") == (text or "")]
        known = doc is not None and 0 <= doc < 300 and doc % 2 == 0
        fails = {"A": text is not None and len(text) < 6, "B": "U" in (text or ""), "C": "#" in (text or ""), "D": bool(smaller)}
        docs.append((part or "", {f for f, failed in fails.items() if failed}, known and doc % 3 == 0, known and doc % 5 == 0))
    orders = ["".join(o) for o in permutations("ABCD")]
    want = {}
    for part in ("one", "two", ""):
        here = [d[1:] for d in docs if d[0] == part]
        lost = {f: sum(1 for o in orders for fails, *_ in here if fails and min(fails, key=o.index) == f) for f in "ABCD"}
        for order in orders:
            for step, own in enumerate(order, 1):
                removed = [d for d in here if own in d[0] and not d[0] & set(order[:step - 1])]
                want[part, order, step] = (
                    sum(not d[0] & set(order[:step]) for d in here), len(removed),
                    sum(own in d[0] and bool(d[0] & set(order[:step - 1])) for d in here), sum(d[0] == {own} for d in here),
                    sum(d[1] for d in removed), sum(d[2] for d in removed), lost[own])
    assert found == want
    assert filter_audit.audit_filters(spark, spark.createDataFrame([], "doc_id long, source string, text string"), labels,
                                      {"A": F.lit(True)}, duplicates="B").isEmpty()


def test_copies_are_found_across_tries_and_tasks(spark):
    beginning = "same beginning " * 40
    rows = [(k, "a", beginning + str(k % 50)) for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(7)
    failed = filter_audit._failures(spark, docs, {}, "D", "doc_id", "text", "source").collect()
    assert {r.doc for r in failed if not r["mask"]} == set(range(50)) and len(failed) == 1000
