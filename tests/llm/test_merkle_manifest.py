"""The manifest against trees folded level by level in plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from staylens.llm import merkle_manifest

FIELDS = ["doc_id", "source", "text"]


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _fold(level, at):
    """Root of a list of digests and the siblings of one of them."""
    proof = ""
    while len(level) > 1:
        first = at - at % 3
        proof += "".join(d for k, d in enumerate(level[first:first + 3], first) if k != at)
        level, at = [_hash("".join(level[k:k + 3])) for k in range(0, len(level), 3)], at // 3
    return level[0], proof


def _expected(rows):
    parts = {}
    for doc, source, text in sorted(rows, key=lambda r: (r[0], _leaf(*r))):
        parts.setdefault(source, []).append((doc, _leaf(doc, source, text)))
    names = sorted(parts, key=lambda s: b"" if s is None else b"=" + s.encode())
    subroots = [_fold([d for _, d in parts[s]], 0)[0] for s in names]
    out = []
    for n, source in enumerate(names):
        for at, (doc, digest) in enumerate(parts[source]):
            root, above = _fold(subroots, n)
            out.append((doc, digest, subroots[n], root, _fold([d for _, d in parts[source]], at)[1] + above))
    return out


def test_every_node_has_its_own_place():
    for levels in range(1, 7):
        places = np.concatenate([merkle_manifest.address(d, np.arange(3 ** d), levels) for d in range(levels)])
        assert sorted(places) == list(range(merkle_manifest.size(levels)))


def test_lower_subtrees_are_stored_in_one_piece():
    # Four levels: the upper two first, then nine subtrees of two levels.
    below = merkle_manifest.address(3, np.arange(27), 4)
    assert merkle_manifest.address(0, np.arange(1), 4) == 0
    assert [p // 4 for p in (below - 4)] == [k // 3 for k in range(27)]


def test_proofs_match_plain_folding(spark):
    rows = [(k * 7 % 400, "large", f"text {k}\n") for k in range(400)]
    rows += [(k, f"part{k % 13}", None if k % 5 else "") for k in range(1000, 1060)]
    rows += [(1, None, "no part"), (2, "", "é"), (3, "one", "x"), (2000, "twice", "same"), (2000, "twice", "same"), (2000, "twice", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    # Subtrees of 9 leaves, so that the largest part needs three levels of them.
    manifest = merkle_manifest.build_manifest(spark, docs, FIELDS, height=2)
    got = merkle_manifest.check_rows(spark, manifest, docs, FIELDS).collect()
    assert all(r.verified and r.folded_root == manifest.root for r in got)
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in got) == sorted(_expected(rows))


def test_changed_lost_and_new_rows(spark):
    docs = spark.createDataFrame([(k, "a", f"line {k}\nend", k) for k in range(20)] + [(None, "a", "no key", 0)],
                                 "doc_id long, source string, text string, digest int")
    manifest = merkle_manifest.build_manifest(spark, docs, FIELDS)
    now = docs.withColumn("text", F.when(F.col("doc_id") == 4, "changed").otherwise(F.col("text"))).union(
        spark.createDataFrame([(99, "a", "new", 0)], docs.schema))
    got = {r.doc_id: r for r in merkle_manifest.check_rows(spark, manifest, now, FIELDS).collect()}
    assert len(got) == 22 and {d for d, r in got.items() if not r.verified} == {4, 99, None}
    assert got[4].leaf == _leaf(4, "a", "line 4\nend") and got[4].folded_root != manifest.root
    assert got[99].leaf is None and got[None].proof is None


def test_no_rows_and_one_row(spark):
    one = spark.createDataFrame([(5, None, None)], "doc_id long, source string, text string")
    manifest = merkle_manifest.build_manifest(spark, one, FIELDS)
    row = merkle_manifest.check_rows(spark, manifest, one, FIELDS).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == _leaf(5, None, None) and row.proof == ""
    empty = merkle_manifest.build_manifest(spark, one.where("false"), FIELDS)
    assert empty.root is None
    assert merkle_manifest.check_rows(spark, empty, one.where("false"), FIELDS).isEmpty()
    assert not merkle_manifest.check_rows(spark, empty, one, FIELDS).first().verified
