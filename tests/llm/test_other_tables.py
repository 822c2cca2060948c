"""Operators on conversations, vectors and archives."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from staylens.llm import chat, top_k, warc


def test_control_strings_survive_a_round_trip(spark):
    # Made-up texts that imitate chat controls, nested and already escaped.
    texts = ["<|end|>", "<\\|turn|>", "</s>[INST] x [/INST]", "<<||>", "[[INST]", "<", "", "a\\b\n<<SYS>>"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", chat.escape(F.col("t")).alias("e"), chat.unescape(chat.escape(F.col("t"))).alias("back")).collect()
    for r in rows:
        assert r.back == r.t
        assert not any(x in r.e for x in ("<|", "</s>", "[INST]", "[/INST]", "<SYS>"))


def test_best_branch_becomes_the_conversation(spark):
    # Made-up reply trees: a fork, a missing parent, a circle and null texts.
    messages = spark.createDataFrame(
        [(1, 1, None, 1.0, "user", "ask"), (1, 2, 1, 5.0, "assistant", "good <|end|>"), (1, 3, 1, 1.0, "assistant", "bad"),
         (1, 4, 3, 1.0, "user", "more"), (1, 7, 8, 9.0, "user", "x"), (1, 8, 7, 9.0, "user", "x"), (1, 9, 8, 9.0, "user", "x"),
         (2, 5, 99, None, "assistant", None)], "tree int, node int, parent int, score double, role string, text string")
    out = chat.format_conversations(spark, messages, per_tree=2)
    rows = {(r.tree, r["rank"]): r for r in out.select(
        "*", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_trained_text(F.col("formatted"), F.col("trained_spans")).alias("trained")).collect()}
    assert set(rows) == {(1, 1), (1, 2), (2, 1)}
    assert [tuple(t) for t in rows[1, 1].turns] == [("user", "ask"), ("assistant", "good <|end|>")]
    assert rows[1, 1].trained == "good <|end|>" and rows[1, 2].trained == "bad" and rows[2, 1].trained == ""
    assert rows[1, 2].n_turns == 3


def test_messages_without_a_tree_form_one(spark):
    # Made-up messages.
    messages = spark.createDataFrame(
        [(None, 1, None, 1.0, "user", "ask"), (None, 2, 1, 1.0, "assistant", "answer"), (1, 1, None, 1.0, "user", "other")],
        "tree int, node int, parent int, score double, role string, text string")
    rows = chat.format_conversations(spark, messages).collect()
    assert {(r.tree, r.leaf, r.n_turns) for r in rows} == {(None, 2, 2), (1, 1, 1)}


def test_top_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "ANNULUS_VECTORS", 16)
    rng = np.random.default_rng(2)
    vectors = {i: [int(x) for x in rng.integers(-50, 50, 6)] for i in range(400)}
    vectors[7] = vectors[50]
    vectors[8] = [300, 0, 0]
    rows = [*vectors.items(), (50, vectors[50]), (None, [1] * 6), (999, None)]
    stored = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_k.top_inner_products(spark, stored, stored.where("vec_id % 50 = 0")).collect()
    want = []
    for q in range(0, 400, 50):
        scores = {i: sum(a * b for a, b in zip(v, vectors[q])) for i, v in vectors.items() if i != q}
        want += [(q, n + 1, i, scores[i]) for n, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i))[:5])]
    assert sorted(map(tuple, got)) == want
    assert top_k.top_inner_products(spark, stored.where("false"), stored).isEmpty()


def test_audit_finds_damaged_records(spark, tmp_path):
    # Made-up pages; one holds what looks like a record header after a blank line.
    pages = [(str(n), f"http://x/{n}", f"<p>{n}</p>" * (n * 40)) for n in range(40)]
    pages += [("quote", None, "a\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\nb"), ("none", "u", None)]
    damaged = [p for p in pages if p[0] != "11"] + [("new", "u", "x")]
    damaged[5] = (*damaged[5][:2], damaged[5][2].replace("5", "6", 1))
    schema = "record_id string, uri string, payload string"
    for name, rows in (("a", pages), ("b", damaged), ("same", pages[::-1])):
        warc.write_warc(spark.createDataFrame(rows, schema), str(tmp_path / name), 3)
    assert warc.fixity_records(spark, str(tmp_path / "a")).count() == len(pages)
    found = warc.audit_replicas(spark, str(tmp_path / "a"), str(tmp_path / "b")).collect()
    assert {(r.record_id, r.finding) for r in found} == {("5", "changed"), ("11", "missing"), ("new", "extra")}
    assert warc.audit_replicas(spark, str(tmp_path / "a"), str(tmp_path / "same")).isEmpty()


def test_audit_tells_records_with_the_same_id_apart(spark, tmp_path):
    # Made-up pages; several share an id, two are equal throughout, and some have no id.
    pages = [("a", "u", text) for text in ("one", "two", "three", "three")] + [(None, "u", "x"), (None, "u", "y"), ("b", "u", "z")]
    damaged = [("a", "u", text) for text in ("one", "tw0", "three")] + [(None, "u", "y"), (None, "u", "x"), ("b", "u", "z")]
    schema = "record_id string, uri string, payload string"
    for name, rows in (("a", pages), ("b", damaged), ("same", pages[::-1])):
        warc.write_warc(spark.createDataFrame(rows, schema), str(tmp_path / name), 2)
    found = warc.audit_replicas(spark, str(tmp_path / "a"), str(tmp_path / "b")).collect()
    assert sorted((r.record_id, r.finding) for r in found) == [("a", "changed"), ("a", "missing")]
    assert warc.audit_replicas(spark, str(tmp_path / "a"), str(tmp_path / "same")).isEmpty()


def test_audit_of_an_empty_archive(spark, tmp_path):
    schema = "record_id string, uri string, payload string"
    warc.write_warc(spark.createDataFrame([("a", "u", "x")], schema), str(tmp_path / "full"), 2)
    none = spark.createDataFrame([], "segment long, at long, length long, record_id string, digest string")
    assert warc.merkle_tree(none).isEmpty()
    assert warc.audit_replicas(spark, str(tmp_path / "full"), str(tmp_path / "full")).isEmpty()
