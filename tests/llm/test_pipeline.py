"""The pipeline's stages on made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, verdict string, removed_lines string, key string"


def _prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(words))


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, "xx", s, len(t or ""), "v", "r", "k") for i, t, s in rows], SCHEMA)


@pytest.fixture
def docs(spark):
    long = _prose(1)
    return _frame(spark, [(1, long, "a"), (1, long, "a"), (2, long + " end", "a"), (3, _prose(3), None), (None, _prose(4), "b"),
                          (None, _prose(5), "b"), (7, None, "b"), (8, "", "b"), (9, " \n", "b"), (1, _prose(6), "a")])


def test_one_row_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    texts = [r.text for r in kept]
    assert len(texts) == 8 and sum((t or "").startswith(_prose(1)) for t in texts) == 1
    assert {_prose(3), _prose(4), _prose(5), _prose(6), None, "", " \n"} < set(texts)
    assert all((r.verdict, r.removed_lines, r.key) == ("v", "r", "k") for r in kept)


def test_languages_keep_other_columns(spark, docs):
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.verdict for r in kept.collect()} == {"v"}
    assert kept.where("text is null or trim(text) = ''").isEmpty()


def test_emptied_documents_go(spark):
    passage = _prose(1) + "\n" + _prose(2)
    docs = _frame(spark, [(1, passage, "a"), (2, passage, "a"), (3, _prose(3) + "\n" + passage, "a"), (None, _prose(4), "a"), (5, None, "a")])
    kept = {r.doc_id: r for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert {k: r.text for k, r in kept.items()} == {1: passage, 3: _prose(3), None: _prose(4)}
    assert kept[3].n_chars == len(_prose(3)) and kept[3].removed_lines == "r"


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_accept_an_empty_table(spark, docs, name, stage):
    assert stage(spark, docs.where("false"), "").isEmpty()


def test_mixing_and_packing_odd_rows(spark, docs):
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    # An empty text is packed as its end alone.
    assert packed.where(F.col("doc_id") == 8).count() == 1


def test_whole_run(spark):
    assert corpus_pipeline.run(spark, data_dir("sf0.001")).count() > 50
