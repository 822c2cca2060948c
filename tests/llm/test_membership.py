"""The filter ahead of joins: loses no row it must keep, and drops most others."""

from staylens.llm.membership import perhaps_among


def test_keeps_every_listed_key_and_few_others(spark):
    rows = spark.range(-20000, 20000).selectExpr("id AS doc", "'x' AS bitmap")
    keys = spark.range(-20000, 20000, 7).selectExpr("id AS doc")
    found = {r.doc for r in perhaps_among(rows, keys, "doc").collect()}
    wanted = set(range(-20000, 20000, 7))
    assert wanted <= found
    assert len(found - wanted) < 40


def test_null_keys_and_empty_key_tables_match_nothing(spark):
    rows = spark.createDataFrame([(None,), (1,), (1,), (2,)], "doc long")
    keys = spark.createDataFrame([(None,), (1,), (1,)], "doc long")
    assert [r.doc for r in perhaps_among(rows, keys, "doc").collect()] == [1, 1]
    assert perhaps_among(rows, keys.limit(0), "doc").collect() == []
