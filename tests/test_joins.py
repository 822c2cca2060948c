"""Joins on a key that holds most of the rows."""

from pyspark.sql import functions as F

from staylens.operators.joins import spread_join


def test_hot_key_is_joined_in_several_tasks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = spark.range(4000).selectExpr("7 as key", "cast(id as string) as row")
        more = spark.createDataFrame([(9, "x"), (None, "y")], "key int, row string")
        dim = spark.createDataFrame([(7, "flagship"), (8, "other")], "key int, name string")
        joined = spread_join(rows.union(more), dim, "key", "row")
        tasks = joined.where("name = 'flagship'").groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in tasks) == 4000
        assert len(tasks) > 4
        assert joined.where("name is null").count() == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
