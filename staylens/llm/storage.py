"""Intermediate tables of one run, stored where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.session import new_run_folder


class RunTables:
    """Tables of one run in a fresh folder below ``spark.checkpoint.dir``.

    Storing a table cuts its lineage: a lost executor costs a reread, not the
    whole run.  ``drop`` removes a table this object has written, once nothing
    reads it any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = new_run_folder(spark, name)
        self._made: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        if name in self._made:
            raise ValueError(f"table {name} exists already in this run")
        path = f"{self._folder}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        self._made.remove(name)
        jvm = self._spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
