"""A table with one row per key, into which a stream merges its micro-batches.

Rows lie in buckets by the hash of their key.  A micro-batch rewrites only the buckets it
touches, each as a new folder, and then commits the list of every bucket's newest folder.
Readers follow the last committed list, so they see one row per key without aggregating
anything, and never half a batch.  A batch that is replayed after a failure starts from the
commit before it and replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.sources.files import folder_names, hadoop_path, path_exists

BUCKETS = 64


class KeyedTable:
    """The table below ``path``: per ``key``, the row with the greatest ``version``.

    The number of buckets is fixed by the first commit.  Take as many as keep one bucket's rows
    within a task.  A bucket's replaced folder stays for one more batch, for readers and
    replays, and is then deleted by the object that wrote it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, version: str,
                 buckets: int = BUCKETS):
        self._spark, self._path, self._schema = spark, path, schema
        self._key, self._version, self._buckets = key, version, buckets
        self._made: set[str] = set()

    def _commit_before(self, batch: float) -> dict[int, int] | None:
        """Newest folder of each bucket in the last complete list older than ``batch``."""
        commits = f"{self._path}/commits"
        done = [int(n) for n in folder_names(self._spark, commits)
                if int(n) < batch and path_exists(self._spark, f"{commits}/{n}/_SUCCESS")]
        if not done:
            return None
        return {r.bucket: r.batch for r in self._spark.read.parquet(f"{commits}/{max(done)}").collect()}

    def _folder(self, bucket: int, batch: int) -> str:
        return f"{self._path}/rows/{batch}/bucket={bucket}"

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)

    def read(self) -> DataFrame:
        """The table as last committed."""
        newest = self._commit_before(float("inf")) or {}
        return self._read([self._folder(b, n) for b, n in newest.items() if n >= 0])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Take in the rows of a micro-batch; a row replaces the stored one only if its version is greater."""
        newest = self._commit_before(batch_id)
        if newest is None:
            newest = dict.fromkeys(range(self._buckets), -1)
        before = dict(newest)
        rows = batch.select(self._schema.names).persist()
        bucket = F.pmod(F.xxhash64(self._key), F.lit(len(newest))).cast("int")
        touched = [r.bucket for r in rows.select(bucket.alias("bucket")).distinct().collect()]
        if touched:
            stored = self._read([self._folder(b, newest[b]) for b in touched if newest[b] >= 0])
            rest = [c for c in self._schema.names if c not in (self._key, self._version)]
            merged = (rows.union(stored).withColumn("bucket", bucket).repartition(len(touched), "bucket")
                      .groupBy("bucket", self._key).agg(F.max(F.struct(self._version, *rest)).alias("row"))
                      .select("bucket", self._key, "row.*").select("bucket", *self._schema.names))
            target = f"{self._path}/rows/{batch_id}"
            merged.write.mode("overwrite").partitionBy("bucket").parquet(target)
            newest |= dict.fromkeys(touched, batch_id)
        rows.unpersist()
        (self._spark.createDataFrame(list(newest.items()), "bucket int, batch long").coalesce(1)
         .write.mode("overwrite").parquet(f"{self._path}/commits/{batch_id}"))
        self._made |= {self._folder(b, batch_id) for b in touched}
        self._clean(before, newest)

    def _clean(self, *lists: dict[int, int]) -> None:
        """Delete the folders this object wrote that none of the lists holds."""
        kept = {self._folder(*place) for newest in lists for place in newest.items()}
        for folder in self._made - kept:
            path, files = hadoop_path(self._spark, folder)
            files.delete(path, True)
        self._made &= kept
