"""Streaming ingestion of the booking change log.

The change log is read as a stream of Parquet files.  Stateful operators keep
their state in the query's checkpoint, so a stopped job resumes where it
left off.  Current bookings are merged into a table with one row per booking.
Counts go to a folder ``batch_id=N`` for each micro-batch.  Both replace what a
failed batch had written when it is replayed, so a restart neither loses nor
doubles rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staylens import schemas
from staylens.functions.dates import utc_date
from staylens.functions.labels import channel_label, room_label, status_label
from staylens.sources.files import hadoop_path, path_exists
from staylens.streaming.keyed_table import KeyedTable

STATE_COLUMNS = ["property_id", "room_id", "guest_id", "booking_date", "check_in_date",
                 "check_out_date", "channel", "status", "rating", "booked_amount",
                 "realized_amount", "updated_at"]


def table_source(spark: SparkSession, root: str, table: str) -> tuple[str, str | None]:
    """Where to stream ``table`` of the data folder ``root`` from.

    A table stored as a folder of Parquet parts (as Spark writes it) is
    streamed from that folder, so new part files are picked up as they land;
    a table stored as one file is streamed from ``root`` filtered to it.
    """
    path = f"{root.rstrip('/')}/{table}.parquet"
    p, fs = hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path, None
    return root, f"{table}.parquet"


def read_booking_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The booking change log under ``path`` as a stream, with its schema."""
    reader = spark.readStream.schema(schemas.BOOKINGS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def normalize_labels(stream: DataFrame) -> DataFrame:
    """Normalize whichever of status, channel and room_id the stream carries."""
    rules = {"status": status_label, "channel": channel_label, "room_id": room_label}
    for col, rule in rules.items():
        if col in stream.columns:
            stream = stream.withColumn(col, rule(F.col(col)))
    return stream


def daily_status_changes(stream: DataFrame) -> DataFrame:
    """Running count of distinct versions per UTC day, channel and status.

    Copies of a version are dropped across micro-batches.  There is no
    watermark: files need not arrive in the order of ``updated_at``, and a
    version that comes late must still count.  The state therefore keeps every
    version's key, on disk where the session uses the RocksDB state store.
    """
    s = normalize_labels(stream.select("booking_id", "updated_at", "channel", "status"))
    return (s.dropDuplicates(["booking_id", "updated_at"])
             .groupBy(F.window("updated_at", "1 day").alias("w"), "channel", "status")
             .agg(F.count("*").alias("changes"))
             .select(F.col("w.start").alias("window_start"), "channel", "status", "changes"))


HISTORY = "array<struct<updated_at: timestamp, status: string, property_id: long, check_out_date: date>>"


def histories(stream: DataFrame) -> DataFrame:
    """All versions of every booking seen so far, in order; copies count once.

    The state holds every version, because one that comes late can change what followed from
    those around it.
    """
    version = F.struct("updated_at", "status", "property_id", "check_out_date")
    return (normalize_labels(stream.select("booking_id", "updated_at", "status", "property_id", "check_out_date"))
            .groupBy("booking_id").agg(F.array_sort(F.collect_set(version)).alias("versions"))
            .select("booking_id", F.size("versions").alias("known"), "versions"))


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """The table of booking histories; the longest one of a booking is the newest."""
    schema = T.StructType.fromDDL(f"booking_id string, known int, versions {HISTORY}")
    return KeyedTable(spark, path, schema, "booking_id", "known")


def batch_folder_sink(table_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to ``batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
    return write


def run_to_end(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "update") -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the
    source allows, then stop.  Rerunning with the same checkpoint resumes."""
    q = (df.writeStream.outputMode(output_mode)
           .foreachBatch(sink)
           .option("checkpointLocation", checkpoint)
           .trigger(availableNow=True)
           .start())
    q.awaitTermination()
    return q


def _batches(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """Every stored micro-batch; none when the stream had no input at all."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table_path)


def state_schema() -> T.StructType:
    fields = {f.name: f for f in schemas.BOOKINGS.fields}
    return T.StructType([fields["booking_id"]] + [fields[c] for c in STATE_COLUMNS])


def current_state(spark: SparkSession, path: str) -> KeyedTable:
    """The table of current bookings: per booking, the normalized latest version seen."""
    return KeyedTable(spark, path, state_schema(), "booking_id", "updated_at")


def read_daily_changes(spark: SparkSession, table_path: str) -> DataFrame:
    """Final counts per day, channel and status: the row of the latest batch
    that updated each group."""
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("channel", T.StringType()),
                           T.StructField("status", T.StringType()),
                           T.StructField("changes", T.LongType())])
    rows = _batches(spark, table_path, schema)
    last = (rows.groupBy("window_start", "channel", "status")
                .agg(F.max_by("changes", "batch_id").alias("changes")))
    return last.select(utc_date(F.col("window_start")).alias("day"), "channel", "status",
                       "changes")
