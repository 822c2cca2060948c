"""Scans of the raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens import schemas

CORRUPT = "_corrupt_record"


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``table`` below ``root`` with its declared schema.

    Parquet tables are stored as ``{root}/{table}.parquet``; CSV tables as
    ``{root}/{table}.csv`` (a file or a folder of parts) and go through
    :func:`read_csv_checked`.
    """
    schema = schema or schemas.RAW_TABLES[table]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(f"{root}/{table}.parquet")
    if fmt == "csv":
        return read_csv_checked(spark, f"{root}/{table}.csv", schema)
    raise ValueError(f"unsupported format {fmt!r}")


def _scan_csv(spark: SparkSession, path: str, schema: T.StructType,
              renames: dict[str, str] | None, mode: str) -> DataFrame:
    """CSV scan under the schema's names; every file must have the first file's header."""
    renames = renames or {}
    header = spark.read.text(path).limit(1).collect()
    if not header:
        raise ValueError(f"{path} is empty")
    typed = header[0][0].split(",")
    names = [renames.get(n.strip(), n.strip()) for n in typed]
    expected = schema.fieldNames()
    if names != expected:
        raise ValueError(f"{path}: header {names} does not match {expected}")
    source = T.StructType([T.StructField(n, f.dataType) for n, f in zip(typed, schema.fields)])
    if mode == "PERMISSIVE":
        source, expected = source.add(CORRUPT, T.StringType()), [*expected, CORRUPT]
    # Without column pruning every field is parsed, also in a job that needs only a few,
    # so a line is malformed in all jobs or in none.
    return (spark.read.schema(source)
            .option("header", True)
            .option("enforceSchema", False)
            .option("columnPruning", False)
            .option("mode", mode)
            .option("columnNameOfCorruptRecord", CORRUPT)
            .csv(path).toDF(*expected))


def read_csv_checked(spark: SparkSession, path: str, schema: T.StructType,
                     renames: dict[str, str] | None = None) -> DataFrame:
    """Typed CSV scan of the well-formed lines, with checked headers.

    The header must name the schema's columns in order (after ``renames`` maps
    source names such as ``week no`` to column names).  In a folder of parts, one
    with another header fails the read.  Lines that do not fit the schema are
    left out; :func:`quarantine_malformed` stores them.
    """
    return _scan_csv(spark, path, schema, renames, "DROPMALFORMED")


def quarantine_malformed(spark: SparkSession, path: str, schema: T.StructType, target: str,
                         renames: dict[str, str] | None = None) -> DataFrame:
    """Add the lines that do not fit the schema to the Parquet table ``target``.

    Returns that table: the schema's first column, where it could be read, and
    ``line``, the text as received.
    """
    key = schema.fieldNames()[0]
    (_scan_csv(spark, path, schema, renames, "PERMISSIVE")
     .where(F.col(CORRUPT).isNotNull()).select(key, F.col(CORRUPT).alias("line"))
     .write.mode("append").parquet(target))
    return spark.read.parquet(target)


class RawTables:
    """The raw extracts of one data folder, each scanned with its schema on
    first use, so a job lists only the files of the tables it reads."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self._spark, self._root, self._fmt = spark, root, fmt
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._root, name, self._fmt)
        return self._tables[name]

    hotels = property(lambda self: self.table("hotels"))
    room_types = property(lambda self: self.table("room_types"))
    channels = property(lambda self: self.table("channels"))
    calendar_days = property(lambda self: self.table("calendar_days"))
    rate_cards = property(lambda self: self.table("rate_cards"))
    inventory = property(lambda self: self.table("inventory"))
    bookings = property(lambda self: self.table("bookings"))


def load_raw(spark: SparkSession, root: str, fmt: str = "parquet") -> RawTables:
    """The raw tables below ``root``, scanned lazily."""
    return RawTables(spark, root, fmt)

