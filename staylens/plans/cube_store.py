"""The KPI cube of a growing change log: new booking versions refresh only the months they touch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import dates
from staylens.operators import cleaning, cube, star
from staylens.plans.dashboard import booking_figures
from staylens.plans.star_schema import MONTH, Star
from staylens.session import new_run_folder
from staylens.sources.files import path_exists
from staylens.sources.sinks import write_curated

# Stored tables and the column that is filled in each of their rows.
KEYS = {"versions": "booking_id", "bookings": "property_id", "nights": "property_id"}


def _months(day_from: Column, day_to: Column) -> Column:
    return F.sequence(dates.month_start(day_from), dates.month_start(day_to), F.expr("interval 1 month"))


def _touched(booking: Column) -> Column:
    """Months whose figures a clean booking enters: that of check-in and, after a stay, those of its nights."""
    nights = _months(booking["check_in_date"], F.date_sub(booking["check_out_date"], 1))
    return F.when(booking["status"] == "stayed", nights).otherwise(F.array(dates.month_start(booking["check_in_date"])))


class CubeStore:
    """Stored months of the cube below ``path``, and the bookings behind them.

    ``versions`` holds the latest known version of every reservation, valid or not, by
    check-in month.  ``bookings`` and ``nights`` hold each property's sums by month.  The
    cube itself is small and is put together from these sums whenever it is read.
    """

    def __init__(self, spark: SparkSession, root: str, path: str):
        self._spark, self._path = spark, path
        self._star = Star(spark, root)
        self._loaded = path_exists(spark, f"{path}/versions")

    def _read(self, table: str) -> DataFrame:
        # A row without a key only keeps an emptied month in place.
        return self._spark.read.parquet(f"{self._path}/{table}").where(F.col(KEYS[table]).isNotNull())

    def _replace(self, df: DataFrame, table: str, months: list[dt.date]) -> None:
        """Replace exactly these months of a table; all others keep their files.

        The rows are stored elsewhere first, because they may come from the files they replace.
        Each month is divided by key, so that several tasks share the rows of a large one.
        """
        scratch = f"{new_run_folder(self._spark, 'cube_months')}/{table}"
        df.write.parquet(scratch)
        places = self._spark.createDataFrame([(m,) for m in months], f"{MONTH} date")
        write_curated(self._spark.read.parquet(scratch).unionByName(places, allowMissingColumns=True),
                      f"{self._path}/{table}", [MONTH], [KEYS[table]])

    def load(self, rows: DataFrame) -> list[dt.date]:
        """Take in rows of the change log and return the months computed anew.

        Versions that are not newer than the known one change nothing, so rows may come
        late or twice.  The first load into an empty folder computes every month of bookings and inventory.
        """
        raw = self._star.raw
        checked = cleaning.validate_bookings(cleaning.latest_versions(rows), raw.hotels, raw.room_types, raw.channels)
        new = checked.select(*cleaning.CLEAN_COLUMNS, (F.size("reasons") == 0).alias("valid"),
                             dates.month_start(F.col("check_in_date")).alias(MONTH))
        known = self._read("versions") if self._loaded else self._spark.createDataFrame([], new.schema)
        changes = f"{new_run_folder(self._spark, 'cube_changes')}/changes"
        before = known.select("booking_id", F.struct(*new.columns).alias("before"))
        (new.select("booking_id", F.struct(*new.columns).alias("after")).join(before, "booking_id", "left")
         .where("before is null or after.updated_at > before.updated_at").write.parquet(changes))
        changes = self._spark.read.parquet(changes)

        def distinct(table: DataFrame, *arrays: Column) -> list[dt.date]:
            found = table.select(F.explode(F.flatten(F.array(*arrays))).alias("m")).where("m is not null").distinct()
            return sorted(r.m for r in found.collect())

        moved = distinct(changes, F.array(f"before.{MONTH}", f"after.{MONTH}"))
        sides = [F.when(F.col(f"{side}.valid"), _touched(F.col(side))) for side in ("before", "after")]
        touched = distinct(changes, *(F.coalesce(s, F.array().cast("array<date>")) for s in sides))
        if moved:
            stay = known.where(F.col(MONTH).isin(moved)).join(changes, "booking_id", "left_anti")
            self._replace(stay.unionByName(changes.select("after.*")), "versions", moved)
        if not self._loaded:
            stock = distinct(raw.inventory, F.array(dates.month_start(F.col("stay_date"))))
            touched = sorted({*touched, *stock})
            self._loaded = bool(moved)
        if touched:
            self._compute(touched)
        return touched

    def _compute(self, months: list[dt.date]) -> None:
        """Sum up the listed months from the stored bookings that enter them."""
        s = self._star
        # A stay of up to a year may have begun in an earlier month.
        first = F.add_months(F.lit(months[0]), -12)
        clean = self._read("versions").where("valid").where(F.col(MONTH).between(first, F.lit(months[-1])))
        arrivals = star.with_channels(clean.where(F.col(MONTH).isin(months)), s.raw.channels)
        self._replace(booking_figures(arrivals).withColumn(MONTH, F.col("month_start")), "bookings", months)
        listed = F.array(*map(F.lit, months))
        stays = clean.where(F.arrays_overlap(_months(F.col("check_in_date"), F.date_sub("check_out_date", 1)), listed))
        stock = s.raw.inventory.where(dates.month_start(F.col("stay_date")).isin(months))
        s.daily = star.daily_performance(stays, stock)
        self._replace(s.daily_by_property_month().withColumn(MONTH, F.col("month_start")), "nights", months)

    def cube(self) -> DataFrame:
        """The whole cube from the stored months."""
        b, n = (self._star.with_hotel(self._read(t).drop(MONTH), "city", "category") for t in ("bookings", "nights"))
        return cube.kpi_cube(b, n).select(*cube.CUBE_COLUMNS)


def kpi_cube_incremental(spark: SparkSession, root: str, since: str = "2024-12-01") -> DataFrame:
    """Build the cube from the versions written before ``since`` (UTC), then refresh it with the rest.

    ``refreshed`` tells for months, alone or by city, whether the later versions touched them.
    """
    store = CubeStore(spark, root, new_run_folder(spark, "cube_store"))
    versions = Star(spark, root).raw.bookings
    later = F.unix_micros("updated_at") >= F.unix_date(F.lit(since).cast("date")).cast("long") * 86_400_000_000
    store.load(versions.where(~later))
    touched = store.load(versions.where(later))
    monthly = F.col("grain").isin("month", "city_month")
    found = F.col("month_start").isin(touched) if touched else F.lit(False)
    return store.cube().withColumn("refreshed", F.when(monthly, F.coalesce(found, F.lit(False))))
