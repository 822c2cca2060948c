"""Dashboard tables that are checked against the raw data before anyone reads them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import star
from staylens.plans.dashboard import kpi_cube
from staylens.plans.star_schema import Star, StoredStar
from staylens.plans.warehouse import store_star_schema
from staylens.session import new_run_folder
from staylens.sources.files import folder_names, path_exists


def published_version(spark: SparkSession, out: str) -> StoredStar | None:
    """The version of the tables below ``out`` that readers should use, None before the first.

    Its folder holds the star schema and, under ``kpi_cube``, the cube.
    """
    done = [n for n in folder_names(spark, f"{out}/published") if path_exists(spark, f"{out}/published/{n}/_SUCCESS")]
    if not done:
        return None
    return StoredStar(spark.read.parquet(f"{out}/published/{max(done)}").first().path)


def refresh_checked(spark: SparkSession, root: str, out: str, max_reject_share: float = 0.05) -> DataFrame:
    """Store a new version of every table, check it, and publish it if all checks hold.

    Publishing writes one small entry, so readers see all tables of a version or none, and
    keep the previous version if a check fails.  Returns the checks.
    """
    version = store_star_schema(spark, root, f"{out}/versions")
    kpi_cube(spark, version).write.parquet(f"{version}/kpi_cube")
    raw, stored = Star(spark, root).raw, Star(spark, version)
    stays = stored.clean.where("status = 'stayed'")
    lost = star.nights_without_inventory(stored.clean, raw.inventory)
    total = spark.read.parquet(f"{version}/kpi_cube").where("grain = 'total'")

    def amount(table: DataFrame, value) -> int:
        return table.agg(F.coalesce(value.cast("decimal(28,2)"), F.lit(0).cast("decimal(28,2)"))).first()[0]
    reservations, rejects = amount(raw.bookings, F.count_distinct("booking_id")), amount(stored.rejects, F.count("*"))
    daily = stored.daily.agg(F.sum("capacity").alias("capacity"), F.sum("occupied").alias("occupied")).first()
    checks = [
        ("reservations", reservations, amount(stored.clean, F.count("*")) + rejects),
        ("nights", amount(stays, F.sum("nights")), (daily.occupied or 0) + amount(lost, F.sum("rooms"))),
        ("revenue", amount(stored.clean, F.sum("realized_amount")), amount(total, F.sum("realized_revenue"))),
        ("capacity", daily.capacity or 0, amount(total, F.sum("available"))),
        ("rejects", int(reservations * round(max_reject_share * 1_000_000) // 1_000_000), rejects),
    ]
    rows = [(name, expected, found, found <= expected if name == "rejects" else found == expected)
            for name, expected, found in checks]
    published = all(passed for *_, passed in rows)
    if published:
        number = len(folder_names(spark, f"{out}/published"))
        spark.createDataFrame([(str(version),)], "path string").coalesce(1).write.parquet(
            f"{out}/published/{number:09}-{uuid.uuid4().hex[:8]}")
    texts = [(name, str(expected), str(found), passed, published) for name, expected, found, passed in rows]
    return spark.createDataFrame(texts, "check_name string, expected string, found string, passed boolean, published boolean").select(
        "check_name", F.col("expected").cast("decimal(28,2)"), F.col("found").cast("decimal(28,2)"), "passed", "published")


def checked_refresh(spark: SparkSession, root: str, max_reject_share: float = 0.05) -> DataFrame:
    """Rebuild the dashboard's tables in a fresh folder and report the checks."""
    return refresh_checked(spark, root, new_run_folder(spark, "checked"), max_reject_share)
