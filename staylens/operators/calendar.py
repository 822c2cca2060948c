"""Date dimension: parse the spreadsheet calendar or generate one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import dates
from staylens.functions.labels import day_type_label

# Day labels are typed as two-digit day, English month abbreviation and
# two-digit year (2000 plus it), e.g. 01-May-24.
DAY_TEXT_FORMAT = "dd-MMM-yy"


def parse_calendar(raw: DataFrame) -> DataFrame:
    """Typed calendar from the text one.

    A day that does not exist (31 June) keeps its row with a NULL date so it
    can be reported; its month and week starts are NULL too, while the week
    number is read from the label.
    """
    d = F.try_to_date(F.trim("day_text"), DAY_TEXT_FORMAT)
    return raw.select(
        "day_text",
        d.alias("date"),
        dates.month_start(d).alias("month_start"),
        F.regexp_extract("week_text", r"(\d+)", 1).try_cast("int").alias("week_no"),
        dates.week_start(d).alias("week_start"),
        day_type_label(F.col("day_type")).alias("day_type"),
    )


def calendar_columns(d, prefix: str = "", weekend_days: tuple[int, ...] = (1, 7)) -> list:
    """Calendar attributes of a date column, named as in the date dimension."""
    return [
        dates.month_start(d).alias(prefix + "month_start"),
        F.date_format(d, "MMM yy").alias(prefix + "month_label"),
        dates.week_no(d).alias(prefix + "week_no"),
        dates.week_start(d).alias(prefix + "week_start"),
        dates.day_type(d, weekend_days).alias(prefix + "day_type"),
    ]


def build_calendar(spark: SparkSession, start: dt.date | str, end: dt.date | str,
                   weekend_days: tuple[int, ...] = (1, 7)) -> DataFrame:
    """A calendar row for every day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end))))).alias("date"))
    return days.select("date", *calendar_columns(F.col("date"), weekend_days=weekend_days))


def with_calendar(df: DataFrame, date_col: str, prefix: str = "") -> DataFrame:
    """Add calendar attributes of ``date_col`` as columns.

    Equivalent to joining a generated calendar on that date, but computed in
    place, so the plan needs no join.
    """
    return df.select("*", *calendar_columns(F.col(date_col), prefix))
