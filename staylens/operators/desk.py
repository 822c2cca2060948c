"""Reservations typed into CSV files at front desks, with malformed lines told apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.calendar import DAY_TEXT_FORMAT
from staylens.operators.joins import spread_join

DESK_COLUMNS = {"booking_id": "string", "property_id": "bigint", "room_id": "string",
                "check_in_date": "date", "check_out_date": "date", "status": "string", "rating": "int",
                "booked_amount": "decimal(18,2)", "guest_note": "string"}

# What a value of each type looks like; strings may hold anything.
_PATTERNS = {"bigint": r"^[+-]?\d+$", "int": r"^[+-]?\d+$", "decimal(18,2)": r"^[+-]?\d+(\.\d{1,2})?$",
             "date": r"^\d{2}-[A-Z][a-z]{2}-\d{2}$"}
# Stands for a separating comma while a line is split; no text holds it.
_SEPARATOR = "\u0000"


def csv_fields(line: Column) -> Column:
    """The trimmed fields of a CSV line, whose double quotes must be closed.

    Of the pieces between quotes every second one lies inside a quoted field, so the
    commas of the others are the ones that separate.
    """
    pieces = F.transform(F.split(line, '"', -1), lambda piece, i: F.when(
        i % 2 == 0, F.replace(piece, F.lit(","), F.lit(_SEPARATOR))).otherwise(piece))

    def value(field: Column) -> Column:
        field = F.trim(field)
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
        return F.when(quoted, F.trim(inner)).otherwise(field)
    return F.transform(F.split(F.array_join(pieces, '"'), _SEPARATOR, -1), value)


def _typed(value: Column, kind: str) -> Column:
    """``value`` as ``kind``, null if it is not one."""
    if kind == "string":
        return value
    parsed = F.try_to_date(value, DAY_TEXT_FORMAT) if kind == "date" else value.try_cast(kind)
    return F.when(value.rlike(_PATTERNS[kind]), parsed)


def parse_desk_lines(lines: DataFrame) -> DataFrame:
    """One row per line after each file's header, typed, with ``line`` and ``reason``.

    ``lines`` has ``file_name, line_no, line``; copies count once.  The header, line 1,
    says which field is which column, in any order and case.  A malformed line has nulls
    in all columns and the first reason that applies: ``no_header``, ``open_quote``,
    ``field_count`` or ``bad_value``.
    """
    lines = lines.groupBy("file_name", "line_no").agg(F.coalesce(F.min("line"), F.lit("")).alias("line"))
    headers = (lines.where("line_no = 1")
               .select("file_name", F.transform(csv_fields(F.col("line")), F.lower).alias("names"))
               .where(F.forall(F.array(*map(F.lit, DESK_COLUMNS)), lambda c: F.array_contains("names", c))))
    rows = spread_join(lines.where("line_no > 1"), headers, "file_name", "line_no").withColumn(
        "fields", csv_fields(F.col("line")))
    raw = {name: F.nullif(F.get("fields", F.array_position("names", name).cast("int") - 1), F.lit(""))
           for name in DESK_COLUMNS}
    rows = rows.select("*", F.struct(*(v.alias(name) for name, v in raw.items())).alias("raw"))
    rows = rows.select("*", F.struct(*(_typed(F.col("raw")[name], kind).alias(name)
                                       for name, kind in DESK_COLUMNS.items())).alias("typed"))
    bad = F.lit(False)
    for name in DESK_COLUMNS:
        bad = bad | (F.col("raw")[name].isNotNull() & F.col("typed")[name].isNull())
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    reason = (F.when(F.col("names").isNull(), "no_header").when(quotes % 2 == 1, "open_quote")
              .when(F.size("fields") != F.size("names"), "field_count").when(bad, "bad_value"))
    return (rows.withColumn("reason", reason)
            .select("file_name", "line_no",
                    *(F.when(F.col("reason").isNull(), F.col("typed")[name]).alias(name) for name in DESK_COLUMNS),
                    "reason", "line"))
