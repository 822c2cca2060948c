"""Normalization of free-typed labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Final booking statuses; provisional versions carry 'confirmed'.
FINAL_STATUSES = ("stayed", "cancelled", "no_show")
HOLDING_STATUSES = ("confirmed", "stayed", "no_show")


def blank_to_null(c: Column) -> Column:
    """Trim spaces and turn empty text into NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def status_label(c: Column) -> Column:
    """Booking status: trimmed, lower case, spaces and hyphens as underscores,
    and the American 'canceled' spelled 'cancelled'."""
    s = F.translate(F.lower(F.trim(c)), " -", "__")
    return F.when(s == "canceled", F.lit("cancelled")).otherwise(s)


def channel_label(c: Column) -> Column:
    return F.lower(F.trim(c))


def room_label(c: Column) -> Column:
    return F.upper(F.trim(c))


def capitalized(c: Column) -> Column:
    """Trimmed text with its first letter upper case and the rest lower case."""
    t = F.trim(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def standardize_labels(c: Column, mapping: Mapping[str, str] | None = None) -> Column:
    """Trim, turn blanks into NULL and map variants regardless of case.

    Keys of ``mapping`` are compared after trimming and lower-casing; labels
    not in the mapping pass through trimmed.
    """
    t = blank_to_null(c)
    if not mapping:
        return t
    low = F.lower(t)
    expr = None
    for src, dst in mapping.items():
        cond = low == F.lit(src.strip().lower())
        expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
    return expr.otherwise(t)


def day_type_label(c: Column) -> Column:
    """Day type trimmed and lower case, with 'weekeday' corrected to 'weekday'."""
    s = F.lower(F.trim(c))
    return F.when(s == "weekeday", F.lit("weekday")).otherwise(s)
