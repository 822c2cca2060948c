"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every task.  Narrow
# dimensions of this many rows stay within a few tens of megabytes.
MAX_BROADCAST_ROWS = 100_000


# Parts into which the rows of one key are split for a join.
SPREAD = 32


def spread_join(df: DataFrame, dim: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join of ``df`` to ``dim``, a table with unique keys, with hot keys split.

    Each row of ``dim`` is repeated once for each of ``SPREAD`` parts, and a row of
    ``df`` belongs to a part by the hash of ``spread_by``.  If the planner shuffles
    the join, the rows of one key (a flagship property holds a tenth of all
    bookings) go to several tasks, and a later aggregation by ``key`` cannot reuse
    that partitioning, so it sums up in each task before its own shuffle.
    """
    parts = dim.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    part = F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("int")
    return df.withColumn("_part", part).join(parts, [key, "_part"], "left").drop("_part")


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast if it holds at most ``max_rows`` rows.

    The size is checked by counting at most ``max_rows + 1`` rows, a small
    job over a dimension table.  Beyond the bound the join is left to the
    planner, which shuffles both sides.  Low-cardinality dimensions (room
    types, channels, dates) must not be shuffle-joined: every booking would
    land in one of a handful of partitions.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim
