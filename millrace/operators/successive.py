"""Merge successive rows of a key into one row per run: incidents, sessions, stays.

Ordering all rows of a key in one window would put a key with a third of the data into one
task. Time is cut into blocks instead:

1. inside each (key, block) the rows are ordered and merged into runs;
2. only a block's first and last run can go on in a neighbouring block, so only these are
   ordered once more per key and merged across the borders. A key has at most two of them
   per block, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from millrace.functions.times import local_epoch_micros

SECOND = 1_000_000
# How parts of a run are put together again.
MERGED = {"sum": F.sum, "min": F.min, "max": F.max}


def merge_successive(rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], totals: Mapping[str, tuple[str, Column]],
                     same: Column | None = None, within: int | None = None, start: str = "started_at",
                     end: str = "ended_at", block: int = 3600) -> DataFrame:
    """One row per run of successive rows: keys, ``start``, ``end``, the ``totals`` and ``same``.

    ``order_cols`` begins with a time column without NULLs; the others settle ties. A run ends where
    ``same`` (not NULL) changes, and where more than ``within`` seconds lie between two rows; exactly
    that many still belong together. ``start`` and ``end`` are the times of its first and last row.
    ``totals`` names results and how they are made: ``sum``, ``min`` or ``max`` of a column. ``block``
    is the length of a time block in seconds: what a busy key has in one block should fit into one task.
    """
    time = order_cols[0]
    micros = local_epoch_micros(time) if isinstance(rows.schema[time].dataType, TimestampNTZType) else F.unix_micros(time)
    staged = rows.select(*keys, *order_cols, micros.alias("_from"), micros.alias("_to"), (F.lit(True) if same is None else same).alias("same"),
                         *[value.alias(name) for name, (_, value) in totals.items()])
    staged = staged.withColumn("_block", F.floor(F.col("_from") / F.lit(block * SECOND)))

    def numbered(df: DataFrame, window, apart: Column = F.lit(False)) -> DataFrame:
        """Runs counted from 1 within the window; where ``apart`` is true, a row starts a new one anyway."""
        breaks = apart | F.lag("same").over(window).isNull() | (F.lag("same").over(window) != F.col("same"))
        if within is not None:
            breaks = breaks | (F.col("_from") - F.lag("_to").over(window) > F.lit(within * SECOND))
        return df.withColumn("_new", breaks.cast("bigint")).withColumn("_run", F.sum("_new").over(window.rowsBetween(Window.unboundedPreceding, 0)))

    def merged(df: DataFrame, groups: Sequence[str], first: str, last: str) -> DataFrame:
        return df.groupBy(*keys, *groups, "_run").agg(
            F.min(first).alias(start), F.max(last).alias(end), F.min("_from").alias("_from"), F.max("_to").alias("_to"),
            F.min("same").alias("same"), *[MERGED[how](name).alias(name) for name, (how, _) in totals.items()])

    inside = numbered(staged, Window.partitionBy(*keys, "_block").orderBy(*order_cols))
    parts = merged(inside, ["_block"], time, time)
    at_border = (F.col("_run") == 1) | (F.col("_run") == F.max("_run").over(Window.partitionBy(*keys, "_block")))
    # runs inside a block are complete: each is a group of its own in the second round
    parts = parts.withColumn("_alone", F.when(~at_border, F.struct("_block", "_run"))).withColumnRenamed("_run", "_part")
    borders = Window.partitionBy(*keys, "_alone").orderBy("_block", "_part")
    across = numbered(parts, borders, apart=F.coalesce(F.lag("_block").over(borders) == F.col("_block"), F.lit(False)))
    return merged(across, ["_alone"], start, end).select(*keys, start, end, *totals, "same")
