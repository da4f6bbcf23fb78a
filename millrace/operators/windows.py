"""Time windows and count windows.

Time windows are Spark's ``window`` grouping: epoch-aligned, half-open
``[start, start + size)``, silent when empty. A sliding window of size ``s`` and
slide ``d`` puts each row in ``s / d`` windows. All of them aggregate in parallel with
a partial (map-side) aggregate before the shuffle, so a busy window or key costs one
row per task, not one row per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.running import keyed_running_total


def window_aggregate(df: DataFrame, time_col: str, size: str, aggs: Sequence[Column],
                     slide: str | None = None, keys: Sequence[str | Column] = ()) -> DataFrame:
    """Group by a time window (and keys); columns window_start, window_end, keys..., aggs..."""
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    grouped = df.groupBy(win.alias("w"), *key_cols).agg(*aggs)
    rest = [c for c in grouped.columns if c != "w"]
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *rest)


def window_sum(df: DataFrame, time_col: str, value_col: str, size: str, slide: str | None = None,
               keys: Sequence[str | Column] = (), out: str = "total") -> DataFrame:
    """Sum of ``value_col`` per window (NULL when every value in the window is NULL)."""
    return window_aggregate(df, time_col, size, [F.sum(value_col).alias(out)], slide, keys)


def window_count(df: DataFrame, time_col: str, size: str, slide: str | None = None,
                 keys: Sequence[str | Column] = (), out: str = "count") -> DataFrame:
    """Number of rows per window."""
    return window_aggregate(df, time_col, size, [F.count(F.lit(1)).alias(out)], slide, keys)


def count_window_sum(df: DataFrame, order_col: str, value_col: str, size: int,
                     id_col: str | None = None) -> DataFrame:
    """Sums over consecutive groups of ``size`` rows in ``order_col`` order; incomplete tail dropped.

    Rows are numbered across the whole table without a single-task window: the
    order column is cut into quantile blocks, blocks are counted, and the block
    counts are prefix-summed (see ``keyed_running_total``). Groups are then an
    ordinary aggregate on ``(position - 1) div size``.
    Columns: group_no, first_<id>, last_<id>, total.
    """
    id_col = id_col or order_col
    numbered = keyed_running_total(df, [], [order_col], None, out="_pos")
    grouped = numbered.groupBy(((F.col("_pos") - 1) / F.lit(size)).cast("bigint").alias("group_no")).agg(
        F.min_by(id_col, "_pos").alias(f"first_{id_col}"),
        F.max_by(id_col, "_pos").alias(f"last_{id_col}"),
        F.sum(value_col).alias("total"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return grouped.where(F.col("_rows") == F.lit(size)).drop("_rows")
