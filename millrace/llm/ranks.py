"""Each row's place in its group, also where one group holds much of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

PARTITION_BITS = 33  # monotonically_increasing_id holds the partition above these bits, the row below


def group_key(value: Column) -> Column:
    """A text that is never null, equal for equal values only, and sorts like the value's text with null first."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` (from 0) in the ``group`` by ``order``, and the group's ``size``.

    The table is sorted over all tasks at once, so that a large group lies in many partitions; what
    lies ahead of each is summed up over partitions, not rows. ``group`` must not be null, and
    ``order`` should leave no ties but equal rows. The sorted rows are checkpointed, because a
    second sort could cut the ranges elsewhere.
    """
    placed = (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
              .withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", PARTITION_BITS)).checkpoint())
    runs = placed.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    of_group = Window.partitionBy(group)
    ahead = F.sum("_rows").over(of_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(group, "_part", (F.coalesce(ahead, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(of_group).alias("size"))
    return placed.join(runs, [group, "_part"]).withColumn("rank", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")
