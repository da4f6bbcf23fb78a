"""Outputs of micro-batches as versions of a table, and count windows over a stream.

A batch writes its output as version ``b`` of a table with a dynamic partition overwrite, so a
batch that is retried after a failure replaces its own earlier attempt.

Count windows number the rows of all keys together, which no keyed state can do. Their batches run
as ordinary jobs (``foreachBatch``) with the skew-safe operator, and hand on the few rows of the
unfinished group. Only the last two versions of these are kept: a retried batch needs the
one before its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.running import keyed_running_total
from millrace.sinks.files import keep_schema, path_exists
from millrace.streaming.runner import drain

VERSION_COL = "_version"


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as version ``batch_id``, replacing an earlier attempt of the same batch."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (df.withColumn(VERSION_COL, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").partitionBy(VERSION_COL).parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    keep_schema(df, path, VERSION_COL)


def hand_on(df: DataFrame, path: str, batch_id: int) -> None:
    """Keep ``df`` for the next batch, in place of what the last batch but one left."""
    write_version(df.withColumn("_batch", F.lit(batch_id).cast("bigint")), path, batch_id % 2)


def handed_on(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """What the newest batch before ``batch_id`` handed on (empty when none)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    kept = spark.read.parquet(path).drop(VERSION_COL).where(F.col("_batch") < F.lit(batch_id))
    return kept.where(F.col("_batch") == F.lit(kept.agg(F.max("_batch")).first()[0])).drop("_batch")


def read_all_versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(VERSION_COL)


def count_window_batches(stream: DataFrame, order_col: str, value: str, size: int, output: str, state: str,
                         checkpoint: str, row_types: str) -> None:
    """Sums over consecutive groups of ``size`` rows in arrival order, carried across micro-batches.

    Each state version holds the rows of the unfinished last group (fewer than
    ``size``) and one marker row whose ``_pos`` is the number of rows seen so far.
    A batch numbers its rows after those, emits the groups that became complete and
    keeps the new tail. ``row_types`` is the DDL of (order_col, value).
    """
    state_schema = f"{row_types}, _pos bigint, _marker boolean"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select(order_col, value).persist()
        prev = handed_on(spark, state, batch_id, state_schema)
        seen = prev.where("_marker").agg(F.max("_pos")).first()[0] or 0
        tail = prev.where(~F.col("_marker")).drop("_marker")
        fresh = keyed_running_total(batch, [], [order_col], None, out="_pos")
        rows = tail.unionByName(fresh.withColumn("_pos", F.col("_pos") + F.lit(seen)))
        group = ((F.col("_pos") - 1) / F.lit(size)).cast("bigint")
        agg = rows.groupBy(group.alias("group_no")).agg(
            F.min_by(order_col, "_pos").alias(f"first_{order_col}"),
            F.max_by(order_col, "_pos").alias(f"last_{order_col}"),
            F.sum(value).alias("total"), F.count(F.lit(1)).alias("_rows"))
        write_version(agg.where(F.col("_rows") == F.lit(size)).drop("_rows"), output, batch_id)
        total_rows = seen + batch.count()
        done = (total_rows // size) * size
        marker = spark.createDataFrame([(None, None, total_rows, True)], state_schema)
        new_state = rows.where(F.col("_pos") > F.lit(done)).withColumn("_marker", F.lit(False)).unionByName(marker)
        hand_on(new_state, state, batch_id)
        batch.unpersist()

    drain(stream.writeStream.foreachBatch(process), checkpoint)
