"""Tables kept as a log of changed rows: nothing stored is ever rewritten, so no crash can lose a row.

Each batch appends the new rows of the keys that it changed, with its number. The table is the latest row of
each key. Every so many batches this is written out as a snapshot, and later changes go to a new
folder, so the table is always read from one snapshot and the few batches after it:

    changes--1/  changes-49/  changes-99/  snapshot-49/  snapshot-99/

A batch that is repeated after a failure appends the same rows again, which changes nothing; a snapshot
counts only once it is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sinks.files import folder_names, path_exists

BATCH_COL = "_batch_id"
# Batches between two snapshots.
SNAPSHOT_EVERY = 50


def newest_snapshot(spark: SparkSession, log_path: str) -> int:
    """The last batch that a complete snapshot covers; -1 without one."""
    done = [int(name.split("-")[1]) for name in folder_names(spark, log_path) if name.startswith("snapshot-")
            and path_exists(spark, f"{log_path}/{name}/_SUCCESS")]
    return max(done, default=-1)


def append_changes(batch: DataFrame, log_path: str, keys: Sequence[str], batch_id: int, snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Store a batch's rows, at most one per key, as the latest of their keys."""
    spark = batch.sparkSession
    base = newest_snapshot(spark, log_path)
    batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{log_path}/changes-{base}")
    if batch_id - base >= snapshot_every:
        latest_changes(spark, log_path, keys).write.mode("overwrite").parquet(f"{log_path}/snapshot-{batch_id}")


def latest_changes(spark: SparkSession, log_path: str, keys: Sequence[str]) -> DataFrame:
    """For each key its latest row and the batch that wrote it."""
    base = newest_snapshot(spark, log_path)
    parts = [f"{log_path}/{name}" for name in (f"snapshot-{base}", f"changes-{base}") if path_exists(spark, f"{log_path}/{name}")]
    log = spark.read.parquet(*parts)
    values = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_s"))
    return latest.select(*keys, *[F.col("_s")[v].alias(v) for v in values])


def latest_state(spark: SparkSession, log_path: str, keys: Sequence[str]) -> DataFrame:
    """The table as it is: for each key its latest row."""
    return latest_changes(spark, log_path, keys).drop(BATCH_COL)
