"""Run streaming queries and read their results back.

Queries here use a checkpoint under the shared working folder, so a stopped query
resumes where it left off. ``drain`` processes everything available and stops
(``availableNow``), which is how a scheduled run or a test drives a stream.

Update-mode aggregations write every micro-batch's changed rows, tagged with the
batch id, to a change log; the current state is the latest row per key, read from the last
snapshot and the batches after it. A retried batch writes identical rows again, so the final
state is unaffected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.sinks.changes import SNAPSHOT_EVERY, append_changes, latest_state


def drain(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start the query on everything available now, wait for it to finish, and return it.

    A query that starts without a checkpoint fixes its number of state partitions for good: the
    session's ``spark.sql.shuffle.partitions``. Set that for the size the state will grow to,
    not for the cluster of the first run; each partition costs one state commit per micro-batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def change_log_writer(updates: DataFrame, log_path: str, keys: Sequence[str], snapshot_every: int = SNAPSHOT_EVERY) -> DataStreamWriter:
    """Writer that appends each micro-batch of an update-mode aggregate to the change log at ``log_path``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, log_path, keys, batch_id, snapshot_every)

    return updates.writeStream.outputMode("update").foreachBatch(write_batch)


def run_update_aggregate(updates: DataFrame, keys: Sequence[str], log_path: str, checkpoint: str) -> DataFrame:
    """Run an update-mode aggregate to completion and return its current state."""
    drain(change_log_writer(updates, log_path, keys), checkpoint)
    return latest_state(updates.sparkSession, log_path, keys)


def run_append(rows: DataFrame, table_path: str, checkpoint: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Append a stream to a Parquet table (exactly once through the file sink's log) and read it back."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", table_path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    drain(writer, checkpoint)
    return rows.sparkSession.read.parquet(table_path)
