"""Database output: batched appends, from batch jobs and from streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 1000,
                column_types: str | None = None) -> None:
    """Insert the rows into a database table, binding columns by name, in batches per task."""
    writer = df.write.mode("append").option("batchsize", batchsize)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def append_jdbc_stream(df: DataFrame, url: str, table: str, checkpoint: str, properties: dict | None = None,
                       batchsize: int = 1000, column_types: str | None = None) -> StreamingQuery:
    """Append each micro-batch to a database table (at least once; key the table to make replays harmless)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_jdbc(batch, url, table, properties, batchsize, column_types)

    return (df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
