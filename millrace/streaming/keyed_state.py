"""Per-key state in Spark's streaming state store: running totals and maps of counts.

The state store reads and writes only the keys that a micro-batch touches, however many there are, and restores them
from the checkpoint after a stop. The rows of a key, or of a bucket of keys, in one micro-batch are handled together: bound the
size of micro-batches at the source (``maxFilesPerTrigger``, ``maxOffsetsPerTrigger``) so that a frequent key fits into memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType

from millrace.streaming.runner import drain, run_append

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Files that a job with per-key state takes into one micro-batch.
FILES_PER_BATCH = 100
# Groups of keys with running totals. A checkpoint is only valid for the number it was made with.
KEY_BUCKETS = 1024


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, the only store with typed state variables."""
    previous = spark.conf.get(PROVIDER_CONF)
    spark.conf.set(PROVIDER_CONF, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER_CONF, previous)


class RunningTotals(StatefulProcessor):
    """Adds its key's running total to each row; the state maps each key of a bucket to one number and a mark."""

    def __init__(self, names: list[str], order_cols: list[str], columns: list[str], out: str):
        self.names, self.order_cols, self.columns, self.out = names, order_cols, columns, out  # computed columns arrive without their names

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getMapState("totals", "key string", "total long, seen boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).set_axis(self.names, axis=1)
        batch = batch.sort_values(self.order_cols, kind="stable", ignore_index=True)
        codes, keys = pd.factorize(batch["_key"])
        total, seen = np.array([self.totals.getValue((key,)) or (0, False) for key in keys], "int64").T
        running = batch["_add"].astype("int64").groupby(codes).cumsum().to_numpy() + total[codes]
        counted = batch["_counts"].astype("int64").groupby(codes).cumsum().to_numpy() + seen[codes] > 0
        last = ~batch["_key"].duplicated(keep="last").to_numpy()
        for key, now, any_counted in zip(batch["_key"][last], running[last].tolist(), counted[last].tolist()):
            self.totals.updateValue((key,), (now, any_counted))
        result = batch[self.columns].copy()
        result[self.out] = pd.arrays.IntegerArray(running, ~counted)
        yield result

    def close(self) -> None:
        pass


def running_totals_in_state(stream: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value: str | None,
                            out: str, columns: Sequence[str]) -> DataFrame:
    """Streaming rows of ``columns`` plus ``out``: per key, the total of ``value`` (or the row
    count when ``value`` is None) over all rows so far, in arrival then ``order_cols`` order.
    NULL values add nothing; the total is NULL until the key's first non-NULL value.

    Keys are handled in ``KEY_BUCKETS`` groups, as a call for each of many rare keys would cost far more than its rows."""
    added = F.col(value).cast("bigint") if value else F.lit(1).cast("bigint")
    needed = list(dict.fromkeys([*columns, *keys, *order_cols]))
    rows = stream.select(*needed, F.coalesce(added, F.lit(0)).alias("_add"), added.isNotNull().alias("_counts"),
                         F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}).alias("_key"),
                         F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS)).alias("_bucket"))
    schema = StructType([rows.schema[c] for c in columns] + [StructField(out, LongType(), True)])
    return rows.groupBy("_bucket").transformWithStateInPandas(RunningTotals(rows.columns, list(order_cols), list(columns), out), schema, "Append", "None")


def run_running_totals(stream: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value: str | None, out: str,
                       columns: Sequence[str], table: str, checkpoint: str) -> DataFrame:
    """Append the running totals of everything that has arrived to ``table`` and return it."""
    with rocksdb_state(stream.sparkSession):
        return run_append(running_totals_in_state(stream, keys, order_cols, value, out, columns), table, checkpoint)


class ItemCounts(StatefulProcessor):
    """Keeps a map of item (the second column) to number of rows for each key."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getMapState("counts", "item string", "n long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            for item, n in batch.iloc[:, 1].value_counts().items():
                before = self.counts.getValue((item,))[0] if self.counts.containsKey((item,)) else 0
                self.counts.updateValue((item,), (before + int(n),))
        yield pd.DataFrame({"key": [key[0]]})

    def close(self) -> None:
        pass


def run_item_counts(stream: DataFrame, key: str, item: str, checkpoint: str, out: str) -> DataFrame:
    """Count the stream's items per key in state maps; returns each ``key`` with its map, named ``out``.

    The maps are read from the state store itself, so nothing is written besides the checkpoint.
    """
    spark = stream.sparkSession
    counted = stream.select(key, item).groupBy(key).transformWithStateInPandas(ItemCounts(), "key string", "Update", "None")
    with rocksdb_state(spark):
        drain(counted.writeStream.format("noop").outputMode("update"), checkpoint)
        state = spark.read.format("statestore").option("stateVarName", "counts").load(checkpoint)
    entry = F.struct(F.col("user_map_key.item").alias("key"), F.col("user_map_value.n").alias("value"))
    return state.groupBy(F.col(f"key.{key}").alias(key)).agg(F.map_from_entries(F.collect_list(entry)).alias(out))
