"""Table writers with merge semantics, cursors and declared sink tables.

``merge_new_rows`` inserts only rows whose identity is not yet stored, so replaying a
batch (after a failure, or a redelivered record) leaves the table unchanged.
The table is a plain Parquet folder, partitioned by a bucket of the key, and a merge
reads only the buckets a batch touches. Tables whose rows change are kept by ``sinks.changes``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import fresh_dir
from millrace.sinks.files import keep_schema, path_exists

BUCKET_COL = "_bucket"


def key_bucket(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def merge_new_rows(batch: DataFrame, path: str, keys: Sequence[str], bucket=None, buckets: int = 64,
                   copies_identical: bool = False) -> None:
    """Append the batch's rows whose ``keys`` are not in the table yet.

    ``bucket`` is the storage partition of a row, computed from its keys; by default a
    hash bucket. Sources whose batches cover narrow key ranges (topic offsets) should
    pass a range bucket so a merge reads only the few buckets it touches. The batch is
    first reduced to one row per key (a plain distinct when copies of a key are
    identical rows); stored keys are read only from the buckets it touches, which
    are listed in the scan's partition filter.
    """
    spark = batch.sparkSession
    keys = list(keys)
    bucket = key_bucket(keys, buckets) if bucket is None else bucket
    unique = batch.distinct() if copies_identical else batch.dropDuplicates(keys)
    fresh = unique.withColumn(BUCKET_COL, bucket)
    if path_exists(spark, path):
        touched = [r[0] for r in fresh.select(BUCKET_COL).distinct().collect()]
        stored = spark.read.parquet(path).select(BUCKET_COL, *keys).where(F.col(BUCKET_COL).isin(touched))
        fresh = fresh.join(stored, on=[BUCKET_COL, *keys], how="left_anti")
    fresh.write.mode("append").partitionBy(BUCKET_COL).parquet(path)
    keep_schema(fresh, path, BUCKET_COL)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BUCKET_COL)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a new folder and read from there, so that every later use sees the same ones."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_apart(df: DataFrame, path: str, flag: str = "ok") -> tuple[DataFrame, DataFrame]:
    """Write the rows once and return those where ``flag`` is true and those where it is false.

    Each kind lies in a folder of its own, ``<path>/ok=true`` and ``<path>/ok=false``. ``flag`` must not be NULL.
    """
    df.write.partitionBy(flag).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    return table.where(F.col(flag)).drop(flag), table.where(~F.col(flag)).drop(flag)


class CursorStore:
    """A saved cursor as an append-only table of (run, value); the latest run wins.

    Appending is atomic per run, so a failure before the save leaves the previous
    cursor in place and the next run resumes from it.
    """

    def __init__(self, spark: SparkSession, path: str, value_type: str):
        self.spark, self.path, self.value_type = spark, path, value_type

    def load(self, default=None):
        if not path_exists(self.spark, self.path):
            return default
        row = (self.spark.read.parquet(self.path)
               .agg(F.max_by("value", "run").alias("value"), F.max("run").alias("run")).first())
        return default if row is None or row["run"] is None else row["value"]

    def next_run(self) -> int:
        if not path_exists(self.spark, self.path):
            return 1
        return int(self.spark.read.parquet(self.path).agg(F.max("run")).first()[0] or 0) + 1

    def save(self, value) -> None:
        run = self.next_run()
        row = self.spark.createDataFrame([(run, value)], f"run bigint, value {self.value_type}")
        row.write.mode("append").parquet(self.path)


def create_declared_table(spark: SparkSession, name: str, ddl: str, location: str) -> None:
    """Declare a Parquet sink table with a fixed schema at ``location``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION '{location}'")


def insert_by_name(df: DataFrame, table: str) -> None:
    """Insert rows into a declared table, binding columns by name rather than position."""
    target = df.sparkSession.table(table)
    df.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns]).write.insertInto(table)


def insert_stream_into(df: DataFrame, table: str, checkpoint: str):
    """Append a stream to a declared table; SQL INSERT cannot read a streaming view, so use the writer."""
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).toTable(table)
