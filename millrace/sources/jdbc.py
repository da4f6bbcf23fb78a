"""Database reads: repeated snapshot polls and incremental reads past a cursor.

A ``reader`` is any callable returning a fresh DataFrame of the table each time it
is called: ``lambda: spark.read.jdbc(url, table, properties=...)`` against a
database, or a Parquet read of an exported table. Spark has no streaming JDBC
source, so both are batch jobs that a scheduler runs repeatedly.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Reader = Callable[[], DataFrame]


def jdbc_reader(spark, url: str, table: str, properties: dict | None = None, **partitioning) -> Reader:
    """A reader for a database table; pass column/lowerBound/upperBound/numPartitions to split the read."""
    return lambda: spark.read.jdbc(url, table, properties=properties or {}, **partitioning)


def snapshot_polls(reader: Reader, polls: int, limit: int | None = 10) -> DataFrame:
    """``polls`` reads of the table, each of at most ``limit`` rows, tagged with poll_id 1..polls.

    Each poll is its own read; rows are not deduplicated across polls.
    """
    def one(p: int) -> DataFrame:
        df = reader()
        if limit is not None:
            df = df.limit(limit)
        return df.withColumn("poll_id", F.lit(p).cast("int"))

    return reduce(DataFrame.unionByName, [one(p) for p in range(1, polls + 1)])


def rows_after(reader: Reader, cursor_col: str, cursor) -> DataFrame:
    """Rows with ``cursor_col`` strictly greater than ``cursor`` (all rows when it is None).

    The comparison is a plain filter, which Spark pushes into the database query or
    the Parquet scan.
    """
    df = reader()
    return df if cursor is None else df.where(F.col(cursor_col) > F.lit(cursor))
