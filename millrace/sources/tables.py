"""Read the shop's Parquet tables as batch DataFrames or as streams.

Each table is one Parquet file ``<folder>/<name>.parquet``. A stream over a table
replays its files through Spark's file source, so the same job code runs on a
landing folder that keeps receiving new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table's files.

    The schema is taken from the file footers once (no data is read for it). The
    path is given as a one-file glob with ``basePath`` so the file source accepts a
    single file as well as a folder of arriving part files.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def stream_folder(spark: SparkSession, folder: str, schema, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Streaming read of a landing folder that receives new, complete files."""
    reader = spark.readStream.schema(schema).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
