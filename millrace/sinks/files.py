"""Text-file output and small path utilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def save_text_lines(df: DataFrame, column: str, out_dir: str) -> None:
    """Write one line per row into a new folder of part files; an existing folder is refused."""
    if path_exists(df.sparkSession, out_dir):
        raise FileExistsError(f"output folder already exists: {out_dir}")
    df.select(column).write.mode("errorifexists").option("lineSep", "\n").text(out_dir)


def keep_schema(df: DataFrame, path: str, partition: str) -> None:
    """Put an empty file with the columns of ``df`` into partition -1 of a table, once.

    A partitioned write of no rows leaves no file, and a table without files cannot be read.
    """
    df.drop(partition).limit(0).write.mode("ignore").parquet(f"{path}/{partition}=-1")
