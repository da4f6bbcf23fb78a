"""File readers: text lines, whole files, CSV with a declared schema, JSON lines, line streams.

These produce the same shapes as the shop's tables (``path``, ``line_no``, ``value``
for lines; ``path``, ``content``, ``modified_at`` for whole files), so every job runs
on raw landed files as well as on the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) of large text files, with the file's path; no line numbers."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("path"), "value"))


def whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: path, content (the whole UTF-8 text), modified_at."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified_at"))


def landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """path, line_no (1-based), value for landing files of bounded size.

    Each file is read whole, so line numbers are exact; use ``text_lines`` for files
    too large to hold in one task. A final line feed does not start an extra line.
    """
    files = whole_files(spark, path)
    body = F.regexp_replace("content", r"\n\z", "")
    lines = files.where(F.col("content") != F.lit("")).select(
        "path", F.posexplode(F.split(body, "\n", -1)).alias("pos", "value"))
    return lines.select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value")


def csv_table(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", header: bool = True,
              rejects: str = "_rejected") -> DataFrame:
    """Typed rows of CSV files with a declared schema; quotes have no special meaning.

    Lines that do not fit the schema keep their raw text in ``rejects`` (with NULL
    fields) so they can be quarantined rather than lost.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    full = StructType(list(schema.fields)).add(rejects, "string")
    return (spark.read.schema(full).option("header", header).option("sep", sep).option("quote", "\u0000")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", rejects).csv(path))


def json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON Lines files; the schema is inferred when not given (prefer giving one)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new, complete files arriving in a landing folder, with their file path."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.col("_metadata.file_path").alias("path"), "value")
