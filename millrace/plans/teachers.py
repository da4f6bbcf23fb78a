"""Repeated snapshot polls of the teachers table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.jdbc import snapshot_polls
from millrace.sources.tables import read_table


def teacher_snapshot_poll(spark: SparkSession, folder: str, polls: int = 3, limit: int = 10) -> DataFrame:
    """``polls`` reads of up to ``limit`` teachers each, tagged with the poll number."""
    rows = snapshot_polls(lambda: read_table(spark, folder, "teachers"), polls, limit)
    return rows.select("poll_id", "id", "name", "age")
