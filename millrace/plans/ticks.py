"""Jobs over generated number ticks: time-window sums, count windows and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import local_as_utc_instant, utc_instant_as_local
from millrace.operators.running import keyed_running_total
from millrace.operators.windows import count_window_sum as count_window_groups
from millrace.operators.windows import window_sum
from millrace.session import job_folders
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.keyed_state import FILES_PER_BATCH, run_running_totals
from millrace.streaming.runner import run_append
from millrace.streaming.state_tables import count_window_batches, read_all_versions


def parity(value: str) -> F.Column:
    """Remainder of division by 2 with the sign of the value (-3 gives -1), as Java's % does."""
    return (F.col(value) % F.lit(2)).cast("int")


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "number_ticks")


def tumbling_sum(spark: SparkSession, folder: str, size: str = "5 seconds") -> DataFrame:
    """Sum of all numbers per tumbling window of arrival time."""
    return window_sum(_ticks(spark, folder), "arrived_at", "num", size)


def sliding_sum(spark: SparkSession, folder: str, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Sum of all numbers over sliding windows of arrival time; each row lies in size/slide windows."""
    return window_sum(_ticks(spark, folder), "arrived_at", "num", size, slide)


def keyed_sliding_sum(spark: SparkSession, folder: str, size: str = "10 seconds",
                      slide: str = "5 seconds") -> DataFrame:
    """Sliding-window sums per parity of the number."""
    ticks = _ticks(spark, folder).where(F.col("num").isNotNull())
    out = window_sum(ticks, "arrived_at", "num", size, slide, keys=[parity("num").alias("parity")])
    return out.select("window_start", "window_end", "parity", "total")


def count_window_sum(spark: SparkSession, folder: str, size: int = 5, work: str | None = None) -> DataFrame:
    """Sums over consecutive groups of ``size`` ticks in arrival (tick_id) order; only complete groups.

    Runs as a stream: each micro-batch numbers its ticks after those already seen,
    emits the groups it completes and carries the unfinished tail in a state table.
    """
    place = job_folders(spark, "count-window-sum", work)
    out, state = place("count-windows"), place("count-window-state")
    count_window_batches(stream_table(spark, folder, "number_ticks"), "tick_id", "num", size, out, state,
                         place("count-window-ckpt"), "tick_id bigint, num int")
    return read_all_versions(spark, out).select("group_no", "first_tick_id", "last_tick_id", "total")


def count_window_sum_batch(ticks: DataFrame, size: int = 5) -> DataFrame:
    """The same groups computed over a whole table at once."""
    return count_window_groups(ticks, "tick_id", "num", size).select(
        "group_no", "first_tick_id", "last_tick_id", "total")


def event_time_window_sum(spark: SparkSession, folder: str, size: str = "5 seconds") -> DataFrame:
    """Sums per tumbling window of event (birth) time, counting every row however late."""
    return window_sum(_ticks(spark, folder), "birth_time", "num", size)


def source_running_totals(ticks: DataFrame) -> DataFrame:
    """For every tick, the running total of its source's numbers up to it in tick_id order."""
    totals = keyed_running_total(ticks, ["source"], ["tick_id"], "num")
    return totals.select("tick_id", "source", "running_total")


def watermarked_sums(stream: DataFrame, time_col: str, value: str, size: str, delay: str) -> DataFrame:
    """Tumbling event-time sums behind a watermark of ``delay``.

    Watermarks need instants, so local times are read as UTC wall clocks (zone-free)
    and the window bounds are turned back into local times.
    """
    timed = stream.withColumn("event_time", local_as_utc_instant(time_col))
    sums = window_sum(timed.withWatermark("event_time", delay), "event_time", value, size)
    return sums.select(utc_instant_as_local("window_start").alias("window_start"),
                       utc_instant_as_local("window_end").alias("window_end"), "total")


def watermarked_window_sum(spark: SparkSession, folder: str, size: str = "5 seconds",
                           delay: str = "3 seconds", work: str | None = None) -> DataFrame:
    """Event-time window sums of a tick stream behind a watermark; only closed windows are emitted.

    The watermark trails the largest event time seen by ``delay``. A window is written
    once the watermark passes its end (append mode), and rows that arrive after their
    window was closed are left out; state for closed windows is dropped, so it stays
    bounded however long the stream runs. Event time is the local birth time read
    as UTC, since watermarks need instants.
    """
    place = job_folders(spark, "watermarked-window-sum", work)
    sums = watermarked_sums(stream_table(spark, folder, "number_ticks"), "birth_time", "num", size, delay)
    return run_append(sums, place("watermarked-sums"), place("watermarked-sums-ckpt"))


def running_sum(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Running totals per source over a stream of ticks; each source's total is kept in the state store."""
    place = job_folders(spark, "running-sum", work)
    return run_running_totals(stream_table(spark, folder, "number_ticks", FILES_PER_BATCH), ["source"], ["tick_id"], "num",
                              "running_total", ["tick_id", "source"], place("running-sum"), place("running-sum-ckpt"))


# Reference SQL (DuckDB dialect) over the number_ticks table, used by the tests.

TUMBLING_SUMS_SQL = """
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 5) AS window_end, CAST(sum(num) AS BIGINT) AS total
FROM (SELECT floor(epoch_us(arrived_at) / 5000000) * 5 AS s, num FROM number_ticks) GROUP BY s
"""

SLIDING_SUMS_SQL = """
WITH b AS (SELECT floor(epoch_us(arrived_at) / 5000000) * 5 AS s, num FROM number_ticks)
SELECT to_timestamp(w) AS window_start, to_timestamp(w + 10) AS window_end, CAST(sum(num) AS BIGINT) AS total
FROM (SELECT s AS w, num FROM b UNION ALL SELECT s - 5 AS w, num FROM b) GROUP BY w
"""

PARITY_SLIDING_SUMS_SQL = """
WITH b AS (SELECT floor(epoch_us(arrived_at) / 5000000) * 5 AS s, num, CAST(num % 2 AS INTEGER) AS parity
           FROM number_ticks WHERE num IS NOT NULL)
SELECT to_timestamp(w) AS window_start, to_timestamp(w + 10) AS window_end, parity,
       CAST(sum(num) AS BIGINT) AS total
FROM (SELECT s AS w, parity, num FROM b UNION ALL SELECT s - 5 AS w, parity, num FROM b) GROUP BY w, parity
"""

COUNT_WINDOW_SUMS_SQL = """
WITH n AS (SELECT tick_id, num, row_number() OVER (ORDER BY tick_id) AS rn FROM number_ticks)
SELECT CAST((rn - 1) // 5 AS BIGINT) AS group_no, min(tick_id) AS first_tick_id, max(tick_id) AS last_tick_id,
       CAST(sum(num) AS BIGINT) AS total
FROM n GROUP BY (rn - 1) // 5 HAVING count(*) = 5
"""

EVENT_TIME_SUMS_SQL = """
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, CAST(sum(num) AS BIGINT) AS total
FROM (SELECT (epoch_us(birth_time) // 5000000) * 5000000 AS s, num FROM number_ticks) GROUP BY s
"""

WATERMARKED_SUMS_SQL = f"""
SELECT * FROM ({EVENT_TIME_SUMS_SQL})
WHERE window_end <= (SELECT max(birth_time) FROM number_ticks) - INTERVAL 3 SECOND
"""

RUNNING_SUMS_SQL = """
SELECT tick_id, source,
       CAST(sum(num) OVER (PARTITION BY source ORDER BY tick_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM number_ticks
"""
