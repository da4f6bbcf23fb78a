"""Jobs over sensor readings as a history: hot periods, the latest reading and hourly figures.

All of them use the readings that name their sensor, temperature and time. Late and redelivered
records change none of the results: a reading takes its place by its own time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import exact_part, other_part, steady_sum
from millrace.operators.dedupe import dedupe_records
from millrace.operators.relational import compute_once
from millrace.operators.successive import merge_successive
from millrace.plans.topics import ALERT_THRESHOLD, DECODED_SENSOR_SQL, SENSOR_TOPIC, decode_sensor
from millrace.session import job_folders
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.runner import run_update_aggregate

READING = ["partition", "offset", "broker_time", "sensor_id", "temperature", "create_time"]


def typed_readings(records: DataFrame) -> DataFrame:
    """Readings that name their sensor, temperature and time; redelivered copies included.

    Whether a reading is complete is computed once from its decoded fields: a filter on the fields themselves
    would decode every message twice.
    """
    decoded = decode_sensor(records.where(F.col("topic") == F.lit(SENSOR_TOPIC)))
    filled = F.col("is_json_object")
    for name in ("sensor_id", "temperature", "create_time"):
        filled = filled & F.col(name).isNotNull()
    return compute_once(decoded, READING, {"_filled": filled}).where("_filled").select(*READING)


def complete_readings(records: DataFrame) -> DataFrame:
    """The typed readings of a batch, each record once: copies are identical, so they collapse before the shuffle."""
    return typed_readings(records).distinct()


def hot_periods(readings: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Longest runs of successive readings of a sensor that are all above the threshold.

    Readings follow each other by their own time, then partition and offset, so a late record takes its
    place in time. A reading at or below the threshold ends a period; a pause does not.
    """
    runs = merge_successive(readings, ["sensor_id"], ["create_time", "partition", "offset"],
                            {"readings": ("sum", F.lit(1)), "max_temperature": ("max", F.col("temperature"))},
                            same=F.col("temperature") > F.lit(threshold))
    return runs.where("same").drop("same")


def newest_readings(readings: DataFrame) -> DataFrame:
    """Each sensor's reading with the latest time of its own; broker time, partition and offset settle ties.

    The newest of two readings is the same whichever comes first or comes twice, so a stream needs no
    record of what it has seen: its state is one row per sensor.
    """
    newest = F.max(F.struct("create_time", "broker_time", "partition", "offset", "temperature")).alias("r")
    return readings.groupBy("sensor_id").agg(newest).select("sensor_id", "r.temperature", "r.create_time", "r.partition", "r.offset")


def hourly_figures(readings: DataFrame) -> DataFrame:
    """Number, lowest, mean and highest temperature per sensor and clock hour of the readings' own time."""
    past_hour = F.make_dt_interval(mins=F.minute("create_time"), secs=F.date_part(F.lit("SECOND"), "create_time"))
    hours = readings.groupBy("sensor_id", (F.col("create_time") - past_hour).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
        steady_sum(exact_part("temperature"), other_part("temperature")).alias("_sum"), F.max("temperature").alias("max_temperature"))
    mean = F.col("_sum") / F.col("readings")
    return hours.select("sensor_id", "hour_start", "readings", "min_temperature", mean.alias("avg_temperature"), "max_temperature")


# Entry points: (spark, folder) -> DataFrame


def sensor_hot_periods(spark: SparkSession, folder: str, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """One row per incident instead of one per alert."""
    return hot_periods(complete_readings(read_table(spark, folder, "topic_messages")), threshold)


def sensor_latest_reading(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """A table of every sensor's current temperature, updated as records arrive."""
    place = job_folders(spark, "sensor-latest-reading", work)
    newest = newest_readings(typed_readings(stream_table(spark, folder, "topic_messages")))
    return run_update_aggregate(newest, ["sensor_id"], place("latest-readings"), place("latest-readings-ckpt"))


def sensor_hourly_history(spark: SparkSession, folder: str, dedupe_delay: str | None = None, work: str | None = None) -> DataFrame:
    """Hourly temperatures per sensor; late readings correct the hours already written.

    Every hour stays in the state store, so none is closed to late readings. ``dedupe_delay`` bounds how long
    records are remembered to leave out redelivered ones (for good when None).
    """
    place = job_folders(spark, "sensor-hourly-history", work)
    readings = typed_readings(stream_table(spark, folder, "topic_messages"))
    once = dedupe_records(readings, ["partition", "offset"], "broker_time", dedupe_delay)
    return run_update_aggregate(hourly_figures(once), ["sensor_id", "hour_start"], place("hourly-history"), place("hourly-history-ckpt"))


# Reference SQL (DuckDB dialect) over the topic_messages table, used by the tests.

COMPLETE_READINGS_SQL = f"""
SELECT * FROM ({DECODED_SENSOR_SQL}) WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND create_time IS NOT NULL
"""

HOT_PERIODS_SQL = f"""
WITH r AS (SELECT *, temperature > 30.0 AS hot,
             row_number() OVER (PARTITION BY sensor_id ORDER BY create_time, "partition", "offset") AS n,
             row_number() OVER (PARTITION BY sensor_id, temperature > 30.0 ORDER BY create_time, "partition", "offset") AS m
           FROM ({COMPLETE_READINGS_SQL}))
SELECT sensor_id, min(create_time) AS started_at, max(create_time) AS ended_at, count(*) AS readings,
       max(temperature) AS max_temperature
FROM r WHERE hot GROUP BY sensor_id, n - m
"""

LATEST_READINGS_SQL = f"""
SELECT sensor_id, temperature, create_time, "partition", "offset" FROM ({COMPLETE_READINGS_SQL})
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY create_time DESC, broker_time DESC, "partition" DESC, "offset" DESC) = 1
"""

HOURLY_FIGURES_SQL = f"""
SELECT sensor_id, date_trunc('hour', create_time) AS hour_start, count(*) AS readings, min(temperature) AS min_temperature,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature
FROM ({COMPLETE_READINGS_SQL}) GROUP BY ALL
"""
