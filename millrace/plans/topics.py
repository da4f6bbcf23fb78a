"""Jobs over message-topic records: sensor readings, plain-text messages and KPI snapshots.

A record is identified by (topic, partition, offset); redelivered copies are
identical and are kept once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json import has_field, is_object, number_field, string_field
from millrace.functions.times import parse_local_datetime
from millrace.operators.dedupe import dedupe_records
from millrace.operators.relational import as_insert_changelog, with_json
from millrace.operators.windows import window_aggregate
from millrace.session import job_folders
from millrace.sinks.tables import merge_new_rows, read_merged
from millrace.sinks.topics import Topic
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.keyed_state import FILES_PER_BATCH, run_running_totals
from millrace.streaming.runner import drain, run_update_aggregate
from millrace.streaming.state_tables import read_all_versions, write_version

RECORD_KEYS = ["topic", "partition", "offset"]
SENSOR_TOPIC = "sensor-readings"
TEXT_TOPIC = "test-topic"
KPI_TOPIC = "order-topic"
ALERT_THRESHOLD = 30.0
KPI_FIELDS = ["mem_total_nums", "mem_order_nums", "order_nums", "buy_rate", "current_dt"]
# Offsets per storage bucket of merged topic tables: one micro-batch touches few buckets.
OFFSETS_PER_BUCKET = 1_000_000


def records_of(records: DataFrame, topic: str, delay: str | None = None,
               columns: tuple[str, ...] = ("timestamp", "key", "value")) -> DataFrame:
    """One topic's records with the given columns, each (topic, partition, offset) once.

    Redelivered copies are identical rows, so the dedupe runs over the identity and
    only the columns the job needs (a job that does not parse values never reads them).
    """
    picked = records.where(F.col("topic") == F.lit(topic)).select(*RECORD_KEYS, *columns)
    return dedupe_records(picked, RECORD_KEYS, "timestamp", delay, copies_identical=True)


def offset_bucket() -> F.Column:
    return F.concat_ws("-", F.col("topic"), F.col("partition").cast("string"),
                       F.floor(F.col("offset") / F.lit(OFFSETS_PER_BUCKET)).cast("string"))


def decode_sensor(records: DataFrame, keep_topic: bool = False) -> DataFrame:
    """partition, offset, msg_key, sensor_id, temperature, create_time, broker_time, is_json_object."""
    ids = ["topic", "partition", "offset"] if keep_topic else ["partition", "offset"]
    staged = with_json(records.select(*ids, F.col("key").alias("msg_key"), F.col("timestamp").alias("broker_time"),
                                      "value"), [*ids, "msg_key", "broker_time"], "value")
    return staged.select(
        *ids, "msg_key",
        string_field("v", "sensorId").alias("sensor_id"),
        number_field("v", "temperature", numeric_strings=True).alias("temperature"),
        parse_local_datetime(string_field("v", "create_time")).alias("create_time"),
        "broker_time", is_object("v").alias("is_json_object"))


def sensor_alerts_of(decoded: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    return decoded.where(F.col("is_json_object") & (F.col("temperature") > F.lit(threshold)))


def alert_message(alerts: DataFrame) -> DataFrame:
    """Alert as a topic message: key 'partition-offset' of the reading, JSON value."""
    return alerts.select(
        F.concat_ws("-", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("key"),
        F.to_json(F.struct(F.col("sensor_id").alias("sensorId"), "temperature", "create_time"),
                  {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}).alias("value"))


def read_alert_messages(messages: DataFrame) -> DataFrame:
    """Alert topic records back to typed rows, tagged as an insert-only changelog."""
    rows = with_json(messages.select(F.split("key", "-").alias("k"), "value"), ["k"], "value").select(
        F.col("k")[0].cast("int").alias("partition"), F.col("k")[1].cast("bigint").alias("offset"),
        string_field("v", "sensorId").alias("sensor_id"),
        number_field("v", "temperature").alias("temperature"),
        parse_local_datetime(string_field("v", "create_time")).alias("create_time"))
    return as_insert_changelog(rows)


def decode_kpi(records: DataFrame, ids: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """ids..., five KPI fields and is_good (valid JSON object with all five fields)."""
    staged = with_json(records, ids, "value")
    good = is_object("v")
    for name in KPI_FIELDS:
        good = good & has_field("v", name)
    return staged.select(
        *ids,
        F.try_variant_get("v", "$.mem_total_nums", "bigint").alias("mem_total_nums"),
        F.try_variant_get("v", "$.mem_order_nums", "bigint").alias("mem_order_nums"),
        F.try_variant_get("v", "$.order_nums", "bigint").alias("order_nums"),
        F.try_variant_get("v", "$.buy_rate", "decimal(10,4)").alias("buy_rate"),
        F.try_variant_get("v", "$.current_dt", "string").alias("current_dt"),
        F.coalesce(good, F.lit(False)).alias("is_good"))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def alert_records(records: DataFrame, threshold: float = ALERT_THRESHOLD, delay: str | None = None) -> DataFrame:
    """Alert readings, each (partition, offset) once: partition, offset, sensor_id, temperature, create_time.

    Copies of a record are identical, so they decode identically and pass or fail the
    threshold together; the readings are therefore decoded and filtered first, and
    only the few typed alert columns are deduplicated (a smaller shuffle in batch, a
    smaller state on a stream).
    """
    picked = records.where(F.col("topic") == F.lit(SENSOR_TOPIC)).select(
        "topic", "partition", "offset", "timestamp", "key", "value")
    alerts = sensor_alerts_of(decode_sensor(picked, keep_topic=True), threshold).select(
        "topic", "partition", "offset", "broker_time", "sensor_id", "temperature", "create_time")
    deduped = dedupe_records(alerts, RECORD_KEYS, "broker_time", delay, copies_identical=True)
    return deduped.drop("topic", "broker_time")


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    alerts = alert_records(_records(spark, folder))
    return alerts.where(F.col("sensor_id").isNotNull() & F.col("create_time").isNotNull())


# Entry points: (spark, folder) -> DataFrame


def sensor_topic_decode(spark: SparkSession, folder: str, view: str = "sensor_readings",
                        work: str | None = None) -> DataFrame:
    """Decode the readings stream through a SQL view into a typed table; non-objects are quarantined.

    Each micro-batch is decoded once and written as its own version of the typed
    table and of the quarantine table, so a retried batch replaces its own output.
    """
    place = job_folders(spark, "sensor-topic-decode", work)
    table, quarantine = place("sensor-readings"), place("sensor-quarantine")
    messages = stream_table(spark, folder, "topic_messages").where(F.col("topic") == F.lit(SENSOR_TOPIC))
    # copies decode alike, so the typed columns are shuffled to find them instead of the messages
    dedupe_records(decode_sensor(messages, keep_topic=True), RECORD_KEYS).createOrReplaceTempView(view)
    decoded = spark.sql(f"SELECT partition, offset, msg_key, sensor_id, temperature, create_time, broker_time, "
                        f"is_json_object FROM {view}")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_version(batch.where("is_json_object").drop("is_json_object"), table, batch_id)
        write_version(batch.where("NOT is_json_object").select("partition", "offset"), quarantine, batch_id)
        batch.unpersist()

    drain(decoded.writeStream.foreachBatch(store), place("sensor-readings-ckpt"))
    return read_all_versions(spark, table)


def sensor_reading_window_count(spark: SparkSession, folder: str, size: str = "1 hour") -> DataFrame:
    records = records_of(_records(spark, folder), SENSOR_TOPIC, columns=("timestamp", "key"))
    out = window_aggregate(records, "timestamp", size, [F.count(F.lit(1)).alias("records")],
                           keys=[F.col("key").alias("msg_key")])
    return out.select("msg_key", "window_start", "window_end", "records")


def sensor_alert_window_count(spark: SparkSession, folder: str, size: str = "1 minute") -> DataFrame:
    out = window_aggregate(_alerts(spark, folder), "create_time", size, [F.count(F.lit(1)).alias("alerts")],
                           keys=["sensor_id"])
    return out.select("sensor_id", "window_start", "window_end", "alerts")


def sensor_alert_sliding_count(spark: SparkSession, folder: str, size: str = "10 seconds",
                               slide: str = "5 seconds") -> DataFrame:
    out = window_aggregate(_alerts(spark, folder), "create_time", size, [F.count(F.lit(1)).alias("alerts")],
                           slide=slide, keys=["sensor_id"])
    return out.select("sensor_id", "window_start", "window_end", "alerts")


def sensor_alerts(spark: SparkSession, folder: str, alert_topic: Topic | None = None,
                  dedupe_delay: str | None = None, work: str | None = None) -> DataFrame:
    """Route readings above the threshold to an alert topic (stream), then read it back as a changelog."""
    place = job_folders(spark, "sensor-alerts", work or (alert_topic and alert_topic.work_folder))
    alert_topic = alert_topic or Topic("sensor-alerts", folder=place("alert-topic"))
    alerts = alert_records(stream_table(spark, folder, "topic_messages"), delay=dedupe_delay)
    drain(alert_topic.write_stream(alert_message(alerts)), place("sensor-alerts-ckpt"))
    return read_alert_messages(alert_topic.read(spark))


def stream_sensor_alert_count(spark: SparkSession, folder: str, dedupe_delay: str | None = None,
                              work: str | None = None) -> DataFrame:
    """Live alert totals per sensor; ``dedupe_delay`` bounds the redelivery state (exact when None)."""
    place = job_folders(spark, "stream-sensor-alert-count", work)
    alerts = alert_records(stream_table(spark, folder, "topic_messages"), delay=dedupe_delay).where(
        F.col("sensor_id").isNotNull())
    counts = alerts.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("alerts"))
    return run_update_aggregate(counts, ["sensor_id"], place("alert-count-log"),
                                place("alert-count-ckpt"))


def topic_message_count(spark: SparkSession, folder: str, dedupe_delay: str | None = None,
                        work: str | None = None) -> DataFrame:
    """Live count per distinct text message; ``dedupe_delay`` bounds the redelivery state (exact when None)."""
    place = job_folders(spark, "topic-message-count", work)
    records = records_of(stream_table(spark, folder, "topic_messages"), TEXT_TOPIC, dedupe_delay)
    counts = (records.where(F.col("value").isNotNull())
              .groupBy(F.col("value").alias("message")).agg(F.count(F.lit(1)).alias("count")))
    return run_update_aggregate(counts, ["message"], place("message-count-log"),
                                place("message-count-ckpt"))


def topic_message_running_count(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """For every test-topic record, how many records with the same text have arrived so far.

    Records are taken once per identity, in broker-time order (then partition and
    offset); NULL values are skipped. Each text's counter is kept in the state store.
    """
    place = job_folders(spark, "topic-message-running-count", work)
    stream = stream_table(spark, folder, "topic_messages", FILES_PER_BATCH)
    records = records_of(stream, TEXT_TOPIC, columns=("timestamp", "value")).where(F.col("value").isNotNull())
    table = run_running_totals(records, ["value"], ["timestamp", "partition", "offset"], None, "n", ["partition", "offset", "value"],
                               place("message-running"), place("message-running-ckpt"))
    return table.select("partition", "offset", F.col("value").alias("message"), "n")


def _merge_stream(records: DataFrame, table: str, keys: list[str], checkpoint: str, report: str | None = None):
    spark = records.sparkSession

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_new_rows(batch, table, keys, bucket=offset_bucket(), copies_identical=True)
        if report:
            size = spark.read.parquet(table).count()
            spark.createDataFrame([(batch_id, size)], "batch_id bigint, size bigint").write.mode(
                "append").parquet(report)

    drain(records.writeStream.foreachBatch(merge_batch), checkpoint)


def topic_archive_dedup(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Archive every record once, merging each micro-batch into the archive by record identity."""
    place = job_folders(spark, "topic-archive-dedup", work)
    archive = place("topic-archive")
    _merge_stream(stream_table(spark, folder, "topic_messages"), archive, RECORD_KEYS,
                  place("topic-archive-ckpt"))
    return read_merged(spark, archive).select("topic", "partition", "offset", "timestamp", "key", "value")


def recoverable_buffer(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Durable buffer of sensor records: merged once per identity, its size reported after each batch."""
    place = job_folders(spark, "recoverable-buffer", work)
    buffer = place("sensor-buffer")
    records = stream_table(spark, folder, "topic_messages").where(F.col("topic") == F.lit(SENSOR_TOPIC))
    _merge_stream(records.select("topic", "partition", "offset", "timestamp", "value"), buffer, RECORD_KEYS,
                  place("sensor-buffer-ckpt"), report=buffer + "-sizes")
    return read_merged(spark, buffer).select("partition", "offset", "timestamp", "value")


def kpi_history_load(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Decode KPI snapshot messages and append good ones to a history table; bad ones are quarantined."""
    place = job_folders(spark, "kpi-history-load", work)
    history, quarantine = place("kpi-history"), place("kpi-quarantine")
    records = stream_table(spark, folder, "topic_messages").where(F.col("topic") == F.lit(KPI_TOPIC))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_kpi(batch.select("partition", "offset", "value").distinct()).persist()
        good = decoded.where("is_good").drop("is_good").withColumn("topic", F.lit(KPI_TOPIC))
        merge_new_rows(good, history, ["topic", "partition", "offset"], bucket=offset_bucket(),
                       copies_identical=True)
        write_version(decoded.where(~F.col("is_good")).select("partition", "offset"), quarantine, batch_id)
        decoded.unpersist()

    drain(records.writeStream.foreachBatch(load_batch), place("kpi-history-ckpt"))
    return read_merged(spark, history).select("partition", "offset", *KPI_FIELDS)


# Reference SQL (DuckDB dialect) over the topic_messages table, used by the tests.

_SENSOR_RECORDS = """(SELECT DISTINCT * FROM topic_messages WHERE topic = 'sensor-readings')"""

DECODED_SENSOR_SQL = f"""
SELECT "partition", "offset", key AS msg_key,
  CASE WHEN json_type(value, '$.sensorId') = 'VARCHAR' THEN json_extract_string(value, '$.sensorId') END AS sensor_id,
  CASE WHEN json_type(value, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(value, '$.temperature') AS DOUBLE)
       WHEN json_type(value, '$.temperature') = 'VARCHAR'
         AND regexp_full_match(json_extract_string(value, '$.temperature'),
                               '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
         THEN TRY_CAST(trim(json_extract_string(value, '$.temperature')) AS DOUBLE) END AS temperature,
  CASE WHEN json_type(value, '$.create_time') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(value, '$.create_time'),
                              '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?')
       THEN TRY_CAST(json_extract_string(value, '$.create_time') AS TIMESTAMP) END AS create_time,
  "timestamp" AS broker_time
FROM {_SENSOR_RECORDS} WHERE json_valid(value) AND json_type(value) = 'OBJECT'
"""

SENSOR_ALERTS_SQL = f"""
SELECT "partition", "offset", sensor_id, temperature, create_time, '+I' AS row_kind
FROM ({DECODED_SENSOR_SQL}) WHERE temperature > 30.0
"""

_ALERTS = f"(SELECT * FROM ({SENSOR_ALERTS_SQL}) WHERE sensor_id IS NOT NULL AND create_time IS NOT NULL)"

ALERT_MINUTE_COUNTS_SQL = f"""
SELECT sensor_id, make_timestamp(s) AS window_start, make_timestamp(s + 60000000) AS window_end, count(*) AS alerts
FROM (SELECT sensor_id, (epoch_us(create_time) // 60000000) * 60000000 AS s FROM {_ALERTS}) GROUP BY sensor_id, s
"""

ALERT_SLIDING_COUNTS_SQL = f"""
WITH b AS (SELECT sensor_id, (epoch_us(create_time) // 5000000) * 5000000 AS s FROM {_ALERTS})
SELECT sensor_id, make_timestamp(w) AS window_start, make_timestamp(w + 10000000) AS window_end, count(*) AS alerts
FROM (SELECT sensor_id, s AS w FROM b UNION ALL SELECT sensor_id, s - 5000000 AS w FROM b) GROUP BY sensor_id, w
"""

ALERT_TOTALS_SQL = f"""
SELECT sensor_id, count(*) AS alerts FROM ({SENSOR_ALERTS_SQL}) WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""

KEY_HOUR_COUNTS_SQL = f"""
SELECT key AS msg_key, to_timestamp(s) AS window_start, to_timestamp(s + 3600) AS window_end, count(*) AS records
FROM (SELECT key, floor(epoch_us("timestamp") / 3600000000) * 3600 AS s FROM {_SENSOR_RECORDS}) GROUP BY key, s
"""

TEXT_MESSAGE_COUNTS_SQL = """
SELECT value AS message, count(*) AS count
FROM (SELECT DISTINCT * FROM topic_messages WHERE topic = 'test-topic') WHERE value IS NOT NULL GROUP BY value
"""

MESSAGE_RUNNING_COUNTS_SQL = """
SELECT "partition", "offset", value AS message,
       count(*) OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM (SELECT DISTINCT * FROM topic_messages WHERE topic = 'test-topic') WHERE value IS NOT NULL
"""

ARCHIVED_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM topic_messages
"""

SENSOR_BUFFER_SQL = f"""
SELECT "partition", "offset", "timestamp", value FROM {_SENSOR_RECORDS}
"""

KPI_HISTORY_SQL = """
SELECT "partition", "offset",
  CAST(json_extract(value, '$.mem_total_nums') AS BIGINT) AS mem_total_nums,
  CAST(json_extract(value, '$.mem_order_nums') AS BIGINT) AS mem_order_nums,
  CAST(json_extract(value, '$.order_nums') AS BIGINT) AS order_nums,
  CAST(json_extract(value, '$.buy_rate') AS DECIMAL(10,4)) AS buy_rate,
  json_extract_string(value, '$.current_dt') AS current_dt
FROM (SELECT DISTINCT * FROM topic_messages WHERE topic = 'order-topic')
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  AND list_has_all(json_keys(value), ['mem_total_nums', 'mem_order_nums', 'order_nums', 'buy_rate', 'current_dt'])
"""
