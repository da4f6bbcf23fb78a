import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from millrace.plans.topics import decode_kpi, offset_bucket
from millrace.plans.words import count_lines, count_words
from millrace.sinks.tables import merge_new_rows, read_merged
from millrace.sources.tables import stream_folder
from millrace.streaming.runner import drain, latest_state, run_append, run_update_aggregate, change_log_writer

LINE_SCHEMA = "path string, line_no long, value string"


_CLOCK = [1_700_000_000]


def land(folder, name, values):
    """Drop one complete file of lines into a landing folder, newer than the files before it."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({"path": [name] * len(values), "line_no": list(range(1, len(values) + 1)), "value": values})
    path = os.path.join(folder, name + ".parquet")
    pq.write_table(table, path)
    _CLOCK[0] += 10
    os.utime(path, (_CLOCK[0], _CLOCK[0]))


def test_line_counts_resume_after_stop_without_recounting(spark, scratch):
    landing, log, ckpt = f"{scratch}/in", f"{scratch}/log", f"{scratch}/ckpt"
    land(landing, "a", ["x", "y", "x", ""])
    stream = stream_folder(spark, landing, LINE_SCHEMA, max_files_per_trigger=1)
    drain(change_log_writer(count_lines(stream), log, ["line"]), ckpt)
    land(landing, "b", ["x", "", "z"])
    # a new query over the same checkpoint only reads the new file
    stream = stream_folder(spark, landing, LINE_SCHEMA, max_files_per_trigger=1)
    drain(change_log_writer(count_lines(stream), log, ["line"]), ckpt)
    got = {r["line"]: r["count"] for r in latest_state(spark, log, ["line"]).collect()}
    assert got == {"x": 3, "y": 1, "": 2, "z": 1}


def test_state_is_read_from_a_snapshot_and_the_batches_after_it(spark, scratch):
    """However many batches a log has, only the last few are read; a cut-off snapshot does not count."""
    landing, log = f"{scratch}/in", f"{scratch}/log"
    for i in range(8):
        land(landing, f"f{i}", ["every", f"only {i}"])
    stream = stream_folder(spark, landing, LINE_SCHEMA, max_files_per_trigger=1)
    drain(change_log_writer(count_lines(stream), log, ["line"], snapshot_every=3), f"{scratch}/ckpt")
    os.makedirs(f"{log}/snapshot-999")
    state = latest_state(spark, log, ["line"])
    assert {r["line"]: r["count"] for r in state.collect()} == {"every": 8, **{f"only {i}": 1 for i in range(8)}}
    assert {os.path.basename(os.path.dirname(f)) for f in state.inputFiles()} == {"snapshot-5", "changes-5"}


def test_word_counts_over_several_batches_equal_batch_counts(spark, scratch):
    landing = f"{scratch}/in"
    files = [["a b", "a  b"], ["b c ", "  "], [""]]
    for i, vals in enumerate(files):
        land(landing, f"f{i}", vals)
    stream = stream_folder(spark, landing, LINE_SCHEMA, max_files_per_trigger=1)
    state = run_update_aggregate(count_words(stream), ["word"], f"{scratch}/log", f"{scratch}/ckpt")
    batch = count_words(spark.read.parquet(landing))
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, batch.collect()))


def test_append_table_is_exactly_once_across_restarts(spark, scratch):
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    land(landing, "a", ["1", "2"])
    run_append(stream_folder(spark, landing, LINE_SCHEMA), table, ckpt)
    run_append(stream_folder(spark, landing, LINE_SCHEMA), table, ckpt)  # nothing new
    land(landing, "b", ["3"])
    out = run_append(stream_folder(spark, landing, LINE_SCHEMA), table, ckpt)
    assert sorted(r["value"] for r in out.collect()) == ["1", "2", "3"]


def records(spark, rows):
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value string")


def test_merge_new_rows_is_idempotent_and_drops_redeliveries(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    table = f"{scratch}/archive"
    first = records(spark, [("s", 0, 1, t, "a"), ("s", 0, 2, t, "b"), ("s", 0, 2, t, "b")])
    merge_new_rows(first, table, ["topic", "partition", "offset"], bucket=offset_bucket())
    merge_new_rows(first, table, ["topic", "partition", "offset"], bucket=offset_bucket())  # replayed batch
    merge_new_rows(records(spark, [("s", 0, 2, t, "b"), ("s", 1, 2, t, "c")]), table,
                   ["topic", "partition", "offset"], bucket=offset_bucket())
    got = sorted((r["partition"], r["offset"], r["value"]) for r in read_merged(spark, table).collect())
    assert got == [(0, 1, "a"), (0, 2, "b"), (1, 2, "c")]


def test_kpi_decoding_goodness(spark):
    t = dt.datetime(2024, 1, 1)
    values = [
        '{"mem_order_nums":3,"buy_rate":0.25,"mem_total_nums":12,"order_nums":37,"current_dt":"2024-02-11T03:04:05.678Z"}',
        '{"order_nums":4,"current_dt":"x","mem_total_nums":2,"buy_rate":null,"mem_order_nums":1,"extra":1}',
        '{"order_nums":4,"current_dt":"x","mem_total_nums":2,"buy_rate":0.5}',
        '{"order_nums":4,',
    ]
    df = records(spark, [("order-topic", 0, i, t, v) for i, v in enumerate(values)])
    got = {r["offset"]: r for r in decode_kpi(df).collect()}
    assert [got[i]["is_good"] for i in range(4)] == [True, True, False, False]
    assert str(got[0]["buy_rate"]) == "0.2500" and got[0]["current_dt"] == "2024-02-11T03:04:05.678Z"
    assert got[1]["buy_rate"] is None
    assert df.where(F.col("offset") >= 0).count() == 4


def land_records(folder, name, rows):
    """One landed file of topic records (made-up readings for the test)."""
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows, strict=True))
    table = pa.table({"topic": list(cols[0]), "partition": pa.array(cols[1], pa.int32()),
                      "offset": pa.array(cols[2], pa.int64()),
                      "timestamp": pa.array(cols[3], pa.timestamp("us", tz="UTC")),
                      "key": list(cols[4]), "value": list(cols[5])})
    path = os.path.join(folder, name + ".parquet")
    pq.write_table(table, path)
    _CLOCK[0] += 10
    os.utime(path, (_CLOCK[0], _CLOCK[0]))


def test_alert_counts_drop_copies_redelivered_in_later_batches(spark, scratch):
    from millrace.plans.topics import alert_records

    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def reading(offset, sensor, temp):
        value = '{"sensorId":"%s","temperature":%s,"create_time":"2024-01-01 00:00:0%d"}' % (sensor, temp, offset % 10)
        return ("sensor-readings", 0, offset, t + dt.timedelta(seconds=offset), sensor, value)

    first = [reading(1, "s1", 31.0), reading(2, "s1", 30.0), reading(3, "s2", 35.5)]
    second = [reading(1, "s1", 31.0), reading(4, "s1", 40.0), reading(3, "s2", 35.5), reading(5, "s2", "null")]
    landing, log, ckpt = f"{scratch}/in", f"{scratch}/log", f"{scratch}/ckpt"
    schema = "topic string, partition int, offset long, timestamp timestamp, key string, value string"

    def run():
        stream = stream_folder(spark, landing, schema, max_files_per_trigger=1)
        counts = alert_records(stream).groupBy("sensor_id").count()
        return run_update_aggregate(counts, ["sensor_id"], log, ckpt)

    land_records(landing, "a", first)
    run()
    land_records(landing, "b", second)  # copies of offsets 1 and 3 arrive again after a restart
    got = {r["sensor_id"]: r["count"] for r in run().collect()}
    assert got == {"s1": 2, "s2": 1}
