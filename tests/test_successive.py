"""Runs of successive rows against a plain loop, and the jobs built on them."""

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from millrace.operators.successive import merge_successive
from millrace.plans.access import client_sessions, shipped_once
from millrace.plans.sensors import complete_readings, hot_periods
from tests.conftest import rows

DAY = dt.datetime(2024, 1, 5)


def by_loop(data, within):
    """key, first time, last time, rows, sum of n for each run of (key, second, tie, same, n)."""
    found = []
    for key, group in groupby(sorted(data, key=lambda r: (r[0] is not None, r)), key=lambda r: r[0]):
        last = None
        for _, second, _, same, n in group:
            if last is None or last[5] != same or within is not None and second - last[2] > within:
                last = [key, second, second, 0, 0, same]
                found.append(last)
            last[2], last[3], last[4] = second, last[3] + 1, last[4] + n
    return sorted(map(tuple, found), key=repr)


@pytest.mark.parametrize("within, local", [(None, True), (7, False), (0, True)])
@pytest.mark.parametrize("block", [1, 10, 3600])
def test_runs_equal_a_loop_whatever_the_blocks(spark, within, local, block):
    """One key has most of the rows; times repeat, keys may be NULL, and runs cross one or more blocks."""
    pick = random.Random(block)
    data = [(pick.choice(["busy", "busy", "busy", "b", None]), pick.randrange(400) // 4 * 4, i, pick.random() < 0.7, pick.randint(-3, 9)) for i in range(300)]
    kind = "timestamp_ntz" if local else "timestamp"
    df = spark.createDataFrame(data, "key string, second int, tie int, hot boolean, n int").withColumn(
        "t", (F.lit(DAY).cast("timestamp") + F.make_dt_interval(secs=F.col("second"))).cast(kind)).repartition(4)
    totals = {"size": ("sum", F.lit(1)), "n": ("sum", F.col("n"))}
    runs = merge_successive(df, ["key"], ["t", "tie"], totals, same=F.col("hot"), within=within, block=block)
    seconds = [((F.col(c).cast("timestamp").cast("long") - F.lit(DAY).cast("timestamp").cast("long")).cast("int")).alias(c) for c in ("started_at", "ended_at")]
    assert rows(runs.select("key", *seconds, "size", "n", "same")) == by_loop(data, within)


def line(client, time, size="10", name="/a"):
    """A made-up access-log line."""
    return f'{client} - - [{time:%d/%b/%Y:%H:%M:%S} +0000] "GET {name} HTTP/1.1" 200 {size} "-" "-"'


def test_sessions_end_after_more_than_thirty_minutes(spark):
    half, t = dt.timedelta(minutes=30), dt.datetime(2024, 1, 5, 23, 45)
    messages = [line("1.1.1.1", t), line("1.1.1.1", t + half, "-"), line("1.1.1.1", t + 2 * half), line("1.1.1.1", t + 3 * half + dt.timedelta(seconds=1)),
                line("1.1.1.2", t, "-"), "no log line", line("1.1.1.2", t).replace("Jan", "Foo")]
    data = [("h", "p", i, m) for i, m in enumerate(messages)]
    data += [data[0], ("other host", "p", 0, messages[0]), ("h", "p", 0, messages[0].replace(" 10 ", " 11 "))]  # shipped again, another request, another text
    found = client_sessions(shipped_once(spark.createDataFrame(data, "host string, path string, line_no long, message string")))
    shown = found.select("clientip", *[F.date_format(c, "dd HH:mm:ss") for c in ("session_start", "session_end")], "requests", "total_bytes")
    assert rows(shown) == [("1.1.1.1", "05 23:45:00", "06 00:45:00", 5, 41), ("1.1.1.1", "06 01:15:01", "06 01:15:01", 1, 10),
                           ("1.1.1.2", "05 23:45:00", "05 23:45:00", 1, 0)]


def test_hot_periods_with_late_records_ties_and_redeliveries(spark):
    """Made-up readings; offsets are arrival order."""
    readings = [("a", 31, "10:00:00"), ("a", 33.5, "12:00:00"), ("a", 30, "11:00:00"), ("a", 32, "10:59:59"), ("a", 35, "12:00:00"), ("a", 30.0, "12:00:00"),
                ("a", 31, "12:00:00"), ("b", 31, "10:00:00"), ("b", None, "10:30:00"), (None, 40, "10:00:00"), ("b", 31, None), ("A", 30.1, "10:00:00")]
    value = '{{"sensorId": {}, "temperature": {}, "create_time": {}}}'
    text = lambda x, quote='"': "null" if x is None else f"{quote}{x}{quote}"
    data = [("sensor-readings", 0, i, DAY, None, value.format(text(s), text(t, ""), text(at and f"2024-01-05 {at}"))) for i, (s, t, at) in enumerate(readings)]
    data += [data[0], ("sensor-readings", 0, 99, DAY, None, "{cut"), ("test-topic", 0, 0, DAY, None, data[0][-1])]
    records = spark.createDataFrame(data, "topic string, partition int, offset long, timestamp timestamp, key string, value string")
    found = hot_periods(complete_readings(records))
    assert rows(found.select("sensor_id", F.date_format("started_at", "HH:mm:ss"), F.date_format("ended_at", "HH:mm:ss"), "readings", "max_temperature")) == [
        ("A", "10:00:00", "10:00:00", 1, 30.1), ("a", "10:00:00", "10:59:59", 2, 32.0), ("a", "12:00:00", "12:00:00", 1, 31.0),
        ("a", "12:00:00", "12:00:00", 2, 35.0), ("b", "10:00:00", "10:00:00", 1, 31.0)]
