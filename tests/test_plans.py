"""Plan-level checks: jobs stay on the JVM, filters reach the scan, hot keys are not one task."""

import datetime as dt
import os

import pytest

from millrace.plans import access, kpi, ticks, topics, visits, words
from millrace.plans.sensors import typed_readings
from millrace.plans.topics import decode_kpi
from millrace.sinks.topics import Topic

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [kpi.member_buy_rate, kpi.kpi_history_backfill, kpi.member_order_counts,
                                 kpi.approx_distinct_buyers_daily, access.access_url_count,
                                 access.access_status_window_count, access.approx_distinct_clients_hourly,
                                 visits.url_visit_count_by_line, ticks.keyed_sliding_sum,
                                 topics.sensor_alert_window_count, words.tokenize_lines, words.distinct_word_total],
                         ids=lambda f: f.__name__)
def test_batch_jobs_have_no_python_evaluation(spark, small, job):
    plan = physical(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_and_projections_reach_the_scan(spark, small):
    plan = physical(kpi.member_buy_rate_as_of(spark, small))
    assert "PushedFilters: [IsNotNull(reg_time), LessThanOrEqual(reg_time" in plan
    assert "ReadSchema: struct<user_id:bigint,add_time:timestamp_ntz>" in plan
    plan = physical(topics.sensor_reading_window_count(spark, small))
    assert "EqualTo(topic,sensor-readings)" in plan and "value" not in plan.split("ReadSchema:")[1].split(">")[0]


def test_readings_are_decoded_once_and_incomplete_ones_left_out(spark):
    """Made-up messages; a redelivered copy stays."""
    full = '{"sensorId": "a", "temperature": "31", "create_time": "2024-01-05 10:00:00"}'
    texts = [full, full, full.replace('"a"', "null"), full.replace('"31"', '"warm"'), full.replace("10:00", "25:00"), f"[{full}]", "{}", "{cut", "", None]
    data = [("sensor-readings", 0, max(i, 1), dt.datetime(2024, 1, 5), None, text) for i, text in enumerate(texts)]
    data.append(("test-topic", 0, 99, dt.datetime(2024, 1, 5), None, full))
    found = typed_readings(spark.createDataFrame(data, "topic string, partition int, offset long, timestamp timestamp, key string, value string"))
    assert [(r.offset, r.sensor_id, r.temperature) for r in found.collect()] == [(1, "a", 31.0)] * 2
    filters = [node for node in physical(found).splitlines() if "Filter " in node]
    assert filters and not any("variant" in node for node in filters)


def test_kpi_needs_no_join(spark, small):
    plan = physical(kpi.member_buy_rate(spark, small))
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_running_totals_spread_a_single_hot_key(spark):
    from millrace.operators.running import keyed_running_total
    df = spark.range(0, 4000).selectExpr("id", "'hot' AS k", "1 AS v")
    out = keyed_running_total(df, ["k"], ["id"], "v", blocks=8)
    plan = physical(out)
    assert "Window" in plan and "_rblk" in plan  # the window is partitioned by key and block
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = out.rdd.mapPartitions(lambda it: [sum(1 for _ in it)]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(parts) < 2000  # the key's rows are split over several tasks


def test_kpi_feed_round_trip(spark, small, scratch):
    topic = Topic(kpi.ORDER_TOPIC, folder=f"{scratch}/order-topic")
    as_of = dt.datetime(2024, 3, 1, 8, 30, 0, 123000, tzinfo=dt.timezone.utc)
    published = kpi.kpi_feed_publish(spark, small, as_of=as_of, topic=topic)
    records = topic.read(spark).selectExpr("0 AS partition", "0L AS offset", "value")
    loaded = decode_kpi(records).first()
    expected = kpi.member_buy_rate(spark, small, as_of=as_of).first()
    assert published.count() == 1 and loaded["is_good"]
    assert (loaded["mem_total_nums"], loaded["mem_order_nums"], loaded["order_nums"], loaded["buy_rate"],
            loaded["current_dt"]) == (expected["mem_total_nums"], expected["mem_order_nums"], expected["order_nums"],
                                      expected["buy_rate"], "2024-03-01T08:30:00.123Z")


def test_log_shipping_keeps_every_line_and_can_key_randomly(spark, small, scratch):
    from millrace.plans.access import log_shipping
    from millrace.sources.tables import read_table
    topic = Topic("log-lines", folder=f"{scratch}/topic")
    shipped = log_shipping(spark, small, topic=topic, random_keys=True)
    source = read_table(spark, small, "access_lines").select("message")
    assert shipped.exceptAll(source).count() == 0 and source.exceptAll(shipped).count() == 0
    keys = topic.read(spark).select("key")
    assert keys.where("key IS NULL").count() == 0 and keys.distinct().count() == keys.count()


def test_command_line_resolves_jobs():
    from millrace.__main__ import resolve
    assert resolve("kpi.member_buy_rate") is kpi.member_buy_rate
    with pytest.raises(SystemExit):
        resolve("member_buy_rate")
    with pytest.raises(SystemExit):
        resolve("kpi.no_such_job")
