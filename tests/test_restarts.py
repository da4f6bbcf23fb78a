"""Jobs that are called again with the same work folder go on where they stopped."""

import pytest
from pyspark.sql import functions as F

from millrace.plans import access, kpi, orders, sensors, ticks, topics, visits, words
from millrace.session import fresh_dir
from millrace.sinks.topics import Topic

JOBS = [
    access.access_log_stream_parse, access.log_shipping, ticks.count_window_sum, ticks.running_sum, visits.map_state_count,
    visits.url_visit_running_count, words.running_line_count, words.stream_line_count, words.stream_word_count,
    words.lowercase_window_count, topics.sensor_topic_decode, topics.sensor_alerts, topics.stream_sensor_alert_count,
    topics.topic_message_count, topics.topic_message_running_count, topics.topic_archive_dedup, topics.recoverable_buffer,
    topics.kpi_history_load, sensors.sensor_latest_reading, sensors.sensor_hourly_history,
]


def content(df):
    """Row count and an order-free checksum."""
    text = df.select(F.to_json(F.struct(*df.columns)).alias("row"))
    return tuple(text.agg(F.count("*"), F.sum(F.xxhash64("row").cast("decimal(38,0)"))).first())


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_second_run_adds_nothing_twice(spark, data_root, job):
    work, folder = fresh_dir(spark, "restart"), f"{data_root}/sf0.001"
    first = content(job(spark, folder, work=work))
    assert first[0] > 0 and content(job(spark, folder, work=work)) == first


def test_new_lines_reach_a_topic_that_an_earlier_run_filled(spark, data_root):
    folder, topic = fresh_dir(spark, "landing"), Topic("lines", folder=fresh_dir(spark, "topic"))
    lines, sent = spark.read.parquet(f"{data_root}/sf0.001/access_lines.parquet"), 0
    for part in lines.randomSplit([0.5, 0.5], seed=1):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/access_lines.parquet")
        assert access.log_shipping(spark, folder, topic).count() > sent
        sent = topic.read(spark).count()
    assert sent == lines.count()


@pytest.mark.parametrize("job", [sensors.sensor_latest_reading, sensors.sensor_hourly_history], ids=lambda job: job.__name__)
def test_sensor_tables_are_the_same_for_any_order_of_arrival(spark, data_root, job):
    """Records arrive shuffled, some twice, over several runs; the reading times of one sensor never go back."""
    records = spark.read.parquet(f"{data_root}/sf0.001/topic_messages.parquet")
    expected = content(job(spark, f"{data_root}/sf0.001"))
    for seed in (1, 2):
        folder, work, newest = fresh_dir(spark, "landing"), fresh_dir(spark, "restart"), None
        for part in records.unionAll(records.sample(0.2, seed=seed)).randomSplit([0.3, 0.3, 0.4], seed=seed):
            part.orderBy(F.rand(seed)).coalesce(1).write.mode("append").parquet(f"{folder}/topic_messages.parquet")
            table = job(spark, folder, work=work)
            if "create_time" in table.columns:
                times = {r.sensor_id: r.create_time for r in table.collect()}
                assert all(times[sensor] >= time for sensor, time in (newest or {}).items())
                newest = times
        assert content(table) == expected


def test_jobs_survive_input_without_matching_records(spark, data_root):
    folder = fresh_dir(spark, "shop")
    records = spark.read.parquet(f"{data_root}/sf0.001/topic_messages.parquet")
    records.withColumn("topic", F.lit("unrelated")).coalesce(1).write.parquet(f"{folder}/topic_messages.parquet")
    for job in (topics.kpi_history_load, topics.recoverable_buffer, topics.sensor_topic_decode, topics.topic_message_running_count):
        assert job(spark, folder).count() == 0, job.__name__
    number = spark.read.parquet(f"{data_root}/sf0.001/number_ticks.parquet")
    number.limit(4).coalesce(1).write.parquet(f"{folder}/number_ticks.parquet")
    assert ticks.count_window_sum(spark, folder).count() == 0


def test_a_run_returns_only_what_it_published(spark, data_root):
    folder, topic = f"{data_root}/sf0.001", Topic("feed", folder=fresh_dir(spark, "topic"))
    for run in (1, 2):
        assert kpi.kpi_feed_publish(spark, folder, topic=topic).count() == 1
        assert topic.read(spark).count() == run
    members = spark.read.parquet(f"{folder}/members.parquet").count()
    topic = Topic("members", folder=fresh_dir(spark, "topic"))
    assert [orders.members_to_topic_json(spark, folder, topic=topic).count() for _ in range(2)] == [members] * 2


def test_members_are_published_past_the_saved_time_only(spark, data_root):
    """Each run takes the members registered since the last one; a failed publish leaves the cursor alone."""
    folder, topic, cursor = fresh_dir(spark, "shop"), Topic("lines", folder=fresh_dir(spark, "topic")), fresh_dir(spark, "cursor")
    members = spark.read.parquet(f"{data_root}/sf0.001/members.parquet")
    middle = members.approxQuantile("user_id", [0.5], 0)[0]
    half = members.where(F.col("user_id") <= middle)
    half.coalesce(1).write.parquet(f"{folder}/members.parquet")
    assert orders.table_to_topic_text(spark, folder, cursor, topic).count() == half.count()
    assert orders.table_to_topic_text(spark, folder, cursor, topic).count() == 0
    newest = half.agg(F.max("reg_time")).first()[0]
    added = members.where(F.col("user_id") > middle).withColumn("reg_time", F.lit(newest) + F.make_dt_interval(secs=F.col("user_id")))
    added.coalesce(1).write.mode("append").parquet(f"{folder}/members.parquet")

    class Broken(Topic):
        def write(self, df):
            raise ConnectionError

    with pytest.raises(ConnectionError):
        orders.table_to_topic_text(spark, folder, cursor, Broken("lines", folder=topic.folder))
    assert orders.table_to_topic_text(spark, folder, cursor, topic).count() == added.count()
    assert topic.read(spark).select("key").distinct().count() == members.count()


def test_a_kafka_topic_without_a_work_folder_is_an_error(spark, data_root):
    topic = Topic("alerts", bootstrap_servers="nowhere:9092")
    for job in (access.log_shipping, topics.sensor_alerts):
        with pytest.raises(ValueError, match="work folder"):
            job(spark, f"{data_root}/sf0.001", topic)


def test_the_kpi_round_trip_returns_this_run_only_and_fails_on_a_difference(spark, data_root, monkeypatch):
    folder, work = f"{data_root}/sf0.001", fresh_dir(spark, "kpi")
    for _ in range(2):
        assert kpi.kpi_feed_roundtrip(spark, folder, work=work).collect() == kpi.member_buy_rate(spark, folder).collect()
    assert spark.read.parquet(f"{work}/kpi-history").count() == 2
    send = Topic.write
    monkeypatch.setattr(Topic, "write", lambda self, df: send(self, df.withColumn("value", F.replace("value", F.lit('"order_nums":'), F.lit('"order_nums":1')))))
    with pytest.raises(ValueError, match="differs"):
        kpi.kpi_feed_roundtrip(spark, folder, work=work)
