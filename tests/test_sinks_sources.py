import os

import pytest
from pyspark.sql import functions as F

from millrace.plans.orders import mirror_changes, publish_new_orders
from millrace.plans.words import read_word_counts, write_word_counts
from millrace.sinks.changes import latest_state
from millrace.sinks.tables import CursorStore, create_declared_table, insert_by_name
from millrace.sinks.topics import Topic, json_value
from millrace.sources.http import fetch_urls, non_ok
from millrace.sources.jdbc import snapshot_polls


def test_word_count_text_round_trip_and_refusal(spark, scratch):
    counts = spark.createDataFrame([("a,b", 2), ("(x)", 1), ("", 3), ("tab\there", 1), ("cr\rx", 1)],
                                   "word string, count long")
    out = os.path.join(scratch, "counts")
    write_word_counts(counts, out)
    lines = sorted(r["value"] for r in spark.read.option("lineSep", "\n").text(out).collect())
    assert "(a,b,2)" in lines and "(,3)" in lines
    assert sorted(map(tuple, read_word_counts(spark, out).collect())) == sorted(map(tuple, counts.collect()))
    with pytest.raises(FileExistsError):
        write_word_counts(counts, out)


def test_json_value_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None, "名 ")], "user_id long, age int, user_name string")
    assert df.select(json_value(df).alias("v")).first()["v"] == '{"user_id":1,"age":null,"user_name":"名 "}'


def orders(spark, rows):
    return spark.createDataFrame(rows, "order_id long, order_sn string, update_time timestamp_ntz")


def test_incremental_publish_cursor(spark, scratch):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    table = orders(spark, [(i, f"sn{i}", t) for i in range(1, 6)])
    topic = Topic("orders", folder=f"{scratch}/topic")
    cursor = CursorStore(spark, f"{scratch}/cursor", "bigint")
    cursor.save(3)
    first = publish_new_orders(lambda: table, topic, cursor)
    assert sorted(r["order_id"] for r in first.collect()) == [4, 5] and cursor.load() == 5
    again = publish_new_orders(lambda: table, topic, cursor)
    assert again.count() == 0 and cursor.load() == 5
    assert topic.read(spark).count() == 2


def test_mirror_follows_changes_and_survives_a_crash_before_the_cursor_is_saved(spark, scratch, monkeypatch):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    v1 = orders(spark, [(1, "a", t), (2, "b", t)])
    v2 = orders(spark, [(1, "a", t), (2, "B", t + dt.timedelta(hours=1)), (3, "c", t + dt.timedelta(hours=2))])
    v3 = orders(spark, [(1, "a", t), (2, "B", t + dt.timedelta(hours=1)), (3, "C", t + dt.timedelta(hours=3))])
    mirror, cursor = f"{scratch}/mirror", CursorStore(spark, f"{scratch}/cursor", "timestamp_ntz")
    mirrored = lambda: sorted((r["order_id"], r["order_sn"]) for r in latest_state(spark, mirror, ["order_id"]).collect())
    mirror_changes(lambda: v1.limit(0), mirror, cursor)
    assert mirrored() == [] and cursor.load() is None
    mirror_changes(lambda: v1, mirror, cursor)
    with monkeypatch.context() as crash:
        crash.setattr(CursorStore, "save", lambda self, value: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            mirror_changes(lambda: v2, mirror, cursor)
    assert cursor.load() == t
    for version, expected in ((v2, [(1, "a"), (2, "B"), (3, "c")]), (v2, [(1, "a"), (2, "B"), (3, "c")]), (v3, [(1, "a"), (2, "B"), (3, "C")])):
        mirror_changes(lambda: version, mirror, cursor)
        assert mirrored() == expected
    assert cursor.load() == t + dt.timedelta(hours=3)


def test_declared_table_binds_by_name(spark, scratch):
    create_declared_table(spark, "test_user_urls", "user STRING, url STRING", f"{scratch}/t")
    insert_by_name(spark.createDataFrame([("/a", "ann")], "url string, user string"), "test_user_urls")
    assert [tuple(r) for r in spark.table("test_user_urls").collect()] == [("ann", "/a")]


def test_snapshot_polls(spark):
    teachers = spark.createDataFrame([(i, f"t{i}", str(30 + i)) for i in range(12)] + [(None, "n", None)],
                                     "id int, name string, age string")
    polls = snapshot_polls(lambda: teachers, 2, 10)
    per_poll = {r["poll_id"]: r["count"] for r in polls.groupBy("poll_id").count().collect()}
    assert per_poll == {1: 10, 2: 10}
    for p in (1, 2):
        assert polls.where(f"poll_id = {p}").drop("poll_id").exceptAll(teachers).count() == 0


def test_fetch_urls_offline(spark):
    # made-up responses from an in-process fetch function
    def fake(url, timeout):
        return (200, '{"ok": true}') if url.endswith("/1") else (503, "down")

    urls = spark.createDataFrame([("http://h/1",), ("http://h/2",)], "url string")
    got = {r["url"]: r["status"] for r in fetch_urls(urls, fetch=fake, timeout=1.0).collect()}
    assert got == {"http://h/1": 200, "http://h/2": 503}
    assert non_ok(fetch_urls(urls, fetch=fake)).count() == 1
    assert urls.select(F.lit(1)).count() == 2


def test_schedule_from_fetched_urls_keeps_failures_apart(spark, scratch):
    """Status 200, another status and a timeout, with a made-up service that is asked once per url."""
    from millrace.plans.games import game_schedule_ingest

    def fake(url, timeout):
        with open(f"{scratch}/asked", "a") as asked:
            asked.write(url + "\n")
        answers = {"a": (200, '{"results": [{"list": [{"gameName": "Chess"}]}]}'), "b": (404, "<html>"), "c": (-1, "timed out")}
        return answers[url] if timeout == 2.5 else (200, "")

    urls = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "request_id long, url string")
    games = game_schedule_ingest(spark, scratch, urls, fake, timeout=2.5, work=f"{scratch}/work")
    assert [(r.request_id, r.game_name) for r in games.collect()] == [(1, "Chess")] and games.count() == 1
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/work/failed-responses").collect())) == [(2, "b", 404), (3, "c", -1)]
    assert sorted(open(f"{scratch}/asked").read().split()) == ["a", "b", "c"]
