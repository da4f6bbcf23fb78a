import datetime as dt
import random
import subprocess
import sys

from pyspark.sql import functions as F

from millrace.operators.distinct import approx_distinct_by
from millrace.plans.games import scheduled_games
from millrace.plans.topics import decode_sensor, sensor_alerts_of
from millrace.plans.visits import file_visits, visit_records, visits_per_url, visits_per_url_by_line

LINES = "path string, line_no long, value string"


def test_game_responses(spark):
    bodies = [
        (1, 200, '{"code":0,"results":[{"list":[{"gameName":"A","startTime":"t1","statusDesc":"ok"},'
                 '{"gameName":"B","statusDesc":null}]},{"list":{}},{},{"list":[]},{"list":[1,{"gameName":"C"}]}]}'),
        (2, 404, '{"results":[{"list":[{"gameName":"X"}]}]}'),
        (3, 200, "<html>"),
        (4, 200, '{"code":0}'),
        (5, 200, '{\n "results": [\n {"list": [{"gameName": "D", "startTime": "t", "statusDesc": "s"}]}]\n}'),
    ]
    bodies += [(i, 200, '{"results": [{"list": [{"gameName": "E"}]}]}' + end) for i, end in enumerate((" x", "]", ",{}", '{"a":1}'), 6)]
    bodies += [(10, 200, '{"results": [5, "{}", null, {"list": [{"gameName": "F"}]}, [1]]}'), (11, 200, '[{"list": [{"gameName": "G"}]}]'), (12, 200, "null")]
    df = spark.createDataFrame(bodies, "request_id long, status int, body string")
    got = sorted(tuple(r) for r in scheduled_games(df).collect())
    assert got == [(1, 0, 0, "A", "t1", "ok", "A：t1：ok"), (1, 0, 1, "B", None, None, "B：："),
                   (1, 4, 1, "C", None, None, "C：："), (5, 0, 0, "D", "t", "s", "D：t：s"), (10, 3, 0, "F", None, None, "F：：")]


LARGE_BODY = """
from pyspark.sql import functions as F
from millrace.plans.games import scheduled_games
from millrace.session import build_session

spark = build_session("local[2]", 2, **{"spark.driver.memory": "6g"})
game = '{"gameName":"' + "x" * 100 + '","startTime":"10:00","statusDesc":"on"}'
for end, games in (("]}]}", 1_000_000), ("]}]} x", 0)):
    body = F.concat(F.lit('{"results":[{"list":['), F.repeat(F.concat(F.lit(game), F.substring(F.lit(",,"), F.col("id") + 1, F.lit(1))), 999_999), F.lit(game + end))
    response = spark.range(1).select(F.lit(1).alias("request_id"), F.lit(200).alias("status"), body.alias("body"))
    assert response.select(F.length("body")).first()[0] > 145_000_000 and scheduled_games(response).count() == games
print("read in full")
"""


def test_games_of_a_body_of_150_megabytes():
    """A made-up schedule far larger than one parsed JSON value may be; it needs a session with more memory."""
    run = subprocess.run([sys.executable, "-c", LARGE_BODY], capture_output=True, text=True, timeout=600)
    assert "read in full" in run.stdout, run.stderr[-3000:]


VISITS = ('[{\n\t"@timestamp":"10/Oct/2023:13:55:36",\n\t"remote_addr":"1.1.1.1",\n\t"request":"GET",'
          '\n\t"url":"/api/a"\n},{\n\t"url":"/api/b?q=中"\n},{\n\t"url":null\n},\n5]')


def test_visit_files(spark):
    files = spark.createDataFrame([("f1", VISITS), ("f2", "[]"), ("f3", ""), ("f4", '[{"url":"/api/a"'),
                                   ("f5", VISITS)], "path string, content string")
    assert sorted(r["path"] for r in file_visits(files).where("NOT ok").collect()) == ["f3", "f4"]
    assert {r["url"]: r["count"] for r in visits_per_url(files).collect()} == {"/api/a": 2, "/api/b?q=中": 2}
    by_line = {r["url"]: r["count"] for r in visits_per_url_by_line(files).collect()}
    assert by_line == {"/api/a": 3, "/api/b?q=中": 2, "null": 2}
    recs = {(r["path"], r["pos"]): r for r in visit_records(files).collect()}
    assert sorted(recs) == [("f1", 0), ("f1", 1), ("f1", 2), ("f5", 0), ("f5", 1), ("f5", 2)]
    assert recs[("f1", 0)]["visit_time"] == dt.datetime(2023, 10, 10, 13, 55, 36)
    assert recs[("f1", 1)]["visit_time"] is None and recs[("f1", 2)]["url"] is None


def test_sensor_decoding_and_threshold(spark):
    t = dt.datetime(2024, 1, 1)
    values = ['{"sensorId":"s1","temperature":30.1,"create_time":"2024-01-01 00:00:01.5"}',
              '{"sensorId":"s1","temperature":30.0,"create_time":"2024-01-01 00:00:02"}',
              '{"sensorId":"s1","temperature":"31.5","create_time":"2024-01-01T00:00:03Z"}',
              '{"sensorId":"s2","temperature":null}', '{"sensorId":"s2","temperature":29.9}', '{"sensorId":',
              '{"temperature":"hot","sensorId":"s3"}']
    df = spark.createDataFrame([(0, i, "k", t, v) for i, v in enumerate(values)],
                               "partition int, offset long, key string, timestamp timestamp, value string")
    decoded = {r["offset"]: r for r in decode_sensor(df).collect()}
    assert decoded[0]["create_time"] == dt.datetime(2024, 1, 1, 0, 0, 1, 500000)
    assert decoded[2]["temperature"] == 31.5 and decoded[2]["create_time"] is None
    assert decoded[5]["is_json_object"] is False and decoded[6]["temperature"] is None
    assert sorted(r["offset"] for r in sensor_alerts_of(decode_sensor(df)).collect()) == [0, 2]


def test_distinct_estimate_is_exact_for_small_groups_and_close_for_large(spark):
    rng = random.Random(11)
    rows = [("big", rng.randint(0, 40000)) for _ in range(60000)]
    rows += [("small", i % 90) for i in range(5000)] + [("small", None)] + [("tiny", 1)] * 50
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: r["n"] for r in approx_distinct_by(df, ["g"], "v", "n").collect()}
    exact_big = len({v for g, v in rows if g == "big"})
    assert got["small"] == 90 and got["tiny"] == 1
    assert abs(got["big"] - exact_big) <= 0.05 * exact_big
    assert df.where(F.col("g") == "tiny").count() == 50


def test_local_times_do_not_depend_on_session_zone(spark):
    from millrace.functions.times import local_as_utc_instant, local_epoch_micros, parse_visit_time, utc_instant_as_local
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("10/Mar/2024:02:30:00",), ("03/nov/2024:01:30:00",), ("31/Feb/2024:00:00:00",)],
                                   "t string")
        got = [r[0] for r in df.select(parse_visit_time("t")).collect()]
        assert got == [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 11, 3, 1, 30), None]
        local = df.select(parse_visit_time("t").alias("x")).where("x IS NOT NULL")
        back = local.select("x", utc_instant_as_local(local_as_utc_instant("x")).alias("y"),
                            local_epoch_micros("x").alias("m")).collect()
        assert all(r["x"] == r["y"] for r in back)
        assert back[0]["m"] == 1710037800000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_distinct_estimate_counts_the_empty_string(spark):
    df = spark.createDataFrame([("g", ""), ("g", "a"), ("g", ""), ("g", None), ("h", "b")], "g string, v string")
    got = {r["g"]: r["n"] for r in approx_distinct_by(df, ["g"], "v", "n").collect()}
    assert got == {"g": 2, "h": 1}
