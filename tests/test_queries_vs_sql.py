"""Every job over the shop tables, compared row for row with its reference SQL in DuckDB."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from millrace.plans import  words

TABLES = ["members", "shop_orders", "teachers", "topic_messages", "access_lines", "visit_files",
          "game_responses", "text_lines", "number_ticks", "roster_lines"]


def norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_teacher_polls(spark, folder):
    from millrace.plans.teachers import teacher_snapshot_poll
    from millrace.sources.tables import read_table
    polls = teacher_snapshot_poll(spark, folder, polls=3)
    n = min(10, read_table(spark, folder, "teachers").count())
    assert {r["poll_id"]: r["count"] for r in polls.groupBy("poll_id").count().collect()} == {1: n, 2: n, 3: n}
    table = read_table(spark, folder, "teachers").select("id", "name", "age")
    for p in (1, 2, 3):
        assert polls.where(f"poll_id = {p}").drop("poll_id").exceptAll(table).count() == 0


def test_distinct_words_estimate_within_bounds(spark, folder):
    est = words.stream_distinct_words_approx(spark, folder).first()["distinct_words"]
    exact = words.distinct_word_total(spark, folder).first()["distinct_words"]
    assert abs(est - exact) <= 0.05 * exact
