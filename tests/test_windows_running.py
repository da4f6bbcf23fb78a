import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from millrace.operators.running import keyed_running_total
from millrace.operators.windows import count_window_sum, window_sum

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def twelve(spark):
    rows = [(s, T0 + dt.timedelta(seconds=s), s + 1) for s in range(12)]
    df = spark.createDataFrame(rows, "seq long, t timestamp_ntz, n long")
    return df.withColumn("ts", F.col("t").cast("timestamp"))


def by_start(df, *keys):
    return {(int((r["window_start"] - T0).total_seconds()),) + tuple(r[k] for k in keys): r["total"]
            for r in df.collect()}


def test_tumbling_sliding_keyed_and_count_windows(spark):
    df = twelve(spark)
    assert by_start(window_sum(df, "ts", "n", "5 seconds")) == {(0,): 15, (5,): 40, (10,): 23}
    assert by_start(window_sum(df, "ts", "n", "10 seconds", "5 seconds")) == \
        {(-5,): 15, (0,): 55, (5,): 63, (10,): 23}
    keyed = window_sum(df, "ts", "n", "10 seconds", "5 seconds", keys=[(F.col("n") % 2).alias("odd")])
    assert by_start(keyed, "odd") == {(-5, 0): 6, (0, 0): 30, (5, 0): 36, (10, 0): 12,
                                      (-5, 1): 9, (0, 1): 25, (5, 1): 27, (10, 1): 11}
    groups = count_window_sum(df, "seq", "n", 5).orderBy("group_no").collect()
    assert [(r["group_no"], r["first_seq"], r["last_seq"], r["total"]) for r in groups] == [(0, 0, 4, 15), (1, 5, 9, 40)]


def test_window_on_local_time_and_all_null_window(spark):
    df = spark.createDataFrame([(T0, None), (T0 + dt.timedelta(seconds=5), 3)], "t timestamp_ntz, n int")
    got = {r["window_start"]: r["total"] for r in window_sum(df, "t", "n", "5 seconds").collect()}
    assert got == {T0: None, T0 + dt.timedelta(seconds=5): 3}


def test_running_count_of_key_sequence(spark):
    keys = list("ABACBAAACDB")
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "seq long, k string")
    got = [r["n"] for r in keyed_running_total(df, ["k"], ["seq"], None, out="n", blocks=3).orderBy("seq").collect()]
    assert got == [1, 1, 2, 1, 2, 3, 4, 5, 2, 1, 3]


def test_running_total_matches_brute_force_with_hot_key(spark):
    rng = random.Random(7)
    data = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.4 else (None if rng.random() < 0.05 else f"k{rng.randint(0, 30)}")
        val = None if rng.random() < 0.1 else rng.randint(-5, 20)
        data.append((i, rng.randint(0, 200), key, val))  # order by (t, i); t has many ties
    df = spark.createDataFrame(data, "i long, t long, k string, v int")
    got = {r["i"]: r["rt"] for r in keyed_running_total(df, ["k"], ["t", "i"], "v", out="rt", blocks=16).collect()}
    pdf = pd.DataFrame(data, columns=["i", "t", "k", "v"]).sort_values(["t", "i"])
    pdf["kk"] = pdf["k"].fillna("<null>")
    expected = {}
    for _, g in pdf.groupby("kk", sort=False):
        total, seen = 0, False
        for i, v in zip(g["i"], g["v"], strict=True):
            if not pd.isna(v):
                total += int(v)
                seen = True
            expected[i] = total if seen else None
    assert got == expected


def test_count_windows_across_many_blocks(spark):
    rng = random.Random(3)
    ids = rng.sample(range(100000), 1003)
    df = spark.createDataFrame([(i, rng.choice([None, 1, 2, 3])) for i in ids], "id long, v int")
    got = {r["group_no"]: (r["first_id"], r["last_id"], r["total"]) for r in count_window_sum(df, "id", "v", 7).collect()}
    pdf = df.toPandas().sort_values("id").reset_index(drop=True)
    assert len(got) == 1003 // 7
    for g in range(1003 // 7):
        part = pdf.iloc[g * 7:(g + 1) * 7]
        total = None if part["v"].isna().all() else int(part["v"].sum())
        assert got[g] == (int(part["id"].iloc[0]), int(part["id"].iloc[-1]), total)
