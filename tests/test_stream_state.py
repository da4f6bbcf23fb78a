import os
import random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from millrace.operators.running import keyed_running_total
from millrace.operators.windows import count_window_sum
from millrace.sources.tables import stream_folder
from millrace.streaming.keyed_state import RunningTotals, run_item_counts, run_running_totals
from millrace.streaming.state_tables import count_window_batches, hand_on, handed_on, read_all_versions, write_version

TICKS = "tick_id long, source string, num int"


_CLOCK = [1_700_000_000]


def land_ticks(folder, name, rows):
    """Write one file of ticks with a later modification time than the files before it."""
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows, strict=True))
    table = pa.table({"tick_id": pa.array(cols[0], pa.int64()), "source": pa.array(cols[1], pa.string()),
                      "num": pa.array(cols[2], pa.int32())})
    path = os.path.join(folder, name + ".parquet")
    pq.write_table(table, path)
    _CLOCK[0] += 10
    os.utime(path, (_CLOCK[0], _CLOCK[0]))


def ticks(n, seed):
    rng = random.Random(seed)
    return [(i, rng.choice(["gen-0", "gen-0", "gen-0", "gen-1", None]), rng.choice([None, 1, 5, 10, -3]))
            for i in range(1, n + 1)]


def test_running_totals_carry_across_batches_and_restart(spark, scratch):
    """One source has most of the rows, one is NULL, and values may be NULL."""
    rows = ticks(260, 21)
    landing = f"{scratch}/in"

    def run():
        stream = stream_folder(spark, landing, TICKS, max_files_per_trigger=1)
        return run_running_totals(stream, ["source"], ["tick_id"], "num", "running_total", ["tick_id", "source"], f"{scratch}/out", f"{scratch}/ckpt")

    land_ticks(landing, "a", rows[:90])
    land_ticks(landing, "b", rows[90:200])
    run()
    land_ticks(landing, "c", rows[200:])  # arrives after a stop; state is restored from the checkpoint
    got = sorted(tuple(r) for r in run().select("tick_id", "source", "running_total").collect())
    whole = spark.createDataFrame(rows, TICKS)
    expected = sorted(tuple(r) for r in keyed_running_total(whole, ["source"], ["tick_id"], "num")
                      .select("tick_id", "source", "running_total").collect())
    assert got == expected


class KeptInMemory(dict):
    """Stands in for a state map and its handle."""

    getValue, updateValue = dict.get, dict.__setitem__

    def getMapState(self, *_):
        return self


def test_one_call_keeps_the_totals_of_many_keys():
    names, state = ["id", "_add", "_counts", "_key"], KeptInMemory()
    totals = RunningTotals(names, ["id"], ["id"], "total")
    totals.init(state)
    [first] = totals.handleInputRows((0,), iter([pd.DataFrame([(2, 5, True, "a"), (1, 1, True, "b"), (3, 0, False, "c")])]), None)
    [then] = totals.handleInputRows((0,), iter([pd.DataFrame([(5, 2, True, "b"), (4, 7, True, "a"), (6, 1, True, "b")])]), None)
    assert first["total"].tolist() == [1, 5, pd.NA] and then["total"].tolist() == [12, 3, 4]
    assert state == {("a",): (12, True), ("b",): (4, True), ("c",): (0, False)}


def test_maps_of_counts_carry_across_batches_and_restart(spark, scratch):
    rows = [(i, source, str(num)) for i, source, num in ticks(200, 3)]
    landing, found = f"{scratch}/in", None
    for name, part in (("a", rows[:50]), ("b", rows[50:60]), ("c", rows[60:])):
        land_ticks(landing, name, [(i, source, None if num == "None" else int(num)) for i, source, num in part])
        stream = stream_folder(spark, landing, TICKS, max_files_per_trigger=1).selectExpr("source", "coalesce(string(num), 'None') AS num")
        found = run_item_counts(stream, "source", "num", f"{scratch}/ckpt", "counts")
    expected = {}
    for _, source, num in rows:
        expected.setdefault(source, {}).setdefault(num, 0)
        expected[source][num] += 1
    assert {r.source: r.counts for r in found.collect()} == expected


def test_count_windows_carry_tail_across_batches(spark, scratch):
    rows = ticks(103, 9)
    landing, out, state, ckpt = (f"{scratch}/{x}" for x in ("in", "out", "state", "ckpt"))
    for i, (lo, hi) in enumerate([(0, 3), (3, 4), (4, 52), (52, 103)]):
        land_ticks(landing, f"f{i}", rows[lo:hi])
    count_window_batches(stream_folder(spark, landing, TICKS, max_files_per_trigger=1), "tick_id", "num", 5,
                         out, state, ckpt, "tick_id bigint, num int")
    got = sorted(tuple(r) for r in read_all_versions(spark, out)
                 .select("group_no", "first_tick_id", "last_tick_id", "total").collect())
    expected = sorted(tuple(r) for r in count_window_sum(spark.createDataFrame(rows, TICKS), "tick_id", "num", 5)
                      .select("group_no", "first_tick_id", "last_tick_id", "total").collect())
    assert got == expected and len(got) == 20


def test_retried_batch_replaces_its_own_output_and_state(spark, scratch):
    row = lambda v: spark.createDataFrame([("k", v)], "k string, v long")
    for batch_id, v in ((0, 1), (1, 2), (1, 3)):  # batch 1 is retried
        write_version(row(v), f"{scratch}/out", batch_id)
        hand_on(row(v), f"{scratch}/state", batch_id)
    assert sorted(r.v for r in read_all_versions(spark, f"{scratch}/out").collect()) == [1, 3]
    for batch_id, expected in ((0, []), (1, [("k", 1)]), (2, [("k", 3)])):
        assert [tuple(r) for r in handed_on(spark, f"{scratch}/state", batch_id, "k string, v long").collect()] == expected
    hand_on(row(4), f"{scratch}/state", 2)
    assert spark.read.parquet(f"{scratch}/state").count() == 2


def test_watermark_closes_windows_and_drops_rows_after_close(spark, scratch):
    import datetime as dt

    from millrace.plans.ticks import watermarked_sums
    from millrace.streaming.runner import run_append

    t0 = dt.datetime(2024, 1, 1)
    landing = f"{scratch}/in"
    batches = [[(1, 1), (6, 2)], [(4, 4), (9, 8)], [(2, 16)], [(3, 32), (5, 64)], [(20, 128)]]
    for i, rows in enumerate(batches):
        os.makedirs(landing, exist_ok=True)
        table = pa.table({"num": pa.array([n for _, n in rows], pa.int32()),
                          "birth_time": pa.array([t0 + dt.timedelta(seconds=s) for s, _ in rows], pa.timestamp("us"))})
        path = os.path.join(landing, f"b{i}.parquet")
        pq.write_table(table, path)
        _CLOCK[0] += 10
        os.utime(path, (_CLOCK[0], _CLOCK[0]))
    stream = stream_folder(spark, landing, "num int, birth_time timestamp_ntz", max_files_per_trigger=1)
    out = run_append(watermarked_sums(stream, "birth_time", "num", "5 seconds", "3 seconds"),
                     f"{scratch}/out", f"{scratch}/ckpt")
    got = {int((r["window_start"] - t0).total_seconds()): r["total"] for r in out.collect()}
    assert got == {0: 21, 5: 74}
