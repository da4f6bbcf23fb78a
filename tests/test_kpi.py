import datetime as dt
from decimal import Decimal

from millrace.plans.kpi import buy_rate_as_of, daily_kpi_history, kpi_message, purchase_kpi, utc_text

MEMBERS = "user_id long, reg_time timestamp_ntz"
ORDERS = "user_id long, add_time timestamp_ntz"
T = dt.datetime(2024, 1, 1)


def kpi(spark, members, orders):
    m = spark.createDataFrame([(u, T) for u in members], MEMBERS)
    o = spark.createDataFrame([(u, T) for u in orders], ORDERS)
    r = purchase_kpi(m, o).first()
    return r["mem_total_nums"], r["mem_order_nums"], r["order_nums"], r["buy_rate"]


def test_purchase_rate_cases(spark):
    assert kpi(spark, [1, 2], [1, 1, 1, 1]) == (2, 1, 4, Decimal("0.5000"))
    assert kpi(spark, [1, 2, 3], [1, 2, 9, None]) == (3, 2, 4, Decimal("0.6667"))
    assert kpi(spark, list(range(1, 33)), [1]) == (32, 1, 1, Decimal("0.0313"))
    assert kpi(spark, [], [1]) == (0, 0, 1, None)


def test_as_of_and_history(spark):
    m = spark.createDataFrame([(1, T), (2, T + dt.timedelta(days=2)), (3, T - dt.timedelta(days=400))], MEMBERS)
    o = spark.createDataFrame([(2, T + dt.timedelta(hours=1)), (1, T + dt.timedelta(days=1)),
                               (None, T + dt.timedelta(days=3))], ORDERS)
    r = buy_rate_as_of(m, o, "2024-01-02 12:00:00").first()
    assert (r["mem_total_nums"], r["mem_order_nums"], r["order_nums"]) == (2, 1, 2)
    hist = {r["day"]: (r["mem_total_nums"], r["mem_order_nums"], r["order_nums"]) for r in
            daily_kpi_history(m, o).collect()}
    assert hist == {dt.date(2024, 1, 1): (2, 0, 1), dt.date(2024, 1, 2): (2, 1, 2),
                    dt.date(2024, 1, 3): (3, 2, 2), dt.date(2024, 1, 4): (3, 2, 3)}


def test_message_has_exactly_five_fields(spark):
    m = spark.createDataFrame([(1, T)], MEMBERS)
    o = spark.createDataFrame([(1, T)], ORDERS)
    from pyspark.sql import functions as F
    k = purchase_kpi(m, o).withColumn("current_dt", F.lit(utc_text(dt.datetime(2024, 2, 11, 3, 4, 5, 678000))))
    msg = kpi_message(k).first()
    assert msg["key"] is None
    assert msg["value"] == ('{"mem_total_nums":1,"mem_order_nums":1,"order_nums":1,"buy_rate":1.0000,'
                            '"current_dt":"2024-02-11T03:04:05.678Z"}')
