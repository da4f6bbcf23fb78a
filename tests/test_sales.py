"""Sales reports over small tables of made-up members and orders."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from millrace.functions.numbers import exact_part, other_part, steady_sum
from millrace.operators.joins import left_join_spread
from millrace.plans import kpi, sales
from tests.conftest import rows

MEMBERS = "user_id long, user_name string, sex string, age int, reg_time timestamp_ntz"
ORDERS = "order_id long, order_sn string, user_id long, order_status int, goods_amount double, add_time timestamp_ntz, update_time timestamp_ntz"


def shop(spark, orders, members=range(1, 6)):
    """Members by id, and orders given as (user, day of January 2024, amount)."""
    day = lambda n: dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=n - 1)
    return (spark.createDataFrame([(m, f" name {m}", None, 150, day(1)) for m in members], MEMBERS),
            spark.createDataFrame([(i, f"s{i}", user, 0, amount, day(n), day(n)) for i, (user, n, amount) in enumerate(orders)], ORDERS).repartition(3))


def test_a_member_with_a_third_of_the_orders_is_spread_over_tasks(spark):
    """No task gets much more than its share, neither of that member's orders nor of those without a member."""
    ids = spark.range(30_000)
    user = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id")).cast("long")
    orders, members = ids.select("id", user.alias("user_id")), spark.range(20_000).select(F.col("id").alias("user_id"), F.lit("x").alias("name"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = left_join_spread(orders, members, "user_id", "id").withColumn("task", F.spark_partition_id()).cache()
        assert joined.count() == 30_000 and joined.select("id").distinct().count() == 30_000
        assert max(r["count"] for r in joined.groupBy("task").count().collect()) < 2 * 30_000 / 8
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    expected = orders.join(members, "user_id", "left")
    assert joined.drop("task").select("id", "user_id", "name").exceptAll(expected.select("id", "user_id", "name")).count() == 0


def test_wide_orders_keep_unknown_members_and_odd_values(spark):
    members, orders = shop(spark, [(1, 1, 2.5), (1, 2, None), (None, 1, 1.0), (99, 1, 1.0)])
    wide = sales.wide_orders(members, orders)
    assert rows(wide.select("order_id", "user_id", "user_name", "age", "is_member")) == [
        (0, 1, " name 1", 150, True), (1, 1, " name 1", 150, True), (2, None, None, None, False), (3, 99, None, None, False)]


def test_daily_sales_count_a_buyer_as_new_once(spark):
    members, orders = shop(spark, [(1, 3, 0.1), (1, 1, 0.2), (1, 1, None), (2, 3, 0.2), (None, 3, 0.3), (99, 2, None), (99, 1, 5.0)])
    report = sales.daily_sales(members, orders)
    assert rows(report.select(F.dayofmonth("day"), "orders", "sales", "new_buyers", "returning_buyers")) == [
        (1, 3, 5.2, 1, 0), (2, 1, 0.0, 0, 0), (3, 3, 0.6, 1, 1)]
    totals = report.agg(F.sum("orders"), F.sum("new_buyers")).first()
    assert tuple(totals) == (orders.count(), kpi.purchase_kpi(members, orders).first().mem_order_nums)


def test_sums_of_doubles_do_not_depend_on_the_order(spark):
    values = [0.1, 0.2, 0.3, 1e15, -1e15, 7.7, 3.3] * 50
    total = steady_sum(exact_part("v"), other_part("v"))
    sums = {spark.createDataFrame([(v,) for v in order], "v double").repartition(n).agg(total).first()[0]
            for order, n in ((values, 1), (values[::-1], 3), (sorted(values), 7))}
    assert sums == {580.0}
    for odd, expected in (([None], 0.0), ([1e300, 1.0], 1e300), ([math.inf, 1.0], math.inf), ([math.nan], math.nan)):
        assert spark.createDataFrame([(v,) for v in odd], "v double").agg(total).first()[0] == pytest.approx(expected, nan_ok=True)


def test_retention_has_a_row_for_every_later_week(spark):
    members, orders = shop(spark, [(1, 7, 1.0), (2, 1, 1.0), (1, 8, 1.0), (3, 8, 1.0), (1, 29, 1.0), (1, 29, 1.0), (None, 1, 1.0), (99, 31, 1.0)])
    report = sales.weekly_retention(members, orders)
    assert rows(report.select(F.dayofmonth("cohort_week"), "weeks_later", "buyers", "share")) == [
        (1, 0, 2, 1.0), (1, 1, 1, 0.5), (1, 2, 0, 0.0), (1, 3, 0, 0.0), (1, 4, 1, 0.5), (8, 0, 1, 1.0), (8, 1, 0, 0.0), (8, 2, 0, 0.0), (8, 3, 0, 0.0)]


def test_scores_are_equal_for_equal_values_and_skip_odd_amounts(spark):
    members, orders = shop(spark, [(1, 1, 1.005), (2, 2, math.nan), (3, 2, math.inf), (4, 3, None), (5, 9, -3.0), (5, 1, 10.0), (99, 1, 1.0)])
    found = sales.buyer_scores(members, orders)
    assert rows(found.select("user_id", "orders", F.col("amount").cast("double"), "recency_score", "frequency_score", "amount_score")) == [
        (1, 1, 1.01, 1, 1, 4), (2, 1, 0.0, 2, 1, 1), (3, 1, 0.0, 2, 1, 1), (4, 1, 0.0, 4, 1, 1), (5, 2, 7.0, 5, 5, 5)]
