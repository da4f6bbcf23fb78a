"""Member purchase KPIs from the members and orders tables.

The KPI row holds the number of members, the number of members who ordered, the
number of orders (including orders of unknown or missing users) and the buyers'
share of members, rounded half up to four decimals.

All counts come from one aggregation keyed by user id over members and orders
together: every member contributes (1 member row, 0 orders), every order
(0, 1). The partial aggregate before the shuffle collapses a user's orders, so a
member who places a large share of all orders costs one row per task. No join is
needed, and a NULL or unknown user id simply never has a member row.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.distinct import approx_distinct_by
from millrace.plans.topics import decode_kpi
from millrace.session import fresh_dir, job_folders
from millrace.sinks.tables import merge_new_rows, read_merged, stored
from millrace.sinks.topics import Topic, json_value
from millrace.sources.tables import read_table

KPI_COUNTS = ["mem_total_nums", "mem_order_nums", "order_nums"]
# Instant stamped on a KPI snapshot when the caller gives none.
DEFAULT_AS_OF = dt.datetime(2024, 2, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Local time used by the point-in-time KPI when the caller gives none.
DEFAULT_LOCAL_AS_OF = "2024-01-15 12:00:00"
ORDER_TOPIC = "order-topic"


def ratio4(numerator, denominator):
    """numerator / denominator as decimal(10,4), rounded half up; NULL for a zero denominator."""
    n = F.col(numerator).cast("decimal(20,0)")
    d = F.col(denominator).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), 4).cast("decimal(10,4)")


def purchase_kpi(members: DataFrame, orders: DataFrame) -> DataFrame:
    """One row: mem_total_nums, mem_order_nums, order_nums, buy_rate."""
    tagged = members.select("user_id", F.lit(1).alias("_m"), F.lit(0).alias("_o")).unionByName(
        orders.select("user_id", F.lit(0).alias("_m"), F.lit(1).alias("_o")))
    per_user = tagged.groupBy("user_id").agg(F.sum("_m").alias("_m"), F.sum("_o").alias("_o"))
    kpi = per_user.agg(
        F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("mem_total_nums"),
        F.count_if((F.col("_m") > 0) & (F.col("_o") > 0)).cast("bigint").alias("mem_order_nums"),
        F.coalesce(F.sum("_o"), F.lit(0)).cast("bigint").alias("order_nums"),
    )
    return kpi.withColumn("buy_rate", ratio4("mem_order_nums", "mem_total_nums"))


def utc_text(instant: dt.datetime) -> str:
    """An instant as yyyy-MM-dd'T'HH:mm:ss.SSS'Z' in UTC."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    u = instant.astimezone(dt.timezone.utc)
    return u.strftime("%Y-%m-%dT%H:%M:%S.") + f"{u.microsecond // 1000:03d}Z"


def buy_rate_snapshot(members: DataFrame, orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The KPI over all rows, stamped with ``as_of`` as ``current_dt``."""
    return purchase_kpi(members, orders).withColumn("current_dt", F.lit(utc_text(as_of)))


def buy_rate_as_of(members: DataFrame, orders: DataFrame, as_of: str) -> DataFrame:
    """The KPI counting only members registered and orders added at or before local time ``as_of``."""
    t = F.lit(as_of).cast("timestamp_ntz")
    return purchase_kpi(members.where(F.col("reg_time") <= t), orders.where(F.col("add_time") <= t))


def daily_kpi_history(members: DataFrame, orders: DataFrame) -> DataFrame:
    """The KPI as of the end of every date from the first to the last order date.

    Each input contributes daily increments: members by registration date, orders by
    order date, and buyers on the date they became buying members (the later of
    registration and first order). Running sums of these few rows per date give
    every day's KPI in one pass, instead of one KPI job per day.
    """
    order_days = orders.select(F.to_date("add_time").alias("day"), "user_id")
    first_order = (order_days.where(F.col("user_id").isNotNull())
                   .groupBy("user_id").agg(F.min("day").alias("first_day")))
    member_days = members.select("user_id", F.to_date("reg_time").alias("reg_day"))
    buyers = first_order.join(member_days, "user_id").select(F.greatest("reg_day", "first_day").alias("day"))

    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    axis = order_days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    steps = (member_days.select(F.col("reg_day").alias("day"), one.alias("m"), zero.alias("b"), zero.alias("o"))
             .unionByName(buyers.select("day", zero.alias("m"), one.alias("b"), zero.alias("o")))
             .unionByName(order_days.select("day", zero.alias("m"), zero.alias("b"), one.alias("o")))
             .unionByName(axis.select("day", zero.alias("m"), zero.alias("b"), zero.alias("o"))))
    daily = steps.groupBy("day").agg(F.sum("m").alias("m"), F.sum("b").alias("b"), F.sum("o").alias("o"))
    # One row per calendar date: the window spans dates, not events, so one task suffices.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select("day", F.sum("m").over(upto).cast("bigint").alias("mem_total_nums"),
                           F.sum("b").over(upto).cast("bigint").alias("mem_order_nums"),
                           F.sum("o").over(upto).cast("bigint").alias("order_nums"))
    result = running.join(axis, "day", "left_semi")
    return result.withColumn("buy_rate", ratio4("mem_order_nums", "mem_total_nums"))


def order_counts_per_member(members: DataFrame, orders: DataFrame) -> DataFrame:
    """user_id, user_name, orders for members with at least one order.

    Orders are counted per user before the join, so the join sees one row per user on
    each side however skewed the orders are.
    """
    counts = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"))
    return members.select("user_id", "user_name").join(counts, "user_id")


def kpi_message(kpi: DataFrame) -> DataFrame:
    """The KPI row as a topic message: NULL key, JSON value with exactly the five fields."""
    return kpi.select(F.lit(None).cast("string").alias("key"),
                      json_value(kpi, [*KPI_COUNTS, "buy_rate", "current_dt"]).alias("value"))


# Entry points: (spark, folder) -> DataFrame


def member_buy_rate(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return buy_rate_snapshot(read_table(spark, folder, "members"), read_table(spark, folder, "shop_orders"), as_of)


def member_buy_rate_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_LOCAL_AS_OF) -> DataFrame:
    return buy_rate_as_of(read_table(spark, folder, "members"), read_table(spark, folder, "shop_orders"), as_of)


def kpi_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return daily_kpi_history(read_table(spark, folder, "members"), read_table(spark, folder, "shop_orders"))


def member_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    return order_counts_per_member(read_table(spark, folder, "members"), read_table(spark, folder, "shop_orders"))


def approx_distinct_buyers_daily(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_table(spark, folder, "shop_orders").where(F.col("user_id").isNotNull())
    return approx_distinct_by(orders, [F.to_date("add_time").alias("day")], "user_id", "buyers")


def kpi_feed_publish(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     topic: Topic | None = None) -> DataFrame:
    """One scheduled run: compute the KPI snapshot, publish it, and return the published message."""
    topic = topic or Topic(ORDER_TOPIC, folder=fresh_dir(spark, "order-topic"))
    return topic.write(stored(kpi_message(member_buy_rate(spark, folder, as_of)), "kpi-message"))


def kpi_feed_roundtrip(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, topic: Topic | None = None,
                       work: str | None = None) -> DataFrame:
    """Publish the KPI snapshot, load it from the topic into the history table and return the loaded row.

    The message's key names the run, so earlier messages of the topic and rows of the history stay apart.
    A loaded row that differs from the computed KPI, or is missing, is an error.
    """
    place = job_folders(spark, "kpi-feed", work)
    topic = topic or Topic(ORDER_TOPIC, folder=place("order-topic"))
    run, columns = uuid.uuid4().hex, [*KPI_COUNTS, "buy_rate", "current_dt"]
    computed = stored(member_buy_rate(spark, folder, as_of), "kpi")
    topic.write(kpi_message(computed).withColumn("key", F.lit(run)))

    arrived = decode_kpi(topic.read(spark).where(F.col("key") == F.lit(run)), ids=("key",)).where("is_good")
    merge_new_rows(arrived.select("key", *columns), place("kpi-history"), ["key"], copies_identical=True)
    loaded = read_merged(spark, place("kpi-history")).where(F.col("key") == F.lit(run)).select(columns)
    if loaded.collect() != computed.select(columns).collect():
        raise ValueError(f"the KPI loaded from topic {topic.name!r} differs from the one published by run {run}")
    return loaded


# Reference SQL (DuckDB dialect) over the members and shop_orders tables, used by the tests.
# The rate is rounded half up in exact integer arithmetic: floor((20000 a + b) / 2b) / 10000.

def _rate(a: str, b: str) -> str:
    return (f"CAST(CASE WHEN {b} > 0 THEN CAST(({a} * 20000 + {b}) // (2 * {b}) AS DECIMAL(18,0)) * 0.0001 END"
            f" AS DECIMAL(10,4))")


_KPI_CORE = """
SELECT (SELECT count(*) FROM members WHERE {mf}) AS mem_total_nums,
       (SELECT count(DISTINCT o.user_id) FROM shop_orders o JOIN members m ON o.user_id = m.user_id
         WHERE {of} AND {mf}) AS mem_order_nums,
       (SELECT count(*) FROM shop_orders o WHERE {of}) AS order_nums
"""

BUY_RATE_SQL = f"""
SELECT mem_total_nums, mem_order_nums, order_nums, {_rate('mem_order_nums', 'mem_total_nums')} AS buy_rate,
       '2024-02-01T00:00:00.000Z' AS current_dt
FROM ({_KPI_CORE.format(mf='true', of='true')})
"""

BUY_RATE_AS_OF_SQL = f"""
SELECT mem_total_nums, mem_order_nums, order_nums, {_rate('mem_order_nums', 'mem_total_nums')} AS buy_rate
FROM ({_KPI_CORE.format(mf="reg_time <= TIMESTAMP '2024-01-15 12:00:00'",
                        of="o.add_time <= TIMESTAMP '2024-01-15 12:00:00'")})
"""

KPI_HISTORY_BACKFILL_SQL = f"""
WITH days AS (SELECT CAST(UNNEST(generate_series(min(add_time)::DATE, max(add_time)::DATE, INTERVAL 1 DAY)) AS DATE)
              AS day FROM shop_orders),
k AS (SELECT d.day,
        (SELECT count(*) FROM members m WHERE m.reg_time::DATE <= d.day) AS mem_total_nums,
        (SELECT count(DISTINCT o.user_id) FROM shop_orders o JOIN members m ON o.user_id = m.user_id
          WHERE o.add_time::DATE <= d.day AND m.reg_time::DATE <= d.day) AS mem_order_nums,
        (SELECT count(*) FROM shop_orders o WHERE o.add_time::DATE <= d.day) AS order_nums
      FROM days d)
SELECT day, mem_total_nums, mem_order_nums, order_nums, {_rate('mem_order_nums', 'mem_total_nums')} AS buy_rate
FROM k
"""

MEMBER_ORDER_COUNTS_SQL = """
SELECT m.user_id, m.user_name, count(*) AS orders FROM members m JOIN shop_orders o ON o.user_id = m.user_id
GROUP BY m.user_id, m.user_name
"""

DAILY_BUYERS_SQL = """
SELECT add_time::DATE AS day, count(DISTINCT user_id) AS buyers FROM shop_orders WHERE user_id IS NOT NULL GROUP BY 1
"""

KPI_MESSAGE_SQL = f"""
SELECT CAST(NULL AS VARCHAR) AS key,
       '{{"mem_total_nums":' || mem_total_nums || ',"mem_order_nums":' || mem_order_nums
       || ',"order_nums":' || order_nums || ',"buy_rate":' || coalesce(CAST(buy_rate AS VARCHAR), 'null')
       || ',"current_dt":"' || current_dt || '"}}' AS value
FROM ({BUY_RATE_SQL})
"""
