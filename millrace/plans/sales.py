"""Reports over members and their orders: the wide order table, daily sales, retention and buyer scores.

A buyer is a member with an order. Orders without a known member count as orders but make no buyer.
The jobs reduce orders to one row per user and day (or week) before anything is joined or ordered,
so a member with a large share of all orders costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.numbers import exact_part, other_part, steady_sum
from millrace.operators.joins import left_join_spread
from millrace.operators.running import keyed_running_total
from millrace.session import fresh_dir
from millrace.sources.tables import read_table

SCORES = 5


def wide_orders(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order with the columns of the member who placed it, NULL where there is none, and ``is_member``."""
    known = members.select("user_id", "user_name", "sex", "age", "reg_time", F.lit(True).alias("is_member"))
    wide = left_join_spread(orders, known, "user_id", "order_id")
    return wide.select(*orders.columns, *known.columns[1:-1], F.coalesce("is_member", F.lit(False)).alias("is_member"))


def daily_sales(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day with orders: orders, sales, and the buyers who never ordered before or did."""
    user_days = orders.groupBy("user_id", F.to_date("add_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact_part("goods_amount")).alias("exact"), F.sum(other_part("goods_amount")).alias("other"))
    first_day = F.min("day").over(Window.partitionBy("user_id"))
    tagged = user_days.withColumn("new", F.col("day") == first_day).join(members.select("user_id", F.lit(True).alias("buyer")), "user_id", "left")
    return tagged.groupBy("day").agg(
        F.sum("n").alias("orders"), steady_sum("exact", "other").alias("sales"),
        F.count_if(F.col("buyer") & F.col("new")).alias("new_buyers"), F.count_if(F.col("buyer") & ~F.col("new")).alias("returning_buyers"))


def weekly_retention(members: DataFrame, orders: DataFrame) -> DataFrame:
    """For the buyers won in each week (from Monday), how many of them ordered in that and every later week."""
    week = F.date_sub(F.to_date("add_time"), F.weekday("add_time"))
    user_weeks = orders.where(F.col("user_id").isNotNull()).select("user_id", week.alias("week")).distinct().join(members.select("user_id"), "user_id", "left_semi")
    since = F.min("week").over(Window.partitionBy("user_id"))
    came = user_weeks.select(since.alias("cohort_week"), "week").groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("came"))
    # One row per pair of weeks from here on.
    won = came.where(F.col("cohort_week") == F.col("week")).select("cohort_week", F.col("came").alias("won"))
    last = came.agg(F.max("week").alias("last"))
    weeks = won.join(last).select("cohort_week", "won", F.explode(F.sequence("cohort_week", "last", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    buyers = F.coalesce("came", F.lit(0).cast("bigint"))
    return weeks.join(came, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), buyers.alias("buyers"), (buyers / F.col("won")).alias("share"))


def scores_by(buyers: DataFrame, value: str, score: str, total: int) -> DataFrame:
    """Each ``value`` with its score: 1 plus the whole part of five times the share of buyers with a smaller one.

    Equal values are counted first, then summed up in their order by blocks, so no task orders all buyers.
    """
    counts = buyers.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    upto = keyed_running_total(counts, [], [value], "_n", out="_upto")
    return upto.select(value, (F.floor((F.col("_upto") - F.col("_n")) * SCORES / F.lit(max(total, 1))) + 1).cast("int").alias(score))


def buyer_scores(members: DataFrame, orders: DataFrame) -> DataFrame:
    """Every buyer's last order, number of orders and amount, each scored from 1 to 5 among all buyers."""
    cents = F.round(F.col("goods_amount").try_cast("decimal(38,10)"), 2).cast("decimal(28,2)")
    buyers = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("add_time").alias("last_order_time"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(cents), F.lit(0)).cast("decimal(38,2)").alias("amount")).join(members.select("user_id"), "user_id", "left_semi").checkpoint()
    total, scored = buyers.count(), buyers
    for value, score in (("last_order_time", "recency_score"), ("orders", "frequency_score"), ("amount", "amount_score")):
        scored = scored.join(scores_by(buyers, value, score, total), value)
    return scored.select(*buyers.columns, "recency_score", "frequency_score", "amount_score")


# Entry points: (spark, folder) -> DataFrame


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "members"), read_table(spark, folder, "shop_orders")


def order_wide_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide order table to a new folder and return it."""
    out_dir = out_dir or fresh_dir(spark, "wide-orders")
    wide_orders(*_tables(spark, folder)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def daily_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    return daily_sales(*_tables(spark, folder))


def buyer_retention_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_retention(*_tables(spark, folder))


def buyer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    return buyer_scores(*_tables(spark, folder))


# Reference SQL (DuckDB dialect) over the members and shop_orders tables, used by the tests.

WIDE_ORDERS_SQL = """
SELECT o.*, m.user_name, m.sex, m.age, m.reg_time, m.user_id IS NOT NULL AS is_member
FROM shop_orders o LEFT JOIN members m ON o.user_id = m.user_id
"""

DAILY_SALES_SQL = """
WITH o AS (SELECT o.*, m.user_id AS buyer, add_time::DATE AS day, min(add_time::DATE) OVER (PARTITION BY o.user_id) AS first_day
           FROM shop_orders o LEFT JOIN members m ON o.user_id = m.user_id)
SELECT day, count(*) AS orders, coalesce(round(sum(goods_amount), 4), 0) AS sales,
       count(DISTINCT buyer) FILTER (day = first_day) AS new_buyers, count(DISTINCT buyer) FILTER (day > first_day) AS returning_buyers
FROM o GROUP BY day
"""

RETENTION_SQL = """
WITH o AS (SELECT DISTINCT user_id, date_trunc('week', add_time)::DATE AS week FROM shop_orders SEMI JOIN members USING (user_id)),
c AS (SELECT user_id, min(week) AS cohort_week FROM o GROUP BY user_id),
w AS (SELECT cohort_week, count(*) AS won, CAST(UNNEST(generate_series(cohort_week, (SELECT max(week) FROM o), INTERVAL 7 DAY)) AS DATE) AS week
      FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, buyers, buyers / won AS share
FROM (SELECT *, (SELECT count(*) FROM o JOIN c USING (user_id) WHERE o.week = w.week AND c.cohort_week = w.cohort_week) AS buyers FROM w)
"""

BUYER_SCORES_SQL = """
WITH b AS (SELECT user_id, max(add_time) AS last_order_time, count(*) AS orders,
             CAST(coalesce(sum(CAST(round(CAST(goods_amount AS DECIMAL(28,8)), 2) AS DECIMAL(28,2))) FILTER (isfinite(goods_amount)), 0)
                  AS DECIMAL(38,2)) AS amount
           FROM shop_orders SEMI JOIN members USING (user_id) GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_time) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INTEGER) AS amount_score
FROM b
"""
