"""Jobs that move member and order rows to topics and mirrors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import tab_line
from millrace.session import fresh_dir
from millrace.sinks.changes import append_changes, latest_state
from millrace.sinks.files import path_exists
from millrace.sinks.tables import CursorStore, stored
from millrace.sinks.topics import Topic, json_value
from millrace.sources.jdbc import rows_after
from millrace.sources.tables import read_table

ORDER_COLUMNS = ["order_id", "order_sn", "user_id", "order_status", "goods_amount", "add_time", "update_time"]


def members_as_messages(members: DataFrame) -> DataFrame:
    """key = user id in decimal, value = the whole member row as JSON with NULLs kept."""
    return members.select(F.col("user_id").cast("string").alias("key"), json_value(members).alias("value"))


def orders_as_messages(orders: DataFrame) -> DataFrame:
    """order_id, value = every column of the order as JSON with NULLs kept."""
    return orders.select("order_id", json_value(orders).alias("value"))


def publish_new_orders(orders_reader, topic: Topic, cursor: CursorStore, start=0) -> DataFrame:
    """One incremental run: publish orders past the saved cursor, then save the new cursor.

    The run fixes its batch before publishing (it is written to the topic from a
    single plan), and saves the largest published order_id only after the publish
    succeeded; an empty run keeps the cursor. A rerun after a failure starts from
    the last saved cursor.
    """
    after = cursor.load(start)
    batch = orders_as_messages(rows_after(orders_reader, "order_id", after))
    spark = batch.sparkSession
    staged = fresh_dir(spark, "orders-batch")
    batch.write.parquet(staged)
    published = spark.read.parquet(staged)
    topic.write(published.select(F.col("order_id").cast("string").alias("key"), "value"))
    newest = published.agg(F.max("order_id")).first()[0]
    if newest is not None:
        cursor.save(int(newest))
    return published


def members_as_lines(members: DataFrame) -> DataFrame:
    """user_id, reg_time, value = the five member columns as one tab-separated line."""
    time = F.date_format("reg_time", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return members.select("user_id", "reg_time", tab_line(*map(F.col, ("user_id", "user_name", "sex", "age")), time).alias("value"))


def publish_new_members(members_reader, topic: Topic, cursor: CursorStore) -> DataFrame:
    """One incremental run: publish members registered after the saved cursor, then save the newest time.

    The batch is fixed before it is sent, and the cursor is saved only after that succeeded: a run that
    fails is repeated in full, and a run without new members leaves the cursor alone.
    """
    batch = stored(members_as_lines(rows_after(members_reader, "reg_time", cursor.load())), "members-batch")
    topic.write(batch.select(F.col("user_id").cast("string").alias("key"), "value"))
    newest = batch.agg(F.max("reg_time")).first()[0]
    if newest is not None:
        cursor.save(newest)
    return batch.select("user_id", "value")


def mirror_changes(orders_reader, mirror: str, cursor: CursorStore) -> None:
    """One mirror run: store the rows updated after the saved cursor, then save the newest update_time.

    Changed rows are appended, never written over stored ones. A run that fails before its cursor is saved is
    repeated under the same number.
    """
    batch = stored(rows_after(orders_reader, "update_time", cursor.load()), "mirror-batch")
    newest = batch.agg(F.max("update_time")).first()[0]
    if newest is not None or not path_exists(batch.sparkSession, mirror):
        append_changes(batch, mirror, ["order_id"], cursor.next_run() - 1)
    if newest is not None:
        cursor.save(newest)


# Entry points: (spark, folder) -> DataFrame


def members_to_topic_json(spark: SparkSession, folder: str, topic: Topic | None = None) -> DataFrame:
    topic = topic or Topic("members", folder=fresh_dir(spark, "members-topic"))
    return topic.write(stored(members_as_messages(read_table(spark, folder, "members")), "members-batch"))


def table_to_topic_text(spark: SparkSession, folder: str, cursor_path: str | None = None, topic: Topic | None = None) -> DataFrame:
    """Members registered since the last run as plain lines of text; without a saved cursor all of them."""
    topic = topic or Topic("member-lines", folder=fresh_dir(spark, "member-lines-topic"))
    cursor = CursorStore(spark, cursor_path or fresh_dir(spark, "member-lines-cursor"), "timestamp_ntz")
    return publish_new_members(lambda: read_table(spark, folder, "members"), topic, cursor)


def orders_to_topic_incremental(spark: SparkSession, folder: str, cursor_path: str | None = None,
                                topic: Topic | None = None) -> DataFrame:
    topic = topic or Topic("orders", folder=fresh_dir(spark, "orders-topic"))
    cursor = CursorStore(spark, cursor_path or fresh_dir(spark, "orders-cursor"), "bigint")
    published = publish_new_orders(lambda: read_table(spark, folder, "shop_orders"), topic, cursor)
    return published.select("order_id", "value")


def orders_mirror_upsert(spark: SparkSession, folder: str, mirror: str | None = None,
                         cursor_path: str | None = None, runs: int = 2) -> DataFrame:
    """Run the mirror merge ``runs`` times (later runs find no changes) and return the mirror."""
    mirror = mirror or fresh_dir(spark, "orders-mirror")
    cursor = CursorStore(spark, cursor_path or fresh_dir(spark, "orders-mirror-cursor"), "timestamp_ntz")
    for _ in range(runs):
        mirror_changes(lambda: read_table(spark, folder, "shop_orders"), mirror, cursor)
    return latest_state(spark, mirror, ["order_id"]).select(*ORDER_COLUMNS)


# Reference SQL (DuckDB dialect) over the members and shop_orders tables, used by the tests.

MEMBER_MESSAGES_SQL = """
SELECT CAST(user_id AS VARCHAR) AS key,
       CAST(json_object('user_id', user_id, 'user_name', user_name, 'sex', sex, 'age', age,
                        'reg_time', strftime(reg_time, '%Y-%m-%dT%H:%M:%S.%f')) AS VARCHAR) AS value
FROM members
"""

def _escaped(column: str) -> str:
    for code, escape in ((92, "\\\\"), (9, "\\t"), (10, "\\n"), (13, "\\r")):
        column = f"replace({column}, chr({code}), '{escape}')"
    return f"coalesce({column}, '\\N')"


MEMBER_LINES_SQL = f"""
SELECT user_id, concat_ws(chr(9), user_id, {_escaped('user_name')}, {_escaped('sex')}, coalesce(CAST(age AS VARCHAR), '\\N'),
                          strftime(reg_time, '%Y-%m-%d %H:%M:%S.%f')) AS value
FROM members
"""

ORDER_MESSAGES_SQL = """
SELECT order_id,
       CAST(json_object('order_id', order_id, 'order_sn', order_sn, 'user_id', user_id, 'order_status', order_status,
                        'goods_amount', goods_amount, 'add_time', strftime(add_time, '%Y-%m-%dT%H:%M:%S.%f'),
                        'update_time', strftime(update_time, '%Y-%m-%dT%H:%M:%S.%f')) AS VARCHAR) AS value
FROM shop_orders WHERE order_id > 0
"""

MIRRORED_ORDERS_SQL = "SELECT * FROM shop_orders"
