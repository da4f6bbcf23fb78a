"""Outer joins on keys of which a few hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is frequent when it has more than this share of the rows, so there are at most a thousand of them.
FREQUENT_SHARE = 0.001


def left_join_spread(left: DataFrame, right: DataFrame, key: str, row_id: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """``left`` joined with the matching row of ``right`` by ``key``; all rows of ``left`` stay.

    Rows of a frequent key are dealt to several tasks by ``row_id``, one for each ``share`` of the table that
    the key holds, and the key's row of ``right`` is repeated for each of them. That makes at most
    ``1 / share`` copies in all, so the list of frequent keys can be broadcast at any size of the tables.
    Rows with a NULL key have no match and are dealt to tasks by ``row_id``, too.
    """
    most = left.count() * share
    frequent = (left.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.lit(most))
                .select(key, F.ceil(F.col("_n") / F.lit(max(most, 1.0))).cast("int").alias("_copies")))
    frequent = F.broadcast(frequent)
    dealt = left.join(frequent, key, "left").withColumn(
        "_copy", F.when(F.col(key).isNull(), F.xxhash64(row_id)).otherwise(F.pmod(F.xxhash64(row_id), F.coalesce("_copies", F.lit(1)))))
    numbers = F.sequence(F.lit(0).cast("bigint"), F.coalesce("_copies", F.lit(1)).cast("bigint") - 1)
    copies = right.join(frequent, key, "left").withColumn("_copy", F.explode(numbers))
    return dealt.drop("_copies").join(copies.drop("_copies"), [key, "_copy"], "left").drop("_copy")
