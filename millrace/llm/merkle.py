"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs to it.

Rows are leaves, ordered within their group (a document's source, say). Every ``RUN`` nodes in
a row are hashed into their parent until one is left, the group's subroot; the subroots, ordered by
group, are hashed into the root in the same way.

A node's rank, written in base ``RUN``, is its way through the tree. The digits are grouped away one
after the other, from the last on, and each step nests the nodes of a run in their parent. That is done in
blocks of ``RUN ** LEVELS`` nodes, so that no row outgrows a task however large a group is. The blocks'
own digests are the leaves of the next storey, which is built alike. Afterwards each storey
is unfolded again: what a block learnt from the storey above is handed down to its rows,
together with the siblings that lie nested in the block itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from millrace.llm.ranks import group_key, ranked

RUN = 16
LEVELS = 3
PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of a row: of each value its bytes' number, ``:`` and the value, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level.before, node, level.after), 256))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of a proof's digests, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level.before, level.after)), ""), 256)


def with_proofs(leaves: DataFrame, group: str, order: str, digest: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """``leaves`` with the ``subroot`` of their group, the ``root`` and a ``proof`` for each row.

    A proof lists, from the leaf upwards, the digests ``before`` and ``after`` the node in its run, joined.
    A null group is a group of its own and the first one; rows with equal ``order`` follow by their
    digest, equal rows are leaves of their own. No leaves give no rows. Columns of ``leaves`` that are named
    like a result are replaced by it.
    """
    own = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "proof")]
    rows = leaves.select(group_key(F.col(group)).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct(*own).alias("below"))

    def joined(subroots: DataFrame) -> DataFrame:
        each = subroots.select(F.lit("").alias("group"), F.col("group").alias("order"), "digest", F.struct("group", F.col("digest").alias("subroot")).alias("below"))
        tops = climb(ranked(each, "group", ["order"]), lambda top: top.select("group", "rank", F.struct(F.col("digest").alias("root")).alias("roots"), no_path()), levels)
        return tops.select("below.group", F.lit(0).cast("long").alias("rank"), F.struct("below.subroot", "roots.root").alias("roots"), "path")

    found = climb(ranked(rows, "group", ["order", "digest"]), joined, levels)
    return found.select("below.*", "roots.*", F.col("path").alias("proof"))


def no_path() -> Column:
    return F.array().cast(PATH).alias("path")


def climb(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame], levels: int) -> DataFrame:
    """Each node's ``below`` and ``rank`` with its ``path`` to the top and the ``roots`` that ``finish`` names there.

    ``nodes`` have ``group``, ``rank``, ``size`` (of the group), ``digest`` and ``below``. ``finish`` gets the single node that
    is left of each group and returns it with ``roots`` and the path from there on.
    """
    width = RUN ** levels
    blocks = rolled_up(nodes, levels).checkpoint()
    tops = blocks.select("group", F.col("block").alias("rank"), F.ceil(F.col("size") / width).alias("size"), "digest", F.struct(F.lit(0)).alias("below"))
    larger = blocks.where(F.col("size") > width).limit(1).count()
    above = climb(tops, finish, levels) if larger else finish(tops)
    return unrolled(blocks.join(above.select("group", F.col("rank").alias("block"), "roots", "path"), ["group", "block"]), levels)


def rolled_up(nodes: DataFrame, levels: int) -> DataFrame:
    """One row for each block of nodes, with its ``digest`` and the tree ``below`` it as nested arrays.

    A level exists only in groups that have more than one node there.
    """
    rows = nodes.withColumn("block", F.floor(F.col("rank") / RUN ** levels)).repartition("group", "block")
    for level in range(levels):
        rows = (rows.groupBy("group", "block", "size", F.floor(F.col("rank") / RUN).alias("parent"))
                .agg(F.sort_array(F.collect_list(F.struct("rank", "digest", "below"))).alias("below")).withColumnRenamed("parent", "rank"))
        hashed = F.sha2(F.array_join(F.col("below.digest"), ""), 256)
        rows = rows.withColumn("digest", F.when(F.col("size") > RUN ** level, hashed).otherwise(F.col("below")[0].digest))
    return rows


def unrolled(blocks: DataFrame, levels: int) -> DataFrame:
    """The nodes of blocks again, each with the path that leads from it to the top."""
    rows = blocks
    for level in reversed(range(levels)):
        digests = F.col("below.digest")
        children = F.transform("below", lambda node, i: F.struct(
            node.rank.alias("rank"), node.below.alias("below"),
            F.struct(F.array_join(F.slice(digests, 1, i), "").alias("before"), F.array_join(F.slice(digests, i + 2, RUN), "").alias("after")).alias("siblings")))
        rows = rows.select("group", "size", "roots", "path", F.inline(children))
        longer = F.concat(F.array("siblings"), "path")
        rows = rows.select("group", "size", "roots", F.when(F.col("size") > RUN ** level, longer).otherwise(F.col("path")).alias("path"), "rank", "below")
    return rows
