"""Running totals and counts per key, in a given order, without hot-key tasks.

A plain ``sum(...) OVER (PARTITION BY key ORDER BY t)`` sends every row of a key to
one task; one key holding a third of the data would stall the job. Instead:

1. cut the first order column into quantile blocks (``approxQuantile`` on a sample,
   a bounded list of split points, then a JVM-side binary search per row);
2. aggregate each (key, block) to one subtotal and prefix-sum those subtotals per key
   (a key has at most one subtotal per block);
3. run the window inside each (key, block) and add the carried-in subtotal.

A hot key is thus spread over as many tasks as there are blocks. Ties of the first
order column always fall in the same block, so the order within a key is exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from millrace.functions.times import local_epoch_micros


def _ordinal(df: DataFrame, name: str) -> Column:
    """A double that rises with the column's order (timestamps as epoch microseconds)."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, TimestampType):
        c = F.unix_micros(c)
    elif isinstance(dtype, TimestampNTZType):
        c = local_epoch_micros(c)
    elif isinstance(dtype, DateType):
        c = F.unix_date(c)
    return F.coalesce(c.cast("double"), F.lit(-math.inf))


# Target input bytes per block, and the largest number of blocks (split points are
# computed and shipped to every task, so their number is bounded).
BLOCK_BYTES = 256 * 1024 * 1024
MAX_BLOCKS = 1 << 16
# Sampled rows per block used to place the split points.
SAMPLE_ROWS_PER_BLOCK = 64


def _estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of the DataFrame (file sizes for scans); 0 if unknown."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return 0


def default_blocks(df: DataFrame) -> int:
    """Blocks per job: at least four per shuffle partition, and enough that a block holds
    about ``BLOCK_BYTES`` of input, up to ``MAX_BLOCKS``."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    by_size = _estimated_bytes(df) // BLOCK_BYTES
    return int(min(MAX_BLOCKS, max(4, 4 * parts, by_size)))


def quantile_block(df: DataFrame, ordinal_col: str, out: str, blocks: int) -> DataFrame:
    """Add ``out``: the quantile block (0, 1, ...) of ``ordinal_col``, rising with it.

    Split points come from ``approxQuantile`` on a seeded sample of about
    ``SAMPLE_ROWS_PER_BLOCK`` rows per block (the whole column when it is small), so
    their cost does not grow with the input. Uneven split points only unbalance
    blocks; the running totals stay exact whatever they are.
    """
    probs = [i / blocks for i in range(1, blocks)]
    column = df.select(ordinal_col)
    bytes_estimate = _estimated_bytes(df)
    rows_estimate = bytes_estimate // 16 if bytes_estimate else 0
    wanted = SAMPLE_ROWS_PER_BLOCK * blocks
    if rows_estimate > 4 * wanted:
        column = column.sample(withReplacement=False, fraction=wanted / rows_estimate, seed=17)
    bounds = column.approxQuantile(ordinal_col, probs, 1.0 / (4.0 * blocks)) if probs else []
    splits = sorted({b for b in bounds if b is not None and math.isfinite(b)})
    splits = [-math.inf, *splits, math.inf]
    if len(splits) < 3:
        splits = [-math.inf, 0.0, math.inf]
    return Bucketizer(splits=splits, inputCol=ordinal_col, outputCol=out, handleInvalid="keep").transform(df)


def keyed_running_total(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value: str | None,
                        out: str = "running_total", blocks: int | None = None) -> DataFrame:
    """Add ``out``: per key, the sum of ``value`` (or the row count when ``value`` is None)
    over all rows at or before this one in ``order_cols`` order.

    With a value column the result follows SQL: NULL values add nothing, and the total
    is NULL until the key's first non-NULL value. ``order_cols`` must order rows
    uniquely within a key for the totals to be deterministic.
    """
    keys = list(keys)
    blocks = blocks or default_blocks(df)
    staged = df.withColumn("_rord", _ordinal(df, order_cols[0]))
    staged = quantile_block(staged, "_rord", "_rblk", blocks).drop("_rord")
    val = F.col(value).cast("bigint") if value else F.lit(1).cast("bigint")
    staged = staged.withColumn("_rval", val)

    seg = staged.groupBy(*keys, "_rblk").agg(F.sum("_rval").alias("_seg"))
    before = Window.partitionBy(*keys).orderBy("_rblk").rowsBetween(Window.unboundedPreceding, -1)
    carry = seg.select(*[F.col(k).alias(f"_ck_{i}") for i, k in enumerate(keys)],
                       F.col("_rblk").alias("_cblk"), F.sum("_seg").over(before).alias("_carry"))
    cond = [staged[k].eqNullSafe(carry[f"_ck_{i}"]) for i, k in enumerate(keys)]
    cond.append(staged["_rblk"] == carry["_cblk"])
    joined = staged.join(carry, cond, "inner")

    upto = Window.partitionBy(*keys, "_rblk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    part = F.sum("_rval").over(upto)
    total = F.when(part.isNull() & F.col("_carry").isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(part, F.lit(0)))
    result = joined.withColumn(out, total)
    drop = ["_rblk", "_rval", "_cblk", "_carry", *[f"_ck_{i}" for i in range(len(keys))]]
    return result.drop(*drop)
