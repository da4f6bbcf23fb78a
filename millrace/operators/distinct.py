"""Distinct counts per group in one pass: exact for small groups, estimated for large ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Nominal entries of the theta sketch, as a power of two: 2^14 = 16384 retained hashes,
# a relative standard error of about 0.8% above that size.
THETA_LG_ENTRIES = 14


def distinct_estimate(value: Column | str, lg_entries: int = THETA_LG_ENTRIES, text: bool = True) -> Column:
    """Aggregate: number of distinct non-NULL values, from a theta sketch.

    The sketch keeps every 64-bit hash until it holds ``2^lg_entries`` of them, so
    the count is exact for smaller groups; beyond that it keeps the smallest hashes
    and estimates. Partial sketches merge across tasks, so one group spread over
    many tasks costs one small sketch per task, and no value is shuffled. Pass
    ``text=False`` for non-string values (the empty-string correction is then skipped).
    """
    v = F.col(value) if isinstance(value, str) else value
    sketched = F.theta_sketch_estimate(F.theta_sketch_agg(v, lg_entries)).cast("bigint")
    if not text:
        return sketched
    # The sketch skips empty strings; an empty value present counts as one more.
    empty_seen = F.coalesce(F.max((v == F.lit("")).cast("bigint")), F.lit(0).cast("bigint"))
    return sketched + empty_seen


def approx_distinct_by(df: DataFrame, groups: Sequence[str | Column], value: str, out: str,
                       lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Estimated distinct ``value`` per group (exact below ``2^lg_entries`` distinct values)."""
    group_cols = [F.col(g) if isinstance(g, str) else g for g in groups]
    text = isinstance(df.schema[value].dataType, StringType)
    keyed = df.where(F.col(value).isNotNull()).groupBy(*group_cols)
    return keyed.agg(distinct_estimate(value, lg_entries, text).alias(out))
