"""Sums of floating-point numbers that do not depend on the order of the rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(28,8)"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def exact_part(value: Column | str) -> Column:
    """A double as a decimal that can be summed exactly, rounded to eight places; NULL from 10^20 on and for NaN."""
    return _c(value).try_cast(EXACT)


def other_part(value: Column | str) -> Column:
    """The doubles that ``exact_part`` leaves out."""
    return F.when(exact_part(value).isNull(), _c(value))


def steady_sum(exact: Column | str, other: Column | str) -> Column:
    """Aggregate: the sum over both parts (or over sums of them), the same for any order of the rows; 0 without values."""
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(other), F.lit(0.0))
