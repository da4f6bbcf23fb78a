"""Small relational helpers: column checks, field removal, schema conformance, changelog tags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.json import array_and_mark, json_items, json_value_of, marked_array, text_mark


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Fail fast when a required column is missing.

    Spark resolves some bare names (``user``, ``current_date``) to built-in values when
    no such column exists; checking first keeps a missing input column from silently
    becoming the session user.
    """
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"input lacks required columns {missing}; has {sorted(present)}")
    return df


def drop_fields(df: DataFrame, *names: str) -> DataFrame:
    """Remove fields; names that are not present are ignored."""
    return df.drop(*names)


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Reorder, cast and check columns against a declared record type by name."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return df.to(schema)


def as_insert_changelog(df: DataFrame, kind_col: str = "row_kind") -> DataFrame:
    """Tag an insert-only stream as a changelog: every row is an insertion (+I)."""
    return df.withColumn(kind_col, F.lit("+I"))


def compute_once(df: DataFrame, keep: Iterable[str], exprs: dict) -> DataFrame:
    """Add expensive columns (regex rewrites, JSON parses) that are evaluated once per row.

    A later filter on a column derived from these would otherwise be pushed below
    the projection with the expression inlined, running the parse twice (and before
    any redistribution of the input). Producing the columns from a one-element
    ``inline`` generator keeps them where they are: predicates can move above a
    generator's output, not below it.
    """
    packed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def with_json(df: DataFrame, keep: Iterable[str], text: str, out: str = "v") -> DataFrame:
    """``keep`` columns plus ``out``, the strict JSON parse of ``text`` (a VARIANT), parsed once per row."""
    keep = list(keep)
    staged = compute_once(df, keep, {"_items": json_items(text)})
    return staged.select(*keep, json_value_of("_items").alias(out))


def with_json_array(df: DataFrame, keep: Iterable[str], text: str, out: str = "items") -> DataFrame:
    """``keep`` columns plus ``out``, the elements of a JSON array of any length (ARRAY<VARIANT>), parsed once per row."""
    keep = list(keep)
    staged = compute_once(df, keep, {"_parsed": array_and_mark(text), "_mark": text_mark(text)})
    return staged.select(*keep, marked_array("_parsed", "_mark").alias(out))
