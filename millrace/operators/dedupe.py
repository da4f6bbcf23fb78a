"""Collapse redelivered records to one copy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def dedupe_records(df: DataFrame, keys: Sequence[str], event_time: str | None = None,
                   delay: str | None = None, copies_identical: bool = False) -> DataFrame:
    """Keep one row per identity ``keys``.

    On a batch this is a distinct on the keys; when copies of a record are known to be
    identical rows, a distinct over all columns gives the same rows with a hash
    aggregate (no per-partition sort to pick a first value). On a stream, without ``delay`` every
    key seen is kept in the state store (exact for any redelivery gap). With
    ``event_time`` and ``delay`` the state only covers copies that arrive within
    ``delay`` of the stream's event-time watermark; use it when the source bounds
    how late a redelivery can come.
    """
    keys = list(keys)
    if df.isStreaming and event_time and delay:
        return df.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(keys)
    if copies_identical and not df.isStreaming:
        return df.distinct()
    return df.dropDuplicates(keys)
