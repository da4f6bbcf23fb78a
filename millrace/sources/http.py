"""HTTP ingestion: fetch a table of URLs on the executors and keep each status and body.

The fetch runs in ``mapInPandas``, one Arrow batch of URLs at a time, spread over the
tasks of the URL table. The fetch function is injectable so that jobs can be tested
without a network; the default uses the standard library with a time limit.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType, TimestampType

Fetch = Callable[[str, float], tuple[int, str]]


def urllib_fetch(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; returns (status, body). Network failures give status -1 and the error text."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError) as err:
        return -1, str(err)


def fetch_urls(urls: DataFrame, url_col: str = "url", fetch: Fetch = urllib_fetch, timeout: float = 10.0) -> DataFrame:
    """The rows of ``urls`` with the status, body and time of their responses.

    Every use of the result fetches again; store it first where it is used more than once.
    """
    schema = StructType(list(urls.schema.fields)).add("status", IntegerType()).add("body", StringType()).add("fetched_at", TimestampType())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [fetch(u, timeout) for u in pdf[url_col]]
            yield pdf.assign(status=[s for s, _ in out], body=[b for _, b in out], fetched_at=pd.Timestamp.now(tz="UTC"))

    return urls.mapInPandas(run, schema)


def non_ok(responses: DataFrame) -> DataFrame:
    """Responses whose status is not 200."""
    return responses.where(F.col("status") != F.lit(200))
