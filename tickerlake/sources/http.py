"""Fetching provider responses in parallel on the executors.

Keys are spread over a bounded number of partitions (the number of
concurrent requests); each task calls the transport for its keys and emits
one row per request: the body, or the transport error. The fetched rows
are materialised once in the shared checkpoint folder before anything else
reads them, so a request is not repeated by later stages; each row then
gets its arrival order ``seq``, which continues that of the store it goes to.
The loaders can read the result as it is.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.operators.loading import number_rows
from tickerlake.session import cut_lineage

ANSWER_SCHEMA = "fetched_at timestamp, status int, body string, error string"

Transport = Callable[[str], tuple[int | None, str | None]]


class HttpTransport:
    """GET with a timeout and bounded retries. A token, when set, is added
    to the request only, never to the stored URL."""

    def __init__(self, token: str | None = None, timeout: float = 10.0, retries: int = 2, backoff: float = 0.5):
        self.token = token
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def __call__(self, url: str) -> tuple[int | None, str | None]:
        target = url if not self.token else f"{url}{'&' if '?' in url else '?'}token={self.token}"
        last: Exception | None = None
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(target, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as exc:
                if attempt < self.retries and (exc.code == 429 or exc.code >= 500):
                    time.sleep(self.backoff * (2**attempt))
                    continue
                return exc.code, exc.read().decode("utf-8", errors="replace")
            except Exception as exc:
                last = exc
                time.sleep(self.backoff * (2**attempt))
        raise ConnectionError(str(last))


def request(rows: DataFrame, url: Column, transport: Transport, concurrency: int = 8) -> DataFrame:
    """Request one URL for each row; the rows with ``fetched_at``, ``status``, ``body`` and ``error``.

    Every reading of the result requests again: store it before anything else uses it."""
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = []
            for target in batch.pop("__url"):
                fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                try:
                    answers.append((fetched_at, *transport(target), None))
                except Exception as exc:
                    answers.append((fetched_at, None, None, f"{type(exc).__name__}: {exc}"))
            columns = list(zip(*answers)) or [()] * 4
            yield batch.assign(**dict(zip(("fetched_at", "status", "body", "error"), columns)))

    schema = T.StructType([*rows.schema, *T.StructType.fromDDL(ANSWER_SCHEMA)])
    return rows.withColumn("__url", url).repartition(concurrency).mapInPandas(fetch, schema)


def api_fetch(keys: DataFrame, key: str, url: Column, transport: Transport, concurrency: int = 8,
              after: int = 0, run_date: dt.date | None = None) -> DataFrame:
    """One request per key; returns seq, request_symbol, run_date, url,
    fetched_at, status, body, error. ``seq`` follows request time (then key)
    and starts above ``after``, the greatest one stored so far: loaders take
    equal ones for copies. All rows have the same ``run_date``, by default
    today's (UTC)."""
    day = run_date or dt.datetime.now(dt.timezone.utc).date()
    requests = keys.select(keys[key].alias("request_symbol"), url.alias("url"))
    fetched = cut_lineage(request(requests, F.col("url"), transport, concurrency))
    return number_rows(fetched, ["fetched_at", "request_symbol", "url"], "seq", after).select(
        "seq", "request_symbol", F.lit(day).alias("run_date"), "url", "fetched_at", "status", "body", "error")
