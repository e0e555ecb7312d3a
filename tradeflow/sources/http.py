"""Fetching feed endpoints on executors."""

from __future__ import annotations

import urllib.error
import urllib.request

from pyspark.sql import DataFrame

_FETCHED = "feed string, url string, status int, body string, error string"


def get(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """Status, body and client error of one GET request. It never raises: a failed
    request has an error text and nothing else."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as reply:
            return reply.getcode(), reply.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace"), None
    except Exception as exc:
        return None, None, f"{type(exc).__name__}: {exc}"


def fetch_payloads(requests: DataFrame, timeout: float = 10.0, parallelism: int | None = None) -> DataFrame:
    """GET every ``url`` of ``requests(feed, url)`` on executors.

    Each request becomes one row ``feed, url, status, body, error``: a reply
    of any status keeps its status and body; a request that got no reply
    (timeout, reset, unknown host) has NULL status and body and the client
    error text. The number of partitions bounds how many requests run at once.
    Every action re-fetches, so land the result once.
    """

    def fetch_batches(batches):
        import pandas as pd

        for pdf in batches:
            rows = [(feed, url, *get(url, timeout)) for feed, url in zip(pdf["feed"], pdf["url"])]
            yield pd.DataFrame(rows, columns=["feed", "url", "status", "body", "error"]).astype({"status": "Int32"})

    n = parallelism or max(1, requests.sparkSession.sparkContext.defaultParallelism)
    return requests.select("feed", "url").repartition(n).mapInPandas(fetch_batches, _FETCHED)
