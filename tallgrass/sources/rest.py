"""Fetching documents from a REST API with Spark tasks.

A DataFrame of requests is spread over a fixed number of partitions; each
partition is a worker that fetches its URLs one after another, so the number of
partitions bounds the number of requests in flight against the API. Each
request is retried on transport errors and on retryable statuses with
exponential back-off; every attempt that got a response is recorded, as in a
fetch log, and a request that still fails with a transport error fails the
task (Spark then retries the task).

Responses are plain rows of the fetch log, so they should be written out
before they are used more than once: ``mapInPandas`` runs again on every
action, and only GET requests are issued, so a repeat is harmless.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame

from tallgrass import schemas

# A transport takes (url, timeout in seconds) and returns (HTTP status, body text).
Transport = Callable[[str, float], tuple[int, str]]

def worth_retrying(status: int) -> bool:
    """Whether a status may be gone when asked again: rate limiting and failures of the server."""
    return status == 429 or status >= 500


# Requests whose responses a task holds before it passes them on.
RESPONSES_HELD = 32


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url`` with the standard library; HTTP errors are responses, not exceptions."""
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _fetch_one(transport: Transport, url: str, timeout: float, retries: int, backoff: float,
               sleep: Callable[[float], None]) -> list[tuple[int, str, datetime, int]]:
    """All recorded attempts of one request: (status, body, fetched_at, attempt)."""
    attempts = []
    for attempt in range(1, retries + 2):
        try:
            status, body = transport(url, timeout)
        except Exception:
            if attempt > retries:
                raise
        else:
            attempts.append((int(status), body, datetime.now(timezone.utc), attempt))
            if not worth_retrying(status) or attempt > retries:
                break
        sleep(backoff * 2 ** (attempt - 1))
    return attempts


def fetcher(transport: Transport = urllib_transport, concurrency: int = 8, timeout: float = 1000.0,
            retries: int = 3, backoff: float = 1.0,
            sleep: Callable[[float], None] = time.sleep) -> Callable[[DataFrame], DataFrame]:
    """A function from requests (resource, kind, list_name, url) to fetch-log rows.

    ``concurrency`` is the number of partitions the requests are spread over,
    hence the most requests in flight at once.
    """
    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), RESPONSES_HELD):
                out = []
                for req in pdf.iloc[start:start + RESPONSES_HELD].itertuples(index=False):
                    for status, body, fetched_at, attempt in _fetch_one(transport, req.url, timeout, retries,
                                                                        backoff, sleep):
                        out.append((req.resource, req.kind, req.list_name, req.url, status, body,
                                    pd.Timestamp(fetched_at), attempt))
                yield pd.DataFrame(out, columns=schemas.API_RESPONSES.fieldNames())

    def fetch(requests: DataFrame) -> DataFrame:
        spread = requests.select("resource", "kind", "list_name", "url").repartition(concurrency)
        return spread.mapInPandas(fetch_partition, schemas.API_RESPONSES)

    return fetch
