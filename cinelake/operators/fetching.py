"""Paged fetching with bounded retries, run inside Spark tasks.

Every task keeps up to ``per_task`` requests in flight, and pages are dealt to so few tasks
that all of them together never have more than ``concurrency``.  A page is retried after a
wait until it returns status 200 with one complete JSON object, or until
``max_attempts`` requests were made; every failure becomes data (attempts, last
status, error text) instead of an exception, so one bad page never fails the job.
Error texts are passed through a redaction step so credentials in URLs never
reach logs or tables.

The fetch itself is injected: ``fetch(row, attempt) -> (status, body)`` receives
the page's row (a dict with at least ``page_number``) and the attempt
number.  ``http_fetcher`` builds one for a live API.
"""

from __future__ import annotations

import json
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame

Fetch = Callable[[dict, int], tuple[int | None, str | None]]

FETCHED_SCHEMA = (
    "start_page bigint, end_page bigint, page_number bigint, attempts bigint, status bigint, body string, error string"
)
MAX_ATTEMPTS = 3
WAIT_SECONDS = 10.0
REQUEST_TIMEOUT = 5.0
# Query parameters that carry credentials; their values are masked in error texts.
CREDENTIAL_IN_URL = r"(?i)\b(api_key|apikey|key|token|secret|password)=[^&\s)'\"]+"


def http_fetcher(url_template: str, secret: str | None = None, timeout: float = REQUEST_TIMEOUT) -> Fetch:
    """A fetch that GETs ``url_template.format(page=...)``; ``secret`` fills ``{secret}`` and is redacted."""

    def fetch(row: dict, _attempt: int) -> tuple[int | None, str | None]:
        url = url_template.format(page=int(row["page_number"]), secret=secret or "")
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")

    return fetch


def fetch_pages(
    pages: DataFrame,
    fetch: Fetch,
    max_attempts: int = MAX_ATTEMPTS,
    wait_seconds: float = WAIT_SECONDS,
    concurrency: int | None = None,
    secret: str | None = None,
    per_task: int = 1,
) -> DataFrame:
    """Fetch every page of ``pages`` (start_page, end_page, page_number, ...) with bounded retries.

    The task code is defined here, inside the call, so it travels to the Python
    workers with the task instead of by importing this package there.
    """

    def complete_object(body: str | None) -> bool:
        if body is None:
            return False
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    def redact(text: str) -> str:
        if secret:
            text = text.replace(secret, "***")
        return re.sub(CREDENTIAL_IN_URL, r"\1=***", text)

    def fetch_one(row: dict) -> tuple[int, int | None, str | None, str | None]:
        status = body = error = None
        for attempt in range(1, max_attempts + 1):
            if attempt > 1 and wait_seconds > 0:
                time.sleep(wait_seconds)
            try:
                status, body = fetch(row, attempt)
            except Exception as err:
                status, error = None, redact(f"{type(err).__name__}: {err}")
            else:
                if status == 200 and complete_object(body):
                    return attempt, status, body, None
                error = "unusable body" if status == 200 else f"status {status}"
        return max_attempts, status, None, error

    kinds = {"attempts": "int64", "status": "Int64", "body": "object", "error": "object"}

    at_once = min(per_task, concurrency or per_task)
    # A task holds the bodies of this many pages at a time.
    held = 20 * at_once

    def run(batches):
        with ThreadPoolExecutor(at_once) as pool:
            for pdf in (batch.iloc[n : n + held] for batch in batches for n in range(0, len(batch), held)):
                fetched = pdf[["start_page", "end_page", "page_number"]].copy()
                columns = zip(*pool.map(fetch_one, pdf.to_dict("records")), strict=True)
                for (name, kind), values in zip(kinds.items(), columns, strict=True):
                    fetched[name] = pd.Series(values, fetched.index, kind)
                yield fetched

    tasks = concurrency // at_once if concurrency else pages.sparkSession.sparkContext.defaultParallelism
    return pages.repartition(tasks).mapInPandas(run, FETCHED_SCHEMA)
