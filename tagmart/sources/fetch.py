"""Fetching saved searches from the paged job API inside Spark tasks, one cursor chain per search.

A chain is serial: page n+1 asks for the cursor that page n returned. Parallelism therefore comes from many searches,
spread over tasks by ``search_id``. Every response is kept, with its status, before the stop tests run. Paging stops
when the cursor is absent, null or empty, when it repeats one already followed, when the page cap is reached, or after
a non-200 response (kept as a row; :func:`raise_on_errors` turns it into an error after the good pages are landed).

The transport is created on the executor by a factory, so credentials are read there (from a secret store or an
environment variable) and never travel in columns. Task retries repeat requests; land once and deduplicate downstream.
"""

from __future__ import annotations

import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A transport sends one request for a search and returns (status, body); the search id is context only.
Transport = Callable[[int, dict], tuple[int, str]]
TransportFactory = Callable[[], Transport]

FETCH_SCHEMA = "search_id long, page_number int, request_cursor string, fetched_at timestamp, status int, body string"
DEFAULT_PAGE_SIZE = 25
DEFAULT_PAGE_CAP = 5


def http_transport(url: str, token_env: str, timeout_s: float = 60.0) -> TransportFactory:
    """A factory of JSON-over-HTTP POST transports with a bearer token read from ``token_env`` on the executor."""

    def make() -> Transport:
        token = os.environ.get(token_env, "")

        def send(search_id: int, request: dict) -> tuple[int, str]:
            req = urllib.request.Request(
                url,
                data=json.dumps(request).encode("utf-8"),
                headers={"Content-Type": "application/json", "Authorization": f"Bearer {token}"},
                method="POST",
            )
            try:
                with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as err:
                return err.code, err.read().decode("utf-8", errors="replace")

        return send

    return make


def next_cursor(body: str) -> str | None:
    """``metadata.next_cursor`` of a response body; absent, null, non-text or unreadable gives None."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    meta = doc.get("metadata") if isinstance(doc, dict) else None
    cursor = meta.get("next_cursor") if isinstance(meta, dict) else None
    return cursor if isinstance(cursor, str) else None


def follow_cursor(search_id: int, terms: list, page_size: int, max_pages: int, send: Transport) -> list[tuple]:
    """Fetch one search's pages in order and return a row per response."""
    rows = []
    cursor, followed, page = None, set(), 1
    cap = max(int(max_pages), 1)
    while True:
        request = {"job_title_or": list(terms), "limit": int(page_size)}
        if cursor is not None:
            request["cursor"] = cursor
        status, body = send(search_id, request)
        rows.append((search_id, page, cursor, datetime.now(timezone.utc), int(status), body))
        if status != 200:
            break
        nxt = next_cursor(body)
        if not nxt or nxt in followed or page >= cap:
            break
        followed.add(nxt)
        cursor, page = nxt, page + 1
    return rows


def _fetch_partition(make: TransportFactory, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    send = make()
    for pdf in batches:
        for search_id, terms, size, cap in zip(pdf["search_id"], pdf["job_title_or"], pdf["page_size"], pdf["max_pages"]):
            rows = follow_cursor(
                int(search_id),
                [t for t in (terms if terms is not None else [])],
                DEFAULT_PAGE_SIZE if pd.isna(size) else int(size),
                DEFAULT_PAGE_CAP if pd.isna(cap) else int(cap),
                send,
            )
            # One search at a time, so that a task never holds the bodies of several.
            yield pd.DataFrame(rows, columns=["search_id", "page_number", "request_cursor", "fetched_at", "status", "body"])


def fetch_pages(searches: DataFrame, make_transport: TransportFactory, tasks: int | None = None) -> DataFrame:
    """Fetch every active search (``is_active`` true) in parallel and return a row per response.

    ``tasks`` bounds how many searches are fetched at once (and so the load on the API); by default one task per
    search. The result is lazy; land it once (see :mod:`tagmart.sources.landing`) rather than re-evaluating it.
    """
    active = searches.filter(F.coalesce(F.col("is_active"), F.lit(False))).select(
        "search_id", "job_title_or", "page_size", "max_pages"
    )
    n = tasks or max(active.count(), 1)
    spread = active.repartition(n, "search_id")
    return spread.mapInPandas(lambda it: _fetch_partition(make_transport, it), FETCH_SCHEMA)


def raise_on_errors(fetched: DataFrame) -> None:
    """Raise when any response failed, after the caller has landed the good ones."""
    failed = fetched.filter(F.col("status") != 200).select("search_id", "page_number", "status").limit(5).collect()
    if failed:
        raise RuntimeError(f"page fetches failed: {[tuple(r) for r in failed]}")
