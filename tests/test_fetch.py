"""Paging stop rules of the fetcher, through transports made up for the test."""

import json

import pandas as pd
import pytest

from tagmart.plans.raw_jobs import fetch_and_land
from tagmart.sources import fetch as Fetch
from tagmart.sources.landing import read_landed_pages


def scripted(cursors, statuses=None):
    """A made-up API that answers page i with the i-th scripted cursor and status."""
    calls = []

    def send(search_id, request):
        i = len(calls)
        calls.append(request)
        status = (statuses or {}).get(i + 1, 200)
        if status != 200:
            return status, json.dumps({"error": {"code": status}})
        cursor = cursors[i] if i < len(cursors) else f"c{i}"
        body = {"data": [] if cursor == "EMPTY" else [{"id": f"r{i}"}], "metadata": {"next_cursor": cursor}}
        if cursor == "EMPTY":
            body["metadata"]["next_cursor"] = f"fresh{i}"
        return 200, json.dumps(body)

    return send, calls


def pages(cursors, cap=5, statuses=None):
    send, calls = scripted(cursors, statuses)
    rows = Fetch.follow_cursor(1, ["Data Engineer"], 25, cap, send)
    return rows, calls


def test_pages_are_handed_on_search_by_search():
    send, calls = scripted(["A", None, None])
    searches = pd.DataFrame({"search_id": [1, 2], "job_title_or": [["a"], ["b"]], "page_size": [25, 25], "max_pages": [5, 5]})
    fetched = Fetch._fetch_partition(lambda: send, iter([searches]))
    assert len(next(fetched)) == len(calls) == 2
    assert len(next(fetched)) == 1


def test_stops_on_missing_cursor():
    for last in [None, ""]:
        rows, _ = pages(["A", "B", last])
        assert len(rows) == 3


def test_stops_on_repeated_cursor():
    rows, calls = pages(["A", "A"])
    assert len(rows) == 2 and calls[1]["cursor"] == "A"


def test_stops_at_page_cap():
    rows, _ = pages([f"n{i}" for i in range(10)], cap=5)
    assert len(rows) == 5
    rows, _ = pages([f"n{i}" for i in range(10)], cap=0)
    assert len(rows) == 1


def test_empty_page_does_not_stop():
    rows, _ = pages(["A", "EMPTY", "B", None])
    assert len(rows) == 4


def test_error_kept_and_stops():
    rows, _ = pages(["A", "B", "C"], statuses={2: 500})
    assert [r[4] for r in rows] == [200, 500]


def test_requests_carry_terms_limit_and_cursor():
    _, calls = pages(["A", None])
    assert calls[0] == {"job_title_or": ["Data Engineer"], "limit": 25}
    assert calls[1]["cursor"] == "A"


def test_fetch_pages_in_parallel(spark):
    searches = spark.createDataFrame(
        [(1, ["a"], 25, 3, True), (2, ["b"], 25, 2, None), (3, None, 10, 4, True)],
        "search_id long, job_title_or array<string>, page_size int, max_pages int, is_active boolean",
    )

    def make():
        # A made-up API that always returns a new cursor.
        def send(search_id, request):
            n = int(request.get("cursor", "p0")[1:]) + 1
            return 200, json.dumps({"data": [{"id": f"{search_id}-{n}"}], "metadata": {"next_cursor": f"p{n}"}})

        return send

    got = Fetch.fetch_pages(searches, make).select("search_id", "page_number", "status").collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 200), (1, 2, 200), (1, 3, 200), (3, 1, 200), (3, 2, 200), (3, 3, 200), (3, 4, 200)]


def test_fetch_and_land_lands_good_pages_then_raises(spark, tmp_path):
    searches = spark.createDataFrame(
        [(1, ["a"], 25, 3, True), (2, ["b"], 25, 3, True)],
        "search_id long, job_title_or array<string>, page_size int, max_pages int, is_active boolean",
    )

    def make():
        # A made-up API: search 2 fails on its second page.
        def send(search_id, request):
            n = int(request.get("cursor", "p0")[1:]) + 1
            if search_id == 2 and n == 2:
                return 500, json.dumps({"error": {"code": 500}})
            return 200, json.dumps({"data": [{"id": f"{search_id}-{n}"}], "metadata": {"next_cursor": f"p{n}"}})

        return send

    with pytest.raises(RuntimeError, match="failed"):
        fetch_and_land(searches, make, str(tmp_path / "raw"), str(tmp_path / "responses"))
    responses = spark.read.parquet(str(tmp_path / "responses"))
    assert responses.count() == 5 and responses.filter("status = 500").count() == 1
    landed = read_landed_pages(spark, str(tmp_path / "raw"))
    assert landed.count() == 4
