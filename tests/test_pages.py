"""Page parsing on made-up bodies that exercise every rule: readability, data arrays, odd elements, mistyped fields,
numbers and booleans sent in text fields, and cursors."""

import json
from datetime import datetime, timezone

import pytest

from tagmart.schemas import RECORD_FIELDS
from tagmart.sources.pages import explode_records, page_state, parse_pages
from tests import brute
from tests.compare import normalised

T0 = datetime(2026, 12, 4, 23, 59, 59, tzinfo=timezone.utc)

# Made-up response bodies for the test, including deliberately broken ones.
BODIES = {
    1: json.dumps({"data": [{"id": "a", "remote": True, "min_annual_salary_usd": 95000, "visa_sponsorship": True,
                             "technology_slugs": ["x", None], "sources": [{"provider": "b"}]}],
                   "metadata": {"next_cursor": "c1"}}),
    2: json.dumps({"data": [7, {"id": "b", "remote": "yes", "technology_slugs": "notalist"}, None]}),
    3: '{"data": [{"id": "c"}], "metadata": {"next_cu',
    4: json.dumps({"data": None, "metadata": {"next_cursor": ""}}),
    5: json.dumps({"data": {"id": "d"}}),
    6: json.dumps({"data": [], "metadata": None}),
    7: json.dumps([1, 2]),
    8: "",
}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, 1, 1, i, None, T0, 200, b) for i, b in BODIES.items()] + [(9, 1, 1, 9, None, T0, 503, '{"error": {}}')]
    pages = spark.createDataFrame(
        rows,
        "response_id long, run_id long, search_id long, page_number int, request_cursor string, "
        "fetched_at timestamp, status int, body string",
    )
    out = parse_pages(pages)
    return {r["response_id"]: r for r in out.withColumn("state", page_state(out.status, out.readable, out.records)).collect()}, out


def test_page_facts(parsed):
    rows, _ = parsed
    facts = {k: (r["readable"], r["record_count"], r["next_cursor"], r["state"]) for k, r in rows.items()}
    assert facts == {
        1: (True, 1, "c1", "ok"),
        2: (True, 3, None, "ok"),
        3: (False, None, None, "unreadable"),
        4: (True, None, "", "no_data"),
        5: (True, None, None, "no_data"),
        6: (True, 0, None, "empty"),
        7: (False, None, None, "unreadable"),
        8: (False, None, None, "unreadable"),
        9: (True, None, None, "http_error"),
    }
    assert str(rows[1]["ingest_date"]) == "2026-12-04"


def test_records(parsed):
    _, out = parsed
    recs = {(r["response_id"], r["position"]): r for r in explode_records(out, ["response_id"]).collect()}
    assert sorted(recs) == [(1, 0), (2, 0), (2, 1), (2, 2)]
    first = recs[(1, 0)]
    assert (first["id"], first["remote"], first["min_annual_salary_usd"], first["visa_sponsorship"]) == ("a", True, "95000", "true")
    assert list(first["technology_slugs"]) == ["x", None] and first["sources"][0]["provider"] == "b"
    assert all(recs[(2, 0)][f] is None for f in RECORD_FIELDS)
    odd = recs[(2, 1)]
    assert (odd["id"], odd["remote"], odd["technology_slugs"]) == ("b", None, None)
    assert recs[(2, 2)]["id"] is None


def test_odd_bodies_match_a_strict_reader(spark):
    # Made-up bodies: broken JSON, and values that Spark's reader would change.
    good = [
        '{"data":[{"id":95000.50,"company":-0,"url":1.0e400,"job_title":{"a":1},"country":["x"],"location":"{not an object","remote":1.5}]}',
        '{"data":[{"id":"5.50, 6.70","salary_string":": 7.10","description":"say \\"{x}\\" \\\\","company":"\\u007bq","url":"\\\\"}, 3.10, null]}',
        '{"data":[{"technology_slugs":["a",1.50,{"b":2.0},null],"sources":[{"provider":2.50},null,{"provider":{"x":1}}],"id":"' + "\u2063" + 'x"}]} \n',
        '{"data":[{"id":12345678901234567890123.450,"description":"' + "long text, 1.5 and \\\\ " * 5_000 + '"}]}',
        '{"data":{"a":1.50}}', '{"metadata":{"next_cursor":"c"}}',
    ]
    broken = ['{"data":[]} trailing', "{'data':[]}", '{"data":[]}{}', '{"data":[]},{"data":[]}', '{"data":[{"id":01}]}', '{"data":[{"id":NaN}]}', '{"data":["a\tb"]}', "5", "null", '{"data":[1.50}', "]", "[{}]"]
    bodies = good + broken
    rows = [(i, 1, 1, i, None, T0, 200, b) for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "response_id long, run_id long, search_id long, page_number int, request_cursor string, fetched_at timestamp, status int, body string")
    parsed = parse_pages(pages)
    readable = {r.response_id: (r.readable, r.record_count) for r in parsed.collect()}
    for i, body in enumerate(bodies):
        valid, data, _ = brute.parse_body(body) if "NaN" not in body else (False, None, None)
        assert readable[i] == (valid, None if data is None else len(data)) and valid == (i < len(good)), body[:80]
    for r in explode_records(parsed, ["response_id"]).collect():
        want = brute.record(brute.parse_body(bodies[r.response_id])[1][r.position])
        assert normalised([[r[f] for f in RECORD_FIELDS]]) == normalised([list(want.values())])
