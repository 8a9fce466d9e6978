"""Landing raw pages: file names and sizes against DuckDB, an exact round trip of every body, and no second copy
on a rerun."""

import os

import pytest

from tagmart.plans import raw_jobs as R
from tagmart.sources.landing import land_pages, landing_manifest, read_dated_pages, read_landed_pages
from tagmart.sources.pages import parse_pages
from tests.compare import assert_same, normalised


def test_land_raw_pages_matches_sql(spark, odd):
    assert_same(R.land_raw_pages(spark, odd), odd, R.LAND_RAW_PAGES_SQL)


def test_round_trip_and_rerun(spark, sf01, tmp_path):
    pages = spark.read.parquet(f"{sf01}/api_responses.parquet")
    root = str(tmp_path / "raw")
    first = land_pages(pages, root)
    assert first.filter("landed").count() == pages.filter("status = 200").count()
    files = sorted(os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if f.startswith("jobs_page_"))
    stamps = {f: os.stat(f).st_mtime_ns for f in files}
    again = land_pages(pages, root)
    assert again.filter("landed").count() == 0
    assert {f: os.stat(f).st_mtime_ns for f in files} == stamps
    back = read_landed_pages(spark, root).select("response_id", "page_number", "fetched_at", "body")
    want = pages.filter("status = 200").select("response_id", "page_number", "fetched_at", "body")
    assert normalised(back.collect()) == normalised(want.collect())


def test_bodies_reach_python_a_few_at_a_time(spark, sf01, tmp_path):
    manifest = landing_manifest(spark.read.parquet(f"{sf01}/api_responses.parquet"), str(tmp_path / "raw"))
    text = manifest._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in text and "Arrow" not in text and "MapInPandas" not in text


def test_read_one_landed_day(spark, sf01, tmp_path):
    pages = spark.read.parquet(f"{sf01}/api_responses.parquet")
    root = str(tmp_path / "raw")
    land_pages(pages, root)
    day = R.latest_ingest_date(pages)
    got = read_landed_pages(spark, root, day)
    assert got.count() == R.read_raw_day(spark, sf01, day).count()


def test_read_dated_layout(spark, tmp_path):
    # Made-up pages in the plain dated layout: one pretty-printed document per file, one of them truncated.
    day = tmp_path / "raw" / "2026-12-04"
    day.mkdir(parents=True)
    docs = {
        "jobs_page_1_2026-12-04T10-00-00Z.json": '{\n  "data": [{"id": "a"}],\n  "metadata": {"next_cursor": "c"}\n}',
        "jobs_page_2_2026-12-04T10-00-05Z.json": '{"data": [{"id": "b"}, {"id": "c"}]',
    }
    for name, text in docs.items():
        (day / name).write_text(text, encoding="utf-8")
    pages = read_dated_pages(spark, str(tmp_path / "raw"), "2026-12-04")
    got = {r["page_number"]: r for r in pages.collect()}
    assert got[1]["body"] == docs["jobs_page_1_2026-12-04T10-00-00Z.json"]
    assert str(got[2]["fetched_at"]) == "2026-12-04 10:00:05"
    parsed = {r["page_number"]: (r["readable"], r["record_count"]) for r in parse_pages(pages).collect()}
    assert parsed == {1: (True, 1), 2: (False, None)}
    with pytest.raises(Exception):
        read_dated_pages(spark, str(tmp_path / "raw"), "2026-12-05").collect()
