"""Raw-page jobs: DuckDB statements for page-level results, plain-Python statements for record-level ones."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tagmart.functions.parsing import parse_iso_timestamp
from tagmart.plans import raw_jobs as R
from tagmart.schemas import RECORD_FIELDS
from tests import brute
from tests.compare import assert_same, normalised

SQL_CASES = [
    (R.read_raw_day, R.READ_RAW_DAY_SQL),
    (R.corrupt_page_quarantine, R.CORRUPT_PAGE_QUARANTINE_SQL),
    (R.page_fetch_status_report, R.PAGE_FETCH_STATUS_REPORT_SQL),
    (R.search_yield, R.SEARCH_YIELD_SQL),
]


@pytest.fixture(params=["sf001", "odd", "sf01"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_page_jobs_match_sql(spark, root, job, sql):
    assert_same(job(spark, root), root, sql)


def _rows(df):
    return normalised(df.collect())


def test_explode_page_records(spark, root):
    want = [
        tuple([r["response_id"], r["ingest_date"], r["fetched_at"], r["position"]] + [r[f] for f in RECORD_FIELDS])
        for r in brute.records(root)
    ]
    assert _rows(R.explode_page_records(spark, root)) == normalised(want)


def test_dedup_latest_records(spark, root):
    best = brute.latest_by_id(brute.records(root))
    want = [tuple([r["response_id"], r["position"]] + [r[f] for f in RECORD_FIELDS]) for r in best.values()]
    got = R.dedup_latest_records(spark, root)
    assert got.columns == ["response_id", "position", *RECORD_FIELDS]
    assert _rows(got) == normalised(want)


def test_record_repeat_profile(spark, root):
    by_id = defaultdict(list)
    for r in brute.records(root):
        if r["id"] is not None:
            by_id[r["id"]].append(r)
    want = []
    for k, rs in by_id.items():
        versions = {tuple(r[f] for f in RECORD_FIELDS) for r in rs}
        want.append((k, len(rs), len({r["run_id"] for r in rs}), len({r["ingest_date"] for r in rs}),
                     min(r["fetched_at"] for r in rs), max(r["fetched_at"] for r in rs), len(versions)))
    assert _rows(R.record_repeat_profile(spark, root)) == normalised(want)


def test_daily_skill_mentions(spark, root):
    seen = defaultdict(set)
    for r in brute.records(root):
        if r["id"] is None:
            continue
        for t in brute.tags_of(r["technology_slugs"]):
            if t:
                seen[(r["ingest_date"], t)].add(r["id"])
    want = [(d, t, len(ids)) for (d, t), ids in seen.items()]
    assert _rows(R.daily_skill_mentions(spark, root)) == normalised(want)


def test_incremental_postings_since_watermark(spark, root):
    got = R.incremental_postings_since_watermark(spark, root)
    postings = spark.read.parquet(f"{root}/job_postings.parquet")
    watermark = postings.agg(F.max(parse_iso_timestamp(F.col("discovered_at")))).first()[0]
    best = brute.latest_by_id(brute.records(root))
    latest = spark.createDataFrame(
        [(r["id"], r["discovered_at"], r["response_id"]) for r in best.values()], "id string, d string, response_id bigint"
    )
    parsed = latest.select("id", parse_iso_timestamp(F.col("d")).alias("t"), "response_id").collect()
    want = [(i, t, rid) for i, t, rid in parsed if t is not None and (watermark is None or t > watermark)]
    assert _rows(got) == normalised(want)


def _replay(root):
    pages = brute.table(root, "api_responses")
    caps = {s["search_id"]: s["max_pages"] for s in brute.table(root, "searches")}
    runs = defaultdict(dict)
    lowest = {}
    for p in pages:
        cur = runs[p["run_id"]].get(p["page_number"])
        if cur is None or p["response_id"] < cur["response_id"]:
            runs[p["run_id"]][p["page_number"]] = p
        lo = lowest.get(p["run_id"])
        if lo is None or p["response_id"] < lo["response_id"]:
            lowest[p["run_id"]] = p
    out = []
    for run_id, by_page in runs.items():
        search = lowest[run_id]["search_id"]
        cap = caps.get(search)
        cap = 5 if cap is None else max(cap, 1)
        n, landed, last, followed, reason = 1, 0, None, set(), "not_recorded"
        while n in by_page:
            page = by_page[n]
            if page["status"] != 200:
                reason = "http_error"
                break
            landed, last = n, page["response_id"]
            readable, _, cursor = brute.parse_body(page["body"])
            nxt = by_page.get(n + 1)
            if not readable:
                reason = "corrupt"
            elif cursor is None or cursor == "":
                reason = "no_cursor"
            elif cursor in followed:
                reason = "repeated_cursor"
            elif n >= cap:
                reason = "page_cap"
            elif nxt is None or nxt["request_cursor"] != cursor:
                reason = "not_recorded"
            else:
                followed.add(cursor)
                n += 1
                continue
            break
        out.append((run_id, search, landed, reason, last))
    return out


def test_replay_page_chains(spark, root):
    assert _rows(R.replay_page_chains(spark, root)) == normalised(_replay(root))


def test_read_raw_day_fails_without_pages(spark, sf001):
    with pytest.raises(ValueError):
        R.read_raw_day(spark, sf001, "1999-01-01")
