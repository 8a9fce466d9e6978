"""Version histories, reposted jobs and published catalog tables."""

from itertools import groupby

import pytest

from tagmart.plans import analytics_jobs as J
from tagmart.plans import catalog_jobs as C
from tagmart.plans import history_jobs as H
from tagmart.schemas import RECORD_FIELDS
from tests import brute
from tests.compare import assert_same, normalised


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_posting_history_matches_plain_walk(spark, root):
    age = lambda r: tuple(r[c] for c in ("fetched_at", "search_id", "page_number", "position", "response_id"))
    records = sorted((r for r in brute.records(root) if r["id"] is not None), key=lambda r: (r["id"], age(r)))
    want = []
    for key, own in groupby(records, key=lambda r: r["id"]):
        runs = [next(run) for _, run in groupby(own, key=lambda r: [r[f] for f in RECORD_FIELDS])]
        ends = [r["fetched_at"] for r in runs[1:]] + [None]
        want += [(key, n, r["fetched_at"], end, *[r[f] for f in RECORD_FIELDS[1:]]) for n, (r, end) in enumerate(zip(runs, ends), 1)]
    assert normalised(H.posting_history(spark, root).collect()) == normalised(want)


def test_reposted_jobs_match_sql(spark, root):
    assert_same(H.reposted_jobs(spark, root), root, H.REPOSTED_JOBS_SQL)


def test_reposts_chain_by_gap(spark, tmp_path):
    # Postings made up for this test.
    rows = [("a", "ACME", "Data\tEngineer ", "Oslo", "2024-01-01"), ("b", "Acme", "data engineer", "oslo", "2024-01-31"),
            ("c", "acme", "Data  Engineer", "Oslo", "2024-03-01T23:30:00-01:00"), ("d", "acme", "data engineer", "oslo", "2024-05-01"),
            ("e", " ", "data engineer", "oslo", "2024-01-01"), (None, "acme", "data engineer", "oslo", "2024-03-03")]
    spark.createDataFrame(rows, "id string, company string, job_title string, location string, date_posted string").write.parquet(
        str(tmp_path / "job_postings.parquet"))
    got = H.reposted_jobs(spark, str(tmp_path)).collect()
    assert [(r.company, str(r.first_posted), str(r.last_posted), r.postings) for r in got] == [("acme", "2024-01-01", "2024-01-31", 2)]


def test_publishing_twice_replaces_tables(spark, root):
    first = C.publish_catalog_tables(spark, root).collect()
    assert C.publish_catalog_tables(spark, root).collect() == first and len(first) == 8
    assert spark.table("bronze.jobs").count() == len(brute.table(root, "job_postings"))
    for name, job in (("co_occurence", J.skill_cooccurrence), ("job_matches", J.job_profile_matches)):
        assert normalised(spark.table(f"gold.{name}").collect()) == normalised(job(spark, root).collect())
