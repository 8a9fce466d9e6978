"""Bronze loads against plain-Python statements of the upsert rules, and restart behaviour of the backfill."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagmart.plans import bronze_jobs as B
from tagmart.plans.raw_jobs import latest_ingest_date
from tagmart.schemas import RECORD_FIELDS
from tagmart.sources.tables import VersionedTable
from tests import brute
from tests.compare import assert_same, normalised


@pytest.fixture(params=["sf001", "odd", "sf01"])
def root(request):
    return request.getfixturevalue(request.param)


def _target(root):
    return [tuple(r[f] for f in RECORD_FIELDS) for r in brute.table(root, "job_postings")]


def _apply(target, source):
    """Upsert rules: replace rows whose non-null id has a record, add null-id and new records."""
    by_id = {r[0]: r for r in source if r[0] is not None}
    out = [by_id.get(t[0], t) if t[0] is not None else t for t in target]
    present = {t[0] for t in target if t[0] is not None}
    out += [r for r in source if r[0] is None or r[0] not in present]
    return out


def _as_tuple(r):
    return tuple(r[f] for f in RECORD_FIELDS)


def _day_source(recs, day):
    return [_as_tuple(r) for r in brute.latest_by_id([r for r in recs if r["ingest_date"] == day]).values()]


def test_ingest_day(spark, root):
    day = latest_ingest_date(spark.read.parquet(f"{root}/api_responses.parquet"))
    got = B.bronze_ingest_day(spark, root, day)
    assert got.columns == RECORD_FIELDS
    want = _apply(_target(root), _day_source(brute.records(root), day))
    assert normalised(got.collect()) == normalised(want)


def test_ingest_day_fails_without_pages(spark, sf001):
    with pytest.raises(ValueError):
        B.bronze_ingest_day(spark, sf001, "1999-01-01")


def _sequential(root):
    recs = brute.records(root)
    days = sorted({r["ingest_date"] for r in recs} | {
        brute.utc(p["fetched_at"]).date() for p in brute.table(root, "api_responses") if p["status"] == 200})
    table = _target(root)
    for d in days:
        table = _apply(table, _day_source(recs, d))
    return table


def test_backfill_equals_day_by_day(spark, root):
    got = B.bronze_backfill_all_days(spark, root)
    assert normalised(got.collect()) == normalised(_sequential(root))


def test_resume_after_stops(spark, root, tmp_path):
    pages = spark.read.parquet(f"{root}/api_responses.parquet")
    base = spark.read.parquet(f"{root}/job_postings.parquet")
    store = VersionedTable(spark, str(tmp_path / "bronze"))
    days = pages.filter("status = 200").select(F.to_date("fetched_at")).distinct().count()
    B.resume_backfill(pages, base, store, days_per_commit=1, max_commits=2)
    assert len(store.committed()) == min(2, days)
    # A write stopped midway leaves a version folder without its commit marker; readers and resumes skip it.
    (tmp_path / "bronze" / "v=000002_through=2099-01-01").mkdir()
    B.resume_backfill(pages, base, store, days_per_commit=3, max_commits=1)
    final = B.resume_backfill(pages, base, store, days_per_commit=2)
    want = normalised(_sequential(root))
    assert normalised(final.collect()) == want
    versions = len(store.committed())
    again = B.resume_backfill(pages, base, store)
    assert len(store.committed()) == versions
    assert normalised(again.collect()) == want


def test_upsert_change_summary(spark, root):
    day = latest_ingest_date(spark.read.parquet(f"{root}/api_responses.parquet"))
    target = _target(root)
    source = _day_source(brute.records(root), day)
    by_id = {r[0]: r for r in source if r[0] is not None}
    ids = {t[0] for t in target if t[0] is not None}
    updated = [t for t in target if t[0] is not None and t[0] in by_id]
    want = Counter(
        updated=len(updated),
        changed=sum(normalised([t]) != normalised([by_id[t[0]]]) for t in updated),
        inserted=sum(1 for r in source if r[0] is None or r[0] not in ids),
        untouched=len(target) - len(updated),
    )
    got = {r["action"]: r["row_count"] for r in B.upsert_change_summary(spark, root, day).collect()}
    assert got == dict(want)


def test_key_audit_and_duplicates(spark, root):
    assert_same(B.bronze_key_audit(spark, root), root, B.BRONZE_KEY_AUDIT_SQL)
    assert_same(B.duplicate_key_report(spark, root), root, B.DUPLICATE_KEY_REPORT_SQL)
