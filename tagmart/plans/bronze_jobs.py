"""Bronze: upsert landed pages into the keyed posting table.

A load takes the usable pages of one or more UTC ingest dates, keeps the latest record per posting id (later
``fetched_at``, then greater ``search_id``, ``page_number``, position, ``response_id``), and upserts them over the
current table (:func:`tagmart.operators.upsert.upsert`). Each load is committed as a new version of a
:class:`tagmart.sources.tables.VersionedTable` whose label records the last ingest date applied, so a load is all or
nothing and a stopped backfill resumes at the first date not yet applied.

Applying dates one after another equals one pass over all of them: per non-null id the record of the latest date
wins, and each date adds its latest null-id record. The backfill uses that single pass; the resumable backfill
commits batches of dates in order.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.operators.records import latest_per_key
from tagmart.operators.upsert import change_summary, duplicate_keys, key_audit, upsert
from tagmart.schemas import RECORD_FIELDS
from tagmart.sources.pages import (
    HTTP_OK,
    as_date,
    explode_records,
    page_state,
    pages_between,
    parse_pages,
    recency_key,
)
from tagmart.sources.tables import VersionedTable, new_run_folder, read_table
from tagmart.plans.raw_jobs import latest_ingest_date

LINEAGE = ["response_id", "run_id", "search_id", "page_number", "fetched_at", "ingest_date"]


def batch_source(records: DataFrame) -> DataFrame:
    """Source records of a batch of dates: per non-null id its latest record, and per date its latest null-id record."""
    keyed = latest_per_key(records.filter(F.col("id").isNotNull()))
    payload = F.struct(*[F.col(c) for c in RECORD_FIELDS])
    nulls = (
        records.filter(F.col("id").isNull())
        .groupBy("ingest_date")
        .agg(F.max_by(payload, recency_key()).alias("_r"))
        .select("_r.*")
    )
    return keyed.unionByName(nulls)


def materialised(source: DataFrame, store: VersionedTable) -> DataFrame:
    """The source records written once as a table beside the store, so the upsert's size check and its write read
    them instead of reparsing the pages, and a lost executor does not send the job back to them."""
    path = f"{store.path}/_sources/{uuid.uuid4().hex}"
    source.write.mode("errorifexists").parquet(path)
    return source.sparkSession.read.parquet(path)


def skipped_pages(parsed: DataFrame) -> DataFrame:
    """Pages a load skips, with the reason: non-200 status, unreadable body, or no data array."""
    reason = page_state(F.col("status"), F.col("readable"), F.col("records"))
    return parsed.withColumn("reason", reason).filter(F.col("reason").isin("http_error", "unreadable", "no_data")).select(
        "response_id", "run_id", "search_id", "page_number", "ingest_date", "status", "reason"
    )


@dataclass
class BronzeLoad:
    """A committed Bronze load: the table as stored, its key audit and the pages it skipped."""

    table: DataFrame
    audit: DataFrame
    skipped: DataFrame
    path: str


def _commit(store: VersionedTable, merged: DataFrame, skipped: DataFrame, through: date) -> BronzeLoad:
    version = store.commit(merged, label=f"through={through.isoformat()}")
    table = store.spark.read.parquet(version.path)
    reports = f"{store.path}/_reports/v={version.number:06d}"
    audit = key_audit(table)
    audit.write.mode("errorifexists").parquet(f"{reports}/key_audit")
    skipped.write.mode("errorifexists").parquet(f"{reports}/skipped_pages")
    spark = store.spark
    return BronzeLoad(table, spark.read.parquet(f"{reports}/key_audit"), spark.read.parquet(f"{reports}/skipped_pages"), version.path)


def day_records(pages: DataFrame, ingest_date: date | str) -> tuple[DataFrame, DataFrame]:
    """Parsed pages of one UTC date and their records; raises when the date has no status-200 page."""
    day = as_date(ingest_date)
    parsed = parse_pages(pages_between(pages, day, day)).filter(F.col("ingest_date") == F.lit(day))
    if parsed.filter(F.col("status") == HTTP_OK).limit(1).count() == 0:
        raise ValueError(f"no status-200 pages fetched on {day}")
    return parsed, explode_records(parsed, LINEAGE)


def stored_day(pages: DataFrame, ingest_date: date | str, store: VersionedTable) -> DataFrame:
    """One ingest date's pages, parsed once and kept beside the store for all that reads them."""
    parsed, _ = day_records(pages, ingest_date)
    return materialised(parsed.drop("body"), store)


def load_day(parsed: DataFrame, target: DataFrame, ingest_date: date | str, store: VersionedTable) -> BronzeLoad:
    """Upsert the latest records of one date's parsed pages over ``target`` and commit the result as a new version."""
    latest = materialised(latest_per_key(explode_records(parsed, LINEAGE)), store)
    return _commit(store, upsert(target.select(*RECORD_FIELDS), latest), skipped_pages(parsed), as_date(ingest_date))


def ingest_day(pages: DataFrame, target: DataFrame, ingest_date: date | str, store: VersionedTable) -> BronzeLoad:
    """Upsert one ingest date's latest records over ``target`` and commit the result as a new version of ``store``."""
    return load_day(stored_day(pages, ingest_date, store), target, ingest_date, store)


def bronze_ingest_day(spark: SparkSession, root: str, ingest_date: date | str | None = None) -> DataFrame:
    """Load one ingest date's raw pages into the keyed posting table (latest date with pages by default).

    The table starts as ``job_postings``; the merged table is committed to a fresh Bronze store under the session's
    work folder and returned as stored.
    """
    pages = read_table(spark, root, "api_responses")
    day = ingest_date or latest_ingest_date(pages)
    store = VersionedTable(spark, new_run_folder(spark, "bronze"))
    return ingest_day(pages, read_table(spark, root, "job_postings"), day, store).table


def upsert_change_summary(spark: SparkSession, root: str, ingest_date: date | str | None = None) -> DataFrame:
    """What one ingest date's upsert does to the keyed table: rows updated, changed, inserted and untouched."""
    pages = read_table(spark, root, "api_responses")
    day = ingest_date or latest_ingest_date(pages)
    _, records = day_records(pages, day)
    target = read_table(spark, root, "job_postings").select(*RECORD_FIELDS)
    return change_summary(target, latest_per_key(records))


def backfill(pages: DataFrame, target: DataFrame, store: VersionedTable) -> BronzeLoad:
    """Apply every ingest date's pages in one pass and commit the table as it stands after all of them."""
    parsed = parse_pages(pages)
    records = explode_records(parsed, LINEAGE)
    last = parsed.filter(F.col("status") == HTTP_OK).agg(F.max("ingest_date")).first()[0]
    if last is None:
        raise ValueError("no status-200 pages to backfill")
    merged = upsert(target.select(*RECORD_FIELDS), materialised(batch_source(records), store))
    return _commit(store, merged, skipped_pages(parsed), last)


def bronze_backfill_all_days(spark: SparkSession, root: str) -> DataFrame:
    """The keyed posting table after applying every ingest date's raw pages in date order."""
    store = VersionedTable(spark, new_run_folder(spark, "bronze"))
    pages = read_table(spark, root, "api_responses")
    return backfill(pages, read_table(spark, root, "job_postings"), store).table


def applied_through(store: VersionedTable) -> date | None:
    """The last ingest date the store's current version has applied, if any."""
    cur = store.current()
    if cur is None or not cur.label.startswith("through="):
        return None
    return date.fromisoformat(cur.label.split("=", 1)[1])


def resume_backfill(
    pages: DataFrame,
    base: DataFrame,
    store: VersionedTable,
    days_per_commit: int | None = None,
    max_commits: int | None = None,
) -> DataFrame:
    """Apply, in date order, every ingest date the store has not applied yet, committing ``days_per_commit`` dates
    per version (all remaining dates in one version by default).

    The store starts from ``base`` when it has no committed version. A commit is all or nothing, so after a stop at
    any point (mid-write included) rerunning applies each remaining date exactly once; rerunning after completion
    changes nothing. ``max_commits`` stops early, as a scheduler with a time budget would.
    """
    done = applied_through(store)
    ok = parse_pages(pages_between(pages, done + timedelta(days=1) if done else None)).filter(F.col("status") == HTTP_OK)
    if done is not None:
        ok = ok.filter(F.col("ingest_date") > F.lit(done))
    remaining = sorted(r[0] for r in ok.select("ingest_date").distinct().collect())
    step = days_per_commit or max(len(remaining), 1)
    commits = 0
    for i in range(0, len(remaining), step):
        if max_commits is not None and commits >= max_commits:
            break
        batch = remaining[i : i + step]
        target = store.read() if store.current() is not None else base.select(*RECORD_FIELDS)
        parsed = parse_pages(pages_between(pages, batch[0], batch[-1]))
        parsed = parsed.filter(F.col("ingest_date").between(F.lit(batch[0]), F.lit(batch[-1])))
        merged = upsert(target, materialised(batch_source(explode_records(parsed, LINEAGE)), store))
        _commit(store, merged, skipped_pages(parsed), batch[-1])
        commits += 1
    return store.read() if store.current() is not None else base.select(*RECORD_FIELDS)


def resume_backfill_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """A restartable backfill: resumes a Bronze store at the first date not yet applied; on a fresh store it applies
    every date and equals the uninterrupted backfill."""
    store = VersionedTable(spark, new_run_folder(spark, "bronze"))
    pages = read_table(spark, root, "api_responses")
    return resume_backfill(pages, read_table(spark, root, "job_postings"), store)


def bronze_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Total rows, distinct ids (null as one) and surplus rows of the keyed posting table."""
    return key_audit(read_table(spark, root, "job_postings"))


BRONZE_KEY_AUDIT_SQL = """
SELECT count(*)::BIGINT AS total_rows, count(DISTINCT coalesce(id, chr(0)))::BIGINT AS unique_ids,
       (count(*) - count(DISTINCT coalesce(id, chr(0))))::BIGINT AS duplicates
FROM job_postings
"""


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Posting ids (null included) found on more than one row of the keyed table, with their row counts."""
    return duplicate_keys(read_table(spark, root, "job_postings"))


DUPLICATE_KEY_REPORT_SQL = """
SELECT id, count(*)::BIGINT AS row_count FROM job_postings GROUP BY id HAVING count(*) > 1
"""
