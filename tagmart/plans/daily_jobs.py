"""The daily refresh: one ingest date from raw pages through Bronze, Silver and its quality report, to Gold.

Stages run in order and each persists its output before the next reads it; an exception in a stage stops the later
ones and names the stage. Quality failures are reported, never blocking. The ingest date is a parameter, never read
from the clock.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.operators import analytics as A
from tagmart.plans.bronze_jobs import LINEAGE, load_day, stored_day
from tagmart.plans.gold_jobs import GOLD_TABLES, refresh_gold
from tagmart.plans.raw_jobs import latest_ingest_date
from tagmart.plans.silver_jobs import transform
from tagmart.sources.pages import HTTP_OK, explode_records
from tagmart.sources.tables import VersionedTable, new_run_folder, read_table


class StageFailed(RuntimeError):
    """A stage of the daily refresh failed; later stages did not run."""


def run_daily_refresh(
    pages: DataFrame,
    bronze: VersionedTable,
    base: DataFrame,
    silver: VersionedTable,
    gold_root: str,
    profile,
    ingest_date: date | str,
) -> list[tuple[str, int]]:
    """Run the stages for one ingest date and return (stage, row_count) pairs.

    Bronze starts from its current version, or from ``base`` when the store is empty.
    """
    def stage(name, fn):
        try:
            return fn()
        except Exception as exc:
            raise StageFailed(f"stage {name} failed: {exc}") from exc

    parsed = stage("raw", lambda: stored_day(pages, ingest_date, bronze))
    records = explode_records(parsed, LINEAGE)
    raw_counts = stage(
        "raw",
        lambda: parsed.agg(F.count_if(F.col("status") == HTTP_OK).alias("pages")).first()[0],
    )
    record_counts = stage(
        "records",
        lambda: records.agg(F.count(F.lit(1)), F.count_distinct(F.coalesce(F.col("id"), F.lit("\u0000null")))).first(),
    )
    target = bronze.read() if bronze.current() is not None else base
    load = stage("bronze", lambda: load_day(parsed, target, ingest_date, bronze))
    bronze_rows = load.table.count()
    table, report, _, _ = stage("silver", lambda: transform(load.table, silver))
    report.count()
    silver_rows = table.count()
    gold = stage("gold", lambda: refresh_gold(table, profile, gold_root))
    gold_counts = dict((r["table_name"], r["row_count"]) for r in gold.counts.collect())
    return [
        ("raw_pages", raw_counts),
        ("records", record_counts[0]),
        ("unique_records", record_counts[1]),
        ("bronze_rows", bronze_rows),
        ("silver_rows", silver_rows),
        *[(name, gold_counts[name]) for name in GOLD_TABLES],
    ]


def daily_refresh_end_to_end(
    spark: SparkSession, root: str, ingest_date: date | str | None = None, profile_id: int | None = None
) -> DataFrame:
    """One ingest date (latest with pages by default) through every layer, into fresh stores; row count per stage."""
    pages = read_table(spark, root, "api_responses")
    day = ingest_date or latest_ingest_date(pages)
    run = new_run_folder(spark, "daily")
    counts = run_daily_refresh(
        pages,
        VersionedTable(spark, f"{run}/bronze"),
        read_table(spark, root, "job_postings"),
        VersionedTable(spark, f"{run}/silver"),
        f"{run}/gold",
        A.profile_skills(read_table(spark, root, "skill_profiles"), profile_id),
        day,
    )
    return spark.createDataFrame(counts, "stage string, row_count bigint")
