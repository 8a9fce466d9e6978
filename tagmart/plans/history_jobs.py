"""How postings change over time: every version a posting went through, and openings advertised again under new ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagmart.functions.parsing import parse_iso_timestamp, utc_date
from tagmart.plans.market_jobs import ISO_SQL
from tagmart.plans.raw_jobs import all_records, pages_table
from tagmart.schemas import RECORD_FIELDS
from tagmart.sources.tables import read_table

REPOST_GAP_DAYS = 30


def record_versions(records: DataFrame) -> DataFrame:
    """One row per id and run of equal records, numbered from the earliest, with the time from which it held and the
    time the next one took over (null for the last). Records without an id have no history."""
    by_age = Window.partitionBy("id").orderBy("fetched_at", "search_id", "page_number", "position", "response_id")
    content = F.struct(*RECORD_FIELDS)
    seen = records.where("id IS NOT NULL").withColumn("_before", F.lag(content).over(by_age))
    changed = seen.where(~F.col("_before").eqNullSafe(content))
    return changed.select(
        "id",
        F.row_number().over(by_age).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_age).alias("valid_to"),
        *[c for c in RECORD_FIELDS if c != "id"],
    )


def posting_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every fetched posting with the time it held."""
    return record_versions(all_records(pages_table(spark, root)))


def _compared(text: Column) -> Column:
    """Lower case, with each run of white space as one space and none at the ends; null when nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))
    return F.when(plain != "", plain)


def reposted_jobs(spark: SparkSession, root: str, gap_days: int = REPOST_GAP_DAYS) -> DataFrame:
    """Jobs that a company advertised under several ids for one place, each no later than ``gap_days`` after the last.

    Chains are found over the distinct posting dates of a job, so a job with very many ids is still a short list of
    dates; its ids are only counted.
    """
    job = ["company", "job_title", "location"]
    rows = (
        read_table(spark, root, "job_postings")
        .select("id", utc_date(parse_iso_timestamp(F.col("date_posted"))).alias("posted"), *[_compared(F.col(c)).alias(c) for c in job])
        .dropna().distinct()
    )
    by_date = Window.partitionBy(*job).orderBy("posted")
    dates = rows.select(*job, "posted").distinct().withColumn("before", F.lag("posted").over(by_date))
    starts = F.when(F.col("before").isNull() | (F.date_diff("posted", "before") > gap_days), F.col("posted"))
    chains = dates.select(*job, "posted", F.max(starts).over(by_date).alias("first_posted"))
    return (
        rows.join(chains, [*job, "posted"]).groupBy(*job, "first_posted")
        .agg(F.max("posted").alias("last_posted"), F.count_distinct("id").alias("postings")).where("postings > 1")
    )


_COMPARED_SQL = r"trim(regexp_replace(lower({c}), '[ \t\r\n]+', ' ', 'g'), ' ')"

REPOSTED_JOBS_SQL = f"""
WITH p AS (
  SELECT id, CAST(({ISO_SQL.format(c="date_posted")}) AT TIME ZONE 'UTC' AS DATE) AS d,
         {_COMPARED_SQL.format(c="company")} AS company, {_COMPARED_SQL.format(c="job_title")} AS job_title,
         {_COMPARED_SQL.format(c="location")} AS location
  FROM job_postings),
usable AS (SELECT * FROM p WHERE id IS NOT NULL AND d IS NOT NULL AND company <> '' AND job_title <> '' AND location <> ''),
gaps AS (SELECT *, d - lag(d) OVER (PARTITION BY company, job_title, location ORDER BY d, id) AS gap FROM usable),
chains AS (SELECT *, count_if(coalesce(gap > {REPOST_GAP_DAYS}, false)) OVER (PARTITION BY company, job_title, location ORDER BY d, id) AS chain FROM gaps)
SELECT company, job_title, location, min(d) AS first_posted, max(d) AS last_posted, count(DISTINCT id)::BIGINT AS postings
FROM chains GROUP BY company, job_title, location, chain HAVING count(DISTINCT id) > 1
"""
