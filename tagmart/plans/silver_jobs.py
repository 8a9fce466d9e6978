"""Silver: clean the keyed posting records into typed, flat rows, check their quality and store them.

One Silver row per distinct keyed-table row (rows sharing an id but differing stay separate). The cleaning is a
single projection: the key is renamed, the first employment status and first listing board are lifted out, tags are
joined into text, and salary and time texts are parsed leniently, so bad values become null and never fail a run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.functions.parsing import (
    first_element,
    first_field,
    parse_decimal,
    parse_iso_timestamp,
)
from tagmart.functions.tags import join_tags
from tagmart.operators.postings import distinct_postings, distinct_rows
from tagmart.operators.quality import check_required, enforce, quality_report, violation_rows
from tagmart.operators.upsert import key_audit, upsert
from tagmart.plans.market_jobs import DECIMAL_SQL, ISO_SQL
from tagmart.schemas import SILVER_FIELDS
from tagmart.sources.tables import VersionedTable, new_run_folder, read_table

REQUIRED = ["job_id", "job_title", "company"]


def clean_postings(bronze: DataFrame) -> DataFrame:
    """The Silver rows of a keyed posting table (one per distinct row; see
    :func:`tagmart.operators.postings.distinct_rows`)."""
    rows = distinct_rows(bronze)
    return rows.select(
        F.col("id").alias("job_id"),
        "job_title",
        "company",
        "location",
        "country",
        "country_code",
        "remote",
        "hybrid",
        "work_arrangement",
        parse_iso_timestamp(F.col("date_posted")).alias("date_posted"),
        parse_iso_timestamp(F.col("discovered_at")).alias("discovered_at"),
        "seniority",
        "salary_string",
        "url",
        "description",
        "visa_sponsorship",
        first_element(F.col("employment_statuses")).alias("employment_status"),
        join_tags(F.col("technology_slugs")).alias("technologies"),
        first_field(F.col("sources"), "provider").alias("source"),
        parse_decimal(F.col("min_annual_salary_usd")).alias("min_salary_usd"),
        parse_decimal(F.col("max_annual_salary_usd")).alias("max_salary_usd"),
    )


def silver_rows(spark: SparkSession, root: str) -> DataFrame:
    return clean_postings(read_table(spark, root, "job_postings"))


def store_silver(rows: DataFrame, store: VersionedTable, incremental: bool = False) -> DataFrame:
    """Upsert cleaned rows into the Silver store by ``job_id`` and return the stored table.

    By default Silver is rebuilt from the whole keyed table: the rows become the new version as they are, because rows
    sharing an id but differing stay separate. ``incremental=True`` merges into the current version instead; the rows
    must then carry each non-null ``job_id`` once, as a keyed merge cannot apply two source rows to one target row.
    """
    loaded = rows.select(*SILVER_FIELDS)
    if incremental and store.current() is not None:
        repeated = rows.filter(F.col("job_id").isNotNull()).groupBy("job_id").count().filter("count > 1")
        if repeated.limit(1).count():
            raise ValueError("source rows repeat a job_id; deduplicate them before merging into an existing table")
        loaded = upsert(store.read().select(*SILVER_FIELDS), loaded, key="job_id")
    return rows.sparkSession.read.parquet(store.commit(loaded, label="load").path)


def transform(
    bronze: DataFrame, store: VersionedTable, fail_on: list[str] | None = None
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Clean, report quality, upsert and audit: returns (stored table, quality report, key audit, required audit).

    A FAIL is reported, never blocking, unless the check is listed in ``fail_on``, which raises before anything is
    written to the table. The cleaned rows are checked before they become the current version, on a copy that the
    version is then made of, so the postings are cleaned once.
    """
    spark = bronze.sparkSession
    reports = f"{store.path}/_reports/{len(store.committed()):06d}-{uuid.uuid4().hex[:8]}"
    clean_postings(bronze).write.mode("errorifexists").parquet(f"{reports}/rows")
    rows = spark.read.parquet(f"{reports}/rows")
    quality_report(rows).write.mode("errorifexists").parquet(f"{reports}/quality")
    if fail_on:
        enforce(spark.read.parquet(f"{reports}/quality"), fail_on)
    table = store_silver(rows, store)
    key_audit(table, "job_id").write.mode("errorifexists").parquet(f"{reports}/key_audit")
    required_violations(table).write.mode("errorifexists").parquet(f"{reports}/required")
    read = spark.read.parquet
    return table, read(f"{reports}/quality"), read(f"{reports}/key_audit"), read(f"{reports}/required")


def required_violations(table: DataFrame) -> DataFrame:
    """One row: written rows lacking a required field."""
    rule = check_required(REQUIRED)
    return table.agg(F.count_if(F.coalesce(rule.predicates[0], F.lit(False))).alias("violations"))


def silver_transform(spark: SparkSession, root: str) -> DataFrame:
    """Clean the keyed posting table into a fresh Silver store, with quality report and audits; returns the rows."""
    store = VersionedTable(spark, new_run_folder(spark, "silver"))
    return transform(read_table(spark, root, "job_postings"), store)[0]


SILVER_TRANSFORM_SQL = f"""
WITH postings AS (SELECT DISTINCT * FROM job_postings)
SELECT id AS job_id, job_title, company, location, country, country_code, remote, hybrid, work_arrangement,
       {ISO_SQL.format(c="date_posted")} AS date_posted, {ISO_SQL.format(c="discovered_at")} AS discovered_at,
       seniority, salary_string, url, description, visa_sponsorship,
       employment_statuses[1] AS employment_status,
       coalesce(array_to_string(list_filter(technology_slugs, lambda x: x IS NOT NULL), ','), '') AS technologies,
       sources[1].provider AS source,
       {DECIMAL_SQL.format(c="min_annual_salary_usd")} AS min_salary_usd,
       {DECIMAL_SQL.format(c="max_annual_salary_usd")} AS max_salary_usd
FROM postings
"""


def silver_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The eight data-quality checks on the cleaned postings, with violation counts and status."""
    return quality_report(silver_rows(spark, root))


SILVER_QUALITY_REPORT_SQL = f"""
WITH s AS ({SILVER_TRANSFORM_SQL}),
c AS (
  SELECT count_if(job_id IS NULL OR job_title IS NULL OR company IS NULL) AS required_fields,
         (SELECT count(*) FROM (SELECT job_id FROM s GROUP BY job_id HAVING count(*) > 1)) AS duplicate_ids,
         count_if(min_salary_usd < 0) + count_if(max_salary_usd < 0) AS negative_salaries,
         count_if(min_salary_usd > max_salary_usd) AS salary_range,
         count_if(date_posted IS NULL) + count_if(discovered_at IS NULL) AS timestamp_parsing,
         count_if(discovered_at < date_posted) AS timestamp_order,
         count_if(remote IS NOT NULL AND remote NOT IN (true, false)) AS remote_values,
         count_if(length(country_code) <> 2) AS country_codes
  FROM s)
SELECT "check", violations::BIGINT AS violations,
       CASE WHEN violations = 0 THEN 'PASS' WHEN "check" = 'timestamp_order' THEN 'WARNING' ELSE 'FAIL' END AS status
FROM (UNPIVOT c ON required_fields, duplicate_ids, negative_salaries, salary_range, timestamp_parsing,
      timestamp_order, remote_values, country_codes INTO NAME "check" VALUE violations)
"""


def quality_violation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned posting row that fails a row-level check, once per failed check."""
    return violation_rows(silver_rows(spark, root))


QUALITY_VIOLATION_ROWS_SQL = f"""
WITH s AS ({SILVER_TRANSFORM_SQL}),
f AS (
  SELECT job_id,
         (job_id IS NULL OR job_title IS NULL OR company IS NULL)::INTEGER AS required_fields,
         coalesce((min_salary_usd < 0)::INTEGER, 0) + coalesce((max_salary_usd < 0)::INTEGER, 0) AS negative_salaries,
         coalesce((min_salary_usd > max_salary_usd)::INTEGER, 0) AS salary_range,
         (date_posted IS NULL)::INTEGER + (discovered_at IS NULL)::INTEGER AS timestamp_parsing,
         coalesce((discovered_at < date_posted)::INTEGER, 0) AS timestamp_order,
         coalesce((length(country_code) <> 2)::INTEGER, 0) AS country_codes
  FROM s)
SELECT "check", job_id, failures::INTEGER AS failures
FROM (UNPIVOT f ON required_fields, negative_salaries, salary_range, timestamp_parsing, timestamp_order, country_codes
      INTO NAME "check" VALUE failures)
WHERE failures > 0
"""


def required_fields_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the written Silver table (loaded into an empty store) still lacking id, title or company."""
    store = VersionedTable(spark, new_run_folder(spark, "silver"))
    return required_violations(store_silver(silver_rows(spark, root), store))


REQUIRED_FIELDS_AUDIT_SQL = """
SELECT count_if(id IS NULL OR job_title IS NULL OR company IS NULL)::BIGINT AS violations
FROM (SELECT DISTINCT * FROM job_postings)
"""


def unparsed_value_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Raw salary and time texts that fail to parse, with how many distinct postings carry each."""
    cols = ["date_posted", "discovered_at", "min_annual_salary_usd", "max_annual_salary_usd"]
    rows = distinct_postings(read_table(spark, root, "job_postings"), cols)
    parsed = {
        "date_posted": parse_iso_timestamp(F.col("date_posted")),
        "discovered_at": parse_iso_timestamp(F.col("discovered_at")),
        "min_annual_salary_usd": parse_decimal(F.col("min_annual_salary_usd")),
        "max_annual_salary_usd": parse_decimal(F.col("max_annual_salary_usd")),
    }
    flags = rows.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), parsed[c].isNull().alias("bad"))
                    for c in cols
                ]
            )
        ).alias("v")
    ).select("v.*")
    return (
        flags.filter(F.col("raw_value").isNotNull() & F.col("bad"))
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


UNPARSED_VALUE_SHAPES_SQL = f"""
WITH postings AS (SELECT DISTINCT * FROM job_postings),
v AS (
  SELECT 'date_posted' AS column_name, date_posted AS raw_value, {ISO_SQL.format(c="date_posted")} IS NULL AS bad FROM postings
  UNION ALL SELECT 'discovered_at', discovered_at, {ISO_SQL.format(c="discovered_at")} IS NULL FROM postings
  UNION ALL SELECT 'min_annual_salary_usd', min_annual_salary_usd,
                   {DECIMAL_SQL.format(c="min_annual_salary_usd")} IS NULL FROM postings
  UNION ALL SELECT 'max_annual_salary_usd', max_annual_salary_usd,
                   {DECIMAL_SQL.format(c="max_annual_salary_usd")} IS NULL FROM postings)
SELECT column_name, raw_value, count(*)::BIGINT AS row_count FROM v
WHERE raw_value IS NOT NULL AND bad GROUP BY column_name, raw_value
"""
