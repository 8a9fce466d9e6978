"""Jobs over landed API pages (``api_responses``): reading a day, quarantine, fetch health, flattened records, the
latest version per posting, repeat profiles, search yield, daily skill mentions, incremental picks and cursor replay.

Bodies are parsed once per job against the declared page schema (:mod:`tagmart.sources.pages`). Jobs that take an
ingest date default to the latest UTC date holding a status-200 page.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.functions.parsing import parse_iso_timestamp, utc_date
from tagmart.functions.tags import posting_tags
from tagmart.operators.json_fields import field_inventory
from tagmart.operators.records import latest_per_key, record_fingerprint
from tagmart.schemas import RECORD_FIELDS
from tagmart.sources.pages import HTTP_OK, as_date, page_records, page_state, pages_between, parse_pages
from tagmart.sources.fetch import fetch_pages, raise_on_errors
from tagmart.sources.landing import land_pages
from tagmart.sources.tables import new_run_folder, read_table

DEFAULT_PAGE_CAP = 5


def pages_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def latest_ingest_date(pages: DataFrame) -> date:
    """The latest UTC date of ``fetched_at`` among status-200 pages (one aggregated value)."""
    value = pages.filter(F.col("status") == HTTP_OK).agg(F.max(utc_date(F.col("fetched_at")))).first()[0]
    if value is None:
        raise ValueError("no status-200 pages to pick an ingest date from")
    return value


def day_pages(pages: DataFrame, ingest_date: date | str) -> DataFrame:
    """Status-200 pages fetched on one UTC date, parsed; raises when the date has none."""
    day = as_date(ingest_date)
    parsed = parse_pages(pages_between(pages.filter(F.col("status") == HTTP_OK), day, day))
    parsed = parsed.filter(F.col("ingest_date") == F.lit(day))
    if parsed.limit(1).count() == 0:
        raise ValueError(f"no status-200 pages fetched on {ingest_date}")
    return parsed


def read_raw_day(spark: SparkSession, root: str, ingest_date: date | str | None = None) -> DataFrame:
    """One row per status-200 page of an ingest date: whether its body is readable, its record count and cursor."""
    pages = pages_table(spark, root)
    ingest_date = ingest_date or latest_ingest_date(pages)
    return day_pages(pages, ingest_date).select(
        "response_id", "search_id", "page_number", "readable", F.col("record_count").cast("int"), "next_cursor"
    )


def land_raw_pages(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """Land every status-200 page as its own JSON file in a folder per UTC ingest date (a fresh landing folder under
    the session's work folder by default); one row per landed page with its file name and size."""
    landing_root = landing_root or f"{new_run_folder(spark, 'landing')}/raw"
    manifest = land_pages(pages_table(spark, root), landing_root)
    return manifest.select("response_id", "ingest_date", "file_name", "bytes")


LAND_RAW_PAGES_SQL = """
SELECT response_id, CAST((fetched_at AT TIME ZONE 'UTC') AS DATE) AS ingest_date,
       'jobs_page_' || page_number || '_' || strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H-%M-%SZ')
         || '_' || response_id || '.json' AS file_name,
       octet_length(encode(body))::BIGINT AS bytes
FROM api_responses WHERE status = 200
"""


def fetch_and_land(searches: DataFrame, make_transport, landing_root: str, responses_path: str) -> DataFrame:
    """Fetch every active search, keep every response, land the good pages, then raise if any fetch failed.

    The responses are written once as a table at ``responses_path`` (with ``response_id`` and ``run_id``) before
    anything else reads them, so no request is repeated by a later action; landing then reads that table. Returns
    the landing manifest when every fetch succeeded.
    """
    fetched = fetch_pages(searches, make_transport).withColumn("response_id", F.monotonically_increasing_id())
    runs = fetched.withColumn("run_id", F.xxhash64("search_id", F.lit(responses_path)))
    runs.write.mode("errorifexists").parquet(responses_path)
    stored = searches.sparkSession.read.parquet(responses_path)
    manifest = land_pages(stored, landing_root)
    raise_on_errors(stored)
    return manifest


def corrupt_page_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every landed page that cannot be read as a page of records, with the first reason that applies."""
    parsed = parse_pages(pages_table(spark, root))
    state = page_state(F.col("status"), F.col("readable"), F.col("records"))
    return (
        parsed.withColumn("reason", state)
        .filter(F.col("reason").isin("http_error", "unreadable", "no_data"))
        .select("response_id", "run_id", "page_number", "ingest_date", "status", "reason")
    )


def page_id_rows(pages: DataFrame) -> DataFrame:
    """One row per record id of each readable status-200 page, and one row for every other page, with the page's
    labels and a ``first`` flag on exactly one row per page. Page-level measures count ``first`` rows only, so a
    single aggregation over this frame yields both page counts and distinct record ids from one parse."""
    parsed = parse_pages(pages)
    ok = (F.col("status") == HTTP_OK) & F.col("records").isNotNull()
    rows = parsed.select(
        "response_id", "run_id", "search_id", "ingest_date", "status", "record_count",
        F.col("records").isNotNull().alias("has_data"),
        F.posexplode_outer(F.when(ok, F.col("records.id"))).alias("pos", "id"),
    )
    return rows.withColumn("first", F.coalesce(F.col("pos") == 0, F.lit(True)))


def page_fetch_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Per search and ingest date: pages, HTTP failures, unreadable and empty pages, records and distinct ids."""
    rows = page_id_rows(pages_table(spark, root))
    ok = F.col("status") == HTTP_OK
    first = F.col("first")
    return rows.groupBy("search_id", "ingest_date").agg(
        F.count_if(first).alias("pages"),
        F.count_if(first & ~ok).alias("error_pages"),
        F.count_if(first & ok & ~F.col("has_data")).alias("unreadable_pages"),
        F.count_if(first & ok & F.col("has_data") & (F.col("record_count") == 0)).alias("empty_pages"),
        F.coalesce(F.sum(F.when(first & ok, F.col("record_count"))), F.lit(0)).cast("bigint").alias("records"),
        F.count_distinct("id").alias("distinct_ids"),
    )


def explode_page_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every usable page, all dates and re-landed copies included, with its origin."""
    lineage = ["response_id", "ingest_date", "fetched_at"]
    return page_records(pages_table(spark, root), lineage)


def all_records(pages: DataFrame) -> DataFrame:
    """Records of every usable page with the full lineage needed to order versions."""
    return page_records(pages, ["response_id", "run_id", "search_id", "page_number", "fetched_at", "ingest_date"])


def dedup_latest_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per posting id (null as one id) across all landed pages, the latest version winning."""
    return latest_per_key(all_records(pages_table(spark, root)), carry=["response_id", "position"])


def record_repeat_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per non-null posting id: appearances, runs, days, first and last sighting, and distinct versions."""
    records = all_records(pages_table(spark, root)).filter(F.col("id").isNotNull())
    return records.groupBy("id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct("ingest_date").alias("days"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct(record_fingerprint()).alias("versions"),
    )


def search_yield(spark: SparkSession, root: str) -> DataFrame:
    """Per saved search: runs, usable pages, records, distinct posting ids and ids new to the keyed table."""
    searches = read_table(spark, root, "searches").select("search_id")
    rows = page_id_rows(pages_table(spark, root))
    known = read_table(spark, root, "job_postings").select("id").filter(F.col("id").isNotNull()).distinct()
    # Rows without an id (pages with no records) cannot match, so they bypass the join instead of piling onto the
    # partition of the null key.
    keyed = rows.filter(F.col("id").isNotNull()).join(known.withColumn("_known", F.lit(True)), "id", "left")
    flagged = keyed.unionByName(rows.filter(F.col("id").isNull()).withColumn("_known", F.lit(None).cast("boolean")))
    usable = F.col("first") & (F.col("status") == HTTP_OK) & F.col("has_data")
    per_search = flagged.groupBy("search_id").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count_if(usable).alias("usable_pages"),
        F.sum(F.when(usable, F.col("record_count"))).alias("records"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct(F.when(F.col("_known").isNull(), F.col("id"))).alias("new_ids"),
    )
    out = searches.join(per_search, "search_id", "left")
    return out.select(
        "search_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["runs", "usable_pages", "records", "distinct_ids", "new_ids"]],
    )


def raw_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every field that fetched records carry, with its JSON types, how many records have it and since when.

    A changed feed shows as a new path or type before it breaks a load. ``expected`` marks the fields that loads read.
    """
    pages = pages_table(spark, root).where(F.col("status") == HTTP_OK)
    found = field_inventory(pages, F.col("body"), utc_date(F.col("fetched_at")))
    first_name = F.regexp_extract("path", r"^(.*?)(\[\])*(\.|$)", 1)
    return found.withColumn("expected", first_name.isin(RECORD_FIELDS))


def daily_skill_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest date and skill tag, the distinct non-null record ids of that date carrying it."""
    records = all_records(pages_table(spark, root)).filter(F.col("id").isNotNull())
    tags = records.select("ingest_date", "id", F.explode(posting_tags(F.col("technology_slugs"))).alias("technology"))
    return (
        tags.filter(F.col("technology") != "")
        .distinct()
        .groupBy("ingest_date", "technology")
        .agg(F.count(F.lit(1)).alias("job_count"))
    )


def incremental_postings_since_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Latest fetched record per id whose discovery time is after the newest one already in the keyed table."""
    watermark = (
        read_table(spark, root, "job_postings").agg(F.max(parse_iso_timestamp(F.col("discovered_at")))).scalar()
    )
    latest = latest_per_key(all_records(pages_table(spark, root)), carry=["response_id"])
    found = latest.select("id", parse_iso_timestamp(F.col("discovered_at")).alias("discovered_at"), "response_id")
    return found.filter(F.col("discovered_at").isNotNull() & (watermark.isNull() | (F.col("discovered_at") > watermark)))


def replay_page_chains(spark: SparkSession, root: str) -> DataFrame:
    """For each recorded fetch run, the pages a cursor-following fetch lands and why paging stops.

    Paging is sequential within a run, but each page's stop test only needs facts about earlier pages that reduce
    to joins: whether its next cursor was already followed (it appeared as the next cursor of an earlier page of the
    run) and whether the following page was recorded with that cursor. The run then stops at its first page whose
    test fires. No run is gathered into one task.
    """
    pages = pages_table(spark, root)
    searches = read_table(spark, root, "searches")
    facts = parse_pages(pages).select(
        "run_id",
        "page_number",
        "response_id",
        "search_id",
        "status",
        F.col("readable").alias("is_object"),
        "next_cursor",
        "request_cursor",
    )
    copies = facts.groupBy("run_id", "page_number").agg(F.min_by(F.struct(*facts.columns), "response_id").alias("p"))
    chain = copies.select("p.*")
    run_search = pages.groupBy("run_id").agg(F.min_by("search_id", "response_id").alias("search_id"))
    caps = run_search.join(searches.select("search_id", "max_pages"), "search_id", "left").select(
        "run_id",
        "search_id",
        F.when(F.col("max_pages").isNull(), F.lit(DEFAULT_PAGE_CAP)).otherwise(F.greatest(F.col("max_pages"), F.lit(1))).alias("cap"),
    )
    first_use = (
        chain.filter(F.col("next_cursor").isNotNull())
        .groupBy("run_id", "next_cursor")
        .agg(F.min("page_number").alias("first_page"))
    )
    following = chain.select(
        "run_id", (F.col("page_number") - 1).alias("page_number"), F.col("request_cursor").alias("following_cursor")
    )
    tested = (
        chain.join(caps.select("run_id", "cap"), "run_id")
        .join(first_use, ["run_id", "next_cursor"], "left")
        .join(following, ["run_id", "page_number"], "left")
    )
    has_cursor = F.col("next_cursor").isNotNull() & (F.col("next_cursor") != "")
    reason = (
        F.when(F.col("status") != HTTP_OK, F.lit("http_error"))
        .when(~F.coalesce(F.col("is_object"), F.lit(False)), F.lit("corrupt"))
        .when(~has_cursor, F.lit("no_cursor"))
        .when(F.col("first_page") < F.col("page_number"), F.lit("repeated_cursor"))
        .when(F.col("page_number") >= F.col("cap"), F.lit("page_cap"))
        .when(~F.coalesce(F.col("following_cursor") == F.col("next_cursor"), F.lit(False)), F.lit("not_recorded"))
    )
    stops = (
        tested.filter(F.col("page_number") >= 1)
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .groupBy("run_id")
        .agg(F.min_by(F.struct("page_number", "reason"), "page_number").alias("stop"))
    )
    landed_ids = chain.select("run_id", F.col("page_number").alias("landed_page"), F.col("response_id").alias("last_response_id"))
    runs = caps.join(stops, "run_id", "left").withColumn(
        "landed_page",
        F.when(F.col("stop").isNull(), F.lit(0))
        .when(F.col("stop.reason") == "http_error", F.col("stop.page_number") - 1)
        .otherwise(F.col("stop.page_number")),
    )
    has_page_one = chain.filter(F.col("page_number") == 1).select("run_id", F.lit(True).alias("_has_first"))
    runs = runs.join(has_page_one, "run_id", "left").withColumn(
        "landed_page", F.when(F.col("_has_first").isNull(), F.lit(0)).otherwise(F.col("landed_page"))
    )
    stop_reason = F.when(F.col("_has_first").isNull(), F.lit("not_recorded")).otherwise(F.col("stop.reason"))
    return runs.join(landed_ids, ["run_id", "landed_page"], "left").select(
        "run_id",
        "search_id",
        F.col("landed_page").cast("int").alias("pages_landed"),
        stop_reason.alias("stop_reason"),
        F.when(F.col("landed_page") > 0, F.col("last_response_id")).alias("last_response_id"),
    )


# DuckDB statements of the page-level jobs. A body is readable when it is valid JSON holding an object; a page is
# usable when it is readable with a data array.
PAGE_FACTS_SQL = """
facts AS (
  SELECT *, CAST((fetched_at AT TIME ZONE 'UTC') AS DATE) AS ingest_date,
         coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS readable,
         CASE WHEN coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false)
                   AND json_type(body, '$.data') = 'ARRAY'
              THEN json_array_length(body, '$.data') END AS record_count
  FROM api_responses)"""

LATEST_DAY_SQL = "(SELECT max(ingest_date) FROM facts WHERE status = 200)"

READ_RAW_DAY_SQL = f"""
WITH {PAGE_FACTS_SQL}
SELECT response_id, search_id, page_number, readable, record_count::INTEGER AS record_count,
       CASE WHEN readable THEN json_extract_string(body, '$.metadata.next_cursor') END AS next_cursor
FROM facts WHERE status = 200 AND ingest_date = {LATEST_DAY_SQL}
"""

CORRUPT_PAGE_QUARANTINE_SQL = f"""
WITH {PAGE_FACTS_SQL}
SELECT response_id, run_id, page_number, ingest_date, status,
       CASE WHEN status <> 200 THEN 'http_error' WHEN NOT readable THEN 'unreadable' ELSE 'no_data' END AS reason
FROM facts WHERE status <> 200 OR record_count IS NULL
"""

PAGE_FETCH_STATUS_REPORT_SQL = f"""
WITH {PAGE_FACTS_SQL},
ids AS (
  SELECT search_id, ingest_date, count(DISTINCT id)::BIGINT AS distinct_ids FROM (
    SELECT search_id, ingest_date, json_extract_string(unnest(json_extract(body, '$.data[*]')), '$.id') AS id
    FROM facts WHERE status = 200 AND record_count IS NOT NULL)
  GROUP BY search_id, ingest_date)
SELECT f.search_id, f.ingest_date, count(*)::BIGINT AS pages,
       count_if(status <> 200)::BIGINT AS error_pages,
       count_if(status = 200 AND record_count IS NULL)::BIGINT AS unreadable_pages,
       count_if(status = 200 AND record_count = 0)::BIGINT AS empty_pages,
       coalesce(sum(CASE WHEN status = 200 THEN record_count END), 0)::BIGINT AS records,
       coalesce(any_value(ids.distinct_ids), 0)::BIGINT AS distinct_ids
FROM facts f LEFT JOIN ids ON f.search_id = ids.search_id AND f.ingest_date = ids.ingest_date
GROUP BY f.search_id, f.ingest_date
"""

SEARCH_YIELD_SQL = f"""
WITH {PAGE_FACTS_SQL},
usable AS (SELECT * FROM facts WHERE status = 200 AND record_count IS NOT NULL),
ids AS (SELECT DISTINCT search_id, id FROM (
          SELECT search_id, json_extract_string(unnest(json_extract(body, '$.data[*]')), '$.id') AS id FROM usable)
        WHERE id IS NOT NULL),
known AS (SELECT DISTINCT id FROM job_postings WHERE id IS NOT NULL),
per_search AS (SELECT search_id, count(DISTINCT run_id) AS runs FROM facts GROUP BY search_id),
per_usable AS (SELECT search_id, count(*) AS usable_pages, sum(record_count) AS records FROM usable GROUP BY search_id),
per_id AS (SELECT search_id, count(*) AS distinct_ids, count_if(k.id IS NULL) AS new_ids
           FROM ids LEFT JOIN known k USING (id) GROUP BY search_id)
SELECT s.search_id, coalesce(runs, 0)::BIGINT AS runs, coalesce(usable_pages, 0)::BIGINT AS usable_pages,
       coalesce(records, 0)::BIGINT AS records, coalesce(distinct_ids, 0)::BIGINT AS distinct_ids,
       coalesce(new_ids, 0)::BIGINT AS new_ids
FROM searches s LEFT JOIN per_search USING (search_id) LEFT JOIN per_usable USING (search_id)
LEFT JOIN per_id USING (search_id)
"""
