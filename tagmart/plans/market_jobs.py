"""Market breakdowns of the keyed posting table: by company, listing board, seniority, salary, week and search term.

Groups are exact text values with null as one group, and null flags count as false. Every breakdown is a single
grouped aggregation; Spark's map-side partial aggregation absorbs hot groups (one company or country can hold a large
share of all postings) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.functions.parsing import is_finite, parse_decimal, parse_iso_timestamp, utc_date, week_start
from tagmart.functions.parsing import first_field
from tagmart.functions.tags import clean_tags
from tagmart.operators.postings import distinct_postings, with_tags
from tagmart.sources.tables import read_table

# Above this many distinct search terms, term matching switches from a per-row scan of one shared term array to an
# equi-join on title substrings, so the shared array stays small.
MAX_SHARED_TERMS = 2_000


def _postings(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return distinct_postings(read_table(spark, root, "job_postings"), columns)


def _flag(name: str):
    return F.coalesce(F.col(name), F.lit(False))


def company_hiring_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Postings per company with remote postings and the number of distinct countries it posts in."""
    postings = _postings(spark, root, ["company", "remote", "country"])
    return postings.groupBy("company").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_if(_flag("remote")).alias("remote_jobs"),
        F.count_distinct("country").alias("countries"),
    )


COMPANY_HIRING_LEADERS_SQL = """
WITH postings AS (SELECT DISTINCT * FROM job_postings)
SELECT company, count(*)::BIGINT AS job_count, count_if(coalesce(remote, false))::BIGINT AS remote_jobs,
       count(DISTINCT country)::BIGINT AS countries
FROM postings GROUP BY company
"""


def source_provider_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Postings by the board that listed them first, with remote and hybrid counts."""
    postings = _postings(spark, root, ["sources", "remote", "hybrid"])
    return (
        postings.withColumn("provider", first_field(F.col("sources"), "provider"))
        .groupBy("provider")
        .agg(
            F.count(F.lit(1)).alias("job_count"),
            F.count_if(_flag("remote")).alias("remote_jobs"),
            F.count_if(_flag("hybrid")).alias("hybrid_jobs"),
        )
    )


SOURCE_PROVIDER_BREAKDOWN_SQL = """
WITH postings AS (SELECT DISTINCT * FROM job_postings)
SELECT sources[1].provider AS provider, count(*)::BIGINT AS job_count,
       count_if(coalesce(remote, false))::BIGINT AS remote_jobs,
       count_if(coalesce(hybrid, false))::BIGINT AS hybrid_jobs
FROM postings GROUP BY 1
"""


def work_mode_by_seniority(spark: SparkSession, root: str) -> DataFrame:
    """Postings per seniority level split into remote, hybrid and neither."""
    postings = _postings(spark, root, ["seniority", "remote", "hybrid"])
    return postings.groupBy("seniority").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_if(_flag("remote")).alias("remote_jobs"),
        F.count_if(_flag("hybrid")).alias("hybrid_jobs"),
        F.count_if(~_flag("remote") & ~_flag("hybrid")).alias("other_jobs"),
    )


WORK_MODE_BY_SENIORITY_SQL = """
WITH postings AS (SELECT DISTINCT * FROM job_postings)
SELECT seniority, count(*)::BIGINT AS job_count,
       count_if(coalesce(remote, false))::BIGINT AS remote_jobs,
       count_if(coalesce(hybrid, false))::BIGINT AS hybrid_jobs,
       count_if(NOT coalesce(remote, false) AND NOT coalesce(hybrid, false))::BIGINT AS other_jobs
FROM postings GROUP BY seniority
"""


def salary_by_country_seniority(spark: SparkSession, root: str) -> DataFrame:
    """Mean advertised salary bounds per country and seniority over postings with a sane range (0 <= min <= max)."""
    postings = _postings(spark, root, ["country", "seniority", "min_annual_salary_usd", "max_annual_salary_usd"])
    lo = parse_decimal(F.col("min_annual_salary_usd"))
    hi = parse_decimal(F.col("max_annual_salary_usd"))
    sane = postings.select("country", "seniority", lo.alias("lo"), hi.alias("hi")).filter(
        is_finite(F.col("lo")) & is_finite(F.col("hi")) & (F.col("lo") >= 0) & (F.col("lo") <= F.col("hi"))
    )
    return sane.groupBy("country", "seniority").agg(
        F.count(F.lit(1)).alias("jobs_with_salary"),
        F.avg("lo").alias("avg_min_salary"),
        F.avg("hi").alias("avg_max_salary"),
    )


# DuckDB statement of the lenient number parse used by the salary queries.
DECIMAL_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
    "THEN TRY_CAST(trim({c}, ' \t\n\r\f' || chr(11)) AS DOUBLE) END"
)

SALARY_BY_COUNTRY_SENIORITY_SQL = f"""
WITH postings AS (SELECT DISTINCT * FROM job_postings),
p AS (SELECT country, seniority, {DECIMAL_SQL.format(c="min_annual_salary_usd")} AS lo,
             {DECIMAL_SQL.format(c="max_annual_salary_usd")} AS hi FROM postings)
SELECT country, seniority, count(*)::BIGINT AS jobs_with_salary, avg(lo) AS avg_min_salary, avg(hi) AS avg_max_salary
FROM p WHERE isfinite(lo) AND isfinite(hi) AND lo >= 0 AND lo <= hi
GROUP BY country, seniority
"""


def weekly_posting_trend(spark: SparkSession, root: str) -> DataFrame:
    """Postings per week (Monday start) of posting date, with remote postings and distinct companies."""
    postings = _postings(spark, root, ["date_posted", "remote", "company"])
    dated = postings.withColumn("week_start", week_start(utc_date(parse_iso_timestamp(F.col("date_posted")))))
    return (
        dated.filter(F.col("week_start").isNotNull())
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("job_count"),
            F.count_if(_flag("remote")).alias("remote_jobs"),
            F.count_distinct("company").alias("companies"),
        )
    )


# DuckDB statement of the ISO 8601 parse: a date, or a date-time with optional fraction and offset (UTC if none).
ISO_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}(T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?)?') "
    "THEN TRY_CAST(CASE WHEN regexp_full_match({c}, '.*(Z|[+-]\\d{{2}}:\\d{{2}})') OR length({c}) = 10 THEN {c} "
    "ELSE {c} || 'Z' END AS TIMESTAMPTZ) END"
)

WEEKLY_POSTING_TREND_SQL = f"""
WITH postings AS (SELECT DISTINCT * FROM job_postings),
p AS (SELECT *, CAST(({ISO_SQL.format(c="date_posted")}) AT TIME ZONE 'UTC' AS DATE) AS d FROM postings)
SELECT (d - ((isodow(d) - 1) * INTERVAL 1 DAY))::DATE AS week_start, count(*)::BIGINT AS job_count,
       count_if(coalesce(remote, false))::BIGINT AS remote_jobs, count(DISTINCT company)::BIGINT AS companies
FROM p WHERE d IS NOT NULL GROUP BY 1
"""


def search_terms(searches: DataFrame) -> DataFrame:
    """Each search's title terms, stripped of U+0020 spaces, blanks and nulls dropped, one row per repeated term."""
    terms = searches.select("search_id", F.explode("job_title_or").alias("term"))
    return terms.select("search_id", F.trim("term").alias("term")).filter(
        F.col("term").isNotNull() & (F.col("term") != "")
    ).distinct()


def cohort_sizes_per_search(spark: SparkSession, root: str) -> DataFrame:
    """For each search and title term, the distinct ids (null as one) of postings whose title contains the term."""
    postings = read_table(spark, root, "job_postings").select("id", "job_title").filter(F.col("job_title").isNotNull())
    terms = search_terms(read_table(spark, root, "searches"))
    lowered = terms.select(F.lower("term").alias("needle")).distinct()
    n_needles = lowered.count()
    if n_needles <= MAX_SHARED_TERMS:
        shared = lowered.agg(F.collect_list("needle")).scalar()
        title = F.lower(F.col("job_title"))
        with_needles = postings.withColumn("_needles", shared)
        hits = with_needles.select("id", F.explode(F.filter("_needles", lambda t: title.contains(t))).alias("needle"))
    else:
        hits = _substring_hits(postings, lowered)
    per_needle = hits.distinct().groupBy("needle").agg(F.count(F.lit(1)).alias("total_jobs"))
    return (
        terms.withColumn("needle", F.lower("term"))
        .join(per_needle, "needle", "left")
        .select("search_id", "term", F.coalesce(F.col("total_jobs"), F.lit(0)).cast("bigint").alias("total_jobs"))
    )


def _substring_hits(postings: DataFrame, needles: DataFrame) -> DataFrame:
    """(id, needle) for titles containing a needle, as an equi-join of title substrings of every needle length."""
    lengths = [r[0] for r in needles.select(F.length("needle")).distinct().collect()]
    title = F.lower(F.col("job_title"))

    def grams_of(n: int):
        starts = F.sequence(F.lit(1), F.greatest(F.length(title) - n + 1, F.lit(0)))
        return F.filter(F.transform(starts, lambda i: F.substring(title, i, n)), lambda g: F.length(g) == n)

    grams = F.flatten(F.array(*[grams_of(n) for n in lengths]))
    subs = postings.select("id", F.explode(F.array_distinct(grams)).alias("needle"))
    return subs.join(needles, "needle").select("id", "needle")


COHORT_SIZES_PER_SEARCH_SQL = """
WITH postings AS (SELECT DISTINCT * FROM job_postings),
terms AS (SELECT DISTINCT search_id, trim(t, ' ') AS term
          FROM (SELECT search_id, unnest(job_title_or) AS t FROM searches)
          WHERE t IS NOT NULL AND trim(t, ' ') <> '')
SELECT search_id, term,
       count(DISTINCT CASE WHEN hit THEN coalesce(id, chr(0) || 'null') END)::BIGINT AS total_jobs
FROM terms LEFT JOIN (SELECT *, true AS hit FROM postings) p
  ON p.job_title IS NOT NULL AND contains(lower(p.job_title), lower(terms.term))
GROUP BY search_id, term
"""


def categorical_values_review(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct value (null included) of the categorical fields work_arrangement and seniority."""
    raw = read_table(spark, root, "job_postings").select("work_arrangement", "seniority")
    return (
        raw.unpivot([], ["work_arrangement", "seniority"], "column_name", "value")
        .distinct()
    )


CATEGORICAL_VALUES_REVIEW_SQL = """
SELECT DISTINCT 'work_arrangement' AS column_name, work_arrangement AS value FROM job_postings
UNION ALL
SELECT DISTINCT 'seniority' AS column_name, seniority AS value FROM job_postings
"""


def skill_demand_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Skill-tag occurrences per week (Monday start) of posting date, to follow demand for each skill over time.
    Postings whose date does not parse are left out; blank tags are dropped."""
    postings = with_tags(_postings(spark, root, ["date_posted", "technology_slugs"]))
    dated = postings.withColumn("week_start", week_start(utc_date(parse_iso_timestamp(F.col("date_posted")))))
    occurrences = dated.filter(F.col("week_start").isNotNull()).select("week_start", F.explode("tags").alias("technology"))
    return (
        occurrences.filter(F.col("technology") != "")
        .groupBy("week_start", "technology")
        .agg(F.count(F.lit(1)).alias("job_count"))
    )


SKILL_DEMAND_WEEKLY_SQL = f"""
WITH postings AS (SELECT DISTINCT * FROM job_postings),
p AS (SELECT CAST(({ISO_SQL.format(c="date_posted")}) AT TIME ZONE 'UTC' AS DATE) AS d,
             list_transform(string_split(coalesce(array_to_string(
                 list_filter(technology_slugs, lambda x: x IS NOT NULL), ','), ''), ','), lambda x: trim(x, ' ')) AS tags
      FROM postings)
SELECT (d - ((isodow(d) - 1) * INTERVAL 1 DAY))::DATE AS week_start, technology, count(*)::BIGINT AS job_count
FROM (SELECT d, unnest(tags) AS technology FROM p WHERE d IS NOT NULL) WHERE technology <> ''
GROUP BY 1, 2
"""


def salary_by_skill(spark: SparkSession, root: str) -> DataFrame:
    """Per skill tag, the postings with a sane advertised salary range (0 <= min <= max, both finite) and the mean
    bounds; each posting counts once per distinct non-blank tag."""
    postings = with_tags(_postings(spark, root, ["min_annual_salary_usd", "max_annual_salary_usd", "technology_slugs"]))
    lo = parse_decimal(F.col("min_annual_salary_usd"))
    hi = parse_decimal(F.col("max_annual_salary_usd"))
    sane = postings.select(lo.alias("lo"), hi.alias("hi"), F.explode(clean_tags(F.col("tags"))).alias("technology")).filter(
        is_finite(F.col("lo")) & is_finite(F.col("hi")) & (F.col("lo") >= 0) & (F.col("lo") <= F.col("hi"))
    )
    return sane.groupBy("technology").agg(
        F.count(F.lit(1)).alias("jobs_with_salary"),
        F.avg("lo").alias("avg_min_salary"),
        F.avg("hi").alias("avg_max_salary"),
    )


SALARY_BY_SKILL_SQL = f"""
WITH postings AS (SELECT DISTINCT * FROM job_postings),
p AS (SELECT {DECIMAL_SQL.format(c="min_annual_salary_usd")} AS lo, {DECIMAL_SQL.format(c="max_annual_salary_usd")} AS hi,
             list_distinct(list_filter(list_transform(string_split(coalesce(array_to_string(
                 list_filter(technology_slugs, lambda x: x IS NOT NULL), ','), ''), ','), lambda x: trim(x, ' ')),
                 lambda x: x <> '')) AS tags
      FROM postings)
SELECT technology, count(*)::BIGINT AS jobs_with_salary, avg(lo) AS avg_min_salary, avg(hi) AS avg_max_salary
FROM (SELECT lo, hi, unnest(tags) AS technology FROM p WHERE isfinite(lo) AND isfinite(hi) AND lo >= 0 AND lo <= hi)
GROUP BY technology
"""


def discovery_lag_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per listing board (first source; null a group): postings whose posting and discovery times both parse, their
    mean lag from posting to discovery in hours, and how many were discovered before they were posted."""
    postings = _postings(spark, root, ["sources", "date_posted", "discovered_at"])
    posted = parse_iso_timestamp(F.col("date_posted"))
    found = parse_iso_timestamp(F.col("discovered_at"))
    lag_hours = (F.unix_micros(found) - F.unix_micros(posted)) / F.lit(3_600_000_000)
    timed = postings.select(first_field(F.col("sources"), "provider").alias("provider"), lag_hours.alias("lag")).filter(
        F.col("lag").isNotNull()
    )
    return timed.groupBy("provider").agg(
        F.count(F.lit(1)).alias("timed_jobs"),
        F.avg("lag").alias("avg_lag_hours"),
        F.count_if(F.col("lag") < 0).alias("discovered_before_posted"),
    )


DISCOVERY_LAG_BY_SOURCE_SQL = f"""
WITH postings AS (SELECT DISTINCT * FROM job_postings),
p AS (SELECT sources[1].provider AS provider,
             (epoch_us({ISO_SQL.format(c="discovered_at")}) - epoch_us({ISO_SQL.format(c="date_posted")})) / 3600000000.0
               AS lag
      FROM postings)
SELECT provider, count(*)::BIGINT AS timed_jobs, avg(lag) AS avg_lag_hours,
       count_if(lag < 0)::BIGINT AS discovered_before_posted
FROM p WHERE lag IS NOT NULL GROUP BY provider
"""
