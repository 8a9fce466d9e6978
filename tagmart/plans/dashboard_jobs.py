"""Dashboard tiles over the keyed posting table: headline numbers, top-n lists and distributions.

Top-n tiles rank by count, breaking ties on the key in code-point order, and number the rows 1..n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.operators import analytics as A
from tagmart.operators import reports as R
from tagmart.operators.postings import distinct_postings
from tagmart.plans.analytics_jobs import (
    MATCH_COLUMNS,
    POSTINGS_SQL,
    SKILL_COOCCURRENCE_SQL,
    SKILL_DEMAND_SQL,
    SKILL_GAPS_SQL,
    SKILL_RECOMMENDATIONS_SQL,
    JOB_PROFILE_MATCHES_SQL,
    profile,
    skill_cooccurrence,
    skill_demand,
    skill_gaps,
    skill_recommendations,
    tagged_postings,
)
from tagmart.sources.tables import read_table

TOP_N = 10


def headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Postings, distinct countries, distinct skills and remote postings, in one row."""
    return R.headline_metrics(tagged_postings(spark, root, ["country", "remote"]))


HEADLINE_METRICS_SQL = f"""
WITH {POSTINGS_SQL}
SELECT (SELECT count(*) FROM postings)::BIGINT AS total_jobs,
       (SELECT count(DISTINCT country) FROM postings)::BIGINT AS countries,
       (SELECT count(DISTINCT t) FROM (SELECT unnest(tags) AS t FROM tagged) WHERE t <> '')::BIGINT AS unique_skills,
       (SELECT count_if(coalesce(remote, false)) FROM postings)::BIGINT AS remote_jobs
"""


def top_demanded_skills(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    """The n most demanded tags."""
    return R.top_n(skill_demand(spark, root), n, [F.desc("job_count"), F.asc("technology")])


def _top_sql(inner: str, order: str, cols: str, n: int = TOP_N) -> str:
    return f"""
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY {order}))::INTEGER AS rank, {cols} FROM ({inner}))
WHERE rank <= {n} ORDER BY rank
"""


TOP_DEMANDED_SKILLS_SQL = _top_sql(SKILL_DEMAND_SQL, "job_count DESC, technology", "technology, job_count")


def top_skill_gaps(spark: SparkSession, root: str, profile_id: int | None = None, n: int = TOP_N) -> DataFrame:
    """The n skills the profile most often lacks."""
    return R.top_n(skill_gaps(spark, root, profile_id), n, [F.desc("job_count"), F.asc("missing_skill")])


TOP_SKILL_GAPS_SQL = _top_sql(SKILL_GAPS_SQL, "job_count DESC, missing_skill", "missing_skill, job_count")


def top_skill_pairs(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    """The n tag pairs most often found together in data engineer postings."""
    return R.top_n(skill_cooccurrence(spark, root), n, [F.desc("job_count"), F.asc("skill_1"), F.asc("skill_2")])


TOP_SKILL_PAIRS_SQL = _top_sql(
    SKILL_COOCCURRENCE_SQL, "job_count DESC, skill_1, skill_2", "skill_1, skill_2, job_count"
)


def top_recommended_skills(spark: SparkSession, root: str, profile_id: int | None = None, n: int = TOP_N) -> DataFrame:
    """The n highest-ranked skills to learn next for the profile."""
    return R.top_n(skill_recommendations(spark, root, profile_id), n, [F.desc("job_count"), F.asc("skill")])


TOP_RECOMMENDED_SKILLS_SQL = _top_sql(
    SKILL_RECOMMENDATIONS_SQL, "job_count DESC, skill", "skill, job_count, demand_percentage"
)


def country_share(spark: SparkSession, root: str) -> DataFrame:
    """Postings per country and their percentage share of all postings."""
    return R.share(distinct_postings(read_table(spark, root, "job_postings"), ["country"]), "country")


def _share_sql(dimension: str) -> str:
    return f"""
WITH postings AS (SELECT DISTINCT * FROM job_postings)
SELECT {dimension}, count(*)::BIGINT AS job_count,
       round(count(*)::DOUBLE / (SELECT count(*) FROM postings) * 100, 2) AS share
FROM postings GROUP BY {dimension}
"""


COUNTRY_SHARE_SQL = _share_sql("country")


def work_arrangement_share(spark: SparkSession, root: str) -> DataFrame:
    """Postings per work arrangement (exact text) and their percentage share."""
    postings = distinct_postings(read_table(spark, root, "job_postings"), ["work_arrangement"])
    return R.share(postings, "work_arrangement")


WORK_ARRANGEMENT_SHARE_SQL = _share_sql("work_arrangement")


def coverage_band_share(spark: SparkSession, root: str, profile_id: int | None = None) -> DataFrame:
    """Postings per ten-point band of profile skill coverage, with percentage shares."""
    matches = A.profile_match(tagged_postings(spark, root, MATCH_COLUMNS), profile(spark, root, profile_id))
    return R.coverage_bands(matches)


COVERAGE_BAND_SHARE_SQL = f"""
WITH m AS ({JOB_PROFILE_MATCHES_SQL}),
b AS (SELECT (least(floor(job_skill_coverage / 10), 9) * 10)::INTEGER AS band FROM m)
SELECT band, count(*)::BIGINT AS job_count, round(count(*)::DOUBLE / (SELECT count(*) FROM b) * 100, 2) AS share
FROM b GROUP BY band
"""
