"""Skill analytics jobs over the keyed posting table.

Each job reads the tables under ``root`` (``<root>/<table>.parquet``) and returns a lazy DataFrame. Postings are the
distinct rows of ``job_postings``; tags, profiles, the data engineer cohort and percentages are defined in
:mod:`tagmart.functions` and :mod:`tagmart.operators.analytics`. Jobs that need a profile take ``profile_id`` and
default to the smallest profile id.

Beside each job is DuckDB SQL stating the same result over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.operators import analytics as A
from tagmart.operators.postings import distinct_postings, with_tags
from tagmart.sources.tables import read_table

MATCH_COLUMNS = ["id", "job_title", "company", "country", "url", "technology_slugs"]


def tagged_postings(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Distinct postings projected to ``columns`` (plus ``technology_slugs``), with their ``tags``."""
    cols = list(dict.fromkeys([*columns, "technology_slugs"]))
    return with_tags(distinct_postings(read_table(spark, root, "job_postings"), cols))


def posting_tag_rows(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Postings with their ``tags``, repeated rows included, for results that count distinct ids or tags.

    Only ``columns`` and ``technology_slugs`` are read, where telling distinct postings apart needs every column.
    """
    cols = list(dict.fromkeys([*columns, "technology_slugs"]))
    return with_tags(read_table(spark, root, "job_postings").select(*cols))


def profile(spark: SparkSession, root: str, profile_id: int | None):
    return A.profile_skills(read_table(spark, root, "skill_profiles"), profile_id)


# Shared DuckDB definitions: distinct postings with their tag list, and the default (smallest) profile cleaned.
POSTINGS_SQL = """
postings AS (SELECT DISTINCT * FROM job_postings),
tagged AS (
  SELECT *, list_transform(
      string_split(coalesce(array_to_string(list_filter(technology_slugs, lambda x: x IS NOT NULL), ','), ''), ','),
      lambda x: trim(x, ' ')) AS tags
  FROM postings)"""

PROFILE_SQL = """
prof AS (
  SELECT coalesce(list(DISTINCT s) FILTER (WHERE s IS NOT NULL AND s <> ''), []) AS skills
  FROM (SELECT trim(unnest(skills), ' ') AS s FROM skill_profiles
        WHERE profile_id = (SELECT min(profile_id) FROM skill_profiles)))"""

COHORT_SQL = "job_title IS NOT NULL AND contains(lower(job_title), 'data engineer')"


def skill_demand(spark: SparkSession, root: str) -> DataFrame:
    """How often each skill tag is asked for across all postings (a tag repeated in a posting counts each time)."""
    return A.tag_demand(tagged_postings(spark, root, ["id"]))


SKILL_DEMAND_SQL = f"""
WITH {POSTINGS_SQL}
SELECT technology, count(*)::BIGINT AS job_count
FROM (SELECT unnest(tags) AS technology FROM tagged) WHERE technology <> ''
GROUP BY technology
"""


def skill_demand_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Skill-tag demand per country (exact text, null one group)."""
    return A.tag_demand(tagged_postings(spark, root, ["country"]), by=["country"])


SKILL_DEMAND_BY_COUNTRY_SQL = f"""
WITH {POSTINGS_SQL}
SELECT country, technology, count(*)::BIGINT AS job_count
FROM (SELECT country, unnest(tags) AS technology FROM tagged) WHERE technology <> ''
GROUP BY country, technology
"""


def skill_demand_by_seniority(spark: SparkSession, root: str) -> DataFrame:
    """Skill-tag demand per seniority level (exact text, null one group)."""
    return A.tag_demand(tagged_postings(spark, root, ["seniority"]), by=["seniority"])


SKILL_DEMAND_BY_SENIORITY_SQL = f"""
WITH {POSTINGS_SQL}
SELECT seniority, technology, count(*)::BIGINT AS job_count
FROM (SELECT seniority, unnest(tags) AS technology FROM tagged) WHERE technology <> ''
GROUP BY seniority, technology
"""


def skill_demand_by_postings(spark: SparkSession, root: str) -> DataFrame:
    """Corrected skill demand: postings carrying each tag, blanks and in-posting repeats removed."""
    return A.tag_demand_by_postings(tagged_postings(spark, root, ["id"]))


SKILL_DEMAND_BY_POSTINGS_SQL = f"""
WITH {POSTINGS_SQL}
SELECT technology, count(*)::BIGINT AS job_count
FROM (SELECT unnest(list_distinct(list_filter(tags, lambda x: x <> ''))) AS technology FROM tagged)
GROUP BY technology
"""


def country_market(spark: SparkSession, root: str) -> DataFrame:
    """Postings per country with remote and hybrid counts; null flags count as false."""
    postings = distinct_postings(read_table(spark, root, "job_postings"), ["country", "remote", "hybrid"])
    return A.flag_breakdown(postings, "country", {"remote_jobs": "remote", "hybrid_jobs": "hybrid"})


COUNTRY_MARKET_SQL = """
WITH postings AS (SELECT DISTINCT * FROM job_postings)
SELECT country, count(*)::BIGINT AS job_count,
       count_if(coalesce(remote, false))::BIGINT AS remote_jobs,
       count_if(coalesce(hybrid, false))::BIGINT AS hybrid_jobs
FROM postings GROUP BY country
"""


def job_profile_matches(spark: SparkSession, root: str, profile_id: int | None = None) -> DataFrame:
    """For every posting, matched and missing profile skills and two coverage percentages."""
    return A.profile_match(tagged_postings(spark, root, MATCH_COLUMNS), profile(spark, root, profile_id))


def _matches_sql(clean: bool) -> str:
    tags = "list_filter(tags, lambda x: x <> '')" if clean else "tags"
    coverage = (
        "CASE WHEN len(d) = 0 THEN 0.0 ELSE round(match_count::DOUBLE / len(d) * 100, 2) END"
        if clean
        else "round(match_count::DOUBLE / len(t) * 100, 2)"
    )
    return f"""
WITH {POSTINGS_SQL}, {PROFILE_SQL},
firsts AS (
  SELECT *, list_filter(t, lambda x, i: list_position(t, x) = i) AS d
  FROM (SELECT *, {tags} AS t FROM tagged)),
m AS (
  SELECT firsts.*, list_filter(d, lambda x: list_contains(p.skills, x)) AS matched_skills,
            list_filter(d, lambda x: NOT list_contains(p.skills, x)) AS missing_skills
  FROM firsts, prof AS p),
c AS (SELECT *, len(matched_skills)::INTEGER AS match_count FROM m)
SELECT id AS job_id, job_title, company, country, matched_skills, missing_skills, match_count,
       {coverage} AS job_skill_coverage,
       CASE WHEN len((SELECT skills FROM prof)) > 0
            THEN round(match_count::DOUBLE / len((SELECT skills FROM prof)) * 100, 2) END AS profile_skill_match,
       url
FROM c
"""


JOB_PROFILE_MATCHES_SQL = _matches_sql(False)
JOB_PROFILE_MATCHES_CLEAN_SQL = _matches_sql(True)


def job_profile_matches_clean(spark: SparkSession, root: str, profile_id: int | None = None) -> DataFrame:
    """Job matching on distinct non-blank tags: the corrected coverage."""
    return A.profile_match(tagged_postings(spark, root, MATCH_COLUMNS), profile(spark, root, profile_id), clean=True)


def skill_gaps(spark: SparkSession, root: str, profile_id: int | None = None) -> DataFrame:
    """Per skill the profile lacks, the distinct non-null posting ids asking for it."""
    return A.tag_gaps(posting_tag_rows(spark, root, ["id"]), profile(spark, root, profile_id))


SKILL_GAPS_SQL = f"""
WITH {POSTINGS_SQL}, {PROFILE_SQL}
SELECT missing_skill, count(DISTINCT id)::BIGINT AS job_count
FROM (SELECT id, unnest(tags) AS missing_skill FROM tagged)
WHERE missing_skill <> '' AND NOT list_contains((SELECT skills FROM prof), missing_skill)
GROUP BY missing_skill
"""


def data_engineer_cohort_size(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids (null as one) of postings whose title contains 'data engineer', ignoring case."""
    postings = distinct_postings(read_table(spark, root, "job_postings"), ["id", "job_title"])
    return A.distinct_id_count(A.cohort(postings))


DATA_ENGINEER_COHORT_SIZE_SQL = f"""
WITH postings AS (SELECT DISTINCT * FROM job_postings)
SELECT count(*)::BIGINT AS total_jobs FROM (SELECT DISTINCT id FROM postings WHERE {COHORT_SQL})
"""


def skill_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Within the data engineer cohort, ids whose tag set holds each pair of tags (blank tag included)."""
    return A.tag_cooccurrence(A.cohort(posting_tag_rows(spark, root, ["id", "job_title"])))


def skill_cooccurrence_clean(spark: SparkSession, root: str) -> DataFrame:
    """Co-occurrence in the data engineer cohort with blank tags removed."""
    return A.tag_cooccurrence(A.cohort(posting_tag_rows(spark, root, ["id", "job_title"])), clean=True)


def _cooccurrence_sql(blank_filter: str) -> str:
    return f"""
WITH {POSTINGS_SQL},
pairs AS (SELECT DISTINCT id, unnest(tags) AS tag FROM tagged WHERE id IS NOT NULL AND {COHORT_SQL})
SELECT a.tag AS skill_1, b.tag AS skill_2, count(*)::BIGINT AS job_count
FROM pairs a JOIN pairs b ON a.id = b.id AND a.tag < b.tag {blank_filter}
GROUP BY a.tag, b.tag
"""


SKILL_COOCCURRENCE_SQL = _cooccurrence_sql("")
SKILL_COOCCURRENCE_CLEAN_SQL = _cooccurrence_sql("AND a.tag <> '' AND b.tag <> ''")


def skill_recommendations(spark: SparkSession, root: str, profile_id: int | None = None) -> DataFrame:
    """Skills the profile lacks, with all postings asking for them as a percentage of the data engineer cohort size
    (so values can pass 100)."""
    postings = posting_tag_rows(spark, root, ["id", "job_title"])
    total = A.distinct_id_count(A.cohort(postings)).scalar()
    return A.tag_recommendations(A.tag_gaps(postings, profile(spark, root, profile_id)), total)


SKILL_RECOMMENDATIONS_SQL = f"""
WITH {POSTINGS_SQL}, {PROFILE_SQL},
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT id FROM postings WHERE {COHORT_SQL})),
gaps AS (
  SELECT missing_skill, count(DISTINCT id)::BIGINT AS job_count
  FROM (SELECT id, unnest(tags) AS missing_skill FROM tagged)
  WHERE missing_skill <> '' AND NOT list_contains((SELECT skills FROM prof), missing_skill)
  GROUP BY missing_skill)
SELECT missing_skill AS skill, job_count,
       CASE WHEN (SELECT n FROM total) > 0
            THEN round(job_count::DOUBLE / (SELECT n FROM total) * 100, 2) END AS demand_percentage
FROM gaps
"""


def skill_recommendations_within_cohort(spark: SparkSession, root: str, profile_id: int | None = None) -> DataFrame:
    """Skills the profile lacks, as a share of data engineer postings, counting both sides within the cohort."""
    postings = posting_tag_rows(spark, root, ["id", "job_title"])
    return A.within_cohort_recommendations(postings, profile(spark, root, profile_id))


SKILL_RECOMMENDATIONS_WITHIN_COHORT_SQL = f"""
WITH {POSTINGS_SQL}, {PROFILE_SQL},
members AS (SELECT * FROM tagged WHERE {COHORT_SQL}),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT id FROM members)),
gaps AS (
  SELECT missing_skill, count(DISTINCT id)::BIGINT AS job_count
  FROM (SELECT id, unnest(tags) AS missing_skill FROM members)
  WHERE missing_skill <> '' AND NOT list_contains((SELECT skills FROM prof), missing_skill)
  GROUP BY missing_skill)
SELECT missing_skill AS skill, job_count,
       CASE WHEN (SELECT n FROM total) > 0
            THEN round(job_count::DOUBLE / (SELECT n FROM total) * 100, 2) END AS demand_percentage
FROM gaps
"""


def next_skills_for_profile(spark: SparkSession, root: str, profile_id: int | None = None) -> DataFrame:
    """Skills to add to a profile: ids of postings asking for the skill alongside at least one profile skill."""
    return A.tags_with_profile_skill(posting_tag_rows(spark, root, ["id"]), profile(spark, root, profile_id))


NEXT_SKILLS_FOR_PROFILE_SQL = f"""
WITH {POSTINGS_SQL}, {PROFILE_SQL},
overlap AS (SELECT * FROM tagged
            WHERE id IS NOT NULL AND len(list_intersect(tags, (SELECT skills FROM prof))) > 0)
SELECT skill, count(DISTINCT id)::BIGINT AS job_count
FROM (SELECT id, unnest(tags) AS skill FROM overlap)
WHERE skill <> '' AND NOT list_contains((SELECT skills FROM prof), skill)
GROUP BY skill
"""


def skill_pair_association(spark: SparkSession, root: str) -> DataFrame:
    """Co-occurring pairs in the data engineer cohort scored by lift over independent occurrence."""
    return A.pair_lift(A.cohort(posting_tag_rows(spark, root, ["id", "job_title"])))


SKILL_PAIR_ASSOCIATION_SQL = f"""
WITH {POSTINGS_SQL},
pairs AS (SELECT DISTINCT id, unnest(tags) AS tag FROM tagged WHERE id IS NOT NULL AND {COHORT_SQL}),
n AS (SELECT count(DISTINCT id) AS n FROM pairs),
singles AS (SELECT tag, count(*) AS jobs FROM pairs GROUP BY tag),
co AS (SELECT a.tag AS skill_1, b.tag AS skill_2, count(*)::BIGINT AS job_count
       FROM pairs a JOIN pairs b ON a.id = b.id AND a.tag < b.tag GROUP BY a.tag, b.tag)
SELECT skill_1, skill_2, job_count, s1.jobs::BIGINT AS skill_1_jobs, s2.jobs::BIGINT AS skill_2_jobs,
       job_count::DOUBLE * (SELECT n FROM n) / (s1.jobs::DOUBLE * s2.jobs::DOUBLE) AS lift
FROM co JOIN singles s1 ON s1.tag = co.skill_1 JOIN singles s2 ON s2.tag = co.skill_2
"""
