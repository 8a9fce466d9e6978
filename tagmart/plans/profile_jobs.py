"""Jobs over every skill profile at once: best-matching postings, most-asked missing skills and market coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.operators import analytics as A
from tagmart.operators import profiles as P
from tagmart.operators import recommend as R
from tagmart.operators import weighted_matches as W
from tagmart.functions.tags import clean_profile, clean_tags, posting_tags
from tagmart.operators.postings import distinct_postings, with_tags
from tagmart.plans.analytics_jobs import POSTINGS_SQL, posting_tag_rows
from tagmart.sources.tables import read_table, stored

TOP_N = 10


def _fingerprinted(spark: SparkSession, root: str) -> DataFrame:
    rows = distinct_postings(read_table(spark, root, "job_postings"), ["id", "technology_slugs"], keep_fingerprint=True)
    return with_tags(rows)


def all_profiles_best_matches(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    """For every skill profile, the ten postings that match it best."""
    return P.best_matches(_fingerprinted(spark, root), read_table(spark, root, "skill_profiles"), n)


def all_profiles_skill_gaps(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    """For every skill profile, the ten missing skills most often asked for."""
    all_tags = A.tag_gaps(posting_tag_rows(spark, root, ["id"]), F.array().cast("array<string>"))
    return P.gaps_per_profile(all_tags, read_table(spark, root, "skill_profiles"), n)


def weighted_profile_matches(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    """For every skill profile, the ten postings that suit it best when rare skills weigh more than common ones.

    A posting has the skills of all rows with its id.
    """
    rows = read_table(spark, root, "job_postings").where("id IS NOT NULL")
    asked = stored(rows.select("id", F.explode(clean_tags(posting_tags(F.col("technology_slugs")))).alias("skill")).distinct())
    weights = stored(W.weigh_skills(asked))
    owned = read_table(spark, root, "skill_profiles").select("profile_id", F.explode(clean_profile(F.col("skills"))).alias("skill"))
    profiles = W.weighted_profiles(owned, weights)
    postings = stored(asked.join(weights, "skill").groupBy("id").agg(F.collect_list("skill").alias("asked"), F.sum("weight").alias("asked_weight")))
    found = W.score_candidates(postings, stored(W.bounded_profiles(postings, profiles, n)))
    best = P.top_per_group(found, "profile_id", [F.desc("score"), F.asc("id")], n)
    return best.select("profile_id", "rank", F.col("id").alias("job_id"), "score")


def profile_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """For every skill profile: its size, the postings it matches and its best match count."""
    # Copies of a row change neither distinct ids nor the best count, so they may stay.
    return P.coverage_summary(with_tags(read_table(spark, root, "job_postings")), read_table(spark, root, "skill_profiles"))


def learned_skill_recommender(spark: SparkSession, root: str, profile_id: int | None = None, k: int = TOP_N) -> DataFrame:
    """Skills to learn next for a profile, ranked by how strongly postings tie them to the profile's skills."""
    postings = posting_tag_rows(spark, root, ["id"])
    model = R.train(postings)
    profiles = read_table(spark, root, "skill_profiles")
    chosen = profiles.agg(F.min("profile_id")).scalar() if profile_id is None else F.lit(profile_id)
    basket = profiles.filter(F.col("profile_id") == chosen).select(
        F.col("profile_id").alias("basket_id"), clean_profile(F.col("skills")).alias("skills")
    )
    return R.recommend(basket, model, k).select("rank", "skill", "score", "support")


# DuckDB statements: every profile against every posting.
PROFILE_PAIRS_SQL = f"""
{POSTINGS_SQL},
profs AS (
  SELECT profile_id, coalesce(list(DISTINCT s) FILTER (WHERE s IS NOT NULL AND s <> ''), []) AS skills
  FROM (SELECT profile_id, trim(unnest(coalesce(skills, [])), ' ') AS s FROM skill_profiles
        UNION ALL SELECT profile_id, NULL FROM skill_profiles)
  GROUP BY profile_id),
pairs AS (
  SELECT p.profile_id, len(p.skills) AS k, t.id,
         len(list_filter(list_distinct(t.tags), lambda x: list_contains(p.skills, x))) AS match_count,
         len(t.tags) AS tag_count
  FROM profs p, tagged t)"""

ALL_PROFILES_BEST_MATCHES_SQL = f"""
WITH {PROFILE_PAIRS_SQL},
c AS (SELECT profile_id, id AS job_id, match_count::INTEGER AS match_count,
             round(match_count::DOUBLE / tag_count * 100, 2) AS job_skill_coverage
      FROM pairs WHERE id IS NOT NULL AND match_count >= 1)
SELECT profile_id, rank::INTEGER AS rank, job_id, match_count, job_skill_coverage FROM (
  SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY match_count DESC, job_skill_coverage DESC, job_id)
         AS rank FROM c) WHERE rank <= {TOP_N}
"""

PROFILE_COVERAGE_SUMMARY_SQL = f"""
WITH {PROFILE_PAIRS_SQL}
SELECT profile_id, any_value(k)::INTEGER AS profile_size,
       count(DISTINCT CASE WHEN match_count >= 1 THEN id END)::BIGINT AS matched_jobs,
       coalesce(max(match_count), 0)::INTEGER AS best_match_count
FROM (SELECT * FROM pairs UNION ALL
      SELECT p.profile_id, len(p.skills), NULL, 0, 0 FROM profs p) GROUP BY profile_id
"""

ALL_PROFILES_SKILL_GAPS_SQL = f"""
WITH {POSTINGS_SQL},
profs AS (
  SELECT profile_id, coalesce(list(DISTINCT s) FILTER (WHERE s IS NOT NULL AND s <> ''), []) AS skills
  FROM (SELECT profile_id, trim(unnest(coalesce(skills, [])), ' ') AS s FROM skill_profiles
        UNION ALL SELECT profile_id, NULL FROM skill_profiles)
  GROUP BY profile_id),
tag_jobs AS (SELECT tag AS missing_skill, count(DISTINCT id)::BIGINT AS job_count
             FROM (SELECT id, unnest(tags) AS tag FROM tagged) WHERE tag <> '' GROUP BY tag),
c AS (SELECT p.profile_id, t.missing_skill, t.job_count FROM profs p, tag_jobs t
      WHERE NOT list_contains(p.skills, t.missing_skill))
SELECT profile_id, rank::INTEGER AS rank, missing_skill, job_count FROM (
  SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY job_count DESC, missing_skill) AS rank FROM c)
WHERE rank <= {TOP_N}
"""
