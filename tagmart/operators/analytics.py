"""Skill-tag analytics over postings: demand, breakdowns, profile matching, gaps, cohort, co-occurrence and
recommendations.

Every function takes postings that already carry a ``tags`` array (see :func:`tagmart.operators.postings.with_tags`)
and returns a lazy DataFrame. Profiles enter as an ``array<string>`` Column holding the cleaned profile; by default it
is a scalar subquery on the profile table, so the plan stays lazy and no join or driver round trip is needed.
Aggregations rely on Spark's partial (map-side) aggregation, so a hot tag, country or id is combined per task before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmart.functions.parsing import pct
from tagmart.functions.tags import clean_profile, clean_tags
from tagmart.operators.postings import in_cohort


# ---------------------------------------------------------------- profiles


def profile_skills(profiles: DataFrame, profile_id: int | None = None) -> Column:
    """The cleaned skills of one profile as a scalar-subquery Column; the smallest profile id when none is given.

    Profile ids are unique, so the subquery returns at most one row; an unknown id gives an empty profile.
    """
    if profile_id is None:
        chosen = profiles.agg(F.min("profile_id").alias("p")).scalar()
    else:
        chosen = F.lit(profile_id)
    skills = profiles.filter(F.col("profile_id") == chosen).select(clean_profile(F.col("skills"))).scalar()
    return F.coalesce(skills, F.array().cast("array<string>"))


def literal_profile(skills: list[str]) -> Column:
    """A cleaned profile from a Python list, for callers that keep their profile in code."""
    return clean_profile(F.array(*[F.lit(s) for s in skills]).cast("array<string>"))


# ---------------------------------------------------------------- demand and breakdowns


def tag_occurrences(postings: DataFrame, *keep: str) -> DataFrame:
    """One row per non-blank tag occurrence (repeats within a posting kept), with ``technology`` and ``keep``."""
    return postings.select(*keep, F.explode("tags").alias("technology")).filter(F.col("technology") != "")


def tag_demand(postings: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences of each non-blank tag over all postings, optionally per group (``by``)."""
    by = by or []
    return tag_occurrences(postings, *by).groupBy(*by, "technology").agg(F.count(F.lit(1)).alias("job_count"))


def tag_demand_by_postings(postings: DataFrame) -> DataFrame:
    """Postings carrying each tag, blanks and in-posting repeats removed."""
    return (
        postings.select(F.explode(clean_tags(F.col("tags"))).alias("technology"))
        .groupBy("technology")
        .agg(F.count(F.lit(1)).alias("job_count"))
    )


def flag_breakdown(postings: DataFrame, by: str, flags: dict[str, str]) -> DataFrame:
    """Postings per group and, per flag, how many have it true; null flags count as false, null groups are a group."""
    return postings.groupBy(by).agg(
        F.count(F.lit(1)).alias("job_count"),
        *[F.count_if(F.coalesce(F.col(flag), F.lit(False))).alias(name) for name, flag in flags.items()],
    )


# ---------------------------------------------------------------- matching


def profile_match(postings: DataFrame, profile: Column, clean: bool = False) -> DataFrame:
    """Compare each posting's tags with a profile.

    ``matched_skills`` and ``missing_skills`` are the posting's distinct tags inside and outside the profile, in
    first-occurrence order (the blank tag counts as missing). By default ``job_skill_coverage`` divides by the tag
    count with repeats and blanks; ``clean=True`` first drops blanks and repeats, and gives 0 for a posting with no
    tags left. ``profile_skill_match`` divides by the profile size and is null for an empty profile.
    """
    tags = clean_tags(F.col("tags")) if clean else F.col("tags")
    size_tags = F.size(tags)
    matched = F.array_intersect(tags, profile)
    coverage = pct(F.size(matched), size_tags)
    if clean:
        coverage = F.when(size_tags == 0, F.lit(0.0)).otherwise(coverage)
    return postings.select(
        F.col("id").alias("job_id"),
        "job_title",
        "company",
        "country",
        matched.alias("matched_skills"),
        F.array_except(tags, profile).alias("missing_skills"),
        F.size(matched).cast("int").alias("match_count"),
        coverage.alias("job_skill_coverage"),
        pct(F.size(matched), F.size(profile)).alias("profile_skill_match"),
        "url",
    )


def tag_gaps(postings: DataFrame, profile: Column) -> DataFrame:
    """Per non-blank tag outside the profile, the distinct non-null posting ids carrying it (0 when only null ids)."""
    missing = postings.select("id", F.explode(F.array_except(F.col("tags"), profile)).alias("missing_skill"))
    return (
        missing.filter(F.col("missing_skill") != "")
        .groupBy("missing_skill")
        .agg(F.count_distinct("id").alias("job_count"))
    )


def tags_with_profile_skill(postings: DataFrame, profile: Column) -> DataFrame:
    """Per non-blank tag outside the profile, distinct non-null ids of postings that carry it together with at least
    one profile skill; tags without such a posting are left out."""
    with_overlap = postings.filter(F.size(F.array_intersect(F.col("tags"), profile)) > 0)
    return tag_gaps(with_overlap.filter(F.col("id").isNotNull()), profile).withColumnRenamed("missing_skill", "skill")


# ---------------------------------------------------------------- cohort


def cohort(postings: DataFrame, term: str | None = None) -> DataFrame:
    """Postings whose title contains the cohort term, ignoring case."""
    return postings.filter(in_cohort(F.col("job_title")) if term is None else in_cohort(F.col("job_title"), term))


def distinct_id_count(postings: DataFrame) -> DataFrame:
    """One row, ``total_jobs``: distinct id values, null counting as one value."""
    return postings.select("id").distinct().agg(F.count(F.lit(1)).alias("total_jobs"))


def id_tag_sets(postings: DataFrame, clean: bool = False) -> DataFrame:
    """Per non-null id, the sorted distinct tags of its postings (``tag_set``); ``clean`` drops the blank tag.

    Sets are collected with ``collect_set``, which deduplicates map-side before the single shuffle by id, so a set is
    bounded by the tag vocabulary however many rows share an id.
    """
    pairs = postings.filter(F.col("id").isNotNull()).select("id", F.explode("tags").alias("tag"))
    if clean:
        pairs = pairs.filter(F.col("tag") != "")
    return pairs.groupBy("id").agg(F.array_sort(F.collect_set("tag")).alias("tag_set"))


def tag_pairs(tag_sets: DataFrame) -> DataFrame:
    """Every pair ``skill_1 < skill_2`` (code-point order) inside each sorted tag set, generated within the row."""
    indexed = tag_sets.select("id", "tag_set", F.posexplode("tag_set").alias("i", "skill_1"))
    return indexed.select(
        "id", "skill_1", F.explode(F.slice(F.col("tag_set"), F.col("i") + 2, F.size("tag_set"))).alias("skill_2")
    )


def tag_cooccurrence(cohort_postings: DataFrame, clean: bool = False) -> DataFrame:
    """Ids whose tag set holds each pair of distinct tags; null ids contribute nothing; no minimum count."""
    return tag_pairs(id_tag_sets(cohort_postings, clean)).groupBy("skill_1", "skill_2").agg(
        F.count(F.lit(1)).alias("job_count")
    )


def pair_lift(cohort_postings: DataFrame) -> DataFrame:
    """Co-occurring pairs scored by lift: ``job_count * N / (skill_1_jobs * skill_2_jobs)`` over the id tag sets."""
    sets = id_tag_sets(cohort_postings)
    n_ids = sets.agg(F.count(F.lit(1))).scalar()
    singles = sets.select(F.explode("tag_set").alias("skill")).groupBy("skill").agg(F.count(F.lit(1)).alias("jobs"))
    pairs = tag_pairs(sets).groupBy("skill_1", "skill_2").agg(F.count(F.lit(1)).alias("job_count"))
    s1 = singles.select(F.col("skill").alias("skill_1"), F.col("jobs").alias("skill_1_jobs"))
    s2 = singles.select(F.col("skill").alias("skill_2"), F.col("jobs").alias("skill_2_jobs"))
    scored = pairs.join(s1, "skill_1").join(s2, "skill_2")
    lift = (F.col("job_count").cast("double") * n_ids.cast("double")) / (
        F.col("skill_1_jobs").cast("double") * F.col("skill_2_jobs").cast("double")
    )
    return scored.select("skill_1", "skill_2", "job_count", "skill_1_jobs", "skill_2_jobs", lift.alias("lift"))


def tag_recommendations(gaps: DataFrame, cohort_total: Column) -> DataFrame:
    """Gaps with ``demand_percentage = pct(job_count, cohort_total)``, null when the cohort is empty."""
    return gaps.select(
        F.col("missing_skill").alias("skill"),
        "job_count",
        pct(F.col("job_count"), cohort_total).alias("demand_percentage"),
    )


def within_cohort_recommendations(postings: DataFrame, profile: Column) -> DataFrame:
    """Recommendations with numerator and denominator both taken from the cohort, so shares stay within 0-100."""
    members = cohort(postings)
    total = distinct_id_count(members).scalar()
    return tag_recommendations(tag_gaps(members, profile), total)
