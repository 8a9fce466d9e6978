"""Matching skill profiles and postings when rare skills weigh more than common ones.

The score is the weight of the shared skills over the weight of all skills that either side has. The best postings of
every profile are found exactly without scoring every pair that shares a skill: a sample of the postings gives each
profile a score that its best ones reach at least. A posting that shares only the profile's lightest skills, those that
can't add up to that score, needs no look. So postings are met through a profile's rarer skills only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmart.operators.profiles import top_per_group

#: One posting in so many is scored first, to learn what the best scores are at least.
SAMPLE = 32
#: Room for rounding where a score is compared with a bound.
ROUNDING = 1 - 1e-9


def weigh_skills(asked: DataFrame) -> DataFrame:
    """``skill`` and ``weight`` (1000 * ln(1 + N / n), rounded) from distinct rows of ``id`` and ``skill``; N counts the ids
    and n those with the skill."""
    total = asked.agg(F.count_distinct("id")).scalar()
    return asked.groupBy("skill").agg(F.count("*").alias("n")).select("skill", F.round(1000 * F.log(1 + total / F.col("n"))).cast("long").alias("weight"))


def _sum(skills: Column) -> Column:
    return F.aggregate(skills, F.lit(0).cast("long"), lambda total, s: total + s.getField("weight"))


def weighted_profiles(skills: DataFrame, weights: DataFrame) -> DataFrame:
    """Per ``profile_id`` its skills that postings ask for, the heaviest first (``owned``), and their ``owned_weight``."""
    rows = skills.join(weights, "skill").groupBy("profile_id").agg(F.collect_list(F.struct((-F.col("weight")).alias("order"), "skill", "weight")).alias("own"))
    owned = F.transform(F.array_sort("own"), lambda s: F.struct(s.skill.alias("skill"), s.weight.alias("weight")))
    return rows.select("profile_id", owned.alias("owned")).withColumn("owned_weight", _sum(F.col("owned")))


def score_candidates(postings: DataFrame, profiles: DataFrame) -> DataFrame:
    """``profile_id``, ``id`` and ``score`` of the pairs that can reach a profile's ``bound``, each pair once.

    ``postings`` has ``id``, ``asked`` (its skills) and ``asked_weight``.
    """
    skills = profiles.select("*", F.posexplode("owned").alias("place", "own")).withColumn("skill", F.col("own.skill"))
    # What the profile's skills from this one on weigh together.
    rest = _sum(F.slice("owned", F.col("place") + 1, F.size("owned")))
    needed = skills.where(rest >= F.col("bound") * F.col("owned_weight") * ROUNDING).drop("place", "own")
    shared = F.filter("owned", lambda s: F.array_contains(F.col("asked"), s.skill))
    met = postings.select("*", F.explode("asked").alias("skill")).join(needed, "skill")
    both = met.withColumn("shared", shared).where(F.get("shared", 0).getField("skill") == F.col("skill")).withColumn("common", _sum(F.col("shared")))
    score = F.col("common") / (F.col("asked_weight") + F.col("owned_weight") - F.col("common"))
    return both.select("profile_id", "id", score.alias("score"), "bound").where(F.col("score") >= F.col("bound") * ROUNDING).drop("bound")


def bounded_profiles(postings: DataFrame, profiles: DataFrame, n: int, sample: int = SAMPLE) -> DataFrame:
    """``profiles`` with ``bound``, the ``n``-th best score among a sample of the postings; 0 where fewer match."""
    some = postings.where(F.pmod(F.xxhash64("id"), F.lit(sample)) == 0)
    best = top_per_group(score_candidates(some, profiles.withColumn("bound", F.lit(0.0))), "profile_id", [F.desc("score")], n)
    bounds = best.where(F.col("rank") == n).select("profile_id", F.col("score").alias("bound"))
    return profiles.join(bounds, "profile_id", "left").withColumn("bound", F.coalesce("bound", F.lit(0.0)))
