"""Jobs on the graph of skills that archived postings ask for together: skill families, and the way to a skill one lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.functions.tags import clean_profile
from tagmart.operators.analytics import tag_pairs
from tagmart.operators.graph import connected_components, easiest_paths
from tagmart.sources.tables import read_table, stored

#: Postings that must have both skills of a link, and how many times chance's share they must be within a family.
MIN_TOGETHER = 10
MIN_LIFT = 3


def skills_asked_together(postings: DataFrame, min_together: int = MIN_TOGETHER) -> DataFrame:
    """Pairs of skills (``a`` before ``b``) with the postings asking for both (``together``), for each (``a_postings``,
    ``b_postings``) and for any skill (``postings``). ``postings`` has a sorted ``tag_set`` per row.

    Pairs are made inside a posting's own skills and summed before the shuffle; rare pairs go before the counts join.
    """
    asked = postings.where(F.size("tag_set") > 0)
    single = asked.select(F.explode("tag_set").alias("skill")).groupBy("skill").agg(F.count("*").alias("n"))
    pairs = tag_pairs(asked).groupBy(F.col("skill_1").alias("a"), F.col("skill_2").alias("b")).agg(F.count("*").alias("together"))
    return (
        pairs.where(F.col("together") >= min_together)
        .join(single.select(F.col("skill").alias("a"), F.col("n").alias("a_postings")), "a")
        .join(single.select(F.col("skill").alias("b"), F.col("n").alias("b_postings")), "b")
        .withColumn("postings", asked.agg(F.count("*")).scalar())
    )


def _archived_skills(spark: SparkSession, root: str) -> DataFrame:
    archived = read_table(spark, root, "archived_postings")
    return archived.select(F.col("archive_id").alias("id"), F.array_sort(clean_profile(F.col("skills"))).alias("tag_set"))


def skill_families(spark: SparkSession, root: str) -> DataFrame:
    """Groups of skills that postings ask for together at least three times as often as chance would have it.

    Skills belong together directly or through others, however long the chain. A family is named after its first skill.
    """
    pairs = skills_asked_together(_archived_skills(spark, root))
    exact = "decimal(38,0)"  # products of two counts can pass 64 bits
    by_chance = MIN_LIFT * F.col("a_postings").cast("decimal(19,0)") * F.col("b_postings").cast("decimal(19,0)")
    links = pairs.where((F.col("together").cast("decimal(19,0)") * F.col("postings").cast("decimal(19,0)")).cast(exact) >= by_chance.cast(exact))
    members = stored(connected_components(links))
    sizes = members.groupBy("root").agg(F.count("*").alias("family_size"))
    return members.join(sizes, "root").select(F.col("node").alias("skill"), F.col("root").alias("family"), "family_size")


def learning_path(spark: SparkSession, root: str) -> DataFrame:
    """For every skill profile, the easiest way to each skill it lacks, through skills that postings ask for together.

    A step from one skill to the next takes as much effort as there are postings asking for either, for each one that
    asks for both.
    """
    either = F.expr("(a_postings + b_postings - together) div together")
    links = skills_asked_together(_archived_skills(spark, root)).select("a", "b", either.alias("effort"))
    owned = read_table(spark, root, "skill_profiles").select("profile_id", F.explode(clean_profile(F.col("skills"))).alias("node"))
    paths = easiest_paths(owned, links, "profile_id").where("effort > 0")
    return paths.select("profile_id", F.col("node").alias("skill"), "effort", "path")


ARCHIVED_SKILLS_SQL = """
  SELECT archive_id, skill FROM (
    SELECT DISTINCT archive_id, trim(s.skill, ' ') AS skill FROM archived_postings, unnest(skills) AS s(skill)
  ) WHERE skill <> ''
"""

SKILL_FAMILIES_SQL = f"""
WITH RECURSIVE asked AS ({ARCHIVED_SKILLS_SQL}),
single AS (SELECT skill, count(*) AS n FROM asked GROUP BY ALL),
pairs AS (
  SELECT a.skill AS a, b.skill AS b, count(*) AS c FROM asked a JOIN asked b USING (archive_id) WHERE a.skill <> b.skill GROUP BY ALL
),
links AS (
  SELECT a, b FROM pairs JOIN single x ON x.skill = a JOIN single y ON y.skill = b
  WHERE c >= {MIN_TOGETHER} AND c::HUGEINT * (SELECT count(DISTINCT archive_id) FROM asked) >= {MIN_LIFT}::HUGEINT * x.n * y.n
),
reach AS (SELECT a AS skill, b AS other FROM links UNION SELECT reach.skill, links.b FROM reach JOIN links ON links.a = reach.other),
families AS (SELECT skill, min(other) AS family FROM reach GROUP BY skill)
SELECT skill, family, count(*) OVER (PARTITION BY family) AS family_size FROM families
"""
