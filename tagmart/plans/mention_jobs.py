"""Completing skill tags from what postings say in their descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.functions.tags import TAG_SEPARATOR, join_tags
from tagmart.operators.mentions import find_mentions
from tagmart.sources.tables import read_table, stored


def plain_tags(slugs: Column) -> Column:
    """A posting's tags in lower case, without spaces and tabs around them and without blanks."""
    tags = F.split(F.lower(join_tags(slugs)), TAG_SEPARATOR, -1)
    return F.array_distinct(F.array_remove(F.transform(tags, lambda t: F.btrim(t, F.lit(" \t"))), ""))


def skills_missing_from_tags(spark: SparkSession, root: str) -> DataFrame:
    """Known skills that a posting's description mentions but that none of its tags names, ignoring case.

    A skill is known if any posting is tagged with it. Descriptions are scanned where they lie: only the skills found in
    them are shuffled, and never those that the same row is tagged with.
    """
    postings = read_table(spark, root, "job_postings").select("id", F.lower("description").alias("description"), plain_tags(F.col("technology_slugs")).alias("tags"))
    known = stored(postings.select(F.explode("tags").alias("skill")).distinct())
    tagged = postings.where("id IS NOT NULL")
    found = find_mentions(tagged.where("description IS NOT NULL"), "description", known)
    missing = found.select(F.col("id").alias("job_id"), F.explode(F.array_except("mentions", "tags")).alias("skill")).distinct()
    return missing.join(tagged.select(F.col("id").alias("job_id"), F.explode("tags").alias("skill")), ["job_id", "skill"], "left_anti")
