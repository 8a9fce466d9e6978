"""Gold: rebuild the six skill analytics tables from the cleaned postings.

The cleaned rows are narrowed once to the columns the analytics need, with their tags split, and written as an
intermediate table, which cuts the lineage so the six tables reuse it instead of rescanning and resplitting. Each
table is then written whole as a new committed version of its own store, so readers see either the previous or the
new content, never a partial write.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.functions.tags import split_tags
from tagmart.operators import analytics as A
from tagmart.plans.silver_jobs import clean_postings
from tagmart.sources.tables import VersionedTable, new_run_folder, read_table

# The data-engineering portfolio profile of the original daily job, in its order, for callers that keep a profile in
# code rather than in the profile table.
DATA_ENGINEERING_PROFILE = [
    "python",
    "sql",
    "etl",
    "data-engineering",
    "databricks",
    "apache-spark",
    "data-modeling",
    "data-warehousing",
    "azure",
    "data-governance",
    "git",
    "github",
    "pandas",
    "rest-api",
]

GOLD_TABLES = ["skill_demand", "country_market", "job_matches", "skill_gaps", "co_occurrence", "recommendations"]


@dataclass
class GoldRefresh:
    """The six stored tables and their row counts."""

    tables: dict[str, DataFrame]
    counts: DataFrame


def narrow_postings(silver: DataFrame) -> DataFrame:
    """Cleaned rows reduced to what the analytics read, with ``id`` and the split ``tags``."""
    return silver.select(
        F.col("job_id").alias("id"),
        "job_title",
        "company",
        "country",
        "url",
        "remote",
        "hybrid",
        split_tags(F.col("technologies")).alias("tags"),
    )


def gold_tables(postings: DataFrame, profile: Column) -> dict[str, DataFrame]:
    """The six analytics over one set of tagged postings."""
    cohort_total = A.distinct_id_count(A.cohort(postings)).scalar()
    gaps = A.tag_gaps(postings, profile)
    return {
        "skill_demand": A.tag_demand(postings),
        "country_market": A.flag_breakdown(postings, "country", {"remote_jobs": "remote", "hybrid_jobs": "hybrid"}),
        "job_matches": A.profile_match(postings, profile),
        "skill_gaps": gaps,
        "co_occurrence": A.tag_cooccurrence(A.cohort(postings)),
        "recommendations": A.tag_recommendations(gaps, cohort_total),
    }


def refresh_gold(silver: DataFrame, profile: Column, gold_root: str) -> GoldRefresh:
    """Write the six tables under ``gold_root`` (one versioned store each) and count the rows written."""
    spark = silver.sparkSession
    narrow_path = f"{gold_root}/_postings/{uuid.uuid4().hex}"
    narrow_postings(silver).write.mode("errorifexists").parquet(narrow_path)
    postings = spark.read.parquet(narrow_path)
    stored = {}
    for name, df in gold_tables(postings, profile).items():
        version = VersionedTable(spark, f"{gold_root}/{name}").commit(df)
        stored[name] = spark.read.parquet(version.path)
    counts = [(name, stored[name].count()) for name in GOLD_TABLES]
    return GoldRefresh(stored, spark.createDataFrame(counts, "table_name string, row_count bigint"))


def gold_analytics_refresh(spark: SparkSession, root: str, profile_id: int | None = None) -> DataFrame:
    """Rebuild the six analytics tables from the cleaned keyed posting table; one row per table with its row count."""
    silver = clean_postings(read_table(spark, root, "job_postings"))
    profile = A.profile_skills(read_table(spark, root, "skill_profiles"), profile_id)
    return refresh_gold(silver, profile, new_run_folder(spark, "gold")).counts
