"""Approximate market figures: distinct skills, most frequent skills, salary quantiles and distinct companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.functions.parsing import is_finite, parse_decimal
from tagmart.operators import approx as X
from tagmart.operators.analytics import tag_occurrences
from tagmart.operators.postings import distinct_postings
from tagmart.plans.analytics_jobs import posting_tag_rows, tagged_postings
from tagmart.sources.tables import read_table

TOP_SKILLS = 20


def approx_unique_skills(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct non-blank skill tags, without an exact distinct count."""
    tags = tag_occurrences(posting_tag_rows(spark, root, ["id"]))
    return tags.agg(X.approx_distinct("technology").cast("double").alias("estimated_unique_skills"))


def approx_top_skills(spark: SparkSession, root: str, n: int = TOP_SKILLS) -> DataFrame:
    """The most frequent skill tags with approximate occurrence counts, in bounded memory per task."""
    tags = tag_occurrences(tagged_postings(spark, root, ["id"]))
    top = X.heavy_hitters(tags, "technology", n)
    return top.select(F.col("item").alias("technology"), F.col("estimated_count").cast("double"))


def approx_salary_quantiles_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country: postings with a usable maximum salary, and its estimated median and 90th percentile."""
    postings = distinct_postings(read_table(spark, root, "job_postings"), ["country", "max_annual_salary_usd"])
    hi = parse_decimal(F.col("max_annual_salary_usd"))
    usable = postings.select("country", hi.alias("hi")).filter(is_finite(F.col("hi")) & (F.col("hi") >= 0))
    agg = usable.groupBy("country").agg(
        F.count(F.lit(1)).alias("jobs"), X.approx_quantiles("hi", [0.5, 0.9]).alias("q")
    )
    return agg.select("country", "jobs", F.col("q")[0].alias("p50_max_salary"), F.col("q")[1].alias("p90_max_salary"))


def approx_distinct_companies_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country (null a group), the estimated number of distinct non-null companies."""
    postings = read_table(spark, root, "job_postings").select("country", "company")
    return postings.groupBy("country").agg(X.approx_distinct("company").cast("double").alias("estimated_companies"))
