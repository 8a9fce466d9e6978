"""Dashboard tiles: headline numbers, top-n lists and percentage distributions.

Totals enter as scalar subqueries rather than joins, and top-n lists use Spark's ordered limit (a per-task top-n
merged at the end), so no tile moves a whole table through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagmart.functions.parsing import pct
from tagmart.operators.analytics import tag_occurrences


def headline_metrics(postings: DataFrame) -> DataFrame:
    """One row: postings, distinct non-null countries, distinct non-blank tags and remote postings."""
    unique_skills = tag_occurrences(postings).agg(F.count_distinct("technology")).scalar()
    return postings.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_distinct("country").alias("countries"),
        unique_skills.alias("unique_skills"),
        F.count_if(F.coalesce(F.col("remote"), F.lit(False))).alias("remote_jobs"),
    )


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` (which must be total), numbered 1..n in a leading ``rank`` column."""
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *df.columns)


def share(df: DataFrame, dimension: str) -> DataFrame:
    """Rows per value of ``dimension`` (null a value) and each value's percentage of all rows."""
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(dimension).agg(F.count(F.lit(1)).alias("job_count"))
    return counts.select(dimension, "job_count", pct(F.col("job_count"), total).alias("share"))


def coverage_bands(matches: DataFrame) -> DataFrame:
    """Postings per ten-point band of ``job_skill_coverage`` (100 joins the 90 band) and their percentage share."""
    band = (F.least(F.floor(F.col("job_skill_coverage") / 10), F.lit(9)) * 10).cast("int")
    return share(matches.select(band.alias("band")), "band")
