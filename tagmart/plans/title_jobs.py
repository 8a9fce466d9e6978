"""Job titles that look misspelt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmart.operators.typos import close_pairs
from tagmart.sources.tables import read_table, stored

#: How many times as many postings the right spelling must have.
FAR_COMMONER = 10


def misspelt_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles one or two edits away from a title with at least ten times as many postings, with that title.

    Case and white space don't matter. Of several suggestions the closest wins, then the commonest.
    """
    plain = F.btrim(F.regexp_replace(F.lower("job_title"), r"[ \t\r\n]+", " "), F.lit(" "))
    named = read_table(spark, root, "job_postings").select("id", plain.alias("title")).where("id IS NOT NULL AND title != ''").distinct()
    titles = stored(named.groupBy("title").agg(F.count("*").alias("postings")))
    common = titles.where(F.col("postings") >= FAR_COMMONER).select(F.col("title").alias("other"), F.col("postings").alias("other_postings"))
    pairs = close_pairs(titles.select("title"), common.select(F.col("other").alias("title")), "title").withColumnRenamed("text", "title")
    known = pairs.join(titles, "title").join(common, "other").where(F.col("other_postings") >= FAR_COMMONER * F.col("postings"))
    best = F.min(F.struct("edits", (-F.col("other_postings")).alias("fewer"), "other")).alias("best")
    return known.groupBy("title", "postings").agg(best).select("title", "postings", F.col("best.other").alias("suggestion"), "best.edits")
