"""The market over time: how many postings were open on each day, and when demand for a skill changed lastingly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagmart.functions.parsing import parse_iso_timestamp, utc_date, week_start
from tagmart.functions.tags import clean_profile, clean_tags, posting_tags
from tagmart.operators.changes import share_breaks
from tagmart.operators.postings import distinct_postings
from tagmart.sources.pages import page_records
from tagmart.sources.tables import read_table, stored

#: Postings that a skill must have for its breaks to be looked for.
MIN_POSTINGS = 50


def open_postings_per_day(spark: SparkSession, root: str) -> DataFrame:
    """How many fetched postings were open on each day, how many opened and how many were seen for the last time.

    A posting is open from the day it was posted, or first seen if that is earlier, to the day it was last seen. Postings
    are first counted by those two days, so only a row per day is summed in order.
    """
    records = page_records(read_table(spark, root, "api_responses"), ["ingest_date"]).where("id IS NOT NULL")
    posted = utc_date(parse_iso_timestamp(F.col("date_posted")))
    span = records.groupBy("id").agg(F.least(F.min("ingest_date"), F.min(posted)).alias("first"), F.max("ingest_date").alias("last"))
    changes = span.select(F.expr("stack(2, first, 1, 0, last, 0, 1) AS (day, opened, last_seen)"))
    per_day = stored(changes.groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("last_seen").alias("last_seen")))
    days = per_day.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("day"))
    filled = days.join(per_day, "day", "left").select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("opened", "last_seen")])
    still_open = F.sum(F.col("opened") - F.col("last_seen")).over(Window.orderBy("day")) + F.col("last_seen")
    return filled.select("day", still_open.alias("open_postings"), "opened", "last_seen")


def skill_trend_breaks(spark: SparkSession, root: str, min_postings: int = MIN_POSTINGS) -> DataFrame:
    """When the share of postings asking for a skill changed lastingly, over archived and current postings by week.

    Each skill becomes one row with its weekly counts; what is compared is as long as the number of weeks.
    """
    archived = read_table(spark, root, "archived_postings").select(F.col("posted_on").alias("day"), clean_profile(F.col("skills")).alias("skills"))
    current = distinct_postings(read_table(spark, root, "job_postings"), ["date_posted", "technology_slugs"]).select(
        utc_date(parse_iso_timestamp(F.col("date_posted"))).alias("day"), clean_tags(posting_tags(F.col("technology_slugs"))).alias("skills")
    )
    dated = archived.unionByName(current).where("day IS NOT NULL").select(week_start(F.col("day")).alias("week"), "skills")
    weekly = stored(dated.select("week", F.explode(F.concat("skills", F.array(F.lit("")))).alias("skill")).groupBy("week", "skill").agg(F.count("*").alias("n")))
    # No skill is blank, so the blank one counts every posting of a week.
    whole = F.array_sort(F.collect_list(F.struct("week", "n")))
    totals = weekly.where("skill = ''").agg(whole.alias("weeks")).scalar()
    asked = weekly.where("skill != ''").groupBy("skill").agg(F.sum("n").alias("postings"), F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("own"))
    series = asked.where(F.col("postings") >= min_postings).withColumn("weeks", totals)
    counts = F.transform("weeks", lambda w: F.coalesce(F.element_at("own", w.week), F.lit(0)))
    breaks = series.select("skill", "weeks", F.explode(share_breaks(F.col("weeks.n"), counts)).alias("b"))
    return breaks.select("skill", F.get("weeks", F.col("b.at")).getField("week").alias("week_start"), "b.share_before", "b.share_after")
