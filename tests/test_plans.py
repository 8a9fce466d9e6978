"""Plan shape: analytics stay on the JVM, co-occurrence needs no join, matching needs no shuffle, ingest dates reach
the scan, and per-profile top lists are limited before the shuffle."""

import pytest

from tagmart.operators import analytics as A
from tagmart.operators.postings import with_tags
from tagmart.plans import analytics_jobs as J
from tagmart.plans import bronze_jobs as B
from tagmart.plans import dashboard_jobs as D
from tagmart.plans import market_jobs as M
from tagmart.plans import profile_jobs as P
from tagmart.plans import silver_jobs as S

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow"]


def plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    J.skill_demand, J.country_market, J.job_profile_matches, J.skill_gaps, J.skill_cooccurrence,
    J.skill_recommendations, D.headline_metrics, D.top_demanded_skills, M.company_hiring_leaders,
    M.weekly_posting_trend, M.cohort_sizes_per_search, S.silver_quality_report, P.all_profiles_best_matches,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_cooccurrence_has_no_join(spark, sf001):
    text = plan(J.skill_cooccurrence(spark, sf001))
    assert "Join" not in text


def test_matching_needs_no_shuffle(spark, sf001):
    postings = with_tags(spark.read.parquet(f"{sf001}/job_postings.parquet"))
    profile = A.literal_profile(["python", "sql"])
    text = plan(A.profile_match(postings, profile))
    assert "Exchange" not in text


def test_ingest_date_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    pages = spark.read.parquet(f"{sf001}/api_responses.parquet")
    day = pages.selectExpr("max(to_date(fetched_at))").first()[0]
    _, records = B.day_records(pages, day)
    text = records._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(fetched_at" in text and "LessThan(fetched_at" in text


def test_top_lists_limited_before_shuffle(spark, sf001):
    text = plan(P.all_profiles_best_matches(spark, sf001))
    assert "WindowGroupLimit" in text


def test_dedup_shuffles_narrow_columns(spark, sf001):
    text = plan(J.country_market(spark, sf001))
    exchanges = [line for line in text.split("\n") if "Exchange hashpartitioning" in line]
    assert exchanges and all("description" not in line for line in exchanges)


def test_silver_dedup_shuffles_no_whole_rows(spark, sf001):
    rows = S.clean_postings(spark.read.parquet(f"{sf001}/job_postings.parquet"))
    text = plan(rows)
    exchanges = [line for line in text.split("\n") if "Exchange" in line and "Broadcast" not in line]
    assert all("description" not in line for line in exchanges)


@pytest.mark.parametrize("job", [J.skill_gaps, J.skill_cooccurrence, J.next_skills_for_profile, M.cohort_sizes_per_search])
def test_counts_of_distinct_ids_leave_descriptions_unread(spark, sf001, job):
    assert "description" not in plan(job(spark, sf001))
