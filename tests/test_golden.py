"""Six hand-made postings that hit the tag, cohort and quality edge cases, taken from raw pages through Bronze and
Silver to every Gold table, with every expected figure written out."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tagmart.functions.parsing import pct
from tagmart.operators import analytics as A
from tagmart.operators import reports as R
from tagmart.operators.quality import quality_report
from tagmart.plans.bronze_jobs import ingest_day
from tagmart.plans.gold_jobs import DATA_ENGINEERING_PROFILE, gold_tables, narrow_postings
from tagmart.plans.silver_jobs import clean_postings
from tagmart.schemas import RECORD_SCHEMA
from tagmart.sources.tables import VersionedTable

# Made-up postings for the test; omitted fields are null.
J = [
    {"id": "j1", "job_title": "Data Engineer", "company": "Acme", "country": "United States", "country_code": "US",
     "remote": True, "hybrid": False, "work_arrangement": "remote", "seniority": "senior",
     "date_posted": "2026-09-01T00:00:00Z", "discovered_at": "2026-09-02T08:00:00Z", "min_annual_salary_usd": 100000,
     "max_annual_salary_usd": 150000, "technology_slugs": ["python", "sql", "aws"],
     "employment_statuses": ["full_time", "contract"], "sources": [{"provider": "board_a"}, {"provider": "board_b"}]},
    {"id": "j2", "job_title": "Senior DATA ENGINEER", "company": "Bolt", "country": "United States", "country_code": "US",
     "remote": False, "hybrid": True, "work_arrangement": "hybrid", "seniority": "senior",
     "date_posted": "2026-09-03T00:00:00Z", "discovered_at": "2026-09-02T00:00:00Z",
     "technology_slugs": ["python", " aws ", "aws", "kafka"], "employment_statuses": ["contract"],
     "sources": [{"provider": "board_b"}]},
    {"id": "j3", "job_title": "Data Engineering Manager", "company": "Cora", "country": "Germany", "country_code": "DE",
     "date_posted": "2026-09-04T00:00:00Z", "discovered_at": "2026-09-04T00:00:00Z", "min_annual_salary_usd": -1,
     "max_annual_salary_usd": 90000, "technology_slugs": [], "employment_statuses": [], "sources": []},
    {"id": "j4", "job_title": "Analytics Engineer", "company": "Dune", "country": "Germany", "country_code": "DEU",
     "remote": True, "hybrid": True, "work_arrangement": "remote", "seniority": "mid",
     "date_posted": "2026-09-05T00:00:00Z", "discovered_at": "2026-09-06T00:00:00Z", "min_annual_salary_usd": 120000,
     "max_annual_salary_usd": 80000, "technology_slugs": ["sql", "dbt", "aws"]},
    {"id": "j5", "job_title": "Data Engineer II", "remote": False, "hybrid": False, "work_arrangement": "onsite",
     "seniority": "mid", "date_posted": "not-a-date", "discovered_at": "2026-09-07T00:00:00Z",
     "min_annual_salary_usd": "n/a", "technology_slugs": ["", "aws", None, "Python"],
     "employment_statuses": ["full_time"], "sources": [{"provider": None}, {"provider": "board_a"}]},
    {"id": "j6", "job_title": "Data Analyst", "company": "Fern", "country": "Canada", "country_code": "CA",
     "remote": True, "hybrid": False, "work_arrangement": "remote", "seniority": "junior",
     "date_posted": "2026-09-08T00:00:00Z", "technology_slugs": ["aws,dbt"], "employment_statuses": ["part_time"],
     "sources": [{"provider": "board_a"}]},
]


@pytest.fixture(scope="module")
def layers(spark, tmp_path_factory):
    t0 = datetime(2026, 9, 9, 10, 0, tzinfo=timezone.utc)
    t1 = datetime(2026, 9, 9, 10, 5, tzinfo=timezone.utc)
    pages = spark.createDataFrame(
        [
            (1, 1, 7, 1, None, t0, 200, json.dumps({"data": J[:3], "metadata": {"next_cursor": "c2"}})),
            (2, 1, 7, 2, "c2", t1, 200, json.dumps({"data": J[3:] + [J[0]], "metadata": {"next_cursor": None}})),
        ],
        "response_id long, run_id long, search_id long, page_number int, request_cursor string, "
        "fetched_at timestamp, status int, body string",
    )
    store = VersionedTable(spark, str(tmp_path_factory.mktemp("golden") / "bronze"))
    empty = spark.createDataFrame([], RECORD_SCHEMA)
    bronze = ingest_day(pages, empty, "2026-09-09", store).table
    silver = clean_postings(bronze)
    postings = narrow_postings(silver)
    profile = A.literal_profile(DATA_ENGINEERING_PROFILE)
    return bronze, silver, postings, profile


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: [(x is None, str(x)) for x in r])


def test_bronze_keeps_one_row_per_id(layers):
    bronze = layers[0]
    assert bronze.count() == 6


def test_silver_columns(layers):
    silver = layers[1]
    assert rows(silver, "job_id", "technologies", "employment_status", "source") == [
        ("j1", "python,sql,aws", "full_time", "board_a"),
        ("j2", "python, aws ,aws,kafka", "contract", "board_b"),
        ("j3", "", None, None),
        ("j4", "sql,dbt,aws", None, None),
        ("j5", ",aws,Python", "full_time", None),
        ("j6", "aws,dbt", "part_time", "board_a"),
    ]


def test_matches(layers):
    _, _, postings, profile = layers
    got = rows(A.profile_match(postings, profile), "job_id", "matched_skills", "missing_skills", "match_count",
               "job_skill_coverage", "profile_skill_match")
    assert [(r[0], list(r[1]), list(r[2]), *r[3:]) for r in got] == [
        ("j1", ["python", "sql"], ["aws"], 2, 66.67, 14.29),
        ("j2", ["python"], ["aws", "kafka"], 1, 25.0, 7.14),
        ("j3", [], [""], 0, 0.0, 0.0),
        ("j4", ["sql"], ["dbt", "aws"], 1, 33.33, 7.14),
        ("j5", [], ["", "aws", "Python"], 0, 0.0, 0.0),
        ("j6", [], ["aws", "dbt"], 0, 0.0, 0.0),
    ]
    clean = {r[0]: r[1] for r in A.profile_match(postings, profile, clean=True).select("job_id", "job_skill_coverage").collect()}
    assert clean["j2"] == 33.33
    blanks = A.profile_match(postings, profile, clean=True).filter(F.array_contains("missing_skills", ""))
    assert blanks.count() == 0


def test_gold_tables(layers):
    _, _, postings, profile = layers
    gold = gold_tables(postings, profile)
    assert dict(rows(gold["skill_demand"], "technology", "job_count")) == {
        "aws": 6, "dbt": 2, "python": 2, "sql": 2, "Python": 1, "kafka": 1}
    market = {r[0]: tuple(r[1:]) for r in rows(gold["country_market"], "country", "job_count", "remote_jobs", "hybrid_jobs")}
    assert market == {"Germany": (2, 1, 1), "United States": (2, 1, 1), "Canada": (1, 1, 0), None: (1, 0, 0)}
    assert dict(rows(gold["skill_gaps"], "missing_skill", "job_count")) == {"aws": 5, "dbt": 2, "Python": 1, "kafka": 1}
    assert A.distinct_id_count(A.cohort(postings)).first()[0] == 4
    assert set(rows(gold["co_occurrence"], "skill_1", "skill_2", "job_count")) == {
        ("aws", "python", 2), ("", "Python", 1), ("", "aws", 1), ("Python", "aws", 1), ("aws", "kafka", 1),
        ("aws", "sql", 1), ("kafka", "python", 1), ("python", "sql", 1)}
    assert dict((r[0], r[2]) for r in rows(gold["recommendations"], "skill", "job_count", "demand_percentage")) == {
        "aws": 125.0, "dbt": 50.0, "Python": 25.0, "kafka": 25.0}


def test_corrected_options(layers):
    _, _, postings, profile = layers
    demand = dict(rows(A.tag_demand_by_postings(postings), "technology", "job_count"))
    assert demand["aws"] == 5
    pairs = rows(A.tag_cooccurrence(A.cohort(postings), clean=True), "skill_1", "skill_2")
    assert ("", "Python") not in pairs and ("", "aws") not in pairs and len(pairs) == 6
    within = rows(A.within_cohort_recommendations(postings, profile), "skill", "job_count", "demand_percentage")
    assert set(within) == {("aws", 3, 75.0), ("Python", 1, 25.0), ("kafka", 1, 25.0)}


def test_headline(layers):
    _, _, postings, _ = layers
    assert tuple(R.headline_metrics(postings).first()) == (6, 3, 6, 3)


def test_quality_report(layers):
    silver = layers[1]
    got = {r[0]: (r[1], r[2]) for r in quality_report(silver).collect()}
    assert got == {
        "required_fields": (1, "FAIL"),
        "duplicate_ids": (0, "PASS"),
        "negative_salaries": (1, "FAIL"),
        "salary_range": (1, "FAIL"),
        "timestamp_parsing": (2, "FAIL"),
        "timestamp_order": (1, "WARNING"),
        "remote_values": (0, "PASS"),
        "country_codes": (1, "FAIL"),
    }


def test_rounding_and_empty_cohort(spark):
    got = spark.range(1).select(pct(F.lit(23), F.lit(160)), pct(F.lit(1), F.lit(0))).first()
    assert tuple(got) == (14.37, None)
