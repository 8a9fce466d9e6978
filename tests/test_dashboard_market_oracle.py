"""Dashboard tiles and market breakdowns against their DuckDB statements, on the small and odd-rows tables."""

import pytest

from tagmart.plans import dashboard_jobs as D
from tagmart.plans import market_jobs as M
from tests.compare import assert_same

CASES = [
    (D.headline_metrics, D.HEADLINE_METRICS_SQL),
    (D.top_demanded_skills, D.TOP_DEMANDED_SKILLS_SQL),
    (D.top_skill_gaps, D.TOP_SKILL_GAPS_SQL),
    (D.top_skill_pairs, D.TOP_SKILL_PAIRS_SQL),
    (D.top_recommended_skills, D.TOP_RECOMMENDED_SKILLS_SQL),
    (D.country_share, D.COUNTRY_SHARE_SQL),
    (D.work_arrangement_share, D.WORK_ARRANGEMENT_SHARE_SQL),
    (D.coverage_band_share, D.COVERAGE_BAND_SHARE_SQL),
    (M.company_hiring_leaders, M.COMPANY_HIRING_LEADERS_SQL),
    (M.source_provider_breakdown, M.SOURCE_PROVIDER_BREAKDOWN_SQL),
    (M.work_mode_by_seniority, M.WORK_MODE_BY_SENIORITY_SQL),
    (M.salary_by_country_seniority, M.SALARY_BY_COUNTRY_SENIORITY_SQL),
    (M.weekly_posting_trend, M.WEEKLY_POSTING_TREND_SQL),
    (M.cohort_sizes_per_search, M.COHORT_SIZES_PER_SEARCH_SQL),
    (M.categorical_values_review, M.CATEGORICAL_VALUES_REVIEW_SQL),
    (M.skill_demand_weekly, M.SKILL_DEMAND_WEEKLY_SQL),
    (M.salary_by_skill, M.SALARY_BY_SKILL_SQL),
    (M.discovery_lag_by_source, M.DISCOVERY_LAG_BY_SOURCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_substring_join_agrees_with_shared_terms(spark, odd, monkeypatch):
    shared = {tuple(r) for r in M.cohort_sizes_per_search(spark, odd).collect()}
    monkeypatch.setattr(M, "MAX_SHARED_TERMS", 0)
    joined = {tuple(r) for r in M.cohort_sizes_per_search(spark, odd).collect()}
    assert shared == joined and shared
