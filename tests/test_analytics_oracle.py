"""Each analytics job against its DuckDB statement, on the small tables and on the odd-rows copy."""

import pytest

from tagmart.plans import analytics_jobs as J
from tests.compare import assert_same

CASES = [
    (J.skill_demand, J.SKILL_DEMAND_SQL),
    (J.skill_demand_by_country, J.SKILL_DEMAND_BY_COUNTRY_SQL),
    (J.skill_demand_by_seniority, J.SKILL_DEMAND_BY_SENIORITY_SQL),
    (J.skill_demand_by_postings, J.SKILL_DEMAND_BY_POSTINGS_SQL),
    (J.country_market, J.COUNTRY_MARKET_SQL),
    (J.job_profile_matches, J.JOB_PROFILE_MATCHES_SQL),
    (J.job_profile_matches_clean, J.JOB_PROFILE_MATCHES_CLEAN_SQL),
    (J.skill_gaps, J.SKILL_GAPS_SQL),
    (J.data_engineer_cohort_size, J.DATA_ENGINEER_COHORT_SIZE_SQL),
    (J.skill_cooccurrence, J.SKILL_COOCCURRENCE_SQL),
    (J.skill_cooccurrence_clean, J.SKILL_COOCCURRENCE_CLEAN_SQL),
    (J.skill_recommendations, J.SKILL_RECOMMENDATIONS_SQL),
    (J.skill_recommendations_within_cohort, J.SKILL_RECOMMENDATIONS_WITHIN_COHORT_SQL),
    (J.next_skills_for_profile, J.NEXT_SKILLS_FOR_PROFILE_SQL),
    (J.skill_pair_association, J.SKILL_PAIR_ASSOCIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
