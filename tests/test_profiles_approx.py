"""All-profile jobs against DuckDB statements, and the approximate jobs against their stated error bounds."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tagmart.operators.approx import heavy_hitters
from tagmart.operators.profiles import _matches_from, best_matches, coverage_summary
from tagmart.plans import analytics_jobs as J
from tagmart.plans import approx_jobs as X
from tagmart.plans import profile_jobs as P
from tagmart.plans import market_jobs as M
from tests.compare import assert_same, duckdb_rows

CASES = [
    (P.all_profiles_best_matches, P.ALL_PROFILES_BEST_MATCHES_SQL),
    (P.profile_coverage_summary, P.PROFILE_COVERAGE_SUMMARY_SQL),
    (P.all_profiles_skill_gaps, P.ALL_PROFILES_SKILL_GAPS_SQL),
]


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profiles_match_sql(spark, root, job, sql):
    assert_same(job(spark, root), root, sql)


def test_coverage_counts_ids_once_without_a_row_per_match(spark):
    rows = [("a", ["x", "y"]), ("a", ["x"]), ("b", ["z"]), (None, ["x", "y", "z"]), (None, [""]), ("c", ["other"])]
    profiles = spark.createDataFrame([(1, ["x", "y", "z"]), (2, ["z"]), (3, ["none"]), (4, None)], "profile_id long, skills array<string>")
    got = coverage_summary(spark.createDataFrame(rows, "id string, tags array<string>"), profiles)
    assert sorted(map(tuple, got.collect())) == [(1, 3, 2, 3), (2, 1, 1, 1), (3, 1, 0, 0), (4, 0, 0, 0)]
    assert "array_intersect" not in got._jdf.queryExecution().executedPlan().toString()


def test_best_matches_equal_all_pairs_beyond_the_bound(spark):
    rng = random.Random(5)
    skills = [f"s{k}" for k in range(12)]
    postings = [(f"p{i:04}", rng.choices(skills, range(1, 13), k=rng.randint(1, 7))) for i in range(1500)]
    owned = {p: rng.sample(skills, 6) for p in range(4)}
    got = best_matches(spark.createDataFrame(postings, "id string, tags array<string>"), spark.createDataFrame(list(owned.items()), "profile_id long, skills array<string>"))
    want = []
    for p, own in owned.items():
        met = [(-len(set(own) & set(t)), -len(set(own) & set(t)) / len(t), i) for i, t in postings if set(own) & set(t)]
        want += [(p, rank, i, -count) for rank, (count, _, i) in enumerate(sorted(met)[:10], 1)]
    assert sorted((r.profile_id, r["rank"], r.job_id, r.match_count) for r in got.collect()) == want
    asked = spark.createDataFrame([("a", 2, ["x", "y"]), ("b", 1, ["y"])], "id string, tag_count int, asked array<string>")
    profile = spark.createDataFrame([(0, 1, ["x", "y"], 2)], "row long, profile_id long, owned array<string>, least int")
    assert [r.id for r in _matches_from(asked, profile).collect()] == ["a"]


def test_approx_unique_skills(spark, root):
    exact = J.skill_demand(spark, root).count()
    got = X.approx_unique_skills(spark, root).first()[0]
    assert abs(got - exact) <= 0.05 * exact


def test_approx_top_skills(spark, root):
    exact = {r[0]: r[1] for r in J.skill_demand(spark, root).collect()}
    total = sum(exact.values())
    n = X.TOP_SKILLS
    got = {r[0]: r[1] for r in X.approx_top_skills(spark, root).collect()}
    assert len(got) == min(n, len(exact))
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * total
    nth = sorted(exact.values(), reverse=True)[min(n, len(exact)) - 1]
    for tag, c in exact.items():
        if c > nth + 0.002 * total:
            assert tag in got


def test_heavy_hitters_bound_on_skewed_input(spark):
    # Made-up skewed stream: one value holds a third of the rows, the rest spread thin.
    rows = [("hot",)] * 3000 + [(f"v{i % 2500}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "t string").repartition(8)
    got = {r[0]: r[1] for r in heavy_hitters(df, "t", 3, error=0.01).collect()}
    assert "hot" in got and 3000 - 0.01 * 9000 <= got["hot"] <= 3000


def test_approx_salary_quantiles(spark, root):
    got = {r[0]: r for r in X.approx_salary_quantiles_by_country(spark, root).collect()}
    cols, rows = duckdb_rows(root, f"""
        WITH postings AS (SELECT DISTINCT * FROM job_postings),
        v AS (SELECT country, {M.DECIMAL_SQL.format(c="max_annual_salary_usd")} AS hi FROM postings)
        SELECT country, list(hi ORDER BY hi) FROM v WHERE isfinite(hi) AND hi >= 0 GROUP BY country""")
    assert set(got) == {r[0] for r in rows}
    for country, values in rows:
        m = len(values)
        r = got[country]
        assert r["jobs"] == m
        for q, est in [(0.5, r["p50_max_salary"]), (0.9, r["p90_max_salary"])]:
            target = math.ceil(q * m)
            slack = max(1, math.ceil(0.01 * m))
            near = values[max(target - slack, 1) - 1 : min(target + slack, m)]
            assert est in near


def test_approx_distinct_companies(spark, root):
    got = {r[0]: r[1] for r in X.approx_distinct_companies_by_country(spark, root).collect()}
    exact = {r[0]: r[1] for r in spark.read.parquet(f"{root}/job_postings.parquet").groupBy("country")
             .agg(F.count_distinct("company")).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert (got[country] == 0) == (n == 0)
        assert abs(got[country] - n) <= 0.05 * n
