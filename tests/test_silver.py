"""Silver cleaning, quality report and audits against DuckDB statements on the small and odd-rows tables."""

import pytest

from tagmart.plans import silver_jobs as S
from tests.compare import assert_same

CASES = [
    (S.silver_transform, S.SILVER_TRANSFORM_SQL),
    (S.silver_quality_report, S.SILVER_QUALITY_REPORT_SQL),
    (S.quality_violation_rows, S.QUALITY_VIOLATION_ROWS_SQL),
    (S.required_fields_audit, S.REQUIRED_FIELDS_AUDIT_SQL),
    (S.unparsed_value_shapes, S.UNPARSED_VALUE_SHAPES_SQL),
]


@pytest.fixture(params=["sf001", "odd", "sf01"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), root, sql)
