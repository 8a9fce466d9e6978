"""Data-quality rules over cleaned postings, evaluated together in one aggregation.

A :class:`Rule` has a name, one or more violation predicates and a severity. A predicate that evaluates to null is
not a violation. A rule's violations are the sum over its predicates, so a row failing two predicates counts twice.
Reporting never blocks a load; callers that want to stop on failures check the report themselves.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAIL = "FAIL"
WARNING = "WARNING"
PASS = "PASS"


@dataclass(frozen=True)
class Rule:
    name: str
    predicates: list[Column] = field(default_factory=list)
    severity: str = FAIL
    row_level: bool = True


def _violates(p: Column) -> Column:
    return F.coalesce(p, F.lit(False))


def check_required(cols: list[str]) -> Rule:
    """Rows where any required column is null (blank text passes)."""
    return Rule("required_fields", [reduce(operator.or_, [F.col(c).isNull() for c in cols])])


def check_non_negative(cols: list[str]) -> Rule:
    """Values below zero, counted per column."""
    return Rule("negative_salaries", [F.col(c) < 0 for c in cols])


def check_range(lo: str, hi: str) -> Rule:
    """Both bounds present and the lower above the upper."""
    return Rule("salary_range", [F.col(lo) > F.col(hi)])


def check_parsed(cols: list[str]) -> Rule:
    """Nulls after parsing (missing and malformed alike), counted per column."""
    return Rule("timestamp_parsing", [F.col(c).isNull() for c in cols])


def check_time_order(earlier: str, later: str) -> Rule:
    """Both present and ``later`` strictly before ``earlier``; a warning only."""
    return Rule("timestamp_order", [F.col(later) < F.col(earlier)], severity=WARNING)


def check_domain(col: str, allowed: list) -> Rule:
    """Non-null values outside the allowed set (report-level: a boolean column can never fail it)."""
    return Rule("remote_values", [F.col(col).isNotNull() & ~F.col(col).isin(allowed)], row_level=False)


def check_length(col: str, n: int = 2) -> Rule:
    """Non-null values whose length is not ``n``."""
    return Rule("country_codes", [F.length(F.col(col)) != n])


def default_rules() -> list[Rule]:
    """The eight checks of the cleaned posting table, minus duplicate ids (see :func:`quality_report`)."""
    return [
        check_required(["job_id", "job_title", "company"]),
        check_non_negative(["min_salary_usd", "max_salary_usd"]),
        check_range("min_salary_usd", "max_salary_usd"),
        check_parsed(["date_posted", "discovered_at"]),
        check_time_order("date_posted", "discovered_at"),
        check_domain("remote", [True, False]),
        check_length("country_code", 2),
    ]


REPORT_ORDER = [
    "required_fields",
    "duplicate_ids",
    "negative_salaries",
    "salary_range",
    "timestamp_parsing",
    "timestamp_order",
    "remote_values",
    "country_codes",
]


def quality_report(df: DataFrame, rules: list[Rule] | None = None, key: str = "job_id") -> DataFrame:
    """One row per check: ``check``, ``violations`` and ``status`` (PASS, FAIL, or WARNING for warning rules).

    All rules are counted in a single aggregation; ``duplicate_ids`` (key values, null being one, found on several
    rows) needs its own grouped count and joins as a scalar subquery.
    """
    rules = rules if rules is not None else default_rules()
    sums = [
        sum((F.count_if(_violates(p)) for p in r.predicates), F.lit(0)).cast("bigint").alias(r.name) for r in rules
    ]
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).agg(F.count(F.lit(1))).scalar()
    counts = df.agg(*sums).withColumn("duplicate_ids", dup)
    names = [n for n in REPORT_ORDER if n in {r.name for r in rules} | {"duplicate_ids"}]
    names += [r.name for r in rules if r.name not in names]
    severity = {r.name: r.severity for r in rules}
    long = counts.unpivot([], names, "check", "violations")
    status = F.when(F.col("violations") == 0, F.lit(PASS))
    for name, sev in severity.items():
        if sev != FAIL:
            status = status.when(F.col("check") == name, F.lit(sev))
    return long.select("check", F.col("violations").cast("bigint"), status.otherwise(F.lit(FAIL)).alias("status"))


class QualityFailed(RuntimeError):
    """Raised by :func:`enforce` when a check listed in ``fail_on`` did not pass."""


def enforce(report: DataFrame, fail_on: list[str]) -> None:
    """Raise before a write when any check named in ``fail_on`` has status FAIL (reporting alone never blocks)."""
    failed = report.filter(F.col("check").isin(fail_on) & (F.col("status") == FAIL)).collect()
    if failed:
        raise QualityFailed(", ".join(f"{r['check']}: {r['violations']}" for r in failed))


def violation_rows(df: DataFrame, rules: list[Rule] | None = None, key: str = "job_id") -> DataFrame:
    """One row per row and failed row-level rule: ``check``, the key and ``failures`` (predicates failed)."""
    rules = [r for r in (rules if rules is not None else default_rules()) if r.row_level]
    per_rule = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("check"),
                sum((_violates(p).cast("int") for p in r.predicates), F.lit(0)).alias("failures"),
            )
            for r in rules
        ]
    )
    failed = df.select(key, F.explode(per_rule).alias("r")).filter(F.col("r.failures") > 0)
    return failed.select(F.col("r.check").alias("check"), key, F.col("r.failures").cast("int").alias("failures"))
