"""Open postings and trend breaks compared with plain counts and with trying every way to cut."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from itertools import combinations

import numpy as np
import pytest

from tagmart.operators.changes import cut_runs
from tagmart.plans import trend_jobs as J
from tests import brute


def iso_date(text):
    """The UTC date of ISO 8601 text, as the tables write it, or None."""
    try:
        day = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return (day if day.tzinfo is None else day.astimezone(timezone.utc)).date()


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_open_postings_equal_a_count_per_day(spark, root):
    span = {}
    for r in brute.records(root):
        if r["id"] is not None:
            days = [r["ingest_date"], iso_date(r["date_posted"]) or r["ingest_date"]]
            first, last = span.get(r["id"], (date.max, date.min))
            span[r["id"]] = min(first, *days), max(last, r["ingest_date"])
    got = {r.day: tuple(r)[1:] for r in J.open_postings_per_day(spark, root).collect()}
    start, end = min(a for a, _ in span.values()), max(b for _, b in span.values())
    opened, seen = Counter(a for a, _ in span.values()), Counter(b for _, b in span.values())
    days = [start + timedelta(d) for d in range((end - start).days + 1)]
    assert got == {d: (sum(a <= d <= b for a, b in span.values()), opened[d], seen[d]) for d in days}


def test_cuts_are_the_best_of_all():
    rng = random.Random(1)
    for case in range(60):
        n = rng.randint(0, 13)
        totals = np.array([rng.randint(1, 30) for _ in range(n)], float)
        counts = np.array([rng.randint(0, int(t)) if case % 3 else int(t) * (k > n // 2) for k, t in enumerate(totals)], float)
        share = counts.sum() / totals.sum() if n else 0
        options = []
        for k in range(n // 3 + 1):
            for cuts in combinations(range(3, n - 2), k):
                edges = [0, *cuts, n]
                if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                    runs = [(counts[a:b] / totals[a:b] - counts[a:b].sum() / totals[a:b].sum()) ** 2 * totals[a:b] for a, b in zip(edges, edges[1:])]
                    options.append((round(sum(r.sum() for r in runs) + k * math.log(n) * share * (1 - share), 8), k, cuts))
        assert tuple(c for c, _, _ in cut_runs(totals, counts, min_run=3, cut_cost=1.0)) == (min(options)[2] if options else ())


def test_planted_breaks_are_found_and_flat_series_have_none(spark, tmp_path):
    # Postings made up for this test: ten a day for 40 weeks; one skill's share jumps in week 20, another's stays.
    rows, start = [], date(2025, 1, 6)
    for day in range(280):
        for k in range(10):
            skills = [*(["steady"] if k < 3 else []), *([" risen "] if k < (1 if day < 140 else 7) else []), *(["rare"] if day == k == 3 else [])]
            rows.append((day * 10 + k, start + timedelta(day), skills))
    rows += [(9_999, None, ["risen"]), (10_000, start, None)]
    spark.createDataFrame(rows, "archive_id long, posted_on date, skills array<string>").write.parquet(str(tmp_path / "archived_postings.parquet"))
    spark.createDataFrame([("x", "n/a", ["risen"]), ("y", "2025-10-13T00:30:00+01:00", ["steady,steady"])] * 2, "id string, date_posted string, technology_slugs array<string>").write.parquet(
        str(tmp_path / "job_postings.parquet"))
    got = J.skill_trend_breaks(spark, str(tmp_path)).collect()
    assert [(r.skill, r.week_start, round(r.share_before, 2), round(r.share_after, 2)) for r in got] == [("risen", start + timedelta(140), 0.1, 0.7)]


def test_trend_breaks_run_on_all_tables(spark, root):
    got = J.skill_trend_breaks(spark, root).collect()
    assert all(r.week_start.weekday() == 0 and r.share_before != r.share_after for r in got)
