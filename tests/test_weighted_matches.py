"""Weighted matches compared with scoring every pair."""

import math
from collections import Counter

import pytest

from tagmart.operators import weighted_matches as W
from tagmart.plans.profile_jobs import weighted_profile_matches
from tests import brute


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_best_matches_equal_all_pairs(spark, request, name):
    root = request.getfixturevalue(name)
    asked = {}
    for r in brute.table(root, "job_postings"):
        if r["id"] is not None:
            asked.setdefault(r["id"], set()).update(t for t in brute.tags_of(r["technology_slugs"]) if t)
    asked = {key: own for key, own in asked.items() if own}
    counts = Counter(s for own in asked.values() for s in own)
    weight = {s: round(1000 * math.log(1 + len(asked) / n)) for s, n in counts.items()}
    heavy = lambda skills: sum(weight[s] for s in skills)
    want = []
    for p in brute.table(root, "skill_profiles"):
        owned = {s.strip(" ") for s in p["skills"] or [] if s is not None} & set(weight)
        scores = [(-heavy(own & owned) / heavy(own | owned), key) for key, own in asked.items() if own & owned]
        want += [(p["profile_id"], rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:10], 1)]
    got = sorted(map(tuple, weighted_profile_matches(spark, root).collect()))
    assert [r[:3] for r in got] == [r[:3] for r in sorted(want)] and len(got) > 100
    assert all(abs(a[3] - b[3]) < 1e-12 for a, b in zip(got, sorted(want)))


def test_common_skills_alone_make_no_candidates(spark):
    # One skill that every posting has, and rare ones that ten of a thousand share with the profile.
    rows = [(f"p{i:04}", s) for i in range(1000) for s in ["common", f"own{i}", *(["rare1", "rare2"] if i % 50 == 0 else [])]]
    asked = spark.createDataFrame(rows, "id string, skill string")
    weights = W.weigh_skills(asked)
    postings = asked.join(weights, "skill").groupBy("id").agg(W.F.collect_list("skill").alias("asked"), W.F.sum("weight").alias("asked_weight"))
    profiles = W.weighted_profiles(spark.createDataFrame([(1, s) for s in ("common", "rare1", "rare2")], "profile_id long, skill string"), weights)
    bounded = W.bounded_profiles(postings, profiles, 3, sample=2)
    assert bounded.first().bound > 0 and W.score_candidates(postings, bounded).count() == 20
