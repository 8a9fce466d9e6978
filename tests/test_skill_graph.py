"""Skill families and learning paths compared with SQL, union-find and plain shortest paths."""

import heapq
import random
from collections import Counter
from itertools import combinations

import pytest

from tagmart.operators.graph import connected_components, easiest_paths, one_link_further
from tagmart.plans import skill_graph_jobs as J
from tests import brute
from tests.compare import assert_same


def test_long_chains_are_one_component(spark):
    rng = random.Random(1)
    links = [(f"n{i:03}", f"n{i + 1:03}") for i in range(50)] + [(f"m{rng.randrange(40)}", f"m{rng.randrange(40)}") for _ in range(30)] + [(None, "n001")]
    rng.shuffle(links)
    root = {n: n for link in links if None not in link for n in link}
    for _ in root:
        for a, b in links:
            if a is not None:
                root[a] = root[b] = min(root[a], root[b])
    linked = {n for a, b in links if a is not None and a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert {(r.node, r.root) for r in got} == {(n, root[n]) for n in linked} and len(got) == len(linked)
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def plain_paths(owned, links):
    """Dijkstra over (effort, number of nodes, path)."""
    near = {}
    for a, b, effort in links:
        near.setdefault(a, []).append((b, effort))
        near.setdefault(b, []).append((a, effort))
    best, queue = {}, [(0, 1, (s,)) for s in owned]
    heapq.heapify(queue)
    while queue:
        effort, nodes, path = heapq.heappop(queue)
        if path[-1] not in best:
            best[path[-1]] = (effort, path)
            for other, more in near.get(path[-1], []):
                heapq.heappush(queue, (effort + more, nodes + 1, (*path, other)))
    return best


def test_easiest_paths_match_dijkstra(spark):
    rng = random.Random(2)
    nodes = [f"s{i}" for i in range(30)]
    links = [(a, b, rng.randint(1, 4)) for a, b in combinations(nodes, 2) if rng.random() < 0.08] + [(f"t{i}", f"t{i + 1}", 1) for i in range(25)]
    owned = {1: ["s0", "s1"], 2: ["t0"], 3: ["unknown"], 4: rng.sample(nodes, 5)}
    starts = spark.createDataFrame([(g, n) for g, own in owned.items() for n in own] + [(5, None)], "g long, node string")
    got = easiest_paths(starts, spark.createDataFrame(links, "a string, b string, effort long"), "g").collect()
    want = {(g, n): (effort, path) for g, own in owned.items() for n, (effort, path) in plain_paths(own, links).items()}
    assert {(r.g, r.node): (r.effort, tuple(r.path)) for r in got} == want and len(got) == len(want)


def test_candidates_are_compared_without_sorting_their_paths(spark):
    paths = spark.sql("SELECT 1L AS g, 'a' AS node, named_struct('effort', 0L, 'nodes', 1, 'path', array('a')) AS best")
    further = one_link_further(paths, spark.createDataFrame([("a", "b", 2)], "a string, b string, effort long"), "g", 9)
    assert "SortAggregate" not in further._jdf.queryExecution().executedPlan().toString()
    assert [(r.node, tuple(r.best)) for r in further.collect()] == [("b", (2, 2, ["a", "b"]))]


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_families_match_sql(spark, root):
    assert_same(J.skill_families(spark, root), root, J.SKILL_FAMILIES_SQL)


def test_learning_paths_match_dijkstra(spark, root):
    def clean(skills):
        return {s.strip(" ") for s in skills if s is not None} - {""} if skills is not None else set()

    asked = [clean(r["skills"]) for r in brute.table(root, "archived_postings")]
    single = Counter(s for own in asked for s in own)
    pairs = Counter(p for own in asked for p in combinations(sorted(own), 2))
    links = [(a, b, (single[a] + single[b] - n) // n) for (a, b), n in pairs.items() if n >= 10]
    want = {}
    for profile in brute.table(root, "skill_profiles"):
        owned = clean(profile["skills"])
        want |= {(profile["profile_id"], s): found for s, found in plain_paths(owned, links).items() if s not in owned}
    got = J.learning_path(spark, root).collect()
    assert {(r.profile_id, r.skill): (r.effort, tuple(r.path)) for r in got} == want and len(got) == len(want) > 0
