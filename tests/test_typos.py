"""Misspelt titles compared with the edit distance of all pairs."""

import random
import re

import pytest

from tagmart.operators.typos import close_pairs
from tagmart.plans import title_jobs as J
from tests import brute


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
    return row[-1]


def test_close_pairs_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = {"", "a", "ab", "abc", "données", "donnees", "日本語", "日本", "😀ab"}
    for _ in range(40):
        word = "".join(rng.choices("abé ", k=rng.randint(1, 14)))
        texts.add(word)
        for _ in range(3):
            letters = list(word)
            for _ in range(rng.randint(1, 3)):
                i = rng.randint(0, len(letters))
                letters[i : i + rng.randint(0, 1)] = rng.choices("abé ", k=rng.randint(0, 1))
            texts.add("".join(letters))
    table = spark.createDataFrame([(t,) for t in sorted(texts)], "title string")
    got = close_pairs(table, table, "title").collect()
    want = {(a, b, d) for a in texts for b in texts if 1 <= (d := distance(a, b)) <= 2}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("name", ["sf001", "sf01", "odd"])
def test_misspelt_titles_equal_all_pairs(spark, request, name):
    root, ids = request.getfixturevalue(name), {}
    for r in brute.table(root, "job_postings"):
        title = re.sub("[ \t\r\n]+", " ", (r["job_title"] or "").lower()).strip(" ")
        if r["id"] is not None and title:
            ids.setdefault(title, set()).add(r["id"])
    counts, want = {t: len(own) for t, own in ids.items()}, set()
    for title, n in counts.items():
        others = [(distance(title, o), -m, o) for o, m in counts.items() if m >= 10 * n and abs(len(o) - len(title)) <= 2]
        if close := min((o for o in others if o[0] <= 2), default=None):
            want.add((title, n, close[2], close[0]))
    got = J.misspelt_titles(spark, root).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_planted_typos_are_found(spark, tmp_path):
    # Postings made up for this test.
    rows = [(f"a{i}", "Data  Engineer") for i in range(30)] + [("b", "data enginer "), ("c", "Dat\tEngineer"), ("c", None), (None, "data engineers"), ("d", "data scientist")]
    spark.createDataFrame(rows, "id string, job_title string").write.parquet(str(tmp_path / "job_postings.parquet"))
    got = sorted(map(tuple, J.misspelt_titles(spark, str(tmp_path)).collect()))
    assert got == [("dat engineer", 1, "data engineer", 1), ("data enginer", 1, "data engineer", 1)]
