"""Upsert semantics: replacement in every column, null keys never matching, copies kept, idempotence for non-null
keys, and a plan that leaves a large target unshuffled when the source is small."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagmart.operators.upsert import change_summary, key_audit, upsert

SCHEMA = "id string, v long"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA)
    source = spark.createDataFrame([("b", None), ("c", 3)], SCHEMA)
    once = upsert(target, source)
    assert rows(once) == rows(spark.createDataFrame([("a", 1), ("b", None), ("c", 3)], SCHEMA))
    assert rows(upsert(once, source)) == rows(once)


def test_null_keys_never_match(spark):
    target = spark.createDataFrame([], SCHEMA)
    source = spark.createDataFrame([(None, 1)], SCHEMA)
    twice = upsert(upsert(target, source), source)
    assert rows(twice) == [(None, 1), (None, 1)]
    assert tuple(key_audit(twice).first()) == (2, 1, 1)


def test_every_copy_is_replaced(spark):
    target = spark.createDataFrame([("a", 1), ("a", 2)], SCHEMA)
    source = spark.createDataFrame([("a", 3)], SCHEMA)
    assert rows(upsert(target, source)) == [("a", 3), ("a", 3)]


def test_change_summary(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 9), ("d", 4)], SCHEMA)
    source = spark.createDataFrame([("a", 1), ("b", 5), ("c", 3), (None, 7)], SCHEMA)
    got = {r[0]: r[1] for r in change_summary(target, source).collect()}
    assert got == {"updated": 2, "changed": 1, "inserted": 2, "untouched": 2}


keys = st.sampled_from(["a", "b", "c", "d", None])


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(t=st.lists(st.tuples(keys, st.integers(0, 3)), max_size=8), s=st.dictionaries(keys, st.integers(0, 3), max_size=4))
def test_idempotent_for_non_null_keys(spark, t, s):
    target = spark.createDataFrame(t, SCHEMA)
    source = spark.createDataFrame([(k, v) for k, v in s.items() if k is not None], SCHEMA)
    once = upsert(target, source)
    assert rows(upsert(once, source)) == rows(once)
    by_key = {k: v for k, v in s.items() if k is not None}
    want = [(k, by_key.get(k, v)) if k is not None else (k, v) for k, v in t]
    want += [(k, v) for k, v in by_key.items() if k not in {x for x, _ in t}]
    assert rows(once) == sorted(want, key=repr)


def test_small_source_leaves_target_unshuffled(spark, tmp_path):
    path = str(tmp_path / "target")
    spark.range(200_000).selectExpr("cast(id as string) as id", "id as v").write.parquet(path)
    target = spark.read.parquet(path)
    source = spark.createDataFrame([("7", 70), ("new", 1)], SCHEMA)
    merged = upsert(target, source)
    assert merged.count() == 200_001
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "FullOuter" not in plan
    assert "SortMergeJoin" not in plan


def test_both_strategies_agree(spark):
    target = spark.createDataFrame([("a", 1), ("a", 2), ("b", 2), (None, 3), ("d", 4)], SCHEMA)
    source = spark.createDataFrame([("a", 9), ("c", 3), (None, 5), ("d", None)], SCHEMA)
    assert rows(upsert(target, source)) == rows(upsert(target, source, max_broadcast_keys=0))
