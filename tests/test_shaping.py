"""Generic shaping, quality and storage helpers on small rows built here, odd rows included."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tagmart.operators import shaping as T
from tagmart.operators.quality import QualityFailed, enforce, quality_report
from tagmart.operators.upsert import upsert_table
from tagmart.plans.silver_jobs import clean_postings, transform
from tagmart.sources.tables import VersionedTable


def test_flatten_and_conform(spark):
    df = spark.createDataFrame([({"a": {"b": 1}, "c": "x"},)], "r struct<a: struct<b: int>, c: string>")
    flat = T.flatten_fields(df, {"b": "r.a.b", "c": "r.c"})
    assert flat.columns == ["b", "c"] and tuple(flat.first()) == (1, "x")
    conformed = T.conform_columns(flat, rename={"b": "key"}, keep=["key", "c"], drop=["c"])
    assert conformed.columns == ["key"]


def test_dedup_by_key_orders_and_groups_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), (None, 2), (None, 5)], "k string, v int")
    latest = T.dedup_by_key(df, ["k"], [F.desc("v")])
    assert sorted(map(tuple, latest.collect()), key=repr) == [("a", 3), (None, 5)]
    assert T.dedup_by_key(df, ["k"]).count() == 2


def test_casts_lenient_and_strict(spark):
    df = spark.createDataFrame([(" 95000 ", "2026-01-02"), ("n/a", "not-a-date"), (None, None)], "s string, t string")
    lenient = T.parse_timestamps(T.cast_numeric(df, {"n": "s"}), ["t"]).collect()
    assert [r["n"] for r in lenient] == [95000.0, None, None]
    assert [r["t"] is None for r in lenient] == [False, True, True]
    with pytest.raises(PySparkException):
        T.parse_timestamps(df, ["t"], strict=True).collect()
    if spark.conf.get("spark.sql.ansi.enabled") == "true":
        with pytest.raises(PySparkException):
            T.cast_numeric(df, {"n": "s"}, strict=True).collect()


def test_distinct_values_and_row_counts(spark):
    df = spark.createDataFrame([("remote", "Senior"), ("remote", None), (None, "Senior ")], "w string, s string")
    values = {tuple(r) for r in T.distinct_values(df, ["w", "s"]).collect()}
    assert values == {("w", "remote"), ("w", None), ("s", "Senior"), ("s", None), ("s", "Senior ")}
    counts = {r["name"]: r["rows"] for r in T.row_counts({"all": df, "none": df.limit(0)}).collect()}
    assert counts == {"all": 3, "none": 0}


def test_fail_on_blocks_before_the_write(spark, sf001, tmp_path):
    bronze = spark.read.parquet(f"{sf001}/job_postings.parquet")
    report = quality_report(clean_postings(bronze))
    failing = [r["check"] for r in report.collect() if r["status"] == "FAIL"]
    assert failing
    with pytest.raises(QualityFailed):
        enforce(report, failing[:1])
    store = VersionedTable(spark, str(tmp_path / "silver"))
    with pytest.raises(QualityFailed):
        transform(bronze, store, fail_on=failing[:1])
    assert store.current() is None
    table = transform(bronze, store)[0]
    assert table.count() == clean_postings(bronze).count()


def test_upsert_table_rejects_repeated_keys(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "t"))
    first = upsert_table(spark.createDataFrame([("a", 1), (None, 2)], "id string, v int"), store)
    assert first.count() == 2
    second = upsert_table(spark.createDataFrame([("a", 5), ("b", 1)], "id string, v int"), store)
    assert sorted(map(tuple, second.collect()), key=repr) == [("a", 5), ("b", 1), (None, 2)]
    with pytest.raises(ValueError):
        upsert_table(spark.createDataFrame([("a", 1), ("a", 2)], "id string, v int"), store)
