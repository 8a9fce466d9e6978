"""Rows that are rare in real feeds and must still come out right."""

from pyspark.sql import functions as F

from tagmart.functions.parsing import parse_iso_timestamp
from tagmart.operators.approx import heavy_hitters
from tagmart.operators.postings import row_fingerprint
from tagmart.sources.tables import VersionedTable


def test_tied_values_and_empty_tasks_keep_the_top_full(spark):
    values = [(f"v{i}",) for i in range(5000)] + [("v0",)]
    df = spark.createDataFrame(values, "t string").repartition(8)
    assert heavy_hitters(df, "t", 20).count() == 20
    assert heavy_hitters(df.where("t = 'v0'"), "t", 20).collect() == [("v0", 2)]
    assert heavy_hitters(df.limit(0), "t", 20).count() == 0


def test_a_time_with_a_trailing_newline_is_no_time(spark):
    df = spark.createDataFrame([("2024-01-01\n",), ("2024-01-01",)], "t string")
    assert [r[0] is None for r in df.select(parse_iso_timestamp(F.col("t"))).collect()] == [True, False]


def test_values_that_slide_between_arrays_differ(spark):
    df = spark.createDataFrame([(["a", "b"], ["c"]), (["a"], ["b", "c"])], "x array<string>, y array<string>")
    assert df.select(*row_fingerprint(df)).distinct().count() == 2


def test_versions_go_on_beyond_six_digits(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    spark.range(1).write.parquet(f"{tmp_path}/v=999999")
    table.commit(spark.range(2))
    table.commit(spark.range(3))
    assert table.current().number == 1_000_001 and table.read().count() == 3
