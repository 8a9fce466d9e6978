"""Deduplication on the row fingerprint equals a whole-row distinct, nulls and empty arrays included."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagmart.operators.postings import distinct_postings, distinct_rows

SCHEMA = "id string, tags array<string>, sources array<struct<provider:string>>, flag boolean"

text = st.one_of(st.none(), st.sampled_from(["", "a", "b", "a,b"]))
rows = st.lists(
    st.tuples(
        text,
        st.one_of(st.none(), st.lists(text, max_size=3)),
        st.one_of(st.none(), st.lists(st.one_of(st.none(), st.tuples(text)), max_size=2)),
        st.one_of(st.none(), st.booleans()),
    ),
    max_size=25,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_fingerprint_distinct_equals_row_distinct(spark, data):
    df = spark.createDataFrame(data + data[:3], SCHEMA)
    want = df.distinct().count()
    assert distinct_postings(df, ["id"]).count() == want
    assert distinct_postings(df, ["id"], keep_fingerprint=True).select("_fp1", "_fp2").distinct().count() == want
    assert sorted(map(repr, distinct_rows(df).collect())) == sorted(map(repr, df.distinct().collect()))
    assert distinct_rows(df, max_shared=0).count() == want


def test_null_positions_are_told_apart(spark):
    df = spark.createDataFrame(
        [("x", ["a", None], None, None), ("x", [None, "a"], None, None), ("x", ["a"], None, None),
         ("x", [], None, None), ("x", None, None, None), ("x", None, [None], None), ("x", None, [(None,)], None),
         ("x", None, [], None)],
        SCHEMA,
    )
    assert distinct_postings(df, ["id"]).count() == 8


def test_distinct_rows_on_parquet_keeps_one_of_each(spark, tmp_path):
    base = [("a", ["x", None], [("p",)], True), ("a", [None, "x"], None, None), (None, None, [None], False),
            ("b", [], [], True)]
    rows = base * 3 + [("c", ["y"], None, None)]
    path = str(tmp_path / "rows")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    df = spark.read.parquet(path)
    got = distinct_rows(df)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, df.distinct().collect()))
    assert got.count() == 5
    assert distinct_rows(df, max_shared=0).count() == 5
