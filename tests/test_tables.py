"""Versioned Parquet tables: each write is a new version, readers see the newest complete one, and a write that
stopped midway is skipped."""

import pytest

from tagmart.sources.tables import VersionedTable, overwrite_table, read_table


def test_versions_replace_whole_and_skip_partial_writes(spark, tmp_path):
    path = str(tmp_path / "t")
    first = overwrite_table(spark.createDataFrame([(1,), (2,)], "v int"), path)
    assert sorted(r[0] for r in first.collect()) == [1, 2]
    table = VersionedTable(spark, path)
    # A version folder without its commit marker, as a stopped write leaves it.
    (tmp_path / "t" / "v=000001").mkdir()
    assert table.current().number == 0
    second = overwrite_table(spark.createDataFrame([(3,)], "v int"), path, label="day=2026-12-04")
    assert [r[0] for r in second.collect()] == [3]
    assert [r[0] for r in table.read().collect()] == [3]
    assert [(v.number, v.label) for v in table.committed()] == [(0, ""), (2, "day=2026-12-04")]
    with pytest.raises(ValueError):
        table.commit(spark.createDataFrame([(4,)], "v int"), label="../escape")


def test_read_table(spark, sf001):
    assert read_table(spark, sf001, "searches").count() == 48
