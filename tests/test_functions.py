"""Column helpers on edge cases: lenient ISO 8601 and number parsing, percentages, UTC dates and the tag round trip."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tagmart.functions import (
    clean_profile,
    clean_tags,
    parse_decimal,
    parse_iso_timestamp,
    pct,
    posting_tags,
    utc_date,
    week_start,
)

STAMPS = [
    ("2026-01-05", datetime(2026, 1, 5, 0, 0)),
    ("2026-01-05T10:00:00Z", datetime(2026, 1, 5, 10, 0)),
    ("2026-01-05T10:00:00", datetime(2026, 1, 5, 10, 0)),
    ("2026-01-05T10:00:00+02:00", datetime(2026, 1, 5, 8, 0)),
    ("2026-01-05T01:00:00-03:30", datetime(2026, 1, 5, 4, 30)),
    ("2026-01-05T10:00:00.5Z", datetime(2026, 1, 5, 10, 0, 0, 500000)),
    ("2026-01-05T10:00:00.1234567Z", datetime(2026, 1, 5, 10, 0, 0, 123456)),
    ("2026-02-30", None),
    ("2026-01-05T25:00:00Z", None),
    ("01/05/2026", None),
    (" 2026-01-05", None),
    ("2026-1-5", None),
    ("not-a-date", None),
    ("", None),
    (None, None),
]


def test_iso_timestamps(spark):
    df = spark.createDataFrame([(s,) for s, _ in STAMPS], "s string")
    got = [r[0] for r in df.select(parse_iso_timestamp(F.col("s"))).collect()]
    assert got == [want for _, want in STAMPS]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_parsing_ignores_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.range(1).select(
            F.unix_micros(parse_iso_timestamp(F.lit("2026-01-05"))).alias("m"),
            utc_date(F.timestamp_micros(F.lit(1767657600000000 - 1))).alias("d"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["m"] == 1767571200000000
    assert row["d"] == date(2026, 1, 5)


NUMBERS = [(" 95000 ", 95000.0), ("95000.50", 95000.5), ("1e3", 1000.0), ("-0.5", -0.5), (".5", 0.5), ("1.", 1.0),
           ("\t42\n", 42.0), ("95k", None), ("n/a", None), ("1,000", None), ("NaN", None), ("Infinity", None),
           ("0x10", None), ("", None), (None, None)]


def test_decimals(spark):
    df = spark.createDataFrame([(s,) for s, _ in NUMBERS], "s string")
    assert [r[0] for r in df.select(parse_decimal(F.col("s"))).collect()] == [want for _, want in NUMBERS]


def test_pct_and_weeks(spark):
    row = spark.range(1).select(
        pct(F.lit(23), F.lit(160)), pct(F.lit(2), F.lit(3)), pct(F.lit(1), F.lit(0)),
        week_start(F.lit(date(2026, 1, 5))), week_start(F.lit(date(2026, 1, 11))),
    ).first()
    assert tuple(row) == (14.37, 66.67, None, date(2026, 1, 5), date(2026, 1, 5))


def test_tag_round_trip(spark):
    rows = [(["python", " aws ", "aws", "kafka"],), ([],), (None,), (["", "aws", None, "Python"],), (["aws,dbt"],),
            (["a\tb ", " \tc"],)]
    got = [tuple(r[0]) for r in spark.createDataFrame(rows, "t array<string>").select(posting_tags(F.col("t"))).collect()]
    assert got == [("python", "aws", "aws", "kafka"), ("",), ("",), ("", "aws", "Python"), ("aws", "dbt"),
                   ("a\tb", "\tc")]
    cleaned = spark.createDataFrame([(["", "a", "b", "a", ""],)], "t array<string>").select(clean_tags(F.col("t"))).first()[0]
    assert list(cleaned) == ["a", "b"]
    prof = spark.createDataFrame([([" sql", "sql", None, "", "SQL", "git "],), (None,)], "s array<string>")
    assert [list(r[0]) for r in prof.select(clean_profile(F.col("s"))).collect()] == [["sql", "SQL", "git"], []]
