"""Approximate aggregates: distinct counts, heavy hitters and quantiles in bounded memory.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and quantiles its Greenwald-Khanna summaries
(``percentile_approx``). Heavy hitters use its frequency sketch (``approx_top_k``), which tracks a fixed number of
values per task and returns ``n`` of them however many tie.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Values a frequency sketch tracks at least; without more distinct values than that, counts are exact.
TRACKED = 10_000


def heavy_hitters(df: DataFrame, column: str, n: int, error: float = 0.0005) -> DataFrame:
    """The ``n`` most frequent non-null values of ``column`` (``item``) with their ``estimated_count``, off by at most
    ``error`` times the rows."""
    tracked = max(n, TRACKED, math.ceil(4 / error))
    top = df.where(F.col(column).isNotNull()).agg(F.expr(f"approx_top_k(`{column}`, {n}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select("t.item", F.col("t.count").alias("estimated_count"))


def approx_distinct(col: str, rsd: float = 0.01):
    """Estimated distinct non-null values (HyperLogLog++ with the given relative standard deviation)."""
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(col: str, qs: list[float], accuracy: int = 10_000):
    """Values at ranks within ``1 / accuracy`` of each requested quantile, as an array."""
    return F.percentile_approx(col, qs, accuracy)
