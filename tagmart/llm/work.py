"""Cutting lineage on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmart.sources.tables import new_run_folder


def stored_compressed(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`tagmart.sources.tables.stored`, as a Parquet table: a quarter of a checkpoint's size for long narrow tables."""
    folder = new_run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def join_few(rows: DataFrame, few: DataFrame, key: str, how: str = "inner", most: int = 1_000_000) -> DataFrame:
    """Join to a stored table of narrow rows, sent to every task if it has ``most`` rows or fewer.

    Beyond that both sides are shuffled; the rows returned are the same.
    """
    return rows.join(F.broadcast(few) if few.count() <= most else few, key, how)
