"""Keyed upsert of records into a table, with its change summary and key audits.

The upsert replaces every column of a target row whose key has a source record (source nulls included), inserts
source records with a new key, and keeps all other target rows, copies included. Null keys never match: null-key
target rows stay and null-key source records are added. Null-key rows bypass the joins entirely, so they can never
pile up on one join partition, however many there are. The upsert is a left join of the target to the source plus
an anti join of the source against the target's keys rather than a full outer join, which adaptive execution can
neither broadcast nor split when skewed.

The source must hold at most one record per non-null key (see :func:`tagmart.operators.records.latest_per_key`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEW = "_new"


def _split(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.col(key).isNotNull()), df.filter(F.col(key).isNull())


def _with_incoming(target: DataFrame, source: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Every non-null-key target row with the source record for its key (``_new``, null when none).

    A left join, so the usually much smaller source can be broadcast by adaptive execution and skewed target
    partitions (one key on many rows) can be split; the target is never shuffled when the source is small.
    """
    incoming = source.select(key, F.struct(*[F.col(c) for c in fields]).alias(NEW))
    return target.join(incoming, key, "left")


def _new_keys(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Source rows whose key no target row carries (the target's keys are made distinct map-side first)."""
    return source.join(target.select(key).distinct(), key, "left_anti")


# Largest number of source keys that :func:`upsert` broadcasts to leave the target unshuffled.
MAX_BROADCAST_KEYS = 5_000_000


def upsert(target: DataFrame, source: DataFrame, key: str = "id", max_broadcast_keys: int | None = None) -> DataFrame:
    """The target after upserting ``source`` on ``key`` (same columns as the target, in its order).

    When the source's keys are few enough (checked against ``max_broadcast_keys``), only the keys are broadcast:
    target rows without a source record pass through a broadcast anti join, and only the rows being replaced, about
    as many as the source, are joined to their records, so the target is never shuffled. Otherwise the target is
    joined to the source directly.
    """
    columns = target.columns
    fields = [c for c in columns if c != key]
    source = source.select(*columns)
    t_keyed, t_null = _split(target, key)
    s_keyed, s_null = _split(source, key)
    limit = MAX_BROADCAST_KEYS if max_broadcast_keys is None else max_broadcast_keys
    keys = s_keyed.select(key)
    if keys.count() <= limit:
        shared = F.broadcast(keys)
        untouched = t_keyed.join(shared, key, "left_anti")
        hit = t_keyed.join(shared, key, "left_semi").select(key)
        replaced = hit.join(s_keyed, key)
        inserted = s_keyed.join(hit.distinct(), key, "left_anti")
        return untouched.unionByName(replaced).unionByName(inserted).unionByName(t_null).unionByName(s_null)
    joined = _with_incoming(t_keyed, s_keyed, key, fields)
    updated = joined.select(
        *[
            F.col(key) if c == key else F.when(F.col(NEW).isNotNull(), F.col(f"{NEW}.{c}")).otherwise(F.col(c)).alias(c)
            for c in columns
        ]
    )
    return updated.unionByName(_new_keys(t_keyed, s_keyed, key)).unionByName(t_null).unionByName(s_null)


def change_summary(target: DataFrame, source: DataFrame, key: str = "id") -> DataFrame:
    """What :func:`upsert` does, as rows (action, row_count) for updated, changed, inserted and untouched."""
    columns = target.columns
    fields = [c for c in columns if c != key]
    source = source.select(*columns)
    t_keyed, t_null = _split(target, key)
    s_keyed, s_null = _split(source, key)
    joined = _with_incoming(t_keyed, s_keyed, key, fields)
    old = F.struct(*[F.col(c) for c in fields])
    has_new = F.col(NEW).isNotNull()
    keyed = joined.agg(
        F.count_if(has_new).alias("updated"),
        F.count_if(has_new & ~old.eqNullSafe(F.col(NEW))).alias("changed"),
        F.count_if(~has_new).alias("untouched"),
    )
    inserted = _new_keys(t_keyed, s_keyed, key).agg(F.count(F.lit(1))).scalar()
    totals = keyed.select(
        "updated",
        "changed",
        (inserted + s_null.agg(F.count(F.lit(1))).scalar()).alias("inserted"),
        (F.col("untouched") + t_null.agg(F.count(F.lit(1))).scalar()).alias("untouched"),
    )
    return totals.unpivot([], ["updated", "changed", "inserted", "untouched"], "action", "row_count").select(
        "action", F.col("row_count").cast("bigint")
    )


def key_audit(df: DataFrame, key: str = "id") -> DataFrame:
    """One row: total rows, distinct key values (null counting as one) and surplus rows."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.sum("n").cast("bigint").alias("total_rows"), F.count(F.lit(1)).alias("unique_ids")).select(
        F.coalesce("total_rows", F.lit(0)).alias("total_rows"),
        "unique_ids",
        (F.coalesce("total_rows", F.lit(0)) - F.col("unique_ids")).alias("duplicates"),
    )


def duplicate_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Key values (null included) carried by more than one row, with their row counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)


def upsert_table(source: DataFrame, store, key: str = "id") -> DataFrame:
    """Upsert ``source`` into a :class:`tagmart.sources.tables.VersionedTable` and return the stored result.

    The first load creates the table. Rejects a source that repeats a non-null key, as a keyed merge cannot apply two
    source rows to one target row.
    """
    repeated = source.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1)
    if repeated.limit(1).count():
        raise ValueError(f"source repeats a non-null {key}; keep one row per key first")
    if store.current() is None:
        merged = source
    else:
        merged = upsert(store.read(), source, key)
    version = store.commit(merged)
    return source.sparkSession.read.parquet(version.path)
