"""Record-level operators over flattened page records: latest version per key, version fingerprints and repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmart.schemas import RECORD_FIELDS
from tagmart.sources.pages import recency_key


def latest_per_key(records: DataFrame, key: str = "id", order: Column | None = None, carry: list[str] | None = None) -> DataFrame:
    """One row per key value (null counting as one value): the latest version by ``order``.

    ``order`` defaults to the page recency order (later fetch, then search, page, position, landed id). The latest
    version is picked with ``max_by`` in one grouped aggregation, which Spark combines map-side, so a hot key (the
    null id, say) never gathers all its versions in one task.
    """
    order = order if order is not None else recency_key()
    carry = carry or []
    payload = F.struct(*[F.col(c) for c in carry + [f for f in RECORD_FIELDS if f != key]])
    latest = records.groupBy(key).agg(F.max_by(payload, order).alias("_latest"))
    return latest.select(key, "_latest.*").select(*carry, *RECORD_FIELDS)


def record_fingerprint(fields: list[str] | None = None) -> Column:
    """A 128-bit fingerprint of a record's fields (nulls equal, text exact), for counting distinct versions."""
    rendered = F.to_json(F.struct(*[F.col(c) for c in fields or RECORD_FIELDS]))
    return F.struct(F.xxhash64(rendered), F.xxhash64(F.lit("tagmart"), rendered))
