"""Labelled documents for fitting a text classifier on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Longer texts are scored like any other but not learned from, which bounds what the driver receives.
TRAIN_BYTES = 32_768


def held_out(doc_id: str | Column) -> Column:
    """A fixed fifth of all documents, told by their id alone, that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def sample_labelled(docs: DataFrame, labels: DataFrame, target: str, rows: int, *more: str) -> list[Row]:
    """Up to ``rows`` labelled documents outside the held-out fifth, chosen by a hash of their id.

    Returns ``text``, ``label`` and the columns named in ``more``. Null texts and labels are left out.
    """
    chosen = (
        labels.where(~held_out("doc_id") & F.col(target).isNotNull())
        .select("doc_id", F.col(target).cast("int").alias("label")).dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    texts = docs.select("doc_id", "text", *more).where(F.octet_length("text") <= TRAIN_BYTES)
    found = texts.join(F.broadcast(chosen), "doc_id").drop("doc_id").collect()
    return sorted(found, key=lambda r: (r.text, r.label))
