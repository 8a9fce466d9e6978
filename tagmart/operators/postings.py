"""Postings as the analytics see them: the distinct rows of the keyed posting table, with their tags.

Exact copies of a row count once. Deduplicating whole rows would shuffle every column, including descriptions of tens
of kilobytes, so rows are deduplicated on a 128-bit fingerprint of the whole row (two independently seeded 64-bit
hashes) plus the columns the caller needs. Only the fingerprint and those columns are shuffled, and the map-side
partial aggregation collapses copies before the shuffle.

Spark's row hash skips null values, so the fingerprint also hashes where the nulls are: a flag per column, per array
element and per field of a struct element. Rows that differ anywhere, nulls included, then differ in their input to
the hash.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagmart.functions.tags import posting_tags
from tagmart.sources.tables import work_root

COHORT_TERM = "data engineer"


def _field_is_null(name: str):
    return lambda x: x.getField(name).isNull()


def _hash_inputs(df: DataFrame) -> list[Column]:
    """The row's columns followed by every array's length and flags marking every null, down to array elements."""
    values: list[Column] = []
    flags: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f.name)
        values.append(c)
        flags.append(c.isNull())
        if isinstance(f.dataType, T.ArrayType):
            flags.append(F.size(c))
            flags.append(F.transform(c, lambda x: x.isNull()))
            elem = f.dataType.elementType
            if isinstance(elem, T.StructType):
                for sub in elem.fields:
                    flags.append(F.transform(c, _field_is_null(sub.name)))
    return values + flags


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two independently seeded 64-bit hashes of the whole row, as columns ``_fp1`` and ``_fp2``."""
    inputs = _hash_inputs(df)
    return [F.xxhash64(*inputs).alias("_fp1"), F.xxhash64(F.lit("tagmart"), *inputs).alias("_fp2")]


def distinct_postings(df: DataFrame, columns: list[str] | None = None, keep_fingerprint: bool = False) -> DataFrame:
    """The distinct rows of ``df`` projected to ``columns`` (all columns when omitted), one row per distinct full row.

    ``keep_fingerprint`` keeps ``_fp1`` and ``_fp2``, which then identify each distinct row.
    """
    if not keep_fingerprint and (columns is None or set(columns) >= set(df.columns)):
        return df.distinct()
    rows = df.select(*row_fingerprint(df), *(columns or df.columns)).distinct()
    return rows if keep_fingerprint else rows.drop("_fp1", "_fp2")


# Largest number of repeated-row fingerprints (16 bytes each) shared with every task by :func:`distinct_rows`.
MAX_SHARED_FINGERPRINTS = 2_000_000


def distinct_rows(df: DataFrame, max_shared: int | None = None) -> DataFrame:
    """The distinct rows of ``df`` with every column, without shuffling whole rows when copies are few.

    Works on a Parquet scan, whose rows carry a stable identity (file and row index). A first pass shuffles only
    fingerprints and picks one occurrence of every repeated fingerprint. When their number is within ``max_shared``
    they are broadcast, and a second pass keeps each row whose fingerprint is unique or which is the chosen
    occurrence: no row is shuffled, whatever the share of copies in one group. The small repeated set is
    written to the session's shared folder, so it is computed once for its size check and its broadcast.
    Other inputs, or too many repeated fingerprints, are made distinct the plain way.
    """
    limit = MAX_SHARED_FINGERPRINTS if max_shared is None else max_shared
    try:
        origin = F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r"))
        keyed = df.select(*row_fingerprint(df), origin.alias("_origin"), *df.columns)
    except AnalysisException:
        return df.distinct()
    repeated = (
        keyed.groupBy("_fp1", "_fp2")
        .agg(F.count(F.lit(1)).alias("n"), F.min("_origin").alias("_chosen"))
        .filter(F.col("n") > 1)
        .select("_fp1", "_fp2", "_chosen")
    )
    spark = df.sparkSession
    path = f"{work_root(spark)}/tagmart/repeated_rows/{uuid.uuid4().hex}"
    repeated.write.mode("errorifexists").parquet(path)
    repeated = spark.read.parquet(path)
    if repeated.count() > limit:
        return df.distinct()
    tagged = keyed.join(F.broadcast(repeated), ["_fp1", "_fp2"], "left")
    keep = F.col("_chosen").isNull() | (F.col("_origin") == F.col("_chosen"))
    return tagged.filter(keep).select(*df.columns)


def with_tags(postings: DataFrame, slugs: str = "technology_slugs", out: str = "tags") -> DataFrame:
    """Add the posting's tag array (see :func:`tagmart.functions.posting_tags`)."""
    return postings.withColumn(out, posting_tags(F.col(slugs)))


def title_contains(title: Column, term: Column | str) -> Column:
    """Case-insensitive (Unicode lower-case) substring test; null titles never match."""
    term_col = F.lit(term) if isinstance(term, str) else term
    return F.coalesce(F.lower(title).contains(F.lower(term_col)), F.lit(False))


def in_cohort(title: Column, term: str = COHORT_TERM) -> Column:
    """Postings whose title names the role, e.g. ``Senior DATA ENGINEER`` or ``Data Engineering Manager``."""
    return title_contains(title, term)
