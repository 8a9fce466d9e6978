"""Record shaping: flatten nested fields, conform columns between layers, deduplicate by key, and cast or parse
typed columns leniently (bad values become null) or strictly (bad values raise, under ANSI semantics)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagmart.functions.parsing import parse_decimal, parse_iso_timestamp


def flatten_fields(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Lift nested fields to top-level columns, ``{name: dotted.path}``, discarding everything else."""
    return df.select(*[F.col(path).alias(name) for name, path in fields.items()])


def conform_columns(
    df: DataFrame, rename: dict[str, str] | None = None, keep: list[str] | None = None, drop: list[str] | None = None
) -> DataFrame:
    """Rename columns (``{old: new}``), keep only ``keep`` (in that order) and drop ``drop``."""
    out = df.withColumnsRenamed(rename or {})
    if keep is not None:
        out = out.select(*keep)
    return out.drop(*(drop or []))


def dedup_by_key(df: DataFrame, keys: list[str], order_by: list[Column] | None = None) -> DataFrame:
    """One row per key (null keys form one group).

    Without an order any row of a key may stay. With ``order_by`` the first row in that order stays; the pick is a
    ``row_number() == 1`` filter, which Spark limits on both sides of the shuffle.
    """
    if not order_by:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def cast_numeric(df: DataFrame, columns: dict[str, str], strict: bool = False) -> DataFrame:
    """Add ``{new: old}`` columns holding ``old`` as a double: lenient parsing by default (bad text is null),
    or a plain ANSI cast that raises on bad text when ``strict``."""
    cast = (lambda c: F.col(c).cast("double")) if strict else (lambda c: parse_decimal(F.col(c)))
    return df.withColumns({new: cast(old) for new, old in columns.items()})


def parse_timestamps(df: DataFrame, columns: list[str], strict: bool = False) -> DataFrame:
    """Parse ISO 8601 text columns in place: lenient by default (bad text is null), raising on bad text when
    ``strict``."""
    if not strict:
        return df.withColumns({c: parse_iso_timestamp(F.col(c)) for c in columns})
    checked = {
        c: F.when(
            F.col(c).isNull() | parse_iso_timestamp(F.col(c)).isNotNull(), parse_iso_timestamp(F.col(c))
        ).otherwise(F.raise_error(F.concat(F.lit(f"unparsable {c}: "), F.col(c))))
        for c in columns
    }
    return df.withColumns(checked)


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every distinct value of each column, null included: ``column_name``, ``value`` (as text)."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    return text.unpivot([], columns, "column_name", "value").distinct()


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named DataFrame: ``name``, ``rows``."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows") for name, df in frames.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
