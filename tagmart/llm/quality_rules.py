"""Rule-based document quality with a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps what was measured and one bit per failed rule, so a
policy (which rules reject a document) can be changed, versioned or ablated later by bitwise operations on the
ledger alone, without reading the texts again.

Words are runs of characters other than ASCII white space. A null or text without words measures zero everywhere and
fails ``few_words``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper_words")

#: Rules in bit order (the first is bit 0), each a condition on the measures that a failing document meets.
#: New rules are appended, so stored ledgers keep their meaning.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "word_length": lambda m: (m["word_chars"] < 3 * m["n_words"]) | (m["word_chars"] > 10 * m["n_words"]),
    "duplicate_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "upper_case": lambda m: 2 * m["n_upper_words"] > m["n_words"],
}

#: Policies by version: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}


def repeated_words(ids: np.ndarray, width: int = WINDOW) -> int:
    """How many positions lie in a window of ``width`` ids that occurs at least twice (first occurrence included).

    Windows are ranked exactly by doubling: equal windows get equal ranks, built from the ranks of their halves.
    """
    n = len(ids) - width + 1
    if n < 2:
        return 0
    ranks, span = ids.astype(np.int64), 1
    while span < width:
        step = min(span, width - span)
        pairs = ranks[: len(ranks) - step] * (int(ranks.max()) + 1) + ranks[step:]
        distinct, ranks = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
        span += step
    starts = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    cover = np.zeros(len(ids) + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(cover)))


def measure_text(text: bytes | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one UTF-8 text."""
    if not text or not (words := text.split()):
        return (0,) * len(MEASURES)
    chars = len(text.decode()) - sum(text.count(c) for c in SPACES)
    lines = [x for x in text.split(b"\n") if x.strip()]
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words])
    return (
        len(words),
        chars,
        sum(text.count(c) for c in SYMBOLS),
        len(lines),
        len(lines) - len(set(lines)),
        0 if len(seen) == len(words) else repeated_words(ids),
        sum(map(bytes.isupper, words)),
    )


def measure(texts: pa.Array) -> pa.Array:
    rows = np.array([measure_text(t) for t in texts.cast(pa.binary()).to_pylist()], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=list(MEASURES))


def rule_mask(policy: str) -> int:
    """The bits of the rules that a policy rejects on."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def build_ledger(docs: DataFrame, text: str = "text", column: str = "ledger") -> DataFrame:
    """Add one struct column: every measure, and ``failed`` with one bit per failed rule."""
    measured = docs.withColumn(column, F.arrow_udf(measure, ", ".join(f"{m} long" for m in MEASURES))(F.col(text)))
    bits = [F.when(rule(F.col(column)), F.lit(1 << bit).cast("long")).otherwise(F.lit(0).cast("long"))
            for bit, rule in enumerate(RULES.values())]
    return measured.withColumn(column, F.col(column).withField("failed", reduce(Column.bitwiseOR, bits)))


def passes(policy: str, column: str = "ledger") -> Column:
    """Whether a ledger row has no failure that the policy rejects on."""
    return F.col(f"`{column}`.failed").bitwiseAND(F.lit(rule_mask(policy)).cast("long")) == 0


def ablate_rules(ledger: DataFrame, policy: str, column: str = "ledger") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those it alone rejects (kept again without the rule).

    Only the failure bits are grouped, so at most one row per combination of failures is shuffled.
    """
    mask = rule_mask(policy)
    groups = ledger.groupBy(F.col(f"`{column}`.failed").bitwiseAND(F.lit(mask).cast("long")).alias("failed")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    return (
        groups.select("failed", "count", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this"),
        )
    )
