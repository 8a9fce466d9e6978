"""Finding texts within two edits of another without comparing all pairs.

Two edits leave one half of a text with one edit at most. Two strings one edit apart are equal once a character is
deleted from one of them or from both. So every text is filed under its halves with up to one character deleted, and a
text looks itself up by the beginnings and endings that such a half may have become. The keys of a text grow with its
length and not with its square, as they would if two characters were deleted from the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def _less_one(text: Column) -> Column:
    """A string and all it becomes when one character is deleted."""
    places = F.filter(F.sequence(F.lit(0), F.length(text)), lambda i: i < F.length(text))
    return F.concat(F.array(text), F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i), F.substring(text, i + 2, F.length(text)))))


def _keys(beginnings: Column, endings: Column) -> Column:
    """Hashes of beginnings and endings with up to one character deleted."""

    def side(texts: Column, name: str) -> Column:
        return F.transform(F.flatten(F.transform(texts, _less_one)), lambda t: F.xxhash64(F.lit(name), t))

    return F.array_distinct(F.concat(side(beginnings, "first"), side(endings, "last")))


def close_pairs(texts: DataFrame, others: DataFrame, column: str) -> DataFrame:
    """Pairs of different texts (``text`` of ``texts``, ``other`` of ``others``) with their ``edits``, 1 or 2.

    ``column`` names the texts in both tables, each distinct and not null. An edit inserts, deletes or replaces a character.
    """
    own, half = F.col(column), F.floor(F.length(column) / 2).cast("int")
    filed = others.select(
        own.alias("other"), F.explode(_keys(F.array(F.substring(own, F.lit(1), half)), F.array(F.substring(own, half + 1, F.length(own))))).alias("key")
    )
    # The other text may be two characters shorter or longer, which moves its middle by one, and its half by one more.
    firsts = F.transform(F.sequence(half - 2, half + 2), lambda n: F.substring(own, F.lit(1), F.greatest(n, F.lit(0))))
    rest = F.length(own) - half
    lasts = F.transform(F.sequence(rest - 2, rest + 2), lambda n: F.substring(own, F.greatest(F.length(own) - n, F.lit(0)) + 1, F.length(own)))
    looked_up = texts.select(own.alias("text"), F.explode(_keys(firsts, lasts)).alias("key"))
    met = looked_up.join(filed, "key").where(F.col("text") != F.col("other")).select("text", "other").distinct()
    return met.withColumn("edits", F.levenshtein("text", "other", MAX_EDITS)).where("edits > 0")
