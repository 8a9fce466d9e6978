"""A reproducible shuffle of a table into shards of equal row counts.

Rows are numbered from 0 by a hash of their key, a Feistel permutation of those numbers shuffles them, and the
permuted number gives shard and slot: ``shard = p % shards``, ``slot = p // shards``. Nothing depends on how the input
is stored or on earlier runs, another seed gives another order, and no row but the numbering's key columns is
shuffled with the data. Built from DataFrame functions only.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROUNDS = 6
#: Hash ranges numbered side by side; their counts are the only table that every task needs.
RANGES = 4096


@dataclass(frozen=True)
class Feistel:
    """A keyed permutation of the numbers below ``rows``.

    A number is a pair of digits, each round adding a hash of one digit to the other. The digits span slightly more
    numbers than there are rows: a number that lands outside is permuted again until it lands inside.
    """

    rows: int
    seed: int

    @property
    def low(self) -> int:
        return isqrt(max(1, self.rows) - 1) + 1

    @property
    def high(self) -> int:
        return -(-max(1, self.rows) // self.low)

    def _shift(self, digit: Column, turn: Column) -> Column:
        return F.xxhash64(F.lit(self.seed).cast("long"), turn, digit)

    def step(self, number: Column) -> Column:
        """One pass over the digits' whole range."""

        def turn(pair: Column, k: Column) -> Column:
            low = F.pmod(pair["low"] + F.pmod(self._shift(pair["high"], k), F.lit(self.low)), F.lit(self.low))
            high = F.pmod(pair["high"] + F.pmod(self._shift(low, -k), F.lit(self.high)), F.lit(self.high))
            return F.struct(low.alias("low"), high.alias("high"))

        return self._run(number, range(1, ROUNDS + 1), turn)

    def back(self, number: Column) -> Column:
        """The number that ``step`` takes to this one."""

        def turn(pair: Column, k: Column) -> Column:
            high = F.pmod(pair["high"] - F.pmod(self._shift(pair["low"], -k), F.lit(self.high)), F.lit(self.high))
            low = F.pmod(pair["low"] - F.pmod(self._shift(high, k), F.lit(self.low)), F.lit(self.low))
            return F.struct(low.alias("low"), high.alias("high"))

        return self._run(number, range(ROUNDS, 0, -1), turn)

    def _run(self, number: Column, turns: range, turn) -> Column:
        start = F.struct(F.pmod(number, F.lit(self.low)).cast("long").alias("low"),
                         ((number - F.pmod(number, F.lit(self.low))) / self.low).cast("long").alias("high"))
        return F.aggregate(F.lit(list(turns)).cast("array<long>"), start, turn, lambda p: p["high"] * self.low + p["low"])

    def longest_walk(self, spark: SparkSession) -> int:
        """The most passes any row number needs to land inside; only the few numbers outside are followed."""
        outside = spark.range(self.rows, self.low * self.high)
        entered = outside.where(self.back(F.col("id")) < self.rows)
        passes = 1
        while not entered.isEmpty():
            entered = entered.select(self.step(F.col("id")).alias("id")).where(F.col("id") >= self.rows)
            passes += 1
        return passes

    def permute(self, number: Column, passes: int) -> Column:
        walk = F.sequence(F.lit(1), F.lit(passes))
        return F.aggregate(walk, number.cast("long"), lambda x, i: F.when((i == 1) | (x >= self.rows), self.step(x)).otherwise(x))


def shard_rows(df: DataFrame, shards: int, order_by: list[str], seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0 without gaps within a shard).

    Shards' row counts differ by one at most. ``order_by`` names the columns that identify a row; rows equal in all
    of them are interchangeable, so include a column that tells rows apart where nulls or repeats are common. Columns
    already called ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.xxhash64(*order_by).alias("hash"), F.struct(*order_by).alias("key"))
    rows = rows.withColumn("range", F.shiftright("hash", 64 - RANGES.bit_length() + 1))
    counts = rows.groupBy("range").count()
    before = counts.select("range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before"))
    permutation = Feistel(df.count(), seed)
    position = permutation.permute(F.col("number"), permutation.longest_walk(df.sparkSession))
    within = Window.partitionBy("range").orderBy("hash", "key")
    return (
        rows.withColumn("number", F.row_number().over(within) - 1)
        .join(F.broadcast(before), "range")
        .select("row", (F.col("number") + F.col("before")).alias("number"))
        .withColumn("position", position)
        .select("row.*", F.pmod("position", F.lit(shards)).cast("int").alias("shard"), ((F.col("position") - F.pmod("position", F.lit(shards))) / shards).cast("long").alias("slot"))
    )
