"""A learned skill recommender: item-to-item association learned from posting tag sets.

Training counts, over the distinct non-blank tags of each non-null posting id, how often each tag occurs (``n(a)``)
and how often two tags occur together (``n(a, b)``); pairs are generated inside each id's tag set, with no join.
The model holds the confidence ``n(a, b) / n(a)`` of every co-occurring pair in both directions.

Scoring a basket of skills S sums, for every tag t outside S, the confidences ``n(s, t) / n(s)`` over s in S and
divides by |S|: the expected share of S's skills whose postings also ask for t. Unlike a count of gaps, a tag ranks
high only when it goes with the skills the basket already has. Baskets are scored in bulk with one join on the
basket's skills and a per-basket top-k that Spark limits before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagmart.operators.analytics import id_tag_sets, tag_pairs


def train(postings: DataFrame, min_support: int = 1) -> DataFrame:
    """Pair confidences ``(antecedent, consequent, support, confidence)`` from postings carrying ``id`` and ``tags``."""
    sets = id_tag_sets(postings, clean=True)
    singles = sets.select(F.explode("tag_set").alias("antecedent")).groupBy("antecedent").agg(
        F.count(F.lit(1)).alias("n")
    )
    pairs = tag_pairs(sets).groupBy("skill_1", "skill_2").agg(F.count(F.lit(1)).alias("support"))
    pairs = pairs.filter(F.col("support") >= min_support)
    both = pairs.select(
        F.col("skill_1").alias("antecedent"), F.col("skill_2").alias("consequent"), "support"
    ).unionByName(pairs.select(F.col("skill_2").alias("antecedent"), F.col("skill_1").alias("consequent"), "support"))
    return both.join(singles, "antecedent").select(
        "antecedent", "consequent", "support", (F.col("support") / F.col("n")).alias("confidence")
    )


def recommend(baskets: DataFrame, model: DataFrame, k: int = 10, key: str = "basket_id") -> DataFrame:
    """Top ``k`` tags for each basket (``key``, ``skills`` array): ``rank``, ``skill``, ``score``, ``support``."""
    items = baskets.select(key, F.array_distinct(F.filter("skills", lambda s: s.isNotNull() & (s != ""))).alias("skills"))
    sized = items.select(key, "skills", F.size("skills").alias("basket_size"))
    members = sized.select(key, "skills", "basket_size", F.explode("skills").alias("antecedent"))
    scored = (
        members.join(model, "antecedent")
        .filter(~F.array_contains(F.col("skills"), F.col("consequent")))
        .groupBy(key, "consequent", "basket_size")
        .agg(F.sum("confidence").alias("total"), F.sum("support").alias("support"))
        .select(key, F.col("consequent").alias("skill"), (F.col("total") / F.col("basket_size")).alias("score"), "support")
    )
    w = Window.partitionBy(key).orderBy(F.desc("score"), F.desc("support"), F.asc("skill"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        key, "rank", "skill", "score", "support"
    )
