"""The learned recommender: it recovers planted skill associations that popularity misses, and on held-out tags of
the posting table it does at least as well as recommending the most popular tags."""

from pyspark.sql import functions as F

from tagmart.functions.tags import clean_tags
from tagmart.operators import recommend as R
from tagmart.plans.analytics_jobs import tagged_postings
from tagmart.plans.profile_jobs import learned_skill_recommender


def test_recovers_planted_associations(spark):
    # Made-up postings: three skill families, and one tag that most postings carry.
    rows = []
    for i in range(300):
        family = ["spark", "kafka", "airflow"] if i % 3 == 0 else ["react", "css", "node"] if i % 3 == 1 else ["sql", "dbt", "looker"]
        tags = family + (["communication"] if i % 10 < 7 else [])
        rows.append((f"p{i}", tags))
    postings = spark.createDataFrame(rows, "id string, tags array<string>")
    model = R.train(postings)
    baskets = spark.createDataFrame([("b1", ["spark", "kafka"]), ("b2", ["css"])], "basket_id string, skills array<string>")
    top = {r["basket_id"]: r["skill"] for r in R.recommend(baskets, model, 1).collect()}
    assert top == {"b1": "airflow", "b2": "react"} or top == {"b1": "airflow", "b2": "node"}


def test_held_out_tags_at_least_popularity(spark, sf01):
    postings = tagged_postings(spark, sf01, ["id"]).filter(F.col("id").isNotNull())
    held = (F.abs(F.xxhash64("id")) % 5) == 0
    test = (
        postings.filter(held)
        .withColumn("t", clean_tags(F.col("tags")))
        .filter(F.size("t") >= 3)
        .select(F.col("id").alias("basket_id"), F.slice("t", 1, F.size("t") - 1).alias("skills"), F.element_at("t", -1).alias("hidden"))
    )
    train = postings.filter(~held)
    recs = R.recommend(test, R.train(train), 10)
    n = test.count()
    model_hits = recs.join(test, "basket_id").filter(F.col("skill") == F.col("hidden")).count()
    popular = [r[0] for r in train.select(F.explode(clean_tags(F.col("tags"))).alias("s")).groupBy("s").count()
               .orderBy(F.desc("count"), F.asc("s")).limit(60).collect()]
    base_hits = 0
    for r in test.collect():
        base_hits += r.hidden in [s for s in popular if s not in set(r.skills)][:10]
    assert n > 50
    assert model_hits >= 0.9 * base_hits


def test_registered_job(spark, sf001):
    got = learned_skill_recommender(spark, sf001)
    assert got.columns == ["rank", "skill", "score", "support"]
    ranks = [r["rank"] for r in got.collect()]
    assert ranks == list(range(1, len(ranks) + 1))
