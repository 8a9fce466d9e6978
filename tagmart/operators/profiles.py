"""Matching every skill profile against every posting at once.

The best postings are met only through skills that a posting needs to be among them, the rarest of a profile. The
profile side is broadcast only after its size in bytes is checked against a limit, and joined with a shuffle otherwise.
Top-n lists per profile use ``row_number() <= n``, which Spark plans as a group limit on both sides of the shuffle, so
only each task's best leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagmart.functions.parsing import pct
from tagmart.functions.tags import clean_profile
from tagmart.sources.tables import stored

# Largest size of the profiles' skills, in bytes, that is broadcast to every task.
BROADCAST_BYTES = 64 << 20
#: One posting in so many is compared first, to learn how many tags the best ones share at least.
SAMPLE = 32
#: Postings and profiles that one task compares at a time when it counts matches.
PART_POSTINGS, SHARE_PROFILES = 20_000, 20_000
NO_COUNTS = pa.table({"profile_id": pa.array([], pa.int64()), "matched": pa.array([], pa.int64()), "best": pa.array([], pa.int32())})


def _maybe_broadcast(skills: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    size = skills.agg(F.sum(F.octet_length(F.concat_ws("", "owned")) + 16 * F.size("owned") + 64)).first()[0] or 0
    return F.broadcast(skills) if size <= limit else skills


def top_per_group(df: DataFrame, group: str, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= n)


def _rarest_first(asked: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each profile row (``row``, ``profile_id``) with those of its skills that postings ask for, the rarest first (``owned``)."""
    counts = asked.select(F.explode("asked").alias("tag")).groupBy("tag").agg(F.count("*").alias("n"))
    rows = stored(profiles.select("profile_id", clean_profile(F.col("skills")).alias("owned"), F.monotonically_increasing_id().alias("row")))
    skills = rows.select("row", "profile_id", F.explode("owned").alias("tag")).join(counts, "tag")
    lists = skills.groupBy("row", "profile_id").agg(F.array_sort(F.collect_list(F.struct("n", "tag"))).alias("own"))
    return lists.select("row", "profile_id", F.col("own.tag").alias("owned"))


def _matches_from(asked: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every profile row with each posting that shares at least ``least`` tags with it, and their ``match_count``.

    Such a posting has one of the profile's skills even without the ``least - 1`` commonest, so it is met through the others.
    """
    needed = F.slice("owned", F.lit(1), F.greatest(F.size("owned") - F.col("least") + 1, F.lit(0)))
    shared = F.array_intersect("owned", "asked")
    met = asked.select("*", F.explode("asked").alias("tag")).join(_maybe_broadcast(profiles.select("*", F.explode(needed).alias("tag"))), "tag")
    once = met.where((F.get(shared, 0) == F.col("tag")) & (F.size(shared) >= F.col("least")))
    return once.select("row", "profile_id", "id", "tag_count", F.size(shared).cast("int").alias("match_count"))


def best_matches(postings: DataFrame, profiles: DataFrame, n: int = 10) -> DataFrame:
    """For every profile, the ``n`` postings (non-null id, at least one match) with the highest match count, then
    coverage, then id.

    The ``n``-th best match count among one posting in ``SAMPLE`` is what a profile's best postings reach at least, so only
    those that can reach it are compared with the profile.
    """
    asked = stored(postings.where("id IS NOT NULL").select("id", F.size("tags").alias("tag_count"), F.array_distinct("tags").alias("asked")))
    owned = stored(_rarest_first(asked, profiles))
    some = _matches_from(asked.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0), owned.withColumn("least", F.lit(1)))
    bounds = top_per_group(some, "row", [F.desc("match_count")], n).where(F.col("rank") == n).select("row", F.col("match_count").alias("least"))
    bounded = stored(owned.join(bounds, "row", "left").withColumn("least", F.coalesce("least", F.lit(1))))
    matches = _matches_from(asked, bounded).withColumn("job_skill_coverage", pct(F.col("match_count"), F.col("tag_count")))
    order = [F.desc("match_count"), F.desc("job_skill_coverage"), F.asc("id")]
    top = top_per_group(matches, "profile_id", order, n)
    return top.select("profile_id", "rank", F.col("id").alias("job_id"), "match_count", "job_skill_coverage")


def _count_matches(postings: pa.Table, profiles: pa.Table) -> pa.Table:
    """Per profile, the distinct non-null ids with a shared tag and the most tags that a posting shares with it.

    The postings of each tag are listed once; a profile then only counts how often each posting is in its tags' lists.
    """
    asked, owned = postings["asked"].combine_chunks(), profiles["owned"].combine_chunks()
    skills = pc.unique(owned.flatten())
    codes = pc.fill_null(pc.index_in(asked.flatten(), skills), len(skills)).to_numpy(zero_copy_only=False)
    by_code = np.argsort(codes, kind="stable")
    rows = pc.list_parent_indices(asked).to_numpy()[by_code]
    lists = np.split(rows, np.searchsorted(codes[by_code], np.arange(1, len(skills) + 1)))
    ids = postings["id"].combine_chunks().dictionary_encode()
    id_codes = pc.fill_null(ids.indices, len(ids.dictionary)).to_numpy(zero_copy_only=False)
    own_codes, ends = pc.index_in(owned.flatten(), skills).to_numpy(), np.cumsum(pc.list_value_length(owned).to_numpy())
    matched, best = [], []
    for own in np.split(own_codes, ends[:-1]):
        shared = np.bincount(np.concatenate([rows[:0], *(lists[c] for c in own)]), minlength=len(asked))
        met = np.bincount(id_codes[shared > 0], minlength=len(ids.dictionary) + 1)
        matched.append(np.count_nonzero(met[:-1]))
        best.append(shared.max())
    return pa.table({"profile_id": profiles["profile_id"], "matched": pa.array(matched, pa.int64()), "best": pa.array(best, pa.int32())})


def coverage_summary(postings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per profile: its size, the distinct non-null ids it matches and its best match count (0 when none).

    Postings are dealt into parts by id, and every part meets the profiles a share at a time. Only counts leave a part,
    where a row per matching pair would be as many rows as postings times profiles.
    """
    asked = postings.select("id", F.array_distinct("tags").alias("asked")).distinct()
    owned = profiles.select("profile_id", clean_profile(F.col("skills")).alias("owned")).distinct()
    parts, shares = postings.count() // PART_POSTINGS + 1, profiles.count() // SHARE_PROFILES + 1
    part = F.pmod(F.when(F.col("id").isNull(), F.xxhash64("asked")).otherwise(F.xxhash64("id")), F.lit(parts).cast("long"))
    share = F.pmod(F.xxhash64("profile_id"), F.lit(shares).cast("long"))
    left = asked.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"))
    right = owned.where("size(owned) > 0").select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), share.alias("share"))

    def count(postings: pa.Table, profiles: pa.Table) -> pa.Table:
        return _count_matches(postings, profiles) if len(postings) and len(profiles) else NO_COUNTS

    kind = profiles.schema["profile_id"].dataType.simpleString()
    counts = left.groupBy("part", "share").cogroup(right.groupBy("part", "share")).applyInArrow(count, f"profile_id {kind}, matched long, best int")
    per_profile = counts.groupBy("profile_id").agg(F.sum("matched").alias("matched_jobs"), F.max("best").alias("best_match_count"))
    sizes = profiles.select("profile_id", F.size(clean_profile(F.col("skills"))).cast("int").alias("profile_size"))
    return sizes.join(per_profile, "profile_id", "left").select(
        "profile_id",
        "profile_size",
        F.coalesce("matched_jobs", F.lit(0)).cast("bigint").alias("matched_jobs"),
        F.coalesce("best_match_count", F.lit(0)).cast("int").alias("best_match_count"),
    )


def gaps_per_profile(tag_jobs: DataFrame, profiles: DataFrame, n: int = 10) -> DataFrame:
    """For every profile, the ``n`` tags outside it with the most postings (ties by tag).

    ``tag_jobs`` holds (``missing_skill``, ``job_count``) for every non-blank tag. A profile's top ``n`` gaps lie
    among the overall top ``n + k`` tags, where ``k`` is the size of the largest profile, so only that bounded head of
    the ranking is shared with the profiles, as one array per profile row.
    """
    cleaned = profiles.select("profile_id", clean_profile(F.col("skills")).alias("skills"))
    head_size = n + (cleaned.agg(F.max(F.size("skills"))).first()[0] or 0)
    order = [F.desc("job_count"), F.asc("missing_skill")]
    head = tag_jobs.orderBy(*order).limit(head_size)
    head_array = head.agg(F.collect_list(F.struct("job_count", "missing_skill")).alias("h")).scalar()
    candidates = cleaned.withColumn("_head", head_array).select(
        "profile_id", "skills", F.explode("_head").alias("c")
    ).filter(~F.array_contains(F.col("skills"), F.col("c.missing_skill")))
    flat = candidates.select("profile_id", F.col("c.missing_skill").alias("missing_skill"), F.col("c.job_count").alias("job_count"))
    top = top_per_group(flat, "profile_id", order, n)
    return top.select("profile_id", "rank", "missing_skill", "job_count")
