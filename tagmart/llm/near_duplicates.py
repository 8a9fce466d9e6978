"""Near-duplicate documents by SimHash.

A document's fingerprint is the bitwise majority over the hashes of its word shingles. Two fingerprints are linked if
they differ in at most ``max_bits`` bits. Such bits touch at most ``max_bits`` of the eight bytes, so linked
fingerprints share at least ``8 - max_bits`` bytes at the same positions: the minimum number of matches that a
byte-position inverted index has to count. Lists of single bytes would each hold a 256th of the corpus, so the index
posts every fingerprint under each set of that many positions instead. Two fingerprints then meet in a list exactly
when their tally of shared positional bytes reaches the minimum, and only those pairs are verified by bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmart.operators.graph import connected_components
from tagmart.sources.tables import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Rows gathered before lists are compared, and members up to which a list is compared pair by pair.
CHUNK_ROWS = 1 << 18
SHORT_LIST = 16


def fingerprint_text(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as an unsigned number; zero for a null or a text without words.

    Words are runs of characters other than ASCII white space, A-Z lower-cased. Every shingle counts as often as it
    occurs; a text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(0, len(words) - shingle_words)].tolist()]
    ends = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    votes, n = np.zeros(64), len(starts)
    for k in range(0, n, CHUNK_ROWS):
        spans = zip(starts[k : k + CHUNK_ROWS], ends[k : k + CHUNK_ROWS])
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every document."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [fingerprint_text(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text)).alias("fingerprint"))


@lru_cache
def _flips(free: int, max_bits: int) -> np.ndarray:
    """Every way to change up to ``max_bits`` of the bits set in ``free``."""
    bits = [1 << b for b in range(64) if free >> b & 1]
    return np.array([sum(c) for n in range(1, max_bits + 1) for c in combinations(bits, n)], np.uint64)


def _connect(members: np.ndarray, free: int, max_bits: int) -> np.ndarray:
    """Links that connect a long list's members just as all close pairs would, one per member at most.

    Grows one component at a time. Neighbours are found among the members left, or by changing bits where that takes
    fewer steps, so the work stays in proportion to the list however dense it is.
    """
    left, links, flips = np.unique(members), [], _flips(free, max_bits)
    while len(left) > 1:
        root, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for member in front:
                if len(left) < 16 * len(flips):
                    near |= np.bitwise_count(left ^ member) <= max_bits
                else:
                    wanted = member ^ flips
                    at = np.minimum(np.searchsorted(left, wanted), len(left) - 1)
                    near[at[left[at] == wanted]] = True
            front, left = left[near], left[~near]
            links.append(np.stack([np.full(len(front), root), front], axis=1))
    return np.concatenate([np.empty((0, 2), np.uint64), *links])


def _compare(masks: np.ndarray, values: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links within each list of one sorted chunk; a list is a run of equal (mask, value)."""
    new = np.flatnonzero((masks[1:] != masks[:-1]) | (values[1:] != values[:-1])) + 1
    bounds = np.concatenate([[0], new, [len(masks)]])
    sizes = np.diff(bounds)
    run, long = np.repeat(np.arange(len(sizes)), sizes), np.repeat(sizes > SHORT_LIST, sizes)
    found = []
    for step in range(1, min(SHORT_LIST, int(sizes.max()))):
        first = np.flatnonzero((run[step:] == run[:-step]) & ~long[step:])
        pairs = np.stack([prints[first], prints[first + step]], axis=1)
        found.append(pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= max_bits])
    for k in np.flatnonzero(sizes > SHORT_LIST):
        found.append(_connect(prints[bounds[k] : bounds[k + 1]], int(~masks[bounds[k]]), max_bits))
    return np.concatenate([np.empty((0, 2), np.uint64), *found])


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints as all pairs within ``max_bits`` bits would.

    A list holds fingerprints that agree outside ``8 * max_bits`` bits, which bounds its members whatever the corpus
    holds; dense lists return connecting links instead of all their pairs.
    """
    if not 0 < max_bits < 8:
        raise ValueError("max_bits must be from 1 to 7")
    byte_sets = combinations([0xFF << 8 * b for b in range(8)], 8 - max_bits)
    masks = np.array([sum(c) for c in byte_sets], np.uint64).view(np.int64).tolist()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        rows = 0

        def links(block: np.ndarray) -> pa.RecordBatch:
            pairs = _compare(*block, max_bits).view(np.int64) if block.shape[1] else np.empty((0, 2), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            held.append(np.stack([c.to_numpy().view(np.uint64) for c in batch.columns]))
            rows += batch.num_rows
            if rows >= CHUNK_ROWS:
                block = np.concatenate(held, axis=1)
                inside = np.flatnonzero((block[:2] != block[:2, -1:]).any(axis=0))
                cut = int(inside[-1]) + 1 if len(inside) else 0  # the last list may go on in the next batch
                yield links(block[:, :cut])
                held, rows = [block[:, cut:]], 0
        if held:
            yield links(np.concatenate(held, axis=1))

    entries = (
        prints.select("fingerprint").distinct()
        .select("fingerprint", F.explode(F.lit(masks)).alias("mask"))
        .select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"), "fingerprint")
    )
    ordered = entries.repartition("mask", "value").sortWithinPartitions("mask", "value")
    return ordered.mapInArrow(compare, "a long, b long")


def group_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Every document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links.

    Documents without words have fingerprint zero and are linked like any other. Repeated rows repeat in the result;
    null ids keep their row and never name a component unless all of its ids are null.
    """
    prints = stored(fingerprints(docs, doc_id, text, shingle_words))
    roots = connected_components(link_fingerprints(prints, max_bits))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    rooted = first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """``docs`` with only the smallest id of every group of near duplicates.

    Rows that share an id count as one document and stay together; rows without an id stay.
    """
    groups = group_near_duplicates(docs, doc_id, text, **options)
    surplus = groups.where("doc_id != component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(surplus, doc_id, "left_anti").select(docs.columns)
