"""Finding benchmark passages inside training documents, small edits included.

A passage of n bytes with at most e edits keeps n - q + 1 - q * e of its q-grams (the q-gram lemma), and their matches
lie on neighbouring diagonals, a diagonal being position in the text minus position in the passage. So the q-grams
that text and passages share are counted in overlapping bands of diagonals, bands that reach the bound are retained, and
an alignment restricted to the band decides. Both sides are compared in lower case with white space as one space.

Items longer than ``PIECE`` bytes are also searched piece by piece, so a document that quotes part of one is found too: any
verbatim quote of ``PIECE + STEP`` bytes holds a whole piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
EDIT_SHARE = 0.1
PIECE, STEP = 100, 50
#: Items up to this long are searched whole as well, as their edits may gather where pieces overlap.
LONGEST = 2 * PIECE
#: Shorter items say too little to be evidence of a leak.
MIN_BYTES = 24
#: Benchmark text indexed at a time; a larger benchmark takes several passes over the documents.
BLOCK_BYTES = 8 << 20
#: Bytes of document text searched together, and the empty space between two documents, wider than any edit budget.
GROUP_BYTES = 1 << 21
GAP = bytes(64)
TABLE_BITS = 24


def normalise(text: str) -> bytes:
    return b" ".join(text.lower().encode().split())


def cut(item: bytes) -> list[bytes]:
    """Overlapping pieces that cover an item, and the item itself if it is short.

    Any ``LONGEST`` bytes from a multiple of ``PIECE`` on, and the last ones, are two pieces, one of which has at most half the edits.
    """
    last = len(item) - PIECE
    pieces = [item[s : s + PIECE] for s in sorted({*range(0, last, STEP), max(0, last - PIECE), last})] if last > 0 else []
    return [item, *pieces] if len(item) <= LONGEST else pieces


def grams(text: bytes) -> np.ndarray:
    """The q-gram at each byte, as a number."""
    return np.ndarray((max(0, len(text) - Q + 1),), "<u8", text, strides=(1,)) if len(text) >= Q else np.empty(0, "<u8")


def slots(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


def align(piece: bytes, text: bytes, first: int, width: int) -> tuple[int, int]:
    """The fewest edits that turn ``piece`` into a part of ``text``, and where that part ends.

    Only the ``width`` diagonals from ``first`` on are searched; bytes outside the text match nothing.
    """
    padded = np.full(len(piece) + width, 256, np.int16)
    lo, hi = max(0, first), min(len(text), first + len(padded))
    padded[lo - first : max(lo, hi) - first] = np.frombuffer(text[lo:hi], np.uint8)
    steps, row = np.arange(width), np.zeros(width, np.int64)
    for i, byte in enumerate(piece):
        best = row + (padded[i : i + width] != byte)
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        row = np.minimum.accumulate(best - steps) + steps
    end = int(row.argmin())
    return int(row[end]), first + end + len(piece)


@dataclass
class Index:
    """Where each q-gram occurs in a block of benchmark pieces."""

    pieces: list[bytes]
    owners: list[int]

    def __post_init__(self) -> None:
        sizes = np.array([len(p) for p in self.pieces])
        all_grams = np.concatenate([grams(p) for p in self.pieces])
        piece = np.repeat(np.arange(len(sizes)), sizes - Q + 1)
        offset = np.concatenate([np.arange(n - Q + 1) for n in sizes])
        order = np.argsort(all_grams, kind="stable")
        self.piece, self.offset = piece[order], offset[order]
        self.grams, self.first, self.count = np.unique(all_grams[order], return_index=True, return_counts=True)
        self.edits = (sizes * EDIT_SHARE).astype(np.int64)
        self.least = sizes - Q + 1 - Q * self.edits
        self.band = 2 * self.edits + 1

    def search(self, text: bytes, table: np.ndarray) -> list[tuple[int, int, int]]:
        """(piece, edits, end) for every piece found; at most one hit per piece and band."""
        values = grams(text)
        at = np.flatnonzero(table[slots(values)])
        known = np.minimum(np.searchsorted(self.grams, values[at]), len(self.grams) - 1)
        same = self.grams[known] == values[at]
        at, known = at[same], known[same]
        times = self.count[known]
        if not len(at):
            return []
        entry = np.repeat(self.first[known] - np.cumsum(times) + times, times) + np.arange(times.sum())
        piece = self.piece[entry]
        band = (np.repeat(at, times) - self.offset[entry] + LONGEST) // self.band[piece]
        key = piece * (1 << 32) + band
        order = np.argsort(key)
        offset = self.offset[entry][order]
        key, start = np.unique(key[order], return_index=True)
        # A band covers two strips of diagonals, so any run of diagonals as wide as a strip is inside one.
        end = np.append(start[1:], len(offset))
        end[:-1] = np.where(key[1:] == key[:-1] + 1, end[1:], end[:-1])
        piece, band = key >> 32, key & 0xFFFFFFFF
        found = []
        for k in np.flatnonzero(end - start >= self.least[piece]):
            p, edits = int(piece[k]), int(self.edits[piece[k]])
            if len(set(offset[start[k] : end[k]].tolist())) >= self.least[p]:
                first = int(band[k] * self.band[p]) - LONGEST - edits
                cost, stop = align(self.pieces[p], text, first, 2 * int(self.band[p]) + 2 * edits)
                if cost <= edits:
                    found.append((p, cost, stop))
        return found


def _search_block(docs: DataFrame, index: Index, items: list, schema: str) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, bool)
        table[slots(index.grams)] = True

        def hits(rows: list[int], texts: list[bytes]) -> Iterator[tuple[int, int, int, str]]:
            starts = np.cumsum([0, *(len(t) + len(GAP) for t in texts)])
            whole, best = GAP.join(texts), {}
            for piece, cost, end in index.search(whole, table):
                doc = int(np.searchsorted(starts, end - 1, "right")) - 1
                passage = whole[max(int(starts[doc]), end - len(index.pieces[piece])) : end].decode(errors="ignore")
                key = rows[doc], index.owners[piece]
                best[key] = min(best.get(key, (cost, passage)), (cost, passage))
            return ((*key, *value) for key, value in best.items())

        for batch in batches:
            found, rows, texts, size = [], [], [], 0
            for row, text in enumerate(batch.column(1).to_pylist()):
                if text:
                    rows.append(row)
                    texts.append(normalise(text))
                    size += len(texts[-1])
                if size >= GROUP_BYTES:
                    found += hits(rows, texts)
                    rows, texts, size = [], [], 0
            found += hits(rows, texts)
            row, item, cost, passage = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int32())), pa.array([items[i] for i in item], pa.string()),
                 pa.array(cost, pa.int32()), pa.array(passage, pa.string())],
                names=["doc_id", "item_id", "edits", "passage"],
            )

    return docs.mapInArrow(search, schema)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``edits`` and the ``passage``.

    ``edits`` is that of the item's best matching piece. Null texts and items shorter than ``MIN_BYTES`` match
    nothing; a repeated document row repeats its matches. An empty benchmark gives an empty result.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, item_id string, edits int, passage string"
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        pieces = [(p, k) for k, r in enumerate(rows) if len(n := normalise(r.text)) >= MIN_BYTES for p in cut(n)]
        if pieces:
            index = Index([p for p, _ in pieces], [k for _, k in pieces])
            found = found.unionByName(_search_block(texts, index, [None if r.item_id is None else str(r.item_id) for r in rows], schema))
    return found.withColumn("item_id", F.col("item_id").cast(benchmark.schema[item_id].dataType))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **columns: str) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; rows without an id stay."""
    leaks = find_leaks(docs, benchmark, doc_id, text, **columns).select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(leaks, doc_id, "left_anti").select(docs.columns)
