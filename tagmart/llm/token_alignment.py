"""How two tokenizers cut the same texts: aligned token groups, and scores for the pairs of tokens that meet.

Two tokens are linked where their bytes overlap. For every pair of token ids an inverted index keeps compressed bitmaps
of the documents that link it. A document that links a pair n times stands in the planes of n's binary digits. A bitmap
keeps only its bytes that aren't zero, with their places. The planes merged with OR and popcounted give a pair's documents,
and each plane's popcount times its digit gives its links. Once the pairs are scored over the whole corpus, the same
bitmaps lead back to the documents and sum the scores there.

Documents are dealt into blocks with bitmaps of their own, so no pair's documents are ever held together.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagmart.llm.work import stored_compressed

#: Bits for a document's slot in its block, and for a block's number within a task.
SLOT_BITS, BLOCK_BITS = 19, 16
#: Pairs of document and tokens after which a block ends; texts and new units handled together.
BLOCK_PAIRS, GROUP, TOGETHER = 1 << 22, 64, 4_000
#: Bytes that a worker remembers of aligned units, and what a unit takes besides its own data.
MEMORY, ENTRY = 192 << 20, 400
#: Scored pairs that are sent to every task; with more, bitmaps are shuffled to their scores.
FEW_PAIRS = 1_000_000

#: Neither tokenizer has a token that goes on from another character into a space or line break.
UNIT = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
CROSSES = re.compile(r"[^\s▁][▁ \n]")
#: White space in front of the first unit of a few encoded together, so that each starts like inside a text.
START = " a"


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Aligns texts as a byte-level tokenizer (JSON text) and a sentencepiece model (bytes) cut them, both after a space.

    Texts fall into units that no token crosses. Each different unit is encoded and aligned once.
    """

    def __init__(self, first: str, second: bytes, memory: int = MEMORY):
        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        alphabet = byte_level_alphabet()
        names = [self.first.id_to_token(i) for i in range(self.first.get_vocab_size())]
        self.bytes_a = [bytes(alphabet.get(c, 0) for c in name) for name in names]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(map(CROSSES.search, pieces)):
            raise ValueError("the second tokenizer has tokens that go on into white space")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in own]) for own in (self.bytes_a, self.bytes_b))
        self.memory, self.held = memory, 0
        self.units: dict[str, tuple[str, bytes, bytes] | None] = {}

    def _align(self, units: list[str]) -> list[tuple[str, bytes, bytes] | None]:
        """Per unit its groups, its numbers of tokens and groups, and its linked pairs; None where bytes get lost."""
        joined = START + "".join(units)
        ids_a = self.first.encode_batch_fast([joined], add_special_tokens=False)[0].ids
        ids_b = self.second.encode(joined[1:])
        if not joined.encode() == b"".join(map(self.bytes_a.__getitem__, ids_a)) == b"".join(map(self.bytes_b.__getitem__, ids_b)):
            half = len(units) // 2
            return [*self._align(units[:half]), *self._align(units[half:])] if half else [None]
        a, b = np.array(ids_a), np.array(ids_b)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        # Between two neighbouring token ends, whichever tokenizer they belong to, exactly one pair of tokens overlaps.
        ends = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        pairs = a[at_a] * len(self.bytes_b) + b[at_b]
        group_ends = ends[(ends_a[at_a] == ends) & (ends_b[at_b] == ends)]
        group_a, group_b = np.searchsorted(group_ends, ends_a), np.searchsorted(group_ends, ends_b)
        last_a, last_b = ((np.diff(group, append=-1) != 0).tolist() for group in (group_a, group_b))
        marks = [",|"[last] for last in last_a] + [",;"[last] for last in last_b]
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable").tolist()
        texts = [f"{i}{mark}" for i, mark in zip([*ids_a, *ids_b], marks)]
        texts = [texts[i] for i in order]

        bounds = np.cumsum([len(START), *(len(u) if u.isascii() else len(u.encode()) for u in units)])
        own_a, own_b, own_groups, own_pairs = (np.searchsorted(e, bounds, "right") for e in (ends_a, ends_b, group_ends, ends))
        numbers = np.diff(np.stack([own_a, own_b, own_groups], axis=1), axis=0).astype(np.int32)
        places, cuts = (own_a + own_b).tolist(), own_pairs.tolist()
        return [
            ("".join(texts[places[k] : places[k + 1]])[:-1], numbers[k].tobytes(), pairs[cuts[k] : cuts[k + 1]].tobytes())
            for k in range(len(units))
        ]

    def align(self, texts: list[str]) -> tuple[list[str], np.ndarray, list[np.ndarray]]:
        """Per text: its groups as ``a1,a2|b1;a3|b2``, its numbers of first and second tokens and of groups, and the code
        of every linked pair (first id times the second vocabulary's size plus second id).

        A text that a tokenizer doesn't give back byte by byte has no groups, like an empty one.
        """
        if self.held > self.memory:
            self.units, self.held = {}, 0
        split = [UNIT.findall(f" {t}") if t else [] for t in texts]
        new = list(set().union(*split).difference(self.units))
        # White space at the end of a text would run on into the next unit.
        alone = [[u] for u in new if u[-1].isspace()]
        inner = [u for u in new if not u[-1].isspace()]
        for some in [*(inner[k : k + TOGETHER] for k in range(0, len(inner), TOGETHER)), *alone]:
            found = self._align(some)
            self.units.update(zip(some, found))
            self.held += sum(ENTRY + len(u) + (len(f[0]) + len(f[2]) if f else 0) for u, f in zip(some, found))
        groups, numbers, pairs = [], np.zeros((len(texts), 3), np.int64), []
        for row, own in enumerate(split):
            found = [self.units[u] for u in own]
            if None in found or not found:
                found = [("", b"", b"")]
            names, counts, links = zip(*found)
            groups.append(";".join(names))
            numbers[row] = np.frombuffer(b"".join(counts), np.int32).reshape(-1, 3).sum(axis=0)
            pairs.append(np.frombuffer(b"".join(links), np.int64))
        return groups, numbers, pairs


@lru_cache(maxsize=1)
def _aligner(first: str, second: bytes) -> Aligner:
    return Aligner(first, second)


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary values cut out of one array at ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def pair_bitmaps(keys: np.ndarray, times: np.ndarray) -> dict[str, pa.Array]:
    """One row per pair from different keys (pair code and slot) and how often each is linked.

    ``places``, ``planes`` and ``bits`` hold the bitmap bytes that aren't zero.
    """
    found = []
    for plane in range(int(times.max()).bit_length()):
        own = np.sort(keys[times >> plane & 1 == 1])
        byte = own >> 3
        first = np.flatnonzero(np.diff(byte, prepend=-1))
        bits = np.bitwise_or.reduceat(np.left_shift(1, own & 7).astype(np.uint8), first)
        found.append((byte[first], np.full(len(first), plane, np.uint8), bits))
    byte, planes, bits = (np.concatenate(c) for c in zip(*found))
    order = np.argsort(byte, kind="stable")
    byte, planes, bits = byte[order], planes[order], bits[order]

    merged_first = np.flatnonzero(np.diff(byte, prepend=-1))
    merged = np.bitwise_count(np.bitwise_or.reduceat(bits, merged_first)).astype(np.int64)
    merged_pair, pair = byte[merged_first] >> SLOT_BITS - 3, byte >> SLOT_BITS - 3
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    bounds = np.append(first, len(pair))
    return {
        "pair": pa.array(pair[first]),
        "documents": pa.array(np.add.reduceat(merged, np.flatnonzero(np.diff(merged_pair, prepend=-1)))),
        "links": pa.array(np.add.reduceat(np.bitwise_count(bits).astype(np.int64) << planes, first)),
        "places": _binary((byte & (1 << SLOT_BITS - 3) - 1).astype(np.uint16), bounds),
        "planes": _binary(planes, bounds),
        "bits": _binary(bits, bounds),
    }


PAIR_FIELDS = "block long, pair long, documents long, links long, places binary, planes binary, bits binary"
TEXT_FIELDS = "row long, n_a long, n_b long, n_groups long, n_links long, groups string"


def index_pairs(
    docs: DataFrame, first: str, second: bytes, doc_id: str = "doc_id", text: str = "text", keep: Callable[[Column], Column] = lambda groups: groups
) -> DataFrame:
    """Aligned texts and the bitmaps of their pairs, stored together: rows with a ``row`` number are texts, the others pairs.

    ``keep`` says what is stored of a text's groups, which are several times as long as the text.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, slot, held, size = _aligner(first, second), None, 0, [], 0

        def full(columns: dict[str, pa.Array]) -> pa.RecordBatch:
            rows = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(rows, f.type)) for f in schema], schema=schema)

        def bitmaps() -> pa.RecordBatch:
            keys, times = (np.concatenate(c) for c in zip(*held))
            own = pair_bitmaps(keys, times)
            return full(own | {"block": pa.array(np.full(len(own["pair"]), block))})

        for batch in batches:
            block = batch.column(2)[0].as_py() << BLOCK_BITS if block is None else block
            for k in range(0, batch.num_rows, GROUP):
                texts = [t or "" for t in batch.column(1).slice(k, GROUP).to_pylist()]
                if size > BLOCK_PAIRS or slot + len(texts) > 1 << SLOT_BITS:
                    if held:
                        yield bitmaps()
                    block, slot, held, size = block + 1, 0, [], 0
                groups, numbers, pairs = aligner.align(texts)
                slots = np.arange(slot, slot + len(texts))
                linked = np.array([len(p) for p in pairs])
                columns = dict(zip(["n_a", "n_b", "n_groups"], map(pa.array, numbers.T.copy())))
                yield full(columns | {"doc_id": batch.column(0).slice(k, GROUP), "row": pa.array(block << SLOT_BITS | slots), "n_links": pa.array(linked), "groups": pa.array(groups)})
                if linked.any():
                    held.append(np.unique(np.concatenate(pairs) << SLOT_BITS | np.repeat(slots, linked), return_counts=True))
                    size += len(held[-1][0])
                slot += len(texts)
        if held:
            yield bitmaps()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.spark_partition_id().cast("long").alias("part"))
    kind = rows.schema["doc_id"].dataType
    fields = f"doc_id {kind.simpleString()}, {TEXT_FIELDS}, {PAIR_FIELDS}"
    schema = _arrow_schema(docs.sparkSession, fields)
    return stored_compressed(rows.mapInArrow(index, fields).withColumn("groups", keep(F.col("groups"))), "token-pairs")


def _arrow_schema(spark, fields: str) -> pa.Schema:
    return spark.createDataFrame([], fields).toArrow().schema


def score_pairs(index: DataFrame, second_size: int) -> DataFrame:
    """Every linked pair of :func:`index_pairs`: its code, both token ids, documents and links over the whole corpus, and
    ``best``, whether no other first token is linked more often to the second one."""
    totals = index.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    ids = totals.select("pair", F.expr(f"pair div {second_size}").alias("token_a"), (F.col("pair") % second_size).alias("token_b"), "documents", "links")
    return ids.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("token_b")))


def _add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the postings of scored bitmaps: per document the links of best pairs and the links' scores."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        block, score, best = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
        places, planes, bits = (batch.column(k) for k in range(3, 6))
        plane, byte = (np.frombuffer(b"".join(c.to_pylist()), np.uint8) for c in (planes, bits))
        place = np.frombuffer(b"".join(places.to_pylist()), np.uint16).astype(np.int64)
        pair = np.repeat(np.arange(batch.num_rows), [len(b) for b in bits.to_pylist()])
        at, bit = np.nonzero(np.unpackbits(byte[:, None], axis=1, bitorder="little"))
        slot, times, pair = place[at] << 3 | bit, np.left_shift(1, plane[at].astype(np.int64)), pair[at]
        for own in np.unique(block):
            here = block[pair] == own
            total = sums.setdefault(int(own), np.zeros((2, 0), np.int64))
            size = int(slot[here].max()) + 1
            if size > total.shape[1]:
                total = sums[int(own)] = np.pad(total, ((0, 0), (0, size - total.shape[1])))
            np.add.at(total[0], slot[here], times[here] * best[pair[here]])
            np.add.at(total[1], slot[here], times[here] * score[pair[here]])
    for own, total in sums.items():
        used = np.flatnonzero(total[1])
        columns = [own << SLOT_BITS | used, total[0, used], total[1, used]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "n_best", "count_sum"])


def align_documents(
    docs: DataFrame, first: str, second: bytes, doc_id: str = "doc_id", text: str = "text", keep: Callable[[Column], Column] = lambda groups: groups
) -> DataFrame:
    """Every document's tokens, groups and links, with ``n_best`` (links of a pair that is its second token's most
    frequent) and ``count_sum`` (the links' pairs' own links over the whole corpus, summed).

    ``groups`` lists the ids as ``a1,a2|b1;a3|b2``. Null and empty texts, and texts whose tokens don't give the bytes back,
    have zeros and no groups. Repeated rows and rows without an id count like any other.
    """
    index = index_pairs(docs, first, second, doc_id, text, keep)
    second_size = sentencepiece.SentencePieceProcessor(model_proto=second).get_piece_size()
    scores = stored_compressed(score_pairs(index, second_size).select("pair", F.col("links").alias("score"), "best"), "pair-scores")
    bitmaps = index.where("pair IS NOT NULL").select("pair", "block", "places", "planes", "bits")
    if scores.count() <= FEW_PAIRS:
        scored = bitmaps.join(F.broadcast(scores), "pair")
    else:
        scored = bitmaps.join(scores, "pair").repartition("block")
    sums = (
        scored.select("block", "score", "best", "places", "planes", "bits").mapInArrow(_add_scores, "row long, n_best long, count_sum long")
        .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )
    texts = index.where("row IS NOT NULL").select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")
    zero = F.lit(0).cast("long")
    return texts.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups"
    )
