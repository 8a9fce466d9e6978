"""Packing tokenised documents into as few fixed-size training sequences as possible.

Pieces of the same length are interchangeable, so the packing is planned on the number of pieces of each length, a table
with one row per length at most however large the corpus is. The plan says which lengths share a sequence and how often
that filling is used. Every piece then finds its place by its length and its number among the pieces of that length.

The plan is a search by bin completion: the longest piece left opens a sequence, and the other fillings branch on what
completes it. A filling that another one dominates is skipped: one with room for one more piece, or in which a longer
piece could replace one. A branch ends once its waste shows that it can't beat the best packing known. The first
packing known takes the best fit at every step.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagmart.llm.word_tokens import word_coder
from tagmart.llm.work import stored_compressed

CAPACITY = 4096
#: Fillings that are looked at for one sequence, and in the whole search after the first packing. Both only limit how
#: long a better packing is sought: every piece is packed anyway.
FILLINGS, STEPS = 200, 20_000
#: More than the pieces of one length that a corpus can have, so that length and number fit in one 64-bit key.
SPAN = 1 << 48
#: Texts encoded together.
GROUP = 64

Filling = tuple[tuple[int, int], ...]


def least_sequences(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing can go below.

    For every threshold up to half the capacity: pieces longer than the rest need a sequence each and take nothing of
    the threshold's length or more, those over half need one each, and the others fill what is left.
    """
    total = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        total[length] += n
    number = np.concatenate([[0], np.cumsum(total)])  # pieces shorter than an index
    amount = np.concatenate([[0], np.cumsum(total * np.arange(capacity + 1))])
    half = capacity // 2
    low = np.arange(half + 1)
    alone = number[-1] - number[capacity - low + 1]
    big = number[capacity - low + 1] - number[half + 1]
    room = big * capacity - (amount[capacity - low + 1] - amount[half + 1])
    middle = amount[half + 1] - amount[low]
    return int((alone + big + np.maximum(0, -((room - middle) // capacity))).max()) if counts else 0


def fillings(lengths: list[int], left: dict[int, int], room: int) -> Iterator[tuple[int, Filling]]:
    """Ways to fill ``room`` with pieces of the ascending ``lengths``, with their waste, the longest pieces first."""
    at = bisect_right(lengths, room) - 1
    while at >= 0 and not left[lengths[at]]:
        at -= 1
    if at < 0:
        yield room, ()
        return
    length = lengths[at]
    for n in range(min(left[length], room // length), -1, -1):
        for waste, rest in fillings(lengths[:at], left, room - n * length):
            yield waste, ((length, n), *rest) if n else rest


def is_dominated(lengths: list[int], left: dict[int, int], waste: int, filling: Filling) -> bool:
    """Whether one more piece fits in the waste, or a longer piece than one of the filling's."""
    used = dict(filling)
    longer = (n for taken in (0, *used) for n in lengths[bisect_right(lengths, taken) : bisect_right(lengths, taken + waste)])
    return any(left[n] > used.get(n, 0) for n in longer)


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY, steps: int = STEPS) -> list[tuple[int, Filling]]:
    """How often to use which filling, so that all pieces are packed: ``(times, ((length, pieces), ...))``."""
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError("piece lengths must be from 1 to the capacity")
    goal = least_sequences(counts, capacity)
    amount = sum(length * n for length, n in counts.items())
    best: list[tuple[int, Filling]] = []
    fewest, seen = None, 0

    def choices(left: dict[int, int], wasted: int) -> list[tuple[int, int, Filling]]:
        lengths = sorted(n for n, c in left.items() if c)
        first = lengths[-1]
        left[first] -= 1
        most = capacity if fewest is None else (fewest - 1) * capacity - amount - wasted
        found = []
        for number, (waste, filling) in enumerate(islice(fillings(lengths, left, capacity - first), FILLINGS)):
            if waste <= most and not is_dominated(lengths, left, waste, filling):
                found.append((waste, number, filling))
            if not waste:
                break
        left[first] += 1
        branches = []
        for waste, _, filling in sorted(found):
            whole = Counter({first: 1})
            whole.update(dict(filling))
            use = tuple(sorted(whole.items(), reverse=True))
            often = min(left[n] // c for n, c in use)
            branches += [(waste, t, use) for t in ((often, 1) if often > 1 else (1,))]
        return branches

    # Depth first, without recursion: a plan may have thousands of steps.
    left, done, used, wasted = dict(counts), [], 0, 0
    open_steps = [iter(choices(left, 0))] if counts else []
    while open_steps:
        step = next(open_steps[-1], None)
        if step is None:
            open_steps.pop()
            if done:
                waste, times, use = done.pop()
                for n, c in use:
                    left[n] += times * c
                used, wasted = used - times, wasted - times * waste
            continue
        waste, times, use = step
        seen += 1
        if fewest is not None:
            if seen > steps:
                break
            if wasted + times * waste > (fewest - 1) * capacity - amount:
                continue
        for n, c in use:
            left[n] -= times * c
        done.append(step)
        used, wasted = used + times, wasted + times * waste
        if any(left.values()):
            open_steps.append(iter(choices(left, wasted)))
            continue
        if fewest is None or used < fewest:
            fewest, best, seen = used, [(t, u) for _, t, u in done], 0
            if fewest <= goal:
                break
        done.pop()
        for n, c in use:
            left[n] += times * c
        used, wasted = used - times, wasted - times * waste
    return best


def lay_out(plan: list[tuple[int, Filling]]) -> np.ndarray:
    """Where the pieces of each length go: columns length, first number, pieces a sequence, first sequence and offset.

    Numbers from the first one on fill the sequences in turn. Rows are in order of length and number.
    """
    rows, taken, sequence = [], Counter(), 0
    for times, filling in plan:
        offset = 0
        for length, n in filling:
            rows.append((length, taken[length], n, sequence, offset))
            taken[length] += times * n
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's tokens with ``end_id`` after them, in pieces of ``capacity`` tokens and a shorter last one.

    One row per piece: ``doc_id``, ``piece`` and ``start`` from 0, ``length``, ``ids_crc32`` over its little-endian 32-bit
    ids, and ``part`` and ``number``, the task that made it and its number there among the pieces of its length.
    ``tokenizer`` is the content of a tokenizer's JSON file.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end, seen = word_coder(tokenizer), np.int32(end_id).tobytes(), Counter()
        for batch in batches:
            rows = []
            for k in range(0, batch.num_rows, GROUP):
                texts = [t or "" for t in batch.column(1).slice(k, GROUP).to_pylist()]
                for row, ids in enumerate(coder.encode(texts), k):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        length = len(own) // 4
                        rows.append((row, piece, at // 4, length, zlib.crc32(own), seen[length]))
                        seen[length] += 1
            columns = np.array(rows, np.int64).reshape(-1, 6).T.copy()
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "number", "part"]
            kept = [batch.column(0).take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])]
            yield pa.RecordBatch.from_arrays([*kept, batch.column(2).take(pa.array(columns[0]))], names=names)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.spark_partition_id().alias("part"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, number long, part int")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of :func:`cut_pieces` with each piece's ``sequence_id`` and ``offset`` in it.

    Null and empty texts are the end token alone. Repeated rows and rows without an id are packed like any other. An empty
    table gives no rows. What the driver receives is one count per piece length.
    """
    pieces = stored_compressed(cut_pieces(docs, tokenizer, end_id, capacity, doc_id, text), "pieces")
    parts = stored_compressed(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-lengths")
    counts = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = lay_out(plan_packing(counts, capacity))

    # Earlier tasks' pieces of the same length come first.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        length, first, each, sequence, offset = places.T
        for lengths, numbers in batches:
            own, number = lengths.to_numpy(), numbers.to_numpy()
            # Rows are sorted by length and first number, so both searches narrow down to one row.
            row = np.searchsorted(length * SPAN + first, own * SPAN + number, "right") - 1
            turn, slot = np.divmod(number - first[row], each[row])
            yield pa.StructArray.from_arrays([pa.array(sequence[row] + turn), pa.array(offset[row] + slot * own)], ["sequence_id", "offset"])

    placed = pieces.join(before, ["part", "length"]).withColumn(
        "place", F.arrow_udf(place, "sequence_id long, offset long")(F.col("length"), F.col("number") + F.col("before"))
    )
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
