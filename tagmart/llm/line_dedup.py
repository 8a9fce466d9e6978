"""Removing lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are normalised (lower case, trimmed) and equal ones collapse to one. Each distinct line gets a SimHash in blocks.
Every block is voted on by its own share of the line's words, so a changed word alters two blocks at most and the
others agree bit for bit: by the pigeonhole principle, lines with few changed words have a block in common.

* Up to ``SHORT`` words: one block for all words, and one without each word that an edit may replace.
* Up to ``MIDDLE`` words: the words are dealt into three blocks, four times over.
* Longer lines: the words are dealt into eight blocks, or sixteen from ``HUGE`` words on.

Lines near a limit get the blocks of both sides. Of the lines that share a block, all are compared with the first. After
that, lines not connected to the first are compared with every line there that is not connected to them, so any two similar lines
that share a block end up connected, and a thousand variants of one line take a thousand comparisons and not half a
million. Two lines are similar if few letter edits lead from one to the other. The words they share mostly show that at once;
only if not, the edit distance is taken. Of every connected group only the first occurrence (by document, then line) stays.

Lines of fewer than ``min_words`` words are never removed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagmart.llm.work import join_few, stored_compressed
from tagmart.operators.graph import connected_components
from tagmart.sources.tables import stored

MIN_WORDS = 5
SIMILARITY = 0.8
#: Limits between the kinds of blocks, in different words; both kinds apply this close to a limit.
SHORT, MIDDLE, HUGE = 9, 24, 64
SLACK = 1.2
#: Dealt blocks with fewer words or letters say too little about a line: a few of the commonest words meet anywhere.
LEAST_VOTERS, LEAST_LETTERS = 3, 15
#: A long holds three vote counters of 21 bits; this has the lowest bit of each set. ``SUMS`` longs make 36 bits of a block.
COUNTER, COUNTERS = 21, 1 | 1 << 21 | 1 << 42
SUMS = 12
#: Words of a long line that are searched for shared ones at a time.
STRETCH = 256


def normalise(line: Column) -> Column:
    return F.trim(F.lower(line))


def _voters(plain: Column) -> Column:
    """The hash of every different word, with the word's length (255 at most) in the lowest eight bits."""
    hashed = F.transform(F.split(plain, " "), lambda w: F.shiftleft(F.xxhash64(w), 8).bitwiseOR(F.least(F.length(w), F.lit(255)).cast("long")))
    return F.array_distinct(hashed)


def _blocks_of_word() -> Column:
    """The numbers of the blocks that ``word``, the ``at``-th of ``n``, votes on."""
    n, lot = F.col("n"), F.shiftrightunsigned("word", 20).bitwiseAND(511)
    wide = lot * 512 + F.shiftrightunsigned("word", 41).bitwiseAND(511)
    thirds = [(F.floor(wide / 3**k) % 3 + 3 * k).cast("int") for k in range(4)]
    eighth, sixteenth = (lot % 8 + 20).cast("int"), (lot % 16 + 40).cast("int")
    without = F.array_remove("without", F.col("at") + 100)
    return (
        F.when(n > HUGE * SLACK, F.array(sixteenth)).when(n >= HUGE / SLACK, F.array(eighth, sixteenth))
        .when(n > MIDDLE * SLACK, F.array(eighth)).when(n >= MIDDLE / SLACK, F.array(eighth, *thirds))
        .when(n > SHORT * SLACK + 1, F.array(*thirds)).when(n >= SHORT, F.concat(F.array(*thirds), without)).otherwise(without)
    )


def _blocks_without() -> Column:
    """For a short line, block 100 + k for every word k that an edit may replace, and a last block that leaves out none."""
    n = F.size("words")
    small = F.filter(F.sequence(F.lit(0), n), lambda k: (k == n) | (F.get("words", k).bitwiseAND(255) <= F.col("size") * (1 - SIMILARITY)))
    return F.when(n <= SHORT * SLACK + 1, F.transform(small, lambda k: k + 100))


def block_keys(lines: DataFrame) -> DataFrame:
    """``key``, ``line`` and ``size`` for every SimHash block of the distinct lines (``line``, ``check``, ``plain``).

    A block's bit is set if more than half of its words have it set. The counters of all bits are summed side by side in
    a few longs. The number and length of the words are part of the key, which keeps chance meetings rare.
    Outer explodes take every array as it is; plain ones would build it a second time to test its size.
    """
    words = (
        lines.select("line", "check", F.length("plain").alias("size"), _voters(F.col("plain")).alias("words"))
        .select("line", "check", "size", F.size("words").alias("n"), _blocks_without().alias("without"), "words")
        .select("line", "check", "size", "n", "without", F.posexplode_outer("words").alias("at", "word"))
        .select("line", "check", "size", "word", F.explode_outer(_blocks_of_word()).alias("block")).where("block IS NOT NULL")
    )
    votes = [F.sum(F.shiftright("word", 8 + k).bitwiseAND(COUNTERS)).alias(f"s{k}") for k in range(SUMS)]
    counted = words.groupBy("line", "check", "size", "block").agg(
        F.count("*").alias("voters"), F.sum(F.col("word").bitwiseAND(255)).alias("letters"), *votes
    )
    # Adding this to a counter sets its highest bit exactly if it holds more than half of the votes.
    lift = (F.lit(2 ** (COUNTER - 1) - 1) - F.floor(F.col("voters") / 2)) * COUNTERS
    bits = F.lit(0).cast("long")
    for k in range(SUMS):
        bits = bits.bitwiseOR(F.shiftleft(F.shiftright(F.col(f"s{k}") + lift, COUNTER - 1).bitwiseAND(COUNTERS), k))
    kind = F.least("block", F.lit(100))
    return counted.where((F.col("block") >= 100) | ((F.col("voters") >= LEAST_VOTERS) & (F.col("letters") >= LEAST_LETTERS))).select(
        F.xxhash64(kind, "voters", "letters", bits).alias("key"), "line", "size"
    )


def shared_keys(lines: DataFrame) -> DataFrame:
    """``key``, ``line``, ``size`` and the key's first line (``lead``, ``lead_size``) for keys of more than one line."""
    run = Window.partitionBy("key").orderBy("line")
    return (
        lines.select("*", F.first("line").over(run).alias("lead"), F.first("size").over(run).alias("lead_size"), F.lead("line").over(run).alias("next"))
        .where("line != lead OR next IS NOT NULL").drop("next")
    )


def _near_size(a: str, b: str) -> Column:
    """Whether lines of these lengths can be similar at all."""
    return F.expr(f"abs({a} - {b}) <= {_budget(a, b)}")


def unconnected_pairs(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that share a key and do not have the same root, but for those with the key's first line."""
    named = (
        shared.join(roots.select(F.col("node").alias("line"), "root"), "line", "left")
        .join(roots.select(F.col("node").alias("lead"), F.col("root").alias("lead_root")), "lead", "left")
        .select("key", "line", "size", F.coalesce("root", "line").alias("root"), F.coalesce("lead_root", "lead").alias("lead_root"), "lead")
        .where("line != lead")
    )
    rest = named.where("root != lead_root").select("key", F.col("line").alias("other"), F.col("size").alias("other_size"), F.col("root").alias("other_root"))
    # Two lines that are both not connected to the first meet in one order only.
    once = (F.col("root") == F.col("lead_root")) | (F.col("line") < F.col("other"))
    return named.join(rest, "key").where((F.col("root") != F.col("other_root")) & once & _near_size("size", "other_size")).select(
        F.least("line", "other").alias("a"), F.greatest("line", "other").alias("b")
    ).distinct()


def _budget(a: str, b: str) -> str:
    """The edits allowed between lines of these lengths."""
    return f"cast(floor(greatest({a}, {b}) * {1 - SIMILARITY:.6f}) AS int)"


def shared_words(one: list[str], two: list[str]) -> list[tuple[int, int]]:
    """The places of a longest sequence of words that both lists hold in the same order.

    One whole number has a bit per word of the first list, so a word of the second is compared with all of them at once.
    """
    at: dict[str, int] = {}
    for k, word in enumerate(one):
        at[word] = at.get(word, 0) | 1 << k
    every = (1 << len(one)) - 1
    rows = [every]
    for word in two:
        same = rows[-1] & at.get(word, 0)
        rows.append((rows[-1] + same | rows[-1] - same) & every)
    found, x, y = [], len(one), len(two)
    while x and y:
        if rows[y] >> x - 1 & 1:
            x -= 1
            continue
        y -= 1
        if rows[y] >> x - 1 & 1:
            x -= 1
            found.append((x, y))
    return found[::-1]


def most_edits(a: str, b: str) -> int:
    """So many letter edits at most lead from one line to the other: shared words stay, and what lies between is replaced.

    Long lines are taken a stretch at a time, each from the last shared word on, so the time grows with their length only.
    """
    one, two, edits = a.split(" "), b.split(" "), 0
    i = j = 0
    while i < len(one) or j < len(two):
        ends = min(i + STRETCH, len(one)), min(j + STRETCH, len(two))
        places = [(i + x, j + y) for x, y in shared_words(one[i : ends[0]], two[j : ends[1]])]
        if not places or ends == (len(one), len(two)):
            places.append(ends)
        for x, y in places:
            edits += max(sum(map(len, one[i:x])) + x - i, sum(map(len, two[j:y])) + y - j)
            i, j = x + 1, y + 1
        if places[-1] == ends:
            i, j = ends
    return edits


def letter_edits(a: str, b: str) -> int:
    """The Levenshtein distance. Two whole numbers hold, with a bit per letter of ``a``, where the distance rises and falls."""
    at: dict[str, int] = {}
    for k, letter in enumerate(a):
        at[letter] = at.get(letter, 0) | 1 << k
    every, edits = (1 << len(a)) - 1, len(a)
    rises, falls = every, 0
    for letter in b:
        same = at.get(letter, 0)
        level = ((same & rises) + rises ^ rises) | same | falls
        more, fewer = falls | every & ~(level | rises), rises & level
        edits += (more >> len(a) - 1 & 1) - (fewer >> len(a) - 1 & 1) if a else 1
        more, fewer = more << 1 | 1, fewer << 1
        rises, falls = every & (fewer | ~(level | more)), every & more & level
    return edits


def _similar(a: Column, b: Column, budget: Column) -> Column:
    """Whether at most ``budget`` letter edits lead from one line to the other."""

    def compare(*columns: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in columns))
        return pa.array([most_edits(one, two) <= most or letter_edits(one, two) <= most for one, two, most in rows], pa.bool_())

    return F.arrow_udf(compare, "boolean")(a, b, budget)


def similar_pairs(pairs: DataFrame, distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose lines, read from ``texts`` at their ``place``, are similar."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    places = stored(distinct.join(wanted, "line").select("line", "place.*"))
    plain = stored(join_few(texts, places, "doc_id").select("line", normalise(F.get(F.split("text", "\n"), F.col("line_no"))).alias("plain")))
    return stored(
        pairs.join(plain.select(F.col("line").alias("a"), F.col("plain").alias("plain_a")), "a")
        .join(plain.select(F.col("line").alias("b"), F.col("plain").alias("plain_b")), "b")
        .where(_near_size("length(plain_a)", "length(plain_b)"))
        .where(_similar(F.col("plain_a"), F.col("plain_b"), F.expr(_budget("length(plain_a)", "length(plain_b)")))).select("a", "b").distinct()
    )


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id`` and ``line_no`` (from 0) of every line to remove.

    Rows that share an id count as one document. Rows without an id or text have no lines to remove.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    plain = (
        texts.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "raw"))
        .where(F.octet_length(F.trim("raw")) - F.octet_length(F.replace(F.trim("raw"), F.lit(" "), F.lit(""))) >= min_words - 1)
        .select("doc_id", "line_no", normalise(F.col("raw")).alias("plain"))
        .select("doc_id", "line_no", "plain", F.xxhash64("plain").alias("line"), F.xxhash64(F.lit(1), "plain").alias("check"))
    )
    seen = stored_compressed(plain.drop("plain"), "lines")
    distinct = stored(seen.groupBy("line", "check").agg(F.min(F.struct("doc_id", "line_no")).alias("place")))
    # Grouped by line, the texts stay where they are while their words vote.
    different = plain.groupBy("line", "check").agg(F.first("plain").alias("plain"))
    shared = stored_compressed(shared_keys(block_keys(different)), "shared-blocks")

    first = shared.where((F.col("line") != F.col("lead")) & _near_size("size", "lead_size"))
    links = similar_pairs(stored(first.select(F.col("lead").alias("a"), F.col("line").alias("b")).distinct()), distinct, texts)
    roots = stored(connected_components(links))
    more = similar_pairs(stored(unconnected_pairs(shared, roots)), distinct, texts)
    groups = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    fuzzy = (
        distinct.join(groups, F.col("line") == F.col("node")).select("line", "check", "place", "root")
        .withColumn("keep", F.min("place").over(Window.partitionBy("root"))).select("line", "check", "keep")
    )
    exact = distinct.select("line", "check", "place")
    kept = exact.join(fuzzy, ["line", "check"], "left").select("line", "check", F.coalesce("keep", "place").alias("keep"))
    return seen.join(kept, ["line", "check"]).where(F.struct("doc_id", "line_no") != F.col("keep")).select("doc_id", "line_no").distinct()


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str | None = None, min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; other columns and rows stay as they are.

    ``removed`` names a column to add with the number of lines taken out. A document whose lines all occur earlier
    keeps its row with an empty text; a null text stays null.
    """
    gone = stored(repeated_lines(docs, doc_id, text, min_words).groupBy("doc_id").agg(F.collect_list("line_no").alias("gone")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("doc_id"))
    lines = F.split(F.col("row")[text], "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    # Bound to a variable, the text is split once and not again for every line.
    joined = F.transform(F.array(lines), lambda own: F.array_join(F.transform(stay, lambda i: F.get(own, i)), "\n"))[0]
    cleaned = F.when(F.col("gone").isNull(), F.col("row")[text]).otherwise(joined)
    found = join_few(rows, gone, "doc_id", "left")
    columns = [cleaned.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != removed]
    return found.select(*columns, *([F.coalesce(F.size("gone"), F.lit(0)).alias(removed)] if removed else []))
