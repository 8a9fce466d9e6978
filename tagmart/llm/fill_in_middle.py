"""Fill-in-the-middle training texts: a text cut into prefix, middle and suffix and put in another order.

Cuts fall between units: a run of ASCII letters is one unit, and every other character is one. Units are counted on the
UTF-8 bytes, eight at a time as one 64-bit word. Plain arithmetic on a word marks the bytes that end a unit, a popcount
gives each word's units, and a search in their running sum finds the word that holds a wanted unit's end. Running sums
inside that word then give the byte. So no unit and no character becomes an object of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"


def _each(byte: int) -> np.uint64:
    """A word with the same value in each of its eight bytes."""
    return np.uint64(byte * 0x0101010101010101)


ONE, HIGH, LOW_BITS, CASE = _each(1), _each(0x80), _each(0x7F), _each(0x20)
#: Added to a lower-case byte under 128, these carry into the high bit from 'a' on, and from the character after 'z' on.
FROM_A, AFTER_Z = _each(0x80 - ord("a")), _each(0x80 - ord("z") - 1)
BYTE, LAST = np.uint64(8), np.uint64(56)


def unit_ends(text: bytes) -> np.ndarray:
    """The text's bytes in little-endian words of eight, with the high bit set for each byte that ends a unit."""
    # A zero byte ends the last unit, and continuation bytes after it end none.
    words = np.frombuffer(text + b"\0".ljust(8 - len(text) % 8, b"\x80"), "<u8")
    lower = (words | CASE) & LOW_BITS
    letters = (lower + FROM_A) & ~(lower + AFTER_Z) & ~words & HIGH
    inside = words & ~(words << np.uint64(1)) & HIGH

    def following(marks: np.ndarray, after: np.uint64) -> np.ndarray:
        return marks >> BYTE | np.append(marks[1:], after) << LAST

    return HIGH & ~(following(inside, HIGH) | letters & following(letters, np.uint64(0)))


def end_of_unit(ends: np.ndarray, total: np.ndarray, unit: int) -> int:
    """How many bytes the first ``unit`` units take; ``total`` is the running sum of the ends in each word."""
    if not unit:
        return 0
    word = int(np.searchsorted(total, unit))
    marks = ends[word]
    rank = unit - int(total[word]) + int(np.bitwise_count(marks))
    with np.errstate(over="ignore"):
        upto = (marks >> np.uint64(7)) * ONE  # each byte: the ends up to and including it
        reached = (upto | HIGH) - ONE * np.uint64(rank) & HIGH
    return 8 * word + 9 - int(np.bitwise_count(reached))


def cut_units(text: Column, first: Column, second: Column) -> Column:
    """``n_units`` of a text and where its prefix and middle end (``prefix_end``, ``middle_end``, in UTF-8 bytes).

    The cuts come after ``first % (n_units + 1)`` and ``second % (n_units + 1)`` units, the smaller one first.
    A null text counts as an empty one.
    """

    def cut(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, one, two in batches:
            found = np.zeros((len(texts), 3), np.int64)
            for row, (t, a, b) in enumerate(zip(texts.cast(pa.binary()), one.to_pylist(), two.to_pylist())):
                if raw := t.as_py():
                    ends = unit_ends(raw)
                    total = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
                    n = int(total[-1])
                    found[row] = n, *(end_of_unit(ends, total, u) for u in sorted((a % (n + 1), b % (n + 1))))
            yield pa.StructArray.from_arrays([pa.array(c) for c in found.T.copy()], ["n_units", "prefix_end", "middle_end"])

    return F.arrow_udf(cut, "n_units long, prefix_end long, middle_end long")(text, first, second)


def choose_form(text: Column, plain_draw: Column, order_draw: Column, percent: int = 90, spm_percent: int = 20) -> Column:
    """``psm`` or ``spm`` for ``percent`` of the texts, ``plain`` for the rest and wherever a cut text would be ambiguous.

    Draws are non-negative integers. Empty and null texts and those that hold a marker stay plain.
    """
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = text.isNull() | (text == "") | marked | (plain_draw % 100 >= percent)
    return F.when(plain, PLAIN).when(order_draw % 100 < spm_percent, SPM).otherwise(PSM)


def fill_in_middle(text: Column, cuts: Column, form: Column) -> Column:
    """``output``, ``prefix``, ``middle`` and ``suffix`` of a text cut by :func:`cut_units`; the parts of a plain text are null."""
    whole = F.coalesce(text, F.lit("")).cast("binary")

    def part(start: Column, end: Column | None) -> Column:
        length = (F.length(whole) if end is None else end) - start
        return F.when(form != PLAIN, F.substring(whole, (start + 1).cast("int"), length.cast("int")).cast("string"))

    prefix, middle, suffix = part(F.lit(0), cuts.prefix_end), part(cuts.prefix_end, cuts.middle_end), part(cuts.middle_end, None)
    output = (
        F.when(form == PSM, F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(form == SPM, F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.coalesce(text, F.lit("")))
    )
    return F.struct(output.alias("output"), prefix.alias("prefix"), middle.alias("middle"), suffix.alias("suffix"))


def restore_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` was given, rebuilt from its output and form alone."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(form == PSM, psm).when(form == SPM, spm).otherwise(output)
