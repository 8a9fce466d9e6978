"""Finding which of many known terms a text mentions as words of their own."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run of letters, digits, underscores and hyphens. A term is only mentioned where no such character touches it.
RUN = re.compile(r"[\w-]+")
#: Bytes of terms searched at once, each with what it takes besides its text. More terms are searched in blocks.
BLOCK_BYTES, TERM_BYTES = 16 << 20, 64


class TermFinder:
    """Finds terms in texts in one pass, however many terms there are.

    A term made of one run is mentioned exactly where it is a whole run of the text, so a set finds those. The others,
    such as ``c++`` or ``machine learning``, are searched together by an automaton and kept where nothing touches them.
    """

    def __init__(self, terms: list[str]):
        self.runs = {t for t in terms if RUN.fullmatch(t)}
        self.others = ahocorasick.Automaton()
        for term in set(terms) - self.runs - {""}:
            self.others.add_word(term, term)
        self.others.make_automaton()

    def find(self, text: str) -> list[str]:
        found = self.runs.intersection(RUN.findall(text))
        if len(self.others):
            for last, term in self.others.iter(text):
                start = last + 1 - len(term)
                if not (start and RUN.match(text[start - 1]) or RUN.match(text[last + 1 : last + 2])):
                    found.add(term)
        return sorted(found)


def mentioned_terms(text: Column, terms: list[str]) -> Column:
    """The distinct ``terms`` that a text mentions, sorted; none for a null text. Case matters."""

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = TermFinder(terms)
        for texts in batches:
            yield pa.array([finder.find(t.as_py() or "") for t in texts], pa.list_(pa.string()))

    return F.arrow_udf(find, "array<string>")(text)


def find_mentions(rows: DataFrame, text: str, terms: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``rows`` with ``mentions``, the mentioned values of the one-column table ``terms`` (distinct and not null).

    Terms go to the tasks in blocks of about ``block_bytes``. With more than one block, each row comes back once per block.
    """
    name = terms.columns[0]
    size = terms.agg(F.sum(F.octet_length(name) + TERM_BYTES)).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = None
    for block in range(blocks):
        own = [r[0] for r in terms.where(F.pmod(F.xxhash64(name), F.lit(blocks)) == block).collect()]
        part = rows.withColumn("mentions", mentioned_terms(F.col(text), own))
        found = part if found is None else found.unionByName(part)
    return found
