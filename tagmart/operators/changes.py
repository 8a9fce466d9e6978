"""Finding when a share changed lastingly, by cutting a series into runs of steady share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Periods that a run has at least, what each cut costs, and the digits to which costs are compared.
MIN_RUN, CUT_COST, DIGITS = 8, 3.0, 9


def cut_runs(totals: np.ndarray, counts: np.ndarray, min_run: int = MIN_RUN, cut_cost: float = CUT_COST) -> list[tuple[int, float, float]]:
    """The cuts that fit a series best: the index where a run starts, and the shares before and after it.

    ``counts`` of ``totals`` have something in each period. A run costs its periods' squared distances from its own
    share, weighted by their totals. A cut costs ``cut_cost`` times the logarithm of the number of periods and the
    variance of the whole share. Dynamic programming finds the least total cost; of equals the fewest cuts, then the earliest.
    """
    n = len(totals)
    whole, own, squares = (np.concatenate([[0], np.cumsum(c)]) for c in (totals, counts, counts**2 / totals))
    share = own[-1] / whole[-1] if n else 0
    per_cut = cut_cost * np.log(max(n, 1)) * share * (1 - share)
    cost, cuts, end = np.zeros(n + 1), np.full(n + 1, -1), np.full(n + 1, n)
    for start in range(n - min_run, -1, -1):
        ends = np.append(np.arange(start + min_run, n - min_run + 1), n)
        run = squares[ends] - squares[start] - (own[ends] - own[start]) ** 2 / (whole[ends] - whole[start])
        total, number = np.round(run + cost[ends] + per_cut * (ends < n), DIGITS), cuts[ends] + 1
        best = np.lexsort((ends, number, total))[0]
        cost[start], cuts[start], end[start] = total[best], number[best], ends[best]
    found, start = [], 0
    while end[start] < n:
        cut, after = end[start], end[end[start]]
        before_share, after_share = ((own[b] - own[a]) / (whole[b] - whole[a]) for a, b in ((start, cut), (cut, after)))
        found.append((int(cut), float(before_share), float(after_share)))
        start = cut
    return found


def share_breaks(totals: Column, counts: Column) -> Column:
    """The cuts of :func:`cut_runs` for arrays of totals and counts, as ``array<struct<at,share_before,share_after>>``."""

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for whole, own in batches:
            found = [cut_runs(np.array(t, float), np.array(c, float)) for t, c in zip(whole.to_pylist(), own.to_pylist())]
            rows = [[dict(zip(("at", "share_before", "share_after"), one)) for one in cuts] for cuts in found]
            yield pa.array(rows, pa.list_(pa.struct([("at", pa.int32()), ("share_before", pa.float64()), ("share_after", pa.float64())])))

    return F.arrow_udf(cut, "array<struct<at:int,share_before:double,share_after:double>>")(totals, counts)
