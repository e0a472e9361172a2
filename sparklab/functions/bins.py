"""Equal-width bin edges and bin indexes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def span(lo, hi):
    """The bin range for values in [lo, hi]; a single value gets [v - 0.5, v + 0.5]."""
    if lo is None or hi is None:
        return None, None
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return float(lo), float(hi)


def left_closed_bin(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin of ``x`` among ``bins`` equal bins of [lo, hi]: [lower, upper), the last also closed.

    The quotient ``(x - lo) / w`` may round across an edge, so the bin it gives is
    moved to the one whose edges (see ``edge``) do hold ``x``.
    """
    w = (hi - lo) / bins
    i = F.least(F.floor((x - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int")
    return (F.when(x < edge(lo, hi, bins, i), i - 1)
            .when((i < bins - 1) & (x >= edge(lo, hi, bins, i + 1)), i + 1).otherwise(i))


def edge(lo: float, hi: float, bins: int, i: Column) -> Column:
    w = (hi - lo) / bins
    return F.lit(lo) + i.cast("double") * F.lit(w)


def right_closed_bin(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin of ``x`` among ``bins`` equal bins of [lo, hi] closed on the right.

    The first bin also holds ``lo``: the index is the number of inner edges
    strictly below ``x``.
    """
    w = (hi - lo) / bins
    idx = F.lit(0)
    for j in range(1, bins):
        idx = idx + F.when(x > F.lit(lo + j * w), 1).otherwise(0)
    return F.when(x.isNotNull(), idx.cast("int"))
