"""Statistics that every operator shares: long format, moments, exact quantiles, skewness.

Exact quantiles at scale
------------------------
Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer on one task. That suits groups of up to ``SMALL_GROUP`` rows, however many
there are, but not a column of billions of rows. For larger groups the exact order
statistics are selected in two passes instead:

1. one aggregate computes each group's row count and a narrow value band
   around every requested rank with ``percentile_approx`` (a mergeable
   sketch, combined map-side);
2. a second pass counts the rows below each band and keeps only the values
   inside it, grouped by value; a window over that small band finds the
   values at ranks ``floor((n-1)p)`` and the one after, which are then
   interpolated linearly.

If a band ever misses its rank (the sketch's bound is checked, not trusted),
the search starts again from the whole group, narrowed until it is small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparklab.functions.columns import col, numeric
from sparklab.sources.storage import materialize

QUANTILE_ACCURACY = 50_000
BROADCAST_ROW_LIMIT = 200_000
MAX_BAND_ROWS = 2_000_000
SMALL_GROUP = 1_000_000


def to_long(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
            variable: str = "variable", value: str = "value", keep_nulls: bool = False) -> DataFrame:
    """Stack ``cols`` into ``(keys..., variable, value)`` rows with double values.

    NaN counts as missing. Missing values are dropped unless ``keep_nulls``.
    """
    sel = df.select(*[col(k).alias(k) for k in keys], *[numeric(c, df).alias(c) for c in cols])
    long = sel.unpivot([col(k) for k in keys], [col(c) for c in cols], variable, value)
    if not keep_nulls:
        long = long.where(F.col(value).isNotNull())
    return long


def moments(df: DataFrame, by: Sequence[str], cols: Sequence[str], shifts: dict | None = None) -> DataFrame:
    """Per group and column: count, mean, sample std, min, max, population variance.

    One grouped aggregate over the wide rows (partial aggregation map-side),
    reshaped into ``(by..., variable, ...)`` rows afterwards. ``shifts`` gives
    a value near each column's data (its minimum, say): the moments are
    computed on ``x - shift``, which keeps full precision for columns such as
    large ids whose spread is tiny next to their magnitude.
    """
    shifts = shifts or {}
    aggs = []
    for i, c in enumerate(cols):
        x = numeric(c, df)
        sh = float(shifts.get(c) or 0.0)
        xs = x - F.lit(sh) if sh else x
        aggs += [
            F.count(x).alias(f"_n{i}"), (F.avg(xs) + F.lit(sh)).alias(f"_m{i}"), F.stddev_samp(xs).alias(f"_s{i}"),
            F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}"), F.var_pop(xs).alias(f"_vp{i}"),
        ]
    wide = df.groupBy(*[col(b) for b in by]).agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("variable"), F.col(f"_n{i}").alias("count"), F.col(f"_m{i}").alias("mean"),
            F.col(f"_s{i}").alias("std"), F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"),
            F.col(f"_vp{i}").alias("var_pop"),
        )
        for i, c in enumerate(cols)
    ])
    return wide.select(*[col(b) for b in by], F.inline(rows))


def adjusted_skewness(n: Column, m2: Column, g: Column) -> Column:
    """Bias-adjusted sample skewness ``g * sqrt(n(n-1)) / (n-2)`` from the population one.

    0 for a constant column, NULL below three values.
    """
    nd = n.cast("double")
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(m2 == 0, F.lit(0.0))
            .otherwise(g * F.sqrt(nd * (nd - 1)) / (nd - 2)))


def skewness_aggs(x: Column, prefix: str) -> list[Column]:
    return [F.count(x).alias(f"{prefix}_n"), F.var_pop(x).alias(f"{prefix}_m2"),
            F.skewness(x).alias(f"{prefix}_g")]


def skewness_from(prefix: str) -> Column:
    return adjusted_skewness(F.col(f"{prefix}_n"), F.col(f"{prefix}_m2"), F.col(f"{prefix}_g"))


def pearson(sxy: Column, sxx: Column, syy: Column, n: Column) -> Column:
    """Pearson r from centred sums; NULL when either side is constant or n < 2."""
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


class Quantiles(NamedTuple):
    n: int
    values: list
    low: float
    high: float


def quantile_table(long_df: DataFrame, keys: Sequence[str], probs: Sequence[float], names: Sequence[str],
                   value: str = "value", accuracy: int = QUANTILE_ACCURACY, max_band: int = MAX_BAND_ROWS,
                   small_group: int = SMALL_GROUP) -> DataFrame:
    """Exact linearly interpolated quantiles per group: ``(keys..., n, low, high, names...)``.

    ``long_df`` holds non-NULL double ``value`` rows and non-NULL group ``keys``.
    The p-quantile of n sorted values sits at position (n-1)p counting from 0;
    ``low`` and ``high`` are the group's extremes. Groups without values are absent.

    Groups may be as many as they like: only those of more than ``small_group`` rows, of which
    there can't be many, are looked after one by one.
    """
    keys, probs = list(keys), [float(p) for p in probs]
    v = F.col(value)
    by = [col(k) for k in keys]
    band = [min(1.0, max(0.0, p + d)) for p in probs for d in (-4.0 / accuracy, 4.0 / accuracy)]
    large = (long_df.groupBy(*by)
             .agg(F.count(v).alias("_n"), F.percentile_approx(v, band, accuracy).alias("_b"),
                  F.min(v).alias("_mn"), F.max(v).alias("_mx"))
             .where(F.col("_n") > small_group).collect())
    key_fields = [T.StructField(k, long_df.schema[k].dataType) for k in keys]
    rest = long_df
    if large:
        large_keys = long_df.sparkSession.createDataFrame([tuple(r[k] for k in keys) for r in large], T.StructType(key_fields))
        rest = long_df.join(small_frame_broadcast(large_keys, len(large)), keys, "left_anti")
    found = rest.groupBy(*by).agg(F.count(v).alias("n"), F.min(v).alias("low"), F.max(v).alias("high"),
                                  F.percentile(v, probs).alias("_q")).where("n > 0")
    table = found.select(*by, "n", "low", "high", *[F.get("_q", F.lit(i)).alias(name) for i, name in enumerate(names)])
    if large:
        values = _select_ranks(long_df, keys, key_fields, probs, value, large, accuracy, max_band)
        rows = [(*kv, r["_n"], r["_mn"], r["_mx"], *values[kv]) for r in large for kv in [tuple(r[k] for k in keys)]]
        table = table.unionByName(long_df.sparkSession.createDataFrame(rows, table.schema))
    return materialize(table)


def _select_ranks(long_df, keys, key_fields, probs, value, stats, accuracy, max_band) -> dict:
    """The quantiles of the groups in ``stats``: ``{key tuple: [q for each p]}``."""
    spark, nk, v, d = long_df.sparkSession, len(keys), F.col(value), 4.0 / accuracy
    tschema = T.StructType(key_fields + [
        T.StructField("_q", T.IntegerType()), T.StructField("_lo", T.DoubleType()),
        T.StructField("_hi", T.DoubleType()), T.StructField("_k0", T.LongType()),
        T.StructField("_k1", T.LongType()), T.StructField("_frac", T.DoubleType()),
    ])
    result, extremes, pending = {}, {}, []
    for r in stats:
        kv, n = tuple(r[k] for k in keys), r["_n"]
        result[kv] = [None] * len(probs)
        extremes[kv] = (float(r["_mn"]), float(r["_mx"]))
        for i, p in enumerate(probs):
            k0 = math.floor((n - 1) * p)
            lo = r["_mn"] if p - d <= 0 else r["_b"][2 * i]
            hi = r["_mx"] if p + d >= 1 else r["_b"][2 * i + 1]
            pending.append((*kv, i, float(lo), float(hi), k0, min(k0 + 1, n - 1), (n - 1) * p - k0))

    def frame(rows):
        return small_frame_broadcast(spark.createDataFrame(rows, tschema), len(rows))

    # A band of one value is a single row once it is grouped by value, however many rows hold it.
    sizes = {tuple(r[k] for k in keys): r["_n"] for r in stats}
    if any(t[nk + 1] < t[nk + 2] and sizes[t[:nk]] * 2 * d > max_band for t in pending):
        pending = _narrow(long_df, keys, value, pending, extremes, frame, max_band, accuracy)
    while pending:
        j = long_df.join(frame(pending), on=keys).where(v <= F.col("_hi"))
        band = (j.groupBy(*[col(k) for k in keys], "_q", "_k0", "_k1", "_frac",
                          F.when(v >= F.col("_lo"), v).alias("_v"))
                .agg(F.count(F.lit(1)).alias("_c")))
        w = (Window.partitionBy(*[col(k) for k in keys], "_q")
             .orderBy(F.col("_v").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, -1))
        band = band.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
        hit = lambda k: F.col("_v").isNotNull() & (F.col("_before") <= F.col(k)) & (F.col(k) < F.col("_before") + F.col("_c"))
        picked = (band.groupBy(*[col(k) for k in keys], "_q", "_frac")
                  .agg(F.max(F.when(hit("_k0"), F.col("_v"))).alias("_v0"),
                       F.max(F.when(hit("_k1"), F.col("_v"))).alias("_v1"))
                  .where("_v0 IS NOT NULL AND _v1 IS NOT NULL").collect())
        for r in picked:
            v0, v1, frac = r["_v0"], r["_v1"], r["_frac"]
            result[tuple(r[k] for k in keys)][r["_q"]] = v0 + (v1 - v0) * frac if frac else v0
        missed = [(*t[:nk + 1], *extremes[t[:nk]], *t[nk + 3:]) for t in pending if result[t[:nk]][t[nk]] is None]
        pending = _narrow(long_df, keys, value, missed, extremes, frame, max_band, accuracy) if missed else []
    return result


_GRID = 64


def _narrow(long_df, keys, value, pending, extremes, frame, max_band, accuracy):
    """Shrink brackets that hold more than ``max_band`` rows of different values; every bracket
    returned has been checked to contain its target ranks.

    The rows of a bracket are counted, and a sketch of them on a fixed percentage grid gives a
    bracket about thirty times narrower. One that misses its ranks starts from the whole group.
    """
    nk = len(keys)
    v = F.col(value)
    grid = [j / _GRID for j in range(_GRID + 1)]
    checked, current = [], list(pending)
    while current:
        j = long_df.join(frame(current), on=keys).where(v <= F.col("_hi"))
        sizes = {(tuple(r[k] for k in keys), r["_q"]): (r["_below"], r["_in"]) for r in
                 j.groupBy(*[col(k) for k in keys], "_q").agg(
                     F.count_if(v < F.col("_lo")).alias("_below"), F.count_if(v >= F.col("_lo")).alias("_in")).collect()}
        again, large = [], []
        for t in current:
            below, inside = sizes.get((t[:nk], t[nk]), (0, 0))
            lo, hi, k0, k1 = t[nk + 1:nk + 5]
            if not (below <= k0 and k1 < below + inside):
                again.append((*t[:nk + 1], *extremes[t[:nk]], *t[nk + 3:]))
            elif inside > max_band and lo < hi:
                large.append((t, below, inside))
            else:
                checked.append(t)
        grids = {}
        if large:
            sketch = (long_df.join(frame([t for t, _, _ in large]), on=keys)
                      .where((v >= F.col("_lo")) & (v <= F.col("_hi")))
                      .groupBy(*[col(k) for k in keys], "_q")
                      .agg(F.percentile_approx(v, grid, max(accuracy, 16 * _GRID)).alias("_g")).collect())
            grids = {(tuple(r[k] for k in keys), r["_q"]): r["_g"] for r in sketch}
        for t, below, inside in large:
            g = grids[t[:nk], t[nk]]
            # One grid cell and two rows on either side cover the sketch's error and rounding.
            a = max(0, math.floor((t[nk + 3] - below - 2) / (inside - 1) * _GRID) - 1)
            b = min(_GRID, math.ceil((t[nk + 4] - below + 2) / (inside - 1) * _GRID) + 1)
            narrower = (*t[:nk + 1], float(g[a]), float(g[b]), *t[nk + 3:])
            # A few values that repeat very often can't be told apart any further, and needn't be.
            (checked if narrower == t else again).append(narrower)
        current = again
    return checked


def exact_quantiles(long_df: DataFrame, keys: Sequence[str], probs: Sequence[float], **options) -> dict:
    """:func:`quantile_table` for a few groups, such as the columns of a table, brought to the driver:
    ``{key tuple: Quantiles(n, [q for each p], low, high)}``."""
    names = [f"_p{i}" for i in range(len(probs))]
    return {tuple(r[k] for k in keys): Quantiles(r["n"], [r[name] for name in names], r["low"], r["high"])
            for r in quantile_table(long_df, keys, probs, names, **options).collect()}


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], minima: dict | None = None) -> dict[str, list]:
    """Exact quantiles of whole columns: ``{column: [q for each p]}`` (None if empty).

    ``minima``, when given, receives each column's minimum.
    """
    if not cols:
        return {}
    q = exact_quantiles(to_long(df, [], cols), ["variable"], probs)
    if minima is not None:
        minima.update({c: q[(c,)].low for c in cols if (c,) in q})
    return {c: (q[(c,)].values if (c,) in q else [None] * len(probs)) for c in cols}


def small_frame_broadcast(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast hint for a DataFrame whose row count was checked on the driver."""
    return F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df
