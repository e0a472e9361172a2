"""The numbers behind common charts: histograms, densities, box and violin
statistics, binned scatter plots and missing-value maps.

Drawing is left to the caller; each chart becomes a bounded table (one row
per bin, grid point or cell), so its size does not grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from numpy.polynomial.hermite_e import herme2poly
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparklab.functions.bins import edge, left_closed_bin, span
from sparklab.functions.columns import col, numeric
from sparklab.functions.joins import broadcast_if_small
from sparklab.functions.stats import column_quantiles, exact_quantiles, quantile_table, small_frame_broadcast, to_long

_SQRT_2PI = math.sqrt(2.0 * math.pi)
#: Density curves take values in bins of this many bandwidths, each described by so many power sums.
_BIN, _TERMS = 0.25, 12


def _range(df: DataFrame, column: str):
    r = df.agg(F.min(numeric(column, df)).alias("lo"), F.max(numeric(column, df)).alias("hi")).first()
    return span(r["lo"], r["hi"])


def auto_bins(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float, int]]:
    """Lowest and highest value and NumPy's 'auto' number of bins of each column that has values, from one quantile pass."""
    found = exact_quantiles(to_long(df, [], columns), ["variable"], [0.25, 0.75])
    return {c: (q.low, q.high, _auto_count(q.n, q.low, q.high, *q.values)) for (c,), q in found.items()}


def auto_bin_count(df: DataFrame, column: str) -> int:
    """NumPy's 'auto' number of bins for a column; 1 without values."""
    return auto_bins(df, [column]).get(column, (0, 0, 1))[2]


def _auto_count(n: int, lo: float, hi: float, q1: float, q3: float) -> int:
    """Width = min(Sturges, max(Freedman-Diaconis, sqrt rule / 2))."""
    if lo == hi:
        return 1
    span_ = hi - lo
    sturges = span_ / (math.log2(n) + 1.0)
    sqrt_w = span_ / math.sqrt(n)
    fd = 2.0 * (q3 - q1) * n ** (-1.0 / 3.0)
    width = min(max(fd, sqrt_w / 2.0), sturges)
    return max(1, int(math.ceil(span_ / width))) if width > 0 else 1


def histogram(df: DataFrame, column: str, bins: int | str = 30) -> DataFrame:
    """Equal-width bins over [min, max]; each bin is [lower, upper), the last also
    closed; empty bins are kept. Counts sum to the number of non-NULL values.
    ``bins="auto"`` picks the count by NumPy's automatic rule."""
    spark = df.sparkSession
    if bins == "auto":
        bins = auto_bin_count(df, column)
    lo, hi = _range(df, column)
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("count"))
    x = numeric(column, df)
    counts = (df.where(x.isNotNull()).groupBy(left_closed_bin(x, lo, hi, bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    out = grid.join(F.broadcast(counts), "bin", "left")
    return out.select("bin", edge(lo, hi, bins, F.col("bin")).alias("lower"),
                      edge(lo, hi, bins, F.col("bin") + 1).alias("upper"),
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def grouped_histogram(df: DataFrame, column: str, hue: str, bins: int = 20) -> DataFrame:
    """Histogram per group on edges shared by all groups, with stacking offsets.

    ``below`` is the count of the same bin in groups that sort before this one.
    """
    lo, hi = _range(df, column)
    x = numeric(column)
    kept = df.where(x.isNotNull() & col(hue).isNotNull())
    counts = kept.groupBy(col(hue).alias(hue), left_closed_bin(x, lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = (kept.select(col(hue).alias(hue)).distinct()
            .select(col(hue), F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")))
    out = grid.join(counts, [hue, "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    w = Window.partitionBy("bin").orderBy(col(hue)).rowsBetween(Window.unboundedPreceding, -1)
    return out.select(
        col(hue), "bin", edge(lo, hi, bins, F.col("bin")).alias("lower"),
        edge(lo, hi, bins, F.col("bin") + 1).alias("upper"), "count",
        F.coalesce(F.sum("count").over(w), F.lit(0)).cast("long").alias("below"))


def grouped_histograms(df: DataFrame, columns: Sequence[str], hue: str) -> DataFrame:
    """Histograms of several columns per group: ``(measurement, hue, bin, lower, upper, count)``, empty bins included.

    The number of bins is chosen for each column; its edges are shared by all groups. A column of one
    value has one bin around it, one without values none. All columns are counted in one pass.
    """
    ranges = auto_bins(df, columns)
    if not ranges:
        return df.limit(0).select(F.lit("").alias("measurement"), col(hue).alias(hue), F.lit(0).alias("bin"), F.lit(0.0).alias("lower"),
                                  F.lit(0.0).alias("upper"), F.lit(0).cast("long").alias("count"))
    spans = {c: (*span(lo, hi), bins) for c, (lo, hi, bins) in ranges.items()}
    kept = df.where(col(hue).isNotNull())
    binned = F.array(*[F.struct(F.lit(c).alias("measurement"), left_closed_bin(numeric(c), *s).alias("bin")) for c, s in spans.items()])
    counts = (kept.select(col(hue).alias(hue), F.inline(binned)).where("bin IS NOT NULL")
              .groupBy("measurement", hue, "bin").agg(F.count("*").alias("count")))
    grid = [(c, i, lo + i * ((hi - lo) / bins), hi if i == bins - 1 else lo + (i + 1) * ((hi - lo) / bins))
            for c, (lo, hi, bins) in spans.items() for i in range(bins)]
    bins = F.array(*[F.struct(F.lit(c).alias("measurement"), F.lit(len(part)).alias("_n"), F.lit([g[2] for g in part]).alias("_lower"),
                              F.lit([g[3] for g in part]).alias("_upper")) for c in spans for part in [[g for g in grid if g[0] == c]]])
    cells = kept.select(col(hue).alias(hue)).distinct().select(hue, F.inline(bins)).select(
        "measurement", hue, F.posexplode(F.arrays_zip("_lower", "_upper")).alias("bin", "_edges"))
    return cells.join(counts, ["measurement", hue, "bin"], "left").select(
        "measurement", hue, "bin", F.col("_edges._lower").alias("lower"), F.col("_edges._upper").alias("upper"),
        F.coalesce("count", F.lit(0)).alias("count"))


def kde(df: DataFrame, column: str, by: Sequence[str] = (), grid: int = 200, cut: float = 0.0,
        prebin: int | None = None) -> DataFrame:
    """Gaussian kernel density per group on ``grid`` points from min - cut*h to max + cut*h.

    Bandwidth ``h = s * n^(-1/5)`` with s the sample std (Scott's rule). The values are first
    combined in bins of h/4, each kept as power sums about its centre, from which a Hermite series
    gives the bin's kernels at any point. What the series leaves out is below 1e-15 of a kernel's
    peak for each value. So the kernel work is occupied bins x grid points, however many distinct
    values there are.

    ``prebin`` (optional) snaps values to the centres of that many equal bins of
    the group's range first; each value moves by at most half a bin.
    Returns ``(by..., point, x, density)``; density is NULL in groups without spread, which
    have one point if ``cut`` is 0.
    """
    by = list(by)
    x = numeric(column)
    kept = df.where(x.isNotNull())
    for b in by:
        kept = kept.where(col(b).isNotNull())
    if not by:
        dens = kde(kept.withColumn("_all", F.lit(0)), column, ["_all"], grid, cut, prebin)
        return dens.drop("_all")
    stats = (kept.groupBy(*[col(b).alias(b) for b in by])
             .agg(F.count(x).alias("_n"), F.stddev_samp(x).alias("_s"), F.min(x).alias("_lo"), F.max(x).alias("_hi")))
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    g_lo = F.col("_lo") - F.lit(cut) * F.coalesce(h, F.lit(0.0))
    g_hi = F.col("_hi") + F.lit(cut) * F.coalesce(h, F.lit(0.0))
    stats = stats.select(*by, "_n", h.alias("_h"), g_lo.alias("_glo"), g_hi.alias("_ghi"))
    stats = stats.withColumn("_pts", F.when((F.col("_glo") == F.col("_ghi")) & (F.lit(cut) == 0), F.lit(1)).otherwise(F.lit(grid)))
    stats = stats.withColumn("_step", F.when(F.col("_pts") > 1, (F.col("_ghi") - F.col("_glo")) / F.lit(grid - 1)).otherwise(F.lit(0.0)))
    # One row per group: brought to the driver, so the broadcast below has a known size.
    stat_rows = stats.collect()
    stats = df.sparkSession.createDataFrame(stat_rows, stats.schema)
    if prebin:
        ranges = small_frame_broadcast(
            kept.groupBy(*[col(b).alias(b) for b in by]).agg(F.min(x).alias("_mn"), F.max(x).alias("_mx")), len(stat_rows))
        w = (F.col("_mx") - F.col("_mn")) / F.lit(float(prebin))
        idx = F.least(F.floor((F.col("_x") - F.col("_mn")) / w), F.lit(prebin - 1))
        snapped = F.when(w > 0, F.col("_mn") + (idx + F.lit(0.5)) * w).otherwise(F.col("_x"))
        values = (kept.select(*[col(b).alias(b) for b in by], x.alias("_x")).join(ranges, by)
                  .select(*by, snapped.alias("_v")))
    else:
        values = kept.select(*[col(b).alias(b) for b in by], x.alias("_v"))
    shape = ["_h", "_glo", "_step", "_n", "_pts"]
    at = F.when(F.col("_h") > 0, (F.col("_v") - F.col("_glo")) / F.col("_h"))  # In bandwidths.
    binned = (values.join(small_frame_broadcast(stats, len(stat_rows)), by)
              .withColumn("_at", at).withColumn("_bin", F.floor(F.col("_at") / _BIN)))
    off = F.col("_at") - (F.col("_bin") + 0.5) * _BIN
    sums = binned.groupBy(*by, *shape, "_bin").agg(*[F.sum(F.pow(off, F.lit(k))).alias(f"_m{k}") for k in range(_TERMS)])
    # exp(-(z - d)^2 / 2) = exp(-z^2 / 2) * sum of He_k(z) d^k / k!, written as one polynomial in z per bin.
    hermite = [herme2poly([0] * k + [1]) / math.factorial(k) for k in range(_TERMS)]
    powers = {f"_c{j}": sum((F.col(f"_m{k}") * float(hermite[k][j]) for k in range(j, _TERMS, 2)), F.lit(0.0)) for j in range(_TERMS)}
    pts = sums.withColumns(powers).select(*by, *shape, "_bin", *powers, F.explode(F.sequence(F.lit(0), F.col("_pts") - 1)).alias("point"))
    pts = pts.withColumn("_z", F.try_divide(F.col("point") * F.col("_step"), F.col("_h")) - (F.col("_bin") + 0.5) * _BIN)
    series = reduce(lambda total, j: total * F.col("_z") + F.col(f"_c{j}"), reversed(range(_TERMS)), F.lit(0.0))
    contrib = F.when(F.col("_h") > 0, series * F.exp(F.lit(-0.5) * F.col("_z") * F.col("_z")))
    dens = pts.groupBy(*by, "point", "_h", "_n", "_glo", "_step").agg(F.sum(contrib).alias("_sum"))
    return dens.select(*[col(b) for b in by], F.col("point").cast("int").alias("point"),
                       (F.col("_glo") + F.col("point").cast("double") * F.col("_step")).alias("x"),
                       F.when(F.col("_h") > 0, F.col("_sum") / (F.col("_n") * F.col("_h") * F.lit(_SQRT_2PI))).alias("density"))


def box_stats(df: DataFrame, column: str, by: Sequence[str] = (), k: float = 1.5) -> DataFrame:
    """Quartiles, IQR, whiskers at the furthest values inside the fences, and flier counts per group."""
    by = list(by)
    x = numeric(column)
    kept = df.where(x.isNotNull())
    for b in by:
        kept = kept.where(col(b).isNotNull())
    if not by:
        return box_stats(kept.withColumn("_all", F.lit(0)), column, ["_all"], k).drop("_all")
    long = to_long(kept, by, [column])
    qdf = quantile_table(long, by + ["variable"], [0.25, 0.5, 0.75], ["q1", "median", "q3"]).drop("variable", "n", "low", "high")
    qdf = qdf.withColumn("iqr", F.col("q3") - F.col("q1"))
    qdf = qdf.withColumn("_lf", F.col("q1") - F.lit(k) * F.col("iqr")).withColumn("_uf", F.col("q3") + F.lit(k) * F.col("iqr"))
    qb = broadcast_if_small(qdf)
    j = kept.select(*[col(b).alias(b) for b in by], x.alias("_x"))
    j = j.join(qb, by)
    out = j.groupBy(*by, "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("_x") >= F.col("_lf"), F.col("_x"))).alias("whisker_low"),
        F.max(F.when(F.col("_x") <= F.col("_uf"), F.col("_x"))).alias("whisker_high"),
        F.count_if((F.col("_x") < F.col("_lf")) | (F.col("_x") > F.col("_uf"))).alias("fliers"))
    return out.select(*[col(b) for b in by], "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "fliers")


def violin_stats(df: DataFrame, column: str, by: Sequence[str], grid: int = 100, cut: float = 2.0) -> DataFrame:
    """Density curves reaching ``cut`` bandwidths past the data, with each group's quartiles."""
    by = list(by)
    dens = kde(df, column, by, grid=grid, cut=cut)
    kept = df.where(numeric(column).isNotNull())
    for b in by:
        kept = kept.where(col(b).isNotNull())
    long = to_long(kept, by, [column])
    qdf = quantile_table(long, by + ["variable"], [0.25, 0.5, 0.75], ["q1", "median", "q3"]).drop("variable", "n", "low", "high")
    return dens.join(broadcast_if_small(qdf), by, "left").select(
        *[col(b) for b in by], "point", "x", "density", "q1", "median", "q3")


def scatter_grid(df: DataFrame, x: str, y: str, bins: int = 50, log_y: bool = False,
                 hue: str | None = None) -> DataFrame:
    """Count and centroid of points per cell of a bins x bins grid over each axis's range
    (per ``hue`` group when given, on shared axes). ``log_y`` bins log10(y), as a
    log-scaled axis would."""
    xv = numeric(x, df)
    yv = F.log10(numeric(y, df)) if log_y else numeric(y, df)
    keys = [col(hue).alias(hue)] if hue else []
    pts = df.select(*keys, xv.alias("_x"), yv.alias("_y")).where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    r = pts.agg(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")).first()
    xlo, xhi = span(r[0], r[1])
    ylo, yhi = span(r[2], r[3])
    if xlo is None:
        return pts.select(F.lit(0).alias("xbin"), F.lit(0).alias("ybin"), F.lit(0).cast("long").alias("count"),
                          F.col("_x").alias("mean_x"), F.col("_y").alias("mean_y")).limit(0)
    return pts.groupBy(*([col(hue)] if hue else []), left_closed_bin(F.col("_x"), xlo, xhi, bins).alias("xbin"),
                       left_closed_bin(F.col("_y"), ylo, yhi, bins).alias("ybin")).agg(
        F.count(F.lit(1)).alias("count"), F.avg("_x").alias("mean_x"), F.avg("_y").alias("mean_y"))


def pair_grid(df: DataFrame, cols: Sequence[str], bins: int = 20, hue: str | None = None) -> DataFrame:
    """Binned scatter counts for every column pair (x before y), read in one pass.

    Each row emits one cell per pair from an array, and one grouped count
    covers all pairs.
    """
    cols = list(cols)
    r = df.agg(*[x for c in cols for x in (F.min(numeric(c, df)), F.max(numeric(c, df)))]).first()
    spans = {c: span(r[2 * i], r[2 * i + 1]) for i, c in enumerate(cols)}
    cells = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            if spans[a][0] is None or spans[b][0] is None:
                continue
            xa, xb = numeric(a, df), numeric(b, df)
            cells.append(F.when(xa.isNotNull() & xb.isNotNull(), F.struct(
                F.lit(a).alias("var_x"), F.lit(b).alias("var_y"),
                left_closed_bin(xa, *spans[a], bins).alias("xbin"),
                left_closed_bin(xb, *spans[b], bins).alias("ybin"))))
    keys = [col(hue).alias(hue)] if hue else []
    exploded = df.select(*keys, F.explode(F.filter(F.array(*cells), lambda s: s.isNotNull())).alias("_c"))
    return exploded.groupBy(*([col(hue)] if hue else []), "_c.var_x", "_c.var_y", "_c.xbin", "_c.ybin").agg(
        F.count(F.lit(1)).alias("count"))


def missingness_map(df: DataFrame, key: str, buckets: int = 100) -> DataFrame:
    """Missing fraction per (key range bucket, column): the cells of a missing-value heat map.

    bucket = floor(buckets * (key - min) / (max - min + 1)).
    """
    r = df.agg(F.min(col(key)).alias("m"), F.max(col(key)).alias("M")).first()
    m, mx = r["m"], r["M"]
    others = [f for f in df.schema.fields if f.name != key]
    if m is None:
        width = 1
        m = 0
    else:
        width = mx - m + 1
    bucket = F.floor(F.lit(float(buckets)) * (col(key) - F.lit(m)).cast("double") / F.lit(float(width))).cast("int")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(others):
        c = col(f.name)
        miss = c.isNull()
        if f.dataType.typeName() in ("double", "float"):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f"_m{i}"))
    wide = df.where(col(key).isNotNull()).groupBy(bucket.alias("bucket")).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("variable"), F.col("_rows").alias("rows"),
                 (F.col(f"_m{i}") / F.col("_rows")).alias("missing_fraction"))
        for i, f in enumerate(others)
    ])
    return wide.select("bucket", F.inline(rows))


def pair_diagonals(df: DataFrame, cols: Sequence[str], grid: int = 200, hue: str | None = None) -> DataFrame:
    """The diagonal panels of a pair plot: one density curve per column (per ``hue``
    group when given), from a single stacked pass over the columns."""
    keys = [hue] if hue else []
    long = to_long(df, keys, cols)
    return kde(long, "value", keys + ["variable"], grid=grid)
