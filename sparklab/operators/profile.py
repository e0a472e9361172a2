"""Profiling: table shape, per-column summaries, missing cells, frequencies, correlation.

Every summary over many columns is one grouped aggregate (map-side partial
aggregation), reshaped into long rows with ``inline``; quantiles go through
the exact two-pass selection in :mod:`sparklab.functions.stats`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparklab.functions.columns import col, is_numeric_type, numeric
from sparklab.functions.matrices import sum_over_rows
from sparklab.functions.ranking import global_rank
from sparklab.functions.stats import (
    column_quantiles, moments, pearson, skewness_aggs, skewness_from, small_frame_broadcast,
)


def profile(df: DataFrame) -> DataFrame:
    """One row per column: SQL type, total rows, filled and missing counts,
    number of distinct non-NULL values, and kind (numeric or categorical)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = col(f.name)
        aggs += [F.count(c).alias(f"_nn{i}"), F.count_distinct(c).alias(f"_d{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(f.name).alias("variable"), F.lit(f.dataType.simpleString()).alias("type"),
            F.col("_rows").alias("rows"), F.col(f"_nn{i}").alias("non_null"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"), F.col(f"_d{i}").alias("distinct"),
            F.lit("numeric" if is_numeric_type(f.dataType) else "categorical").alias("kind"),
        )
        for i, f in enumerate(fields)
    ])
    return wide.select(F.inline(rows))


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None,
                     percentiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    cols = list(cols)
    spark = df.sparkSession
    minima: dict = {}
    q = column_quantiles(df, cols, percentiles, minima)
    m = moments(df, [], cols, minima)
    names = ["q1", "median", "q3"] if list(percentiles) == [0.25, 0.5, 0.75] else [f"p{int(p * 100)}" for p in percentiles]
    qdf = spark.createDataFrame(
        [(c, *[None if v is None else float(v) for v in q[c]]) for c in cols],
        T.StructType([T.StructField("variable", T.StringType())] + [T.StructField(n, T.DoubleType()) for n in names]),
    )
    out = m.join(small_frame_broadcast(qdf, len(cols)), "variable", "left")
    return out.select("variable", "count", "mean", "std", "min", *names, "max")


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, distinct count, most frequent value (smallest on a tie) and its frequency.

    Values are counted per (column, value) with a partial aggregate, so a
    column's hottest value never gathers its rows in one task.
    """
    cols = list(cols)
    long = df.select(*[col(c).cast("string").alias(c) for c in cols]).unpivot([], [col(c) for c in cols], "variable", "value")
    freq = long.where(F.col("value").isNotNull()).groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
    top = freq.groupBy("variable").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("k"), F.col("value"))).alias("t"),
    )
    present = F.array(*[F.lit(c) for c in cols])
    base = df.sparkSession.range(1).select(F.explode(present).alias("variable"))
    out = base.join(top, "variable", "left")
    return out.select(
        "variable", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
        F.col("t.value").alias("top"), F.col("t.n").cast("long").alias("freq"),
    )


def describe_all(df: DataFrame) -> DataFrame:
    """Numeric and categorical summaries of every column in one table."""
    num = [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]
    txt = [f.name for f in df.schema.fields if not is_numeric_type(f.dataType)]
    parts = []
    if num:
        d = describe_numeric(df, num)
        parts.append(d.select("variable", "count", "mean", "std", "min", "q1", "median", "q3", "max"))
    if txt:
        parts.append(describe_categorical(df, txt))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    cols = ["variable", "count", "unique", "top", "freq", "mean", "std", "min", "q1", "median", "q3", "max"]
    for c, t in [("unique", "long"), ("top", "string"), ("freq", "long"), ("mean", "double"),
                 ("std", "double"), ("min", "double"), ("q1", "double"), ("median", "double"),
                 ("q3", "double"), ("max", "double")]:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(t))
    return out.select(*cols)


def missing_report(df: DataFrame) -> DataFrame:
    """Missing and present cells and percent missing per column, plus an '(all)' total.

    Empty or blank strings are present values; only NULL (and NaN in floating
    columns) is missing.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = col(f.name)
        miss = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f"_m{i}"))
    wide = df.agg(*aggs)
    per = [
        F.struct(F.lit(f.name).alias("variable"), F.col(f"_m{i}").alias("missing"),
                 (F.col("_rows") - F.col(f"_m{i}")).alias("present"),
                 F.col("_rows").alias("_den"))
        for i, f in enumerate(fields)
    ]
    total_missing = sum((F.col(f"_m{i}") for i in range(len(fields))), F.lit(0))
    cells = F.col("_rows") * F.lit(len(fields))
    per.append(F.struct(F.lit("(all)").alias("variable"), total_missing.cast("long").alias("missing"),
                        (cells - total_missing).cast("long").alias("present"), cells.alias("_den")))
    out = wide.select(F.inline(F.array(*per)))
    return out.select("variable", "missing", "present",
                      F.try_divide(F.col("missing") * F.lit(100.0), F.col("_den")).alias("percent"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each column's distinct values (NULL included once) with its count of non-NULL distinct values."""
    cols = list(cols)
    long = (df.select(*[col(c).cast("string").alias(c) for c in cols])
            .unpivot([], [col(c) for c in cols], "variable", "value"))
    vals = long.distinct()
    n = vals.groupBy("variable").agg(F.count("value").alias("n_unique"))
    return vals.join(F.broadcast(n), "variable").select("variable", "value", "n_unique")


def value_counts(df: DataFrame, column: str, rank_col: str = "rank", order: str = "count") -> DataFrame:
    """Frequency of each non-NULL value, ranked by count (then value, code-point
    order), or by value when ``order="value"``; used for class balance."""
    counts = (df.where(col(column).isNotNull()).groupBy(col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("count")))
    by = [F.col("value").asc()] if order == "value" else [F.col("count").desc(), F.col("value").asc()]
    ranked = global_rank(counts, by, rank_col)
    return ranked.select("value", "count", rank_col)


def skewness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bias-adjusted sample skewness per column: ``g * sqrt(n(n-1)) / (n-2)``."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += skewness_aggs(numeric(c, df), f"_s{i}")
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(f"_s{i}_n").alias("n"), skewness_from(f"_s{i}").alias("skewness"))
        for i, c in enumerate(cols)
    ])
    return wide.select(F.inline(rows))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, each over the rows where both are present.

    r is NULL for pairs with fewer than two common rows or a side that is constant there. Tasks multiply
    their rows as matrices in which gaps are masked, so the plan has the same size for any number of columns.
    """
    cols, k = list(cols), len(cols)
    x = [numeric(c, df) for c in cols]
    means = np.array([m or 0.0 for m in df.agg(*[F.avg(c).alias(f"_{i}") for i, c in enumerate(x)]).first()])

    def products(rows: np.ndarray) -> np.ndarray:
        there = ~np.isnan(rows)
        z, there = np.where(there, rows - means, 0.0), there.astype(float)
        return np.concatenate([(a.T @ b).ravel() for a, b in ((there, there), (z, there), (z * z, there), (z, z))])

    # [i, j] of ``total`` and ``squares`` is over the values of column i where column j is present.
    n, total, squares, both = sum_over_rows(df, [F.coalesce(c, F.lit(float("nan"))) for c in x], products, 4 * k * k).reshape(4, k, k)
    n = np.maximum(n, 1)
    spread = squares - total ** 2 / n
    spread[spread <= 1e-11 * squares] = np.nan  # What rounding leaves of a constant.
    r = np.clip((both - total * total.T / n) / np.sqrt(spread * spread.T), -1, 1)
    found = [(a, b, None if np.isnan(r[i, j]) else 1.0 if i == j else float(r[i, j]))
             for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(found, "row_var string, col_var string, r double")


def target_correlations(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """r of each predictor with the target, ranked from the largest (ties by name)."""
    aggs = []
    for i, c in enumerate(cols):
        x, y = numeric(c, df), numeric(target, df)
        aggs += [F.regr_count(y, x).alias(f"_n{i}"), F.regr_sxy(y, x).alias(f"_xy{i}"),
                 F.regr_sxx(y, x).alias(f"_xx{i}"), F.regr_syy(y, x).alias(f"_yy{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("variable"),
                 pearson(F.col(f"_xy{i}"), F.col(f"_xx{i}"), F.col(f"_yy{i}"), F.col(f"_n{i}")).alias("r"))
        for i, c in enumerate(cols)
    ])
    long = wide.select(F.inline(rows))
    # k predictors: a bounded list, ranked in one small window.
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("variable"))
    return long.withColumn("rank", F.row_number().over(w))
