"""Scalar transforms, scaling, binning and categorical encoding.

Fitted state (minimum and maximum, mean and standard deviation, level lists)
is a handful of numbers per column. It is computed once with one aggregate,
held on the driver, and applied as literals in a single projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklab.functions.bins import right_closed_bin
from sparklab.functions.columns import col, numeric, rint_digits
from sparklab.functions.joins import broadcast_if_small
from sparklab.functions.stats import skewness_aggs, skewness_from
from sparklab.sources.storage import materialize


def log_transform(df: DataFrame, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """``ln(1 + x)``; NULL for x <= -1."""
    return df.withColumns({c + suffix: F.log1p(numeric(c)) for c in cols})


def sqrt_transform(df: DataFrame, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """Square root; NULL for negative x (rather than NaN)."""
    return df.withColumns({c + suffix: F.when(numeric(c) >= 0, F.sqrt(numeric(c))) for c in cols})


def minmax_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(x - min) / (max - min)`` per column; 0 for a constant column."""
    row = df.agg(*[x for i, c in enumerate(cols)
                   for x in (F.min(numeric(c)).alias(f"_lo{i}"), F.max(numeric(c)).alias(f"_hi{i}"))]).first()
    out = {}
    for i, c in enumerate(cols):
        lo, hi = row[f"_lo{i}"], row[f"_hi{i}"]
        if lo is None:
            out[c] = F.lit(None).cast("double")
        elif hi == lo:
            out[c] = F.when(numeric(c).isNotNull(), F.lit(0.0))
        else:
            out[c] = (numeric(c) - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(out)


def zscore_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(x - mean) / sample std`` per column; 0 when the std is 0."""
    row = df.agg(*[x for i, c in enumerate(cols)
                   for x in (F.avg(numeric(c)).alias(f"_m{i}"), F.stddev_samp(numeric(c)).alias(f"_s{i}"))]).first()
    out = {}
    for i, c in enumerate(cols):
        m, s = row[f"_m{i}"], row[f"_s{i}"]
        if m is None:
            out[c] = F.lit(None).cast("double")
        elif not s:
            out[c] = F.when(numeric(c).isNotNull(), F.lit(0.0))
        else:
            out[c] = (numeric(c) - F.lit(m)) / F.lit(s)
    return df.withColumns(out)


@dataclass
class StandardScaler:
    """Mean and population standard deviation learned on training rows.

    A zero standard deviation counts as 1, so a constant feature maps to 0.
    """
    columns: list[str]
    means: list[float] = field(default_factory=list)
    stds: list[float] = field(default_factory=list)

    @classmethod
    def fit(cls, train: DataFrame, cols: Sequence[str]) -> "StandardScaler":
        row = train.agg(*[x for i, c in enumerate(cols)
                          for x in (F.avg(numeric(c)).alias(f"_m{i}"), F.stddev_pop(numeric(c)).alias(f"_s{i}"))]).first()
        means = [row[f"_m{i}"] or 0.0 for i in range(len(cols))]
        stds = [row[f"_s{i}"] if row[f"_s{i}"] else 1.0 for i in range(len(cols))]
        return cls(list(cols), means, stds)

    def expressions(self) -> dict[str, Column]:
        return {c: (numeric(c) - F.lit(m)) / F.lit(s) for c, m, s in zip(self.columns, self.means, self.stds)}

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.expressions())


def standard_scaler(train: DataFrame, cols: Sequence[str]) -> StandardScaler:
    return StandardScaler.fit(train, cols)


def compare_transforms(df: DataFrame, column: str) -> DataFrame:
    """Skewness, mean and sample std of a column under log, sqrt, min-max and z-score.

    The first pass gets min, max, mean and std; the second computes all five
    versions' moments in one aggregate.
    """
    x = numeric(column)
    row = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.avg(x).alias("m"), F.stddev_samp(x).alias("s")).first()
    lo, hi, m, s = row["lo"], row["hi"], row["m"], row["s"]
    versions = {
        "original": x,
        "log": F.log1p(x),
        "sqrt": F.when(x >= 0, F.sqrt(x)),
        "minmax": (F.when(x.isNotNull(), F.lit(0.0)) if lo is None or hi == lo else (x - F.lit(lo)) / F.lit(hi - lo)),
        "zscore": (F.when(x.isNotNull(), F.lit(0.0)) if not s else (x - F.lit(m)) / F.lit(s)),
    }
    aggs = []
    for i, (name, e) in enumerate(versions.items()):
        aggs += skewness_aggs(e, f"_t{i}") + [F.avg(e).alias(f"_t{i}_mean"), F.stddev_samp(e).alias(f"_t{i}_std")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("transform"), skewness_from(f"_t{i}").alias("skewness"),
                 F.col(f"_t{i}_mean").alias("mean"), F.col(f"_t{i}_std").alias("std"))
        for i, name in enumerate(versions)
    ])
    return wide.select(F.inline(rows))


def convert_units(df: DataFrame, cols: Sequence[str], multiply: float = 1.0, divide: float = 1.0,
                  digits: int = 2, suffix: str = "") -> DataFrame:
    """Linear unit conversion ``x * multiply / divide``, rounded half to even."""
    return df.withColumns({
        c + suffix: rint_digits(numeric(c) * F.lit(float(multiply)) / F.lit(float(divide)), digits) for c in cols
    })


def binarize(df: DataFrame, column: str, threshold: float, out: str) -> DataFrame:
    """0/1 from ``x >= threshold``."""
    return df.withColumn(out, (numeric(column) >= F.lit(threshold)).cast("int"))


def bin_equal_width(df: DataFrame, column: str, bins: int = 3, labels: Sequence[str] | None = None,
                    bin_col: str = "bin", label_col: str = "label") -> DataFrame:
    """Equal-width bins of [min, max] closed on the right, the first also holding min."""
    x = numeric(column)
    row = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        idx = F.lit(None).cast("int")
    else:
        idx = right_closed_bin(x, float(lo), float(hi), bins)
    out = df.withColumn(bin_col, idx)
    if labels is not None:
        out = out.withColumn(label_col, F.when(F.col(bin_col).isNotNull(), F.element_at(F.array(*[F.lit(l) for l in labels]), F.col(bin_col) + 1)))
    return out


def bin_by_edges(df: DataFrame, column: str, edges: Sequence[float], labels: Sequence[str] | None = None,
                 include_lowest: bool = False, bin_col: str = "bin", label_col: str = "label") -> DataFrame:
    """Bins of caller-given edges, closed on the right: bin i is (e_i, e_{i+1}].

    ``include_lowest`` also closes the first bin on the left. Values outside the
    edges, and missing values, get NULL.
    """
    x = numeric(column, df)
    edges = [float(e) for e in edges]
    idx = F.lit(0)
    for e in edges[1:-1]:
        idx = idx + F.when(x > F.lit(e), 1).otherwise(0)
    lower_ok = (x >= F.lit(edges[0])) if include_lowest else (x > F.lit(edges[0]))
    inside = lower_ok & (x <= F.lit(edges[-1]))
    out = df.withColumn(bin_col, F.when(inside, idx.cast("int")))
    if labels is not None:
        out = out.withColumn(label_col, F.when(F.col(bin_col).isNotNull(), F.element_at(F.array(*[F.lit(l) for l in labels]), F.col(bin_col) + 1)))
    return out


def category_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sorted levels (as text, code-point order) with 0-based codes, per column.

    Distinct values are found with a partial aggregate; codes come from a
    window partitioned by column over its (bounded) level list.
    """
    cols = list(cols)
    long = (df.select(*[col(c).cast("string").alias(c) for c in cols])
            .unpivot([], [col(c) for c in cols], "variable", "level")
            .where(F.col("level").isNotNull()).distinct())
    w = Window.partitionBy("variable").orderBy("level")
    return long.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def collect_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted level lists per column, brought to the driver to name the columns or codes of an encoding."""
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in sorted(category_levels(df, cols).collect(), key=lambda r: r["code"]):
        out[r["variable"]].append(r["level"])
    return out


def label_encode(df: DataFrame, cols: Sequence[str], levels: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Replace each value by its position among the column's sorted levels; unseen gives NULL.

    Without ``levels``, those of ``df`` itself are used and joined as a table, so a column
    may have any number of them.
    """
    if levels is None:
        found = materialize(category_levels(df, cols))
        for c in cols:
            codes = found.where(F.col("variable") == c).select(F.col("level").alias("_level"), F.col("code").alias("_code"))
            df = (df.join(broadcast_if_small(codes), col(c).cast("string") == F.col("_level"), "left")
                  .withColumn(c, F.col("_code")).drop("_level", "_code"))
        return df
    out = {}
    for c in cols:
        m = F.create_map(*[x for i, lvl in enumerate(levels[c]) for x in (F.lit(lvl), F.lit(i))])
        out[c] = F.try_element_at(m, col(c).cast("string")).cast("int")
    return df.withColumns(out)


def map_encode(df: DataFrame, column: str, mapping: Mapping, out: str | None = None) -> DataFrame:
    """Caller-chosen codes; an unmapped value becomes NULL."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(out or column, F.try_element_at(m, col(column)))


def one_hot(df: DataFrame, cols: Sequence[str], drop_first: bool = False,
            levels: Mapping[str, Sequence[str]] | None = None, keep_source: bool = False) -> DataFrame:
    """0/1 columns ``<column>_<level>`` in sorted level order, replacing the source column.

    A missing or unseen value gives all zeros.
    """
    levels = dict(levels) if levels is not None else collect_levels(df, cols)
    new = {}
    for c in cols:
        lv = list(levels[c])[1:] if drop_first else list(levels[c])
        for lvl in lv:
            new[f"{c}_{lvl}"] = F.coalesce((col(c).cast("string") == F.lit(lvl)).cast("int"), F.lit(0))
    out = df.withColumns(new)
    if not keep_source:
        out = out.drop(*cols)
    return out
