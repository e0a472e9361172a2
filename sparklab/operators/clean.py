"""Cleaning: label repair, range validation, imputation, outlier fences and capping.

Statistics (medians, quartiles, means) are computed in one pass over all the
columns involved and brought back as literals; the cleaned table is then a
single projection over the scan, so the plan does not grow with every step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sparklab.functions.columns import col, is_integral_type, numeric, numeric_columns
from sparklab.functions.stats import column_quantiles


@dataclass(frozen=True)
class RangeRule:
    """Valid range of a column; ``None`` leaves a bound open."""
    column: str
    lower: float | None = None
    upper: float | None = None

    def violated(self, x: Column) -> Column:
        cond = F.lit(False)
        if self.lower is not None:
            cond = cond | (x < F.lit(float(self.lower)))
        if self.upper is not None:
            cond = cond | (x > F.lit(float(self.upper)))
        return F.coalesce(cond, F.lit(False))


def canonicalize_labels(df: DataFrame, column: str, mapping: Mapping[str, str], out: str | None = None) -> DataFrame:
    """Strip whitespace, lower-case and map a label; labels not in the map become NULL."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    key = F.lower(F.regexp_replace(col(column), r"^\s+|\s+$", ""))
    return df.withColumn(out or column, F.try_element_at(m, key))


def range_violations(df: DataFrame, rules: Sequence[RangeRule], id_cols: Sequence[str]) -> DataFrame:
    """One row per (input row, violated rule): ids, variable, value, lower, upper.

    A value strictly outside its range violates the rule; NULL never does.
    Each row's violations are built as an array and exploded, so the input is
    read once whatever the number of rules.
    """
    items = F.array(*[
        F.struct(
            r.violated(numeric(r.column)).alias("bad"), F.lit(r.column).alias("variable"),
            numeric(r.column).alias("value"),
            F.lit(None if r.lower is None else float(r.lower)).cast("double").alias("lower"),
            F.lit(None if r.upper is None else float(r.upper)).cast("double").alias("upper"),
        )
        for r in rules
    ])
    bad = F.filter(items, lambda s: s["bad"])
    exploded = df.select(*[col(c) for c in id_cols], F.explode(bad).alias("_v"))
    return exploded.select(*[col(c) for c in id_cols], "_v.variable", "_v.value", "_v.lower", "_v.upper")


def nullify_out_of_range(df: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    """Set values outside their range to NULL; the row stays."""
    return df.withColumns({
        r.column: F.when(~r.violated(col(r.column)), col(r.column)) for r in rules
    })


def medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    q = column_quantiles(df, list(cols), [0.5])
    return {c: q[c][0] for c in cols}


def impute_values(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill NULLs (and NaN) of each column with a literal, keeping the column's type.

    An integer column becomes double if its fill value is a float, so no fraction is lost.
    """
    out = {}
    for c, v in values.items():
        if v is None:
            continue
        dt = df.schema[c].dataType
        x = col(c)
        if isinstance(v, float) and is_integral_type(dt):
            x, dt = x.cast("double"), DoubleType()
        elif dt.typeName() in ("double", "float"):
            x = F.when(~F.isnan(x), x)
        out[c] = F.coalesce(x, F.lit(v).cast(dt))
    return df.withColumns(out) if out else df


def _to_fill(df: DataFrame, cols: Sequence[str] | None) -> list[str]:
    """``cols``, or by default the numeric columns but for whole-number ones without gaps, such as ids."""
    if cols is not None:
        return list(cols)
    found = numeric_columns(df)
    whole = [c for c in found if is_integral_type(df.schema[c].dataType)]
    gaps = df.agg(*[F.count_if(col(c).isNull()).alias(f"_{i}") for i, c in enumerate(whole)]).first() if whole else ()
    filled = {c for c, n in zip(whole, gaps) if not n}
    return [c for c in found if c not in filled]


def impute_median(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Fill each column's NULLs with its interpolated median; by default in all numeric columns that have any.

    A whole-number column that is filled becomes a double.
    """
    cols = _to_fill(df, cols)
    return impute_values(df, medians(df, cols))


def impute_mean(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Fill each column's NULLs with its mean; columns and types as in :func:`impute_median`."""
    cols = _to_fill(df, cols)
    if not cols:
        return df
    row = df.agg(*[F.avg(numeric(c)).alias(c) for c in cols]).first()
    return impute_values(df, {c: row[c] for c in cols})


def modes(df: DataFrame, cols: Sequence[str]) -> dict:
    """Most frequent non-NULL value per column, the smallest on a tie.

    Counted per (column, value) with partial aggregation, then the best value
    per column is picked with ``min_by``, so no value's rows meet in one task.
    """
    cols = list(cols)
    out = {}
    for c in cols:
        freq = df.where(col(c).isNotNull()).groupBy(col(c).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        r = freq.agg(F.min_by("v", F.struct((-F.col("n")).alias("k"), F.col("v"))).alias("m")).first()
        out[c] = r["m"]
    return out


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill each column's NULLs with its most frequent value (the smallest on a tie)."""
    return impute_values(df, modes(df, cols))


def impute_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill NULLs with caller-chosen literals such as 'Unknown'."""
    return impute_values(df, values)


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> dict[str, tuple]:
    """``{column: (q1, q3, iqr, lower, upper)}`` with exact interpolated quartiles."""
    q = column_quantiles(df, list(cols), [0.25, 0.75])
    out = {}
    for c in cols:
        q1, q3 = q[c]
        if q1 is None:
            out[c] = (None, None, None, None, None)
        else:
            iqr = q3 - q1
            out[c] = (q1, q3, iqr, q1 - k * iqr, q3 + k * iqr)
    return out


def iqr_summary(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per column: q1, q3, iqr, fences and the count of values strictly beyond them."""
    fences = iqr_fences(df, cols, k)
    counts = df.agg(*[
        F.count_if((numeric(c) < F.lit(fences[c][3])) | (numeric(c) > F.lit(fences[c][4]))).alias(f"_o{i}")
        for i, c in enumerate(cols)
    ])
    rows = F.array(*[
        F.struct(F.lit(c).alias("variable"),
                 *[F.lit(fences[c][j]).cast("double").alias(n) for j, n in enumerate(["q1", "q3", "iqr", "lower", "upper"])],
                 F.col(f"_o{i}").alias("outliers"))
        for i, c in enumerate(cols)
    ])
    return counts.select(F.inline(rows))


def iqr_outliers(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """One row per (input row, column) whose value lies strictly beyond the fences."""
    fences = iqr_fences(df, cols, k)
    rules = [RangeRule(c, fences[c][3], fences[c][4]) for c in cols if fences[c][0] is not None]
    return range_violations(df, rules, id_cols)


def clip_to(x: Column, lo, hi) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (``least``/``greatest`` would turn it into a bound)."""
    return F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)


def cap_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Clip each column to its 1.5-IQR fences."""
    fences = iqr_fences(df, cols, k)
    return df.withColumns({
        c: clip_to(col(c).cast("double"), fences[c][3], fences[c][4])
        for c in cols if fences[c][0] is not None
    })


def zscore_outliers(df: DataFrame, cols: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """Per column: mean, population std, count of |x - mean| / std > threshold (0 if std is 0)."""
    stats = df.agg(*[x for i, c in enumerate(cols)
                     for x in (F.avg(numeric(c)).alias(f"_m{i}"), F.stddev_pop(numeric(c)).alias(f"_s{i}"))]).first()
    aggs = []
    for i, c in enumerate(cols):
        m, s = stats[f"_m{i}"], stats[f"_s{i}"]
        if s:
            far = F.abs(numeric(c) - F.lit(m)) / F.lit(s) > F.lit(threshold)
            aggs.append(F.count_if(F.coalesce(far, F.lit(False))).alias(f"_o{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_o{i}"))
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("variable"), F.lit(stats[f"_m{i}"]).cast("double").alias("mean"),
                 F.lit(stats[f"_s{i}"]).cast("double").alias("std"), F.col(f"_o{i}").cast("long").alias("outliers"))
        for i, c in enumerate(cols)
    ])
    return counts.select(F.inline(rows))


def clean_table(df: DataFrame, rules: Sequence[RangeRule] = (), impute_cols: Sequence[str] = (),
                cap_cols: Sequence[str] = (), log_cols: Mapping[str, str] | None = None,
                labels: Mapping[str, Mapping[str, str]] | None = None, k: float = 1.5) -> DataFrame:
    """The whole cleaning flow, in order: canonical labels, out-of-range values to
    NULL, median imputation, clipping to the fences of the imputed columns, and
    ``ln(1 + x)`` columns (``log_cols`` maps a new column to its source).

    Two statistics passes (medians, then quartiles of the imputed columns);
    the result is one projection over the input with the statistics as literals.
    """
    out = df
    for c, mapping in (labels or {}).items():
        out = canonicalize_labels(out, c, mapping)
    out = nullify_out_of_range(out, rules)
    if cap_cols:
        # Capped columns become doubles before imputation, so a fractional
        # median is not truncated into an integer column.
        out = out.withColumns({c: col(c).cast("double") for c in cap_cols})
    if impute_cols:
        out = impute_values(out, medians(out, impute_cols))
    if cap_cols:
        out = cap_outliers(out, cap_cols, k)
    if log_cols:
        out = out.withColumns({new: F.log1p(col(src)) for new, src in log_cols.items()})
    return out
