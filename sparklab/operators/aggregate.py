"""Grouped statistics and reshaping.

Rows with a NULL group key are left out, as grouped summaries usually do.
Moments run as partial plus final aggregates; quantiles use the exact
two-pass selection, so no group's values are buffered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklab.functions.columns import col, numeric
from sparklab.functions.joins import broadcast_if_small
from sparklab.functions.stats import moments, quantile_table, to_long
from sparklab.sources.storage import materialize

_STATS = {
    "sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max, "std": F.stddev_samp, "count": F.count,
}


def _keyed(df: DataFrame, by: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for b in by:
        cond = cond & col(b).isNotNull()
    return df.where(cond)


def group_aggregate(df: DataFrame, by: Sequence[str], aggs: dict[str, tuple[str, str | None]]) -> DataFrame:
    """Named statistics per group: ``{out: (stat, column)}`` with stat in sum, mean,
    min, max, std, median, count (column None counts rows)."""
    exprs = []
    middles = {out: c for out, (stat, c) in aggs.items() if stat == "median"}
    for out, (stat, c) in aggs.items():
        if stat == "median":
            continue
        if stat == "count" and c is None:
            exprs.append(F.count(F.lit(1)).alias(out))
        else:
            exprs.append(_STATS[stat](numeric(c)).alias(out))
    out = _keyed(df, by).groupBy(*[col(b) for b in by]).agg(*exprs or [F.count(F.lit(1)).alias("_rows")])
    for name, c in middles.items():
        median = grouped_quantiles(df, by, [c], [0.5], [name]).select(*[col(b) for b in by], col(name))
        out = out.join(broadcast_if_small(median), list(by), "left")
    return out.select(*[col(b) for b in by], *[col(name) for name in aggs])


def grouped_quantiles(df: DataFrame, by: Sequence[str], cols: Sequence[str], probs: Sequence[float],
                      names: Sequence[str]) -> DataFrame:
    """Exact quantiles per (group, variable), with the group's ``n``, ``low`` and ``high``."""
    return quantile_table(to_long(_keyed(df, by), by, cols), [*by, "variable"], probs, names)


def _with_moments(df: DataFrame, by: list[str], cols: Sequence[str], quantiles: DataFrame) -> DataFrame:
    """Moments per (group, variable), taken about each variable's minimum, beside its quantiles."""
    minima = {r["variable"]: r["low"] for r in quantiles.groupBy("variable").agg(F.min("low").alias("low")).collect()}
    beside = quantiles.drop("n", "low", "high")
    return moments(_keyed(df, by), by, cols, minima).join(broadcast_if_small(beside), by + ["variable"], "left")


def group_describe(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, q1, median, q3, max per (group, variable)."""
    by = list(by)
    out = _with_moments(df, by, cols, grouped_quantiles(df, by, cols, [0.25, 0.5, 0.75], ["q1", "median", "q3"]))
    return out.select(*[col(b) for b in by], "variable", "count", "mean", "std", "min", "q1", "median", "q3", "max")


def group_summary(df: DataFrame, by: Sequence[str], cols: Sequence[str],
                  stats: Sequence[str] = ("mean", "median", "min", "max", "std")) -> DataFrame:
    """The chosen statistics per (group, variable): any of count, mean, median, min, max, std (of the sample) and var_pop."""
    by = list(by)
    if "median" in stats:
        out = _with_moments(df, by, cols, grouped_quantiles(df, by, cols, [0.5], ["median"]))
    else:
        out = moments(_keyed(df, by), by, cols)
    return out.select(*[col(b) for b in by], "variable", *stats)


def factor_report(df: DataFrame, factors: Sequence[str], value: str) -> DataFrame:
    """``(factor, level, orders, mean, median, std, explained)``: ``value`` per level of each category, and the share
    of its variance that the category explains (NULL where ``value`` doesn't vary).

    All factors are stacked and grouped together. A row counts for every factor in which it has a level.
    """
    levels = F.array(*[F.struct(F.lit(f).alias("factor"), col(f).cast("string").alias("level")) for f in factors])
    rows = df.select(numeric(value, df).alias("value"), F.inline(levels)).where("level IS NOT NULL")
    found = materialize(group_summary(rows, ["factor", "level"], ["value"], ["count", "mean", "median", "std"]))
    within = found.groupBy("factor").agg(F.sum((F.col("count") - 1) * F.coalesce(F.col("std") * F.col("std"), F.lit(0.0))).alias("within"))
    whole = group_summary(rows, ["factor"], ["value"], ["count", "min", "max", "var_pop"])
    share = whole.join(within, "factor").select("factor", F.when(
        F.col("max") > F.col("min"), F.greatest(F.lit(0.0), 1 - F.col("within") / (F.col("var_pop") * F.col("count")))).alias("explained"))
    return found.join(F.broadcast(share), "factor").select(  # One row per factor.
        "factor", "level", F.col("count").alias("orders"), "mean", "median", "std", "explained")


def group_values_list(df: DataFrame, by: str, column: str, stat: str = "mean") -> DataFrame:
    """One row: sorted group keys, each group's statistic aligned with them, and a key-to-value map.

    The per-group aggregate is partial then final; only the group results
    (one row per level) are gathered into the arrays.
    """
    per = group_aggregate(df, [by], {"_v": (stat, column)})
    packed = per.agg(F.sort_array(F.collect_list(F.struct(col(by).alias("k"), F.col("_v").alias("v")))).alias("p"))
    return packed.select(
        F.transform("p", lambda s: s["k"]).alias("levels"),
        F.transform("p", lambda s: s["v"]).alias("means"),
        F.map_from_entries("p").alias("mapping"),
    )


def event_rate(df: DataFrame, outcome: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows, positives and mean of a 0/1 outcome, overall or per group."""
    y = col(outcome)
    return _keyed(df, by).groupBy(*[col(b) for b in by]).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y == 1).alias("positives"), F.avg(y.cast("double")).alias("rate"))


def cross_counts(df: DataFrame, x: str, hue: str | None = None) -> DataFrame:
    """Row counts per (x, hue) combination that occurs; rows without one of them are left out."""
    keys = [x] + ([hue] if hue else [])
    return _keyed(df, keys).groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("count"))


def pivot_wide(df: DataFrame, index: Sequence[str], columns: str, values: str, levels: Sequence,
               names: Sequence[str] | None = None) -> DataFrame:
    """Long to wide with no aggregation: one output column per level.

    A cell with two values is an error; an absent cell is NULL. ``levels`` is
    the explicit column list, which keeps the output schema independent of the
    data and avoids an extra pass to discover it.
    """
    names = list(names) if names is not None else [str(l) for l in levels]
    grouped = df.groupBy(*[col(i) for i in index])
    aggs = []
    for lvl, name in zip(levels, names):
        hit = col(columns) == F.lit(lvl)
        n = F.count_if(hit)
        aggs.append(F.when(n <= 1, F.max(F.when(hit, col(values))))
                    .otherwise(F.raise_error(F.lit(f"pivot cell {name} has more than one value")))
                    .alias(name))
    return grouped.agg(*aggs)
