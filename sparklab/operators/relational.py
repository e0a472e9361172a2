"""Projections, filters, orderings, top-k, shares and latest-version selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from sparklab.functions.columns import col
from sparklab.functions.ranking import global_rank


def select_features(df: DataFrame, target: str | None = None, include: Sequence[str] | None = None,
                    drop: Sequence[str] = (), kind: str | None = None) -> DataFrame:
    """Keep columns by name or by kind ('numeric' or 'string'); the target stays last."""
    names = list(include) if include is not None else df.columns
    if kind == "numeric":
        names = [n for n in names if isinstance(df.schema[n].dataType, NumericType)]
    elif kind == "string":
        names = [n for n in names if isinstance(df.schema[n].dataType, StringType)]
    names = [n for n in names if n not in set(drop) and n != target]
    if target is not None:
        names.append(target)
    return df.select(*[col(n) for n in names])


def filter_rows(df: DataFrame, equals: Mapping | None = None, between: Mapping | None = None,
                isin: Mapping | None = None) -> DataFrame:
    """Conjunction of equality, inclusive ranges and membership; NULL never matches."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (col(c) == F.lit(v))
    for c, (lo, hi) in (between or {}).items():
        cond = cond & col(c).between(lo, hi)
    for c, vs in (isin or {}).items():
        cond = cond & col(c).isin(list(vs))
    return df.where(F.coalesce(cond, F.lit(False)))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.na.drop(subset=list(cols))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return df.withColumns({c: col(c).cast(t) for c, t in types.items()})


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Text to double; unparseable text becomes NULL."""
    return df.withColumns({c: col(c).try_cast("double") for c in cols})


def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Order by one or more keys, missing values last."""
    asc = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*[col(b).asc_nulls_last() if a else col(b).desc_nulls_last() for b, a in zip(by, asc)])


def head_tail(df: DataFrame, order: Sequence[Column], reverse: Sequence[Column], n: int = 5,
              columns: Sequence[str] | None = None) -> DataFrame:
    """First and last ``n`` rows in a given order, with part ('head'/'tail') and rank.

    Each side is a distributed top-n (``TakeOrderedAndProject``); only 2n rows move.
    """
    cols = [col(c) for c in (columns or df.columns)]
    head = df.orderBy(*order).limit(n).select(*cols)
    tail = df.orderBy(*reverse).limit(n).select(*cols)
    w_head = Window.orderBy(*order)
    w_tail = Window.orderBy(*reverse)
    # Windows over at most n rows each.
    h = head.select(F.lit("head").alias("part"), F.row_number().over(w_head).alias("rank"), *cols)
    t = tail.select(F.lit("tail").alias("part"), F.row_number().over(w_tail).alias("rank"), *cols)
    return h.unionByName(t)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered 1..k (distributed top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_groups(df: DataFrame, by: str, value: str, k: int) -> DataFrame:
    """The ``k`` groups with the largest total, ties by key; rows without a group are left out."""
    totals = df.where(col(by).isNotNull()).groupBy(col(by)).agg(F.sum(col(value)).alias("total"))
    return top_k(totals, [F.col("total").desc_nulls_last(), col(by).asc()], k)


def argmax_group(df: DataFrame, by: str, value: str) -> DataFrame:
    """The group with the largest total and that total; the smallest key wins a tie, no key is no group."""
    totals = df.where(col(by).isNotNull()).groupBy(col(by)).agg(F.sum(col(value)).alias("total"))
    return totals.orderBy(F.col("total").desc_nulls_last(), col(by).asc()).limit(1)


def share_of_total(df: DataFrame, by: Sequence[str], value: str | None = None, digits: int | None = None) -> DataFrame:
    """Group total (or row count) and its percent of the grand total; rows without a group are left out of both.

    The grand total is a one-row aggregate applied as a literal.
    """
    agg = F.count(F.lit(1)) if value is None else F.sum(col(value))
    df = df.na.drop(subset=list(by))
    per = df.groupBy(*[col(b) for b in by]).agg(agg.alias("total"))
    grand = df.agg(agg.alias("g")).first()["g"]
    out = per
    pct = F.try_divide(F.col("total") * F.lit(100.0), F.lit(grand))
    if digits is not None:
        pct = F.rint(pct * F.lit(10.0 ** digits)) / F.lit(10.0 ** digits)
    return out.withColumn("percent", pct)


def entity_series(df: DataFrame, entity: str, period: str, entities: Sequence | None = None,
                  between: tuple | None = None, seq_col: str = "seq") -> DataFrame:
    """Rows of chosen entities in an inclusive period range, numbered 1.. in period order per entity."""
    out = df
    if entities is not None:
        out = out.where(col(entity).isin(list(entities)))
    if between is not None:
        out = out.where(col(period).between(between[0], between[1]))
    w = Window.partitionBy(col(entity)).orderBy(col(period))
    return out.withColumn(seq_col, F.row_number().over(w))


def latest_by_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Keep, per key, the row with the latest ``version``; exact copies collapse.

    A grouped ``max_by`` (partial aggregation, no sort of whole key groups).
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[col(c) for c in others])
    # Latest version first; rows tied on it are ordered by their contents, so a
    # recomputed task always picks the same row.
    order = F.struct(col(version), *[col(c) for c in others if c != version])
    latest = df.groupBy(*[col(k) for k in keys]).agg(F.max_by(packed, order).alias("_r"))
    return latest.select(*[col(k) for k in keys], *[F.col(f"_r.`{c}`").alias(c) for c in others])


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row in a total order without gathering all rows in one task."""
    return global_rank(df, order, rank_col)
