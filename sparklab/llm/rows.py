"""Carrying whole rows through an operator, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame, **computed: Column) -> DataFrame:
    """``docs`` as one column ``row``, beside columns computed from it, which so can't clash with its own."""
    return docs.select(F.struct("*").alias("row"), *[c.alias(name) for name, c in computed.items()])


def unpacked(rows: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """The original ``columns`` again, followed by the ``added`` ones, which replace any of the same name."""
    return rows.select(*[F.col("row").getField(c).alias(c) for c in columns if c not in added], *added)
