"""Column naming and typing helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DecimalType, DoubleType, FloatType, IntegerType, LongType, NumericType, ShortType,
    StringType,
)


def col(name: str) -> Column:
    """Reference a column whose name may hold spaces, dots, hyphens or slashes."""
    return F.col("`" + name.replace("`", "``") + "`")


def numeric(name: str, df: DataFrame | None = None) -> Column:
    """The column as a double, with NaN turned into NULL so statistics skip it.

    Given the DataFrame, integer and decimal columns skip the NaN test (they
    cannot hold NaN), which keeps simple filters on them pushable to the scan.
    """
    c = col(name).cast("double")
    if df is not None and name in df.columns and not isinstance(df.schema[name].dataType, (FloatType, DoubleType)):
        return c
    return F.when(~F.isnan(c), c)


def is_numeric_type(dt) -> bool:
    return isinstance(dt, NumericType)


def is_integral_type(dt) -> bool:
    return isinstance(dt, (ByteType, ShortType, IntegerType, LongType))


def is_floating_type(dt) -> bool:
    return isinstance(dt, (FloatType, DoubleType, DecimalType))


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def rint_digits(c: Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, as ``rint(x * 10^d) / 10^d``."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
