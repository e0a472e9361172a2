"""Sums of vectors and matrices over all rows of a table.

A covariance matrix of k columns as k squared SQL aggregates makes plans that grow with the
square of the columns. Here each task multiplies its rows as NumPy matrices, one Arrow batch
at a time, and Spark adds up the tasks' results element by element.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_over_rows(df: DataFrame, columns: Sequence[Column], of_rows: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``of_rows(rows)``, a vector of ``size`` numbers, over all batches of rows.

    ``rows`` has one row per table row and one column per entry of ``columns``, none of which
    may be NULL. An empty table gives zeros.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += of_rows(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "part"])

    rows = df.select(*[c.cast("double").alias(f"_{i}") for i, c in enumerate(columns)])
    out = np.zeros(size)
    for r in rows.mapInArrow(scan, "at bigint, part double").groupBy("at").agg(F.sum("part").alias("total")).collect():
        out[r["at"]] = r["total"]
    return out


def means_and_covariances(df: DataFrame, columns: Sequence[Column]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and population covariances of ``columns`` (none NULL), from one pass.

    Values are taken relative to the medians of a few rows, which only serves the precision.
    """
    k = len(columns)
    few = df.select(*[c.cast("double").alias(f"_{i}") for i, c in enumerate(columns)]).limit(101).collect()
    centre = np.median(np.array(few, float), axis=0) if few else np.zeros(k)

    def products(rows: np.ndarray) -> np.ndarray:
        x = np.column_stack([np.ones(len(rows)), rows - centre])
        return (x.T @ x).ravel()

    sums = sum_over_rows(df, columns, products, (k + 1) ** 2).reshape(k + 1, k + 1)
    n = max(sums[0, 0], 1.0)
    offset = sums[0, 1:] / n
    return int(sums[0, 0]), centre + offset, sums[1:, 1:] / n - np.outer(offset, offset)


def moments_by_part(df: DataFrame, columns: Sequence[Column], part: Column, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """A centre near the data, and for each part (0 to ``parts - 1``) the product sums of ``(1, columns - centre)``, from one pass.

    Such sums can be added and subtracted, so the moments of any union of parts need no further pass.
    """
    k = len(columns)
    few = df.select(*[c.cast("double").alias(f"_{i}") for i, c in enumerate(columns)]).limit(101).collect()
    centre = np.median(np.array(few, float), axis=0) if few else np.zeros(k)

    def products(rows: np.ndarray) -> np.ndarray:
        x = np.column_stack([np.ones(len(rows)), rows[:, :-1] - centre])
        return np.concatenate([(x[own].T @ x[own]).ravel() for own in (rows[:, -1] == p for p in range(parts))])

    return centre, sum_over_rows(df, [*columns, part], products, parts * (k + 1) ** 2).reshape(parts, k + 1, k + 1)
