"""Labelled documents for the classifiers of this subpackage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5

#: Classifiers learn from at most about so many labelled documents, picked by a hash of their ids.
MAX_LABELLED = 200_000


def fold(doc_id: Column) -> Column:
    """A document's fold, 0 to 4, fixed by its id; fold 0 is held out from all training. NULL ids are held out too."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS, F.lit(0)).cast("int")


def with_labels(rows: DataFrame, labels: DataFrame, label: str, most: int = MAX_LABELLED) -> DataFrame:
    """``rows`` that may be learnt from, with their 0/1 ``label`` column as a double and their ``fold`` (1 to 4).

    Of repeated labels for one document the largest counts; NULL labels are left out. The
    labels in use are bounded by ``most``, so they are broadcast and no text is shuffled.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & (fold(F.col("doc_id")) > 0))
             .groupBy("doc_id").agg(F.max(label).cast("double").alias("label")))
    n = known.count()
    picked = known if n <= most else known.where(F.abs(F.shiftright(F.xxhash64("doc_id"), 1)) < (most << 62) // n)
    return rows.join(F.broadcast(picked), "doc_id").withColumn("fold", fold(F.col("doc_id")))
