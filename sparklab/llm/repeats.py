"""Removal of passages that an earlier document already holds, by seed and extend.

Documents are cut into overlapping windows of ``length`` words, each represented by its
winnowed anchor (see ``winnow``). Joining documents on anchors gives the seeds: anchors
that several documents share. From a seed the match is extended both ways over the windows
that the anchor stands for; windows found in a document with a smaller id are repeats,
and overlapping ones merge into maximal repeated spans, whose words are removed.
Windows are judged on the input, so the order of removal doesn't matter.

A passage that very many documents share costs one row for each of them: shared hashes are
reduced to their smallest document, never paired up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.llm.stages import stage
from sparklab.llm.winnow import sequence_hashes, window_anchors, word_hashes
from sparklab.sources.tables import read_table

LENGTH = 13
ANCHOR = 5

#: Stands for a missing id, so that such documents come after all others.
_LAST = (1 << 63) - 1


def _hashes(column: pa.Array) -> Iterator[np.ndarray]:
    return (word_hashes((t.as_py() or b"").split()) for t in column)


def _rows(ids: pa.Array, per_row: list[np.ndarray], name: str) -> pa.RecordBatch:
    values = np.concatenate([np.empty(0, np.int64), *per_row])
    rows = ids.take(pa.array(np.repeat(np.arange(len(ids)), [len(x) for x in per_row])))
    return pa.RecordBatch.from_arrays([rows, pa.array(values)], ["doc", name])


def _anchors(texts: DataFrame, length: int, k: int) -> DataFrame:
    """``(doc, anchor)`` for every anchor of every text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                yield _rows(part.column("doc"), [np.unique(window_anchors(h, length, k)[0])
                                                 for h in _hashes(part.column("text"))], "anchor")

    return texts.select("doc", "text").mapInArrow(scan, "doc bigint, anchor bigint")


def _seeded_windows(seeded: DataFrame, length: int, k: int) -> DataFrame:
    """``(doc, window)`` for the windows whose anchor is in ``seeds``, without later copies of whole texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part, found = batch.slice(i, 500), []
                for text, seeds, copies in zip(part.column("text"), part.column("seeds"), part.column("copies")):
                    if _is_copy(text, copies):
                        found.append(np.empty(0, np.int64))
                        continue
                    anchors, first, windows = window_anchors(word_hashes((text.as_py() or b"").split()), length, k)
                    kept = np.isin(anchors, seeds.values.to_numpy())
                    found.append(np.unique(windows[np.repeat(kept, np.diff(first, append=len(windows)))]))
                yield _rows(part.column("doc"), found, "window")

    return seeded.mapInArrow(scan, "doc bigint, window bigint")


def _is_copy(text: pa.Scalar, copies: pa.Scalar) -> bool:
    return bool(copies.is_valid and len(copies) and hashlib.md5(text.as_py() or b"").digest() in copies.as_py())


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that occur in several documents, each with the smallest of them."""
    return (rows.groupBy(key).agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
            .where("first_doc < last_doc").select(key, "first_doc"))


def _seeds(texts: DataFrame, length: int, k: int) -> DataFrame:
    """Per document its shared anchors, and the digests of its texts that copy an earlier document whole."""
    anchors = _anchors(texts, length, k)
    digests = texts.select("doc", F.unhex(F.md5("text")).alias("digest"))
    copies = digests.join(_shared(digests, "digest"), "digest").where("doc > first_doc").select("doc", "digest")
    shared = anchors.join(_shared(anchors, "anchor"), "anchor", "left_semi")
    return (shared.select("doc", "anchor", F.lit(None).cast("binary").alias("digest"))
            .unionByName(copies.select("doc", F.lit(None).cast("bigint").alias("anchor"), "digest"))
            .groupBy("doc").agg(F.collect_list("anchor").alias("seeds"), F.collect_set("digest").alias("copies")))


def _without_repeats(marked: DataFrame, length: int, id_type: str) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part, kept, n_words, n_removed = batch.slice(i, 500), [], [], []
                for text, copies, repeats in zip(part.column("text"), part.column("copies"), part.column("repeats")):
                    words = (text.as_py() or b"").split()
                    gone = np.zeros(len(words), bool)
                    if len(words) >= length and _is_copy(text, copies):
                        gone[:] = True
                    elif repeats.is_valid:
                        gone = _covered(word_hashes(words), repeats.values.to_numpy(), length)
                    n_words.append(len(words))
                    n_removed.append(int(gone.sum()))
                    kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                     pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])

    return (marked.mapInArrow(scan, f"doc_id {id_type}, n_words bigint, n_removed bigint, kept binary")
            .withColumn("kept", F.col("kept").cast("string")))


def _covered(hashes: np.ndarray, repeats: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a window whose hash is among ``repeats``."""
    starts = np.flatnonzero(np.isin(sequence_hashes(hashes, length), repeats))
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Documents without the passages of ``length`` words or more that a smaller ``doc_id`` also has.

    Returns ``(doc_id, n_words, n_removed, kept)``, ``kept`` being the remaining words
    joined by single spaces. Words are runs of anything but ASCII white space and are
    compared as they are. A NULL text has no words. A NULL ``doc_id`` counts as larger than
    all others. Rows that repeat an id don't remove each other's words.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST)).alias("doc"), "doc_id",
                        F.col("text").cast("binary").alias("text"))
    spark = docs.sparkSession
    seeds = stage(spark, "repeat-seeds", lambda: _seeds(texts, length, anchor))
    windows = stage(spark, "repeat-windows", lambda: _seeded_windows(texts.join(seeds, "doc"), length, anchor))
    repeats = (windows.join(_shared(windows, "window"), "window").where("doc > first_doc")
               .groupBy("doc").agg(F.collect_list("window").alias("repeats")))
    marked = texts.join(seeds.select("doc", "copies"), "doc", "left").join(repeats, "doc", "left")
    return _without_repeats(marked, length, id_type)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside passages of 13 words that an earlier document holds, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
