"""Packing documents into training sequences of equal length with hardly any padding.

Documents are turned into token ids and placed one after another, as they come. Whole sequences
are cut off long documents; what is left goes into the partly filled sequence that keeps the sum
of squares of the numbers of sequences at each fill level smallest. This keeps all levels
about equally common, so that a fitting gap exists for most documents and hardly any is cut.

Each task packs its own share of the rows. Should too many sequences stay open, as happens when
all documents are just over half a sequence long, and at the end of a task, the open ones are
poured together, which cuts one document for each sequence that gets full. The last few ids of a
task make sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.sources.tables import read_table

SEQUENCE = 2048
#: Open sequences of a task, at most.
MAX_OPEN = 1000
#: Words whose ids a Python worker remembers, about; twice as many at most.
WORDS = 400_000
ID_BYTES = 4

#: A piece of a document: its id, the ids before the piece, the piece's ids and the document's number of ids.
Piece = tuple[object, int, bytes, int]


#: Punctuation that ends a word. A tokenizer splits there in any case, and most words are known without it.
_CLOSING = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class _Words(dict):
    """The ids of words, which ``encode`` finds when a word is first looked up."""

    def __init__(self, encode: Callable[[bytes], bytes], before: dict[bytes, bytes]):
        self.encode, self.before = encode, before

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self.before.get(word) or self.encode(word)
        return ids


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers, by a lower-casing tokenizer whose tokens never span white space.

    Words recur, so each is encoded once and then looked up. When ``WORDS`` are known, those not
    met since the last such moment are forgotten.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # A task has one core.
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # Words of Latin letters need no cleaning or splitting, only each letter as the tokenizer's model spells it.
        spelt = {c: self._spelt(c) for c in map(chr, range(0x250)) if c.isalpha()}
        self.spelling = str.maketrans({c: pieces[0] for c, pieces in spelt.items() if len(pieces) == 1})
        self.letters = re.compile(f"[{''.join(map(chr, self.spelling))}]+")
        self.known = _Words(self._encoded, {})

    def __call__(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text."""
        if len(self.known) > WORDS:
            self.known.before = {}
            self.known = _Words(self._encoded, self.known)
        # Marks such as <|endoftext|> are one token, and only in lower case.
        words = text.split() if b"<|" in text else text.lower().split()
        return b"".join(map(self.known.__getitem__, words))

    def _spelt(self, text: str) -> list[str]:
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def _encoded(self, word: bytes) -> bytes:
        stem = word.rstrip(_CLOSING)
        if len(stem) < len(word) and stem[-1:].isalnum() and b"<|" not in word:
            return self.known[stem] + self.known[word[len(stem):]]
        text = word.decode()
        if self.letters.fullmatch(text):
            ids = [t.id for t in self.model.tokenize(text.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a Python worker, whose words all its tasks share."""
    return WordEncoder(path)


class Packer:
    """The open sequences of one task, by fill level.

    ``full`` collects the finished sequences, each a list of pieces.
    """

    def __init__(self, size: int = SEQUENCE, most: int = MAX_OPEN):
        self.size, self.most = size, most
        self.count = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}
        self.full: list[list[Piece]] = []

    def add(self, doc_id: object, ids: bytes) -> None:
        total, width = len(ids) // ID_BYTES, self.size * ID_BYTES
        whole = len(ids) - len(ids) % width
        self.full += [[(doc_id, at // ID_BYTES, ids[at:at + width], total)] for at in range(0, whole, width)]
        if whole < len(ids):
            self._place((doc_id, whole // ID_BYTES, ids[whole:], total))
        if self.count.sum() > self.most:
            self.pour()

    def _place(self, piece: Piece) -> None:
        length = len(piece[2]) // ID_BYTES
        before = self.count[:self.size - length + 1]
        after = 2 * self.count[length:] + 1
        after[-1] = 0  # A full sequence is at no level.
        change = np.where(before > 0, after - 2 * before + 1, np.iinfo(np.int64).max)
        change[0] = after[0]  # A new sequence.
        level = len(change) - 1 - int(change[::-1].argmin())
        self._put(level + length, (self._take(level) if level else []) + [piece])

    def _take(self, level: int) -> list[Piece]:
        self.count[level] -= 1
        return self.open[level].pop()

    def _put(self, level: int, pieces: list[Piece]) -> None:
        if level == self.size:
            self.full.append(pieces)
        else:
            self.count[level] += 1
            self.open.setdefault(level, []).append(pieces)

    def pour(self, last: bool = False) -> None:
        """Fill sequences from the open ones, fullest first. One stays open; the ``last`` one is cut into powers of two."""
        pieces = [p for level in sorted(self.open, reverse=True) for sequence in self.open[level] for p in sequence]
        rest = int(self.count @ np.arange(self.size + 1))
        self.open, self.count[:] = {}, 0
        pieces.reverse()
        while rest:
            length = self.size if rest >= self.size else 1 << (rest.bit_length() - 1) if last else rest
            sequence, room = [], length * ID_BYTES
            while room:
                doc_id, start, ids, total = pieces.pop()
                if len(ids) > room:
                    pieces.append((doc_id, start + room // ID_BYTES, ids[room:], total))
                    ids = ids[:room]
                sequence.append((doc_id, start, ids, total))
                room -= len(ids)
            if last:
                self.full.append(sequence)
            else:
                self._put(length, sequence)
            rest -= length


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(docs: DataFrame, tokenizer: str | None = None, end: int = 1, size: int = SEQUENCE,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of all documents with their places: ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``.

    ``start`` counts the document's ids before the piece and ``doc_tokens`` all of them, with the ``end`` id that closes
    each document. ``ids`` are little-endian 32-bit numbers. ``tokenizer`` is a file that every executor can read
    (default: ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names there).

    A NULL or empty text is its end id alone. Keys may repeat or be NULL: rows are packed one by one. Sequence ids are
    unique, but which rows share a sequence depends on the partitioning.
    """
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, packer = word_encoder(tokenizer or default_tokenizer()), Packer(size)
        close = np.array([end], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 33

        def finished() -> pd.DataFrame:
            nonlocal number
            rows = []
            for sequence in packer.full:
                offset = 0
                for doc_id, start, ids, total in sequence:
                    length = len(ids) // ID_BYTES
                    rows.append((doc_id, start, length, ids, total, number, offset))
                    offset += length
                number += 1
            packer.full = []
            return pd.DataFrame(rows, columns=columns)

        for rows in batches:
            keys = rows["key"].astype(object).where(rows["key"].notna(), None)
            for i, (doc_id, text_) in enumerate(zip(keys, rows["text"]), 1):
                packer.add(doc_id, encode(text_ or b"") + close)
                if i % 1000 == 0:
                    yield finished()
            yield finished()
        packer.pour(last=True)
        yield finished()

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")).mapInPandas(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return found.withColumnRenamed("doc_id", key)


def sequences(pieces: DataFrame) -> DataFrame:
    """``(sequence_id, length, ids)``: the token ids of every sequence of :func:`packed_pieces`, ready for training."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    joined = F.aggregate(parts, F.lit(b""), lambda a, b: F.concat(a, b))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    return packed_pieces(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
