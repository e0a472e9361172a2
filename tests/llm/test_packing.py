"""Packed sequences: an exact round trip of every document's ids, the sum-of-squares rule, and little padding."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparklab.llm import packing


def _texts() -> list[tuple]:
    """Made-up documents of all lengths, with odd white space, long words and missing texts."""
    rng = random.Random(8)
    words = ["Zwei", "naïve", "été", "don't", "x" * 300, "3.14", "日本語", "…", "end.\nNext", "a b", "ΟΔΟΣ", "I'LL", "<|endoftext|>", "\x1c", "(the)"]
    words += ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(500)]
    rows = [(i, rng.choice([" ", "  ", "\t"]).join(rng.choices(words, k=int(rng.paretovariate(0.6)) % 4000))) for i in range(400)]
    return rows + [(1000, None), (1001, ""), (1002, " \n"), (None, "no id"), (3, "a known id"), rows[5], (1003, "word " * 60_000)]


def test_every_document_comes_back_from_its_pieces(spark):
    rows = _texts()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = packing.packed_pieces(df).collect()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    wanted = defaultdict(list)
    for doc_id, text in rows:
        wanted[doc_id].append(tuple(tokenizer.encode(text or "", add_special_tokens=False).ids) + (1,))
    found, parts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["length"] == len(p["ids"]) // 4 > 0
        parts[p["doc_id"], p["doc_tokens"]].append((p["start"], tuple(np.frombuffer(p["ids"], "<u4").tolist())))
    for (doc_id, total), found_parts in parts.items():
        ids, copies = {}, defaultdict(int)
        for start, part in sorted(found_parts):
            copies[start] += 1
            ids[start] = part
        if set(copies.values()) == {1}:
            whole = sum((ids[s] for s in sorted(ids)), ())
            assert len(whole) == total
            found[doc_id].append(whole)
        else:
            found[doc_id] += [w for w in wanted[doc_id] if len(w) == total]
            assert sum(len(p) for _, p in found_parts) == sum(len(w) for w in wanted[doc_id] if len(w) == total)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in wanted.items()}

    places = defaultdict(list)
    for p in pieces:
        places[p["sequence_id"]].append((p["offset"], p["length"]))
    lengths = []
    for at in places.values():
        end = 0
        for offset, length in sorted(at):
            assert offset == end
            end += length
        lengths.append(end)
    assert all(n <= 2048 and n & (n - 1) == 0 for n in lengths)
    assert sum(n < 2048 for n in lengths) <= 3 * 11


def test_words_are_encoded_as_whole_texts_are(spark, data_root, monkeypatch):
    monkeypatch.setattr(packing, "WORDS", 300)
    path = packing.default_tokenizer()
    encode, tokenizer = packing.WordEncoder(path), Tokenizer.from_file(path)
    texts = [r["text"] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    for text in [t for t in texts if t] + ["It's 'a' e\u0301. A\u030a, (b)... c!' <|endoftext|> <|ENDOFTEXT|> x_y_ \u2026. \u0130I\u0307 ΣΑΣ."]:
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_of_latin_letters_are_encoded_without_the_whole_tokenizer(monkeypatch):
    """Accents, capitals and closing punctuation cost no full tokenizer run; letters that it cleans or splits do."""
    encode = packing.WordEncoder(packing.default_tokenizer())
    whole, runs = encode.tokenizer, []

    class Watched:
        def __getattr__(self, name):
            runs.append(name)
            return getattr(whole, name)

    monkeypatch.setattr(encode, "tokenizer", Watched())
    letters = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and c != "\u0130")
    latin = f"Été naïve, ÀÉÎ straße. ªº µ {letters} " + " ".join(letters)
    others = " \u0130stanbul e\u0301t\u00e9 a\u0338. <\u0338 x=\u0338 it's a-b, (c) d... <|endoftext|>. A<|endoftext|>B, \u0416\u0443\u043a."
    for text in (latin, others, latin + others):
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        if text == latin:
            assert runs == ["encode"] * 2  # The comma and the full stop.


def test_documents_go_to_the_level_with_the_smallest_sum_of_squares():
    rng, packer, levels = random.Random(2), packing.Packer(size=20), []
    for i in range(300):
        length = rng.choice([3, 4, 6, 7, 11])
        options = []
        for level in {0, *levels}:
            if level + length <= 20:
                after = sorted(levels + [level + length])
                if level:
                    after.remove(level)
                after = [x for x in after if x < 20]
                options.append((sum(after.count(x) ** 2 for x in set(after)), -level, after))
        levels = min(options)[2]
        packer.add(i, bytes(4 * length))
        assert sorted(np.repeat(np.arange(21), packer.count)) == levels


@pytest.mark.parametrize("length", [1, 11, 19])
def test_few_sequences_stay_open(length):
    packer = packing.Packer(size=20, most=30)
    for i in range(500):
        packer.add(i, bytes(4 * length))
        assert packer.count.sum() <= 30
    packer.pour(last=True)
    sizes = [sum(len(p[2]) for p in s) // 4 for s in packer.full]
    assert sum(sizes) == 500 * length and sum(n < 20 for n in sizes) <= 5


def test_sequences_hold_their_pieces_in_order(spark):
    docs = spark.createDataFrame([(i, f"word {i} " * i) for i in range(50)], "doc_id long, text string").coalesce(1)
    pieces = packing.packed_pieces(docs).checkpoint()
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(pieces).collect()}
    for p in pieces.collect():
        assert whole[p["sequence_id"]][4 * p["offset"]:][:4 * p["length"]] == p["ids"]
    assert packing.packed_pieces(docs.limit(0)).count() == 0
