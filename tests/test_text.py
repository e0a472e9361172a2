"""Text operators on hand-made sentences: tokens, sentences, stems, lemmas, tags, TF-IDF."""

import math

import pytest

from sparklab.functions.porter import porter_stem
from sparklab.operators import text

# Examples given in Porter (1980) for the individual steps, and their full stems.
PORTER_EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat", "feed": "feed",
    "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor", "sing": "sing",
    "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop", "tanned": "tan",
    "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail", "filing": "file", "happy": "happi",
    "sky": "sky", "relational": "relat", "conditional": "condit", "rational": "ration", "digitizer": "digit",
    "operator": "oper", "feudalism": "feudal", "hopefulness": "hope", "goodness": "good", "revival": "reviv",
    "allowance": "allow", "inference": "infer", "airliner": "airlin", "adjustable": "adjust",
    "replacement": "replac", "adjustment": "adjust", "dependent": "depend", "adoption": "adopt",
    "communism": "commun", "activate": "activ", "effective": "effect", "probate": "probat", "rate": "rate",
    "cease": "ceas", "controll": "control", "roll": "roll", "running": "run", "studies": "studi",
    "happily": "happili", "connection": "connect", "generalizations": "gener",
}


@pytest.mark.parametrize("word,stem", sorted(PORTER_EXAMPLES.items()))
def test_porter_examples(word, stem):
    assert porter_stem(word) == stem


def test_non_ascii_letters_are_consonants():
    assert porter_stem("cafés") == "café"
    assert porter_stem("ab") == "ab"


def test_tokenize_and_sentences(spark):
    docs = spark.createDataFrame([
        (1, "Dr. Lee didn't go.  She paid 3.5 euros, e.g. coins! Really?! yes"),
        (2, None), (3, "   "), (4, "Mrs. Ode\nwent home...\tThen slept."),
    ], "doc_id long, text string")
    toks = {(r["doc_id"], r["pos"]): r["token"] for r in text.tokenize(docs).collect()}
    assert [toks[(1, i)] for i in range(1, 9)] == ["Dr", ".", "Lee", "didn", "'", "t", "go", "."]
    assert [toks[(1, i)] for i in range(11, 14)] == ["3", ".", "5"]
    sents = sorted((r["doc_id"], r["seq"], r["sentence"]) for r in text.split_sentences(docs).collect())
    assert sents == [
        (1, 1, "Dr. Lee didn't go."), (1, 2, "She paid 3.5 euros, e.g. coins!"), (1, 3, "Really?!"), (1, 4, "yes"),
        (4, 1, "Mrs. Ode\nwent home..."), (4, 2, "Then slept."),
    ]


@pytest.fixture()
def lexicon(spark):
    return spark.createDataFrame([
        ("went", "go", "VBD", 10, False), ("go", "go", "VB", 20, False), ("study", "study", "VB", 5, False),
        ("study", "study", "NN", 9, False), ("the", "the", "DT", 100, True), ("run", "run", "VB", 3, False),
        ("runs", "run", "NNS", 2, False), ("runs", "run", "VBZ", 2, False),
    ], "word string, lemma string, tag string, freq long, is_stop boolean")


def test_lemmas_and_tags(spark, lexicon):
    vocab = spark.createDataFrame([("went",), ("studies",), ("runs",), ("zebras",), ("study",)], "word string")
    lem = {r["word"]: r["lemma"] for r in text.verb_lemmas(vocab, lexicon).collect()}
    assert lem == {"went": "go", "studies": "study", "runs": "run", "zebras": "zebras", "study": "study"}
    toks = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(
        ["The", "runs", "Quickly", "quickly", "jumping", "42", ",", "?", "-", "walked", "cats", "x"])],
        "doc_id long, pos int, token string")
    tags = [r["tag"] for r in text.tag_tokens(toks, lexicon).orderBy("pos").collect()]
    # "runs" ties NNS/VBZ on freq: the smaller tag wins.
    assert tags == ["DT", "NNS", "NNP", "RB", "VBG", "CD", ",", ".", ":", "VBD", "NNS", "NN"]


def test_tfidf_unit_norm_and_idf(spark, lexicon):
    docs = spark.createDataFrame([(1, "Data data mining"), (2, "the mining"), (3, None), (4, "")],
                                 "doc_id long, text string")
    stops = text.stop_list(lexicon)
    counts = text.term_counts(docs, stops)
    idf = {r["term"]: (r["df"], r["idf"]) for r in text.idf_table(counts, 4).collect()}
    assert idf["mining"][0] == 2 and math.isclose(idf["mining"][1], math.log(5 / 3) + 1)
    assert "the" not in idf
    w = text.tfidf(counts, text.idf_table(counts, 4)).collect()
    norms = {}
    for r in w:
        norms[r["doc_id"]] = norms.get(r["doc_id"], 0) + r["weight"] ** 2
    assert all(math.isclose(v, 1.0) for v in norms.values()) and set(norms) == {1, 2}


def test_approx_distinct_words_close(spark):
    rows = [(i, "s%d" % (i % 3), " ".join(f"w{chr(97 + (i * 7 + j) % 26)}{chr(97 + j % 26)}" for j in range(40)))
            for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r["source"]: r["approx_distinct"] for r in text.approx_distinct_words(df, "source").collect()}
    exact_all = len({w for _, _, t in rows for w in t.split()})
    assert abs(got["all"] - exact_all) <= 0.05 * exact_all


def test_histogram_auto_bins_match_numpy(spark):
    import numpy as np

    from sparklab.operators import charts
    rng = np.random.default_rng(4)
    vals = np.round(rng.gamma(2.0, 3.0, size=2000), 2)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    assert charts.auto_bin_count(df, "v") == len(np.histogram_bin_edges(vals, bins="auto")) - 1
    h = charts.histogram(df, "v", "auto").collect()
    assert sum(r["count"] for r in h) == len(vals)


def test_default_stop_list_is_sparks(spark):
    toks = spark.createDataFrame([(1, 1, "The"), (1, 2, "cats"), (1, 3, "and"), (1, 4, "dogs")], "doc_id long, pos int, token string")
    assert [r["token"] for r in text.remove_stop_words(toks).orderBy("pos").collect()] == ["cats", "dogs"]
