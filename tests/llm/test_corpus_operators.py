"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

import hashlib
import random
import re
import time

import numpy as np
import pytest

from sparklab.llm import (
    contamination, embeddings, html_text, mixing, pii, quality, repeats, sharding, simhash, toxicity,
)
from sparklab.llm.graph import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _texts() -> list[tuple]:
    """Made-up prose with copies, near copies, shared passages, NULLs, empty texts and repeated ids."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    shared = " ".join(rng.choices(vocabulary, k=20))
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 120)))) for i in range(60)]
    rows += [(60 + i, f"{rows[i][1]} {shared} {rows[i + 20][1]}") for i in range(20)]
    rows += [(90 + i, rows[5][1]) for i in range(10)] + [(100, None), (101, ""), (102, " \n"), (None, rows[70][1]), (None, None)]
    rows += [(7, "another text under a known id"), rows[3], (110, "x " * 30000), (111, rows[60][1] + " more")]
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", None]), None) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), DOCS).repartition(5).checkpoint()


def _key(i):
    return (1 << 62) if i is None or i != i else int(i)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, None), (200, 200)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_simhash_groups_match_all_pairs(docs):
    rows = simhash.document_groups(docs).collect()
    prints = [int(r["fingerprint"], 16) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    for g, r in zip(group, rows):
        ids = [q["doc_id"] for h, q in zip(group, rows) if h == g and q["doc_id"] is not None]
        assert r["component_id"] == min(ids, default=None)


def test_one_row_stays_of_each_group(docs):
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == simhash.near_duplicate_groups(docs, ["doc_id"]).select("group_fp").distinct().count()


def test_repeats_match_brute_force(docs):
    rows = [(_key(r["doc_id"]), (r["text"] or "").split()) for r in docs.collect()]
    first = {}
    for i, words in rows:
        for s in range(len(words) - 12):
            w = tuple(words[s:s + 13])
            first[w] = min(first.get(w, i), i)
    expected = []
    for i, words in rows:
        gone = {s + k for s in range(len(words) - 12) if first[tuple(words[s:s + 13])] < i for k in range(13)}
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(_key(r["doc_id"]), r["n_words"], r["n_removed"], r["kept"]) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)


def test_contamination_matches_brute_force(spark, docs):
    texts = [r["text"] for r in docs.where("doc_id = 65").collect()]
    items = [(1, " ".join(texts[0].split()[3:25]).upper()), (10, "Another, TEXT!"), (2, None), (3, "..."), (None, "w1 w2"), (5, "w7")]
    windows = {}
    for i, text in items:
        words = re.findall(r"[0-9a-z]+", (text or "").lower())
        n = min(10, len(words))
        for s in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[s:s + n]), set()).add(i)
    expected = []
    for r in docs.collect():
        words, hit, found = (r["text"] or "").split(), set(), set()
        for n in {len(w) for w in windows}:
            for s in range(len(words) - n + 1):
                if ids := windows.get(tuple(words[s:s + n])):
                    hit.update(range(s, s + n))
                    found |= ids
        listed = sorted(str(i) for i in found if i is not None)
        expected.append((_key(r["doc_id"]), len(words), len(hit), len(listed), hashlib.sha256(",".join(listed).encode()).hexdigest(), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [(_key(r[0]), *r[1:]) for r in contamination.contamination_report(docs, benchmark).collect()]
    assert sorted(got) == sorted(expected)
    assert contamination.without_contaminated(docs, benchmark).count() == sum(not e[-1] for e in expected)


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((200, 16))
    near = base[:50] + 0.05 * rng.standard_normal((50, 16))
    rows = [(i, v) for i, v in enumerate([*base.tolist(), *near.tolist(), *[base[0].tolist()] * 5])]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [1.0]), (905, [])]
    got = {r["vec_id"]: r for r in embeddings.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert sum(got[i]["n_links"] for i, _ in rows) >= 0.95 * links.sum()
    assert all(got[i]["n_links"] <= n for (i, _), n in zip(rows, links))
    assert got[254]["component_id"] == 0 and not got[254]["kept"]
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)


@pytest.mark.parametrize("common", [0.0, 0.8, 0.97])
def test_close_embeddings_with_a_common_mean_share_a_bucket(common):
    rng = np.random.default_rng(3)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.standard_normal((2, 2000, 63)))
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    own = 1 - common ** 2
    cosine = max(-1.0, (0.9 - common ** 2) / own)
    near = cosine * a + (1 - cosine ** 2) ** 0.5 * b
    first, second = (np.hstack([np.full((2000, 1), common), own ** 0.5 * x]) for x in (a, near))
    quantiser = embeddings.fit(first, 20_000, 0.9)
    assert (quantiser.keys(first) == quantiser.keys(second)).any(1).mean() > 0.95


def test_mixing_reaches_the_targets(spark):
    cells = spark.createDataFrame([("a", "x", 900), ("a", "y", 50), ("b", "x", 30), ("b", "y", 20), (None, "x", 10)], "s string, t string, tokens long")
    wanted = {"s": [("a", 0.5), ("b", 0.4), (None, 0.1)], "t": [("x", 0.6), ("y", 0.4)]}
    raked = mixing.rake(cells, {c: spark.createDataFrame(v, "value string, target double") for c, v in wanted.items()}).toPandas()
    weight = raked["tokens"] * raked["factor"]
    for column, targets in wanted.items():
        shares = (weight.groupby(raked[column].fillna("-")).sum() / weight.sum()).to_dict()
        assert all(abs(shares[v or "-"] - t) < 0.002 for v, t in targets)


def test_mixing_of_sources_with_a_language_of_their_own(spark):
    # Made-up texts; source c and language z occur only with each other, a and b share few texts in y.
    groups = [("a", "x", 300), ("a", "y", 3), ("b", "y", 60), ("c", "z", 1)]
    rows = [(1000 * g + i, "word " * 50, lang, source, None) for g, (source, lang, n) in enumerate(groups) for i in range(n)]
    kept = mixing.sample_to_targets(spark.createDataFrame(rows, DOCS)).toPandas()
    rates = kept.groupby("source")["probability"].max()
    assert rates["c"] == 1 and 0.2 < rates["a"] < rates["b"] <= 1
    with pytest.raises(ValueError):
        cells = spark.createDataFrame([("a", "x", 10), ("b", "y", 10)], "s string, t string, tokens long")
        wanted = {"s": [("a", 0.5), ("b", 0.5)], "t": [("x", 0.9), ("y", 0.1)]}
        mixing.rake(cells, {c: spark.createDataFrame(v, "value string, target double") for c, v in wanted.items()}, max_rounds=3)


def test_repeated_rows_fill_shards_up_to_the_limit(spark):
    rows = [(1, "x" * 130)] * 10 + [(2, "y" * 20)] * 50 + [(3, "z" * 900)] * 2 + [(i, "w" * 40) for i in range(4, 40)] + [(None, None)] * 5
    out = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), 320).toPandas()
    assert len(out) == len(rows)
    sizes = out.groupby("shard")["bytes"].agg(["sum", "size"])
    assert ((sizes["sum"] <= 320) | (sizes["size"] == 1)).all()
    assert out[out.doc_id == 1].shard.nunique() == 5 and out[out.doc_id == 2].shard.nunique() == 4


def test_shards_hold_every_row_within_the_limit(spark, docs):
    out = sharding.assign_shards(docs, 3000).toPandas()
    sizes = out.groupby("shard")["bytes"].agg(["sum", "size"])
    assert len(out) == docs.count() and (sizes["sum"][sizes["size"] > 1] <= 3000).all()
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(docs.limit(0), 3000).count() == 0


def test_identifiers_by_shape_and_by_context(spark):
    # Made-up identifiers: none belongs to anybody.
    rows = [(i, f"so my phone is +1 (555) 010-{1000 + i} thanks") for i in range(8)]
    rows += [(50, "well my phone is 555-0199 thanks"), (51, "order 99887766 sent"), (52, None), (53, "a@b.c_x@d.e 1.2.3.4.5.6.7.8 999.1.1.1"), (54, "4111 1111 1111 1111")]
    got = {r["doc_id"]: r for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in got[50]["spans"]] == [(17, 3, 25)] and not got[50]["shaped"]
    assert not got[51]["spans"] and not got[52]["spans"]
    assert [tuple(s) for s in got[53]["shaped"]] == [(0, 0, 5), (5, 0, 11), (12, 1, 19), (20, 1, 27)]
    assert [s["kind"] for s in got[54]["shaped"]] == [2]


def test_contexts_find_more_unseen_numbers_than_known_ones(spark):
    # Made-up numbers: none belongs to anybody.
    rows = [(f"so my phone is +1 (555) 010-{1000 + i} thanks",) for i in range(8)] + [(f"so my phone is 555-{2000 + i} thanks",) for i in range(9)]
    rows += [(f"we saw {'1.2.3.' if i % 2 else '+1 555 010 20'}{10 + i} there",) for i in range(12)] + [("we saw 20301144 there",)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "text string").selectExpr("text doc_id", "text")).collect()
    assert {r["doc_id"]: len(r["spans"]) for r in found} == {t: int("20301144" not in t) for t, in rows}


def test_main_text_leaves_out_the_surroundings():
    page = """<body class="has-sidebar"><header>Site</header><nav><a href="/">Home</a></nav><div id="content"><h1>T&amp;C</h1>
      <p>First paragraph, with commas, long enough to be scored.<p>Second&nbsp;one<br>here, just as long as the first one is.
      <script>var a = "</p>";</script><div class="comments"><p>Great post, thanks, I liked it a lot, really!</p></div></div>
      <aside><p>More, more, and more things that nobody asked for.</p></aside><footer>Imprint</footer>"""
    assert html_text.main_text(page) == ("T&C\n\nFirst paragraph, with commas, long enough to be scored.\n\n"
                                         "Second one here, just as long as the first one is.")
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""
    assert html_text.main_text("<b>" * 5000 + "deep") == "deep"


def test_numbers_with_spaces_are_found_whole(spark):
    # Made-up numbers: none belongs to anybody.
    rows = [(i, f"so my phone is +1 555 010 {1000 + i} thanks") for i in range(8)]
    rows += [(50, "well my phone is (555) 010-1234 thanks"), (51, "well my phone is 555 010 1234, thanks"), (52, "well my phone is 555-0199 thanks")]
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[50], got[51], got[52]) == ([(17, 3, 31)], [(17, 3, 29)], [(17, 3, 25)])


def test_main_text_inside_a_form():
    text = "A page whose whole body lies in one form, as some servers make them."
    login = "<form><p>Please enter your name here.</p><input></form>"
    assert html_text.main_text(f'<body><form id="form1"><div><p>{text}</p></div></form>') == text
    assert html_text.main_text(f"<body><form><article><p>{text}</p>{login}</article></form>") == text
    assert html_text.main_text(f"<body><div><p>{text}</p>{login}</div>") == text


def test_main_text_keeps_paragraphs_beside_the_best_container():
    body = [f"Paragraph {i} of the story, with commas, names, and enough words to be scored well." for i in range(6)]
    page = ("<body><div><h1>Title</h1><p>The lead is short.</p><div>" + "".join(f"<p>{p}</p>" for p in body) + "</div><h2>Later</h2>"
            '<p>A short second section.</p><p><a href="/">More stories.</a></p><h3>Elsewhere</h3><ul><li><a href="/">Link</a></ul></div>')
    assert html_text.main_text(page).split("\n\n") == ["Title", "The lead is short.", *body, "Later", "A short second section."]


def test_main_text_after_an_open_comment_mark():
    article = "<article><p>An article, long enough to be scored, after a script.</p></article>"
    text = "An article, long enough to be scored, after a script."
    assert html_text.main_text(f'<body><script>var s = "<!--";</script><p title="<!--"></p>{article}') == text
    assert html_text.main_text(f"<body>{article}<!-- never closed <article><p>Hidden, hidden, hidden, hidden.</p></article>") == text


@pytest.mark.parametrize("classify,label", [(quality.scores, "quality"), (toxicity.scores, "toxic")])
def test_classifiers_hold_out_accuracy(spark, classify, label):
    # Made-up texts: the marked class shouts an invented insult.
    rng = random.Random(6)
    marked = {i: rng.random() < 0.4 for i in range(400)}
    words = [f"w{i}" for i in range(50)]
    rows = [(i, " ".join(rng.choices(words, k=30)) + (" you GRUMBOLD!! grumbolds!!" if m else " fine.")) for i, m in marked.items()]
    docs = spark.createDataFrame([*rows, (None, None), (900, "")], "doc_id long, text string")
    value = {i: int(m == (label == "toxic")) for i, m in marked.items()}
    labels = spark.createDataFrame([*value.items(), (None, 1), (3, None)], f"doc_id long, {label} int")
    got = classify(docs, labels, 0.5).collect()
    held = [r for r in got if r["held_out"] and r["doc_id"] in value]
    assert len(got) == 402 and all(0 <= r["score"] <= 1 for r in got)
    assert sum(r["predicted"] == value[r["doc_id"]] for r in held) >= 0.95 * len(held)
    assert classify(docs, labels.limit(0), 0.5).count() == 402


CLASHING = ["row", "key", "text_key", "digest", "hash", "fp", "id", "doc", "anchor", "window", "prefix", "depth", "score",
            "features", "label", "fold", "value", "factor", "draw", "group_fp", "root", "node", "Total.x"]


@pytest.mark.parametrize("n_rows", [0, 12])
def test_documents_with_clashing_columns_or_without_rows(spark, n_rows):
    # Made-up rows; the extra columns are called like those that operators work with.
    rows = [(i, "one two three four five six seven eight nine ten eleven" if i % 3 else None, "en", None, i, *["x"] * len(CLASHING))
            for i in range(n_rows)]
    docs = spark.createDataFrame(rows, DOCS + "".join(f", `{c}` string" for c in CLASHING))
    items = spark.createDataFrame([(1, "some other words")], "item_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(12)], "doc_id long, quality int, toxic int")
    for out in (simhash.document_groups(docs), repeats.remove_repeats(docs), contamination.contamination_report(docs, items),
                contamination.contamination_report(docs, items.limit(0)), pii.find_personal_data(docs),
                toxicity.scores(docs, labels), quality.scores(docs, labels, 0.3), sharding.assign_shards(docs, 50)):
        assert out.count() == n_rows
    assert contamination.without_contaminated(docs, items).columns == docs.columns
    assert contamination.without_contaminated(docs, items).count() == n_rows
    assert toxicity.without_toxic(docs, labels.limit(0)).columns == docs.columns
    assert simhash.one_per_group(docs).count() == min(n_rows, 2)
    assert set(docs.columns) <= set(mixing.sample_to_targets(docs).columns)
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>, key string")).count() == 0
    assert html_text.page_texts(spark.createDataFrame([], "page_id long, url string, html string, text string")).count() == 0


def test_disguised_words_are_found_in_linear_time():
    plain = re.compile(rb"[a-z0-9@$!|*._-]*[a-z@$][0-9@$!|*._-]+[a-z0-9][a-z0-9@$!|*._-]*")
    rng = random.Random(4)
    for _ in range(20000):
        text = bytes(rng.choices(b"ab1@$.! ", k=rng.randint(1, 9)))
        assert [w for w in toxicity._MIXED.findall(text) if toxicity._DISGUISED.search(w)] == plain.findall(text), text
    start = time.process_time()
    for run in ("@", "a", "$.", "1", "(", "a.", "<b>"):
        text = run * (1_000_000 // len(run))
        toxicity.text_features(text.encode(), {})
        pii._mentions(text, pii.shaped_spans(text))
    assert time.process_time() - start < 60


@pytest.mark.parametrize("name", ["post category-social", "ads-free", "comment-enabled", "search-result-article"])
def test_articles_keep_their_text_whatever_they_are_called(name):
    text = "\n\n".join(f"Paragraph {i} of the article, with commas, and long enough to be scored." for i in range(5))
    article = "".join(f"<p>{p}</p>" for p in text.split("\n\n"))
    page = f'<body><div class="sidebar"><p>Other news, in short, for you to read.</p></div><div class="{name}">{article}</div></body>'
    assert html_text.main_text(page) == text
    start = time.process_time()
    assert html_text.main_text("<div><b>" * 20000 + "deep") == "deep"
    assert time.process_time() - start < 10


def test_mixing_rakes_from_the_tokens_as_they_are(spark):
    rng = random.Random(9)
    texts = {"prose": "word " * 40, "tabular": "a | b " * 20, "contact": "me @ home " * 15}
    rows = [(i, texts[rng.choice(list(texts))], rng.choice(["en", "en", "en", "de"]), rng.choice(["web", "web", "web", "web", "books"]), None) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    cells = (docs.select("source", "lang", mixing.topic(docs.text).alias("topic"), mixing.tokens(docs.text).alias("tokens"))
             .groupBy("source", "lang", "topic").agg({"tokens": "sum"}).withColumnRenamed("sum(tokens)", "tokens"))
    wanted = mixing.evened(cells).toPandas()
    fitted = wanted.assign(f=1.0)
    for _ in range(200):
        for c in ("source", "lang", "topic"):
            weight = (fitted.tokens * fitted.f).groupby(fitted[c]).transform("sum")
            target = (wanted.tokens * wanted.factor).groupby(wanted[c]).transform("sum")
            fitted["f"] *= target / weight
    assert fitted.f.std() > 0.1
    kept = mixing.sample_to_targets(docs).toPandas()
    got = kept.groupby(["source", "lang", "topic"])["probability"].first()
    expected = fitted.set_index(["source", "lang", "topic"]).f / fitted.f.max()
    assert np.allclose(got, expected.loc[got.index], rtol=0.005)


def test_word_shapes_and_features_of_odd_texts():
    assert quality.word_shapes("Abc DEF12,345 éa".encode()) == [b"Xx", b"X9,9", b"x"]
    assert quality.word_shapes(b"x" * 1001 + b" " + b"9" * 64) == [b"x", b"9"]
    assert [quality.ngram_indices(t).tolist() for t in (None, b"", b" \n")] == [[], [], []]
    found = quality.ngram_indices(b"Go go GO go stop. Go stop." * 50)
    assert len(found) > 5 and found.tolist() == sorted(set(found.tolist()))
