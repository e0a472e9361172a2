"""Text analytics over a corpus table ``(doc_id, text)``.

Tokenising, sentence splitting and term extraction are JVM regular
expressions; the corpus-wide steps (stop words, stems, lemmas, tags,
document frequencies) work on the distinct vocabulary and join back, so the
per-word work is done once per word rather than once per occurrence.
Language resources (stop list, lexicon) come in as tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklab.functions.columns import col
from sparklab.functions.joins import broadcast_if_small
from sparklab.functions.porter import porter_stem_udf
from sparklab.functions.text import ALPHA_PATTERN, terms, tokens, word_count_words

# Abbreviations whose closing '.' does not end a sentence (matched in any case).
SENTENCE_ABBREVIATIONS = ["Dr", "Mr", "Mrs", "e.g", "i.e"]
# Verb suffix rules tried in order: (suffix, replacement).
VERB_SUFFIX_RULES = [("s", ""), ("ies", "y"), ("es", "e"), ("es", ""), ("ed", "e"), ("ed", ""), ("ing", "e"), ("ing", "")]


def _sentence_boundary() -> str:
    abbrev = "|".join(a.lower().replace(".", r"\.") for a in SENTENCE_ABBREVIATIONS)
    # After a run of . ? ! followed by whitespace, unless the run is the '.' closing an abbreviation.
    return r"(?<=[.?!])(?<!(?:^|[^\p{L}.])(?i:" + abbrev + r")\.)\s+"


def split_sentences(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per sentence: id, seq (1-based), sentence trimmed of surrounding whitespace."""
    pieces = F.split(F.coalesce(col(text), F.lit("")), _sentence_boundary())
    trimmed = F.filter(F.transform(pieces, lambda p: F.regexp_replace(p, r"^\s+|\s+$", "")), lambda p: p != "")
    out = docs.select(col(id_col).alias(id_col), F.posexplode(trimmed).alias("_i", "sentence"))
    return out.select(id_col, (F.col("_i") + 1).cast("int").alias("seq"), "sentence")


def tokenize(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Word and punctuation tokens with 1-based positions: ``(id, pos, token)``."""
    out = docs.select(col(id_col).alias(id_col), F.posexplode(tokens(col(text))).alias("_i", "token"))
    return out.select(id_col, (F.col("_i") + 1).cast("int").alias("pos"), "token")


def default_stop_words(spark) -> DataFrame:
    """Spark's built-in English stop list as a ``(word)`` table."""
    from pyspark.ml.feature import StopWordsRemover
    words = sorted({w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")})
    return spark.createDataFrame([(w,) for w in words], "word string")


def stop_list(lexicon: DataFrame) -> DataFrame:
    """Lower-case stop words ``(word)`` from a lexicon table with an ``is_stop`` flag."""
    return lexicon.where(F.col("is_stop")).select(F.lower("word").alias("word")).distinct()


def remove_stop_words(toks: DataFrame, stop_words: DataFrame | None = None) -> DataFrame:
    """Keep tokens made only of letters whose lower-cased form is not a stop word
    (Spark's English list when none is given)."""
    if stop_words is None:
        stop_words = default_stop_words(toks.sparkSession)
    alpha = toks.where(F.col("token").rlike(ALPHA_PATTERN)).withColumn("_w", F.lower("token"))
    stops = broadcast_if_small(stop_words.select(F.col("word").alias("_w")))
    return alpha.join(stops, "_w", "left_anti").drop("_w")


def vocabulary(toks: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Distinct lower-cased content words ``(word)`` of the corpus."""
    return remove_stop_words(toks, stop_words).select(F.lower("token").alias("word")).distinct()


def stem_words(vocab: DataFrame) -> DataFrame:
    """``(word, stem)`` by the Porter (1980) rules, one stemmer call per distinct word."""
    return vocab.select("word", porter_stem_udf(F.col("word")).alias("stem"))


def stem_tokens(toks: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Content tokens with their Porter stem: the vocabulary is stemmed once and joined back."""
    content = remove_stop_words(toks, stop_words).withColumn("word", F.lower("token"))
    stems = stem_words(content.select("word").distinct())
    return content.join(stems, "word").drop("word")


def lemmatize_tokens(toks: DataFrame, stop_words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Content tokens with their verb lemma: the vocabulary is lemmatized once and joined back."""
    content = remove_stop_words(toks, stop_words).withColumn("word", F.lower("token"))
    lemmas = verb_lemmas(content.select("word").distinct(), lexicon)
    return content.join(lemmas, "word").drop("word")


def verb_lemmas(vocab: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(word, lemma)``: the lexicon's verb lemma (highest freq, then smallest lemma);
    else the first suffix rule whose result is a lexicon word tagged VB; else the word."""
    lex = lexicon.select(F.lower("word").alias("word"), "lemma", "tag", "freq")
    direct = (lex.where(F.col("tag").startswith("VB")).groupBy("word")
              .agg(F.min_by("lemma", F.struct((-F.col("freq")).alias("f"), F.col("lemma"))).alias("_direct")))
    base_verbs = lex.where(F.col("tag") == "VB").select(F.col("word").alias("_cand")).distinct()
    cands = F.array(*[
        F.when(F.col("word").endswith(suf) & (F.length("word") > len(suf)),
               F.struct(F.lit(i).alias("rule"),
                        F.concat(F.expr(f"substring(word, 1, length(word) - {len(suf)})"), F.lit(rep)).alias("_cand")))
        for i, (suf, rep) in enumerate(VERB_SUFFIX_RULES)
    ])
    exploded = vocab.select("word", F.explode(F.filter(cands, lambda s: s.isNotNull())).alias("_c"))
    exploded = exploded.select("word", "_c.rule", "_c._cand")
    by_rule = (exploded.join(broadcast_if_small(base_verbs), "_cand")
               .groupBy("word").agg(F.min_by("_cand", "rule").alias("_ruled")))
    out = (vocab.join(broadcast_if_small(direct), "word", "left")
           .join(by_rule, "word", "left"))
    return out.select("word", F.coalesce("_direct", "_ruled", "word").alias("lemma"))


def best_tags(lexicon: DataFrame) -> DataFrame:
    """Each lexicon word's most frequent tag (smallest tag on a tie): ``(_w, _lex_tag)``."""
    return (lexicon.groupBy(F.lower("word").alias("_w"))
            .agg(F.min_by("tag", F.struct((-F.col("freq")).alias("f"), F.col("tag"))).alias("_lex_tag")))


def shape_tag(token: Column) -> Column:
    """Tag from the token's shape when the lexicon does not know it."""
    low = F.lower(token)
    return (F.when(token.rlike(r"^\p{Nd}+$"), "CD")
            .when(token.isin(".", "?", "!"), ".")
            .when(token == ",", ",")
            .when(token.rlike(r"^[^\p{L}\p{N}]$"), ":")
            .when(token.rlike(r"^\p{Lu}"), "NNP")
            .when(low.endswith("ly"), "RB")
            .when(low.endswith("ing"), "VBG")
            .when(low.endswith("ed"), "VBD")
            .when(low.endswith("s"), "NNS")
            .otherwise("NN"))


def tag_tokens(toks: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Part-of-speech tag per token: lexicon tag, else shape rules. No context is used."""
    tags = broadcast_if_small(best_tags(lexicon))
    j = toks.withColumn("_w", F.lower("token")).join(tags, "_w", "left")
    return j.select(*toks.columns, F.coalesce("_lex_tag", shape_tag(F.col("token"))).alias("tag"))


def tag_frequencies(tagged: DataFrame) -> DataFrame:
    """Tokens per tag, ranked (ties by tag)."""
    per = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("count"))
    # The tag set is small and fixed (lexicon tags plus the shape-rule tags).
    w = Window.orderBy(F.col("count").desc(), F.col("tag"))
    return per.withColumn("rank", F.row_number().over(w))


def stem_lemma_diff(stems: DataFrame, lemmas: DataFrame, only_different: bool = True) -> DataFrame:
    """Word, stem and lemma side by side; by default only where stem and lemma differ."""
    j = stems.join(lemmas, "word")
    if only_different:
        j = j.where(F.col("stem") != F.col("lemma"))
    return j.select("word", "stem", "lemma")


def content_terms(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``docs`` with ``terms`` in place of ``text``: its lower-cased terms in order, repeats included, without stop words.

    The stop list becomes one array beside each row, so no text is taken apart and put together again.
    """
    stops = stop_words.agg(F.array_distinct(F.collect_list("word")).alias("_stops"))
    return docs.crossJoin(F.broadcast(stops)).withColumn("terms", F.filter(
        terms(F.col("text")), lambda t: ~F.array_contains("_stops", t))).drop("_stops", "text")


def term_counts(docs: DataFrame, stop_words: DataFrame | None = None, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Raw count per (document, term) of lower-cased terms of 2+ word characters, minus stop words
    (Spark's English list when none is given)."""
    if stop_words is None:
        stop_words = default_stop_words(docs.sparkSession)
    t = docs.select(col(id_col).alias(id_col), F.explode(terms(col(text))).alias("term"))
    stops = broadcast_if_small(stop_words.select(F.col("word").alias("term")))
    t = t.join(stops, "term", "left_anti")
    return t.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("count"))


def idf_table(counts: DataFrame, n_docs: int) -> DataFrame:
    """Smoothed IDF per term: ``ln((1 + N) / (1 + df)) + 1`` with N every document."""
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.withColumn("idf", F.log((F.lit(1.0 + n_docs)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))


def tfidf(counts: DataFrame, idf: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Unit-length TF-IDF: ``count * idf`` divided by the document's L2 norm.

    The join on term is left to the planner: a shuffle join, or a broadcast
    when adaptive execution sees a small vocabulary; a hot term is split by
    skew-join handling. The norm is a window per document.
    """
    j = counts.join(idf.select("term", "idf"), "term")
    raw = F.col("count") * F.col("idf")
    j = j.withColumn("_raw", raw)
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(id_col)))
    return j.select(id_col, "term", (F.col("_raw") / norm).alias("weight"))


def top_terms(weights: DataFrame, k: int = 5, id_col: str = "doc_id") -> DataFrame:
    """Each document's k heaviest terms (ties by term), ranked 1..k."""
    w = Window.partitionBy(id_col).orderBy(F.col("weight").desc(), F.col("term"))
    ranked = weights.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(id_col, F.col("rank").cast("int"), "term", "weight")


def approx_distinct_words(docs: DataFrame, by: str, text: str = "text", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct word count per group and overall ('all'), in one pass.

    HyperLogLog++ sketches are merged map-side; ``rollup`` adds the overall row
    to the same aggregate.
    """
    words = docs.select(col(by).alias(by), F.explode_outer(word_count_words(col(text))).alias("word"))
    g = words.rollup(by).agg(F.approx_count_distinct("word", rsd).alias("approx_distinct"),
                             F.grouping_id().alias("_g"))
    return g.select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col(by)).alias(by), "approx_distinct")
