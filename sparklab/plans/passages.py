"""Jobs over the short English passages: word count, sentences, tokens, tags, stems,
lemmas and TF-IDF. The lexicon table supplies the stop list, verb lemmas and tags."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.functions.joins import shuffle_partitions
from sparklab.functions.splits import stratified_split
from sparklab.operators import lines, metrics, similarity, text, word_models
from sparklab.sources import new_output_dir, read_key_values, read_table, write_key_values
from sparklab.sources.storage import materialize


def passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passages")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count words over all passage texts, read line by line, and write sorted
    ``word<TAB>count`` part files; fails if the output folder exists."""
    out_dir = out_dir or new_output_dir(spark, "word_count")
    path = os.path.join(out_dir, "word_counts")
    text_lines = passages(spark, data_dir).select(F.explode(F.split(F.col("text"), r"\r?\n")).alias("value"))
    write_key_values(lines.word_count(text_lines, "value"), "word", "count", path)
    return read_key_values(spark, path, "word", "count", "long")


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct words per source and overall, in one pass (about 1% error)."""
    return text.approx_distinct_words(passages(spark, data_dir), "source")


def sentence_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage split into sentences, one row per sentence."""
    return text.split_sentences(passages(spark, data_dir))


def passage_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and punctuation tokens of every passage with positions."""
    return text.tokenize(passages(spark, data_dir))


def stop_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetic tokens that are not stop words, case and position kept."""
    toks = text.tokenize(passages(spark, data_dir))
    return text.remove_stop_words(toks, text.stop_list(lexicon(spark, data_dir)))


def _vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    toks = text.tokenize(passages(spark, data_dir))
    return text.vocabulary(toks, text.stop_list(lexicon(spark, data_dir)))


def porter_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Porter stem of every distinct content word."""
    return text.stem_words(_vocabulary(spark, data_dir))


def verb_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verb lemma of every distinct content word."""
    return text.verb_lemmas(materialize(_vocabulary(spark, data_dir)), lexicon(spark, data_dir))


def pos_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part-of-speech tag for every token of every passage."""
    toks = text.tokenize(passages(spark, data_dir))
    return text.tag_tokens(toks, lexicon(spark, data_dir))


def tag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per part-of-speech tag, ranked."""
    return text.tag_frequencies(pos_tags(spark, data_dir))


def stem_lemma_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content words whose Porter stem differs from their verb lemma."""
    # The vocabulary feeds both the stems and the lemmas: computed once.
    vocab = materialize(_vocabulary(spark, data_dir))
    return text.stem_lemma_diff(text.stem_words(vocab), text.verb_lemmas(vocab, lexicon(spark, data_dir)))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.term_counts(passages(spark, data_dir), text.stop_list(lexicon(spark, data_dir)))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw count of each non-stop term in each passage."""
    return _counts(spark, data_dir)


def idf_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed inverse document frequency of every term."""
    n = passages(spark, data_dir).count()
    return text.idf_table(_counts(spark, data_dir), n)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weight of each term in each passage."""
    n = passages(spark, data_dir).count()
    # The counts feed both the document frequencies and the weights: computed once.
    counts = materialize(_counts(spark, data_dir))
    return text.tfidf(counts, text.idf_table(counts, n))


def text_tfidf_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """The whole preprocessing job: writes the token table (tag, stem, lemma), the
    TF-IDF table and each passage's k heaviest terms, and returns the latter.

    The raw tokens, the vocabulary and the term counts are written first as
    intermediate tables in the same output folder, so the corpus is tokenised
    once and each later step restarts from a written table."""
    out_dir = out_dir or new_output_dir(spark, "text_tfidf")
    docs, lex = passages(spark, data_dir), lexicon(spark, data_dir)
    stops = text.stop_list(lex)
    # Tokenise the corpus once; the tags, the vocabulary, stems and lemmas all read the written tokens.
    base_path = os.path.join(out_dir, "raw_tokens")
    text.tokenize(docs).write.mode("errorifexists").parquet(base_path)
    toks = spark.read.parquet(base_path)
    vocab_path = os.path.join(out_dir, "vocabulary")
    text.vocabulary(toks, stops).write.mode("errorifexists").parquet(vocab_path)
    vocab = spark.read.parquet(vocab_path)
    word_forms = text.stem_words(vocab).join(text.verb_lemmas(vocab, lex), "word")
    tagged = text.tag_tokens(toks, lex).withColumn("word", F.lower("token"))
    token_table = tagged.join(word_forms, "word", "left").select("doc_id", "pos", "token", "tag", "stem", "lemma")
    token_table.write.mode("errorifexists").parquet(os.path.join(out_dir, "tokens"))
    counts_path = os.path.join(out_dir, "term_counts")
    text.term_counts(docs, stops).write.mode("errorifexists").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    weights_path = os.path.join(out_dir, "tfidf")
    text.tfidf(counts, text.idf_table(counts, docs.count())).write.mode("errorifexists").parquet(weights_path)
    top_path = os.path.join(out_dir, "top_terms")
    text.top_terms(spark.read.parquet(weights_path), k).write.mode("errorifexists").parquet(top_path)
    return spark.read.parquet(top_path)


def passage_classifier_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tell each passage's source from its words by multinomial naive Bayes; writes the predictions for the held-out
    fifth of every source and returns their confusion matrix. Passages without terms are left out."""
    path = os.path.join(out_dir or new_output_dir(spark, "passage_classifier"), "test_predictions")
    words = text.content_terms(passages(spark, data_dir), text.stop_list(lexicon(spark, data_dir))).where("size(terms) > 0")
    data = materialize(stratified_split(words, "doc_id", "source", 0.2, 42).withColumn("row", F.monotonically_increasing_id()))
    model = word_models.multinomial_nb(data.where("part = 'train'"), "source")
    scored = model.predict(data.where("part = 'test'"), "row")
    scored.select("doc_id", F.col("source").alias("actual"), F.col("prediction").alias("predicted")).write.mode("errorifexists").parquet(path)
    sources = sorted(r["source"] for r in data.select("source").distinct().collect())
    return metrics.confusion_matrix(spark.read.parquet(path), "actual", "predicted", sources)


def similar_passages_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All pairs of passages with nearly the same wording (cosine of TF-IDF weights of at least 0.9), written out."""
    path = os.path.join(out_dir or new_output_dir(spark, "similar_passages"), "pairs")
    docs = passages(spark, data_dir)
    # With each passage in its place first, its terms are counted and gathered there, instead of being shuffled for both.
    placed = docs.repartition(shuffle_partitions(spark), "doc_id")
    counts = text.term_counts(placed, text.stop_list(lexicon(spark, data_dir)))
    similarity.similar_documents(counts, docs.count(), 0.9).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- SQL statements of the same results, over ``passages`` and ``lexicon`` views (used as test oracles) ---

WORD_COUNT_SQL = r"""
WITH w AS (SELECT regexp_replace(lower(unnest(regexp_split_to_array(coalesce(text, ''), '[ \t\n\r\f\v]+'))), '[^a-z]', '', 'g') AS word
           FROM passages)
SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word
"""

_TOKENS_SQL = r"""
WITH tk AS (SELECT doc_id, unnest(regexp_extract_all(coalesce(text, ''), '[\p{L}\p{N}]+|[^\s\p{L}\p{N}]')) AS token,
                   unnest(range(1, len(regexp_extract_all(coalesce(text, ''), '[\p{L}\p{N}]+|[^\s\p{L}\p{N}]')) + 1)) AS pos
            FROM passages),
stops AS (SELECT DISTINCT lower(word) AS word FROM lexicon WHERE is_stop)
"""

PASSAGE_TOKENS_SQL = _TOKENS_SQL + "SELECT doc_id, pos::INTEGER AS pos, token FROM tk"

STOP_WORD_REMOVAL_SQL = _TOKENS_SQL + r"""
SELECT doc_id, pos::INTEGER AS pos, token FROM tk
WHERE regexp_full_match(token, '\p{L}+') AND lower(token) NOT IN (SELECT word FROM stops)
"""

POS_TAGS_SQL = _TOKENS_SQL + r""",
best AS (SELECT lower(word) AS w, arg_min(tag, (-freq, tag)) AS tag FROM lexicon GROUP BY 1)
SELECT doc_id, pos::INTEGER AS pos, token,
       coalesce(best.tag,
         CASE WHEN regexp_full_match(token, '\p{Nd}+') THEN 'CD'
              WHEN token IN ('.', '?', '!') THEN '.'
              WHEN token = ',' THEN ','
              WHEN regexp_full_match(token, '[^\p{L}\p{N}]') THEN ':'
              WHEN regexp_matches(token, '^\p{Lu}') THEN 'NNP'
              WHEN lower(token) LIKE '%ly' THEN 'RB'
              WHEN lower(token) LIKE '%ing' THEN 'VBG'
              WHEN lower(token) LIKE '%ed' THEN 'VBD'
              WHEN lower(token) LIKE '%s' THEN 'NNS'
              ELSE 'NN' END) AS tag
FROM tk LEFT JOIN best ON best.w = lower(tk.token)
"""

TAG_FREQUENCIES_SQL = "WITH pt AS (" + POS_TAGS_SQL.strip() + """)
SELECT tag, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, tag)::INTEGER AS rank FROM pt GROUP BY tag
"""

VERB_LEMMAS_SQL = _TOKENS_SQL + r""",
vocab AS (SELECT DISTINCT lower(token) AS word FROM tk
          WHERE regexp_full_match(token, '\p{L}+') AND lower(token) NOT IN (SELECT word FROM stops)),
direct AS (SELECT lower(word) AS word, arg_min(lemma, (-freq, lemma)) AS lemma FROM lexicon WHERE tag LIKE 'VB%' GROUP BY 1),
verbs AS (SELECT DISTINCT lower(word) AS w FROM lexicon WHERE tag = 'VB'),
rules AS (SELECT * FROM (VALUES (0, 's', ''), (1, 'ies', 'y'), (2, 'es', 'e'), (3, 'es', ''), (4, 'ed', 'e'), (5, 'ed', ''),
                                (6, 'ing', 'e'), (7, 'ing', '')) AS r(i, suf, rep)),
ruled AS (SELECT v.word, arg_min(left(v.word, length(v.word) - length(suf)) || rep, i) AS lemma
          FROM vocab v JOIN rules ON v.word LIKE '%' || suf AND length(v.word) > length(suf)
          JOIN verbs ON verbs.w = left(v.word, length(v.word) - length(suf)) || rep
          GROUP BY v.word)
SELECT vocab.word, coalesce(direct.lemma, ruled.lemma, vocab.word) AS lemma
FROM vocab LEFT JOIN direct USING (word) LEFT JOIN ruled USING (word)
"""

_TERMS_SQL = r"""
WITH tm AS (SELECT doc_id, unnest(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}')) AS term FROM passages),
stops AS (SELECT DISTINCT lower(word) AS word FROM lexicon WHERE is_stop),
tc AS (SELECT doc_id, term, count(*) AS count FROM tm WHERE term NOT IN (SELECT word FROM stops) GROUP BY doc_id, term),
idf AS (SELECT term, count(*) AS df, ln((1.0 + (SELECT count(*) FROM passages)) / (1.0 + count(*))) + 1 AS idf FROM tc GROUP BY term),
tw AS (SELECT doc_id, term, count * idf AS raw FROM tc JOIN idf USING (term)),
wt AS (SELECT doc_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight FROM tw)
"""

TERM_COUNTS_SQL = _TERMS_SQL + "SELECT doc_id, term, count FROM tc"

IDF_TABLE_SQL = _TERMS_SQL + "SELECT term, df, idf FROM idf"

TFIDF_WEIGHTS_SQL = _TERMS_SQL + "SELECT doc_id, term, weight FROM wt"

TOP_TERMS_SQL = _TERMS_SQL + """
SELECT doc_id, rank::INTEGER AS rank, term, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, term) AS rank FROM wt) WHERE rank <= 5
"""

SIMILAR_PASSAGES_SQL = f"""
WITH v AS ({TFIDF_WEIGHTS_SQL})
SELECT a.doc_id AS doc_id_a, b.doc_id AS doc_id_b, sum(a.weight * b.weight) AS similarity
FROM v a JOIN v b ON a.term = b.term AND a.doc_id < b.doc_id GROUP BY 1, 2 HAVING sum(a.weight * b.weight) >= 0.9
"""
