"""Approximate and rule-based jobs on the real tables, checked by their guarantees."""

import os

import duckdb
import numpy as np
import pytest

from sparklab.plans import passages, students


def test_approx_quartiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["variable"]: r for r in students.student_score_approx_quartiles(spark, folder).collect()}
    con = duckdb.connect()
    for c in students.MEASURES:
        vals = np.sort(np.array([v for (v,) in con.execute(
            f"SELECT {c} FROM read_parquet('{folder}/students.parquet') WHERE {c} IS NOT NULL").fetchall()]))
        n = len(vals)
        assert got[c]["q1"] <= got[c]["median"] <= got[c]["q3"]
        for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            v = got[c][name]
            ranks = np.nonzero(vals == v)[0]
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - p * (n - 1))) <= 0.01 * n


def test_approx_distinct_words_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["source"]: r["approx_distinct"] for r in passages.approx_distinct_words(spark, folder).collect()}
    rows = duckdb.connect().execute(rf"""
        WITH w AS (SELECT source, regexp_replace(lower(unnest(regexp_split_to_array(coalesce(text, ''), '[ \t\n\r\f\v]+'))),
                          '[^a-z]', '', 'g') AS word FROM read_parquet('{folder}/passages.parquet'))
        SELECT source, count(DISTINCT word) FILTER (WHERE word <> '') FROM w GROUP BY source
        UNION ALL SELECT 'all', count(DISTINCT word) FILTER (WHERE word <> '') FROM w""").fetchall()
    for source, exact in rows:
        assert abs(got[source] - exact) <= 0.05 * exact


def test_stems_and_lemmas_cover_the_vocabulary(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    stems = {r["word"]: r["stem"] for r in passages.porter_stems(spark, folder).collect()}
    lemmas = {r["word"]: r["lemma"] for r in passages.verb_lemmas(spark, folder).collect()}
    diff = {r["word"]: (r["stem"], r["lemma"]) for r in passages.stem_lemma_differences(spark, folder).collect()}
    assert set(stems) == set(lemmas)
    assert diff == {w: (stems[w], lemmas[w]) for w in stems if stems[w] != lemmas[w]}
    assert all(w.isalpha() and w == w.lower() for w in stems)


def test_table_profile_counts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {r["variable"]: r for r in students.student_table_profile(spark, folder).collect()}
    con = duckdb.connect()
    for c, r in got.items():
        rows, nn, d = con.execute(
            f'SELECT count(*), count("{c}"), count(DISTINCT "{c}") FROM read_parquet(\'{folder}/students.parquet\')').fetchone()
        assert (r["rows"], r["non_null"], r["nulls"], r["distinct"]) == (rows, nn, rows - nn, d)
    assert got["roll_no"]["type"] == "bigint" and got["name"]["type"] == "string"
    assert got["age"]["kind"] == "numeric" and got["gender"]["kind"] == "categorical"


_WS = " \t\n\r\f\v"
_ABBREVIATIONS = ("dr", "mr", "mrs", "e.g", "i.e")


def _sentences(text):
    """Brute-force sentence rule: cut after a run of . ? ! followed by whitespace or the end,
    unless the run is the single '.' closing an abbreviation."""
    if text is None:
        return []
    out, start, i, n = [], 0, 0, len(text)
    while i < n:
        if text[i] in ".?!":
            j = i
            while j < n and text[j] in ".?!":
                j += 1
            if j == n or text[j] in _WS:
                before = text[start:i].lower()
                closing_abbrev = text[i:j] == "." and any(
                    before.endswith(a) and (len(before) == len(a) or not (before[-len(a) - 1].isalpha() or before[-len(a) - 1] == "."))
                    for a in _ABBREVIATIONS)
                if not closing_abbrev:
                    out.append(text[start:j])
                    start = j
            i = j
        else:
            i += 1
    out.append(text[start:])
    return [s.strip(_WS) for s in out if s.strip(_WS)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_sentence_split_matches_brute_force(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = duckdb.connect().execute(f"SELECT doc_id, text FROM read_parquet('{folder}/passages.parquet')").fetchall()
    want = sorted((d, i + 1, s) for d, t in rows for i, s in enumerate(_sentences(t)))
    got = sorted((r["doc_id"], r["seq"], r["sentence"]) for r in passages.sentence_split(spark, folder).collect())
    assert got == want
