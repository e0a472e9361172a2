"""The filter audit against SQL, whatever order the files arrive in and however often the job is stopped."""

import os
import random

import duckdb
import pytest

from sparklab.llm import filters

DOCS = "doc_id long, text string, source string"


def _expected(docs: str, labels: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{docs}')")
    con.execute(f"CREATE VIEW labels AS SELECT * FROM read_parquet('{labels}')")
    return sorted(con.execute(filters.FILTER_INTERACTIONS_SQL).fetchall())


def _texts() -> list[tuple]:
    """Made-up texts that fail all mixes of filters, with many copies of some."""
    rng = random.Random(6)
    kinds = [" ".join(rng.choices([f"w{i}" for i in range(n)], k=k)) + end
             for n in (20, 900) for k in (5, 260) for end in ("", " A|B", " LOUD" * 20, "\x0b*", "é" * 9)] + [None, "", " \t"]
    rows = [(i, rng.choice(kinds), rng.choice(["web", "web", "web", "books", None])) for i in rng.sample(range(1000), 300)]
    return rows + [(2000 + i, kinds[0], "web") for i in range(200)]


def test_late_smaller_ids_take_earlier_counts_back(spark, tmp_path):
    rows = sorted(_texts(), reverse=True)
    folder, out = str(tmp_path / "docs"), str(tmp_path / "out")
    labels = spark.createDataFrame([(i, i % 2, int(i % 7 == 0)) for i in range(0, 2200, 3)] + [(3, None, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    labels.coalesce(1).write.parquet(str(tmp_path / "labels"))
    for i in range(0, 500, 100):  # Large ids come first.
        spark.createDataFrame(rows[i:i + 100], DOCS).coalesce(2).write.mode("append").parquet(folder)
        if i in (100, 400):  # Each run takes what is new.
            counts = filters.count_failures(spark, folder, labels, out, files_per_batch=1)
            got = sorted(map(tuple, filters.interactions(counts).collect()))
            assert got == _expected(f"{folder}/*.parquet", f"{tmp_path}/labels/*.parquet")
    assert len(got) == 600 * 3


def test_missing_and_repeated_ids(spark, tmp_path):
    rows = [(None, "a", "x"), (None, "a", "x"), (7, "a", "y"), (7, "a", "z"), (8, "b", None)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "docs"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = filters.count_failures(spark, str(tmp_path / "docs"), labels, str(tmp_path / "out"))
    assert {(r["part"], r["failed"]): r["n"] for r in counts.where("n > 0").collect()} == {
        ("x", "AE"): 2, ("y", "A"): 1, ("z", "AE"): 1, ("", "A"): 1}


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_documents_match_sql(spark, data_root, table):
    folder = os.path.join(data_root, table)
    got = sorted(map(tuple, filters.filter_interactions(spark, folder).collect()))
    assert got == _expected(f"{folder}/documents.parquet", f"{folder}/labels.parquet")
