"""Incremental jobs: new input files are picked up on the next run, nothing is counted twice."""

import os
import tempfile

from pyspark.sql import functions as F

from sparklab.operators import lines
from sparklab.streaming import counts, ingest


def _log_rows():
    # Made-up log lines for the test; line 2 of a.log is delivered twice.
    return [
        ("h1", "a.log", 1, "2024-01-01 00:00:01 INFO up", "2024-01-01 00:00:02"),
        ("h1", "a.log", 2, "2024-01-01 00:00:03 warn slow", "2024-01-01 00:00:04"),
        ("h1", "a.log", 3, "junk", "2024-01-01 00:00:05"),
        ("h2", "b.log", 1, "2024-01-01 00:00:06 ERROR fail", "2024-01-01 00:00:07"),
        ("h1", "a.log", 2, "2024-01-01 00:00:03 warn slow", "2024-01-03 00:00:00"),
        ("h2", "b.log", 2, "", "2024-01-03 00:00:01"),
    ]


def _write_batches(spark, rows, folder, splits):
    schema = "host string, path string, line_no long, value string, received_at string"
    for i, (a, b) in enumerate(splits):
        df = spark.createDataFrame(rows[a:b], schema).withColumn("received_at", F.to_timestamp_ntz("received_at"))
        df.coalesce(1).write.parquet(os.path.join(folder, f"batch-{i}"))


def test_log_level_stream_restarts_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src, out = os.path.join(root, "in"), os.path.join(root, "out")
    rows = _log_rows()
    _write_batches(spark, rows, src, [(0, 3)])
    first = {r["level"]: r["count"] for r in counts.count_log_levels(spark, src + "/*", out).collect()}
    assert first == {"INFO": 1, "WARN": 1}
    schema = "host string, path string, line_no long, value string, received_at string"
    spark.createDataFrame(rows[3:], schema).withColumn("received_at", F.to_timestamp_ntz("received_at")) \
        .coalesce(1).write.parquet(os.path.join(src, "batch-1"))
    final = {r["level"]: r["count"] for r in counts.count_log_levels(spark, src + "/*", out).collect()}
    assert final == {"INFO": 1, "WARN": 1, "ERROR": 1}
    rerun = {r["level"]: r["count"] for r in counts.count_log_levels(spark, src + "/*", out).collect()}
    assert rerun == final


def test_ingest_is_incremental(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    src, out = os.path.join(root, "in"), os.path.join(root, "out")
    rows = _log_rows()
    _write_batches(spark, rows, src, [(0, 4), (4, 6)])
    got = {r["reason"]: r["lines"] for r in ingest.log_ingest(spark.read.parquet(src + "/*"), out).collect()}
    assert got == {"ok": 4, "too_few_tokens": 1, "blank": 1}
    again = {r["reason"]: r["lines"] for r in ingest.log_ingest(spark.read.parquet(src + "/*"), out).collect()}
    assert again == got
    records = ingest.records(spark, out)
    assert records.count() == 4 and set(records.columns) >= {"ts", "level", "message"}


def test_word_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="words-")
    src, out = os.path.join(root, "in"), os.path.join(root, "out")
    rows = [(1, "a", "Don't stop, U.S.-style!"), (2, "b", None), (3, "a", "stop\tthe café"), (4, "b", "stop")]
    for i, chunk in enumerate([rows[:2], rows[2:]]):
        spark.createDataFrame(chunk, "doc_id long, source string, text string").coalesce(1).write.parquet(
            os.path.join(src, f"part-{i}"))
    streamed = {r["word"]: r["count"] for r in counts.run_counts(counts.word_stream(spark, src + "/*", 1), out, "word").collect()}
    batch = {r["word"]: r["count"] for r in lines.word_count(spark.createDataFrame(rows, "doc_id long, source string, text string"), "text").collect()}
    assert streamed == batch == {"dont": 1, "stop": 3, "usstyle": 1, "the": 1, "caf": 1}


def test_word_stream_stopped_after_one_batch_resumes_exactly(spark):
    import time

    root = tempfile.mkdtemp(prefix="words-stop-")
    src, out = os.path.join(root, "in"), os.path.join(root, "out")
    rows = [(i, "s", f"w{i % 5} common line {i}") for i in range(60)]
    for i in range(4):
        spark.createDataFrame(rows[i * 15:(i + 1) * 15], "doc_id long, source string, text string").coalesce(1) \
            .write.parquet(os.path.join(src, f"part-{i}"))
    stream = counts.word_stream(spark, src + "/*", max_files_per_trigger=1)
    q = (stream.writeStream.outputMode("update").foreachBatch(counts.append_updates(os.path.join(out, "updates")))
         .option("checkpointLocation", os.path.join(out, "_checkpoint")).trigger(processingTime="1 second").start())
    deadline = time.time() + 60
    while (q.lastProgress is None or q.lastProgress["batchId"] < 0) and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    final = {r["word"]: r["count"] for r in counts.run_counts(counts.word_stream(spark, src + "/*", 1), out, "word").collect()}
    batch = {r["word"]: r["count"] for r in lines.word_count(
        spark.createDataFrame(rows, "doc_id long, source string, text string"), "text").collect()}
    assert final == batch


def test_ingest_takes_new_files(spark):
    root = tempfile.mkdtemp(prefix="ingest-new-")
    src, out = os.path.join(root, "in"), os.path.join(root, "out")
    rows = _log_rows()
    _write_batches(spark, rows, src, [(0, 3)])
    first = {r["reason"]: r["lines"] for r in ingest.log_ingest(spark.read.parquet(src + "/*"), out).collect()}
    assert first == {"ok": 2, "too_few_tokens": 1}
    schema = "host string, path string, line_no long, value string, received_at string"
    spark.createDataFrame(rows[3:], schema).withColumn("received_at", F.to_timestamp_ntz("received_at")) \
        .coalesce(1).write.parquet(os.path.join(src, "batch-1"))
    second = {r["reason"]: r["lines"] for r in ingest.log_ingest(spark.read.parquet(src + "/*"), out).collect()}
    assert second == {"ok": 4, "too_few_tokens": 1, "blank": 1}


def test_ingest_takes_rows_added_to_a_known_file(spark):
    # Made-up log lines; every tenth one is blank and the first one comes three times.
    out = tempfile.mkdtemp(prefix="ingest-rows-")
    rows = [("h", "a", i, "" if i % 10 == 0 else f"2024-01-01 00:00:01 INFO line {i}", None) for i in range(1, 149)]
    table = lambda r: spark.createDataFrame(r, counts.LOG_SCHEMA)
    totals = []
    for part in (rows[:100], [*rows, rows[0], rows[0]], [*rows, rows[0], rows[0]]):
        totals.append({r["reason"]: r["lines"] for r in ingest.log_ingest(table(part), out).collect()})
    assert totals == [{"ok": 90, "blank": 10}, {"ok": 136, "blank": 14}, {"ok": 136, "blank": 14}]
    stored = ingest.records(spark, out)
    assert stored.where("line_no = 1").count() == 3 and stored.distinct().count() == 134
    assert {r["reason"] for r in ingest.quarantine(spark, out).collect()} == {"blank"}
    assert ingest.log_ingest(table([]), tempfile.mkdtemp(prefix="ingest-none-")).count() == 0


def test_level_counts_do_not_depend_on_arrival_order(spark):
    # Made-up deliveries of the same lines with different texts.
    at = lambda day: f"2024-01-0{day} 00:00:00"
    rows = [("h", "a", 1, "d t INFO x", at(2)), ("h", "a", 1, "d t WARN x", at(1)), ("h", "a", 2, "broken", at(1)),
            ("h", "a", 2, "d t INFO x", at(2)), ("h", "a", 3, "d t ERROR b", at(1)), ("h", "a", 3, "d t DEBUG a", at(1))]
    for order in (rows, rows[::-1]):
        src, out = tempfile.mkdtemp(prefix="levels-"), tempfile.mkdtemp(prefix="levels-out-")
        for i, end in enumerate((3, 6)):
            _write_batches(spark, order, os.path.join(src, str(i)), [(end - 3, end)])
            got = {r["level"]: r["count"] for r in counts.count_log_levels(spark, src + "/*/*", out).collect()}
        assert got == {"WARN": 1, "DEBUG": 1}
