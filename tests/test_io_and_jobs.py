"""Sources and sinks, line parsing, and the merge job on hand-made rows."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from sparklab.operators import lines
from sparklab.plans import road_deaths
from sparklab.sources import read_csv, write_key_values


def test_key_value_files_are_sorted_and_never_overwritten(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="kv-"), "counts")
    df = spark.createDataFrame([(w, i) for i, w in enumerate(["pear", "apple", "fig", "kiwi", "date", "banana"])],
                               "word string, n long").repartition(3)
    write_key_values(df, "word", "n", out)
    text_lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part) as f:
            text_lines += f.read().splitlines()
    assert [l.split("\t")[0] for l in text_lines] == sorted(["pear", "apple", "fig", "kiwi", "date", "banana"])
    try:
        write_key_values(df, "word", "n", out)
        raise AssertionError("second write must fail")
    except Exception as e:
        assert "already exists" in str(e).lower() or "PATH_ALREADY_EXISTS" in str(e)


def test_read_csv_turns_nan_into_null(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as f:
        f.write("Roll No,Score/Max\n1,NaN\n2,\n3,4.5\n")
    rows = read_csv(spark, path).collect()
    assert [r["Score/Max"] for r in rows] == [None, None, 4.5]


def test_log_and_weather_line_rules(spark):
    # Made-up raw lines for the test.
    logs = spark.createDataFrame([
        ("2024-01-01 10:00:00 info Started",), ("\t2024-02-30 10:00:00   WARN  disk   low \r",), ("",), ("   ",),
        ("2024-01-01 10:00:00",), ("2024-13-01 10:00:00 FATAL boom",), ("2024-01-01 10:00:00 Debug",),
    ], "value string")
    reasons = [r["reason"] for r in logs.select(lines.log_reason(F.col("value")).alias("reason")).collect()]
    assert reasons == ["ok", "ok", "blank", "blank", "too_few_tokens", "unknown_level", "ok"]
    recs = lines.parse_log_lines(logs, keep=[]).collect()
    assert [(r["level"], r["message"]) for r in recs] == [("INFO", "Started"), ("WARN", "disk low"), ("DEBUG", "")]
    assert recs[1]["ts"] is None and recs[0]["ts"] is not None
    weather = spark.createDataFrame([
        ("2020-01-01 1.5 -2 3e1 extra",), ("2020-02-30 1 2 3",), ("2020-01-01 1,5 2 3",), ("2020-01-01 NaN 2 3",),
        ("2020-01-01 1 2",), ("2020-01-01 12..4 2 3",), ("2020-01-01\t+1.0\t2.\t3",),
    ], "value string")
    reasons = [r[0] for r in weather.select(lines.weather_reason(F.col("value"))).collect()]
    assert reasons == ["ok", "ok", "bad_number", "bad_number", "too_few_tokens", "bad_number", "bad_number"]
    got = lines.parse_measurements(weather, keep=[]).collect()
    assert [(r["day"] is None, r["temperature"], r["wind_speed"]) for r in got] == [(False, 1.5, 30.0), (True, 1.0, 3.0)]


def test_upsert_is_idempotent_and_order_free(spark):
    import datetime as dt
    t = lambda d: dt.datetime(2024, 1, d)
    reports = [(1, 2020, "A", 10, 1, t(1)), (1, 2020, "A", 12, None, t(5)), (1, 2020, "A", 12, None, t(5)),
               (2, 2021, "B", 7, 3, t(2)), (1, 2021, "A", 4, 0, t(3))]
    schema = "region_id long, year long, region string, accidents long, deaths long, reported_at timestamp_ntz"
    all_at_once = road_deaths.upsert_latest(None, spark.createDataFrame(reports, schema))
    first = road_deaths.upsert_latest(None, spark.createDataFrame(reports[3:], schema))
    second = road_deaths.upsert_latest(first, spark.createDataFrame(reports[:3], schema))
    again = road_deaths.upsert_latest(second, spark.createDataFrame(reports[:3], schema))
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(all_at_once) == key(second) == key(again)
    assert (1, 2020, "A", 12, None, t(5)) in key(all_at_once)


def test_command_line_resolves_jobs():
    from sparklab.__main__ import resolve
    from sparklab.plans import students
    from sparklab.streaming import counts
    assert resolve("students.cleaned_scores_by_class") is students.cleaned_scores_by_class
    assert resolve("streaming.counts.word_count_streaming") is counts.word_count_streaming


def test_recommended_conf_names_the_shared_folder():
    from sparklab.config import recommended_conf
    conf = recommended_conf(64, "hdfs:///shared/checkpoints")
    assert conf["spark.checkpoint.dir"] == "hdfs:///shared/checkpoints"
    assert conf["spark.sql.shuffle.partitions"] == "128" and conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_log_dedup_rerun_adds_nothing(spark, data_root):
    from sparklab.plans import logs
    once = logs.first_deliveries(logs.log_lines(spark, os.path.join(data_root, "odd")))
    twice = logs.first_deliveries(once)
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(once) == key(twice)
    assert once.count() == once.select("host", "path", "line_no").distinct().count()


def test_merge_jobs_run_again_into_the_same_folder(spark, data_root):
    from sparklab.plans import logs
    key = lambda df: sorted(map(str, df.collect()))
    for job in (logs.log_line_dedup, road_deaths.road_deaths_latest_merge):
        out = tempfile.mkdtemp(prefix="merge-")
        first, second = (key(job(spark, os.path.join(data_root, "sf0.001"), out)) for _ in range(2))
        assert first and first == second


def test_a_late_revision_replaces_the_stored_row(spark):
    import datetime as dt
    schema = "region_id long, year long, region string, accidents long, deaths long, reported_at timestamp_ntz"
    out = tempfile.mkdtemp(prefix="panel-")
    for deaths, day in ((5, 2), (9, 7), (4, 1)):
        folder = tempfile.mkdtemp(prefix="reports-")
        spark.createDataFrame([(1, 2020, "A", 10, deaths, dt.datetime(2024, 1, day))], schema).write.parquet(folder + "/road_deaths.parquet")
        panel = road_deaths.road_deaths_latest_merge(spark, folder, out).collect()
    assert [r["deaths"] for r in panel] == [9]
