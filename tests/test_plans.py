"""Plan checks: column pruning reaches the scan, no row-at-a-time Python, bounded shuffles."""

import os
import re

import pytest
from pyspark.sql import DataFrame

from sparklab.operators import lines, similarity
from sparklab.plans import deliveries, logs, passages, road_deaths, students
from sparklab.sources.storage import materialize


def _plan(df) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


@pytest.fixture()
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_histogram_reads_one_column(spark, folder):
    plan = _plan(deliveries.delivery_time_histogram(spark, folder))
    scans = [l for l in plan.splitlines() if "FileScan parquet" in l]
    assert scans and all("ReadSchema: struct<delivery_time_min:bigint>" in l for l in scans)


def test_cleaning_is_one_projection_over_the_scan(spark, folder):
    plan = _plan(students.cleaned_students(students.students(spark, folder)))
    assert "Exchange" not in plan and "Python" not in plan


def test_host_levels_shuffle_twice(spark, folder):
    plan = _plan(logs.log_levels_by_host(spark, folder))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "hashpartitioning(host, path, line_no" in plan


def test_gap_repair_shuffles_readings_by_month_once(spark):
    rows = [("A", i, f"2020-0{i % 9 + 1}-01 {i} x 3") for i in range(40)]
    repaired = lines.repaired_measurements(spark.createDataFrame(rows, "station string, line_no long, value string"), "station", "line_no")
    repaired.collect()
    plan = _plan(repaired).split("== Initial Plan ==")[0]
    assert "unboundedfollowing" not in plan and "ReusedExchange" in plan
    assert plan.count("Scan ExistingRDD") == 1


def test_similar_passages_gather_their_terms_in_one_shuffle(spark, folder, monkeypatch):
    plans = []
    monkeypatch.setattr(similarity, "materialize", lambda df: plans.append(_plan(df)) or materialize(df))
    passages.similar_passages_job(spark, folder)
    assert plans[0].count("Exchange hashpartitioning(doc_id") == 1
    assert not any("hashpartitioning(doc_id, term" in p for p in plans)


def test_year_filter_reaches_below_the_latest_report_aggregate(spark, folder):
    plan = _plan(road_deaths.region_year_series(spark, folder))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    assert "year" in scan and ("GreaterThanOrEqual(year,2017)" in scan or ">= 2017" in plan)


@pytest.mark.parametrize("job", [passages.term_counts, passages.pos_tags, passages.stop_word_removal,
                                 passages.sentence_split, logs.parsed_log_records])
def test_no_row_at_a_time_python(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stemmer_runs_vectorised_on_the_vocabulary(spark, folder):
    plan = _plan(passages.porter_stems(spark, folder))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def _query_functions():
    import importlib
    import inspect
    import pkgutil

    import sparklab.plans as plans
    out = []
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"sparklab.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if (fn.__module__ == mod.__name__ and params[:2] == ["spark", "data_dir"] and len(params) == 2
                    and returns in ("DataFrame", DataFrame)):
                out.append((f"{info.name}.{name}", fn))
    return out


@pytest.mark.parametrize("name,fn", _query_functions(), ids=[n for n, _ in _query_functions()])
def test_no_row_at_a_time_python_anywhere(spark, folder, name, fn):
    plan = _plan(fn(spark, folder))
    assert "BatchEvalPython" not in plan
    if "ArrowEvalPython" in plan:
        assert name.startswith("passages.") and ("stem" in name)
