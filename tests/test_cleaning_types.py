"""Cleaning fills gaps without touching the type of columns that have none."""

from pyspark.sql import functions as F

from sparklab.operators import clean
from sparklab.plans import patients, students


def test_whole_numbers_without_gaps_stay_whole(spark):
    df = spark.createDataFrame([(300000000000005, 1, None), (300000000000006, None, 2.0), (300000000000009, 2, 4.0)],
                               "id long, n long, x double")
    for fill in (clean.impute_median, clean.impute_mean):
        out = fill(df)
        assert dict(out.dtypes) == {"id": "bigint", "n": "double", "x": "double"}
        assert [tuple(r) for r in out.orderBy("id").collect()] == [
            (300000000000005, 1.0, 3.0), (300000000000006, 1.5, 2.0), (300000000000009, 2.0, 4.0)]
        assert fill(df.select("id")).schema == df.select("id").schema


def test_cleaned_files_hold_plain_ids(spark, data_root, tmp_path):
    students.student_cleaning_job(spark, f"{data_root}/sf0.001", str(tmp_path / "s"))
    patients.patient_cleaning_job(spark, f"{data_root}/sf0.001", str(tmp_path / "p"))
    for path, key in (("s/cleaned_students", "roll_no"), ("p/cleaned_patients", "patient_id")):
        ids = spark.read.option("header", True).csv(str(tmp_path / path)).select(key)
        assert ids.where(~F.col(key).rlike("^[0-9]+$")).count() == 0
