"""Jobs over the student survey table: profiling, validation, cleaning and per-class statistics.

The table is dirty as entered: a dozen spellings of gender, impossible ages,
scores and attendance outside 0-100, missing cells and repeated rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklab.operators import aggregate, charts, clean, features, profile, relational
from sparklab.sources import new_output_dir, read_table, write_csv

SCORES = ["math_score", "reading_score", "writing_score", "placement_score"]
MEASURES = SCORES + ["attendance", "study_hours"]
NUMERIC = ["roll_no", "age"] + MEASURES
# Canonical gender labels after stripping and lower-casing; anything else is missing.
GENDER_LABELS = {"m": "Male", "male": "Male", "f": "Female", "female": "Female"}
VALID_RANGES = [clean.RangeRule("age", 15, 30)] + [clean.RangeRule(c, 0, 100) for c in SCORES + ["attendance"]]
OUTPUT_COLUMNS = ["roll_no", "name", "gender", "class", "age"] + MEASURES + ["study_hours_log"]


def students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students")


def student_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, filled and missing counts, distinct values and kind of every student column."""
    return profile.profile(students(spark, data_dir))


def student_numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """describe() of every numeric student column on the raw table."""
    return profile.describe_numeric(students(spark, data_dir), NUMERIC)


def student_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and present cells per column of the raw table, with a table total."""
    return profile.missing_report(students(spark, data_dir))


def gender_spelling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw gender spelling with its frequency and rank, exposing inconsistent labels."""
    return profile.value_counts(students(spark, data_dir), "gender")


def student_measure_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-adjusted skewness of age and each student measure on the raw table."""
    return profile.skewness(students(spark, data_dir), ["age"] + MEASURES)


def student_first_last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last five students in roll number order."""
    df = students(spark, data_dir)
    return relational.head_tail(df, [F.col("roll_no").asc(), F.col("name").asc()],
                                [F.col("roll_no").desc(), F.col("name").desc()], 5, ["roll_no", "name"])


def student_missingness_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing fraction per column over 100 roll-number ranges (heat map cells)."""
    return charts.missingness_map(students(spark, data_dir), "roll_no", 100)


def student_measure_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, IQR fences and outlier counts of each raw student measure."""
    return clean.iqr_summary(students(spark, data_dir), MEASURES)


def student_score_approx_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate quartiles of each measure (rank error at most n / accuracy)."""
    df = students(spark, data_dir)
    row = df.agg(*[F.percentile_approx(F.col(c), [0.25, 0.5, 0.75], accuracy).alias(c) for c in MEASURES])
    items = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c)[0].alias("q1"), F.col(c)[1].alias("median"),
                               F.col(c)[2].alias("q3")) for c in MEASURES])
    return row.select(F.inline(items))


def student_score_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw measure as a z-score, (x - mean) / sample std, beside the roll number."""
    df = students(spark, data_dir)
    return features.zscore_scale(df, MEASURES).select("roll_no", *MEASURES)


def cleaned_students(df: DataFrame) -> DataFrame:
    """The cleaning flow: canonical gender, invalid values to NULL, medians imputed,
    measures clipped to the fences of the imputed columns, and ln(1 + study_hours)."""
    out = clean.clean_table(
        df, rules=VALID_RANGES, impute_cols=["age", *MEASURES], cap_cols=MEASURES,
        log_cols={"study_hours_log": "study_hours"}, labels={"gender": GENDER_LABELS})
    return out.select(*OUTPUT_COLUMNS)


def student_cleaning_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the student table end to end and write it as CSV with a header."""
    out_dir = out_dir or new_output_dir(spark, "student_cleaning")
    cleaned = cleaned_students(students(spark, data_dir))
    write_csv(cleaned, os.path.join(out_dir, "cleaned_students"))
    return cleaned


def cleaned_scores_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """After cleaning, count, mean, std, min, quartiles and max of each measure per class."""
    cleaned = cleaned_students(students(spark, data_dir))
    return aggregate.group_describe(cleaned, ["class"], MEASURES)


# --- SQL statements of the same results, over a ``students`` view (used as test oracles) ---

_WS = r"[ \t\n\r\f\v]"

# Moments are taken about the column minimum, which keeps large ids precise.
STUDENT_NUMERIC_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS variable, count({c}) AS count, avg({c} - mn) + any_value(mn) AS mean, stddev_samp({c} - mn) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q3, max({c})::DOUBLE AS max "
    f"FROM students, (SELECT min({c})::DOUBLE AS mn FROM students)"
    for c in NUMERIC)

STUDENT_MISSING_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS variable, count(*) - count(\"{c}\") AS missing, count(\"{c}\") AS present, "
     f"100.0 * (count(*) - count(\"{c}\")) / count(*) AS percent FROM students"
     for c in ["roll_no", "name", "gender", "class", "age"] + MEASURES]
    + ["SELECT '(all)', " + " + ".join(f"(count(*) - count(\"{c}\"))" for c in ["roll_no", "name", "gender", "class", "age"] + MEASURES)
       + ", " + " + ".join(f"count(\"{c}\")" for c in ["roll_no", "name", "gender", "class", "age"] + MEASURES)
       + ", 100.0 * (" + " + ".join(f"(count(*) - count(\"{c}\"))" for c in ["roll_no", "name", "gender", "class", "age"] + MEASURES)
       + f") / (count(*) * {len(NUMERIC) + 3}) FROM students"])

GENDER_SPELLING_COUNTS_SQL = """
SELECT gender AS value, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, gender) AS rank
FROM students WHERE gender IS NOT NULL GROUP BY gender
"""

STUDENT_MEASURE_SKEWNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS variable, count({c}) AS n, CASE WHEN count({c}) < 3 THEN NULL WHEN var_pop({c}) = 0 THEN 0.0 "
    f"ELSE skewness({c}) END AS skewness FROM students"
    for c in ["age"] + MEASURES)

STUDENT_FIRST_LAST_ROWS_SQL = """
SELECT * FROM (SELECT 'head' AS part, row_number() OVER (ORDER BY roll_no, name) AS rank, roll_no, name FROM students) WHERE rank <= 5
UNION ALL
SELECT * FROM (SELECT 'tail' AS part, row_number() OVER (ORDER BY roll_no DESC, name DESC) AS rank, roll_no, name FROM students) WHERE rank <= 5
"""

STUDENT_MISSINGNESS_MAP_SQL = """
WITH r AS (SELECT min(roll_no) AS m, max(roll_no) AS mx FROM students),
b AS (SELECT s.*, floor(100.0 * (roll_no - r.m) / (r.mx - r.m + 1))::INTEGER AS bucket FROM students s, r)
""" + "\nUNION ALL\n".join(
    f"SELECT bucket, '{c}' AS variable, count(*) AS rows, avg(CASE WHEN \"{c}\" IS NULL THEN 1.0 ELSE 0.0 END) AS missing_fraction "
    f"FROM b GROUP BY bucket"
    for c in ["name", "gender", "class", "age"] + MEASURES)

STUDENT_MEASURE_FENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS variable, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, "
    f"(SELECT count(*) FROM students WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outliers "
    f"FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM students)"
    for c in MEASURES)

_CLEANED_STUDENTS_SQL = (
    "WITH s AS (SELECT roll_no, name, class, "
    f"CASE lower(regexp_replace(gender, '^{_WS}+|{_WS}+$', '', 'g')) WHEN 'm' THEN 'Male' WHEN 'male' THEN 'Male' "
    "WHEN 'f' THEN 'Female' WHEN 'female' THEN 'Female' END AS gender, "
    "CASE WHEN age BETWEEN 15 AND 30 THEN age END AS age, "
    + ", ".join(f"CASE WHEN {c} BETWEEN 0 AND 100 THEN {c} END AS {c}" for c in SCORES + ["attendance"])
    + ", study_hours FROM students),\n"
    "m AS (SELECT " + ", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in ["age"] + MEASURES) + " FROM s),\n"
    "i AS (SELECT s.roll_no, s.name, s.gender, s.class, "
    + ", ".join(f"coalesce(s.{c}, m.{c}) AS {c}" for c in ["age"] + MEASURES) + " FROM s, m),\n"
    "f AS (SELECT " + ", ".join(f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3" for c in MEASURES)
    + " FROM i),\n"
    "c AS (SELECT roll_no, name, gender, class, age, "
    + ", ".join(f"CASE WHEN {c} < {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) THEN {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) "
                f"WHEN {c} > {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) THEN {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) ELSE {c} END AS {c}"
                for c in MEASURES)
    + " FROM i, f)\n")

CLEANED_STUDENTS_SQL = _CLEANED_STUDENTS_SQL + "SELECT *, ln(1 + study_hours) AS study_hours_log FROM c"

CLEANED_SCORES_BY_CLASS_SQL = _CLEANED_STUDENTS_SQL + "\nUNION ALL\n".join(
    f"SELECT class, '{c}' AS variable, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min, "
    f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, max({c}) AS max "
    f"FROM c WHERE class IS NOT NULL GROUP BY class"
    for c in MEASURES)

STUDENT_SCORE_ZSCORES_SQL = "SELECT roll_no, " + ", ".join(
    f"({c} - (SELECT avg({c}) FROM students)) / (SELECT stddev_samp({c}) FROM students) AS {c}" for c in MEASURES
) + " FROM students"

_SQL_TYPES = {"roll_no": "bigint", "name": "string", "gender": "string", "class": "string"}

STUDENT_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS variable, '{_SQL_TYPES.get(c, 'double')}' AS type, count(*) AS rows, count(\"{c}\") AS non_null, "
    f"count(*) - count(\"{c}\") AS nulls, count(DISTINCT \"{c}\") AS distinct, "
    f"'{'categorical' if _SQL_TYPES.get(c) == 'string' else 'numeric'}' AS kind FROM students"
    for c in ["roll_no", "name", "gender", "class", "age"] + MEASURES)
