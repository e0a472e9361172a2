"""Each job against an independent SQL statement of the same result, run by DuckDB
over the same Parquet tables: the regular tables and the odd copy with NULLs,
repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from oracle_check import compare
from sparklab.plans import (
    ads, classifiers, deliveries, delivery_models, flowers, logs, passages, passengers, patients, road_deaths, students,
    weather, wines,
)
from sparklab.operators import lines
from sparklab.streaming import counts, ingest

CASES = [
    (students.student_numeric_describe, students.STUDENT_NUMERIC_DESCRIBE_SQL),
    (students.student_missing_report, students.STUDENT_MISSING_REPORT_SQL),
    (students.gender_spelling_counts, students.GENDER_SPELLING_COUNTS_SQL),
    (students.student_measure_skewness, students.STUDENT_MEASURE_SKEWNESS_SQL),
    (students.student_first_last_rows, students.STUDENT_FIRST_LAST_ROWS_SQL),
    (students.student_missingness_map, students.STUDENT_MISSINGNESS_MAP_SQL),
    (students.student_measure_fences, students.STUDENT_MEASURE_FENCES_SQL),
    (lambda s, d: students.cleaned_students(students.students(s, d)), students.CLEANED_STUDENTS_SQL),
    (students.cleaned_scores_by_class, students.CLEANED_SCORES_BY_CLASS_SQL),
    (patients.patient_range_violations, patients.PATIENT_RANGE_VIOLATIONS_SQL),
    (patients.patient_iqr_outliers, patients.PATIENT_IQR_OUTLIERS_SQL),
    (patients.patient_zscore_outliers, patients.PATIENT_ZSCORE_OUTLIERS_SQL),
    (patients.cholesterol_transform_comparison, patients.CHOLESTEROL_TRANSFORM_COMPARISON_SQL),
    (lambda s, d: patients.cleaned_patients(patients.patients(s, d)), patients.CLEANED_PATIENTS_SQL),
    (passengers.passenger_gap_fill, passengers.PASSENGER_GAP_FILL_SQL),
    (deliveries.traffic_delivery_means, deliveries.TRAFFIC_DELIVERY_MEANS_SQL),
    (deliveries.delivery_time_density, deliveries.DELIVERY_TIME_DENSITY_SQL),
    (students.student_table_profile, students.STUDENT_TABLE_PROFILE_SQL),
    (passengers.passenger_describe_all, passengers.PASSENGER_DESCRIBE_ALL_SQL),
    (passengers.passenger_fare_histogram, passengers.PASSENGER_FARE_HISTOGRAM_SQL),
    (deliveries.weather_order_shares, deliveries.WEATHER_ORDER_SHARES_SQL),
    (students.student_score_zscores, students.STUDENT_SCORE_ZSCORES_SQL),
    (ads.click_rate_by_gender, ads.CLICK_RATE_BY_GENDER_SQL),
    (passengers.passenger_text_describe, passengers.PASSENGER_TEXT_DESCRIBE_SQL),
    (passengers.class_survival_counts, passengers.CLASS_SURVIVAL_COUNTS_SQL),
    (passengers.passenger_minmax_scaling, passengers.PASSENGER_MINMAX_SQL),
    (passengers.passenger_one_hot, passengers.PASSENGER_ONE_HOT_SQL),
    (passengers.passenger_wrangling_job, passengers.ENCODED_PASSENGERS_SQL),
    (lambda s, d: passengers.survival_report(passengers.passengers(s, d)), passengers.SURVIVAL_REPORT_SQL),
    (passengers.age_violin_stats, passengers.AGE_VIOLIN_SQL),
    (deliveries.delivery_time_histogram, deliveries.DELIVERY_TIME_HISTOGRAM_SQL),
    (deliveries.distance_time_scatter, deliveries.DISTANCE_TIME_SCATTER_SQL),
    (deliveries.distance_bands, deliveries.DISTANCE_BANDS_SQL),
    (deliveries.weather_delivery_means, deliveries.WEATHER_DELIVERY_MEANS_SQL),
    (lambda s, d: deliveries.delivery_group_report(deliveries.deliveries(s, d)), deliveries.DELIVERY_GROUP_REPORT_SQL),
    (deliveries.delivery_distinct_values, deliveries.DELIVERY_DISTINCT_VALUES_SQL),
    (deliveries.delivery_category_levels, deliveries.DELIVERY_CATEGORY_LEVELS_SQL),
    (deliveries.delivery_correlation_matrix, deliveries.DELIVERY_CORRELATION_SQL),
    (deliveries.delivery_target_correlations, deliveries.DELIVERY_TARGET_CORRELATIONS_SQL),
    (delivery_models.delivery_split, delivery_models.DELIVERY_SPLIT_SQL),
    (delivery_models.delivery_best_predictor, delivery_models.DELIVERY_BEST_PREDICTOR_SQL),
    (delivery_models.delivery_simple_regression, delivery_models.DELIVERY_SIMPLE_REGRESSION_SQL),
    (flowers.petal_length_histograms, flowers.PETAL_LENGTH_HISTOGRAMS_SQL),
    (flowers.petal_length_density, flowers.PETAL_LENGTH_DENSITY_SQL),
    (flowers.sepal_width_box_stats, flowers.SEPAL_WIDTH_BOX_STATS_SQL),
    (flowers.flower_pair_grid, flowers.FLOWER_PAIR_GRID_SQL),
    (flowers.flower_inches, flowers.FLOWER_INCHES_SQL),
    (flowers.flower_group_describe, flowers.FLOWER_GROUP_DESCRIBE_SQL),
    (classifiers.flower_split, classifiers.FLOWER_SPLIT_SQL),
    (wines.wine_cultivar_summary, wines.WINE_CULTIVAR_SUMMARY_SQL),
    (lambda s, d: road_deaths.latest_reports(road_deaths.road_deaths(s, d)), road_deaths.ROAD_DEATHS_LATEST_SQL),
    (lambda s, d: road_deaths.region_report(road_deaths.latest_reports(road_deaths.road_deaths(s, d))),
     road_deaths.ROAD_DEATHS_REPORT_SQL),
    (road_deaths.deaths_pivot, road_deaths.DEATHS_PIVOT_SQL),
    (road_deaths.top_regions_by_deaths, road_deaths.TOP_REGIONS_SQL),
    (road_deaths.worst_region, road_deaths.WORST_REGION_SQL),
    (road_deaths.region_year_series, road_deaths.REGION_YEAR_SERIES_SQL),
    (lambda s, d: logs.level_counts(logs.log_lines(s, d)), logs.LOG_LEVEL_COUNTS_SQL),
    (logs.parsed_log_records, logs.PARSED_LOG_RECORDS_SQL),
    (lambda s, d: logs.first_deliveries(logs.log_lines(s, d)), logs.LOG_LINE_DEDUP_SQL),
    (logs.log_levels_by_host, logs.LOG_LEVELS_BY_HOST_SQL),
    (logs.log_levels_by_day, logs.LOG_LEVELS_BY_DAY_SQL),
    (logs.log_error_incidents_job, logs.LOG_ERROR_INCIDENTS_SQL),
    (weather.weather_gap_repair_job, weather.WEATHER_GAP_REPAIR_SQL),
    (deliveries.delivery_factor_report_job, deliveries.DELIVERY_FACTOR_REPORT_SQL),
    (lambda s, d: logs.log_lines(s, d).groupBy(lines.log_reason(F.col("value")).alias("reason")).count()
     .withColumnRenamed("count", "lines"), logs.LOG_INGEST_OUTCOMES_SQL),
    (weather.parsed_weather_readings, weather.PARSED_WEATHER_READINGS_SQL),
    (lambda s, d: lines.measurement_averages(lines.parse_measurements(weather.weather_lines(s, d))),
     weather.WEATHER_AVERAGES_SQL),
    (weather.weather_averages_by_station, weather.WEATHER_AVERAGES_BY_STATION_SQL),
    (lambda s, d: weather.weather_lines(s, d).groupBy(lines.weather_reason(F.col("value")).alias("reason"))
     .count().withColumnRenamed("count", "lines"), weather.WEATHER_INGEST_OUTCOMES_SQL),
    (counts.log_level_counts_streaming, counts.LOG_LEVEL_STREAM_SQL),
    (ingest.log_ingest_job, logs.LOG_INGEST_OUTCOMES_SQL),
    (ingest.weather_ingest_job, weather.WEATHER_INGEST_OUTCOMES_SQL),
    (logs.log_line_dedup, logs.LOG_LINE_DEDUP_SQL),
    (lambda s, d: lines.word_count(passages.passages(s, d), "text"), passages.WORD_COUNT_SQL),
    (passages.passage_tokens, passages.PASSAGE_TOKENS_SQL),
    (passages.stop_word_removal, passages.STOP_WORD_REMOVAL_SQL),
    (passages.pos_tags, passages.POS_TAGS_SQL),
    (passages.tag_frequencies, passages.TAG_FREQUENCIES_SQL),
    (passages.verb_lemmas, passages.VERB_LEMMAS_SQL),
    (passages.term_counts, passages.TERM_COUNTS_SQL),
    (passages.idf_table, passages.IDF_TABLE_SQL),
    (passages.tfidf_weights, passages.TFIDF_WEIGHTS_SQL),
    (lambda s, d: passages.text.top_terms(passages.tfidf_weights(s, d), 5), passages.TOP_TERMS_SQL),
]


def _name(case):
    fn, _ = case
    return getattr(fn, "__name__", "job")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", CASES, ids=[f"{i}-{_name(c)}" for i, c in enumerate(CASES)])
def test_matches_sql(spark, data_root, folder, case):
    fn, sql = case
    data_dir = os.path.join(data_root, folder)
    compare(fn(spark, data_dir), sql, data_dir)
