"""Jobs over the wine chemistry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from sparklab.operators import aggregate, models
from sparklab.plans.classifiers import WINE_FEATURES
from sparklab.sources import read_table


def wines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wines")


def wine_cultivar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, min, max and std of every wine measurement per cultivar."""
    df = wines(spark, data_dir)
    measures = [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)]
    return aggregate.group_summary(df, ["cultivar"], measures)


def wine_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factor of each chemistry feature: how far the others already tell it."""
    return models.variance_inflation(wines(spark, data_dir), WINE_FEATURES)


# --- SQL statement of the same result, over a ``wines`` view (used as a test oracle) ---

WINE_MEASURES = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides", "free_sulfur_dioxide",
                 "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol", "color_intensity", "hue", "proline"]

WINE_CULTIVAR_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT cultivar, '{m}' AS variable, avg({m}) AS mean, quantile_cont({m}, 0.5) AS median, min({m}) AS min, "
    f"max({m}) AS max, stddev_samp({m}) AS std FROM wines WHERE cultivar IS NOT NULL GROUP BY cultivar"
    for m in WINE_MEASURES)
