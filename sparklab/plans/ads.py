"""Jobs over the advertisement users table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparklab.operators import aggregate
from sparklab.sources import read_table


def click_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, clicks and click rate per gender: the event rate of a 0/1 outcome by group."""
    users = read_table(spark, data_dir, "ad_users")
    return aggregate.event_rate(users, "clicked_on_ad", ["gender"]).withColumnRenamed("positives", "clicks")


# --- SQL statement of the same result, over an ``ad_users`` view (used as a test oracle) ---

CLICK_RATE_BY_GENDER_SQL = """
SELECT gender, count(*) AS rows, count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks, avg(clicked_on_ad) AS rate
FROM ad_users WHERE gender IS NOT NULL GROUP BY gender
"""
