"""Calendar jobs over the business dates of the sales feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import date_feature_columns, holiday_flag as holiday_flag_col, \
    period_feature_columns
from shelfcast.plans.sql_snippets import holiday_predicate
from shelfcast.sources.tables import read_table

# Every calendar day of the sales span with its US federal holiday flag.
HOLIDAY_FLAG_SQL = f"""
WITH span AS (SELECT min(date) AS lo, max(date) AS hi FROM store_sales),
days AS (SELECT CAST(g AS DATE) AS date FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
         INTERVAL 1 DAY) t(g))
SELECT date, (CASE WHEN {holiday_predicate('date')} THEN 1 ELSE 0 END)::INTEGER AS is_holiday FROM days
"""

# Calendar attributes of every business date.
DATE_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT date FROM store_sales WHERE date IS NOT NULL)
SELECT date, year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day,
       (isodow(date) - 1)::INTEGER AS dayofweek, quarter(date)::INTEGER AS quarter,
       weekofyear(date)::INTEGER AS weekofyear, (CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END)::INTEGER AS is_weekend,
       (CASE WHEN {holiday_predicate('date')} THEN 1 ELSE 0 END)::INTEGER AS is_holiday
FROM d
"""

# Position of every business date within its month and quarter.
PERIOD_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT date FROM store_sales WHERE date IS NOT NULL)
SELECT date, day(date)::INTEGER AS day_of_month, (CASE WHEN day(date) <= 5 THEN 1 ELSE 0 END)::INTEGER AS is_month_start,
       (CASE WHEN day(date) >= 25 THEN 1 ELSE 0 END)::INTEGER AS is_month_end,
       ((day(date) - 1) // 7 + 1)::INTEGER AS week_of_month, ((month(date) - 1) % 3 + 1)::INTEGER AS quarter_progress,
       (CASE WHEN (month(date) - 1) % 3 = 2 THEN 1 ELSE 0 END)::INTEGER AS is_quarter_end,
       day(date)::INTEGER AS days_since_month_start
FROM d
"""


def _business_dates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_sales").where(F.col("date").isNotNull()).select("date").distinct()


def holiday_flag(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day from the first to the last sales date, flagged 1 on a US federal holiday."""
    span = read_table(spark, root, "store_sales").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select("date", holiday_flag_col("date").alias("is_holiday"))


def date_features(spark: SparkSession, root: str) -> DataFrame:
    """Year, month, day, weekday (Monday 0), quarter, ISO week, weekend and holiday flags per business date."""
    return _business_dates(spark, root).select("date", *[c.alias(n) for n, c in date_feature_columns("date").items()])


def period_features(spark: SparkSession, root: str) -> DataFrame:
    """Day-of-month, month start/end flags, week of month and quarter position per business date."""
    return _business_dates(spark, root).select(
        "date", *[c.cast("int").alias(n) for n, c in period_feature_columns("date").items()])
