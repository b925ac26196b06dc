"""Validation and profiling jobs over the sales feed, traffic, stock counts and the store-day table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType

from shelfcast.operators import reports, split, validation
from shelfcast.plans.common import TRAINING_CUTOFF, store_day
from shelfcast.plans.sql_snippets import CLEAN_SALES
from shelfcast.plans.tables import STORE_DAY_TABLE_SQL
from shelfcast.session import output_root, reliable_checkpoint
from shelfcast.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

SALES_NUMERIC = ["line_id", "quantity_sold", "unit_price", "discount_percent", "revenue", "cost", "profit"]
STORE_DAY_NUMERIC = ["sales", "quantity_sold", "profit", "customer_count", "has_promotion"]
SALES_COLUMNS = ["line_id", "date", "store_id", "product_id", "category", "quantity_sold", "unit_price",
                 "discount_percent", "revenue", "cost", "profit", "source_file", "loaded_at"]
# The modelling contract: required columns and their types, and the allowed range of sales.
MODEL_REQUIRED = ["date", "sales", "store_id"]
MODEL_TYPES = {"date": DateType(), "sales": DoubleType(), "store_id": StringType()}
SALES_RANGE = {"sales": (0.0, 1_000_000.0)}
GATE_REQUIRED = ["date", "store_id", "product_id", "cost", "quantity_sold", "revenue"]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


# First and last business date of the sales feed.
TIME_SPAN_SQL = """
SELECT min(date) AS start_date, max(date) AS end_date, (max(date) - min(date))::INTEGER AS days FROM store_sales
"""

# Stores whose footfall series skips days.
SERIES_GAPS_SQL = """
WITH d AS (SELECT DISTINCT store_id, date FROM customer_traffic WHERE store_id IS NOT NULL AND date IS NOT NULL),
s AS (SELECT store_id, date - lag(date) OVER (PARTITION BY store_id ORDER BY date) AS step FROM d)
SELECT store_id, count_if(step > 1)::BIGINT AS gap_count, max(step)::INTEGER AS max_gap_days
FROM s GROUP BY store_id HAVING count_if(step > 1) > 0
"""

# Gaps in the stock-count calendar.
CALENDAR_GAPS_SQL = """
WITH d AS (SELECT DISTINCT date FROM inventory WHERE date IS NOT NULL),
s AS (SELECT lag(date) OVER (ORDER BY date) AS gap_start, date AS gap_end FROM d)
SELECT gap_start, gap_end, (gap_end - gap_start)::INTEGER AS gap_days FROM s WHERE gap_end - gap_start > 1
"""

# Sales lines repeating an earlier line in every column.
DUPLICATE_ROWS_SQL = f"""
WITH s AS ({CLEAN_SALES})
SELECT count(*)::BIGINT AS rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM s)))::BIGINT AS duplicate_rows
FROM s
"""

# Null count, null percentage and exact distinct count of every sales column.
COLUMN_PROFILE_SQL = f"WITH s AS ({CLEAN_SALES})\n" + _union([
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS null_count, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * count_if({c} IS NULL) / count(*) END AS null_percentage, "
    f"count(DISTINCT {c})::BIGINT AS distinct_count FROM s" for c in SALES_COLUMNS])


def _iqr_part(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  (SELECT count(*) FROM s WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM (SELECT quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.75) AS q3 FROM s)"""


# Interquartile fences and outlier counts of the numeric sales columns.
IQR_OUTLIERS_SQL = f"WITH s AS ({CLEAN_SALES})\n" + _union([_iqr_part(c) for c in SALES_NUMERIC])

# Mean, deviation, extremes and IQR outliers of the numeric sales columns.
NUMERIC_PROFILE_SQL = f"WITH s AS ({CLEAN_SALES}), q AS ({_union([_iqr_part(c) for c in SALES_NUMERIC])})\n" + _union([
    f"SELECT '{c}' AS column_name, min({c})::DOUBLE + avg(({c} - r)::DOUBLE) AS mean, "
    f"stddev_samp(({c} - r)::DOUBLE) AS std, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, "
    f"(SELECT outliers FROM q WHERE column_name = '{c}') AS outliers FROM s, (SELECT min({c}) AS r FROM s)"
    for c in SALES_NUMERIC])

# Values more than three sample deviations from the mean.
ZSCORE_OUTLIERS_SQL = f"WITH s AS ({CLEAN_SALES})\n" + _union([
    f"""SELECT '{c}' AS column_name, m AS mean, sd AS std,
  (CASE WHEN sd IS NULL OR sd = 0 THEN 0 ELSE (SELECT count(*) FROM s WHERE abs({c} - m) / sd > 3) END)::BIGINT AS outliers
FROM (SELECT min({c})::DOUBLE + avg(({c} - r)::DOUBLE) AS m, stddev_samp(({c} - r)::DOUBLE) AS sd
      FROM s, (SELECT min({c}) AS r FROM s))""" for c in SALES_NUMERIC])

# Violated bounds of store-day sales.
RANGE_ISSUES_SQL = f"""
WITH sd AS ({STORE_DAY_TABLE_SQL}), m AS (SELECT min(sales) AS lo, max(sales) AS hi FROM sd)
SELECT 'sales' AS column_name, 'min' AS bound, 0.0::DOUBLE AS "limit", lo AS observed FROM m WHERE lo < 0
UNION ALL
SELECT 'sales', 'max', 1000000.0::DOUBLE, hi FROM m WHERE hi > 1000000
"""

# Store-days breaking the row-level sales bounds.
ROW_RULE_VIOLATIONS_SQL = f"""
WITH sd AS ({STORE_DAY_TABLE_SQL}),
r AS (SELECT date, store_id, list_filter([CASE WHEN sales < 0 THEN 'sales_below_min' END,
                                          CASE WHEN sales > 1000000 THEN 'sales_above_max' END], lambda x: x IS NOT NULL) AS rules
      FROM sd)
SELECT * FROM r WHERE len(rules) > 0
"""

# Modelling contract checks of the store-day table.
SCHEMA_CHECK_SQL = f"""
WITH sd AS ({STORE_DAY_TABLE_SQL})
SELECT 'required' AS "check", c AS column_name, true AS passed, NULL::BIGINT AS bad_values
FROM (VALUES ('date'), ('sales'), ('store_id')) v(c)
UNION ALL
SELECT 'type', 'date', count_if(date IS NOT NULL AND TRY_CAST(date AS DATE) IS NULL) = 0,
       count_if(date IS NOT NULL AND TRY_CAST(date AS DATE) IS NULL)::BIGINT FROM sd
UNION ALL
SELECT 'type', 'sales', count_if(sales IS NOT NULL AND TRY_CAST(sales AS DOUBLE) IS NULL) = 0,
       count_if(sales IS NOT NULL AND TRY_CAST(sales AS DOUBLE) IS NULL)::BIGINT FROM sd
UNION ALL
SELECT 'type', 'store_id', count_if(store_id IS NOT NULL AND TRY_CAST(store_id AS VARCHAR) IS NULL) = 0,
       count_if(store_id IS NOT NULL AND TRY_CAST(store_id AS VARCHAR) IS NULL)::BIGINT FROM sd
"""

# Per landing-file gate report.
SALES_FILE_GATE_SQL = f"""
WITH s AS ({CLEAN_SALES}),
f AS (SELECT source_file, count(*)::BIGINT AS rows, count_if(quantity_sold < 0)::BIGINT AS negative_quantity,
             count_if(revenue < 0)::BIGINT AS negative_revenue FROM s GROUP BY source_file)
SELECT source_file, rows, []::VARCHAR[] AS missing_columns, negative_quantity, negative_revenue,
       ((rows = 0)::INTEGER + (negative_quantity > 0)::INTEGER + (negative_revenue > 0)::INTEGER)::INTEGER AS issue_count,
       (rows > 0 AND negative_quantity = 0 AND negative_revenue = 0) AS passed
FROM f
"""

# Quarantined sales lines with the rules they break.
SALES_QUARANTINE_SQL = f"""
WITH s AS ({CLEAN_SALES}),
r AS (SELECT line_id, source_file, list_filter([
        CASE WHEN date IS NULL OR store_id IS NULL OR product_id IS NULL OR cost IS NULL OR quantity_sold IS NULL
                  OR revenue IS NULL THEN 'missing_required' END,
        CASE WHEN quantity_sold < 0 THEN 'negative_quantity' END,
        CASE WHEN revenue < 0 THEN 'negative_revenue' END], lambda x: x IS NOT NULL) AS rules FROM s)
SELECT * FROM r WHERE len(rules) > 0
"""

# Training statistics against recent store-days.
PREDICTION_DATA_CHECK_SQL = f"WITH sd AS ({STORE_DAY_TABLE_SQL})\n" + _union([
    f"""SELECT '{c}' AS column_name, tm AS train_mean, ts AS train_std, pm AS pred_mean,
  coalesce(abs(pm - tm) > 3 * ts, false) AS shifted
FROM (SELECT avg({c}::DOUBLE) FILTER (WHERE date < DATE '{TRAINING_CUTOFF}') AS tm,
             stddev_samp({c}::DOUBLE) FILTER (WHERE date < DATE '{TRAINING_CUTOFF}') AS ts,
             avg({c}::DOUBLE) FILTER (WHERE date >= DATE '{TRAINING_CUTOFF}') AS pm FROM sd)""" for c in STORE_DAY_NUMERIC])


def _ks_part(c: str) -> str:
    return f"""SELECT '{c}' AS column_name, ks AS ks_statistic, coalesce(ks > 0.1, false) AS drifted FROM (
  SELECT CASE WHEN max(na) > 0 AND max(nb) > 0 THEN max(abs(ca / na - cb / nb)) END AS ks FROM (
    SELECT sum(a) OVER (ORDER BY v) AS ca, sum(b) OVER (ORDER BY v) AS cb,
           sum(a) OVER () AS na, sum(b) OVER () AS nb FROM (
      SELECT v, sum(a)::DOUBLE AS a, sum(b)::DOUBLE AS b FROM (
        SELECT {c}::DOUBLE AS v, CASE WHEN date < DATE '{TRAINING_CUTOFF}' THEN 1 ELSE 0 END AS a,
               CASE WHEN date < DATE '{TRAINING_CUTOFF}' THEN 0 ELSE 1 END AS b
        FROM sd WHERE {c} IS NOT NULL) GROUP BY v)))"""


# Kolmogorov-Smirnov drift of store-day columns between the training period and recent days.
DISTRIBUTION_DRIFT_SQL = f"WITH sd AS ({STORE_DAY_TABLE_SQL})\n" + _union([_ks_part(c) for c in STORE_DAY_NUMERIC])

# Chronological 70/10/20 split of the store-day table.
CHRONOLOGICAL_SPLIT_SQL = f"""
WITH sd AS ({STORE_DAY_TABLE_SQL}),
p AS (SELECT date, store_id, row_number() OVER (ORDER BY date, store_id) - 1 AS pos, count(*) OVER () AS n FROM sd),
c AS (SELECT *, floor(n * (1::DOUBLE - 0.2::DOUBLE - 0.1::DOUBLE)) AS n_train, floor(n * 0.1::DOUBLE) AS n_val FROM p)
SELECT date, store_id, CASE WHEN pos < n_train THEN 'train' WHEN pos < n_train + n_val THEN 'validation'
                            ELSE 'test' END AS split FROM c
"""

# Five expanding-window folds of the store-day table.
ROLLING_ORIGIN_FOLDS_SQL = f"""
WITH sd AS ({STORE_DAY_TABLE_SQL}),
p AS (SELECT date, store_id, row_number() OVER (ORDER BY date, store_id) - 1 AS pos, count(*) OVER () AS n FROM sd),
f AS (SELECT unnest(range(1, 6)) AS fold),
x AS (SELECT f.fold, p.date, p.store_id, p.pos, (p.n * f.fold) // 6 AS b1, (p.n * (f.fold + 1)) // 6 AS b2
      FROM p CROSS JOIN f)
SELECT fold::INTEGER AS fold, date, store_id, CASE WHEN pos < b1 THEN 'train' ELSE 'validation' END AS role
FROM x WHERE pos < b2
"""


def time_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last business date of the sales feed and the days between them."""
    return validation.time_span(read_table(spark, root, "store_sales"))


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose footfall series skips days: gap count and largest step."""
    return validation.series_gaps(read_table(spark, root, "customer_traffic"), ["store_id"])


def calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Steps of more than one day between consecutive stock-count dates."""
    return validation.calendar_gaps(read_table(spark, root, "inventory"))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines equal in every column to an earlier line."""
    return validation.duplicate_rows(read_table(spark, root, "store_sales"))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count, null percentage and exact distinct count of every sales column."""
    return validation.column_profile(read_table(spark, root, "store_sales"))


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile with approximate distinct counts (HyperLogLog++, 1% relative deviation)."""
    out = validation.column_profile(read_table(spark, root, "store_sales"), approximate=True)
    return out.withColumnRenamed("distinct_count", "approx_distinct")


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample deviation, extremes and IQR outlier count of the numeric sales columns."""
    return validation.numeric_profile(read_table(spark, root, "store_sales"), SALES_NUMERIC)


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles, fences and outlier counts of the numeric sales columns."""
    return validation.iqr_outliers(read_table(spark, root, "store_sales"), SALES_NUMERIC)


def approx_outlier_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Fences from approximate quartiles of bounded rank error, with exact outlier counts."""
    return validation.approx_outlier_bounds(read_table(spark, root, "store_sales"), SALES_NUMERIC)


def zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Values more than three sample deviations from the mean, per numeric sales column."""
    return validation.zscore_outliers(read_table(spark, root, "store_sales"), SALES_NUMERIC)


def range_issues(spark: SparkSession, root: str) -> DataFrame:
    """Violated bounds of store-day sales."""
    return validation.range_issues(store_day(spark, root), SALES_RANGE)


def _sales_rules():
    sales = F.col("sales")
    return [("sales_below_min", sales < SALES_RANGE["sales"][0]), ("sales_above_max", sales > SALES_RANGE["sales"][1])]


def row_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Store-days breaking the row-level contract, with the rules they break."""
    return validation.row_rule_violations(store_day(spark, root), ["date", "store_id"], _sales_rules())


def schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Store-day table against the modelling contract."""
    return validation.schema_check(store_day(spark, root), MODEL_REQUIRED, MODEL_TYPES)


def _checked_store_day(spark: SparkSession, root: str) -> DataFrame:
    """The store-day table, materialised once for checks that read it in several passes."""
    return reliable_checkpoint(store_day(spark, root))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality report of the store-day table as one long table."""
    return reports.data_quality_report(_checked_store_day(spark, root), STORE_DAY_NUMERIC, SALES_RANGE)


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Full validation report of the store-day table, written as a table and read back."""
    report = reports.validation_report(_checked_store_day(spark, root), MODEL_REQUIRED, MODEL_TYPES,
                                       STORE_DAY_NUMERIC, SALES_RANGE)
    path = f"{output_root(spark, root)}/validation_report"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class SalesGateError(RuntimeError):
    """Raised when the sales feed has no landing file or a file fails the gate."""


def absent_columns(spark: SparkSession, path: str, required=GATE_REQUIRED) -> list[str]:
    """Required columns that no file under ``path`` has, from the files' own schemas."""
    present = spark.read.option("mergeSchema", "true").parquet(path).columns
    return [c for c in required if c not in present]


def gate_report(sales: DataFrame, required=GATE_REQUIRED) -> DataFrame:
    """Per landing file: rows, missing required columns, negative quantities and revenues, issue count, pass."""
    missing = [c for c in required if c not in sales.columns]
    neg_q = F.count_if(F.col("quantity_sold") < 0) if "quantity_sold" in sales.columns else F.lit(0)
    neg_r = F.count_if(F.col("revenue") < 0) if "revenue" in sales.columns else F.lit(0)
    files = sales.groupBy("source_file").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                            neg_q.cast("bigint").alias("negative_quantity"),
                                            neg_r.cast("bigint").alias("negative_revenue"))
    return finish_gate_report(files, missing)


def finish_gate_report(files: DataFrame, missing: list[str]) -> DataFrame:
    miss = F.array(*[F.lit(c) for c in missing]).cast("array<string>")
    issues = ((F.col("rows") == 0).cast("int") + F.lit(1 if missing else 0)
              + (F.col("negative_quantity") > 0).cast("int") + (F.col("negative_revenue") > 0).cast("int"))
    return files.select("source_file", "rows", miss.alias("missing_columns"), "negative_quantity",
                        "negative_revenue", issues.cast("int").alias("issue_count"),
                        (issues == 0).alias("passed"))


def enforce_gate(report: DataFrame) -> None:
    """Raise ``SalesGateError`` when the report has no file or any failed file."""
    summary = report.agg(F.count(F.lit(1)).alias("files"), F.count_if(~F.col("passed")).alias("failed")).first()
    if summary["files"] == 0:
        raise SalesGateError("no sales landing file found")
    if summary["failed"]:
        raise SalesGateError(f"{summary['failed']} of {summary['files']} sales landing files failed the gate")


def sales_file_gate(spark: SparkSession, root: str, enforce: bool = False) -> DataFrame:
    """Check every landing file of the sales feed and write the per-file report.

    The report is written before any failure is raised; with ``enforce`` the
    job then fails when a file failed or no file exists.  Row counts of the
    side tables are logged.
    """
    path = f"{output_root(spark, root)}/sales_file_gate"
    sales = read_table(spark, root, "store_sales").drop(*absent_columns(spark, table_path(root, "store_sales")))
    gate_report(sales).write.mode("overwrite").parquet(path)
    report = spark.read.parquet(path)
    for name in ("promotions", "customer_traffic", "store_events"):
        log.info("%s rows: %d", name, read_table(spark, root, name).count())
    if enforce:
        enforce_gate(report)
    return report


def quarantine_rules():
    missing = F.lit(False)
    for c in GATE_REQUIRED:
        missing = missing | F.col(c).isNull()
    return [("missing_required", missing), ("negative_quantity", F.col("quantity_sold") < 0),
            ("negative_revenue", F.col("revenue") < 0)]


def sales_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split the sales feed into clean and quarantined lines; returns the quarantined ones with their rules."""
    sales = read_table(spark, root, "store_sales")
    tagged = sales.withColumn("rules", validation.rule_tags(quarantine_rules()))
    base = output_root(spark, root)
    tagged.where(F.size("rules") == 0).drop("rules").write.mode("overwrite").parquet(f"{base}/sales_clean")
    tagged.where(F.size("rules") > 0).write.mode("overwrite").parquet(f"{base}/sales_quarantined")
    return spark.read.parquet(f"{base}/sales_quarantined").select("line_id", "source_file", "rules")


def _periods(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    sd = _checked_store_day(spark, root)
    cutoff = F.lit(TRAINING_CUTOFF).cast("date")
    return sd.where(F.col("date") < cutoff), sd.where(F.col("date") >= cutoff)


def prediction_data_check(spark: SparkSession, root: str) -> DataFrame:
    """Recent store-days against training statistics: a shift flag per numeric column.

    The recent rows also go through the schema check; a warning reports the data
    as invalid if they fail it or a column shifted.
    """
    report, valid = check_prediction_data(*_periods(spark, root))
    if not valid:
        log.warning("prediction data under %s are invalid", root)
    return report


def check_prediction_data(train: DataFrame, recent: DataFrame) -> tuple[DataFrame, bool]:
    """The shift report of ``recent``, and whether it passes the schema check without a shifted column."""
    schema_ok = validation.schema_check(recent, MODEL_REQUIRED, MODEL_TYPES).where(~F.col("passed")).isEmpty()
    report = reliable_checkpoint(validation.mean_shift(train, recent, STORE_DAY_NUMERIC))
    return report, schema_ok and report.where(F.col("shifted")).isEmpty()


def distribution_drift(spark: SparkSession, root: str) -> DataFrame:
    """Kolmogorov-Smirnov drift of store-day columns between the training period and recent days."""
    train, recent = _periods(spark, root)
    return validation.ks_drift(train, recent, STORE_DAY_NUMERIC, threshold=0.1)


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """Store-days tagged train, validation or test by time order (70/10/20)."""
    return split.chronological_split(store_day(spark, root)).select("date", "store_id", "split")


def rolling_origin_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five expanding-window cross-validation folds of the store-day table."""
    return split.rolling_origin_folds(store_day(spark, root)).select("fold", "date", "store_id", "role")
