"""Validation jobs against reference SQL run by DuckDB, plus small hand-checked cases."""

import pytest

from shelfcast.operators import validation
from shelfcast.plans import validation_jobs as vj
from tests.conftest import compare_with_sql, duck

CASES = [
    ("time_span", vj.time_span, vj.TIME_SPAN_SQL),
    ("series_gaps", vj.series_gaps, vj.SERIES_GAPS_SQL),
    ("calendar_gaps", vj.calendar_gaps, vj.CALENDAR_GAPS_SQL),
    ("duplicate_rows", vj.duplicate_rows, vj.DUPLICATE_ROWS_SQL),
    ("column_profile", vj.column_profile, vj.COLUMN_PROFILE_SQL),
    ("iqr_outliers", vj.iqr_outliers, vj.IQR_OUTLIERS_SQL),
    ("numeric_profile", vj.numeric_profile, vj.NUMERIC_PROFILE_SQL),
    ("zscore_outliers", vj.zscore_outliers, vj.ZSCORE_OUTLIERS_SQL),
    ("range_issues", vj.range_issues, vj.RANGE_ISSUES_SQL),
    ("row_rule_violations", vj.row_rule_violations, vj.ROW_RULE_VIOLATIONS_SQL),
    ("schema_check", vj.schema_check, vj.SCHEMA_CHECK_SQL),
    ("sales_file_gate", vj.sales_file_gate, vj.SALES_FILE_GATE_SQL),
    ("sales_quarantine", vj.sales_quarantine, vj.SALES_QUARANTINE_SQL),
    ("prediction_data_check", vj.prediction_data_check, vj.PREDICTION_DATA_CHECK_SQL),
    ("distribution_drift", vj.distribution_drift, vj.DISTRIBUTION_DRIFT_SQL),
    ("chronological_split", vj.chronological_split, vj.CHRONOLOGICAL_SPLIT_SQL),
    ("rolling_origin_folds", vj.rolling_origin_folds, vj.ROLLING_ORIGIN_FOLDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, root_odd, name, job, sql):
    compare_with_sql(job(spark, root_odd), root_odd, sql, rel=1e-7)


def test_small_quartiles_and_outliers(spark):
    df = spark.createDataFrame([(v,) for v in [10.0, 20.0, 40.0, 30.0, 100.0]], "x double")
    row = validation.iqr_outliers(df, ["x"]).first()
    assert (row["q1"], row["q3"], row["outliers"]) == (20.0, 40.0, 1)


def test_small_gaps(spark):
    df = spark.createDataFrame([("s", d) for d in ["2023-01-01", "2023-01-02", "2023-01-02", "2023-01-05"]],
                               "k string, d string").selectExpr("k", "to_date(d) AS date")
    row = validation.series_gaps(df, ["k"]).first()
    assert (row["gap_count"], row["max_gap_days"]) == (1, 3)
    span = validation.time_span(df).first()
    assert span["days"] == 4


def test_duplicates_of_three_identical_rows(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a")], "a int, b string")
    assert validation.duplicate_rows(df).first()["duplicate_rows"] == 2


def test_approx_profile_within_five_percent(spark, root_mid):
    exact = {r["column_name"]: r["distinct_count"] for r in vj.column_profile(spark, root_mid).collect()}
    for r in vj.approx_column_profile(spark, root_mid).collect():
        want = exact[r["column_name"]]
        assert abs(r["approx_distinct"] - want) <= 0.05 * want


def test_approx_bounds_rank_error(spark, root_mid):
    con = duck(root_mid)
    for r in vj.approx_outlier_bounds(spark, root_mid).collect():
        c = r["column_name"]
        for p, q in ((0.25, r["q1"]), (0.75, r["q3"])):
            below, at_or_below, n = con.execute(
                f"SELECT count_if({c} < {q}), count_if({c} <= {q}), count({c}) FROM store_sales "
                f"WHERE NOT isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE))").fetchall()[0]
            assert below / n <= p + 0.01 and at_or_below / n >= p - 0.01


def test_reports_have_unique_keys(spark, root_odd):
    for job in (vj.data_quality_report, vj.validation_report):
        rows = job(spark, root_odd).collect()
        keys = [(r["section"], r["subject"], r["metric"]) for r in rows]
        assert len(keys) == len(set(keys))
    sections = {r["section"] for r in vj.validation_report(spark, root_odd).collect()}
    assert sections == {"dataset", "schema", "quality", "time_series"}
