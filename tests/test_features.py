"""Feature jobs against reference SQL run by DuckDB, and EWM against a direct recursion."""

import pandas as pd
import pytest

from shelfcast.operators import series
from shelfcast.plans import feature_jobs
from tests.conftest import compare_with_sql

CASES = [
    ("feature_table", feature_jobs.feature_table, feature_jobs.FEATURE_TABLE_SQL),
    ("lag_features", feature_jobs.lag_features, feature_jobs.LAG_FEATURES_SQL),
    ("rolling_statistics", feature_jobs.rolling_statistics, feature_jobs.ROLLING_STATISTICS_SQL),
    ("trend_features", feature_jobs.trend_features, feature_jobs.TREND_FEATURES_SQL),
    ("difference_features", feature_jobs.difference_features, feature_jobs.DIFFERENCE_FEATURES_SQL),
    ("ratio_features", feature_jobs.ratio_features, feature_jobs.RATIO_FEATURES_SQL),
    ("forward_backward_fill", feature_jobs.forward_backward_fill, feature_jobs.FORWARD_BACKWARD_FILL_SQL),
    ("mean_imputation", feature_jobs.mean_imputation, feature_jobs.MEAN_IMPUTATION_SQL),
    ("interaction_features", feature_jobs.interaction_features, feature_jobs.INTERACTION_FEATURES_SQL),
    ("target_encoding", feature_jobs.target_encoding, feature_jobs.TARGET_ENCODING_SQL),
    ("label_encoding", feature_jobs.label_encoding, feature_jobs.LABEL_ENCODING_SQL),
    ("standardization", feature_jobs.standardization, feature_jobs.STANDARDIZATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, root_odd, name, job, sql):
    compare_with_sql(job(spark, root_odd), root_odd, sql, rel=1e-7)


@pytest.mark.parametrize("block_rows", [1_000_000, 37])
def test_ungrouped_blocks_match_single_series(spark, root_odd, block_rows):
    """Block-wise computation gives the single-series result whatever the block size."""
    df = feature_jobs.ungrouped_feature_table(spark, root_odd, block_rows=block_rows)
    compare_with_sql(df, root_odd, feature_jobs.UNGROUPED_FEATURE_TABLE_SQL, rel=1e-7)


def test_small_rolling_case(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([10.0, 20.0, None, 40.0, 30.0, 100.0])],
                               "k int, t int, x double")
    w = series.series_window(["k"], ["t"])
    cols = series.rolling_columns("x", w, windows=(3,), funcs=("mean", "std", "median"))
    got = df.withColumns(cols).orderBy("t").toPandas()
    assert got["x_rolling_3_mean"].round(4).tolist() == [10, 15, 15, 30, 35, 56.6667]
    assert got["x_rolling_3_median"].tolist() == [10, 15, 15, 30, 35, 40]
    assert got["x_rolling_3_std"].round(4).tolist()[1:] == [7.0711, 7.0711, 14.1421, 7.0711, 37.8594]


def test_ewm_matches_recursion(spark):
    rows = [("a", d, v) for d, v in enumerate([10, 20, 15, 40, 30, 100])] + [("b", d, v) for d, v in enumerate([5, -3])]
    df = spark.createDataFrame(rows, "k string, t int, x long")
    got = series.add_ewm_features(df, "x", ["k"], "t").toPandas().sort_values(["k", "t"])
    for key, grp in got.groupby("k"):
        for span in (7, 14):
            a = 2 / (span + 1)
            e = None
            for x, v in zip(grp["x"], grp[f"x_ewm_{span}"]):
                e = float(x) if e is None else (1 - a) * e + a * x
                assert abs(v - e) < 1e-9


def test_ewm_job_matches_pandas(spark, root_small):
    got = feature_jobs.ewm_features(spark, root_small).toPandas()
    units = feature_jobs.daily_units(spark, root_small).toPandas().sort_values(["store_id", "product_id", "date"])
    units["e7"] = units.groupby(["store_id", "product_id"])["units"].transform(
        lambda s: s.astype(float).ewm(span=7, adjust=False).mean())
    merged = got.merge(units, on=["store_id", "product_id", "date"])
    assert len(merged) == len(got) == len(units)
    assert (merged["units_ewm_7"] - merged["e7"]).abs().max() < 1e-9


def test_filling_both_ways_sorts_once(spark):
    rows = spark.createDataFrame([("a", 1, None), ("a", 2, 5), ("a", 3, None), ("a", 4, 7), ("b", 1, None), ("b", 2, None)], "k string, t int, v int")
    filled = series.fill_forward_backward(rows, ["v"], ["k"], ["t"])
    assert {(r.k, r.t): r.v for r in filled.collect()} == {("a", 1): 5, ("a", 2): 5, ("a", 3): 5, ("a", 4): 7, ("b", 1): None, ("b", 2): None}
    assert filled._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1
