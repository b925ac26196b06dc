"""Quantiles, distinct counts, duplicates and reports against values worked out by hand or by numpy."""

import datetime

import numpy as np
import pytest
from pyspark.sql.types import DoubleType, StringType

from shelfcast.operators import reports, validation


@pytest.mark.parametrize("margin", [0.001, 0.0])
def test_quantiles_equal_numpy(spark, margin):
    rng = np.random.default_rng(1)
    columns = {"a": rng.normal(size=3000), "b": rng.integers(0, 4, 3000).astype(float), "c": np.where(np.arange(3000) < 2999, np.nan, 7.0), "d": rng.lognormal(sigma=9, size=3000)}
    rows = [tuple(None if np.isnan(x) else float(x) for x in r) for r in zip(*columns.values())]
    table = spark.createDataFrame(rows, "a double, b double, c double, d double").selectExpr("*", "cast(null as double) AS e")
    probs = [0.0, 0.025, 0.25, 0.5, 0.975, 1.0]
    # the coarse sketch misses most ranks, which are then found among all values
    for accuracy in (1000, 5):
        found = validation.exact_quantiles(table, list("abcde"), probs, margin, accuracy)
        assert found.pop("e") == [None] * 6
        for name, got in found.items():
            assert got == pytest.approx(np.nanquantile(columns[name], probs)), name
        assert validation.exact_quantiles(table.limit(0), ["a"], [0.5]) == {"a": [None]}


def test_distinct_counts_by_bits(spark):
    base = 1_650_000_000_000
    rows = [(base + i % 900, i * 10**12, -3 if i % 2 else None, None) for i in range(2000)]
    table = spark.createDataFrame(rows, "dense long, sparse long, few int, none int")
    assert validation.dense_distinct_counts(table, table.columns) == {"dense": 900, "few": 1}
    assert {r.column_name: (r.null_count, r.distinct_count) for r in validation.column_profile(table).collect()} == {"dense": (0, 900), "sparse": (0, 2000), "few": (1000, 1), "none": (2000, 0)}
    assert {r.distinct_count for r in validation.column_profile(table.limit(0)).collect()} == {0}


def test_duplicates_of_an_empty_table_and_of_unique_rows(spark):
    assert tuple(validation.duplicate_rows(spark.range(0)).first()) == (0, 0)
    assert tuple(validation.duplicate_rows(spark.range(50)).first()) == (50, 0)


def report_rows(frame):
    return {(r.section, r.subject, r.metric): r.value if r.date_value is None else r.date_value for r in frame.collect()}


def test_reports_hold_values_worked_out_by_hand(spark):
    day = lambda d: datetime.date(2023, 5, d)
    rows = [(day(1), "a", 10.0), (day(1), "a", 10.0), (day(2), "b", 20.0), (day(6), None, 30.0), (day(7), "b", -5.0), (day(8), "b", 1000.0)]
    table = spark.createDataFrame(rows, "date date, store_id string, sales double")
    quality = report_rows(reports.data_quality_report(table, ["sales"], {"sales": (0, 500)}))
    mean = 1065 / 6
    assert quality == {("quality", "", "total_rows"): 6, ("quality", "", "duplicate_rows"): 1,
                       ("quality", "date", "null_count"): 0, ("quality", "date", "null_percentage"): 0, ("quality", "date", "unique_values"): 5,
                       ("quality", "store_id", "null_count"): 1, ("quality", "store_id", "null_percentage"): pytest.approx(100 / 6), ("quality", "store_id", "unique_values"): 2,
                       ("quality", "sales", "null_count"): 0, ("quality", "sales", "null_percentage"): 0, ("quality", "sales", "unique_values"): 5,
                       ("quality", "sales", "mean"): pytest.approx(mean), ("quality", "sales", "std"): pytest.approx(np.std([10, 10, 20, 30, -5, 1000], ddof=1)),
                       ("quality", "sales", "min"): -5, ("quality", "sales", "max"): 1000, ("quality", "sales", "outliers"): 1,
                       ("quality", "sales", "below_min"): -5, ("quality", "sales", "above_max"): 1000}
    full = report_rows(reports.validation_report(table, ["date", "profit"], {"store_id": StringType(), "sales": DoubleType()}, ["sales"], {"sales": (0, 500)}))
    assert quality.items() <= full.items()
    assert {k[2]: v for k, v in full.items() if k[0] == "time_series"} == {"start": day(1), "end": day(8), "days": 7, "gap_count": 1, "max_gap_days": 4}
    assert full["dataset", "", "rows"] == 6 and full["dataset", "", "columns"] == 3 and full["dataset", "", "size_mb"] == pytest.approx((6 * 16 + 5) / 2**20)
    assert {k[1:]: v for k, v in full.items() if k[0] == "schema"} == {("date", "required"): 1, ("profit", "required"): 0, ("store_id", "type"): 1, ("sales", "type"): 1}
