"""The sales gate sees what the files hold, and raises only after it has written its report."""

import os

import pytest

from shelfcast.plans import validation_jobs as vj
from shelfcast.session import output_root


@pytest.fixture()
def feed_without_revenue(spark, root_small, tmp_path):
    for name in ("promotions", "customer_traffic", "store_events"):
        os.symlink(f"{root_small}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{root_small}/store_sales.parquet").drop("revenue").write.parquet(str(tmp_path / "store_sales.parquet"))
    return str(tmp_path)


def test_a_missing_column_is_reported_and_enforced(spark, feed_without_revenue):
    rows = vj.sales_file_gate(spark, feed_without_revenue).collect()
    assert rows and all(r["missing_columns"] == ["revenue"] and not r["passed"] for r in rows)
    with pytest.raises(vj.SalesGateError):
        vj.sales_file_gate(spark, feed_without_revenue, enforce=True)
    assert spark.read.parquet(f"{output_root(spark, feed_without_revenue)}/sales_file_gate").count() == len(rows)


def test_prediction_data_must_pass_the_schema_check(spark, root_small):
    train, recent = vj._periods(spark, root_small)
    report, valid = vj.check_prediction_data(train, recent)
    assert valid == (not any(r["shifted"] for r in report.collect()))
    assert not vj.check_prediction_data(train, recent.withColumn("date", recent["store_id"]))[1]


def test_output_folder_does_not_depend_on_the_working_directory(spark, monkeypatch, tmp_path):
    here = output_root(spark, "s3://bucket/data")
    monkeypatch.chdir(tmp_path)
    assert output_root(spark, "s3://bucket/data/") == here
