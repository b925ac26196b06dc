"""Storage jobs: reference SQL, round trips, partial rewrites and idempotent merges."""

import datetime

import pytest
from pyspark.sql import functions as F
from shelfcast.sources import writers
from shelfcast.sources.tables import read_table


def test_daily_round_trip_and_partial_rewrite(spark, root_small, tmp_path):
    sales = read_table(spark, root_small, "store_sales")
    path = str(tmp_path / "sales")
    writers.write_daily(sales, path)
    back = spark.read.parquet(path).drop("year", "month", "day")
    assert back.exceptAll(sales).count() == 0 and sales.exceptAll(back).count() == 0
    busiest = sales.groupBy("date").count().orderBy(F.desc("count"), "date").first()
    other = sales.where(F.col("date") != busiest["date"]).groupBy("date").count().orderBy("date").first()
    assert busiest["count"] > 1
    writers.write_daily(sales.where(F.col("date") == busiest["date"]).limit(1), path)
    again = spark.read.parquet(path).drop("year", "month", "day")
    counts = {r["date"]: r["count"] for r in again.groupBy("date").count().collect()}
    assert counts[busiest["date"]] == 1
    assert counts[other["date"]] == other["count"]


def test_weekly_snapshot_iso_year(spark, tmp_path):
    df = spark.createDataFrame([(1, "2023-01-01"), (2, "2023-01-02"), (3, "2023-12-31")], "id long, d string") \
        .selectExpr("id", "to_date(d) AS date")
    path = str(tmp_path / "weekly")
    writers.write_weekly_snapshot(df, path)
    rows = {(r["year"], r["week"], r["id"]) for r in spark.read.parquet(path).collect()}
    assert rows == {(2022, 52, 1), (2023, 52, 3)}


def test_a_replaced_table_holds_the_last_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    writers.replace_table(spark.range(5), path)
    writers.replace_table(spark.range(3), path)
    assert sorted(r.id for r in writers.current_table(spark, path).collect()) == [0, 1, 2]
    assert writers.current_table(spark, path).columns == ["id"]
    with pytest.raises(Exception):
        writers.replace_table(spark.range(9).select(F.assert_true(F.col("id") < 5), "id"), path)
    assert writers.current_table(spark, path).count() == 3
    writers.replace_table(writers.current_table(spark, path).where("id > 0"), path)
    assert writers.current_table(spark, path).count() == 2


def test_a_run_stopped_before_the_switch_leaves_the_old_rows(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        writers.current_table(spark, path)
    before = writers.replace_table(spark.range(5), path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(writers, "_point", stop)
        writers.replace_table(spark.range(9), path)
    assert writers.current_table(spark, path).count() == 5
    writers.replace_table(spark.range(7), path)
    assert writers.current_table(spark, path).count() == 7 and before.count() == 5


def test_only_versions_of_this_process_are_removed(spark, tmp_path, monkeypatch):
    path = tmp_path / "table"
    folders = lambda: sum(p.is_dir() for p in path.iterdir())
    writers.replace_table(spark.range(1), str(path))
    monkeypatch.setattr(writers, "_PUBLISHED", writers.defaultdict(list))
    for n in range(4):
        writers.replace_table(spark.range(n), str(path))
    assert folders() == 3 and writers.current_table(spark, str(path)).count() == 3


def test_nanosecond_dates_read_as_dates(spark, root_small, tmp_path):
    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    dates = pd.to_datetime(["2023-03-01", "1969-12-31", None])
    pq.write_table(pa.table({"date": pa.array(dates, pa.timestamp("ns")), "store_id": ["a", "b", "c"]}), tmp_path / "x.parquet", version="2.6")
    rows = read_table(spark, "", "store_sales", path=str(tmp_path), nanosecond_dates=True).orderBy("store_id").collect()
    assert [r["date"] for r in rows] == [datetime.date(2023, 3, 1), datetime.date(1969, 12, 31), None]
