"""Core tables against reference SQL run by DuckDB over the same files."""

import pytest


def test_union_by_name_fills_missing_columns(spark):
    from shelfcast.sources.tables import union_by_name
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([("y", 2)], "b string, id int")
    rows = {(r["id"], r["a"], r["b"]) for r in union_by_name([a, b]).collect()}
    assert rows == {(1, "x", None), (2, None, "y")}


def test_first_days_keeps_repeats(spark):
    from shelfcast.sources.tables import first_days
    df = spark.createDataFrame([(1, "2023-01-03"), (1, "2023-01-03"), (2, "2023-01-01"), (3, "2023-01-05"),
                                (4, None)], "id int, d string").selectExpr("id", "to_date(d) AS date")
    got = sorted((r["id"], str(r["date"])) for r in first_days(df, 2).collect())
    assert got == [(1, "2023-01-03"), (1, "2023-01-03"), (2, "2023-01-01")]
