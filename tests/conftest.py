"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

RETAIL_TABLES = ["store_sales", "customer_traffic", "promotions", "promotion_rules", "store_events",
                 "inventory", "stores", "products"]


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (SparkSession.builder.master("local[8]").appName("shelfcast-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.ui.enabled", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("shelfcast.output.dir", tempfile.mkdtemp(prefix="shelfcast-test-out-"))
    yield session


@pytest.fixture(scope="session")
def root_small() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def root_mid() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def root_odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RETAIL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({c: pd.Series([_value(x) for x in df[c]], dtype=object) for c in df.columns})


def _value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def assert_frames_match(spark_pdf: pd.DataFrame, oracle_pdf: pd.DataFrame, rel: float = 1e-9,
                        ordered: bool = False) -> None:
    """Same columns, same row count and the same rows (floats within ``rel``)."""
    assert list(spark_pdf.columns) == list(oracle_pdf.columns), (list(spark_pdf.columns), list(oracle_pdf.columns))
    assert len(spark_pdf) == len(oracle_pdf), (len(spark_pdf), len(oracle_pdf))
    a = _normalise(spark_pdf)
    b = _normalise(oracle_pdf)
    if not ordered:
        key = lambda row: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)
        a_rows = sorted(a.itertuples(index=False, name=None), key=key)
        b_rows = sorted(b.itertuples(index=False, name=None), key=key)
    else:
        a_rows = list(a.itertuples(index=False, name=None))
        b_rows = list(b.itertuples(index=False, name=None))
    for ra, rb in zip(a_rows, b_rows):
        for col, x, y in zip(a.columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (col, ra, rb)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (col, ra, rb)
            else:
                assert x == y, (col, ra, rb)


def compare_with_sql(spark_df, root: str, sql: str, rel: float = 1e-9, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    want = duck(root).execute(sql).df()
    assert_frames_match(got, want, rel=rel, ordered=ordered)
