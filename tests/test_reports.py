"""Report jobs against reference SQL run by DuckDB."""

import datetime

import pytest

from shelfcast.operators import reporting
from shelfcast.plans import report_jobs
from tests.conftest import compare_with_sql

CASES = [
    (report_jobs.clean_sales_feed, report_jobs.CLEAN_SALES_FEED_SQL),
    (report_jobs.weekly_store_rollup, report_jobs.WEEKLY_STORE_ROLLUP_SQL),
    (report_jobs.promotion_lift, report_jobs.PROMOTION_LIFT_SQL),
    (report_jobs.stockout_risk, report_jobs.STOCKOUT_RISK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["root_small", "root_odd"])
def test_against_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    compare_with_sql(job(spark, root), root, sql)


def test_a_week_without_rows_has_no_change_after_it(spark):
    day = datetime.date
    sales = spark.createDataFrame([(day(2022, 12, 26), "c", "s", "p", 10.0, 4), (day(2023, 1, 15), "c", "s", "p", 20.0, 5), (day(2023, 1, 16), "c", "s", "p", 5.0, -5)],
                                  "date date, category string, store_id string, product_id string, revenue double, quantity_sold long")
    traffic = spark.createDataFrame([(day(2023, 1, 22), "s", 7)], "date date, store_id string, customer_traffic long")
    rows = reporting.weekly_store_rollup(sales, traffic).orderBy("week_start").collect()
    assert [tuple(r)[1:] for r in rows] == [(day(2022, 12, 26), 10.0, 4, 0, None, None, None), (day(2023, 1, 9), 20.0, 5, 0, None, None, None),
                                            (day(2023, 1, 16), 5.0, -5, 7, -0.75, -2.0, None)]
