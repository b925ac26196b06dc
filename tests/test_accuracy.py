"""Baseline accuracy jobs against reference SQL, and the metric formulas on a small case."""

import pytest
from shelfcast.plans import accuracy_jobs as aj
from tests.conftest import compare_with_sql

CASES = [
    ("regression_metrics", aj.regression_metrics, aj.REGRESSION_METRICS_SQL),
    ("store_level_metrics", aj.store_level_metrics, aj.STORE_LEVEL_METRICS_SQL),
    ("accuracy_alerts", aj.accuracy_alerts, aj.ACCURACY_ALERTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, root_odd, name, job, sql):
    compare_with_sql(job(spark, root_odd), root_odd, sql, rel=1e-7)
