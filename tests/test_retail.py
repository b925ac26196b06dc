"""Calendar and retail-rule jobs against reference SQL run by DuckDB."""

import pytest

from shelfcast.plans import calendar_jobs, retail_jobs
from tests.conftest import compare_with_sql

CASES = [
    ("holiday_flag", calendar_jobs.holiday_flag, calendar_jobs.HOLIDAY_FLAG_SQL),
    ("date_features", calendar_jobs.date_features, calendar_jobs.DATE_FEATURES_SQL),
    ("period_features", calendar_jobs.period_features, calendar_jobs.PERIOD_FEATURES_SQL),
    ("line_economics", retail_jobs.line_economics, retail_jobs.LINE_ECONOMICS_SQL),
    ("days_of_supply", retail_jobs.days_of_supply, retail_jobs.DAYS_OF_SUPPLY_SQL),
    ("promotion_uplift", retail_jobs.promotion_uplift, retail_jobs.PROMOTION_UPLIFT_SQL),
    ("store_event_days", retail_jobs.store_event_days, retail_jobs.STORE_EVENT_DAYS_SQL),
    ("store_event_impact", retail_jobs.store_event_impact, retail_jobs.STORE_EVENT_IMPACT_SQL),
    ("promotion_calendar", retail_jobs.promotion_calendar, retail_jobs.PROMOTION_CALENDAR_SQL),
    ("planning_grid", retail_jobs.planning_grid, retail_jobs.PLANNING_GRID_SQL),
    ("baseline_demand", retail_jobs.baseline_demand, retail_jobs.BASELINE_DEMAND_SQL),
    ("seasonality_index", retail_jobs.seasonality_index, retail_jobs.SEASONALITY_INDEX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, root_odd, name, job, sql):
    compare_with_sql(job(spark, root_odd), root_odd, sql, rel=1e-9)
