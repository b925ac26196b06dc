"""Accuracy of the rule-based demand baseline against units actually sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import metrics
from shelfcast.operators.retail import units_per_product_day
from shelfcast.plans.retail_jobs import BASELINE_DEMAND_SQL, baseline_demand_frame
from shelfcast.sources.tables import read_table


def baseline_pairs(spark: SparkSession, root: str) -> DataFrame:
    """(date, store_id, product_id, actual, predicted) for every baseline row with a prediction."""
    return _pairs(baseline_demand_frame(spark, root), units_per_product_day(read_table(spark, root, "store_sales")))


def _pairs(demand: DataFrame, units: DataFrame) -> DataFrame:
    d = demand.select("date", "store_id", "product_id", F.col("units").alias("predicted"))
    return (d.join(units, ["date", "store_id", "product_id"], "left")
            .select("date", "store_id", "product_id",
                    F.coalesce(F.col("units"), F.lit(0)).cast("double").alias("actual"), "predicted")
            .where(F.col("predicted").isNotNull()))


_PAIRS_SQL = f"""
  SELECT bd.date, bd.store_id, bd.product_id, coalesce(u.units, 0)::DOUBLE AS actual, bd.units AS predicted
  FROM ({BASELINE_DEMAND_SQL}) bd
  LEFT JOIN (SELECT date, store_id, product_id, coalesce(sum(quantity_sold), 0) AS units FROM store_sales
             WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL) u
    ON u.date = bd.date AND u.store_id = bd.store_id AND u.product_id = bd.product_id
  WHERE bd.units IS NOT NULL"""


def _metrics_sql(group: str | None) -> str:
    keys = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    return f"""
WITH p AS ({_PAIRS_SQL}),
m AS (SELECT {keys}count(*)::BIGINT AS n, count_if(actual = 0)::BIGINT AS zero_actuals,
             avg(abs(actual - predicted)) AS mae, avg((actual - predicted) * (actual - predicted)) AS mse,
             100.0 * avg(CASE WHEN actual <> 0 THEN abs(actual - predicted) / abs(actual) END) AS mape,
             sum((actual - predicted) * (actual - predicted)) AS sse, var_pop(actual) AS v,
             max(abs(actual - predicted)) AS max_err
      FROM p {by})
SELECT {keys}n, zero_actuals, mae, mse, sqrt(mse) AS rmse, mape,
       CASE WHEN v = 0 THEN CASE WHEN max_err = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / (v * n) END AS r2
FROM m"""


# MAE, MSE, RMSE, MAPE and R2 of the baseline over all pairs.
REGRESSION_METRICS_SQL = _metrics_sql(None)

# The same metrics per store.
STORE_LEVEL_METRICS_SQL = _metrics_sql("store_id")

# Daily metrics with threshold alerts.
ACCURACY_ALERTS_SQL = f"""
WITH d AS ({_metrics_sql("date")})
SELECT date, rmse, mae, mape, r2,
       list_filter([CASE WHEN rmse > 1000 THEN 'rmse' END, CASE WHEN mae > 500 THEN 'mae' END,
                    CASE WHEN mape / 100 > 0.2 THEN 'mape' END, CASE WHEN r2 < 0.8 THEN 'r2' END],
                   lambda x: x IS NOT NULL) AS alerts
FROM d
"""


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the baseline demand estimate against units sold, over all store-product-days."""
    return metrics.regression_metrics(baseline_pairs(spark, root))


def store_level_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Baseline accuracy per store, to find the stores it serves worst."""
    return metrics.regression_metrics(baseline_pairs(spark, root), group_cols=["store_id"])


def accuracy_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Daily baseline accuracy with the configured alert thresholds."""
    daily = metrics.regression_metrics(baseline_pairs(spark, root), group_cols=["date"])
    return daily.select("date", "rmse", "mae", "mape", "r2", metrics.alert_names().alias("alerts"))
