"""Jobs behind the business reports: the clean feed, weekly roll-up, promotion lift and stock risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import reporting
from shelfcast.plans.retail_jobs import DAYS_OF_SUPPLY_SQL
from shelfcast.plans.sql_snippets import CLEAN_SALES
from shelfcast.session import output_root
from shelfcast.sources.tables import read_table
from shelfcast.sources.writers import replace_table

# Each line once, under its product's category.
CLEAN_SALES_FEED_SQL = f"""
SELECT DISTINCT ON (s.line_id) s.* REPLACE (CASE WHEN p.product_id IS NULL THEN trim(s.category, ' ') ELSE p.category END AS category)
FROM ({CLEAN_SALES}) s LEFT JOIN products p ON p.product_id = s.product_id
"""

# Store-weeks with a line or a reading, beside the calendar week before.
WEEKLY_STORE_ROLLUP_SQL = f"""
WITH l AS (SELECT store_id, date_trunc('week', date)::DATE AS week_start, sum(revenue) AS sales, sum(quantity_sold) AS units
           FROM ({CLEAN_SALES}) WHERE date IS NOT NULL AND category IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
r AS (SELECT store_id, date_trunc('week', date)::DATE AS week_start, sum(customer_traffic) AS footfall FROM customer_traffic GROUP BY ALL),
w AS (SELECT store_id, week_start, coalesce(sales, 0)::DOUBLE AS sales, coalesce(units, 0)::BIGINT AS units, coalesce(footfall, 0)::BIGINT AS footfall
      FROM l FULL JOIN r USING (store_id, week_start))
SELECT w.*, CASE WHEN p.sales >= 0.005 THEN (w.sales - p.sales) / p.sales END AS sales_change,
       CASE WHEN p.units >= 0.005 THEN (w.units - p.units) / p.units END AS units_change,
       CASE WHEN p.footfall >= 0.005 THEN (w.footfall - p.footfall) / p.footfall END AS footfall_change
FROM w LEFT JOIN w p ON p.store_id = w.store_id AND p.week_start = w.week_start - 7
"""

# Mean units on promoted days and on free days of the same weekdays, from every product's full calendar.
PROMOTION_LIFT_SQL = """
WITH d AS (SELECT unnest(generate_series(min(date)::TIMESTAMP, max(date)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date FROM store_sales),
p AS (SELECT DISTINCT product_id, date, lower(trim(promotion_type, ' ')) AS promotion_type FROM promotions),
s AS (SELECT product_id, date, sum(quantity_sold) AS units FROM store_sales GROUP BY ALL),
g AS (SELECT k.product_id, d.date, coalesce(s.units, 0) AS units,
             EXISTS (SELECT 1 FROM p WHERE p.product_id = k.product_id AND p.date = d.date) AS promoted
      FROM (SELECT DISTINCT product_id FROM p) k CROSS JOIN d LEFT JOIN s ON s.product_id = k.product_id AND s.date = d.date),
f AS (SELECT product_id, isodow(date) AS weekday, avg(units) AS baseline FROM g WHERE NOT promoted GROUP BY ALL)
SELECT g.product_id, p.promotion_type, count(*) AS promoted_days, avg(g.units) AS promoted_units, avg(f.baseline) AS baseline_units,
       CASE WHEN avg(f.baseline) > 0 THEN avg(g.units) / avg(f.baseline) END AS lift
FROM g JOIN p ON p.product_id = g.product_id AND p.date = g.date
JOIN f ON f.product_id = g.product_id AND f.weekday = isodow(g.date) GROUP BY ALL
"""

# Every stock count with its reorder flag and days of supply.
STOCKOUT_RISK_SQL = f"""
SELECT i.snapshot_id, i.date, i.store_id, i.product_id, i.inventory_level, i.reorder_point,
       i.inventory_level <= i.reorder_point AS at_risk, d.days_of_supply
FROM inventory i JOIN ({DAYS_OF_SUPPLY_SQL}) d ON d.snapshot_id = i.snapshot_id
"""


def clean_sales_feed(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean sales table that reports build on, replacing the last one, and read it back."""
    lines = reporting.clean_sales_lines(read_table(spark, root, "store_sales"), read_table(spark, root, "products"))
    return replace_table(lines, f"{output_root(spark, root)}/clean_sales")


def weekly_store_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sales, units and footfall per store and week, each with its change from the week before."""
    return reporting.weekly_store_rollup(read_table(spark, root, "store_sales"), read_table(spark, root, "customer_traffic"))


def promotion_lift(spark: SparkSession, root: str) -> DataFrame:
    """What each promotion type does for the daily units of each product."""
    return reporting.promotion_lift(read_table(spark, root, "store_sales"), read_table(spark, root, "promotions"))


def stockout_risk(spark: SparkSession, root: str) -> DataFrame:
    """Every stock count, flagged when it is at or under its reorder point."""
    return reporting.stockout_risk(read_table(spark, root, "inventory"), read_table(spark, root, "store_sales"))
