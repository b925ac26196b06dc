"""Retail-rule jobs: line money, stock cover, promotions, store events, planning grid, baseline demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import retail
from shelfcast.plans.sql_snippets import (CLEAN_PRODUCTS, CLEAN_SALES, clean, event_days_sql, first_promotion_sql,
                                          holiday_predicate, planning_grid_sql, seasonality_sql)
from shelfcast.sources.tables import read_table

SPAN_END = "2023-12-31"
CALENDAR_START = "2022-01-01"
GRID_START, GRID_END = "2023-01-01", "2023-03-31"

# Line money recomputed from list price, margin and discount.
LINE_ECONOMICS_SQL = f"""
WITH s AS ({CLEAN_SALES}), p AS ({CLEAN_PRODUCTS}),
x AS (SELECT s.line_id, s.quantity_sold * p.price * (1 - coalesce(s.discount_percent, 0.0)) AS revenue,
             s.quantity_sold * p.price * (1 - p.margin) AS cost
      FROM s LEFT JOIN p ON p.product_id = s.product_id WHERE s.quantity_sold > 0)
SELECT line_id, revenue::DOUBLE AS revenue, cost::DOUBLE AS cost, (revenue - cost)::DOUBLE AS profit FROM x
"""

# Inventory level over units sold that day, at least one.
DAYS_OF_SUPPLY_SQL = """
WITH u AS (SELECT date, store_id, product_id, coalesce(sum(quantity_sold), 0)::BIGINT AS units FROM store_sales
           WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
SELECT i.snapshot_id, coalesce(u.units, 0)::BIGINT AS units,
       (i.inventory_level / greatest(1, coalesce(u.units, 0)))::DOUBLE AS days_of_supply
FROM inventory i LEFT JOIN u ON u.date = i.date AND u.store_id = i.store_id AND u.product_id = i.product_id
"""

# Uplift of each product-day from its first matching promotion.
PROMOTION_UPLIFT_SQL = f"""
WITH f AS ({first_promotion_sql(
    "SELECT DISTINCT date, product_id FROM store_sales WHERE date IS NOT NULL AND product_id IS NOT NULL")})
SELECT date, product_id, promo_discount, 1 + 3 * promo_discount AS uplift FROM f
"""

# One row per store day an event covers.
STORE_EVENT_DAYS_SQL = event_days_sql(SPAN_END)

# Footfall factor of each traffic store-day from its first covering event.
STORE_EVENT_IMPACT_SQL = f"""
WITH ed AS ({event_days_sql(SPAN_END)}),
imp AS (SELECT date, store_id, min(impact) AS impact FROM ed WHERE impact IS NOT NULL GROUP BY ALL),
k AS (SELECT DISTINCT date, store_id FROM customer_traffic WHERE date IS NOT NULL AND store_id IS NOT NULL)
SELECT k.date, k.store_id, coalesce(1 + imp.impact, 1.0) AS event_factor
FROM k LEFT JOIN imp ON imp.date = k.date AND imp.store_id = k.store_id
"""

# Yearly promotion rules expanded into dated promotion days.
PROMOTION_CALENDAR_SQL = f"""
WITH y AS (SELECT unnest(range(year(DATE '{CALENDAR_START}'), year(DATE '{SPAN_END}') + 1)) AS year),
r AS (SELECT r.*, make_date(y.year::INTEGER, r.month, 1) AS first FROM promotion_rules r CROSS JOIN y),
f AS (SELECT *, first + (day - 1)::INTEGER AS fixed_start,
             first + ((((weekday - (isodow(first) - 1)) % 7 + 7) % 7 + 7 * (nth - 1)))::INTEGER AS nth_start FROM r),
s AS (SELECT *, CASE WHEN kind = 'fixed' AND month(fixed_start) = month THEN fixed_start
                     WHEN kind = 'nth_weekday' AND month(nth_start) = month THEN nth_start END
                + coalesce(offset_days, 0)::INTEGER AS start FROM f),
v AS (SELECT * FROM s WHERE start BETWEEN DATE '{CALENDAR_START}' AND DATE '{SPAN_END}' AND duration_days >= 1)
SELECT rule_id, (start + i::INTEGER) AS date, name, discount FROM (
  SELECT *, unnest(range(0, least(duration_days, (DATE '{SPAN_END}' - start) + 1))) AS i FROM v)
"""

# Every day of the planning range for every assortment pair, with attributes.
PLANNING_GRID_SQL = planning_grid_sql(GRID_START, GRID_END)

# Rule-based footfall and units for every planning-grid row.
BASELINE_DEMAND_SQL = f"""
WITH g AS ({planning_grid_sql(GRID_START, GRID_END)}),
w AS (SELECT date, store_id, avg({clean('weather_impact')}) AS weather FROM customer_traffic
      WHERE date IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL),
ed AS ({event_days_sql(SPAN_END)}),
imp AS (SELECT date, store_id, min(impact) AS impact FROM ed WHERE impact IS NOT NULL GROUP BY ALL),
u AS ({first_promotion_sql("SELECT DISTINCT date, product_id FROM g")}),
t AS (
  SELECT g.*, CAST(trunc(g.base_traffic
           * list_extract([0.9, 0.85, 0.85, 0.9, 1.1, 1.3, 1.2], isodow(g.date))
           * (CASE WHEN {holiday_predicate('g.date')} THEN 1.3 ELSE 1.0 END)
           * least(greatest(coalesce(w.weather, 1.0), 0.5), 1.2)
           * coalesce(1 + imp.impact, 1.0)) AS BIGINT) AS traffic,
         1 + 3 * u.promo_discount AS uplift
  FROM g LEFT JOIN w ON w.date = g.date AND w.store_id = g.store_id
  LEFT JOIN imp ON imp.date = g.date AND imp.store_id = g.store_id
  LEFT JOIN u ON u.date = g.date AND u.product_id = g.product_id),
x AS (
  SELECT date, store_id, product_id, traffic,
         traffic * 0.001 * (CASE size WHEN 'large' THEN 1.0 WHEN 'medium' THEN 0.7 WHEN 'small' THEN 0.5 END)
           / (1 + price / 100) * {seasonality_sql('seasonality', 'date')} * coalesce(uplift, 1.0) AS raw
  FROM t)
SELECT date, store_id, product_id, traffic, CASE WHEN raw IS NULL THEN NULL ELSE greatest(0.0, raw) END AS units,
       CAST(trunc(CASE WHEN raw IS NULL THEN NULL ELSE greatest(0.0, raw) END) AS BIGINT) AS units_int
FROM x
"""

# Seasonal index of every sales line.
SEASONALITY_INDEX_SQL = f"""
SELECT s.line_id, CASE WHEN p.product_id IS NULL THEN NULL ELSE {seasonality_sql('p.seasonality', 's.date')} END
       ::DOUBLE AS seasonality_factor
FROM store_sales s LEFT JOIN products p ON p.product_id = s.product_id
"""


def line_economics(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost and profit of each positive-quantity line from list price, margin and discount."""
    return retail.line_economics(read_table(spark, root, "store_sales"), read_table(spark, root, "products"))


def days_of_supply(spark: SparkSession, root: str) -> DataFrame:
    """Days of stock left at each stock count."""
    return retail.days_of_supply(read_table(spark, root, "inventory"), read_table(spark, root, "store_sales"))


def promotion_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Uplift factor of each product-day of the sales feed from its first matching promotion."""
    return retail.promotion_uplift(read_table(spark, root, "store_sales"), read_table(spark, root, "promotions"),
                                   read_table(spark, root, "promotion_rules"))


def store_event_days(spark: SparkSession, root: str) -> DataFrame:
    """Store events expanded into one row per covered store day, clipped at the end of the span."""
    return retail.store_event_days(read_table(spark, root, "store_events"), SPAN_END)


def store_event_impact(spark: SparkSession, root: str) -> DataFrame:
    """Footfall factor of each store-day of the traffic table from its first covering event."""
    return retail.store_event_impact(read_table(spark, root, "customer_traffic"),
                                     read_table(spark, root, "store_events"), SPAN_END)


def promotion_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Yearly promotion rules expanded into dated promotion days over the data span."""
    return retail.promotion_calendar(read_table(spark, root, "promotion_rules"), CALENDAR_START, SPAN_END)


def planning_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every day of the planning quarter for every assortment pair, with store and product attributes."""
    return retail.planning_grid(read_table(spark, root, "inventory"), read_table(spark, root, "stores"),
                                read_table(spark, root, "products"), GRID_START, GRID_END)


def baseline_demand_frame(spark: SparkSession, root: str) -> DataFrame:
    grid = planning_grid(spark, root)
    return retail.baseline_demand(grid, read_table(spark, root, "customer_traffic"),
                                  retail.store_event_days(read_table(spark, root, "store_events"), SPAN_END),
                                  read_table(spark, root, "promotions"), read_table(spark, root, "promotion_rules"))


def baseline_demand(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based footfall and unit estimate for every planning-grid row."""
    return baseline_demand_frame(spark, root)


def seasonality_index(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal demand index of each sales line."""
    return retail.seasonality_index(read_table(spark, root, "store_sales"), read_table(spark, root, "products"))
