"""Feature jobs: store-day feature tables and per store-product daily-unit series features."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import encoding, features, series
from shelfcast.operators.retail import units_per_product_day
from shelfcast.plans.common import product_day, store_day
from shelfcast.plans.sql_snippets import DAILY_UNITS, clean
from shelfcast.plans.tables import STORE_DAY_TABLE_SQL
from shelfcast.session import output_root, reliable_checkpoint
from shelfcast.sources.tables import read_table

UNIT_SERIES = ["store_id", "product_id"]
_FUNC_SQL = {"mean": "avg({})", "std": "stddev_samp({})", "min": "min({})", "max": "max({})",
             "median": "quantile_cont({}, 0.5)"}


def _window_sql(partition: str | None, order: str) -> str:
    return f"PARTITION BY {partition} ORDER BY {order}" if partition else f"ORDER BY {order}"


def _lag_sql(target: str, w: str, prefix: str) -> list[str]:
    return [f"lag({target}, {k}) OVER ({w}) AS {prefix}_lag_{k}" for k in series.LAGS]


def _rolling_sql(target: str, w: str, prefix: str) -> list[str]:
    out = []
    for n in series.WINDOWS:
        for f in series.ROLLING_FUNCS:
            expr = _FUNC_SQL[f].format(target)
            out.append(f"CAST({expr} OVER ({w} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS DOUBLE)"
                       f" AS {prefix}_rolling_{n}_{f}")
    return out


def _feature_table_sql(partition: str | None, order: str) -> str:
    w = _window_sql(partition, order)
    filled = features.lag_rolling_names("sales")
    cyc = []
    for name, expr, period in (("month", "month(date)", 12), ("day", "day(date)", 31),
                               ("dayofweek", "(isodow(date) - 1)", 7)):
        cyc.append(f"sin({expr} * {2 * math.pi / period!r}) AS {name}_sin")
        cyc.append(f"cos({expr} * {2 * math.pi / period!r}) AS {name}_cos")
    fills = [f"coalesce({c}, last_value({c} IGNORE NULLS) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),"
             f" first_value({c} IGNORE NULLS) OVER ({w} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}"
             for c in filled]
    return f"""
WITH sd AS ({STORE_DAY_TABLE_SQL}),
f AS (SELECT *, year(date)::INTEGER AS year, month(date)::INTEGER AS month, quarter(date)::INTEGER AS quarter,
             (isodow(date) - 1)::INTEGER AS dayofweek, (CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END)::INTEGER AS is_weekend,
             {', '.join(_lag_sql('sales', w, 'sales') + _rolling_sql('sales', w, 'sales') + cyc)}
      FROM sd)
SELECT date, store_id, sales, quantity_sold, profit, customer_count, is_holiday, has_promotion,
       year, month, quarter, dayofweek, is_weekend, {', '.join(fills)},
       month_sin, month_cos, day_sin, day_cos, dayofweek_sin, dayofweek_cos
FROM f
"""


# Store-day features per store: calendar, lags, rolling statistics, cyclical, then fills.
FEATURE_TABLE_SQL = _feature_table_sql("store_id", "date")

# The same features with the whole table as one series in (store_id, date) order.
UNGROUPED_FEATURE_TABLE_SQL = _feature_table_sql(None, "store_id, date")

_UNITS_W = _window_sql("store_id, product_id", "date")

# Lagged daily units per store and product.
LAG_FEATURES_SQL = f"""
WITH u AS ({DAILY_UNITS})
SELECT store_id, product_id, date, units, {', '.join(_lag_sql('units', _UNITS_W, 'units'))} FROM u
"""

# Trailing statistics of daily units per store and product.
ROLLING_STATISTICS_SQL = f"""
WITH u AS ({DAILY_UNITS})
SELECT store_id, product_id, date, units, {', '.join(_rolling_sql('units', _UNITS_W, 'units'))} FROM u
"""

# Position of each row in its daily-units series.
TREND_FEATURES_SQL = f"""
WITH u AS ({DAILY_UNITS})
SELECT store_id, product_id, date, units, (row_number() OVER ({_UNITS_W}) - 1)::BIGINT AS trend,
       ((row_number() OVER ({_UNITS_W}) - 1) * (row_number() OVER ({_UNITS_W}) - 1))::BIGINT AS trend_squared FROM u
"""

# First and second differences of daily units.
DIFFERENCE_FEATURES_SQL = f"""
WITH u AS ({DAILY_UNITS}),
v AS (SELECT *, units - lag(units) OVER ({_UNITS_W}) AS units_velocity FROM u)
SELECT store_id, product_id, date, units, units_velocity,
       units_velocity - lag(units_velocity) OVER ({_UNITS_W}) AS units_acceleration FROM v
"""

# Daily units over their trailing 7- and 30-row mean plus one.
RATIO_FEATURES_SQL = f"""
WITH u AS ({DAILY_UNITS}),
m AS (SELECT *, avg(units) OVER ({_UNITS_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) + 1 AS d7,
             avg(units) OVER ({_UNITS_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) + 1 AS d30 FROM u)
SELECT store_id, product_id, date, units,
       CASE WHEN d7 = 0 THEN NULL ELSE units / d7 END AS units_ratio_to_7d_avg,
       CASE WHEN d7 = 0 THEN NULL ELSE units / d7 END AS units_ratio_to_7d,
       CASE WHEN d30 = 0 THEN NULL ELSE units / d30 END AS units_ratio_to_30d_avg,
       CASE WHEN d30 = 0 THEN NULL ELSE units / d30 END AS units_ratio_to_30d
FROM m
"""

# Stock counts filled forward, then backward, within each store-product series.
FORWARD_BACKWARD_FILL_SQL = """
SELECT snapshot_id, store_id, product_id, date, inventory_level,
       coalesce(inventory_level,
                last_value(inventory_level IGNORE NULLS) OVER (PARTITION BY store_id, product_id ORDER BY date, snapshot_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(inventory_level IGNORE NULLS) OVER (PARTITION BY store_id, product_id ORDER BY date, snapshot_id
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS level_filled
FROM inventory
"""

# Footfall and weather nulls replaced by the column means.
MEAN_IMPUTATION_SQL = f"""
WITH t AS (SELECT reading_id, customer_traffic::DOUBLE AS customer_traffic, {clean('weather_impact')} AS weather_impact
           FROM customer_traffic)
SELECT reading_id, coalesce(customer_traffic, avg(customer_traffic) OVER ()) AS customer_traffic,
       coalesce(weather_impact, avg(weather_impact) OVER ()) AS weather_impact FROM t
"""

# Pairwise interaction labels of product attributes.
INTERACTION_FEATURES_SQL = """
SELECT product_id,
       coalesce(category, 'None') || '_' || coalesce(seasonality, 'None') AS category_seasonality_interaction,
       coalesce(category, 'None') || '_' || coalesce(CAST(price AS VARCHAR), 'None') AS category_price_interaction,
       coalesce(seasonality, 'None') || '_' || coalesce(CAST(price AS VARCHAR), 'None') AS seasonality_price_interaction
FROM products
"""

# Store and category of each line encoded by smoothed mean revenue.
TARGET_ENCODING_SQL = f"""
WITH s AS (SELECT line_id, store_id, category, {clean('revenue')} AS revenue FROM store_sales),
g AS (SELECT avg(revenue) AS g FROM s),
a AS (SELECT store_id, count(*) AS n, avg(revenue) AS m FROM s WHERE store_id IS NOT NULL GROUP BY store_id),
b AS (SELECT category, count(*) AS n, avg(revenue) AS m FROM s WHERE category IS NOT NULL GROUP BY category)
SELECT s.line_id,
       CASE WHEN a.m IS NULL THEN g.g ELSE (a.n * a.m + 1.0 * g.g) / (a.n + 1.0) END AS store_id_target_encoded,
       CASE WHEN b.m IS NULL THEN g.g ELSE (b.n * b.m + 1.0 * g.g) / (b.n + 1.0) END AS category_target_encoded
FROM s CROSS JOIN g LEFT JOIN a ON a.store_id = s.store_id LEFT JOIN b ON b.category = s.category
"""

# Integer codes of store and category fitted on lines before July 2023.
LABEL_ENCODING_SQL = """
WITH s AS (SELECT line_id, date, coalesce(store_id, 'None') AS st, coalesce(category, 'None') AS ca FROM store_sales),
a AS (SELECT st, (row_number() OVER (ORDER BY st COLLATE "C") - 1) AS code FROM (SELECT DISTINCT st FROM s WHERE date < DATE '2023-07-01')),
b AS (SELECT ca, (row_number() OVER (ORDER BY ca COLLATE "C") - 1) AS code FROM (SELECT DISTINCT ca FROM s WHERE date < DATE '2023-07-01'))
SELECT s.line_id, coalesce(a.code, (SELECT count(*) FROM a))::INTEGER AS store_id_code,
       coalesce(b.code, (SELECT count(*) FROM b))::INTEGER AS category_code
FROM s LEFT JOIN a ON a.st = s.st LEFT JOIN b ON b.ca = s.ca
"""

_SCALED = ["sales", "quantity_sold", "profit", "customer_count", "has_promotion"]

# Store-day measures standardised with training-period statistics.
STANDARDIZATION_SQL = f"""
WITH sd AS ({STORE_DAY_TABLE_SQL}),
st AS (SELECT {', '.join(f'avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}' for c in _SCALED)}
       FROM sd WHERE date < DATE '2023-07-01')
SELECT date, store_id,
       {', '.join(f'({c} - m_{c}) / (CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 1.0 ELSE s_{c} END) AS {c}' for c in _SCALED)}
FROM sd CROSS JOIN st
"""


def _write_and_read(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    path = f"{output_root(spark, root)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The 48 calendar, lag, rolling and cyclical features per store, gaps filled; written as Parquet."""
    return _write_and_read(spark, root, "feature_table", features.create_all_features(reliable_checkpoint(store_day(spark, root))))


def ungrouped_feature_table(spark: SparkSession, root: str, block_rows: int = 1_000_000) -> DataFrame:
    """The same 48 features with the whole store-day table as one series in (store_id, date) order."""
    return features.create_all_features_ordered(store_day(spark, root), block_rows=block_rows)


def product_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Demand features of every store-product series, with a week's and four weeks' view; written as a table and read back."""
    out = features.create_all_features(reliable_checkpoint(product_day(spark, root)), "quantity_sold", group_cols=["category", "store_id", "product_id"],
                                       lags=(1, 7, 28), windows=(7, 28), funcs=("mean", "max"), categorical_cols=("category", "store_id"))
    return _write_and_read(spark, root, "product_feature_table", out)


ADVANCED_COLUMNS = ["date", "store_id", "sales", "quantity_sold", "profit", "customer_count", "is_holiday", "has_promotion",
                    "sales_ewm_7", "sales_ewm_14", "trend", "trend_squared", "sales_velocity", "sales_acceleration",
                    "sales_ratio_to_7d_avg", "sales_ratio_to_30d_avg", "sales_ratio_to_7d", "sales_ratio_to_30d",
                    "day_of_month", "is_month_start", "is_month_end", "week_of_month", "quarter_progress", "is_quarter_end",
                    "promotion_weekend", "days_since_month_start"]


def advanced_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Opt-in store features: EWM, trend, differences, ratios, month and quarter position, weekend promotion."""
    return features.create_advanced_features(store_day(spark, root)).select(*ADVANCED_COLUMNS)


def ungrouped_advanced_feature_table(spark: SparkSession, root: str, block_rows: int = 100_000) -> DataFrame:
    """The same opt-in features with the whole store-day table as one series in (store_id, date) order."""
    return features.create_advanced_features_ordered(store_day(spark, root), block_rows=block_rows).select(*ADVANCED_COLUMNS)


def daily_units(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per (store, product, date) with a line: the series of the unit-level features."""
    return units_per_product_day(read_table(spark, root, "store_sales")).select("store_id", "product_id", "date",
                                                                                 "units")


def _unit_window():
    return series.series_window(UNIT_SERIES, ["date"])


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Units 1, 2, 3, 7, 14, 21 and 30 observed rows earlier in each store-product series."""
    return daily_units(spark, root).withColumns(series.lag_columns("units", _unit_window()))


def rolling_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Trailing mean, deviation, min, max and median of daily units over 3 to 30 rows."""
    return daily_units(spark, root).withColumns(series.rolling_columns("units", _unit_window()))


def ewm_features(spark: SparkSession, root: str) -> DataFrame:
    """Exponentially weighted mean of daily units, spans 7 and 14, per store-product series."""
    return series.add_ewm_features(daily_units(spark, root), "units", UNIT_SERIES, "date")


def trend_features(spark: SparkSession, root: str) -> DataFrame:
    """Row position in each daily-units series and its square."""
    return daily_units(spark, root).withColumns(series.trend_columns(_unit_window()))


def difference_features(spark: SparkSession, root: str) -> DataFrame:
    """First and second differences of daily units within each series."""
    return daily_units(spark, root).withColumns(series.difference_columns("units", _unit_window()))


def ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """Daily units over their trailing 7- and 30-row mean plus one."""
    out = daily_units(spark, root).withColumns(series.ratio_columns("units", _unit_window()))
    return out.select("store_id", "product_id", "date", "units", "units_ratio_to_7d_avg", "units_ratio_to_7d",
                      "units_ratio_to_30d_avg", "units_ratio_to_30d")


def forward_backward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Missing stock counts filled from the last earlier count, else the next later one, per store-product."""
    inv = read_table(spark, root, "inventory").withColumn("level_filled", F.col("inventory_level"))
    out = series.fill_forward_backward(inv, ["level_filled"], UNIT_SERIES, ["date", "snapshot_id"])
    return out.select("snapshot_id", "store_id", "product_id", "date", "inventory_level", "level_filled")


def mean_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Missing footfall counts and weather indices replaced by their table-wide means."""
    traffic = read_table(spark, root, "customer_traffic").select(
        "reading_id", F.col("customer_traffic").cast("double"), "weather_impact")
    return series.fill_with_means(traffic, ["customer_traffic", "weather_impact"])


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise labels of category, seasonality and price for each product."""
    products = read_table(spark, root, "products")
    return products.select("product_id", *[c.alias(n) for n, c in
                                           encoding.interaction_columns(["category", "seasonality", "price"]).items()])


def target_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Store and category of each line encoded by their smoothed mean revenue (smoothing 1)."""
    sales = read_table(spark, root, "store_sales").select("line_id", "store_id", "category", "revenue")
    out = encoding.target_encode(sales, "revenue", ["store_id", "category"], smoothing=1.0)
    return out.select("line_id", "store_id_target_encoded", "category_target_encoded")


def label_encoding(spark: SparkSession, root: str, cutoff: str = "2023-07-01") -> DataFrame:
    """Integer codes of store and category, fitted on lines before ``cutoff`` and applied to every line."""
    sales = read_table(spark, root, "store_sales").select("line_id", "date", "store_id", "category")
    train = sales.where(F.col("date") < F.lit(cutoff).cast("date"))
    out = sales
    for col, name in (("store_id", "store_id_code"), ("category", "category_code")):
        out = encoding.apply_label_codes(out, col, encoding.fit_label_codes(train, col), name)
    return out.select("line_id", "store_id_code", "category_code")


def standardization(spark: SparkSession, root: str, cutoff: str = "2023-07-01") -> DataFrame:
    """Store-day measures scaled with the mean and population deviation of the training period."""
    sd = store_day(spark, root)
    stats = encoding.fit_standard_scaler(sd.where(F.col("date") < F.lit(cutoff).cast("date")), _SCALED)
    return encoding.apply_standard_scaler(sd, _SCALED, stats).select("date", "store_id", *_SCALED)
