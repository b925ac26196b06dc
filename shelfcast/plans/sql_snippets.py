"""SQL fragments shared by the reference queries (DuckDB dialect).

The reference queries restate what each job computes in plain SQL so the jobs
can be checked against an independent engine over the same files.
"""

from shelfcast.functions.calendar import FIXED_HOLIDAYS, WEEKDAY_HOLIDAYS


def is_nan(col: str) -> str:
    """NaN test that DuckDB cannot fold away using Parquet min/max statistics (which leave NaN out)."""
    return f"isnan(CAST(CAST({col} AS VARCHAR) AS DOUBLE))"


def clean(col: str) -> str:
    return f"CASE WHEN {is_nan(col)} THEN NULL ELSE {col} END"


def holiday_predicate(d: str) -> str:
    """Boolean SQL expression: ``d`` is a US federal holiday or its observed weekday."""
    parts = []
    for _, month, day, since in FIXED_HOLIDAYS:
        for shift, dow in ((0, None), (1, 5), (-1, 1)):
            x = f"({d} + {shift})" if shift else d
            cond = f"month({x}) = {month} AND day({x}) = {day}"
            if since:
                cond += f" AND year({x}) >= {since}"
            if dow:
                cond = f"isodow({d}) = {dow} AND " + cond
            parts.append(f"({cond})")
    for _, month, weekday, nth in WEEKDAY_HOLIDAYS:
        if nth > 0:
            week = f"day({d}) BETWEEN {7 * (nth - 1) + 1} AND {7 * nth}"
        else:
            week = f"day(last_day({d})) - day({d}) < 7"
        parts.append(f"(month({d}) = {month} AND isodow({d}) = {weekday + 1} AND {week})")
    return "(" + " OR ".join(parts) + ")"


def seasonality_sql(s: str, d: str) -> str:
    doy = f"dayofyear({d})"
    return f"""(CASE
      WHEN {s} = 'holiday' THEN CASE WHEN month({d}) IN (11, 12) THEN 1.5 + 0.3 * sin(2 * pi() * ({doy} - 300) / 60)
                                     WHEN {holiday_predicate(d)} THEN 1.3 ELSE 1.0 END
      WHEN {s} = 'summer' THEN 1 + 0.4 * sin(2 * pi() * ({doy} - 80) / 365)
      WHEN {s} = 'winter' THEN 1 + 0.3 * sin(2 * pi() * ({doy} + 90) / 365)
      WHEN {s} = 'back_to_school' THEN CASE WHEN month({d}) IN (8, 9) THEN 1.4 ELSE 0.9 END
      WHEN {s} = 'fitness' THEN CASE WHEN month({d}) = 1 THEN 1.5 WHEN month({d}) IN (5, 6) THEN 1.3 ELSE 1.0 END
      WHEN {s} = 'spring' THEN 1 + 0.3 * sin(2 * pi() * ({doy} - 20) / 365)
      ELSE 1.0 END)"""


CLEAN_SALES = f"""
  SELECT line_id, date, store_id, product_id, category, quantity_sold, unit_price,
         {clean('discount_percent')} AS discount_percent, {clean('revenue')} AS revenue,
         {clean('cost')} AS cost, {clean('profit')} AS profit, source_file, loaded_at
  FROM store_sales"""

CLEAN_PRODUCTS = f"""
  SELECT product_id, category, name, price, {clean('margin')} AS margin, seasonality FROM products"""

DAILY_UNITS = """
  SELECT store_id, product_id, date, coalesce(sum(quantity_sold), 0)::BIGINT AS units
  FROM store_sales WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY store_id, product_id, date"""


def event_days_sql(end: str = "2023-12-31") -> str:
    return f"""
  SELECT event_id, (s + i::INTEGER) AS date, store_id, event_type, impact FROM (
    SELECT *, unnest(range(0, least(duration_days, (DATE '{end}' - s) + 1))) AS i FROM (
      SELECT event_id, CAST(date AS DATE) AS s, duration_days, store_id, event_type, {clean('impact')} AS impact
      FROM (SELECT DISTINCT ON (event_id) * FROM store_events)
      WHERE CAST(date AS DATE) <= DATE '{end}' AND duration_days >= 1))"""


def first_promotion_sql(keys: str) -> str:
    """Columns date, product_id, promo_discount for the (date, product_id) rows of ``keys``."""
    return f"""
  WITH k AS ({keys}),
  c AS (SELECT p.date, p.product_id, p.discount_percent AS d, r.rule_id
        FROM promotions p LEFT JOIN promotion_rules r ON r.name = p.promotion_type
        WHERE p.discount_percent IS NOT NULL AND NOT {is_nan('p.discount_percent')}),
  b AS (SELECT date, product_id, d,
               row_number() OVER (PARTITION BY date, product_id ORDER BY rule_id IS NULL, rule_id, d DESC) AS rn
        FROM c)
  SELECT k.date, k.product_id, coalesce(b.d, 0.0) AS promo_discount
  FROM k LEFT JOIN b ON b.date = k.date AND b.product_id = k.product_id AND b.rn = 1"""


def planning_grid_sql(start: str = "2023-01-01", end: str = "2023-03-31") -> str:
    return f"""
  WITH a AS (SELECT DISTINCT store_id, product_id FROM inventory),
  d AS (SELECT CAST(g AS DATE) AS date
        FROM generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 DAY) t(g))
  SELECT d.date, a.store_id, a.product_id, s.size, s.base_traffic, p.category, p.price, p.margin, p.seasonality
  FROM a CROSS JOIN d
  LEFT JOIN stores s ON s.store_id = a.store_id
  LEFT JOIN ({CLEAN_PRODUCTS}) p ON p.product_id = a.product_id"""
