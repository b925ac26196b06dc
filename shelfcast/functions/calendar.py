"""Calendar column expressions.

Everything here is a plain ``Column`` built from Spark's date functions, so it
runs inside whole-stage code generation with no join and no Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# US federal holidays on a fixed date: (name, month, day, first year it applies).
# Each is also observed on the Friday before when it falls on a Saturday and on
# the Monday after when it falls on a Sunday.
FIXED_HOLIDAYS = [
    ("New Year's Day", 1, 1, None),
    ("Juneteenth", 6, 19, 2021),
    ("Independence Day", 7, 4, None),
    ("Veterans Day", 11, 11, None),
    ("Christmas Day", 12, 25, None),
]

# US federal holidays on the nth weekday of a month: (name, month, weekday with
# Monday = 0, nth; -1 means the last one of the month).
WEEKDAY_HOLIDAYS = [
    ("Martin Luther King Jr. Day", 1, 0, 3),
    ("Washington's Birthday", 2, 0, 3),
    ("Memorial Day", 5, 0, -1),
    ("Labor Day", 9, 0, 1),
    ("Columbus Day", 10, 0, 2),
    ("Thanksgiving Day", 11, 3, 4),
]

# Demand factor by weekday, Monday to Sunday.
DAY_OF_WEEK_FACTORS = [0.9, 0.85, 0.85, 0.9, 1.1, 1.3, 1.2]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _on_fixed_day(d: Column, month: int, day: int, since: int | None) -> Column:
    hit = (F.month(d) == month) & (F.dayofmonth(d) == day)
    if since is not None:
        hit = hit & (F.year(d) >= since)
    return hit


def is_us_holiday(date: str | Column) -> Column:
    """True on a US federal holiday or on its observed weekday."""
    d = _col(date)
    wd = F.weekday(d)
    dom = F.dayofmonth(d)
    checks = []
    for _, month, day, since in FIXED_HOLIDAYS:
        checks.append(_on_fixed_day(d, month, day, since))
        checks.append((wd == 4) & _on_fixed_day(F.date_add(d, 1), month, day, since))
        checks.append((wd == 0) & _on_fixed_day(F.date_sub(d, 1), month, day, since))
    for _, month, weekday, nth in WEEKDAY_HOLIDAYS:
        if nth > 0:
            in_week = dom.between(7 * (nth - 1) + 1, 7 * nth)
        else:
            in_week = (F.dayofmonth(F.last_day(d)) - dom) < 7
        checks.append((F.month(d) == month) & (wd == weekday) & in_week)
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def holiday_flag(date: str | Column) -> Column:
    """1 on a US federal holiday (observed days included), else 0; null date gives null."""
    d = _col(date)
    return F.when(d.isNotNull(), is_us_holiday(d).cast("int"))


DATE_FEATURES = ("year", "month", "day", "dayofweek", "quarter", "weekofyear", "is_weekend", "is_holiday",
                 "dayofyear", "week")


def date_feature_columns(date: str | Column, features=("year", "month", "day", "dayofweek", "quarter",
                                                          "weekofyear", "is_weekend", "is_holiday")) -> dict[str, Column]:
    """Calendar attributes of a date: dayofweek counts Monday as 0; weekofyear is the ISO week."""
    d = _col(date)
    exprs = {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "dayofweek": F.weekday(d),
        "quarter": F.quarter(d),
        "weekofyear": F.weekofyear(d),
        "week": F.weekofyear(d),
        "dayofyear": F.dayofyear(d),
        "is_weekend": (F.weekday(d) >= 5).cast("int"),
        "is_holiday": holiday_flag(d),
    }
    unknown = [f for f in features if f not in exprs]
    if unknown:
        raise ValueError(f"unknown date features: {unknown}")
    return {f: exprs[f].cast("int") for f in features}


def period_feature_columns(date: str | Column) -> dict[str, Column]:
    """Position of a date within its month and quarter."""
    d = _col(date)
    day = F.dayofmonth(d)
    progress = F.pmod(F.month(d) - 1, F.lit(3)) + 1
    return {
        "day_of_month": day,
        "is_month_start": (day <= 5).cast("int"),
        "is_month_end": (day >= 25).cast("int"),
        "week_of_month": (F.floor((day - 1) / 7) + 1).cast("int"),
        "quarter_progress": progress.cast("int"),
        "is_quarter_end": (progress == 3).cast("int"),
        "days_since_month_start": day,
    }


def cyclical_feature_columns(date: str | Column) -> dict[str, Column]:
    """Sine and cosine of month (period 12), day of month (31) and weekday (7)."""
    d = _col(date)
    parts = {"month": (F.month(d), 12), "day": (F.dayofmonth(d), 31), "dayofweek": (F.weekday(d), 7)}
    out = {}
    for name, (value, period) in parts.items():
        angle = value.cast("double") * (2 * math.pi / period)
        out[f"{name}_sin"] = F.sin(angle)
        out[f"{name}_cos"] = F.cos(angle)
    return out


def day_of_week_factor(date: str | Column) -> Column:
    """Demand factor of the weekday, Monday to Sunday."""
    factors = F.array(*[F.lit(v) for v in DAY_OF_WEEK_FACTORS])
    return F.element_at(factors, F.weekday(_col(date)) + 1)


def seasonality_factor(seasonality: str | Column, date: str | Column) -> Column:
    """Seasonal demand index of a product's seasonality type on a date.

    Unknown or null types give 1.0; the caller decides what a missing
    product gives.
    """
    s = _col(seasonality)
    d = _col(date)
    doy = F.dayofyear(d).cast("double")
    month = F.month(d)
    two_pi = 2 * math.pi
    holiday = (F.when(month.isin(11, 12), 1.5 + 0.3 * F.sin(two_pi * (doy - 300) / 60))
               .when(is_us_holiday(d), F.lit(1.3))
               .otherwise(F.lit(1.0)))
    return (F.when(s == "holiday", holiday)
            .when(s == "summer", 1 + 0.4 * F.sin(two_pi * (doy - 80) / 365))
            .when(s == "winter", 1 + 0.3 * F.sin(two_pi * (doy + 90) / 365))
            .when(s == "back_to_school", F.when(month.isin(8, 9), F.lit(1.4)).otherwise(F.lit(0.9)))
            .when(s == "fitness", F.when(month == 1, F.lit(1.5)).when(month.isin(5, 6), F.lit(1.3))
                  .otherwise(F.lit(1.0)))
            .when(s == "spring", 1 + 0.3 * F.sin(two_pi * (doy - 20) / 365))
            .otherwise(F.lit(1.0)))
