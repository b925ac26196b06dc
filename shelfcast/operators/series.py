"""Per-series window features: lags, rolling statistics, differences, ratios, trend, EWM and fills.

A series is the rows of one key (for example a store, or a store and product)
ordered by date; offsets count rows, not days.  All features of one series
share a single ``Window.partitionBy(keys).orderBy(date)``, so Spark plans one
exchange and one sort for every lag and frame, and a series - bounded by the
calendar, not by the data volume - is the unit of work of a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfcast.operators.constants import with_constants

LAGS = (1, 2, 3, 7, 14, 21, 30)
WINDOWS = (3, 6, 7, 14, 21, 30)
ROLLING_FUNCS = ("mean", "std", "min", "max", "median")
EWM_SPANS = (7, 14)
RATIO_WINDOWS = (7, 30)


def series_window(group_cols: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
    w = Window.partitionBy(*group_cols) if group_cols else Window
    return w.orderBy(*order_cols)


def _rolling_agg(func: str, column: str) -> Column:
    c = F.col(column)
    if func == "mean":
        return F.avg(c)
    if func == "std":
        return F.stddev_samp(c)
    if func == "min":
        return F.min(c)
    if func == "max":
        return F.max(c)
    if func == "median":
        return F.percentile(c, 0.5)
    raise ValueError(f"unknown rolling function {func!r}; use one of {ROLLING_FUNCS}")


def lag_columns(target: str, w: WindowSpec, lags: Sequence[int] = LAGS, prefix: str | None = None) -> dict[str, Column]:
    """``{target}_lag_{k}``: the value k rows earlier in the series."""
    prefix = prefix or target
    return {f"{prefix}_lag_{k}": F.lag(target, k).over(w) for k in lags}


def rolling_columns(target: str, w: WindowSpec, windows: Sequence[int] = WINDOWS,
                    funcs: Sequence[str] = ROLLING_FUNCS, include_current: bool = True,
                    prefix: str | None = None) -> dict[str, Column]:
    """``{target}_rolling_{n}_{f}`` over the current row and up to n-1 rows before it.

    With ``include_current=False`` the frame is the n rows before the current
    row, so a feature never sees the value it is used to predict.
    """
    prefix = prefix or target
    out = {}
    for n in windows:
        frame = w.rowsBetween(1 - n, 0) if include_current else w.rowsBetween(-n, -1)
        for f in funcs:
            out[f"{prefix}_rolling_{n}_{f}"] = _rolling_agg(f, target).over(frame).cast("double")
    return out


def difference_columns(target: str, w: WindowSpec, prefix: str | None = None) -> dict[str, Column]:
    """First and second differences: ``{t}_velocity`` and ``{t}_acceleration``."""
    prefix = prefix or target
    t = F.col(target)
    prev1, prev2 = F.lag(target, 1).over(w), F.lag(target, 2).over(w)
    return {f"{prefix}_velocity": t - prev1, f"{prefix}_acceleration": (t - prev1) - (prev1 - prev2)}


def trend_columns(w: WindowSpec) -> dict[str, Column]:
    """0-based position in the series and its square, as 64-bit integers."""
    trend = (F.row_number().over(w) - 1).cast("bigint")
    return {"trend": trend, "trend_squared": trend * trend}


def ratio_columns(target: str, w: WindowSpec, windows: Sequence[int] = RATIO_WINDOWS,
                  prefix: str | None = None) -> dict[str, Column]:
    """``t / (trailing mean + 1)`` under both column names used by the project; null when the divisor is 0."""
    prefix = prefix or target
    out = {}
    for n in windows:
        mean = F.avg(target).over(w.rowsBetween(1 - n, 0))
        ratio = F.try_divide(F.col(target).cast("double"), mean + 1)
        out[f"{prefix}_ratio_to_{n}d_avg"] = ratio
        out[f"{prefix}_ratio_to_{n}d"] = ratio
    return out


def forward_fill_columns(columns: Sequence[str], w: WindowSpec) -> dict[str, Column]:
    """Each null takes the last earlier non-null value of the series."""
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {c: F.last(c, ignorenulls=True).over(frame) for c in columns}


def fill_forward_backward(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str],
                          order_cols: Sequence[str], backward: bool = True) -> DataFrame:
    """Forward fill within each series, then (optionally) backward fill what is left.

    What a forward fill leaves lies before the first value of its series, so the backward fill
    takes that one value for all of them and needs no second sort.
    """
    if not columns:
        return df
    w = series_window(group_cols, order_cols)
    filled = forward_fill_columns(columns, w)
    if backward:
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        filled = {c: F.coalesce(last, F.first(c, ignorenulls=True).over(whole)) for c, last in filled.items()}
    return df.withColumns(filled)


def fill_with_means(df: DataFrame, columns: Sequence[str], reference: DataFrame | None = None) -> DataFrame:
    """Nulls take the column mean over ``reference`` (default: the table itself); types are kept.

    The means are one aggregated row whose values are added as literals.
    """
    if not columns:
        return df
    reference = df if reference is None else reference
    means = reference.agg(*[F.avg(c).alias(f"_mean_{c}") for c in columns])
    types = dict(df.dtypes)
    joined = with_constants(df, means)
    filled = {c: F.coalesce(F.col(c), F.col(f"_mean_{c}").cast(types[c])) for c in columns}
    return joined.withColumns(filled).drop(*[f"_mean_{c}" for c in columns])


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    numeric = ("tinyint", "smallint", "int", "bigint", "float", "double")
    return [c for c, t in df.dtypes if (t in numeric or t.startswith("decimal")) and c not in exclude]


def ewm_memory(span: int, least: float = 1e-30) -> int:
    """Rows after which a value's weight in the exponential mean falls below ``least``."""
    return math.ceil(math.log(least) / math.log(1 - 2 / (span + 1)))


def add_ewm_features(df: DataFrame, target: str, group_cols: Sequence[str], order_col: str,
                     spans: Sequence[int] = EWM_SPANS, prefix: str | None = None) -> DataFrame:
    """``{t}_ewm_{s}``: e = x on the first row, then e = (1-a)*e_prev + a*x with a = 2/(s+1).

    The recursion has no window-function form, so rows are partitioned and
    sorted by series and pass through pandas batch by batch, where the mean
    runs over all series of a batch in compiled code.  The last series of a
    batch waits for the rows that may follow in the next one.
    """
    prefix = prefix or target
    names = [f"{prefix}_ewm_{s}" for s in spans]
    keys = list(group_cols)
    schema = StructType(df.schema.fields + [StructField(n, DoubleType(), True) for n in names])
    cols = df.columns

    def with_means(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(keys + [order_col], kind="mergesort").reset_index(drop=True)
        values = pdf[keys].copy()
        values["_x"] = pdf[target].astype("float64")
        grouped = values.groupby(keys, sort=False, dropna=False)["_x"]
        for s, n in zip(spans, names):
            ewm = grouped.ewm(span=s, adjust=False).mean()
            pdf[n] = ewm.reset_index(level=list(range(len(keys))), drop=True).sort_index().to_numpy()
        return pdf[cols + names]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for pdf in batches:
            pdf = pdf if held is None else pd.concat([held, pdf], ignore_index=True)
            if len(pdf):
                series = pdf.groupby(keys, sort=False, dropna=False).ngroup()
                last = series == series.iloc[-1]
                held = pdf[last]
                if not last.all():
                    yield with_means(pdf[~last])
        if held is not None:
            yield with_means(held)

    return df.repartition(*keys).sortWithinPartitions(*keys, order_col).mapInPandas(run, schema=schema)
