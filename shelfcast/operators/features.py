"""Feature-table builders composed from the per-series and calendar operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import cyclical_feature_columns, date_feature_columns, period_feature_columns
from shelfcast.operators import encoding, ordered, series
from shelfcast.session import reliable_checkpoint

FEATURE_DATE_PARTS = ("year", "month", "quarter", "dayofweek", "is_weekend")
CYCLICAL_COLUMNS = ("month_sin", "month_cos", "day_sin", "day_cos", "dayofweek_sin", "dayofweek_cos")


def lag_rolling_names(target: str, lags: Sequence[int] = series.LAGS, windows: Sequence[int] = series.WINDOWS,
                      funcs: Sequence[str] = series.ROLLING_FUNCS) -> list[str]:
    names = [f"{target}_lag_{k}" for k in lags]
    names += [f"{target}_rolling_{n}_{f}" for n in windows for f in funcs]
    return names


def added_feature_names(target: str, lags: Sequence[int] = series.LAGS, windows: Sequence[int] = series.WINDOWS,
                        funcs: Sequence[str] = series.ROLLING_FUNCS) -> list[str]:
    """Names of the columns ``create_all_features`` adds, in order."""
    return list(FEATURE_DATE_PARTS) + lag_rolling_names(target, lags, windows, funcs) + list(CYCLICAL_COLUMNS)


def _calendar_columns(date_col: str) -> tuple[dict, dict]:
    return date_feature_columns(date_col, FEATURE_DATE_PARTS), cyclical_feature_columns(date_col)


def _mean_fill_source(df: DataFrame, date_col: str) -> DataFrame:
    """The input with the window-free derived columns: the table whose column means fill numeric gaps.

    Means are taken here rather than on the windowed table so the windows are
    computed once; window outputs are filled from the series, not from means.
    """
    dates, cyclic = _calendar_columns(date_col)
    return df.withColumns(dates).withColumns(cyclic)


def _fill_means(out: DataFrame, source: DataFrame, exclude: Sequence[str]) -> DataFrame:
    others = [c for c in series.numeric_columns(source) if c not in set(exclude)]
    return series.fill_with_means(out, others, reference=source.select(*others))


def create_all_features(df: DataFrame, target: str = "sales", date_col: str = "date",
                        group_cols: Sequence[str] = ("store_id",), include_current: bool = True,
                        backward_fill: bool = True, mean_fill: bool = True, lags: Sequence[int] = series.LAGS,
                        windows: Sequence[int] = series.WINDOWS, funcs: Sequence[str] = series.ROLLING_FUNCS,
                        categorical_cols: Sequence[str] = ()) -> DataFrame:
    """Calendar, lag, rolling and cyclical features per series, then gap filling.

    Each pair of ``categorical_cols`` also gets an interaction label.

    Lag and rolling nulls are forward filled within the series (and backward
    filled when ``backward_fill``); other numeric nulls take the table mean
    when ``mean_fill``.  Input columns are kept as they are.
    """
    base_cols = df.columns
    dates, cyclic = _calendar_columns(date_col)
    w = series.series_window(list(group_cols), [date_col])
    windowed = {**series.lag_columns(target, w, lags),
                **series.rolling_columns(target, w, windows, funcs, include_current=include_current)}
    out = df.withColumns(dates).withColumns(windowed).withColumns(cyclic)
    filled_names = list(windowed)
    out = series.fill_forward_backward(out, filled_names, list(group_cols), [date_col], backward=backward_fill)
    if mean_fill:
        out = _fill_means(out, _mean_fill_source(df, date_col), filled_names)
    pairs = [label.alias(name) for name, label in encoding.interaction_columns(categorical_cols).items()]
    return out.select(*base_cols, *added_feature_names(target, lags, windows, funcs), *pairs)


def create_all_features_ordered(df: DataFrame, target: str = "sales", date_col: str = "date",
                                order_cols: Sequence[str] = ("store_id", "date"),
                                block_rows: int = 1_000_000) -> DataFrame:
    """The same features with the whole table as one series in ``order_cols`` order.

    Lags, frames and fills cross key boundaries, as when no group columns are
    given; the work is split into blocks of ``block_rows`` positions.
    """
    base_cols = df.columns
    dates, cyclic = _calendar_columns(date_col)
    lookback = max(max(series.LAGS), max(series.WINDOWS) - 1)
    positioned = ordered.global_positions(df, list(order_cols))

    def build(w):
        return {**series.lag_columns(target, w), **series.rolling_columns(target, w)}

    out = reliable_checkpoint(ordered.block_window_features(positioned, build, lookback, block_rows))
    out = out.withColumns(dates).withColumns(cyclic)
    filled_names = lag_rolling_names(target)
    out = ordered.ordered_fill(out, filled_names, block_rows)
    source = _mean_fill_source(positioned.select(*base_cols), date_col)
    out = _fill_means(out, source, filled_names)
    return out.select(*base_cols, *added_feature_names(target))


def _add_period_features(df: DataFrame, date_col: str) -> DataFrame:
    """Month and quarter position and, where the table has ``has_promotion``, promotion on weekend."""
    out = df.withColumns(period_feature_columns(date_col))
    if "has_promotion" in df.columns:
        weekend = (F.weekday(F.col(date_col)) >= 5).cast("int")
        out = out.withColumn("promotion_weekend", (F.col("has_promotion") * weekend).cast("double"))
    return out


def create_advanced_features(df: DataFrame, target: str = "sales", date_col: str = "date",
                             group_cols: Sequence[str] = ("store_id",)) -> DataFrame:
    """Opt-in features per series: EWM, trend, differences, ratios, month/quarter position, promotion on weekend."""
    w = series.series_window(list(group_cols), [date_col])
    out = df.withColumns({**series.trend_columns(w), **series.difference_columns(target, w),
                          **series.ratio_columns(target, w)})
    return series.add_ewm_features(_add_period_features(out, date_col), target, list(group_cols), date_col)


def create_advanced_features_ordered(df: DataFrame, target: str = "sales", date_col: str = "date",
                                     order_cols: Sequence[str] = ("store_id", "date"),
                                     block_rows: int = 100_000) -> DataFrame:
    """The opt-in features with the whole table as one series in ``order_cols`` order.

    Exponential means start anew in each block, so many rows before it that what lies further back
    weighs less than double precision can hold.
    """
    lookback = max(max(series.RATIO_WINDOWS) - 1, 2, series.ewm_memory(max(series.EWM_SPANS)))
    rows = ordered.with_lookback(ordered.global_positions(df, list(order_cols)), lookback, block_rows)
    out = series.add_ewm_features(rows, target, [ordered.BLOCK], ordered.POS)
    w = series.series_window([ordered.BLOCK], [ordered.POS])
    out = out.withColumns({**series.difference_columns(target, w), **series.ratio_columns(target, w)})
    out = out.where(~F.col(ordered.HALO)).withColumns({"trend": F.col(ordered.POS), "trend_squared": F.col(ordered.POS) * F.col(ordered.POS)})
    return _add_period_features(out, date_col).drop(ordered.BLOCK, ordered.POS, ordered.HALO)
