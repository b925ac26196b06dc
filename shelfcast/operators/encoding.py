"""Encoders fitted on one set of rows and applied to another.

Fitted state is always a small DataFrame (one row per label, or one row of
statistics) that is joined back, never a collection on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.constants import with_constants
from shelfcast.operators.ordered import POS, global_positions
from shelfcast.session import reliable_checkpoint

NULL_LABEL = "None"
#: Code tables up to this many rows are sent to all tasks, so the rows to encode need no shuffle.
BROADCAST_ROWS = 200_000


def join_codes(df: DataFrame, codes: DataFrame, on: str, rows: int | None = None) -> DataFrame:
    """Left join with a table of codes, broadcast if its counted ``rows`` are few."""
    if rows is None:
        codes = reliable_checkpoint(codes)
        rows = codes.count()
    return df.join(F.broadcast(codes) if rows <= BROADCAST_ROWS else codes, on, "left")


def as_label(column: str) -> Column:
    """Label text of a value; a null becomes the label ``None``."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_LABEL))


def interaction_columns(columns: Sequence[str]) -> dict[str, Column]:
    """``{a}_{b}_interaction`` for each pair in list order: both values as text joined by '_'."""
    out = {}
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            out[f"{a}_{b}_interaction"] = F.concat(as_label(a), F.lit("_"), as_label(b))
    return out


def fit_target_encoding(df: DataFrame, target: str, column: str, smoothing: float = 1.0, overall: Column | None = None) -> DataFrame:
    """Smoothed mean target per value: (n*m + s*g) / (n + s), with n counting every row of the value."""
    overall = F.lit(df.agg(F.avg(target)).first()[0]).cast("double") if overall is None else overall
    stats = (df.where(F.col(column).isNotNull()).groupBy(column)
             .agg(F.count(F.lit(1)).alias("_n"), F.avg(target).alias("_m")))
    code = F.when(F.col("_m").isNull(), overall).otherwise(
        (F.col("_n") * F.col("_m") + smoothing * overall) / (F.col("_n") + smoothing))
    return stats.select(column, code.alias(f"{column}_target_encoded"))


def target_encode(df: DataFrame, target: str, columns: Sequence[str], smoothing: float = 1.0,
                  fit_on: DataFrame | None = None) -> DataFrame:
    """Add ``{col}_target_encoded``; unseen and null values take the global mean of the fitting rows."""
    fit_on = df if fit_on is None else fit_on
    overall = F.lit(fit_on.agg(F.avg(target)).first()[0]).cast("double")
    for c in columns:
        name = f"{c}_target_encoded"
        df = join_codes(df, fit_target_encoding(fit_on, target, c, smoothing, overall), c)
        df = df.withColumn(name, F.coalesce(F.col(name), overall))
    return df


def fit_label_codes(train: DataFrame, column: str) -> DataFrame:
    """Codes 0..k-1 for the distinct labels of ``column`` in code-point order (null is the label ``None``)."""
    labels = train.select(as_label(column).alias("_label")).distinct()
    return global_positions(labels, ["_label"]).select("_label", F.col(POS).alias("_code"))


def apply_label_codes(df: DataFrame, column: str, codes: DataFrame, output: str, k: int | None = None) -> DataFrame:
    """Code each row with the fitted codes; a label absent from them gets k, the number of labels."""
    if k is None:
        codes = reliable_checkpoint(codes)
        k = codes.count()
    joined = join_codes(df.withColumn("_label", as_label(column)), codes, "_label", k)
    return joined.withColumn(output, F.coalesce(F.col("_code"), F.lit(k)).cast("int")).drop("_label", "_code")


def fit_standard_scaler(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: mean and population deviation of each column's non-null values."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    return train.agg(*aggs)


def apply_standard_scaler(df: DataFrame, columns: Sequence[str], stats: DataFrame,
                          values: dict | None = None) -> DataFrame:
    """(x - mean) / std with the fitted statistics; a zero deviation divides by 1; nulls stay null.

    ``values`` are the statistics already read from ``stats``, when the caller keeps them.
    """
    if values is None:
        out = with_constants(df, stats)
    else:
        out = df.withColumns({n: F.lit(v).cast("double") for n, v in values.items()})
    scaled = {}
    for c in columns:
        s = F.col(f"{c}__std")
        divisor = F.when((s == 0) | s.isNull(), F.lit(1.0)).otherwise(s)
        scaled[c] = ((F.col(c).cast("double") - F.col(f"{c}__mean")) / divisor)
    return out.withColumns(scaled).drop(*stats.columns)
