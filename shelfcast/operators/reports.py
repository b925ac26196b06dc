"""Long-format quality and validation reports: (section, subject, metric, value, date_value, message)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from shelfcast.operators import validation
from shelfcast.operators.constants import with_constants

REPORT_COLUMNS = ["section", "subject", "metric", "value", "date_value", "message"]


def _row(section: str, subject: Column | str, metric: Column | str, value: Column | None = None,
         date_value: Column | None = None, message: Column | None = None) -> Column:
    lit = lambda v: F.lit(v) if isinstance(v, str) else v
    return F.struct(F.lit(section).alias("section"), lit(subject).alias("subject"), lit(metric).alias("metric"),
                    (value if value is not None else F.lit(None)).cast("double").alias("value"),
                    (date_value if date_value is not None else F.lit(None)).cast("date").alias("date_value"),
                    (message if message is not None else F.lit(None)).cast("string").alias("message"))


def _explode(df: DataFrame, rows: list[Column]) -> DataFrame:
    return df.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def data_quality_report(df: DataFrame, numeric: Sequence[str], ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Row and duplicate counts, per-column profile, numeric statistics and range issues in one long table."""
    dup = validation.duplicate_rows(df)
    head = _explode(dup, [_row("quality", "", "total_rows", F.col("rows")),
                          _row("quality", "", "duplicate_rows", F.col("duplicate_rows"))])
    prof = validation.column_profile(df)
    cols = _explode(prof, [_row("quality", F.col("column_name"), "null_count", F.col("null_count")),
                           _row("quality", F.col("column_name"), "null_percentage", F.col("null_percentage")),
                           _row("quality", F.col("column_name"), "unique_values", F.col("distinct_count"))])
    stats = validation.numeric_profile(df, list(numeric))
    nums = _explode(stats, [_row("quality", F.col("column_name"), m, F.col(m))
                            for m in ("mean", "std", "min", "max", "outliers")])
    issues = validation.range_issues(df, ranges)
    metric = F.when(F.col("bound") == "min", F.lit("below_min")).otherwise(F.lit("above_max"))
    message = F.format_string("%s %s %s the allowed %s of %s", F.col("column_name"),
                              F.when(F.col("bound") == "min", F.lit("falls to")).otherwise(F.lit("rises to")),
                              F.col("observed").cast("string"), F.col("bound"), F.col("limit").cast("string"))
    rng = issues.select(_row("quality", F.col("column_name"), metric, F.col("observed"), message=message).alias("r")) \
        .select("r.*")
    return head.unionByName(cols).unionByName(nums).unionByName(rng)


def estimated_size_mb(df: DataFrame) -> Column:
    """Aggregate estimating the data's size in MB: text by its UTF-8 length, other values by a fixed width."""
    widths = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            widths.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        else:
            widths.append(F.lit(8))
    per_row = widths[0]
    for w in widths[1:]:
        per_row = per_row + w
    return F.sum(per_row) / (1024.0 * 1024.0)


def validation_report(df: DataFrame, required: Sequence[str], types: dict[str, DataType], numeric: Sequence[str],
                      ranges: dict[str, tuple[float, float]], date_col: str = "date") -> DataFrame:
    """Dataset shape, schema checks, data quality and time-series range and gaps as one long table."""
    shape = df.agg(F.count(F.lit(1)).alias("rows"), estimated_size_mb(df).alias("size_mb"))
    dataset = _explode(shape, [
        _row("dataset", "", "generated_at", message=F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss")),
        _row("dataset", "", "rows", F.col("rows")),
        _row("dataset", "", "columns", F.lit(len(df.columns))),
        _row("dataset", "", "size_mb", F.coalesce(F.col("size_mb"), F.lit(0.0))),
    ])
    checks = validation.schema_check(df, required, types)
    schema = checks.select(_row("schema", F.col("column_name"), F.col("check"),
                                F.col("passed").cast("double"),
                                message=F.when(F.col("passed"), F.lit("ok"))
                                .otherwise(F.concat(F.lit("failed "), F.col("check"), F.lit(" check")))).alias("r")) \
        .select("r.*")
    parts = [dataset, schema, data_quality_report(df, numeric, ranges)]
    if date_col in df.columns:
        span = validation.time_span(df, date_col)
        gaps = validation.calendar_gaps(df, date_col).agg(F.count(F.lit(1)).alias("gap_count"),
                                                           F.max("gap_days").alias("max_gap_days"))
        ts = with_constants(span, gaps)
        parts.append(_explode(ts, [
            _row("time_series", "", "start", date_value=F.col("start_date"), message=F.lit("first date")),
            _row("time_series", "", "end", date_value=F.col("end_date"), message=F.lit("last date")),
            _row("time_series", "", "days", F.col("days"), message=F.lit("last minus first date")),
            _row("time_series", "", "gap_count", F.col("gap_count"), message=F.lit("steps over one day")),
            _row("time_series", "", "max_gap_days", F.coalesce(F.col("max_gap_days"), F.lit(0)),
                 message=F.lit("largest step in days")),
        ]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)
