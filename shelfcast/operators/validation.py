"""Validation and profiling operators.

Every check returns a DataFrame (one row per column, group, file or issue);
raising on failure is a separate gate over that result.  Profiles are computed
in a fixed number of passes whatever the column count: one wide aggregation
for counts and moments, and one pass over per-value counts for quantiles and
outliers.  Exact quartiles never gather a column's values in one task: they
come from running counts over the value-sorted counts table, computed bucket
by bucket (see ``ordered.grouped_running_sums``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfcast.operators.constants import with_constants
from shelfcast.operators.ordered import grouped_running_sums
from shelfcast.session import reliable_checkpoint

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def numeric_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t in NUMERIC_TYPES or t.startswith("decimal")]


def _rows(structs: list[Column]) -> Column:
    return F.explode(F.array(*structs))


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) for every non-null value of the given numeric columns."""
    kv = _rows([F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(kv.alias("kv")).select("kv.*").where(F.col("value").isNotNull())


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], margin: float = 0.005, accuracy: int = 1000) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles (position p * (n - 1) of the sorted values) of each column's non-null values.

    A sketch brackets each quantile between two values near it.  Only values within the brackets are
    counted one by one, and those below them in bulk, so most values never leave their task.  Where a
    bracket misses its quantile, all values of the column are counted.
    """
    values = {c: clean_value(c) for c in columns}
    near = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)]
    sketch = df.agg(*[f for c in columns for f in (F.count(values[c]), F.percentile_approx(values[c], near, accuracy))]).first()
    sizes = dict(zip(columns, sketch[::2]))
    brackets = {(c, i): sketch[2 * k + 1][2 * i:2 * i + 2] for k, c in enumerate(columns) for i in range(len(probs)) if sizes[c]}
    places = {key: probs[key[1]] * (sizes[key[0]] - 1) for key in brackets}
    found: dict[tuple[str, int], dict[int, float]] = {key: {} for key in brackets}
    while missing := [key for key, place in places.items() if not {math.floor(place), math.ceil(place)} <= found[key].keys()]:
        below = df.agg(*[F.count_if(values[c] < brackets[c, i][0]) for c, i in missing]).first()
        inside = [F.when(values[c].between(*brackets[c, i]), F.struct(F.lit(k).alias("k"), values[c].alias("value"))) for k, (c, i) in enumerate(missing)]
        counts = df.select(F.explode(F.array_compact(F.array(*inside))).alias("v")).groupBy("v.k", "v.value").agg(F.count(F.lit(1)).alias("n"))
        ranks = [F.struct(F.lit(k).alias("k"), F.lit(rank).cast("long").alias("rank"), F.lit(rank - below[k]).cast("long").alias("at"))
                 for k, key in enumerate(missing) for rank in {math.floor(places[key]), math.ceil(places[key])}]
        wanted = df.sparkSession.range(1).select(_rows(ranks).alias("w")).select("w.*")
        # two rows for each quantile
        picked = grouped_running_sums(counts, ["k"], ["value"], ["n"]).join(F.broadcast(wanted), "k").where((F.col("at") < F.col("_cum_n")) & (F.col("at") >= F.col("_cum_n") - F.col("n")))
        for r in picked.select("k", "rank", "value").collect():
            found[missing[r["k"]]][r["rank"]] = r["value"]
        brackets |= {key: (-math.inf, math.inf) for key in missing}
    between = lambda key, place: found[key][math.floor(place)] + (place - math.floor(place)) * (found[key][math.ceil(place)] - found[key][math.floor(place)])
    return {c: [between((c, i), places[c, i]) if sizes[c] else None for i in range(len(probs))] for c in columns}


def iqr_fences(quartiles: DataFrame) -> DataFrame:
    """lower = q1 - 1.5*IQR and upper = q3 + 1.5*IQR from columns q1 and q3."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumns({"lower": F.col("q1") - 1.5 * iqr, "upper": F.col("q3") + 1.5 * iqr})


def count_where(df: DataFrame, stats: DataFrame, outside) -> DataFrame:
    """Values per column for which ``outside(value, row of stats)`` holds, counted in one pass over ``df``.

    ``stats`` has one row per column and is read to the driver.
    """
    rows = stats.collect()
    if not rows:
        return stats.select("column_name", F.lit(0).cast("bigint").alias("outliers"))
    found = df.agg(*[F.count_if(outside(clean_value(r["column_name"]), r)).alias(r["column_name"]) for r in rows]).first()
    return df.sparkSession.createDataFrame([(r["column_name"], found[r["column_name"]]) for r in rows], "column_name string, outliers bigint")


def clean_value(column: str) -> Column:
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value)


def beyond_fences(value: Column, fences) -> Column:
    """Whether a value lies strictly outside the fences."""
    if fences["lower"] is None:
        return F.lit(False)
    return (value < fences["lower"]) | (value > fences["upper"])


def _with_all_columns(df_cols: Sequence[str], stats: DataFrame, spark) -> DataFrame:
    names = spark.createDataFrame([(c, i) for i, c in enumerate(df_cols)], "column_name string, _ord int")
    return F.broadcast(names).join(stats, "column_name", "left")


def iqr_outliers(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """q1, q3, fences and the exact count of values outside them, per numeric column."""
    columns = list(columns or numeric_columns(df))
    quartiles = [(c, *found) for c, found in exact_quantiles(df, columns, [0.25, 0.75]).items()]
    fences = iqr_fences(df.sparkSession.createDataFrame(quartiles, "column_name string, q1 double, q3 double"))
    out = fences.join(count_where(df, fences, beyond_fences), "column_name", "left")
    full = _with_all_columns(columns, out, df.sparkSession)
    return full.select("column_name", "q1", "q3", "lower", "upper",
                       F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))


def approx_outlier_bounds(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Fences from approximate quartiles (rank error about 1/accuracy), with the exact count outside them."""
    columns = list(columns or numeric_columns(df))
    quart = long_values(df, columns).groupBy("column_name").agg(
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("qs"))
    fences = reliable_checkpoint(iqr_fences(quart.select("column_name", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("q3"))))
    out = fences.join(count_where(df, fences, beyond_fences), "column_name", "left")
    full = _with_all_columns(columns, out, df.sparkSession)
    return full.select("column_name", "q1", "q3", "lower", "upper",
                       F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: mean, sample deviation, min and max of its non-null values.

    Moments are taken of the values minus the column minimum (one row from a
    first pass, added as literals), so large offsets such as 13-digit ids do
    not cost precision: the deviation is shift-invariant and the mean is the
    minimum plus the mean shift.
    """
    refs = df.agg(*[F.min(c).alias(f"{c}__ref") for c in columns])
    shifted = with_constants(df, refs)
    aggs = []
    for c in columns:
        d = (F.col(c) - F.col(f"{c}__ref")).cast("double")
        aggs += [(F.first(F.col(f"{c}__ref").cast("double"), ignorenulls=True) + F.avg(d)).alias(f"{c}__mean"),
                 F.stddev_samp(d).alias(f"{c}__std"),
                 F.min(F.col(c).cast("double")).alias(f"{c}__min"), F.max(F.col(c).cast("double")).alias(f"{c}__max")]
    wide = shifted.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
                     F.col(f"{c}__max").alias("max")) for c in columns]
    return wide.select(_rows(rows).alias("r")).select("r.*")


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Mean, sample deviation, min, max and IQR outlier count per numeric column."""
    columns = list(columns or numeric_columns(df))
    out = moments(df, columns).join(iqr_outliers(df, columns).select("column_name", "outliers"), "column_name")
    return out.select("column_name", "mean", "std", "min", "max", "outliers")


def zscore_outliers(df: DataFrame, columns: Sequence[str] | None = None, threshold: float = 3.0) -> DataFrame:
    """Values more than ``threshold`` sample deviations from the mean; a zero or null deviation gives 0."""
    columns = list(columns or numeric_columns(df))
    stats = reliable_checkpoint(moments(df, columns).select("column_name", "mean", "std"))
    outs = count_where(df, stats, lambda value, r: F.abs(value - r["mean"]) / r["std"] > threshold if r["std"] else F.lit(False))
    return (stats.join(outs, "column_name", "left")
            .select("column_name", "mean", "std", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers")))


def dense_distinct_counts(df: DataFrame, columns: Sequence[str], spread: int = 64) -> dict[str, int]:
    """Exact distinct counts of those whole-number columns whose range is at most ``spread`` times the row count.

    Each value sets one bit.  Tasks merge their bits before the shuffle, and no row is copied.
    """
    if not columns:
        return {}
    ends = df.agg(F.count(F.lit(1)), *[f(F.col(c).cast("long")) for c in columns for f in (F.min, F.max)]).first()
    found = {}
    for i, c in enumerate(columns):
        low, high = ends[2 * i + 1], ends[2 * i + 2]
        if low is not None and high - low <= spread * ends[0]:
            value = F.col(c).cast("long") - low + 1
            bits = df.where(F.col(c).isNotNull()).groupBy(F.bitmap_bucket_number(value)).agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(value))).alias("n"))
            found[c] = bits.agg(F.sum("n")).first()[0]
    return found


def column_profile(df: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: null count, null percentage of all rows, and distinct non-null values (exact or approximate)."""
    whole = [c for c, t in df.dtypes if t in ("tinyint", "smallint", "int", "bigint")]
    known = {} if approximate else dense_distinct_counts(df, whole)
    distinct = (lambda c: F.approx_count_distinct(c, rsd)) if approximate else F.count_distinct
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")] + ([] if c in known else [distinct(F.col(c)).alias(f"{c}__distinct")])
    wide = df.agg(*aggs).withColumns({f"{c}__distinct": F.lit(n) for c, n in known.items()})
    pct = lambda c: F.when(F.col("__rows") > 0, 100.0 * F.col(f"{c}__nulls") / F.col("__rows")).otherwise(F.lit(0.0))
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").cast("bigint").alias("null_count"),
                     pct(c).alias("null_percentage"),
                     F.col(f"{c}__distinct").cast("bigint").alias("distinct_count")) for c in df.columns]
    return wide.select(_rows(rows).alias("r")).select("r.*")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """rows, and rows equal in every column to an earlier row (nulls equal), in one row.

    Rows are first compared by fingerprint, and in full only where fingerprints agree.
    """
    marked = df.withColumn("_print", F.xxhash64(*df.columns))
    prints = marked.groupBy("_print").agg(F.count(F.lit(1)).alias("n"))
    shared = marked.join(prints.where("n > 1").select("_print"), "_print", "left_semi")
    groups = shared.groupBy("_print", *df.columns).agg(F.count(F.lit(1)).alias("n"))
    repeated = groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
    return with_constants(df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")), repeated)


def time_span(df: DataFrame, date_col: str = "date") -> DataFrame:
    """First and last date and the days between them (not an inclusive count)."""
    return df.agg(F.min(date_col).alias("start_date"), F.max(date_col).alias("end_date")).withColumn(
        "days", F.datediff("end_date", "start_date").cast("int"))


def series_gaps(df: DataFrame, group_cols: Sequence[str], date_col: str = "date") -> DataFrame:
    """Groups whose distinct dates skip days: number of steps over one day and the largest step."""
    keys = list(group_cols)
    days = df.where(F.col(date_col).isNotNull())
    for k in keys:
        days = days.where(F.col(k).isNotNull())
    days = days.select(*keys, date_col).distinct()
    step = F.datediff(F.col(date_col), F.lag(date_col).over(Window.partitionBy(*keys).orderBy(date_col)))
    steps = days.withColumn("_step", step)
    return (steps.groupBy(*keys).agg(F.count_if(F.col("_step") > 1).cast("bigint").alias("gap_count"),
                                      F.max("_step").cast("int").alias("max_gap_days"))
            .where(F.col("gap_count") > 0))


def calendar_gaps(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Every step of more than one day between consecutive distinct dates of the whole table.

    The distinct dates are bounded by the calendar, so one ordered window over them is cheap.
    """
    days = df.where(F.col(date_col).isNotNull()).select(date_col).distinct()
    prev = F.lag(date_col).over(Window.orderBy(date_col))
    steps = days.select(prev.alias("gap_start"), F.col(date_col).alias("gap_end"))
    return (steps.withColumn("gap_days", F.datediff("gap_end", "gap_start").cast("int"))
            .where(F.col("gap_days") > 1))


def schema_check(df: DataFrame, required: Sequence[str], types: dict[str, DataType]) -> DataFrame:
    """Required columns present, and typed columns convertible value by value; the input is not changed."""
    spark = df.sparkSession
    present = set(df.columns)
    req = spark.createDataFrame([("required", c, c in present) for c in required],
                                "check string, column_name string, passed boolean") \
        .withColumn("bad_values", F.lit(None).cast("bigint"))
    typed = [c for c in types if c in present]
    if not typed:
        return req
    bad = df.agg(*[F.count_if(F.col(c).isNotNull() & F.col(c).try_cast(types[c]).isNull()).alias(c) for c in typed])
    rows = [F.struct(F.lit("type").alias("check"), F.lit(c).alias("column_name"),
                     (F.col(c) == 0).alias("passed"), F.col(c).cast("bigint").alias("bad_values")) for c in typed]
    return req.unionByName(bad.select(_rows(rows).alias("r")).select("r.*"))


def range_issues(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """One row per violated bound: the column's min below its lower limit or its max above the upper one."""
    aggs = []
    for c in ranges:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = []
    for c, (lo, hi) in ranges.items():
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit("min").alias("bound"),
                             F.lit(float(lo)).alias("limit"), F.col(f"{c}__min").alias("observed")))
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit("max").alias("bound"),
                             F.lit(float(hi)).alias("limit"), F.col(f"{c}__max").alias("observed")))
    out = wide.select(_rows(rows).alias("r")).select("r.*")
    broken = (((F.col("bound") == "min") & (F.col("observed") < F.col("limit")))
              | ((F.col("bound") == "max") & (F.col("observed") > F.col("limit"))))
    return out.where(broken)


def rule_tags(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose condition holds, in the listed order (null conditions do not hold)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def row_rule_violations(df: DataFrame, keys: Sequence[str], rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows breaking at least one rule, with the broken rule names."""
    return df.select(*keys, rule_tags(rules).alias("rules")).where(F.size("rules") > 0)


def ks_drift(train: DataFrame, recent: DataFrame, columns: Sequence[str], threshold: float = 0.1) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic per column between ``train`` and ``recent``.

    The largest gap between the two empirical distribution functions, taken
    over every observed value; cumulative counts come from distributed running
    sums over the per-value counts of both sides.
    """
    both = (long_values(train, columns).withColumn("_a", F.lit(1)).withColumn("_b", F.lit(0))
            .unionByName(long_values(recent, columns).withColumn("_a", F.lit(0)).withColumn("_b", F.lit(1))))
    counts = both.groupBy("column_name", "value").agg(F.sum("_a").cast("bigint").alias("a"),
                                                      F.sum("_b").cast("bigint").alias("b"))
    totals = counts.groupBy("column_name").agg(F.sum("a").alias("na"), F.sum("b").alias("nb"))
    cum = grouped_running_sums(counts, ["column_name"], ["value"], ["a", "b"])
    gap = F.abs(F.col("_cum_a") / F.col("na") - F.col("_cum_b") / F.col("nb"))
    ks = (cum.join(F.broadcast(totals), "column_name")
          .where((F.col("na") > 0) & (F.col("nb") > 0))
          .groupBy("column_name").agg(F.max(gap).alias("ks_statistic")))
    out = _with_all_columns(columns, ks, train.sparkSession)
    return out.select("column_name", "ks_statistic",
                      F.coalesce(F.col("ks_statistic") > threshold, F.lit(False)).alias("drifted"))


def mean_shift(train: DataFrame, recent: DataFrame, columns: Sequence[str], k: float = 3.0) -> DataFrame:
    """Per column: training mean and sample deviation, recent mean, and whether the mean moved more than k deviations."""
    tr = moments(train, columns).select("column_name", F.col("mean").alias("train_mean"),
                                        F.col("std").alias("train_std"))
    pr = moments(recent, columns).select("column_name", F.col("mean").alias("pred_mean"))
    out = tr.join(pr, "column_name")
    shifted = F.abs(F.col("pred_mean") - F.col("train_mean")) > k * F.col("train_std")
    return out.select("column_name", "train_mean", "train_std", "pred_mean",
                      F.coalesce(shifted, F.lit(False)).alias("shifted"))
