"""Window features over a whole table treated as one ordered series.

``Window.orderBy`` without a partition puts the whole table in one task.  Here
the table is range-partitioned on the order, each row gets its global position
from per-bucket offsets (a table of at most ``buckets`` rows), and the series
is cut into blocks of ``block_rows`` positions.  Every block also receives a
copy of the ``lookback`` rows before it, so lags and bounded frames are
computed block by block and the copies are dropped.  Fills that reach
arbitrarily far carry one value per block through a table of one row per
block.  No step holds more than one block or one bucket in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.session import reliable_checkpoint

POS, BLOCK, HALO = "_pos", "_block", "_halo"
_LOCAL_BITS = 33


def global_positions(df: DataFrame, order_cols: Sequence[str | Column], buckets: int | None = None,
                     pos_col: str = POS) -> DataFrame:
    """Add the 0-based position of every row in ``order_cols`` order (ties kept in a fixed order).

    The range-partitioned, sorted table is checkpointed so that positions stay
    fixed if a stage is recomputed after an executor is lost.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(buckets, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = reliable_checkpoint(ranged)
    ranged = ranged.withColumns({"_bucket": F.shiftright("_mid", _LOCAL_BITS),
                                 "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))})
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_bucket")
            .withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_mid", "_bucket", "_local", "_offset"))


def with_blocks(df: DataFrame, block_rows: int, pos_col: str = POS) -> DataFrame:
    return df.withColumn(BLOCK, F.floor(F.col(pos_col) / F.lit(block_rows)).cast("bigint"))


def with_lookback(positioned: DataFrame, lookback: int, block_rows: int, pos_col: str = POS) -> DataFrame:
    """Cut the order into blocks, each with copies (``HALO`` true) of the ``lookback`` rows before it."""
    if block_rows < lookback:
        raise ValueError("block_rows must be at least the lookback")
    body = with_blocks(positioned, block_rows, pos_col).withColumn(HALO, F.lit(False))
    halo = (body.where(F.pmod(F.col(pos_col), F.lit(block_rows)) >= block_rows - lookback)
            .withColumns({BLOCK: F.col(BLOCK) + 1, HALO: F.lit(True)}))
    return body.unionByName(halo)


def block_window_features(positioned: DataFrame, build: Callable[[WindowSpec], dict[str, Column]],
                          lookback: int, block_rows: int, pos_col: str = POS) -> DataFrame:
    """Apply window columns built by ``build`` over the global order, block by block.

    ``lookback`` is the furthest any column looks back, in rows.
    """
    w = Window.partitionBy(BLOCK).orderBy(pos_col)
    return with_lookback(positioned, lookback, block_rows, pos_col).withColumns(build(w)).where(~F.col(HALO)).drop(HALO)


def ordered_fill(df: DataFrame, columns: Sequence[str], block_rows: int, backward: bool = True,
                 pos_col: str = POS) -> DataFrame:
    """Forward fill (then backward fill) over the whole global order.

    Within a block a running ``last`` fills; the values carried into a block
    come from a one-row-per-block table of each block's last (first) non-null
    value, scanned in block order.
    """
    if not columns:
        return df
    out = with_blocks(df, block_rows, pos_col) if BLOCK not in df.columns else df
    out = _fill_pass(out, columns, pos_col, forward=True)
    if backward:
        out = _fill_pass(reliable_checkpoint(out), columns, pos_col, forward=False)
    return out


def _fill_pass(df: DataFrame, columns: Sequence[str], pos_col: str, forward: bool) -> DataFrame:
    order = F.col(pos_col) if forward else F.col(pos_col).desc()
    within = Window.partitionBy(BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pick = F.max_by if forward else F.min_by
    edge = df.groupBy(BLOCK).agg(*[pick(c, F.when(F.col(c).isNotNull(), F.col(pos_col))).alias(c) for c in columns])
    block_order = F.col(BLOCK) if forward else F.col(BLOCK).desc()
    earlier = Window.orderBy(block_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = edge.select(BLOCK, *[F.last(c, ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in columns])
    filled = df.withColumns({c: F.last(c, ignorenulls=True).over(within) for c in columns})
    filled = filled.join(carry, BLOCK, "left")
    return (filled.withColumns({c: F.coalesce(F.col(c), F.col(f"_carry_{c}")) for c in columns})
            .drop(*[f"_carry_{c}" for c in columns]))


def grouped_running_sums(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                         weight_cols: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Inclusive running sums of ``weight_cols`` within each group, in ``order_cols`` order.

    Meant for few groups with many rows each (a column's distinct values, for
    example).  Rows are range-partitioned on (group, order); each bucket's
    per-group totals form a table of at most ``buckets`` x groups rows, whose
    prefix sums are the offsets added to the running sums inside each bucket.
    Adds ``_cum_{w}`` for every weight column.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(group_cols) + list(order_cols)
    ranged = (df.repartitionByRange(buckets, *keys)
              .withColumn("_bucket", F.spark_partition_id()))
    ranged = reliable_checkpoint(ranged)
    totals = ranged.groupBy("_bucket", *group_cols).agg(*[F.sum(w).alias(f"_tot_{w}") for w in weight_cols])
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *group_cols,
                            *[F.coalesce(F.sum(f"_tot_{w}").over(before), F.lit(0)).alias(f"_off_{w}")
                              for w in weight_cols])
    within = (Window.partitionBy("_bucket", *group_cols).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = ranged.withColumns({f"_run_{w}": F.sum(w).over(within) for w in weight_cols})
    out = out.join(F.broadcast(offsets), ["_bucket", *group_cols])
    out = out.withColumns({f"_cum_{w}": F.col(f"_off_{w}") + F.col(f"_run_{w}") for w in weight_cols})
    return out.drop("_bucket", *[f"_off_{w}" for w in weight_cols], *[f"_run_{w}" for w in weight_cols])
