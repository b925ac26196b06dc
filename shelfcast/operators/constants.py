"""Attach the values of a one-row statistics table to every row of another table.

Fitted statistics (means, deviations, offsets, quantiles) are a single row.
Its values are read once and added as typed literal columns, so the plan has
no join at all and the expressions stay inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def single_row(df: DataFrame) -> dict:
    """The values of a table that must hold exactly one row."""
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one row of statistics, got {len(rows)}")
    return rows[0].asDict()


def with_constants(df: DataFrame, stats: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``df`` plus the columns of the one-row ``stats`` as literals of their own types."""
    row = single_row(stats)
    types = {f.name: f.dataType for f in stats.schema.fields}
    names = list(columns) if columns is not None else list(row)
    return df.withColumns({n: F.lit(row[n]).cast(types[n]) for n in names})
