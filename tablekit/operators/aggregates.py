"""Aggregates whose definition needs care: null policies, guards and estimates.

All are ordinary Spark aggregate expressions, so they get partial
(map-side) aggregation and a single small shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def correlation(x: str | Column, y: str | Column, nulls: str = "zero") -> Column:
    """Pearson correlation as an aggregate column.

    ``nulls="zero"`` reads a missing value as 0 over all rows; ``"skip"``
    uses only rows where both are present. Null when undefined: fewer than
    two rows, or a column constant over the rows used. Clamped to [-1, 1]
    against rounding.
    """
    if nulls not in {"zero", "skip"}:
        raise ValueError("nulls must be 'zero' or 'skip'")
    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    if nulls == "zero":
        xc, yc = F.coalesce(xc, F.lit(0.0)), F.coalesce(yc, F.lit(0.0))
    else:
        both = xc.isNotNull() & yc.isNotNull()
        xc, yc = F.when(both, xc), F.when(both, yc)
    sx, sy = F.stddev_samp(xc), F.stddev_samp(yc)
    r = F.covar_samp(xc, yc) / (sx * sy)
    # greatest/least skip nulls, so clamp only where the ratio is defined.
    return F.when((sx > 0) & (sy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def mean_with_default(c: str | Column, default=0) -> Column:
    """Mean over all rows with a missing value read as ``default`` (a double)."""
    return F.avg(F.coalesce(_col(c), F.lit(default))).cast("double")


def distinct_estimate(df: DataFrame, column: str, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate and exact count of distinct non-null values, one row."""
    return df.agg(
        F.approx_count_distinct(column, rsd).cast("long").alias("approx_distinct"),
        F.count_distinct(F.col(column)).cast("long").alias("exact_distinct"),
    )
