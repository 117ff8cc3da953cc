"""Exact multiset comparison of two DataFrames, computed by Spark.

Round trips (write, then read back) are checked by counting each distinct
row on both sides and joining the counts null-safely. This is two
partially aggregated shuffles and one join, with no row pulled to the
driver; repeated rows must repeat equally often.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MULTIPLICITY = "__n"


def row_multiplicities(df: DataFrame) -> DataFrame:
    """Each distinct row with how often it occurs (column ``__n``); repeats combine map-side."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(MULTIPLICITY))


def multiset_difference_count(a: DataFrame, b: DataFrame, a_counts: DataFrame | None = None) -> DataFrame:
    """One row: ``differing``, the number of distinct rows whose multiplicity
    differs, and the row counts of both sides (``rows_left``, ``rows_right``).

    ``a_counts`` may pass ``row_multiplicities(a)`` computed once (for
    example checkpointed) when ``a`` is compared with several tables.
    """
    if [f.name for f in a.schema.fields] != [f.name for f in b.schema.fields]:
        raise ValueError("DataFrames must have the same column names in the same order")
    cols = a.columns
    ca = (a_counts if a_counts is not None else row_multiplicities(a)).withColumnRenamed(MULTIPLICITY, "__na")
    cb = row_multiplicities(b).withColumnRenamed(MULTIPLICITY, "__nb")
    ra = ca.select(*[F.col(c).alias(f"__a{i}") for i, c in enumerate(cols)], "__na")
    rb = cb.select(*[F.col(c).alias(f"__b{i}") for i, c in enumerate(cols)], "__nb")
    cond = reduce(
        lambda x, y: x & y,
        [F.col(f"__a{i}").eqNullSafe(F.col(f"__b{i}")) for i in range(len(cols))],
        F.lit(True),
    )
    joined = ra.join(rb, cond, "full")
    na = F.coalesce(F.col("__na"), F.lit(0))
    nb = F.coalesce(F.col("__nb"), F.lit(0))
    return joined.agg(
        F.count_if(na != nb).alias("differing"),
        F.sum(na).cast("long").alias("rows_left"),
        F.sum(nb).cast("long").alias("rows_right"),
    )


def same_rows(a: DataFrame, b: DataFrame, a_counts: DataFrame | None = None) -> DataFrame:
    """One row, ``same``: true when both hold the same rows equally often."""
    return multiset_difference_count(a, b, a_counts).select(
        (F.col("differing") == 0).alias("same"), "rows_left", "rows_right"
    )
