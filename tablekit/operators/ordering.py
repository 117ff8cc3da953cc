"""Global sorts, top-k and the least record.

``top_k`` is ``orderBy(...).limit(k)``, which Spark plans as a per-task
top-k followed by a merge of k rows per task (no full sort, no shuffle of
the input). Callers pass a total order so that ties are decided, not left
to task timing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows under ``order`` (fewer if fewer exist)."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(*order).limit(k)


def top_k_with_position(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """``top_k`` plus a 1-based ``position`` column.

    The numbering window runs over the k kept rows only, so its single
    partition holds at most k rows.
    """
    kept = top_k(df, order, k)
    return kept.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def spread_ties(df: DataFrame) -> Column:
    """A secondary sort key that splits runs of equal sort values.

    A global sort range-partitions rows by sampled bounds; all rows with
    one value (or all nulls) would land in one task. A hash of the whole
    row as the last sort key lets the bounds fall inside such a run. It
    changes only the order among ties, which callers leave open.
    """
    return F.xxhash64(*[F.col(c) for c in df.columns])


def sort_descending_nulls_last(df: DataFrame, column: str) -> DataFrame:
    """Global sort, largest first, missing values after every present one.

    Spark range-partitions the rows by sampled bounds, so the output is
    totally ordered across its parts; ties are spread by ``spread_ties``.
    """
    return df.orderBy(F.col(column).desc_nulls_last(), spread_ties(df))


def sort_ascending(df: DataFrame, column: str) -> DataFrame:
    """Global ascending sort; nulls come first, as Spark's default puts them."""
    return df.orderBy(F.col(column).asc(), spread_ties(df))


def sort_descending(df: DataFrame, column: str) -> DataFrame:
    """Global descending sort; nulls come last, as Spark's default puts them."""
    return df.orderBy(F.col(column).desc(), spread_ties(df))


def least_record(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The whole record that sorts first under ``order`` (one row, or none)."""
    return top_k(df, order, 1)
