"""Joins that stay balanced when one key carries a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a
third of a fact table makes one task do a third of the work. The join
below finds such heavy keys exactly, spreads their rows over several
buckets with a deterministic salt, and copies only the other side's rows
of those keys into every bucket. Light keys join as usual. The heavy-key
list is at most ``1 / min_share`` values, so holding it on the driver and
in the plan is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "__tablekit_salt"
#: Values that approx_top_k can follow at most.
MOST_TRACKED = 1_000_000


def heavy_keys(df: DataFrame, keys: Sequence[str], min_share: float = 0.01) -> DataFrame:
    """Key values that hold at least ``min_share`` of the rows of ``df``.

    Null keys are left out: they never match in an equi-join. The result
    has at most ``floor(1 / min_share)`` rows.

    A summary of fixed size finds the keys that may be heavy, and only those
    are counted, so no other key is shuffled. It never misses a heavy key: its
    counts are never too low, and too high by a third of ``min_share`` at most.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    candidates = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    key_hash, tracked = F.xxhash64(*keys), math.ceil(10 / min_share)
    if tracked <= MOST_TRACKED:
        frequent = F.call_function("approx_top_k", key_hash, F.lit(math.ceil(2 / min_share)), F.lit(tracked))
        total, found = df.agg(F.count("*"), frequent).first()
        candidates = candidates.where(key_hash.isin([r["item"] for r in found if r["count"] >= min_share * total]))
    else:
        total = df.count()
    floor = max(1, math.ceil(min_share * total))
    return candidates.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= floor).select(*keys)


def _is_heavy(on: Sequence[str], values: list[tuple]) -> Column:
    """True for rows whose key equals one of the (few) heavy key values."""
    if len(on) == 1:
        return F.col(on[0]).isin([v[0] for v in values])
    return reduce(
        lambda a, b: a | b,
        [reduce(lambda x, y: x & y, [F.col(c) == F.lit(v) for c, v in zip(on, vals)]) for vals in values],
        F.lit(False),
    )


def salted_join(
    big: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    min_share: float = 0.01,
    buckets: int = 32,
) -> DataFrame:
    """Equi-join on shared key names that splits heavy keys of ``big``.

    Rows of ``big`` with a heavy key are spread over ``buckets`` salts by a
    hash of the whole row (stable when a task is retried); ``other``'s rows
    of those keys are repeated once per salt. Every pair still meets exactly
    once, so the result equals ``big.join(other, on, how)``. Only join types
    that keep or test ``big``'s rows are allowed. ``other`` is meant to be
    the lighter, dimension-like side: its rows of heavy keys are copied
    ``buckets`` times.

    The heavy keys are found exactly (``heavy_keys``). There are at most
    ``1 / min_share`` of them, so they are brought to the driver and become
    a test inside generated code; with no heavy key the join is a plain
    equi-join.
    """
    how = how.lower()
    if how not in {"inner", "left", "left_outer", "leftouter", "left_semi", "semi", "left_anti", "anti"}:
        raise ValueError(f"salted_join keeps the big side; unsupported join type {how!r}")
    on = list(on)
    values = [tuple(r) for r in heavy_keys(big, on, min_share).collect()]
    if not values:
        return big.join(other, on, how)
    hot = _is_heavy(on, values)
    salted_big = big.withColumn(
        _SALT,
        F.when(hot, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(buckets))).otherwise(F.lit(0)).cast("int"),
    )
    spread_other = other.withColumn(
        _SALT,
        F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
    )
    return salted_big.join(spread_other, on + [_SALT], how).drop(_SALT)
