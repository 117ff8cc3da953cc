"""Joins beyond a plain equi-join: record pairs and array membership.

Array membership ("the right key is an element of the left array") is a
theta condition that Spark would run as a nested-loop join. Here it is an
equi-join on the exploded, de-duplicated array, so it shuffles (or
broadcasts) like any other key join and never compares every pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.skew import salted_join
from tablekit.session import shared_root

_ELEM = "__tablekit_elem"


def as_record(df: DataFrame, name: str, columns: Sequence[str] | None = None) -> Column:
    """The whole row (or the given columns) as one struct column."""
    cols = list(columns) if columns is not None else df.columns
    return F.struct(*[F.col(c) for c in cols]).alias(name)


def join_renamed(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str,
    left_names: dict[str, str] | None = None,
    right_names: dict[str, str] | None = None,
) -> DataFrame:
    """Join after renaming clashing columns on each side, so every output name is unique.

    Outer joins keep null-key rows out of the shuffle (``outer_join_nulls_apart``).
    """
    left_names = left_names or {}
    right_names = right_names or {}
    lk = left_names.get(left_key, left_key)
    rk = right_names.get(right_key, right_key)
    l2 = left.withColumnsRenamed(left_names) if left_names else left
    r2 = right.withColumnsRenamed(right_names) if right_names else right
    if how.lower() not in {"inner", "cross", "semi", "left_semi", "leftsemi", "anti", "left_anti", "leftanti"}:
        return outer_join_nulls_apart(l2, r2, lk, rk, how)
    return l2.join(r2, l2[lk] == r2[rk], how)


def outer_join_nulls_apart(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str
) -> DataFrame:
    """Outer equi-join that keeps null-key rows out of the shuffle.

    A null key never matches, yet an outer join must still emit its row,
    and a shuffle sends every null-key row to the same task. Here those
    rows skip the join and are padded with nulls directly; only non-null
    keys are joined. Column names must not clash. The result equals
    ``left.join(right, left[left_key] == right[right_key], how)``.
    """
    how = how.lower()
    keep_left = how in {"left", "left_outer", "leftouter", "full", "full_outer", "fullouter", "outer"}
    keep_right = how in {"right", "right_outer", "rightouter", "full", "full_outer", "fullouter", "outer"}
    lk, rk = F.col(left_key), F.col(right_key)
    joined = left.where(lk.isNotNull()).join(right.where(rk.isNotNull()), lk == rk, how)
    parts = [joined]
    if keep_left:
        pad = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields]
        parts.append(left.where(lk.isNull()).select(*left.columns, *pad))
    if keep_right:
        pad = [F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema.fields]
        parts.append(right.where(rk.isNull()).select(*pad, *right.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def anti_join_nulls_apart(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left rows with no match (NOT EXISTS), null-key rows passed through without a shuffle.

    A null key never matches, so its rows always belong to the result;
    sending them through the join would put all of them in one task.
    """
    lk = F.col(left_key)
    matched_keys = right.select(F.col(right_key).alias("__rk")).where(F.col("__rk").isNotNull())
    unmatched = left.where(lk.isNotNull()).join(matched_keys, lk == F.col("__rk"), "left_anti")
    return unmatched.unionByName(left.where(lk.isNull()))


def join_pairs(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner"
) -> DataFrame:
    """Pairs of whole records ``(_1, _2)`` whose keys match.

    Each side is wrapped in a struct before the join, so a missing side of
    an outer join is a null record, not a record of nulls.
    """
    lw = left.select(as_record(left, "_1"), F.col(left_key).alias("__lk"))
    rw = right.select(as_record(right, "_2"), F.col(right_key).alias("__rk"))
    return lw.join(rw, F.col("__lk") == F.col("__rk"), how).select("_1", "_2")


def explode_members(df: DataFrame, array_col: str, name: str = _ELEM) -> DataFrame:
    """One row per distinct element of the array; null and empty arrays give no rows."""
    return df.withColumn(name, F.explode(F.array_distinct(F.col(array_col))))


def join_array_member(
    left: DataFrame,
    right: DataFrame,
    array_col: str,
    right_key: str,
    skew_share: float | None = 0.01,
) -> DataFrame:
    """Inner join where ``right[right_key]`` is an element of ``left[array_col]``.

    An element listed twice matches once; null elements match nothing.
    Popular elements are the heavy keys of the exploded side, so when
    ``skew_share`` is set the equi-join salts them (``right`` must then
    be unique on its key, as a dimension table is).
    Output: left columns, then right columns.
    """
    exploded = explode_members(left, array_col).where(F.col(_ELEM).isNotNull())
    keyed = right.withColumnRenamed(right_key, _ELEM).withColumn(right_key, F.col(_ELEM))
    if skew_share:
        joined = salted_join(exploded, keyed, [_ELEM], "inner", min_share=skew_share)
    else:
        joined = exploded.join(keyed, _ELEM, "inner")
    return joined.select(*left.columns, *right.columns)


def join_pairs_array_full(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    array_col: str,
    right_key: str,
    skew_share: float | None = 0.01,
) -> DataFrame:
    """Full outer pairing ``(_1, _2)`` by array membership.

    Three parts, unioned: matched pairs; left records with no match at all
    (null, empty or wholly unmatched arrays), paired with a null record;
    right records that no array names, paired with a null record. A left
    record with some matches gets no unmatched row. ``left_id`` must be
    unique on the left and ``right_key`` on the right. Every join here is
    an inner or anti join, so heavy elements can be salted (a full outer
    join could not be split for skew), and the anti join against the named
    elements de-duplicates them map-side first.
    """
    exploded = (
        left.select(F.col(left_id).alias("__lid"), as_record(left, "_1"), F.col(array_col).alias("__arr"))
        .withColumn(_ELEM, F.explode(F.array_distinct(F.col("__arr"))))
        .where(F.col(_ELEM).isNotNull())
        .drop("__arr")
    )
    right_rec = right.select(F.col(right_key).alias(_ELEM), as_record(right, "_2"))
    if skew_share:
        matched = salted_join(exploded, right_rec, [_ELEM], "inner", min_share=skew_share)
    else:
        matched = exploded.join(right_rec, _ELEM, "inner")
    # Three parts need the matches; they are worked out once and stored.
    shared_root(left.sparkSession)
    matched = matched.select("__lid", "_1", "_2").checkpoint()
    pairs = matched.select("_1", "_2")
    lonely_left = (
        left.select(F.col(left_id).alias("__lid"), as_record(left, "_1"))
        .join(matched.select("__lid"), "__lid", "left_anti")
        .select("_1", F.lit(None).cast(right_rec.schema["_2"].dataType).alias("_2"))
    )
    lonely_right = right_rec.join(exploded.select(_ELEM).distinct(), _ELEM, "left_anti").select(
        F.lit(None).cast(exploded.schema["_1"].dataType).alias("_1"), "_2"
    )
    return pairs.unionByName(lonely_left).unionByName(lonely_right)
