"""Array-membership and pair joins against brute force, and their plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablekit.operators.joins import join_array_member, join_pairs, join_pairs_array_full
from tablekit.operators.skew import heavy_keys, salted_join


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sides(spark):
    left = spark.createDataFrame(
        [(1, [10, 20]), (2, [10, 10]), (3, [20, 99]), (4, [99]), (5, []), (6, None), (7, [None, 10])],
        "lid int, keys array<int>",
    )
    right = spark.createDataFrame([(10, "a"), (20, "b"), (30, "c"), (None, "d")], "key int, tag string")
    return left, right


def test_array_member_join_matches(spark):
    left, right = _sides(spark)
    got = join_array_member(left, right, "keys", "key", skew_share=None)
    assert sorted((r.lid, r.tag) for r in got.collect()) == [(1, "a"), (1, "b"), (2, "a"), (3, "b"), (7, "a")]
    assert got.columns == ["lid", "keys", "key", "tag"]


def test_array_member_join_equals_array_contains(spark):
    left, right = _sides(spark)
    brute = left.join(right, F.array_contains(left["keys"], right["key"]), "inner")
    for share in (None, 0.2):
        fast = join_array_member(left, right, "keys", "key", skew_share=share)
        assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, brute.select(*fast.columns).collect()))


def test_array_member_join_has_no_nested_loop(spark):
    left, right = _sides(spark)
    plan = _plan(join_array_member(left, right, "keys", "key", skew_share=None))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_full_pairs_by_array_membership(spark):
    left, right = _sides(spark)
    got = join_pairs_array_full(left, right, "lid", "keys", "key").collect()
    pairs = sorted(
        [((r._1.lid if r._1 else None), (r._2.tag if r._2 else None)) for r in got],
        key=lambda p: (p[0] is None, p[0] or 0, p[1] or ""),
    )
    assert pairs == [
        (1, "a"), (1, "b"), (2, "a"), (3, "b"), (4, None), (5, None), (6, None), (7, "a"),
        (None, "c"), (None, "d"),
    ]
    # A missing side is a null record, not a record of nulls.
    assert all(r._1 is not None or r._2.tag in ("c", "d") for r in got)
    plan = _plan(join_pairs_array_full(left, right, "lid", "keys", "key"))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_pair_join_outer_side_is_null_record(spark):
    players = spark.createDataFrame([(1, 7), (2, None), (3, 8)], "id int, band int")
    bands = spark.createDataFrame([(7, "x"), (9, "y")], "id int, name string")
    got = join_pairs(players, bands, "band", "id", "full").collect()
    assert len(got) == 4
    assert sum(1 for r in got if r._2 is None) == 2
    assert sum(1 for r in got if r._1 is None) == 1


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    facts = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("v"),
    ).union(spark.createDataFrame([(None, -1)], "k long, v long"))
    dims = spark.range(0, 40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("d"))
    hot = [r.k for r in heavy_keys(facts, ["k"], 0.2).collect()]
    assert hot == [1]
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = sorted(map(tuple, facts.join(dims, ["k"], how).collect()), key=str)
        salted = sorted(map(tuple, salted_join(facts, dims, ["k"], how, min_share=0.2, buckets=8).collect()), key=str)
        assert salted == plain, how


def test_outer_join_keeps_null_keys_apart(spark):
    from tablekit.operators.joins import outer_join_nulls_apart

    left = spark.createDataFrame([(1, 7), (2, None), (3, 8), (4, None)], "pid int, band int")
    right = spark.createDataFrame([(7, "x"), (9, "y"), (None, "z")], "bid int, name string")
    for how in ("left", "right", "full", "inner"):
        plain = sorted(map(tuple, left.join(right, left["band"] == right["bid"], how).collect()), key=str)
        apart = sorted(map(tuple, outer_join_nulls_apart(left, right, "band", "bid", how).collect()), key=str)
        assert apart == plain, how


def test_sort_with_heavy_ties_is_still_ordered(spark):
    from tablekit.operators.ordering import sort_descending_nulls_last

    df = spark.range(0, 2000).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).when(F.col("id") % 3 == 1, F.lit(7.0)).otherwise(F.col("id").cast("double")).alias("r"),
        F.col("id"),
    )
    got = [r.r for r in sort_descending_nulls_last(df, "r").collect()]
    present = [v for v in got if v is not None]
    assert present == sorted(present, reverse=True)
    assert got[len(present):] == [None] * (len(got) - len(present))


def test_anti_join_passes_null_keys_through(spark):
    from tablekit.operators.joins import anti_join_nulls_apart

    left = spark.createDataFrame([(1, 7), (2, None), (3, 8), (4, None), (5, 9)], "pid int, band int")
    right = spark.createDataFrame([(7, "x"), (9, "y"), (None, "z")], "id int, name string")
    plain = sorted(map(tuple, left.join(right, left["band"] == right["id"], "left_anti").collect()), key=str)
    apart = sorted(map(tuple, anti_join_nulls_apart(left, right, "band", "id").collect()), key=str)
    assert apart == plain == sorted([(2, None), (3, 8), (4, None)], key=str)


def test_salted_join_with_a_composite_key(spark):
    facts = spark.range(0, 2000).select(
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") % 9).alias("a"),
        F.when(F.col("id") % 2 == 0, F.lit("x")).otherwise(F.lit("y")).alias("b"),
        F.col("id").alias("v"),
    ).union(spark.createDataFrame([(None, "x", -1), (1, None, -2)], "a long, b string, v long"))
    dims = spark.createDataFrame([(1, "x", "hot"), (2, "y", "two"), (None, "x", "nul")], "a long, b string, d string")
    assert [tuple(r) for r in heavy_keys(facts, ["a", "b"], 0.3).collect()] == [(1, "x")]
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = sorted(map(tuple, facts.join(dims, ["a", "b"], how).collect()), key=str)
        salted = sorted(map(tuple, salted_join(facts, dims, ["a", "b"], how, min_share=0.3, buckets=5).collect()), key=str)
        assert salted == plain, how


def test_heavy_keys_are_exact_among_many_others(spark):
    # 200 rows are a hundredth of all; 7 has them, 8 is one short, and nulls don't count.
    keys = [7] * 200 + [8] * 199 + [None] * 5000 + list(range(100, 14701))
    facts = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    found = heavy_keys(facts, ["k"])
    assert [r.k for r in found.collect()] == [7]
    assert [r.k for r in heavy_keys(facts, ["k"], 0.000001).where("k < 10").orderBy("k").collect()] == [7, 8]
    for nothing in (facts.limit(0), facts.where("k IS NULL"), facts.where("k >= 100")):
        assert heavy_keys(nothing, ["k"]).collect() == []


def test_heavy_keys_move_no_other_key(spark):
    facts = spark.range(20000).selectExpr("id AS k")
    found = heavy_keys(facts, ["k"])
    assert found.collect() == [] and "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
