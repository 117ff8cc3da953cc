"""Known answers on small rows built here, including nulls, repeats and odd text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablekit.functions import dates, text
from tablekit.operators.aggregates import correlation, distinct_estimate, mean_with_default
from tablekit.operators.ordering import sort_ascending, sort_descending, top_k_with_position


@pytest.fixture(scope="module")
def nulls(spark):
    return spark.createDataFrame(
        [(1, "a", 1.0, 2.0), (2, "a", 2.0, 4.0), (3, None, 3.0, 6.0), (4, "b", None, 50.0)],
        "id int, g string, x double, y double",
    )


def test_counts_and_sums_with_nulls(nulls):
    r = nulls.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("g").alias("ng"),
        F.count_distinct("g").alias("dg"),
        F.sum(F.col("x") + F.col("y")).alias("s_expr"),
        (F.sum("x") + F.sum("y")).alias("s_sep"),
        F.avg("x").alias("avg_x"),
        mean_with_default("x", 0).alias("avg_zero"),
        F.stddev_samp("x").alias("sd"),
    ).first()
    assert (r.n, r.ng, r.dg) == (4, 3, 2)
    assert (r.s_expr, r.s_sep) == (18.0, 68.0)
    assert (r.avg_x, r.avg_zero, r.sd) == (2.0, 1.5, 1.0)


def test_correlation_null_policies(nulls):
    r = nulls.agg(
        correlation("x", "y", "skip").alias("skip"), correlation("x", "y", "zero").alias("zero")
    ).first()
    assert r.skip == pytest.approx(1.0)
    assert r.zero == pytest.approx(-0.72786, abs=1e-5)


def test_correlation_undefined_is_null(spark):
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0)], "x double, y double")
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert const.agg(correlation("x", "y", "skip")).first()[0] is None
    assert one.agg(correlation("x", "y", "zero")).first()[0] is None


def test_null_comparisons_and_sorts(nulls):
    assert [r.id for r in nulls.where(F.col("g") != "a").collect()] == [4]
    assert [r.id for r in sort_ascending(nulls, "x").collect()] == [4, 1, 2, 3]
    assert [r.id for r in sort_descending(nulls, "x").collect()] == [3, 2, 1, 4]


def test_top_k_with_position_breaks_ties(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", None)], "t string, v int")
    got = top_k_with_position(df.where(F.col("v").isNotNull()), [F.col("v").desc(), F.col("t")], 2).collect()
    assert [(r.position, r.t) for r in got] == [(1, "c"), (2, "a")]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("12-Jun-98", dt.date(1998, 6, 12)),
        ("7-Aug-05", dt.date(2005, 8, 7)),
        ("29-Feb-00", dt.date(2000, 2, 29)),
        ("1-Jan-30", dt.date(2030, 1, 1)),
        ("1-Jan-31", dt.date(1931, 1, 1)),
        ("2003-05-17", dt.date(2003, 5, 17)),
        ("March, 2004", dt.date(2004, 3, 1)),
        ("31-Feb-99", None),
        (" 4-Jul-01", None),
        ("4-Jul-01 ", None),
        ("TBD", None),
        ("", None),
        (None, None),
    ],
)
def test_multi_format_dates(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(dates.parse_date_multi("s")).first()[0] == expected


def test_age_in_years_has_no_leap_correction(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),)], "d date")
    assert df.select(dates.age_in_years("d", "2025-01-01")).first()[0] == pytest.approx(366 / 365)


@pytest.mark.parametrize(
    "words",
    [
        ["Brekka", "Holm", "Juno"],
        ["a.c", "(x", "b|d", "+", "$", "\\", "Zoë"],
        [],
        ["", "q"],
    ],
)
def test_keyword_filters_agree(spark, words):
    names = ["brekka x", "abc", "a.c", "(x)", "b|d", "c+", "z$", "back\\slash", "zoë", "juno", None, "HOLM"]
    df = spark.createDataFrame([(n,) for n in names], "Name string")
    sub = sorted(r.Name for r in df.where(text.contains_any("Name", words)).collect())
    rx = sorted(r.Name for r in df.where(text.matches_any("Name", words)).collect())
    brute = sorted(n for n in names if n is not None and any(w.lower() in n for w in words))
    assert sub == rx == brute


def test_title_case_only_spaces_start_words(spark):
    # Made-up names with a tab, doubled spaces and accents.
    rows = [("a\tb c",), ("hello  wORLD",), (" x",), ("zoë łucja",), ("",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(text.title_case("s")).collect()]
    assert got == ["A\tb C", "Hello  World", " X", "Zoë Łucja", "", None]


def test_regex_replace_inserts_replacement_literally(spark):
    df = spark.createDataFrame([("bk brekka bkbk",)], "s string")
    got = df.select(
        text.regex_extract("s", "brekka|bk"), text.regex_replace("s", "brekka|bk", "$1 \\ People's")
    ).first()
    assert got[0] == "bk"
    assert got[1] == "$1 \\ People's $1 \\ People's $1 \\ People's$1 \\ People's"


def test_split_keeps_empty_words(spark):
    df = spark.createDataFrame([("a  b",), ("",)], "s string")
    got = [r[0] for r in df.select(text.split_words("s")).collect()]
    assert got == [["a", "", "b"], [""]]


def test_distinct_estimate_is_close_and_ignores_repeats(spark):
    df = spark.range(0, 5000).select((F.col("id") % 1500).alias("v")).union(spark.createDataFrame([(None,)], "v long"))
    r = distinct_estimate(df, "v", 0.05).first()
    assert r.exact_distinct == 1500
    assert abs(r.approx_distinct - 1500) <= 3 * 0.05 * 1500
    empty = spark.createDataFrame([(None,)], "v long")
    assert tuple(distinct_estimate(empty, "v").first()) == (0, 0)


def test_fill_defaults_replaces_only_missing_values(spark):
    from tablekit.plans import movies

    df = spark.createDataFrame(
        [("a", None, None, float("nan")), ("b", "", 55, None), ("c", "X", None, 7.5)],
        "Title string, Director string, Rotten_Tomatoes_Rating bigint, IMDB_Rating double",
    )
    got = {r.Title: (r.Director, r.Rotten_Tomatoes_Rating, r.IMDB_Rating) for r in movies.fill_defaults(df).collect()}
    assert got["b"] == ("", 55, 0.0) and got["c"] == ("X", 10, 7.5)
    assert got["a"][:2] == ("Unknown", 10) and got["a"][2] != got["a"][2]
