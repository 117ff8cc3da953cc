"""Generated inputs checked against plain-Python versions of the same rules."""

from __future__ import annotations

import calendar
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablekit.functions import dates, text

MONTHS = [calendar.month_abbr[i] for i in range(1, 13)]
FULL_MONTHS = [calendar.month_name[i] for i in range(1, 13)]


def _case_variants(word):
    return st.sampled_from([word, word.lower(), word.upper()])


day = st.one_of(st.integers(0, 35).map(str), st.integers(0, 35).map(lambda d: f"{d:02d}"), st.just("123"))
short_month = st.one_of(st.sampled_from(MONTHS).flatmap(_case_variants), st.sampled_from(["Foo", "Sept", "Ma"]))
full_month = st.one_of(st.sampled_from(FULL_MONTHS).flatmap(_case_variants), st.sampled_from(["Mar", "Marchy"]))
yy = st.one_of(st.integers(0, 99).map(lambda y: f"{y:02d}"), st.just("5"), st.just("1999"))
release_text = st.one_of(
    st.builds(lambda d, m, y: f"{d}-{m}-{y}", day, short_month, yy),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda m, y: f"{m}, {y}", full_month, st.integers(1900, 2100)),
    st.builds(lambda s, pad: pad + s + pad[::-1], st.just("7-Aug-98"), st.sampled_from([" ", "", "x"])),
    st.text(alphabet="0123456789-, ADFJMNOSabceglnoprtuvy", max_size=12),
    st.none(),
)


def _valid(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def expected_release_date(s):
    """The accepted layouts, first match wins; two-digit years pivot at 2030."""
    if s is None:
        return None
    m = re.fullmatch(r"(\d{1,2})-([A-Za-z]{3})-(\d{2})", s)
    if m:
        mon = [a.lower() for a in MONTHS].index(m.group(2).lower()) + 1 if m.group(2).lower() in [a.lower() for a in MONTHS] else None
        if mon:
            year = 2000 + int(m.group(3))
            year = year if year <= 2030 else year - 100
            got = _valid(year, mon, int(m.group(1)))
            if got:
                return got
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", s)
    if m:
        got = _valid(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        if got:
            return got
    m = re.fullmatch(r"([A-Za-z]+), (\d{4})", s)
    if m and m.group(1).lower() in [f.lower() for f in FULL_MONTHS]:
        return dt.date(int(m.group(2)), [f.lower() for f in FULL_MONTHS].index(m.group(1).lower()) + 1, 1)
    return None


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(release_text, min_size=40, max_size=120))
def test_release_dates_match_python_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.d for r in df.select("i", dates.parse_date_multi("s").alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == expected_release_date(t), t


keyword = st.text(alphabet="abkr.|()+*?[]^$\\ ë-", min_size=0, max_size=4)
name = st.one_of(st.none(), st.text(alphabet="abkr.|()+*?[]^$\\ ëB-", max_size=10))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(keyword, max_size=4), st.lists(name, min_size=1, max_size=40))
def test_keyword_filters_match_python_substring_rule(spark, words, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, Name string")
    by_sub = sorted(r.i for r in df.where(text.contains_any("Name", words)).collect())
    by_rx = sorted(r.i for r in df.where(text.matches_any("Name", words)).collect())
    want = sorted(i for i, n in enumerate(names) if n is not None and any(w.lower() in n for w in words))
    assert by_sub == by_rx == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(st.text(alphabet="aZ \tëÉß1-'", max_size=8), min_size=1, max_size=40))
def test_title_case_matches_python_rule(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", text.title_case("s").alias("t")).collect()}
    for i, n in enumerate(names):
        want = " ".join(w[:1].upper() + w[1:].lower() for w in n.split(" "))
        assert got[i] == want, repr(n)


symbol = st.text(alphabet="ABCXYZ", min_size=0, max_size=5)
quote_date = st.one_of(
    st.builds(lambda m, d, y: f"{m} {d:02d} {y}", st.sampled_from(MONTHS), st.integers(0, 32), st.integers(1999, 2021)),
    st.sampled_from(["", "Feb 30 2001", "jan 03 2000", "Jan 3 2000"]),
)
price = st.one_of(st.none(), st.floats(min_value=0, max_value=1e6, allow_nan=False).map(lambda x: round(x, 2)))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(st.tuples(symbol, quote_date, price), min_size=1, max_size=60))
def test_text_lines_and_csv_reader_agree(spark, tmp_path_factory, quotes):
    """Raw-line splitting and the CSV reader type the same files identically."""
    from tablekit.operators.compare import same_rows
    from tablekit.plans import stocks

    folder = tmp_path_factory.mktemp("quotes")
    body = ["symbol,date,price"] + [f"{s},{d},{'' if p is None else p}" for s, d, p in quotes]
    (folder / "a.csv").write_text("\n".join(body) + "\n")
    (folder / "b.csv").write_text("symbol,date,price\n")
    by_lines = stocks.load_text_records(spark, str(folder))
    by_csv = stocks.load_csv(spark, str(folder))
    assert same_rows(by_lines, by_csv).first()["same"]


row = st.tuples(st.one_of(st.none(), st.integers(-50, 250)), st.one_of(st.none(), st.integers(-1000, 1000)))


cell = st.one_of(st.none(), st.sampled_from(["", "a", "b", " a"]))
num = st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5, float("nan")]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(st.tuples(cell, num), max_size=25), st.lists(st.tuples(cell, num), max_size=25))
def test_multiset_comparison_matches_counting(spark, left, right):
    """Equal exactly when each row occurs equally often (NaN equals NaN, -0.0 equals 0.0)."""
    from collections import Counter

    from tablekit.operators.compare import multiset_difference_count

    def key(r):
        s, x = r
        return (s, None if x is None else ("nan" if x != x else x + 0.0))

    a = spark.createDataFrame(left, "s string, x double")
    b = spark.createDataFrame(right, "s string, x double")
    got = multiset_difference_count(a, b).first()
    ca, cb = Counter(map(key, left)), Counter(map(key, right))
    assert got["differing"] == sum(1 for k in set(ca) | set(cb) if ca[k] != cb[k])
    assert (got["rows_left"] or 0, got["rows_right"] or 0) == (len(left), len(right))


fact_key = st.one_of(st.none(), st.integers(0, 6), st.just(1))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(
    st.lists(st.tuples(fact_key, st.integers(0, 3)), min_size=1, max_size=60),
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 8)), st.sampled_from(["x", "y"])), max_size=10),
    st.sampled_from([0.05, 0.2, 0.5]),
    st.integers(2, 9),
)
def test_salted_join_equals_plain_join(spark, facts, dims, share, buckets):
    """Salting heavy keys never changes a join's result, for every supported join type."""
    from tablekit.operators.skew import salted_join

    big = spark.createDataFrame(facts, "k int, v int")
    other = spark.createDataFrame(dims, "k int, d string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = sorted(map(tuple, big.join(other, ["k"], how).collect()), key=repr)
        salted = sorted(map(tuple, salted_join(big, other, ["k"], how, min_share=share, buckets=buckets).collect()), key=repr)
        assert salted == plain, how


ids_array = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(0, 7)), max_size=5))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(ids_array, min_size=1, max_size=15), st.sets(st.integers(0, 9), max_size=8))
def test_array_joins_match_brute_force(spark, arrays, keys):
    """Inner and full outer array-membership pairings against nested Python loops."""
    from tablekit.operators.joins import join_array_member, join_pairs_array_full

    left = spark.createDataFrame(list(enumerate(arrays)), "lid int, ids array<int>")
    right = spark.createDataFrame([(k, f"g{k}") for k in sorted(keys)], "key int, tag string")
    inner = sorted((r.lid, r.tag) for r in join_array_member(left, right, "ids", "key").collect())
    want_inner = sorted((i, f"g{k}") for i, arr in enumerate(arrays) for k in sorted(keys) if arr and k in arr)
    assert inner == want_inner
    full = sorted(
        ((r._1.lid if r._1 else -1), (r._2.tag if r._2 else "")) for r in join_pairs_array_full(left, right, "lid", "ids", "key").collect()
    )
    matched_lids = {i for i, _ in want_inner}
    matched_tags = {t for _, t in want_inner}
    want_full = sorted(
        want_inner
        + [(i, "") for i in range(len(arrays)) if i not in matched_lids]
        + [(-1, f"g{k}") for k in keys if f"g{k}" not in matched_tags]
    )
    assert full == want_full


title_row = st.tuples(
    st.integers(1, 4),
    st.one_of(st.none(), st.sampled_from(["A", "B", "Staff", "a"])),
    st.one_of(st.none(), st.dates(dt.date(1990, 1, 1), dt.date(1990, 1, 5))),
    st.one_of(st.none(), st.dates(dt.date(1991, 1, 1), dt.date(1991, 1, 4)), st.just(dt.date(9999, 1, 1))),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(title_row, min_size=1, max_size=30))
def test_latest_title_matches_sorting(spark, rows):
    """Latest row: greatest to_date (null lowest), then greatest from_date (null lowest), then smallest title (null last)."""
    from tablekit.plans.hr import latest_title_rows

    df = spark.createDataFrame(rows, "emp_no bigint, title string, from_date date, to_date date")
    got = {r.emp_no: (r.title, r.to_date) for r in latest_title_rows(df).collect()}

    def key(r):
        _, title, frm, to = r
        return (to is None, -(to.toordinal() if to else 0), frm is None, -(frm.toordinal() if frm else 0), title is None, title or "")

    want = {}
    for emp in {r[0] for r in rows}:
        best = min((r for r in rows if r[0] == emp), key=key)
        want[emp] = (best[1], best[3])
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(st.tuples(st.sampled_from(["p", "q", "r", "s"]), st.one_of(st.none(), st.integers(0, 5))), max_size=30), st.integers(0, 8))
def test_top_k_with_position_matches_sorting(spark, rows, k):
    """Numbered top-k under a total order equals Python's sort and slice."""
    from pyspark.sql import functions as F

    from tablekit.operators.ordering import top_k_with_position

    df = spark.createDataFrame(rows, "t string, v int").where("v IS NOT NULL")
    got = [(r.position, r.t, r.v) for r in top_k_with_position(df, [F.col("v").desc(), F.col("t").asc()], k).collect()]
    ranked = sorted((r for r in rows if r[1] is not None), key=lambda r: (-r[1], r[0]))[:k]
    assert got == [(i + 1, t, v) for i, (t, v) in enumerate(ranked)]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(
    st.lists(st.tuples(st.integers(1, 6), st.one_of(st.none(), st.dates(dt.date(1998, 12, 30), dt.date(2000, 1, 2)))), min_size=1, max_size=8, unique_by=lambda r: r[0]),
    st.lists(st.tuples(st.integers(1, 7), st.one_of(st.none(), st.sampled_from(["d1", "d2", "d9"]))), max_size=12),
    st.lists(st.tuples(st.integers(1, 7), st.one_of(st.none(), st.integers(0, 100))), max_size=25),
)
def test_cohort_pay_matches_pairwise_brute_force(spark, employees, memberships, pays):
    """Per department: membership x salary pairs of cohort employees, mean of non-null salaries."""
    from tablekit.plans.hr import cohort_department_pay

    emp = spark.createDataFrame([(e, d) for e, d in employees], "emp_no bigint, hire_date date")
    de = spark.createDataFrame(memberships, "emp_no bigint, dept_no string")
    deps = spark.createDataFrame([("d1", "One"), ("d2", "Two")], "dept_no string, dept_name string")
    sal = spark.createDataFrame(pays, "emp_no bigint, salary int")
    got = {r.dept_name: (r.n_rows, r.avg_salary) for r in cohort_department_pay(emp, de, deps, sal).collect()}
    cohort = {e for e, d in employees if d is not None and dt.date(1999, 1, 1) <= d <= dt.date(2000, 1, 1)}
    names = {"d1": "One", "d2": "Two"}
    pairs = {}
    for e, dno in memberships:
        if e in cohort and dno in names:
            for pe, s in pays:
                if pe == e:
                    pairs.setdefault(names[dno], []).append(s)
    want = {}
    for name, ss in pairs.items():
        paid = [s for s in ss if s is not None]
        want[name] = (len(ss), sum(paid) / len(paid) if paid else None)
    assert got.keys() == want.keys()
    for name in got:
        assert got[name][0] == want[name][0]
        assert (got[name][1] is None and want[name][1] is None) or abs(got[name][1] - want[name][1]) < 1e-9


quote = st.tuples(
    st.sampled_from(["AAAAA", "BBBBB"]),
    st.one_of(st.none(), st.just(""), st.dates(dt.date(2000, 1, 3), dt.date(2000, 1, 12)).map(lambda d: d.strftime("%b %d %Y"))),
    st.one_of(st.none(), st.sampled_from([1.0, 2.0, 4.0])),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(quote, min_size=1, max_size=30))
def test_histories_and_returns_match_python(spark, quotes):
    """Symbol histories are complete and sorted; daily returns follow the trading calendar."""
    from tablekit.plans import stocks

    df = spark.createDataFrame(quotes, "symbol string, date string, price double")
    parsed = [(s, dt.datetime.strptime(d, "%b %d %Y").date() if d else None, p) for s, d, p in quotes]

    hist = {r.symbol: (r.n_quotes, [tuple(q) for q in r.quotes]) for r in stocks.symbol_histories(df).collect()}
    for sym in {s for s, _, _ in parsed}:
        mine = [(d, p) for s, d, p in parsed if s == sym]
        order = sorted(mine, key=lambda q: (q[0] is not None, q[0] or dt.date.min, q[1] is not None, q[1] or 0.0))
        assert hist[sym] == (len(mine), order)

    closes = {}
    for s, d, p in parsed:
        if d is not None and p is not None:
            closes.setdefault((s, d), []).append(p)
    close = {k: sum(v) / len(v) for k, v in closes.items()}
    days = sorted({d for _, d in close})
    prev_day = {d: (days[i - 1] if i else None) for i, d in enumerate(days)}
    got = {(r.symbol, r.date): (r.close, r.prev_date, r.prev_close, r.daily_return) for r in stocks.daily_returns(df).collect()}
    want = {}
    for (s, d), c in close.items():
        pd_ = prev_day[d]
        pc = close.get((s, pd_)) if pd_ else None
        want[(s, d)] = (c, pd_, pc, (c / pc - 1) if pc else None)
    assert got == want
