"""HR, stock and streaming jobs on small rows built here, checked against brute force."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tablekit.operators.compare import same_rows
from tablekit.plans import hr, reports, stocks
from tablekit.streaming import ingest
from tests.oracle import duck_rows, same_multiset, spark_rows

D = dt.date


@pytest.fixture(scope="module")
def hr_rows(spark):
    # Made-up HR rows: a repeated membership row, an unknown and a null
    # department, a salary-less cohort member, null salaries, a catch-all
    # payroll number and a null hire date.
    employees = spark.createDataFrame(
        [
            (1, D(1960, 1, 1), "Ann", "Lee", "F", D(1999, 1, 1)),
            (2, D(1961, 1, 1), "Bo", None, "M", D(2000, 1, 1)),
            (3, D(1962, 1, 1), "Cy", "Ma", None, D(1999, 6, 1)),
            (4, D(1963, 1, 1), "Di", "Ng", "F", D(1998, 12, 31)),
            (5, None, "Ed", "Oh", "M", None),
            (6, D(1964, 1, 1), "Fa", "Po", "F", D(1999, 3, 3)),
        ],
        "emp_no bigint, birth_date date, first_name string, last_name string, gender string, hire_date date",
    )
    dept_emp = spark.createDataFrame(
        [
            (1, "d1", D(1999, 1, 1), D(9999, 1, 1)),
            (1, "d1", D(1999, 1, 1), D(9999, 1, 1)),
            (1, "d2", D(1999, 1, 1), D(2000, 1, 1)),
            (2, "d2", D(2000, 1, 1), D(9999, 1, 1)),
            (3, "d9", D(1999, 6, 1), D(9999, 1, 1)),
            (3, None, D(1999, 6, 1), D(9999, 1, 1)),
            (4, "d1", D(1999, 1, 1), D(9999, 1, 1)),
            (6, "d2", D(1999, 3, 3), D(9999, 1, 1)),
        ],
        "emp_no bigint, dept_no string, from_date date, to_date date",
    )
    departments = spark.createDataFrame([("d1", "One"), ("d2", "Two"), ("d3", "Three")], "dept_no string, dept_name string")
    salaries = spark.createDataFrame(
        [(1, 100, D(1999, 1, 1), D(2000, 1, 1)), (1, 100, D(1999, 1, 1), D(2000, 1, 1)), (1, None, D(2000, 1, 1), D(9999, 1, 1))]
        + [(2, 50 + i, D(2000, 1, 1), D(2000, 2, 1)) for i in range(30)]
        + [(3, 70, D(1999, 6, 1), D(9999, 1, 1)), (4, 999, D(1999, 1, 1), D(9999, 1, 1)), (77, 5, D(1999, 1, 1), D(9999, 1, 1))],
        "emp_no bigint, salary int, from_date date, to_date date",
    )
    return employees, dept_emp, departments, salaries


def test_cohort_pay_equals_pairwise_brute_force(spark, hr_rows):
    employees, dept_emp, departments, salaries = hr_rows
    got = {r.dept_name: (r.n_rows, r.avg_salary) for r in hr.cohort_department_pay(employees, dept_emp, departments, salaries).collect()}
    emps = {r.emp_no for r in employees.collect() if r.hire_date and D(1999, 1, 1) <= r.hire_date <= D(2000, 1, 1)}
    names = {r.dept_no: r.dept_name for r in departments.collect()}
    pays = defaultdict(list)
    for s in salaries.collect():
        pays[s.emp_no].append(s.salary)
    want = defaultdict(list)
    for m in dept_emp.collect():
        if m.emp_no in emps and m.dept_no in names:
            for p in pays.get(m.emp_no, []):
                want[names[m.dept_no]].append(p)
    expect = {}
    for name, ps in want.items():
        paid = [p for p in ps if p is not None]
        expect[name] = (len(ps), sum(paid) / len(paid) if paid else None)
    assert got.keys() == expect.keys()
    for k in got:
        assert got[k][0] == expect[k][0]
        assert got[k][1] == pytest.approx(expect[k][1])
    best = hr.best_department(hr.cohort_department_pay(employees, dept_emp, departments, salaries)).collect()
    assert [r.dept_name for r in best] == [max(expect, key=lambda k: (expect[k][1], [-ord(c) for c in k]))]


def test_cohort_count_sql_and_dataframe_agree(spark, hr_rows):
    employees = hr_rows[0]
    for inclusive, n in ((True, 4), (False, 2)):
        assert hr.cohort_count(employees, inclusive=inclusive).first()[0] == n
        assert hr.cohort_count_sql(spark, employees, inclusive=inclusive).first()[0] == n


def test_salary_rows_and_max_salary(spark, hr_rows):
    employees, _, _, salaries = hr_rows
    rows = hr.salary_rows_with_employee(employees, salaries)
    assert rows.count() == 35
    maxes = {r.emp_no: r.max_salary for r in hr.max_salary_per_employee(employees, salaries).collect()}
    assert maxes == {1: 100, 2: 79, 3: 70, 4: 999}


def test_latest_title_tie_breaks(spark, hr_rows):
    employees, _, _, salaries = hr_rows
    titles = spark.createDataFrame(
        [
            (1, "Engineer", D(1999, 1, 1), D(9999, 1, 1)),
            (1, "Analyst", D(1999, 1, 1), D(9999, 1, 1)),
            (1, None, D(1999, 1, 1), D(9999, 1, 1)),
            (2, "Old", D(2000, 1, 1), None),
            (2, "Staff", D(2000, 1, 1), D(2001, 1, 1)),
            (4, "Boss", D(1999, 1, 1), D(2000, 1, 1)),
            (4, "Boss", D(1999, 1, 1), D(2000, 1, 1)),
        ],
        "emp_no bigint, title string, from_date date, to_date date",
    )
    got = [tuple(r) for r in hr.top_paid_with_latest_title(employees, salaries, titles, k=2).orderBy(F.desc("max_salary")).collect()]
    assert got == [(4, "Boss", D(2000, 1, 1), 999), (1, "Analyst", D(9999, 1, 1), 100)]


def test_symbol_histories_sorted_and_complete(spark):
    rows = [("AAAAA", "Jan 03 2000", 2.0), ("AAAAA", "Jan 03 2000", 1.0), ("AAAAA", "", 5.0), ("AAAAA", None, None),
            ("AAAAA", "Feb 01 2001", 3.0), ("BBBBB", "Mar 05 2010", None), ("AAAAA", "Dec 31 1999x", 4.0)]
    df = spark.createDataFrame(rows, "symbol string, date string, price double")
    got = {r.symbol: (r.n_quotes, [tuple(q) for q in r.quotes]) for r in stocks.symbol_histories(df).collect()}
    assert got["BBBBB"] == (1, [(D(2010, 3, 5), None)])
    assert got["AAAAA"] == (6, [(None, None), (None, 4.0), (None, 5.0), (D(2000, 1, 3), 1.0), (D(2000, 1, 3), 2.0), (D(2001, 2, 1), 3.0)])


def test_cheapest_quote_ties(spark):
    df = spark.createDataFrame(
        [("BBBBB", "Jan 03 2000", 1.0), ("AAAAA", None, 1.0), ("AAAAA", "Jan 04 2000", 1.0), ("CCCCC", "x", None)],
        "symbol string, date string, price double",
    )
    assert tuple(stocks.cheapest_quote(df).first()) == ("AAAAA", "Jan 04 2000", 1.0)


def test_stream_ingest_resumes_without_loss_or_duplicates(spark, tmp_path):
    source, target, checkpoint = (str(tmp_path / p) for p in ("in", "out", "ckpt"))
    os.makedirs(source)
    header = "symbol,date,price"

    def arrive(name, lines):
        with open(os.path.join(source, name), "w") as fh:
            fh.write("\n".join([header] + lines) + "\n")

    arrive("a.csv", ["AAAAA,Jan 03 2000,1.0", "AAAAA,Jan 03 2000,1.0"])
    ingest.ingest_available(spark, source, target, checkpoint)
    ingest.ingest_available(spark, source, target, checkpoint)
    # A late quote arrives in a later file.
    arrive("b.csv", ["BBBBB,Jan 05 2000,", "AAAAA,Dec 01 1999,0.5", "CCCCC,,2.0"])
    ingest.ingest_available(spark, source, target, checkpoint)
    got = ingest.ingested(spark, target)
    want = spark.createDataFrame(
        [("AAAAA", D(2000, 1, 3), 1.0), ("AAAAA", D(2000, 1, 3), 1.0), ("BBBBB", D(2000, 1, 5), None),
         ("AAAAA", D(1999, 12, 1), 0.5), ("CCCCC", None, 2.0)],
        "symbol string, date date, price double",
    )
    assert same_rows(want, got).first()["same"]


def test_latest_title_matches_sorting_rule(spark):
    from tablekit.plans.hr import latest_title_rows

    # Made-up title histories with null dates, null titles and exact repeats.
    rows = [
        (1, "B", D(2000, 1, 1), D(2001, 1, 1)), (1, "A", D(2000, 1, 1), D(2001, 1, 1)),
        (1, "Z", D(1999, 1, 1), None),
        (2, None, D(2000, 1, 1), None), (2, "X", D(1999, 1, 1), None),
        (3, None, D(2000, 1, 1), D(2000, 6, 1)), (3, None, D(2000, 1, 1), D(2000, 6, 1)),
        (4, "Q", None, D(2001, 1, 1)), (4, "P", D(1990, 1, 1), D(2001, 1, 1)),
    ]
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


def test_daily_returns_on_built_quotes(spark):
    rows = [
        ("AAAAA", "Jan 03 2000", 10.0), ("AAAAA", "Jan 03 2000", 10.0),  # a line sent twice
        ("AAAAA", "Jan 05 2000", 11.0),                                  # no quote on Jan 04: a gap
        ("BBBBB", "Jan 04 2000", 4.0), ("BBBBB", "Jan 05 2000", 5.0),
        ("BBBBB", "Jan 03 2000", 2.0),                                   # arrives late
        ("BBBBB", "Jan 06 2000", None), ("CCCCC", "", 1.0),
    ]
    df = spark.createDataFrame(rows, "symbol string, date string, price double")
    got = {(r.symbol, r.date): (r.close, r.prev_date, r.prev_close, r.daily_return) for r in stocks.daily_returns(df).collect()}
    assert got == {
        ("AAAAA", D(2000, 1, 3)): (10.0, None, None, None),
        ("AAAAA", D(2000, 1, 5)): (11.0, D(2000, 1, 4), None, None),
        ("BBBBB", D(2000, 1, 3)): (2.0, None, None, None),
        ("BBBBB", D(2000, 1, 4)): (4.0, D(2000, 1, 3), 2.0, 1.0),
        ("BBBBB", D(2000, 1, 5)): (5.0, D(2000, 1, 4), 4.0, 0.25),
    }
    plan = stocks.daily_returns(df)._jdf.queryExecution().executedPlan().toString()
    assert "partitionBy" not in plan and "windowspecdefinition(symbol" not in plan


def test_best_department_sql_and_dataframe_forms_agree(spark, hr_rows):
    employees, dept_emp, departments, salaries = hr_rows
    by_df = hr.best_department(hr.cohort_department_pay(employees, dept_emp, departments, salaries)).collect()
    by_sql = hr.best_department(hr.cohort_department_pay_sql(spark, employees, dept_emp, departments, salaries)).collect()
    assert [tuple(r) for r in by_df] == [tuple(r) for r in by_sql]
    full_df = sorted(map(tuple, hr.cohort_department_pay(employees, dept_emp, departments, salaries).collect()))
    full_sql = sorted(map(tuple, hr.cohort_department_pay_sql(spark, employees, dept_emp, departments, salaries).collect()))
    assert full_df == full_sql


def test_open_range_forms_agree(spark, hr_rows):
    employees, dept_emp, departments, salaries = hr_rows
    by_df = sorted(map(tuple, hr.cohort_department_pay(employees, dept_emp, departments, salaries, inclusive=False).collect()))
    by_sql = sorted(map(tuple, hr.cohort_department_pay_sql(spark, employees, dept_emp, departments, salaries, inclusive=False).collect()))
    assert by_df == by_sql


def test_band_sizes_and_guitar_counts_on_built_rows(spark):
    from tablekit.plans import music

    players = spark.createDataFrame(
        [(1, "p1", [10, 10, None], 7), (2, "p2", [10, 11], None), (3, "p3", None, 99), (4, "p4", [], 7)],
        "id bigint, name string, guitars array<bigint>, band bigint",
    )
    bands = spark.createDataFrame([(7, "Seven", None, None), (8, "Eight", "X", 1990)], "id bigint, name string, hometown string, year bigint")
    guitars = spark.createDataFrame([(10, "m10", "k", "t"), (11, "m11", None, None), (12, "m12", "k", "t")], "id bigint, model string, make string, guitarType string")
    assert {(r.band_id, r.n_players) for r in music.band_sizes(players, bands).collect()} == {(7, 2), (8, 0)}
    assert {(r.guitar_id, r.n_players) for r in music.guitar_player_counts(players, guitars).collect()} == {(10, 2), (11, 1), (12, 0)}


def test_rows_that_break_a_rule_are_set_apart(spark, tmp_path):
    rows = spark.createDataFrame([(1, 5, "x"), (1, 5, "x"), (2, None, ""), (3, 1, None)], "id int, n int, text string")
    rules = {"n_over_two": "n > 2", "not_over_two": "NOT n > 2", "text_filled": "text <> ''"}
    got = {r.rule: (r.passed, r.failed, r.undecided) for r in reports.check_rules(rows, rules, f"{tmp_path}/a").collect()}
    assert got == {"n_over_two": (2, 1, 1), "not_over_two": (1, 2, 1), "text_filled": (2, 1, 1)}
    apart = sorted((r.id, r.failed_rules) for r in spark.read.parquet(f"{tmp_path}/a").collect())
    assert apart == [(1, ["not_over_two"]), (1, ["not_over_two"]), (2, ["text_filled"]), (3, ["n_over_two"])]
    for unreadable in ("n >", "missing > 1", "n + 1"):
        with pytest.raises(Exception):
            reports.check_rules(rows, {"good": "n > 2", "bad": unreadable}, f"{tmp_path}/b")
        assert not (tmp_path / "b").exists()
    assert reports.check_rules(rows, {}, f"{tmp_path}/c").count() == 0


def test_payroll_counts_shared_days_once_per_year(spark):
    day = dt.date
    pay = [(1, 365, day(2000, 12, 31), day(2001, 1, 3)), (1, 365, day(2000, 12, 31), day(2001, 1, 3)), (2, None, day(2004, 1, 1), day(9999, 1, 1))]
    salaries = spark.createDataFrame(pay, "emp_no long, salary int, from_date date, to_date date")
    held = [(1, "d1", day(2000, 1, 1), day(9999, 1, 1)), (2, "d1", day(2005, 12, 31), day(9999, 1, 1)), (2, None, day(2004, 1, 1), day(9999, 1, 1)), (2, "d9", day(2004, 1, 1), day(9999, 1, 1))]
    members = spark.createDataFrame(held, "emp_no long, dept_no string, from_date date, to_date date")
    departments = spark.createDataFrame([("d1", "One")], "dept_no string, dept_name string")
    got = sorted(tuple(r) for r in reports.department_yearly_payroll(salaries, members, departments).collect())
    assert got == [("d1", "One", 2000, 1, 1.0), ("d1", "One", 2001, 1, 2.0), ("d1", "One", 2005, 1, 0.0)]


@pytest.mark.parametrize("large_share", [1.0, 0.3, 0.001])
def test_salary_overlaps_match_sql_however_many_employees_are_large(spark, tmp_path, large_share):
    draw = random.Random(3)
    day = lambda: D(2000, 1, 1) + dt.timedelta(draw.randrange(400))
    # Made-up periods, each twice: some are empty, many overlap, touch or end on one day.
    pay = [(draw.choice([1, 1, 1, 2, 3, 4, 5]), draw.choice([None, 10, 20]), start := day(), draw.choice([start + dt.timedelta(draw.randrange(9)), D(2000, 6, 1), day()])) for _ in range(120)] * 2
    salaries = spark.createDataFrame(pay, "emp_no long, salary int, from_date date, to_date date")
    salaries.write.parquet(f"{tmp_path}/salaries.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW salaries AS SELECT * FROM read_parquet('{tmp_path}/salaries.parquet/*.parquet')")
    want = duck_rows(con, reports.PERIOD_OVERLAPS_SQL)
    same, difference = same_multiset(spark_rows(reports.salary_period_overlaps(salaries, large_share)), want)
    assert same and {gap is None for *_, gap in want} == {True, False}, difference


def test_salary_overlaps_leave_out_rows_without_employee_or_days(spark):
    pay = [(None, 1, D(2000, 1, 1), D(2001, 1, 1)), (None, 2, D(2000, 1, 1), D(2001, 1, 1)), (1, 1, D(2000, 1, 1), None), (1, 2, None, D(2001, 1, 1)), (1, 3, D(2000, 1, 1), D(2001, 1, 1))]
    salaries = spark.createDataFrame(pay, "emp_no long, salary int, from_date date, to_date date")
    for rows in (salaries, salaries.limit(0)):
        for large_share in (1.0, 0.001):
            assert reports.salary_period_overlaps(rows, large_share).count() == 0


def test_salary_overlaps_move_each_period_once(spark):
    pay = [(employee, 1, D(2000, 1, 1), D(2001, 1, 1)) for employee in range(2000)]
    found = reports.salary_period_overlaps(spark.createDataFrame(pay, "emp_no long, salary int, from_date date, to_date date"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
