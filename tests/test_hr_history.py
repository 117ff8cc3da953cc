"""Timelines, stored versions and retention of employees against plain computations, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import uuid
from datetime import date, timedelta

import pytest

from tablekit.plans import hr_history
from tests.oracle import duck, duck_rows, same_multiset, spark_rows


@pytest.mark.parametrize("large_share", [0.001, 1.0])  # all employees are large, or none
def test_history_matches_a_look_at_every_day(spark, large_share):
    draw = random.Random(5)
    start = date(2000, 12, 1)
    day = lambda: start + timedelta(draw.randrange(90))
    values = {"dept_no": ["d1", "d2", "é", None], "title": ["A", "a"], "salary": [1, 2, 3]}
    kinds = {"dept_no": "string", "title": "string", "salary": "int"}
    rows = {name: [(draw.choice([1, 2, 3, None]), draw.choice(own), day(), draw.choice([day(), None, date(9999, 1, 1)])) for _ in range(25)] * 2 for name, own in values.items()}
    frames = [spark.createDataFrame(rows[name], f"emp_no long, {name} {kinds[name]}, from_date date, to_date date") for name in values]
    got = spark_rows(hr_history.employee_history(*frames, large_share))
    want = []
    for employee in (1, 2, 3):
        last = None
        for k in range(92):  # after the last of these days nothing changes until the open end
            at = start + timedelta(k)
            covers = lambda own: [(f, v) for e, v, f, t in own if e == employee and v is not None and t and f <= at < t]
            state = tuple(max(covers(rows[name]), default=(None, None))[1] for name in values)
            if state != last and state != (None, None, None):
                want.append([employee, at, None, *state])
            if state != (None, None, None):
                want[-1][2] = at + timedelta(1) if k < 91 else date(9999, 1, 1)
            last = state
    assert sorted(map(str, got)) == sorted(str(tuple(r)) for r in want)
    assert hr_history.employee_history(*(f.limit(0) for f in frames)).count() == 0


def test_versions_give_back_every_delivery(spark):
    schema = "emp_no long, name string"
    lists = {
        "2005-01-01": [(1, "a"), (2, None), (3, "c"), (3, "c"), (None, None)], "2005-02-01": [(1, "b"), (2, None)],
        "2005-03-01": [(1, "a"), (3, "c")], "2005-04-01": [], "2005-05-01": [(1, "a")],
    }
    database, name = f"versions_{uuid.uuid4().hex[:8]}", "staff"
    stored = lambda: sorted(map(str, spark.table(f"{database}.{name}").select("emp_no", "name", "valid_from", "valid_to").collect()))
    try:
        for day, rows in lists.items():
            for again in range(2):
                hr_history.apply_delivery(spark, spark.createDataFrame(rows, schema), day, database, name)
                assert not again or stored() == before
                before = stored()
        table = spark.table(f"{database}.{name}")
        for day, rows in lists.items():
            then = table.where(f"valid_from <= '{day}' AND (valid_to IS NULL OR valid_to > '{day}')").select("emp_no", "name").collect()
            assert sorted(map(str, map(tuple, then))) == sorted(map(str, set(rows)))
        assert table.count() == 8
        # A corrected list of the last day withdraws what the first one brought.
        hr_history.apply_delivery(spark, spark.createDataFrame([(4, "d")], schema), "2005-05-01", database, name)
        assert table.sparkSession.table(f"{database}.{name}").count() == 8
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_retention_matches_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    same, difference = same_multiset(spark_rows(hr_history.hire_cohort_retention_job(spark, base)), duck_rows(duck(base), hr_history.HIRE_COHORT_RETENTION_SQL))
    assert same, difference


def test_history_moves_each_period_at_most_twice(spark):
    """Once to meet its equals and once to its employee."""
    frames = [spark.createDataFrame([], f"emp_no long, {c}, from_date date, to_date date") for c in ("dept_no string", "title string", "salary int")]
    plan = hr_history.employee_history(*frames)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 4 and "Join" not in plan


def test_history_moves_periods_once_if_no_employee_is_large(spark):
    rows = [(employee, date(2000, 1, 1), date(2001, 1, 1)) for employee in range(2000)]
    frames = [spark.createDataFrame(rows, "emp_no long, from_date date, to_date date").selectExpr("*", c) for c in ("'d1' AS dept_no", "'A' AS title", "1 AS salary")]
    history = hr_history.employee_history(*frames)
    assert history._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert history.count() == 2000


def test_retention_keeps_one_row_per_employee_for_many_years(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    got = hr_history.hire_cohort_retention_job(spark, base, last_year=2100)
    same, difference = same_multiset(spark_rows(got), duck_rows(duck(base), hr_history.HIRE_COHORT_RETENTION_SQL.replace("2004", "2100")))
    assert same, difference
    assert not re.search(r"Aggregate \[emp_no#\w+, hire_year#\w+, years#", got._jdf.queryExecution().optimizedPlan().toString())
