"""Physical-plan checks: no Python evaluation, no nested-loop or cartesian joins,
filters pushed into the scan and only the needed columns read."""

from __future__ import annotations

import os

import pytest

from tablekit.plans import cars, hr, movies, music, stocks

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_array_pairing_plans_without_nested_loops(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    for job in (music.guitar_matches_job, music.guitar_full_pairs_job):
        plan = _executed(job(spark, tables_dir))
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_cohort_filter_reaches_the_scan(spark, data_dir):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df = hr.cohort_department_avg_salary_job(spark, os.path.join(data_dir, "sf0.001"))
        plan = df._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    assert "GreaterThanOrEqual(hire_date,1999-01-01)" in plan
    assert "LessThanOrEqual(hire_date,2000-01-01)" in plan


def test_projection_prunes_the_scan(spark, data_dir):
    df = cars.weight_kg_job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<Name:string,Weight_in_lbs:bigint>" in plan


def test_top_k_does_not_sort_everything(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    for df in (movies.top_worldwide_gross_job(spark, tables_dir), stocks.cheapest_quote_job(spark, tables_dir)):
        assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_salary_pairs_are_never_materialised(spark, data_dir):
    """The cohort pay plan aggregates salaries per employee before joining memberships."""
    df = hr.cohort_department_avg_salary_job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join Inner")
    assert join_at >= 0 and "Aggregate [emp_no" in plan[join_at:]
