"""Loading the HR tables into the warehouse cleaned, with every row accounted for.

Repeated rows are stored once. Rows that refer to an employee or a department
that doesn't exist are set aside in a table of their own, which names the
columns at fault.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import tables
from tablekit.sources import warehouse

#: Which table a reference column points to.
REFERENCES = {"emp_no": "employees", "dept_no": "departments"}
CLEAN_DATABASE = "hr_clean"


def judged_rows(rows: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """Each distinct row of ``rows`` in the struct ``row``, with ``copies`` and ``broken``, the reference columns at fault.

    ``keys`` has a DataFrame of the known values, none twice, for each column
    to check. A null reference is at fault.
    """
    columns = rows.columns
    out = rows.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.count(F.lit(1)).alias("copies#"))
    checked = [c for c in keys if c in columns]
    for column in checked:
        known = keys[column].select(F.col(column).alias(f"{column}#"))
        out = out.join(known, F.col(f"`{column}`") == F.col(f"`{column}#`"), "left")
    broken = F.array_compact(F.array(F.lit(None).cast("string"), *[F.when(F.col(f"`{c}#`").isNull(), F.lit(c)) for c in checked]))
    return out.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col("`copies#`").alias("copies"), broken.alias("broken"))


def clean_load(spark: SparkSession, sources: dict[str, DataFrame], database: str = CLEAN_DATABASE) -> DataFrame:
    """Store the tables in ``sources`` cleaned in a warehouse database; returns one row of counts per table.

    Kept rows go to a table of the same name and rejected ones to
    ``<name>_rejected``, with the column ``broken_columns``. Another run
    replaces both, so a run that was stopped can simply be repeated.
    """
    warehouse.create_database(spark, database)
    keys = {c: sources[t].select(c).where(F.col(c).isNotNull()).distinct() for c, t in REFERENCES.items() if t in sources}
    reports = []
    for name, rows in sources.items():
        judged = judged_rows(rows, keys).checkpoint()
        warehouse.save_table(judged.where("size(broken) = 0").select("row.*"), database, name)
        warehouse.save_table(judged.where("size(broken) > 0").select("row.*", F.col("broken").alias("broken_columns")), database, f"{name}_rejected")
        reports.append(
            judged.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"), F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("rows_repeated"),
                F.count_if(F.size("broken") > 0).alias("rows_rejected"), F.count_if(F.size("broken") == 0).alias("rows_kept"),
            ).select(F.lit(name.lower()).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, reports)


def clean_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean and store the six HR tables of a folder of tables."""
    return clean_load(spark, {name: tables.load(spark, base_dir, name) for name in tables.HR_TABLES})


HR_CLEAN_LOAD_SQL = """
SELECT *, rows_read - rows_repeated - rows_rejected AS rows_kept FROM (
SELECT 'employees' AS table_name, (SELECT count(*) FROM employees) AS rows_read,
       (SELECT count(*) FROM employees) - count(*) AS rows_repeated, count(*) FILTER (emp_no IS NULL OR emp_no NOT IN (SELECT emp_no FROM employees WHERE emp_no IS NOT NULL)) AS rows_rejected
FROM (SELECT DISTINCT * FROM employees)
UNION ALL
SELECT 'departments' AS table_name, (SELECT count(*) FROM departments) AS rows_read,
       (SELECT count(*) FROM departments) - count(*) AS rows_repeated, count(*) FILTER (dept_no IS NULL OR dept_no NOT IN (SELECT dept_no FROM departments WHERE dept_no IS NOT NULL)) AS rows_rejected
FROM (SELECT DISTINCT * FROM departments)
UNION ALL
SELECT 'dept_emp' AS table_name, (SELECT count(*) FROM dept_emp) AS rows_read,
       (SELECT count(*) FROM dept_emp) - count(*) AS rows_repeated, count(*) FILTER (emp_no IS NULL OR emp_no NOT IN (SELECT emp_no FROM employees WHERE emp_no IS NOT NULL) OR dept_no IS NULL OR dept_no NOT IN (SELECT dept_no FROM departments WHERE dept_no IS NOT NULL)) AS rows_rejected
FROM (SELECT DISTINCT * FROM dept_emp)
UNION ALL
SELECT 'dept_manager' AS table_name, (SELECT count(*) FROM dept_manager) AS rows_read,
       (SELECT count(*) FROM dept_manager) - count(*) AS rows_repeated, count(*) FILTER (emp_no IS NULL OR emp_no NOT IN (SELECT emp_no FROM employees WHERE emp_no IS NOT NULL) OR dept_no IS NULL OR dept_no NOT IN (SELECT dept_no FROM departments WHERE dept_no IS NOT NULL)) AS rows_rejected
FROM (SELECT DISTINCT * FROM dept_manager)
UNION ALL
SELECT 'titles' AS table_name, (SELECT count(*) FROM titles) AS rows_read,
       (SELECT count(*) FROM titles) - count(*) AS rows_repeated, count(*) FILTER (emp_no IS NULL OR emp_no NOT IN (SELECT emp_no FROM employees WHERE emp_no IS NOT NULL)) AS rows_rejected
FROM (SELECT DISTINCT * FROM titles)
UNION ALL
SELECT 'salaries' AS table_name, (SELECT count(*) FROM salaries) AS rows_read,
       (SELECT count(*) FROM salaries) - count(*) AS rows_repeated, count(*) FILTER (emp_no IS NULL OR emp_no NOT IN (SELECT emp_no FROM employees WHERE emp_no IS NOT NULL)) AS rows_rejected
FROM (SELECT DISTINCT * FROM salaries)
)
"""
