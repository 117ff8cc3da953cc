"""HR database analyses: hire cohorts, pay per department, managers and titles.

Every function that takes DataFrames is a composable operator; the
``*_job`` functions load a folder of Parquet tables and run them. Salary
facts are aggregated per employee before any join, so a catch-all payroll
number with a large share of the rows is absorbed by map-side partial
aggregation instead of landing in one join task.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import tables
from tablekit.operators.ordering import top_k
from tablekit.operators.skew import salted_join

COHORT_START = "1999-01-01"
COHORT_END = "2000-01-01"


def _view(df: DataFrame, stem: str) -> str:
    """Register ``df`` as a temporary view under a fresh name and return the name."""
    name = f"{stem}_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    return name


def _date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def in_date_range(column: str, lo: str | dt.date, hi: str | dt.date, inclusive: bool = True) -> Column:
    """Closed (default) or open date range on a raw column, so it pushes down to the scan."""
    c = F.col(column)
    if inclusive:
        return (c >= _date(lo)) & (c <= _date(hi))
    return (c > _date(lo)) & (c < _date(hi))


def hire_cohort(employees: DataFrame, lo=COHORT_START, hi=COHORT_END, inclusive=True) -> DataFrame:
    """Employees hired in the range; a null hire date is never in it."""
    return employees.where(in_date_range("hire_date", lo, hi, inclusive))


def cohort_count(employees: DataFrame, lo=COHORT_START, hi=COHORT_END, inclusive=True) -> DataFrame:
    """Number of employees hired in the range (one row, ``n_hired``)."""
    return hire_cohort(employees, lo, hi, inclusive).agg(F.count(F.lit(1)).alias("n_hired"))


def cohort_count_sql(spark: SparkSession, employees: DataFrame, lo=COHORT_START, hi=COHORT_END, inclusive=True) -> DataFrame:
    """The same count in SQL over a temporary view of the employees; agrees with ``cohort_count``.

    The view gets a unique name, so views a caller registered are left alone.
    """
    view = _view(employees, "employees")
    lower, upper = (">=", "<=") if inclusive else (">", "<")
    return spark.sql(
        f"SELECT count(*) AS n_hired FROM {view} "
        f"WHERE hire_date {lower} DATE '{lo}' AND hire_date {upper} DATE '{hi}'"
    )


def pay_per_employee(salaries: DataFrame) -> DataFrame:
    """Per emp_no: salary rows, rows with a salary, and their exact sum."""
    return salaries.groupBy("emp_no").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("salary").alias("n_paid"),
        F.sum(F.col("salary").cast("long")).alias("total_pay"),
    )


def cohort_department_pay(
    employees: DataFrame,
    dept_emp: DataFrame,
    departments: DataFrame,
    salaries: DataFrame,
    lo=COHORT_START,
    hi=COHORT_END,
    inclusive=True,
) -> DataFrame:
    """Mean salary per department over (membership row, salary row) pairs of cohort employees.

    Each membership row of an employee pairs with each of their salary
    rows, as a four-way join would weight them. Instead of materialising
    those pairs, salaries are summed per employee first (partial
    aggregation, no skew), then each membership row carries its
    employee's totals into the department sums. The mean is exact: an
    integer sum divided by a count.
    """
    cohort = hire_cohort(employees, lo, hi, inclusive).select("emp_no")
    members = (
        dept_emp.select("emp_no", "dept_no")
        .join(cohort, "emp_no", "left_semi")
        .join(departments.select("dept_no", "dept_name"), "dept_no")
    )
    # No semi-join with the cohort here: it would be pushed below the sums, and
    # all rows of one payroll number would be shuffled before being added up.
    pay = pay_per_employee(salaries)
    return (
        members.join(pay, "emp_no")
        .groupBy("dept_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.try_divide(F.sum("total_pay"), F.sum("n_paid")).cast("double").alias("avg_salary"),
        )
    )


def best_department(by_department: DataFrame) -> DataFrame:
    """The department with the highest mean salary; ties to the smallest name."""
    return top_k(
        by_department.where(F.col("avg_salary").isNotNull()),
        [F.col("avg_salary").desc(), F.col("dept_name").asc_nulls_last()],
        1,
    ).select("dept_name", "avg_salary")


def cohort_department_pay_sql(
    spark: SparkSession,
    employees: DataFrame,
    dept_emp: DataFrame,
    departments: DataFrame,
    salaries: DataFrame,
    lo=COHORT_START,
    hi=COHORT_END,
    inclusive=True,
) -> DataFrame:
    """The cohort pay report in SQL over temporary views, with comma joins in WHERE.

    Salaries are summed per employee in a subquery first, the same shape
    as ``cohort_department_pay``, so the two forms agree row for row.
    """
    lower, upper = (">=", "<=") if inclusive else (">", "<")
    e_view, de_view = _view(employees, "employees"), _view(dept_emp, "dept_emp")
    d_view, s_view = _view(departments, "departments"), _view(salaries, "salaries")
    return spark.sql(
        f"""
        SELECT d.dept_name, CAST(sum(p.n_rows) AS BIGINT) AS n_rows,
               CAST(try_divide(sum(p.total_pay), sum(p.n_paid)) AS DOUBLE) AS avg_salary
        FROM {e_view} e, {de_view} de, {d_view} d,
             (SELECT emp_no, count(*) AS n_rows, count(salary) AS n_paid,
                     sum(CAST(salary AS BIGINT)) AS total_pay
              FROM {s_view} GROUP BY emp_no) p
        WHERE e.hire_date {lower} DATE '{lo}' AND e.hire_date {upper} DATE '{hi}'
          AND e.emp_no = de.emp_no AND de.dept_no = d.dept_no AND e.emp_no = p.emp_no
        GROUP BY d.dept_name
        """
    )


def hires_per_year(employees: DataFrame) -> DataFrame:
    """Employees hired per calendar year; a missing hire date is its own group."""
    return employees.groupBy(F.year("hire_date").alias("hire_year")).agg(F.count(F.lit(1)).alias("n_hired"))


def current_headcount(dept_emp: DataFrame, departments: DataFrame, open_end: str = "9999-01-01") -> DataFrame:
    """Distinct employees currently in each department (membership still open), empty departments included.

    The distinct count runs as a two-level aggregation, so a department
    holding a quarter of all members is de-duplicated map-side first.
    """
    current = dept_emp.where(F.col("to_date") == _date(open_end)).select("dept_no", "emp_no")
    counts = current.groupBy("dept_no").agg(F.count_distinct("emp_no").alias("n_current"))
    return (
        departments.join(counts, "dept_no", "left")
        .select("dept_no", "dept_name", F.coalesce(F.col("n_current"), F.lit(0)).cast("long").alias("n_current"))
    )


def current_salaries(salaries: DataFrame, open_end: str = "9999-01-01") -> DataFrame:
    """Each employee's current salary: among paid rows still open, the latest start (ties: higher pay).

    Periods may overlap, so an employee can have several open rows; an
    arg-max aggregate picks one, combining map-side.
    """
    open_rows = salaries.where((F.col("to_date") == _date(open_end)) & F.col("salary").isNotNull())
    latest = open_rows.groupBy("emp_no").agg(F.max(F.struct("from_date", "salary")).alias("_m"))
    return latest.select("emp_no", F.col("_m.salary").alias("salary"))


def department_current_pay(
    dept_emp: DataFrame, departments: DataFrame, salaries: DataFrame, open_end: str = "9999-01-01"
) -> DataFrame:
    """Per department: current members that have a current salary, and that salary's mean and range."""
    members = dept_emp.where(F.col("to_date") == _date(open_end)).select("emp_no", "dept_no").distinct()
    paid = members.join(current_salaries(salaries, open_end), "emp_no").join(departments, "dept_no")
    return paid.groupBy("dept_name").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.avg("salary").cast("double").alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


def salary_growth(salaries: DataFrame) -> DataFrame:
    """Per employee with a paid row: the first and the latest salary and their ratio.

    First is the earliest start (ties: the lower salary), latest the latest
    start (ties: the higher salary); growth is latest / first (null when
    first is 0). Both ends are arg-min/arg-max aggregates, combined
    map-side, so a payroll number with many rows is reduced in every task.
    """
    paid = salaries.where(F.col("salary").isNotNull())
    ends = paid.groupBy("emp_no").agg(
        F.min(F.struct("from_date", "salary")).alias("_first"),
        F.max(F.struct("from_date", "salary")).alias("_last"),
    )
    return ends.select(
        "emp_no",
        F.col("_first.salary").alias("first_salary"),
        F.col("_last.salary").alias("last_salary"),
        F.try_divide(F.col("_last.salary").cast("double"), F.col("_first.salary").cast("double")).alias("growth"),
    )


def max_salary_per_employee(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Employees that have salary rows, with their highest salary (null if all null)."""
    best = salaries.groupBy("emp_no").agg(F.max("salary").alias("max_salary"))
    return employees.join(best, "emp_no").select(*employees.columns, "max_salary")


def never_managers(employees: DataFrame, dept_manager: DataFrame) -> DataFrame:
    """Employees whose number appears in no manager row (anti join)."""
    return employees.join(dept_manager.select("emp_no"), "emp_no", "left_anti")


def latest_title_key() -> Column:
    """Sort key whose smallest value is the latest title row.

    Greatest to_date first (a null to_date ranks below every date), then
    greatest from_date (null lowest), then smallest title (null last).
    Dates become negated day numbers with a flag in front for nulls, so
    a plain ascending comparison of the struct gives that order.
    """
    epoch = F.lit(dt.date(1970, 1, 1))

    def newest_first(c: Column) -> list[Column]:
        return [c.isNull().cast("int"), F.coalesce(-F.datediff(c, epoch), F.lit(0))]

    return F.struct(
        *newest_first(F.col("to_date")),
        *newest_first(F.col("from_date")),
        F.col("title").isNull().cast("int"),
        F.col("title"),
    )


def latest_title_rows(titles: DataFrame) -> DataFrame:
    """Per employee, the title and to_date of the latest title row.

    An arg-min aggregate, so it combines map-side: an employee holding a
    large share of the title rows is reduced in every task before the
    shuffle instead of being sorted in one.
    """
    best = titles.groupBy("emp_no").agg(
        F.min_by(F.struct("title", "to_date"), latest_title_key()).alias("latest")
    )
    return best.select("emp_no", F.col("latest.title").alias("title"), F.col("latest.to_date").alias("to_date"))


def top_paid_with_latest_title(
    employees: DataFrame, salaries: DataFrame, titles: DataFrame, k: int = 10
) -> DataFrame:
    """The k best-paid employees that have titles, each with their latest title row.

    Titles are narrowed to the k winners with a broadcast of at most k
    keys (no shuffle of the titles), then reduced per employee by an
    arg-min aggregate.
    """
    best = salaries.groupBy("emp_no").agg(F.max("salary").alias("max_salary"))
    titled = titles.select("emp_no")
    candidates = (
        employees.select("emp_no")
        .join(best, "emp_no")
        .join(titled, "emp_no", "left_semi")
    )
    winners = top_k(
        candidates, [F.col("max_salary").desc_nulls_last(), F.col("emp_no").asc()], k
    )
    winner_titles = titles.join(F.broadcast(winners.select("emp_no")), "emp_no", "left_semi")
    latest = latest_title_rows(winner_titles)
    return latest.join(F.broadcast(winners), "emp_no").select(
        "emp_no", "title", "to_date", "max_salary"
    )


def membership_with_names(employees: DataFrame, dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Each membership row with the employee's name and hire date and the department name."""
    return (
        dept_emp.join(employees, "emp_no")
        .join(departments, "dept_no")
        .select(
            "emp_no", "first_name", "last_name", "hire_date",
            "dept_no", "dept_name", "from_date", "to_date",
        )
    )


def salary_rows_with_employee(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Each salary row with its employee; heavy payroll numbers are salted across tasks."""
    joined = salted_join(salaries, employees, ["emp_no"], "inner")
    return joined.select(
        "emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date",
        "salary", "from_date", "to_date",
    )


# ---------------------------------------------------------------- jobs


def _t(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return tables.load(spark, sf_dir, name)


def hires_cohort_count_job(spark: SparkSession, sf_dir: str, lo=COHORT_START, hi=COHORT_END, inclusive=True) -> DataFrame:
    """Employees hired in the cohort range, counted."""
    return cohort_count(_t(spark, sf_dir, "employees"), lo, hi, inclusive)


def cohort_department_avg_salary_job(spark: SparkSession, sf_dir: str, lo=COHORT_START, hi=COHORT_END, inclusive=True) -> DataFrame:
    """Mean salary per department for the hire cohort."""
    return cohort_department_pay(
        _t(spark, sf_dir, "employees"),
        _t(spark, sf_dir, "dept_emp"),
        _t(spark, sf_dir, "departments"),
        _t(spark, sf_dir, "salaries"),
        lo, hi, inclusive,
    )


def cohort_best_department_job(spark: SparkSession, sf_dir: str, lo=COHORT_START, hi=COHORT_END, inclusive=True) -> DataFrame:
    """The best-paying department for the hire cohort."""
    return best_department(cohort_department_avg_salary_job(spark, sf_dir, lo, hi, inclusive))


def hires_cohort_count_sql_job(spark: SparkSession, sf_dir: str, lo=COHORT_START, hi=COHORT_END, inclusive=True) -> DataFrame:
    """The cohort count in SQL."""
    return cohort_count_sql(spark, _t(spark, sf_dir, "employees"), lo, hi, inclusive)


def cohort_department_avg_salary_sql_job(spark: SparkSession, sf_dir: str, lo=COHORT_START, hi=COHORT_END, inclusive=True) -> DataFrame:
    """The cohort pay report in SQL."""
    return cohort_department_pay_sql(
        spark,
        _t(spark, sf_dir, "employees"),
        _t(spark, sf_dir, "dept_emp"),
        _t(spark, sf_dir, "departments"),
        _t(spark, sf_dir, "salaries"),
        lo, hi, inclusive,
    )


def hires_per_year_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Employees hired per calendar year."""
    return hires_per_year(_t(spark, sf_dir, "employees"))


def current_headcount_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current distinct members per department."""
    return current_headcount(_t(spark, sf_dir, "dept_emp"), _t(spark, sf_dir, "departments"))


def department_current_pay_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current salary statistics per department."""
    return department_current_pay(
        _t(spark, sf_dir, "dept_emp"), _t(spark, sf_dir, "departments"), _t(spark, sf_dir, "salaries")
    )


def salary_growth_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First and latest salary per employee and their ratio."""
    return salary_growth(_t(spark, sf_dir, "salaries"))


def employee_max_salary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each employee with salary rows and their highest salary."""
    return max_salary_per_employee(_t(spark, sf_dir, "employees"), _t(spark, sf_dir, "salaries"))


def employees_never_managers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Employees who were never department managers."""
    return never_managers(_t(spark, sf_dir, "employees"), _t(spark, sf_dir, "dept_manager"))


def top_paid_latest_title_job(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The k best-paid employees with their latest title."""
    return top_paid_with_latest_title(
        _t(spark, sf_dir, "employees"), _t(spark, sf_dir, "salaries"), _t(spark, sf_dir, "titles"), k
    )


def employee_department_names_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Membership rows with employee and department names."""
    return membership_with_names(
        _t(spark, sf_dir, "employees"), _t(spark, sf_dir, "dept_emp"), _t(spark, sf_dir, "departments")
    )


def employee_salary_rows_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Salary rows joined to their employees."""
    return salary_rows_with_employee(_t(spark, sf_dir, "employees"), _t(spark, sf_dir, "salaries"))


# ------------------------------------------------- reference SQL (DuckDB)

HIRES_COHORT_COUNT_SQL = """
SELECT count(*) AS n_hired FROM employees
WHERE hire_date BETWEEN DATE '1999-01-01' AND DATE '2000-01-01'
"""

COHORT_DEPARTMENT_AVG_SALARY_SQL = """
SELECT d.dept_name, count(*) AS n_rows, avg(s.salary)::DOUBLE AS avg_salary
FROM employees e, dept_emp de, departments d, salaries s
WHERE e.hire_date BETWEEN DATE '1999-01-01' AND DATE '2000-01-01'
  AND e.emp_no = de.emp_no AND de.dept_no = d.dept_no AND e.emp_no = s.emp_no
GROUP BY d.dept_name
"""

COHORT_BEST_DEPARTMENT_SQL = """
SELECT dept_name, avg_salary FROM (
  SELECT d.dept_name, avg(s.salary)::DOUBLE AS avg_salary
  FROM employees e, dept_emp de, departments d, salaries s
  WHERE e.hire_date BETWEEN DATE '1999-01-01' AND DATE '2000-01-01'
    AND e.emp_no = de.emp_no AND de.dept_no = d.dept_no AND e.emp_no = s.emp_no
  GROUP BY d.dept_name)
WHERE avg_salary IS NOT NULL
ORDER BY avg_salary DESC, dept_name ASC
LIMIT 1
"""

EMPLOYEE_MAX_SALARY_SQL = """
SELECT e.*, m.max_salary
FROM employees e JOIN (SELECT emp_no, max(salary) AS max_salary FROM salaries GROUP BY emp_no) m
  ON e.emp_no = m.emp_no
"""

EMPLOYEES_NEVER_MANAGERS_SQL = """
SELECT * FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM dept_manager m WHERE m.emp_no = e.emp_no)
"""

TOP_PAID_LATEST_TITLE_SQL = """
WITH best AS (
  SELECT e.emp_no, max(s.salary) AS max_salary
  FROM employees e JOIN salaries s ON e.emp_no = s.emp_no
  WHERE e.emp_no IN (SELECT emp_no FROM titles)
  GROUP BY e.emp_no
  ORDER BY max_salary DESC NULLS LAST, e.emp_no ASC
  LIMIT 10),
ranked AS (
  SELECT t.emp_no, t.title, t.to_date,
         row_number() OVER (PARTITION BY t.emp_no
           ORDER BY t.to_date DESC NULLS LAST, t.from_date DESC NULLS LAST, t.title ASC NULLS LAST) AS rn
  FROM titles t WHERE t.emp_no IN (SELECT emp_no FROM best))
SELECT r.emp_no, r.title, r.to_date, b.max_salary
FROM ranked r JOIN best b ON r.emp_no = b.emp_no
WHERE r.rn = 1
"""

EMPLOYEE_DEPARTMENT_NAMES_SQL = """
SELECT e.emp_no, e.first_name, e.last_name, e.hire_date, de.dept_no, d.dept_name,
       de.from_date, de.to_date
FROM dept_emp de JOIN employees e ON de.emp_no = e.emp_no
JOIN departments d ON de.dept_no = d.dept_no
"""

EMPLOYEE_SALARY_ROWS_SQL = """
SELECT e.emp_no, e.birth_date, e.first_name, e.last_name, e.gender, e.hire_date,
       s.salary, s.from_date, s.to_date
FROM salaries s JOIN employees e ON s.emp_no = e.emp_no
"""

EMPLOYEES_HIRED_PER_YEAR_SQL = """
SELECT year(hire_date) AS hire_year, count(*) AS n_hired FROM employees GROUP BY 1
"""

DEPARTMENT_CURRENT_HEADCOUNT_SQL = """
SELECT d.dept_no, d.dept_name, coalesce(c.n, 0) AS n_current
FROM departments d LEFT JOIN (
  SELECT dept_no, count(DISTINCT emp_no) AS n FROM dept_emp
  WHERE to_date = DATE '9999-01-01' GROUP BY dept_no) c ON d.dept_no = c.dept_no
"""

DEPARTMENT_CURRENT_PAY_SQL = """
WITH m AS (SELECT DISTINCT emp_no, dept_no FROM dept_emp WHERE to_date = DATE '9999-01-01'),
s AS (SELECT emp_no, salary FROM (
        SELECT emp_no, salary, row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, salary DESC) AS rn
        FROM salaries WHERE to_date = DATE '9999-01-01' AND salary IS NOT NULL) WHERE rn = 1)
SELECT d.dept_name, count(*) AS n_employees, avg(s.salary) AS avg_salary,
       min(s.salary) AS min_salary, max(s.salary) AS max_salary
FROM m JOIN s ON m.emp_no = s.emp_no JOIN departments d ON m.dept_no = d.dept_no
GROUP BY d.dept_name
"""

EMPLOYEE_SALARY_GROWTH_SQL = """
WITH ranked AS (
  SELECT emp_no, salary,
         row_number() OVER (PARTITION BY emp_no ORDER BY from_date ASC, salary ASC) AS first_rn,
         row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, salary DESC) AS last_rn
  FROM salaries WHERE salary IS NOT NULL)
SELECT emp_no, max(CASE WHEN first_rn = 1 THEN salary END) AS first_salary,
       max(CASE WHEN last_rn = 1 THEN salary END) AS last_salary,
       CASE WHEN max(CASE WHEN first_rn = 1 THEN salary END) <> 0
            THEN max(CASE WHEN last_rn = 1 THEN salary END)::DOUBLE / max(CASE WHEN first_rn = 1 THEN salary END) END AS growth
FROM ranked GROUP BY emp_no
"""
