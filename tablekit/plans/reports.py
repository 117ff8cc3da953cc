"""Reports that combine tables or follow records over time: titles, anniversaries, salary periods, falls, shared guitars."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit import tables
from tablekit.operators.skew import heavy_keys, salted_join
from tablekit.session import fresh_folder
from tablekit.sources import files

OPEN_END = dt.date(9999, 1, 1)
MOVIE_RULES = {
    "gross_order": "Worldwide_Gross >= US_Gross",
    "release_filled": "Release_Date <> ''",
    "budget_known": "Production_Budget IS NOT NULL",
}


def append_by_position(first: DataFrame, second: DataFrame) -> DataFrame:
    """All rows of both, repeats kept; columns meet by position and keep the names of ``first``."""
    if len(first.columns) != len(second.columns):
        raise ValueError(f"{len(first.columns)} and {len(second.columns)} columns")
    return first.union(second)


def good_drama_flag(movies: DataFrame) -> DataFrame:
    """Title and good_movie: a drama rated above 7; null where that depends on a missing value."""
    return movies.select("Title", ((F.col("Major_Genre") == "Drama") & (F.col("IMDB_Rating") > 7.0)).alias("good_movie"))


def split_by_flag(spark: SparkSession, flagged: DataFrame, flag: str) -> dict[str, DataFrame]:
    """Store ``flagged``, then its rows with a true, a false and a null flag as three tables of their own."""
    root = fresh_folder(spark, "split-by-flag")
    files.write_parquet(flagged, f"{root}/all")
    stored = spark.read.parquet(f"{root}/all")
    parts = {"true": stored.where(F.col(flag)), "false": stored.where(~F.col(flag)), "unknown": stored.where(F.col(flag).isNull())}
    for name, rows in parts.items():
        files.write_parquet(rows, f"{root}/{name}")
    return {name: spark.read.schema(stored.schema).parquet(f"{root}/{name}") for name in parts}


def department_title_mix(dept_emp: DataFrame, departments: DataFrame, titles: DataFrame) -> DataFrame:
    """People per department and current title; titles that differ in case or spacing are one.

    A title is spelled as in most rows of the whole table, ties to the smallest.
    """
    same = F.lower(F.trim(F.regexp_replace("title", r"\s+", " ")))
    spellings = titles.groupBy(same.alias("same"), "title").count()
    spelled = spellings.groupBy("same").agg(F.min(F.struct(-F.col("count"), "title"))["title"].alias("title"))
    members = dept_emp.where(F.col("to_date") == OPEN_END).select("emp_no", "dept_no").distinct()
    held = titles.where(F.col("to_date") == OPEN_END).select("emp_no", same.alias("same")).distinct()
    counts = members.join(held, "emp_no").groupBy("dept_no", "same").agg(F.count("*").alias("employees"))
    named = counts.join(spelled, counts["same"].eqNullSafe(spelled["same"])).join(departments, "dept_no")
    return named.select("dept_no", "dept_name", "title", "employees")


def department_yearly_payroll(salaries: DataFrame, dept_emp: DataFrame, departments: DataFrame, last_year: int = 2005) -> DataFrame:
    """People paid and payroll per department and calendar year, up to ``last_year``.

    Each salary counts for the days it shares with each membership of its
    employee, a 365th of it per day; a period ends the day before its to_date.
    Repeated rows count once and a null salary costs nothing. Days are summed
    per employee before they meet in a department.
    """
    pay = salaries.distinct().select("emp_no", "salary", F.col("from_date").alias("paid_from"), F.col("to_date").alias("paid_to"))
    members = dept_emp.where("dept_no IS NOT NULL").distinct()
    shared = salted_join(pay, members, ["emp_no"]).select(
        "emp_no", "dept_no", "salary", F.greatest("paid_from", "from_date").alias("first"),
        F.least("paid_to", "to_date", F.lit(dt.date(last_year + 1, 1, 1))).alias("end"),
    ).where("first < end")
    yearly = shared.withColumn("year", F.explode(F.sequence(F.year("first"), F.year(F.date_sub("end", 1)))))
    days = F.datediff(F.least("end", F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))), F.greatest("first", F.make_date("year", F.lit(1), F.lit(1))))
    per_person = yearly.groupBy("dept_no", "year", "emp_no").agg(F.sum((F.col("salary").cast("long") * days).cast("decimal(20,0)")).alias("paid"))
    totals = per_person.groupBy("dept_no", "year").agg(F.count("*").alias("employees"), F.coalesce(F.sum("paid").cast("double"), F.lit(0.0)).alias("paid"))
    return totals.join(departments, "dept_no").select("dept_no", "dept_name", "year", "employees", (F.col("paid") / 365).alias("payroll"))


def inferred_columns(loaded: dict[str, DataFrame]) -> DataFrame:
    """source, column_name, kind and filled of each column with a value, over tables that were loaded without a schema.

    ``kind`` is whole, decimal or text, by the type that was inferred; a value
    is filled if it is neither null nor empty text.
    """
    reports = []
    for source, rows in loaded.items():
        if not rows.columns:
            continue
        kinds = {}
        for field in rows.schema.fields:
            whole = isinstance(field.dataType, T.IntegralType) or (isinstance(field.dataType, T.DecimalType) and field.dataType.scale == 0)
            kinds[field.name] = "whole" if whole else "decimal" if isinstance(field.dataType, T.NumericType) else "text"
        filled = rows.agg(*[F.count(F.when(F.col(f"`{c}`").cast("string") != "", 1)).alias(f"n{k}") for k, c in enumerate(rows.columns)])
        entries = [F.struct(F.lit(source).alias("source"), F.lit(c).alias("column_name"), F.lit(kinds[c]).alias("kind"), F.col(f"n{k}").alias("filled")) for k, c in enumerate(rows.columns)]
        reports.append(filled.select(F.inline(F.array(*entries))).where("filled > 0"))
    return reduce(DataFrame.unionByName, reports)


def check_rules(rows: DataFrame, rules: dict[str, str], path: str) -> DataFrame:
    """rule, passed, failed and undecided: for how many of ``rows`` each condition is true, false and null.

    ``rules`` maps names to conditions in SQL. Rows that fail any are written
    to ``path`` as Parquet, with the names in the column ``failed_rules``. A
    condition that can't be read, or is no condition, fails before that.
    """
    if not rules:
        return rows.sparkSession.createDataFrame([], "rule string, passed long, failed long, undecided long")
    conditions = {name: F.expr(text) for name, text in rules.items()}
    judged = rows.select(*[c.alias(f"c{k}") for k, c in enumerate(conditions.values())])
    for name, field in zip(rules, judged.schema.fields):
        if not isinstance(field.dataType, (T.BooleanType, T.NullType)):
            raise ValueError(f"rule {name!r} is no condition")
    failed = F.filter(F.array(*[F.when(~c, F.lit(name)) for name, c in conditions.items()]), lambda name: name.isNotNull())
    files.write_parquet(rows.withColumn("failed_rules", failed).where(F.size("failed_rules") > 0), path)

    verdicts = {"passed": lambda c: c, "failed": lambda c: ~c, "undecided": lambda c: c.isNull()}
    counts = judged.agg(*[F.count_if(v(F.col(f"c{k}"))).alias(f"{n}{k}") for k in range(len(rules)) for n, v in verdicts.items()])
    return counts.select(F.inline(F.array(*[F.struct(F.lit(name).alias("rule"), *[F.col(f"{n}{k}").alias(n) for n in verdicts]) for k, name in enumerate(rules)])))


def employee_anniversaries(employees: DataFrame, dept_emp: DataFrame, as_of: str | dt.date = "2025-01-01", days: int = 30) -> DataFrame:
    """Current employees whose hiring anniversary is from ``as_of`` (or ``today``) to that many days later."""
    if not 0 <= days <= 364:
        raise ValueError("days must be from 0 to 364")
    start = dt.date.today() if as_of == "today" else as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    current = dept_emp.where(F.col("to_date") == OPEN_END).select("emp_no")
    years = F.lit(start.year) - F.year("hire_date")
    due = employees.join(current, "emp_no", "left_semi").withColumn("years", F.explode(F.array(years, years + 1)))
    return (
        due.withColumn("anniversary", F.add_months("hire_date", F.col("years") * 12))
        .where(F.col("anniversary").between(start, start + dt.timedelta(days=days)) & (F.col("years") >= 1))
        .select("emp_no", "first_name", "last_name", "hire_date", "anniversary", "years")
    )


def _overlapping(reached: Column, following: Column) -> Column:
    """Whether a period begins before what earlier ones reach, or ends after the following one begins."""
    return F.coalesce(reached > F.col("from_date"), F.lit(False)) | F.coalesce(following < F.col("to_date"), F.lit(False))


def _overlaps_by_employee(periods: DataFrame) -> DataFrame:
    """``salary_period_overlaps`` with all periods of an employee in one task, which are moved only once."""
    keys = [F.col("from_date"), F.col("to_date"), F.col("salary")]
    forward = Window.partitionBy("emp_no").orderBy(*[k.asc_nulls_first() for k in keys])
    backward = Window.partitionBy("emp_no").orderBy(*[k.desc_nulls_last() for k in keys])
    once = periods.withColumn("repeated", F.row_number().over(forward) > F.rank().over(forward)).where("NOT repeated")
    marked = once.withColumns({"reached": F.max("to_date").over(forward.rowsBetween(Window.unboundedPreceding, -1)), "next": F.lead("from_date").over(forward)})
    run_end = F.greatest("reached", "to_date")
    gap = F.col("next") > run_end
    # Runs end and start later and later, so the least of those from here on are those of this run.
    from_here = backward.rowsBetween(Window.unboundedPreceding, 0)
    runs = marked.withColumns({"run_end": F.min(F.when(gap, run_end)).over(from_here), "next_run": F.min(F.when(gap, F.col("next"))).over(from_here)})
    gap_days = F.when(F.col("run_end") == F.col("to_date"), F.datediff("next_run", "run_end"))
    return runs.select("emp_no", "salary", "from_date", "to_date", _overlapping(F.col("reached"), F.col("next")).alias("overlaps"), gap_days.alias("gap_days"))


def _overlaps_by_month(periods: DataFrame) -> DataFrame:
    """``salary_period_overlaps`` with each employee's time line cut into months.

    What earlier months reach and where the next one starts is carried over, so
    an employee with a large share of all rows is spread over many tasks.
    """
    periods = periods.distinct().withColumn("month", F.trunc("from_date", "month"))
    months = periods.groupBy("emp_no", "month").agg(F.max("to_date").alias("reaches"), F.min("from_date").alias("starts"))
    by_month = Window.partitionBy("emp_no").orderBy("month")  # one row a month
    carried = months.select(
        "emp_no", "month", F.max("reaches").over(by_month.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"), F.lead("starts").over(by_month).alias("starts_next")
    )
    order = Window.partitionBy("emp_no", "month").orderBy("from_date", "to_date", F.col("salary").asc_nulls_first())
    reached = F.greatest("carried", F.max("to_date").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    marked = periods.join(carried, ["emp_no", "month"]).select(
        "emp_no", "salary", "from_date", "to_date", reached.alias("reached"), F.coalesce(F.lead("from_date").over(order), "starts_next").alias("next")
    )
    run_end = F.greatest("reached", "to_date")
    gaps = marked.where(F.col("next") > run_end).select("emp_no", run_end.alias("to_date"), F.datediff("next", run_end).alias("gap_days"))
    return marked.join(gaps, ["emp_no", "to_date"], "left").select(
        "emp_no", "salary", "from_date", "to_date", _overlapping(F.col("reached"), F.col("next")).alias("overlaps"), "gap_days"
    )


def salary_period_overlaps(salaries: DataFrame, large_share: float = 0.001) -> DataFrame:
    """Distinct salary periods that overlap another one of their employee, or after which there is a gap.

    Periods in order of their start form runs without a gap; only the last day
    of a run is followed by one. An employee with at least ``large_share`` of
    all rows is dealt with in several tasks, any other in one.
    """
    periods = salaries.where("to_date > from_date AND emp_no IS NOT NULL")
    large = [r.emp_no for r in heavy_keys(salaries, ["emp_no"], large_share).collect()]
    found = _overlaps_by_employee(periods.where(~F.col("emp_no").isin(large)))
    if large:
        found = found.unionByName(_overlaps_by_month(periods.where(F.col("emp_no").isin(large))))
    return found.where("overlaps OR gap_days IS NOT NULL")


def largest_fall(stocks: DataFrame) -> DataFrame:
    """Per symbol the largest fall from a price to a later one, and its two dates; 0 if it never falls."""
    day = F.try_to_date("date", tables.STOCK_DATE_PATTERN)
    daily = stocks.select("symbol", day.alias("day"), "price").where("day IS NOT NULL AND price > 0").groupBy("symbol", "day").agg(F.min("price").alias("price"))
    so_far = Window.partitionBy("symbol").orderBy("day")
    # The highest price so far, on its earliest date.
    high = F.min(F.struct(-F.col("price"), F.col("day"))).over(so_far)
    change = daily.withColumn("high", high).select("symbol", (F.col("price") / -F.col("high.col1") - 1).alias("largest_fall"), "day", F.col("high.day").alias("high_day"))
    worst = change.groupBy("symbol").agg(F.min(F.struct("largest_fall", "day", "high_day")).alias("worst"))
    return worst.select("symbol", "worst.largest_fall", F.col("worst.high_day").alias("high_date"), F.col("worst.day").alias("low_date"))


def guitars_played_together(players: DataFrame, guitars: DataFrame) -> DataFrame:
    """Players in common for every two guitars that someone plays both of."""
    known = guitars.select(F.col("id").alias("guitar"), "model")
    played = players.select(F.col("id").alias("player"), F.explode(F.array_distinct("guitars")).alias("guitar")).join(known, "guitar")
    sets = played.groupBy("player").agg(F.array_sort(F.collect_set(F.struct("guitar", "model"))).alias("own"))
    pairs = F.flatten(F.transform("own", lambda a, i: F.transform(F.slice("own", i + 2, F.size("own")), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    counted = sets.select(F.explode(pairs).alias("pair")).groupBy("pair").agg(F.count("*").alias("players"))
    return counted.select(
        F.col("pair.a.guitar").alias("guitar_a"), F.col("pair.b.guitar").alias("guitar_b"),
        F.col("pair.a.model").alias("model_a"), F.col("pair.b.model").alias("model_b"), "players",
    )


# ---------------------------------------------------------------- jobs


def cars_append_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The car catalog followed by a second delivery of cars."""
    return append_by_position(tables.load(spark, sf_dir, "cars"), tables.load(spark, sf_dir, "more_cars"))


def good_drama_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All movies with their flag, read from the three tables they were split into."""
    parts = split_by_flag(spark, good_drama_flag(tables.load(spark, sf_dir, "movies")), "good_movie")
    return parts["true"].union(parts["false"]).union(parts["unknown"])


def title_mix_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current titles per department."""
    return department_title_mix(*(tables.load(spark, sf_dir, t) for t in ("dept_emp", "departments", "titles")))


def yearly_payroll_job(spark: SparkSession, sf_dir: str, last_year: int = 2005) -> DataFrame:
    """Payroll of every department and year."""
    return department_yearly_payroll(*(tables.load(spark, sf_dir, t) for t in ("salaries", "dept_emp", "departments")), last_year=last_year)


def inferred_schema_report(spark: SparkSession, json_path: str, csv_path: str) -> DataFrame:
    """What columns cars in JSON lines and stocks in CSV files hold, found from all their values."""
    return inferred_columns({"cars": files.read_json(spark, json_path), "stocks": files.read_csv(spark, csv_path)})


def movie_rules_job(spark: SparkSession, sf_dir: str, rules: dict[str, str] | None = None, path: str | None = None) -> DataFrame:
    """How many movies keep to each rule; those that break one are stored in ``path``, by default a new folder."""
    return check_rules(tables.load(spark, sf_dir, "movies"), MOVIE_RULES if rules is None else rules, path or fresh_folder(spark, "movies-failing"))


def anniversaries_job(spark: SparkSession, sf_dir: str, as_of: str = "2025-01-01", days: int = 30) -> DataFrame:
    """Hiring anniversaries of the coming days."""
    return employee_anniversaries(tables.load(spark, sf_dir, "employees"), tables.load(spark, sf_dir, "dept_emp"), as_of, days)


def period_overlaps_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Salary periods that overlap or leave a gap."""
    return salary_period_overlaps(tables.load(spark, sf_dir, "salaries"))


def largest_fall_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Largest fall of every stock."""
    return largest_fall(tables.load(spark, sf_dir, "stocks"))


def played_together_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of guitars with common players."""
    return guitars_played_together(tables.load(spark, sf_dir, "guitar_players"), tables.load(spark, sf_dir, "guitars"))


# ------------------------------------------------- reference SQL (DuckDB)

CARS_APPEND_SQL = "SELECT * FROM cars UNION ALL SELECT * FROM more_cars"
GOOD_DRAMA_SQL = "SELECT Title, Major_Genre = 'Drama' AND IMDB_Rating > 7.0 AS good_movie FROM movies"
DEPARTMENT_TITLE_MIX_SQL = r"""
WITH t AS (SELECT *, lower(trim(regexp_replace(title, '\s+', ' ', 'g'))) AS same FROM titles),
s AS (SELECT same, title FROM (SELECT same, title, row_number() OVER (PARTITION BY same ORDER BY count(*) DESC, title) AS r FROM t GROUP BY same, title) WHERE r = 1)
SELECT d.dept_no, d.dept_name, s.title, count(DISTINCT e.emp_no) AS employees
FROM dept_emp e JOIN departments d ON e.dept_no = d.dept_no JOIN t ON t.emp_no = e.emp_no JOIN s ON s.same IS NOT DISTINCT FROM t.same
WHERE e.to_date = DATE '9999-01-01' AND t.to_date = DATE '9999-01-01' GROUP BY 1, 2, 3
"""
MOVIE_RULES_SQL = """
SELECT rule, count(*) FILTER (WHERE ok) AS passed, count(*) FILTER (WHERE NOT ok) AS failed, count(*) FILTER (WHERE ok IS NULL) AS undecided
FROM (SELECT 'gross_order' AS rule, Worldwide_Gross >= US_Gross AS ok FROM movies
    UNION ALL SELECT 'release_filled', Release_Date <> '' FROM movies
    UNION ALL SELECT 'budget_known', Production_Budget IS NOT NULL FROM movies) GROUP BY rule
"""
DEPARTMENT_YEARLY_PAYROLL_SQL = """
WITH p AS (SELECT e.dept_no, s.emp_no, s.salary, greatest(s.from_date, e.from_date) AS a, least(s.to_date, e.to_date) AS b
    FROM (SELECT DISTINCT * FROM salaries) s JOIN (SELECT DISTINCT * FROM dept_emp) e ON s.emp_no = e.emp_no),
y AS (SELECT dept_no, emp_no, salary, y, least(b, make_date(y + 1, 1, 1)) - greatest(a, make_date(y, 1, 1)) AS days
    FROM p, (SELECT CAST(unnest(range(1900, 2006)) AS INTEGER) AS y) WHERE a < b)
SELECT d.dept_no, d.dept_name, y AS year, count(DISTINCT emp_no) AS employees, coalesce(sum(CAST(salary AS HUGEINT) * days), 0) / 365 AS payroll
FROM y JOIN departments d ON d.dept_no = y.dept_no WHERE days > 0 GROUP BY ALL
"""
EMPLOYEE_ANNIVERSARIES_SQL = """
SELECT emp_no, first_name, last_name, hire_date, anniversary, CAST(years AS INTEGER) AS years FROM (
    SELECT *, CAST(hire_date + to_years(CAST(y - year(hire_date) AS INTEGER)) AS DATE) AS anniversary, y - year(hire_date) AS years
    FROM employees, (VALUES (2025), (2026)) v(y)
    WHERE emp_no IN (SELECT emp_no FROM dept_emp WHERE to_date = DATE '9999-01-01'))
WHERE anniversary BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND years >= 1
"""
LARGEST_FALL_SQL = """
WITH d AS (SELECT symbol, CAST(try_strptime(date, '%b %d %Y') AS DATE) AS day, min(price) AS price FROM stocks
    WHERE price > 0 AND try_strptime(date, '%b %d %Y') IS NOT NULL GROUP BY ALL),
h AS (SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY day) AS high FROM d),
w AS (SELECT *, price / high - 1 AS fall, row_number() OVER (PARTITION BY symbol ORDER BY price / high - 1, day) AS r FROM h)
SELECT w.symbol, w.fall AS largest_fall, min(d.day) AS high_date, w.day AS low_date
FROM w JOIN d ON d.symbol = w.symbol AND d.price = w.high AND d.day <= w.day WHERE w.r = 1 GROUP BY w.symbol, w.fall, w.day
"""
PLAYED_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT q.id AS player, g.id, g.model FROM (SELECT id, unnest(guitars) AS guitar FROM guitar_players) q JOIN guitars g ON g.id = q.guitar)
SELECT a.id AS guitar_a, b.id AS guitar_b, a.model AS model_a, b.model AS model_b, count(*) AS players
FROM p a JOIN p b ON a.player = b.player AND a.id < b.id GROUP BY ALL
"""
PERIOD_OVERLAPS_SQL = """
WITH s AS (SELECT row_number() OVER () AS k, * FROM (SELECT DISTINCT * FROM salaries WHERE to_date > from_date)),
o AS (SELECT s.*, EXISTS (SELECT 1 FROM s t WHERE t.emp_no = s.emp_no AND t.k <> s.k AND t.from_date < s.to_date AND t.to_date > s.from_date) AS "overlaps",
    CASE WHEN NOT EXISTS (SELECT 1 FROM s t WHERE t.emp_no = s.emp_no AND t.from_date <= s.to_date AND t.to_date > s.to_date)
    THEN (SELECT min(t.from_date) FROM s t WHERE t.emp_no = s.emp_no AND t.from_date > s.to_date) - s.to_date END AS gap_days FROM s)
SELECT emp_no, salary, from_date, to_date, "overlaps", CAST(gap_days AS INTEGER) AS gap_days FROM o WHERE "overlaps" OR gap_days IS NOT NULL
"""


def title_starting_salaries(titles: DataFrame, salaries: DataFrame) -> DataFrame:
    """What each employee earned when each of their titles began.

    A salary covers the days from ``from_date`` to before ``to_date``. Where
    none covers the title's first day, the next covered day counts; of several
    salaries the one that began last, then the highest. An employee with a
    large share of all salaries is dealt with in several tasks.
    """
    began = titles.select("emp_no", "title", "from_date").distinct()
    pay = salaries.where("salary IS NOT NULL AND from_date < to_date").select("emp_no", "salary", F.col("from_date").alias("since"), F.col("to_date").alias("until"))
    met = salted_join(pay, began, ["emp_no"]).where("until > from_date")
    day = F.greatest("since", "from_date")
    best = F.min(F.struct(day.alias("day"), (-F.unix_date("since")).alias("back"), (-F.col("salary")).alias("less"))).alias("best")
    found = met.groupBy("emp_no", "title", "from_date").agg(best).alias("f")
    same = (F.col("b.emp_no") == F.col("f.emp_no")) & (F.col("b.from_date") == F.col("f.from_date")) & F.col("b.title").eqNullSafe(F.col("f.title"))
    return began.alias("b").join(found, same, "left").select("b.emp_no", "b.title", "b.from_date", F.col("best.day").alias("salary_date"), (-F.col("best.less")).alias("salary"))


def title_starting_salaries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_starting_salaries(tables.load(spark, base_dir, "titles"), tables.load(spark, base_dir, "salaries"))


TITLE_STARTING_SALARIES_SQL = """
SELECT emp_no, title, from_date, salary_date, salary FROM (
    SELECT t.emp_no, t.title, t.from_date, greatest(s.from_date, CASE WHEN s.emp_no IS NOT NULL THEN t.from_date END) AS salary_date, s.salary,
           row_number() OVER (
               PARTITION BY t.emp_no, t.title, t.from_date
               ORDER BY greatest(s.from_date, t.from_date), s.from_date DESC, s.salary DESC
           ) AS nth
    FROM (SELECT DISTINCT emp_no, title, from_date FROM titles) t
    LEFT JOIN salaries s ON s.emp_no = t.emp_no AND s.to_date > t.from_date AND s.from_date < s.to_date AND s.salary IS NOT NULL
) WHERE nth = 1
"""
