"""How employees' records change over time: one timeline per employee, stored versions of staff lists, and who stayed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import tables
from tablekit.operators.skew import heavy_keys
from tablekit.sources import warehouse

HISTORY_DATABASE, VERSIONS = "hr_history", "employee_versions"
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
#: Anniversaries whose bits are held in one number.
WORD = 60
#: Later than any day.
NEVER = float("inf")


def unbroken_runs(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Runs of days on which what ``names`` hold stays the same, from periods ordered by employee, first day and value.

    Every period fills one of ``names``. Only periods that can still show are
    held: per name they end the later, the earlier they began.
    """
    nothing = (None,) * len(names)
    open_periods: list[list[tuple]] = [[] for _ in names]
    employee, at, began, shown, runs = None, 0, 0, nothing, []

    def move(day: int) -> None:
        """Nothing changes any more before ``day``."""
        nonlocal at, began, shown
        if day > at:
            now = tuple(own[-1][1] if own else None for own in open_periods)
            if now != shown:
                if shown != nothing:
                    runs.append((employee, began, at, *shown))
                began, shown = at, now
            at = day

    def pass_ends(day: float) -> None:
        """Close the periods that end up to ``day``, one end after another."""
        while (end := min((own[-1][0] for own in open_periods if own), default=NEVER)) <= day and end < NEVER:
            move(end)
            for own in open_periods:
                if own and own[-1][0] == end:
                    own.pop()

    def finished(schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*runs) if runs else [()] * len(schema)
        out = [pa.array(c, pa.int32()).cast(f.type) if pa.types.is_date(f.type) else pa.array(c, f.type) for c, f in zip(columns, schema)]
        runs.clear()
        return pa.RecordBatch.from_arrays(out, schema=schema)

    schema = None
    for rows in batches:
        schema = pa.schema([rows.schema.field(c) for c in ("emp_no", "from_date", "to_date", *names)])
        starts, ends = (rows.column(c).cast(pa.int32()).to_pylist() for c in ("from_date", "to_date"))
        for number, start, end, *values in zip(rows.column("emp_no").to_pylist(), starts, ends, *(rows.column(c).to_pylist() for c in names)):
            if number != employee:
                pass_ends(NEVER)
                move(at + 1)
                employee, at = number, start
            pass_ends(start)
            move(start)
            k = next(k for k, value in enumerate(values) if value is not None)
            own = open_periods[k]
            while own and own[-1][0] <= end:
                own.pop()
            own.append((end, values[k]))
        yield finished(schema)
    if schema:
        pass_ends(NEVER)
        move(at + 1)
        yield finished(schema)


def employee_history(dept_emp: DataFrame, titles: DataFrame, salaries: DataFrame, large_share: float = 0.001) -> DataFrame:
    """One row per employee and longest run of days on which department, title and salary all stay the same.

    Of several rows of a table that cover a day, the one with the latest start
    counts, then the largest value. Rows with a null or without a day are left
    out, and so are days without any of the three.

    The periods of an employee pass through one task in order of their days,
    which holds only those that are still open. Of employees with at least
    ``large_share`` of all rows, equal periods are first brought down to one.
    """
    sources = {"dept_no": dept_emp, "title": titles, "salary": salaries}
    numbers = reduce(DataFrame.union, [rows.select("emp_no") for rows in sources.values()])
    large = [r.emp_no for r in heavy_keys(numbers, ["emp_no"], large_share).collect()]
    is_large = F.col("emp_no").isin(large)
    parts = []
    for name, rows in sources.items():
        filled = rows.select("emp_no", "from_date", "to_date", name).na.drop().where("from_date < to_date")
        parts.append(filled.where(~is_large))
        if large:
            parts.append(filled.where(is_large).groupBy("emp_no", "from_date", "to_date").agg(F.max(name).alias(name)))
    periods = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select("emp_no", "from_date", "to_date", *sources)
    in_order = periods.repartition("emp_no").sortWithinPartitions("emp_no", "from_date", *sources)
    names = list(sources)
    return in_order.mapInArrow(lambda batches: unbroken_runs(batches, names), periods.schema)


def apply_delivery(spark: SparkSession, delivery: DataFrame, day: str | dt.date, database: str = HISTORY_DATABASE, table: str = VERSIONS) -> None:
    """Bring a warehouse table of versions up to date with a full list of records delivered on ``day``.

    The table has the columns of ``delivery``, ``valid_from`` and ``valid_to``,
    the day of the first delivery without the record as it was, null while it
    is current. Records are compared in all columns, nulls equal each other,
    and repeated ones are stored once. Deliveries must come in order of their
    days; one that comes again changes nothing.

    The table is partitioned by ``valid_to``. Only current versions and those
    that end on ``day`` are read and written, however long the history.
    """
    warehouse.create_database(spark, database)
    name, columns = f"`{database}`.`{table}`", delivery.columns
    day = F.lit(str(day)).cast("date")
    if not spark.catalog.tableExists(name):
        delivery.limit(0).select("*", day.alias("valid_from"), day.alias("valid_to")).write.format("parquet").partitionBy("valid_to").saveAsTable(name)
    stored = spark.table(name)
    record = [F.col(f"`{c}`") for c in columns]
    current = stored.where("valid_to IS NULL").select(*record, "valid_from", F.lit(False).alias("delivered"))
    compared = current.unionByName(delivery.select(*record, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("delivered")))
    versions = compared.groupBy(*record).agg(F.min("valid_from").alias("valid_from"), F.max("delivered").alias("delivered")).select(
        *record, F.coalesce("valid_from", day).alias("valid_from"), F.when(~F.col("delivered"), day).alias("valid_to")
    )
    # A corrected list of the same day may withdraw records that the first one brought.
    ended = stored.where(F.col("valid_to") == day).select(*record, "valid_from", "valid_to")
    written = versions.where("valid_to IS NULL OR valid_from < valid_to").unionByName(ended).distinct()
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        written.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(OVERWRITE_MODE, before)
    if delivery.isEmpty():  # no current version was written, so the earlier ones are still there
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (valid_to = NULL)")


def hire_cohort_retention(employees: DataFrame, dept_emp: DataFrame, last_year: int = 2004) -> DataFrame:
    """Of the employees hired in each year, how many belonged to a department on each anniversary up to ``last_year``.

    The anniversary of 29 February is the 28th in years without a 29th.
    """
    hired = employees.where("hire_date IS NOT NULL").select("emp_no", "hire_date", F.year("hire_date").alias("hire_year")).where(F.col("hire_year") < last_year)
    all_years = F.sequence(F.lit(1), F.lit(last_year) - F.col("hire_year"))
    cohorts = hired.groupBy("hire_year").agg(F.count("*").alias("hired")).withColumn("years", F.explode(all_years))
    anniversary = lambda n: F.add_months("hire_date", n * 12)
    # One bit per anniversary, so an employee is one row per WORD years and counts once in each.
    first = F.col("word") * WORD + 1
    word_years = F.sequence(first, F.least(first + WORD - 1, F.lit(last_year) - F.col("hire_year")))
    present = F.filter(word_years, lambda n: (F.col("from_date") <= anniversary(n)) & (anniversary(n) < F.col("to_date")))
    bits = F.aggregate(present, F.lit(0).cast("long"), lambda held, n: held.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), n - first)))
    there = F.filter(word_years, lambda n: F.getbit("bits", n - first) == 1)
    words = F.sequence(F.lit(0), F.floor((F.lit(last_year) - F.col("hire_year") - 1) / WORD).cast("int"))
    stayed = (
        hired.join(dept_emp.select("emp_no", "from_date", "to_date"), "emp_no").withColumn("word", F.explode(words)).select("emp_no", "hire_year", "word", bits.alias("bits")).where("bits <> 0")
        .groupBy("emp_no", "hire_year", "word").agg(F.bit_or("bits").alias("bits"))
        .select("hire_year", F.explode(there).alias("years")).groupBy("hire_year", "years").agg(F.count("*").alias("stayed"))
    )
    n = F.coalesce("stayed", F.lit(0))
    return cohorts.join(stayed, ["hire_year", "years"], "left").select("hire_year", "years", "hired", n.alias("stayed"), (n / F.col("hired")).alias("share"))


def employee_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timeline of every employee in a folder of tables."""
    return employee_history(*(tables.load(spark, base_dir, t) for t in ("dept_emp", "titles", "salaries")))


def hire_cohort_retention_job(spark: SparkSession, base_dir: str, last_year: int = 2004) -> DataFrame:
    """How many of each year's hires stayed, from a folder of tables."""
    return hire_cohort_retention(tables.load(spark, base_dir, "employees"), tables.load(spark, base_dir, "dept_emp"), last_year)


# ------------------------------------------------- reference SQL (DuckDB)

HIRE_COHORT_RETENTION_SQL = """
WITH hired AS (SELECT emp_no, hire_date, year(hire_date)::INT AS hire_year FROM employees WHERE hire_date IS NOT NULL),
due AS (SELECT *, unnest(range(1, 2004 - hire_year + 1))::INT AS years FROM hired)
SELECT hire_year, years, count(*) AS hired, count(*) FILTER (there) AS stayed, count(*) FILTER (there) / count(*) AS share
FROM (SELECT hire_year, years, EXISTS (SELECT 1 FROM dept_emp d WHERE d.emp_no = due.emp_no
        AND d.from_date <= hire_date + to_years(years) AND hire_date + to_years(years) < d.to_date) AS there FROM due)
GROUP BY hire_year, years
"""
