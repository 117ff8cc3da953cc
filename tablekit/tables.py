"""Record types of the catalog tables and a loader for a folder of Parquet tables.

The schemas are the record types jobs bind their inputs to: the HR
database, the film and car catalogs, daily stock prices and the music
catalog. Year of a car is ISO text in storage and a date when a job types it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablekit.session import table_path


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "array<bigint>": T.ArrayType(T.LongType(), True),
}


def _schema(ddl: str) -> T.StructType:
    """A schema from ``name type, ...`` text; built locally, no Spark session needed."""
    fields = []
    for part in ddl.split(","):
        name, dtype = part.split()
        fields.append(T.StructField(name, _TYPES[dtype], True))
    return T.StructType(fields)


EMPLOYEES = _schema(
    "emp_no bigint, birth_date date, first_name string, last_name string, "
    "gender string, hire_date date"
)
DEPARTMENTS = _schema("dept_no string, dept_name string")
DEPT_EMP = _schema("emp_no bigint, dept_no string, from_date date, to_date date")
DEPT_MANAGER = _schema("emp_no bigint, dept_no string, from_date date, to_date date")
TITLES = _schema("emp_no bigint, title string, from_date date, to_date date")
SALARIES = _schema("emp_no bigint, salary int, from_date date, to_date date")

HR_TABLES = ("employees", "departments", "dept_emp", "dept_manager", "titles", "salaries")
HR_SCHEMAS = {
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
    "dept_emp": DEPT_EMP,
    "dept_manager": DEPT_MANAGER,
    "titles": TITLES,
    "salaries": SALARIES,
}

MOVIES = _schema(
    "Title string, US_Gross bigint, Worldwide_Gross bigint, US_DVD_Sales bigint, "
    "Production_Budget bigint, Release_Date string, MPAA_Rating string, "
    "Running_Time_min bigint, Distributor string, Source string, Major_Genre string, "
    "Creative_Type string, Director string, Rotten_Tomatoes_Rating bigint, "
    "IMDB_Rating double, IMDB_Votes bigint"
)

CARS = _schema(
    "Name string, Miles_per_Gallon double, Cylinders bigint, Displacement double, "
    "Horsepower bigint, Weight_in_lbs bigint, Acceleration double, Year string, "
    "Origin string"
)
# Cars with the model year typed as a date, as a typed JSON load binds them.
CARS_DATED = _schema(
    "Name string, Miles_per_Gallon double, Cylinders bigint, Displacement double, "
    "Horsepower bigint, Weight_in_lbs bigint, Acceleration double, Year date, "
    "Origin string"
)

STOCKS = _schema("symbol string, date string, price double")
STOCKS_TYPED = _schema("symbol string, date date, price double")
STOCK_DATE_PATTERN = "MMM dd yyyy"

GUITARS = _schema("id bigint, model string, make string, guitarType string")
BANDS = _schema("id bigint, name string, hometown string, year bigint")
GUITAR_PLAYERS = _schema("id bigint, name string, guitars array<bigint>, band bigint")


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables; projection and filters push down."""
    return spark.read.parquet(table_path(base_dir, name))
