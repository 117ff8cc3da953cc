"""Car catalog reports: maker filters, name clean-up, unit conversion and summaries.

All jobs are single scans with column expressions (filters push down to
the Parquet scan) and, for the grouped reports, one partially aggregated
shuffle on the group key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import tables
from tablekit.functions import text
from tablekit.operators.records import conform_schema
from tablekit.sources import files

# Makers searched for by default; lower-cased before matching.
DEFAULT_MAKERS = ("Brekka", "Holm", "Juno")
# Maker pattern and its replacement text for the rename report.
DEFAULT_MAKER_PATTERN = "brekka|bk"
DEFAULT_REPLACEMENT = "People's Car"
POUNDS_PER_KILOGRAM = 2.2
POWERFUL_HP = 140
#: What a car's mileage is estimated from.
BUILD = ("Cylinders", "Displacement", "Horsepower", "Weight_in_lbs", "Acceleration")


def with_any_maker(cars: DataFrame, makers: Sequence[str] = DEFAULT_MAKERS) -> DataFrame:
    """Cars whose Name contains one of the lower-cased makers (substring tests)."""
    return cars.where(text.contains_any("Name", makers))


def with_any_maker_regex(cars: DataFrame, makers: Sequence[str] = DEFAULT_MAKERS) -> DataFrame:
    """Same rows as ``with_any_maker``, selected by one quoted alternation."""
    return cars.where(text.matches_any("Name", makers))


def maker_rename(cars: DataFrame, pattern: str = DEFAULT_MAKER_PATTERN, replacement: str = DEFAULT_REPLACEMENT) -> DataFrame:
    """Cars matching a maker pattern, with the first match and every match replaced."""
    return cars.where(F.col("Name").rlike(pattern)).select(
        "Name",
        text.regex_extract("Name", pattern, 0).alias("regex_extract"),
        text.regex_replace("Name", pattern, replacement).alias("regex_replace"),
    )


def title_cased_names(cars: DataFrame) -> DataFrame:
    """Each car name beside its title-cased form."""
    return cars.select("Name", text.title_case("Name").alias("Name_title"))


def origin_counts(cars: DataFrame) -> DataFrame:
    """Car rows per origin; a missing origin is its own group."""
    return cars.groupBy("Origin").agg(F.count(F.lit(1)).alias("count"))


def summary_stats(cars: DataFrame, powerful_hp: int = POWERFUL_HP) -> DataFrame:
    """Counts, the powerful-car count and horsepower mean (two ways) and extremes."""
    hp = F.col("Horsepower")
    return cars.agg(
        F.count(F.lit(1)).alias("n_cars"),
        F.count_if(F.coalesce(hp, F.lit(0)) > powerful_hp).alias("n_powerful"),
        F.try_divide(F.sum(F.coalesce(hp, F.lit(0))), F.count(F.lit(1))).cast("double").alias("avg_hp_missing_zero"),
        F.avg(hp).cast("double").alias("avg_hp"),
        F.min(hp).alias("min_hp"),
        F.max(hp).alias("max_hp"),
    )


def weight_kg(cars: DataFrame) -> DataFrame:
    """Each car's weight in pounds and in kilograms (pounds / 2.2, fractional)."""
    return cars.select(
        "Name",
        "Weight_in_lbs",
        (F.col("Weight_in_lbs").cast("double") / F.lit(POUNDS_PER_KILOGRAM)).alias("Weight_in_kg"),
    )


# Short maker names and the maker they stand for.
MAKER_ALIASES = {"bk": "brekka"}


def maker_of(name_col: str = "Name"):
    """The maker: first word of the name, surrounding white space removed, lower-cased, aliases resolved."""
    first = F.lower(F.get(F.split(F.regexp_replace(F.col(name_col), r"^\s+|\s+$", ""), r"\s+"), 0))
    resolved = first
    for short, full in MAKER_ALIASES.items():
        resolved = F.when(first == short, F.lit(full)).otherwise(resolved)
    return resolved


def cars_per_maker(cars: DataFrame) -> DataFrame:
    """Car rows per maker (a derived grouping key), repeats counted."""
    return cars.groupBy(maker_of().alias("make")).agg(F.count(F.lit(1)).alias("n_cars"))


def mpg_by_origin_year(cars: DataFrame) -> DataFrame:
    """Cars and mean miles per gallon (of cars that report it) per origin and model year."""
    year = F.year(F.try_to_date(F.col("Year"), "yyyy-MM-dd")).alias("model_year")
    return cars.groupBy("Origin", year).agg(
        F.count(F.lit(1)).alias("n_cars"),
        F.avg("Miles_per_Gallon").cast("double").alias("avg_mpg"),
    )


def american_powerful(cars: DataFrame, min_hp: int = 150) -> DataFrame:
    """American cars above a horsepower, as a conjunction of column predicates."""
    return cars.where((F.col("Origin") == "USA") & (F.col("Horsepower") > min_hp))


def american_powerful_sql_filter(cars: DataFrame, min_hp: int = 150) -> DataFrame:
    """The same rows selected by one SQL predicate string."""
    return cars.where(f"Origin = 'USA' AND Horsepower > {int(min_hp)}")


def american_names_sql(spark: SparkSession, cars: DataFrame) -> DataFrame:
    """Names of cars from the USA, by SQL over a view named ``cars``."""
    cars.createOrReplaceTempView("cars")
    return spark.sql("SELECT Name FROM cars WHERE Origin = 'USA'")


def distinct_origins(cars: DataFrame) -> DataFrame:
    """The distinct origins among cars; a missing origin appears once."""
    return cars.select("Origin").distinct()


def load_typed_json(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Cars from JSON lines bound to the dated car record type; Name is required."""
    return files.read_json_records(spark, path, tables.CARS_DATED, required=["Name"], date_format="yyyy-MM-dd")


def read_modes_report(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Rows a JSON read of cars keeps under each malformed-record policy."""
    return files.count_under_read_modes(spark, path, tables.CARS_DATED, date_format="yyyy-MM-dd")


def load_parquet_catalog(spark: SparkSession, *paths: str) -> DataFrame:
    """Several Parquet folders of cars as one table bound to the car record type."""
    return conform_schema(spark.read.parquet(*paths), tables.CARS)


def fill_mileage(cars: DataFrame) -> DataFrame:
    """``cars`` with ``expected_mpg``, a linear estimate from a car's build, and ``filled_mpg``, which uses it where the figure is missing.

    The weights are the least-squares fit over all rows in which every figure
    is present. Spark adds up means and products, and only those few numbers
    reach its driver. Figures are centred and scaled first, so units don't
    matter. Where build figures depend on each other, one of the best fits is
    taken.
    """
    measured = [*BUILD, "Miles_per_Gallon"]
    full = cars.select(*[F.col(c).cast("double") for c in measured]).na.drop()
    stats = full.agg(F.count("*"), *[F.avg(c) for c in measured], *[F.stddev_pop(c) for c in measured]).first()
    if not stats[0]:
        expected = F.lit(None).cast("double")
    else:
        mean, scale = np.array(stats[1:], float).reshape(2, -1)
        scale[scale <= 1e-12 * np.abs(mean)] = 1.0  # the same in all rows
        even = [(F.col(c) - float(m)) / float(s) for c, m, s in zip(measured, mean, scale)]
        products = np.array(full.agg(*[F.avg(a * b) for a in even for b in even]).first(), float).reshape(len(even), -1)
        weights = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=1e-12)[0] * scale[-1] / scale[:-1]
        expected = F.lit(float(mean[-1]))
        for column, m, weight in zip(BUILD, mean, weights):
            expected = expected + (F.col(column) - float(m)) * float(weight)
    return cars.withColumn("expected_mpg", expected).withColumn("filled_mpg", F.coalesce("Miles_per_Gallon", "expected_mpg"))


# ---------------------------------------------------------------- jobs


def _cars(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.load(spark, sf_dir, "cars")


def maker_filter_contains_job(spark: SparkSession, sf_dir: str, makers: Sequence[str] = DEFAULT_MAKERS) -> DataFrame:
    """Cars whose name mentions one of the makers (substring form)."""
    return with_any_maker(_cars(spark, sf_dir), makers)


def maker_filter_regex_job(spark: SparkSession, sf_dir: str, makers: Sequence[str] = DEFAULT_MAKERS) -> DataFrame:
    """Cars whose name mentions one of the makers (one quoted alternation)."""
    return with_any_maker_regex(_cars(spark, sf_dir), makers)


def regex_rename_job(spark: SparkSession, sf_dir: str, pattern: str = DEFAULT_MAKER_PATTERN, replacement: str = DEFAULT_REPLACEMENT) -> DataFrame:
    """Cars matching the maker pattern, with the first match and the rewritten name."""
    return maker_rename(_cars(spark, sf_dir), pattern, replacement)


def title_case_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Car names with each space-separated word capitalised."""
    return title_cased_names(_cars(spark, sf_dir))


def origin_counts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Car rows per origin."""
    return origin_counts(_cars(spark, sf_dir))


def summary_stats_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Car count, powerful-car count and horsepower mean and extremes."""
    return summary_stats(_cars(spark, sf_dir))


def fill_mileage_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every car with its estimated mileage."""
    return fill_mileage(_cars(spark, sf_dir))


def weight_kg_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Car weights converted to kilograms."""
    return weight_kg(_cars(spark, sf_dir))


def american_names_sql_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Names of American cars, by SQL over a view of the cars table."""
    return american_names_sql(spark, _cars(spark, sf_dir))


def cars_per_maker_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Car rows per maker, short maker names resolved."""
    return cars_per_maker(_cars(spark, sf_dir))


def american_powerful_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """American cars with more than 150 horsepower."""
    return american_powerful(_cars(spark, sf_dir))


def mpg_by_origin_year_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean fuel economy per origin and model year."""
    return mpg_by_origin_year(_cars(spark, sf_dir))


def distinct_origins_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The distinct car origins."""
    return distinct_origins(_cars(spark, sf_dir))


# ------------------------------------------------- reference SQL (DuckDB)

CARS_MAKER_FILTER_SQL = """
SELECT * FROM cars
WHERE contains(Name, 'brekka') OR contains(Name, 'holm') OR contains(Name, 'juno')
"""

CARS_REGEX_RENAME_SQL = """
SELECT Name, regexp_extract(Name, 'brekka|bk', 0) AS regex_extract,
       regexp_replace(Name, 'brekka|bk', 'People''s Car', 'g') AS regex_replace
FROM cars WHERE regexp_matches(Name, 'brekka|bk')
"""

CARS_TITLE_CASE_SQL = """
SELECT Name,
  array_to_string(list_transform(string_split(Name, ' '),
     lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') AS Name_title
FROM cars
"""

CARS_ORIGIN_COUNTS_SQL = "SELECT Origin, count(*) AS count FROM cars GROUP BY Origin"

CARS_SUMMARY_STATS_SQL = """
SELECT count(*) AS n_cars,
       count(*) FILTER (WHERE coalesce(Horsepower, 0) > 140) AS n_powerful,
       sum(coalesce(Horsepower, 0)) / count(*) AS avg_hp_missing_zero,
       avg(Horsepower) AS avg_hp, min(Horsepower) AS min_hp, max(Horsepower) AS max_hp
FROM cars
"""

CARS_WEIGHT_KG_SQL = "SELECT Name, Weight_in_lbs, Weight_in_lbs / 2.2 AS Weight_in_kg FROM cars"

AMERICAN_CAR_NAMES_SQL = "SELECT Name FROM cars WHERE Origin = 'USA'"

CARS_DISTINCT_ORIGINS_SQL = "SELECT DISTINCT Origin FROM cars"

CARS_PER_MAKE_SQL = """
SELECT CASE WHEN m = 'bk' THEN 'brekka' ELSE m END AS make, count(*) AS n_cars
FROM (SELECT lower(regexp_split_to_array(regexp_replace(Name, '^\\s+|\\s+$', '', 'g'), '\\s+')[1]) AS m FROM cars)
GROUP BY 1
"""

CARS_AMERICAN_POWERFUL_SQL = "SELECT * FROM cars WHERE Origin = 'USA' AND Horsepower > 150"

CARS_MPG_BY_ORIGIN_YEAR_SQL = """
SELECT Origin, year(try_strptime(Year, '%Y-%m-%d')) AS model_year, count(*) AS n_cars, avg(Miles_per_Gallon) AS avg_mpg
FROM cars GROUP BY 1, 2
"""
