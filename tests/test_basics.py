"""Plain Spark building blocks the jobs rely on, checked on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablekit.sources import files


def test_number_range_sums_in_64_bits(spark):
    numbers = spark.range(1, 1_000_000 + 1).toDF("numbers")
    assert numbers.agg(F.sum("numbers")).first()[0] == 500_000_500_000


def test_sql_expression_and_column_forms_agree(spark):
    cars = spark.createDataFrame([("a", 3300), ("b", None)], "Name string, Weight_in_lbs bigint")
    by_sql = cars.selectExpr("Name", "Weight_in_lbs / 2.2D AS kg")
    by_col = cars.select("Name", (F.col("Weight_in_lbs") / 2.2).alias("kg"))
    assert by_sql.schema == by_col.schema
    assert by_sql.collect() == by_col.collect()


def test_literal_tables_with_and_without_names(spark):
    # Made-up phone rows.
    rows = [("Samsung", "Galaxy S10", 6.1, 12), ("Apple", "iPhone X", 5.8, 12)]
    unnamed = spark.createDataFrame(rows)
    assert unnamed.columns == ["_1", "_2", "_3", "_4"]
    named = spark.createDataFrame(rows, "Make string, Model string, Screen double, Camera_MP int")
    assert named.schema["Camera_MP"].dataType.simpleString() == "int"


def test_csv_inference_reads_header_names(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_text("numbers\n1\n2\n\n3\n")
    df = files.read_csv(spark, str(folder))
    assert df.columns == ["numbers"]
    assert sorted(r.numbers for r in df.collect() if r.numbers is not None) == [1, 2, 3]


def test_date_shifts_and_query_clock(spark):
    df = spark.createDataFrame([(dt.date(2000, 3, 1),)], "d date")
    r = df.select(F.date_sub("d", 1), F.date_add("d", 30), F.current_date(), F.current_timestamp()).first()
    assert r[0] == dt.date(2000, 2, 29) and r[1] == dt.date(2000, 3, 31)
    assert abs((r[3].date() - r[2]).days) <= 1


def test_boolean_flag_and_negation_leave_nulls_out(spark):
    df = spark.createDataFrame([(1, 10), (2, None), (3, 1)], "id int, v int")
    flagged = df.select("id", (F.col("v") > 5).alias("big"))
    assert [r.id for r in flagged.where("big").collect()] == [1]
    assert [r.id for r in flagged.where(~F.col("big")).collect()] == [3]


def test_command_line_runner_writes_a_job_result(spark, data_dir, tmp_path):
    import os

    from tablekit.__main__ import main

    out = str(tmp_path / "best")
    main(["tablekit.plans.hr:cohort_best_department_job", os.path.join(data_dir, "sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["dept_name", "avg_salary"]
    assert written.count() == 1


def test_predicate_string_and_columns_select_the_same_cars(spark, data_dir):
    import os

    from tablekit import tables
    from tablekit.operators.compare import same_rows
    from tablekit.plans import cars

    car_rows = tables.load(spark, os.path.join(data_dir, "odd"), "cars")
    assert same_rows(cars.american_powerful(car_rows), cars.american_powerful_sql_filter(car_rows)).first()["same"]


def test_job_parameters_pass_through(spark, data_dir):
    import os

    from tablekit.plans import movies

    tables_dir = os.path.join(data_dir, "sf0.001")
    assert movies.top_worldwide_gross_job(spark, tables_dir, k=3).count() == 3
    ages = movies.release_dates_job(spark, tables_dir, as_of="2030-01-01").where("Movie_age IS NOT NULL")
    later = movies.release_dates_job(spark, tables_dir).where("Movie_age IS NOT NULL")
    assert ages.agg({"Movie_age": "min"}).first()[0] > later.agg({"Movie_age": "min"}).first()[0]


def test_projection_forms_agree(spark, data_dir):
    import os

    from tablekit import tables
    from tablekit.plans import movies

    m = tables.load(spark, os.path.join(data_dir, "odd"), "movies")
    forms = [movies.title_and_release(m), m.select(m["Title"], F.col("Release_Date")), m.selectExpr("Title", "Release_Date")]
    rows = [sorted(map(tuple, f.collect()), key=str) for f in forms]
    assert rows[0] == rows[1] == rows[2]


def test_command_line_runner_passes_parameters(spark, data_dir, tmp_path):
    import os

    from tablekit.__main__ import main

    out = str(tmp_path / "top")
    main(["tablekit.plans.movies:top_worldwide_gross_job", os.path.join(data_dir, "sf0.001"), "--out", out, "--param", "k=3"])
    assert spark.read.parquet(out).count() == 3
