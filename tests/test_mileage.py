"""Estimated mileage of cars against a plain least-squares fit, on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tablekit.plans import cars

SCHEMA = "Name string, Miles_per_Gallon double, Cylinders long, Displacement double, Horsepower long, Weight_in_lbs long, Acceleration double"


def test_mileage_is_the_least_squares_fit(spark):
    draw = random.Random(8)
    rows = []
    for k in range(120):
        build = [draw.choice([4, 6, 8]), draw.uniform(60, 400), draw.randrange(50, 230), draw.randrange(1600, 5000), draw.uniform(8, 25)]
        mpg = 45 - build[3] * 0.006 - build[0] + draw.gauss(0, 2)
        row = [f"car {k}", mpg, *build]
        if k % 6 == 0:
            row[draw.randrange(1, 7)] = None
        rows.append(tuple(row))
    rows += rows[:5]
    full = np.array([r[1:] for r in rows if None not in r], float)
    weights = np.linalg.lstsq(np.column_stack([np.ones(len(full)), full[:, 1:]]), full[:, 0], rcond=None)[0]
    table = spark.createDataFrame(rows, SCHEMA)
    got = cars.fill_mileage(table).collect()
    assert len(got) == len(rows)
    for r in got:
        build = r[2:7]
        want = None if None in build else weights[0] + np.dot(weights[1:], build)
        assert (r.expected_mpg is None) == (want is None) and (want is None or abs(r.expected_mpg - want) < 1e-8)
        assert r.filled_mpg == (r.expected_mpg if r.Miles_per_Gallon is None else r.Miles_per_Gallon)


def test_mileage_without_a_single_best_fit(spark):
    rows = [(str(k), 30.0 - k, 4, 2.0 * k, k, 2 * k, 10.0) for k in range(5)] + [("x", None, 4, 4.0, 2, 4, 10.0)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert all(abs(r.expected_mpg - (30 - r.Horsepower)) < 1e-8 for r in cars.fill_mileage(table).collect())
    nothing = cars.fill_mileage(table.withColumn("Miles_per_Gallon", F.lit(None).cast("double"))).collect()
    assert len(nothing) == 6 and all(r.expected_mpg is None and r.filled_mpg is None for r in nothing)
    assert cars.fill_mileage(table.limit(0)).count() == 0
