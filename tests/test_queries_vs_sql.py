"""Each job against its reference SQL, run by DuckDB over the same Parquet tables.

Runs at sf0.01 and on the small tables with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tablekit.plans import  movies
from tests.oracle import duck, duck_rows, spark_rows


@pytest.mark.parametrize(
    "job,sql,position",
    [
        (movies.sorted_by_rating_job, movies.MOVIES_SORTED_NULLS_LAST_SQL, 1),
        (movies.top_worldwide_gross_job, movies.MOVIES_TOP_WORLDWIDE_GROSS_SQL, 1),
        (movies.genre_summary_job, movies.GENRE_SUMMARY_SQL, 2),
        (movies.director_rating_gross_job, movies.DIRECTOR_RATING_GROSS_SQL, 1),
    ],
)
def test_ordered_jobs_keep_order(spark, data_dir, job, sql, position):
    """The sort key's sequence must match; order among ties is open."""
    tables_dir = os.path.join(data_dir, "odd")
    got = [r[position] for r in spark_rows(job(spark, tables_dir))]
    want = [r[position] for r in duck_rows(duck(tables_dir), sql)]
    assert got == want
