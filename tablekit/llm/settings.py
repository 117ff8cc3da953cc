"""Session settings that jobs over long texts need."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tablekit.session import shared_root

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare(spark: SparkSession, rows: int = 1000) -> None:
    """Make sure there is a checkpoint folder, and hand Python at most ``rows`` texts at a time.

    Spark's usual 10,000 long texts fill tens of megabytes on both sides of
    each task. A smaller setting of the session stays.
    """
    shared_root(spark)
    if not 0 < int(spark.conf.get(BATCH_ROWS, "10000")) <= rows:
        spark.conf.set(BATCH_ROWS, str(rows))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of every query made and run inside as soon as it ends.

    For jobs of several steps that each write a checkpoint. Otherwise the
    files of all steps stay on disk until Spark's driver collects garbage.
    """
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)
