"""Stopping the ingestion at arbitrary moments and resuming loses and repeats nothing."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from tablekit.operators.compare import same_rows
from tablekit.streaming import ingest


@pytest.mark.parametrize("stop_after", [0.3, 1.5, 4.0])
def test_stop_anywhere_then_resume(spark, tmp_path, stop_after):
    source, target, checkpoint = (str(tmp_path / p) for p in ("in", "out", "ckpt"))
    quotes = spark.range(0, 3000).select(
        F.concat(F.lit("S"), (F.col("id") % 7).cast("string")).alias("symbol"),
        F.date_format(F.date_add(F.lit("2000-01-03").cast("date"), (F.col("id") % 400).cast("int")), "MMM dd yyyy").alias("date"),
        F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise(F.col("id") / 10.0).alias("price"),
    )
    # Many small files, each with its own header, including repeated lines.
    quotes.unionAll(quotes.limit(20)).repartition(12).write.option("header", True).option("maxRecordsPerFile", 100).csv(source)

    running = ingest.start_quote_ingest(
        spark, source, target, checkpoint, available_now=False, processing_time="0 seconds", max_files_per_batch=3
    )
    time.sleep(stop_after)
    running.stop()
    ingest.ingest_available(spark, source, target, checkpoint, max_files_per_batch=5)

    want = quotes.unionAll(quotes.limit(20)).select(
        "symbol", F.to_date("date", "MMM dd yyyy").alias("date"), "price"
    )
    got = ingest.ingested(spark, target)
    assert same_rows(want, got).first()["same"]
