"""Incremental ingestion of arriving CSV files into a Parquet table.

Structured Streaming's file source remembers which files it has taken and
the file sink commits each batch in its own log, both in the checkpoint
folder. A run that is stopped at any point and started again with the
same checkpoint therefore takes every file exactly once: no row is lost
and none is written twice. Rows are only parsed, never windowed or
watermarked, so quotes that arrive days late are kept like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablekit import tables


def quote_stream(spark: SparkSession, source_dir: str, max_files_per_batch: int | None = None) -> DataFrame:
    """A stream of typed quotes from CSV files (with header) landing in ``source_dir``."""
    reader = (
        spark.readStream.schema(tables.STOCKS_TYPED)
        .option("header", True)
        .option("nullValue", "")
        .option("dateFormat", tables.STOCK_DATE_PATTERN)
        .option("mode", "permissive")
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.csv(source_dir)


def start_quote_ingest(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start appending parsed quotes to a Parquet folder.

    ``available_now`` takes every file present at start, in batches, then
    stops; otherwise the query keeps running on ``processing_time``.
    """
    writer = (
        quote_stream(spark, source_dir, max_files_per_batch)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", target_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_available(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_batch: int | None = None,
) -> None:
    """Ingest every file that has arrived and not been taken yet; returns when done.

    ``max_files_per_batch`` splits a large backlog into several committed
    batches, so a stop loses at most one batch of work.
    """
    query = start_quote_ingest(
        spark, source_dir, target_dir, checkpoint_dir, available_now=True, max_files_per_batch=max_files_per_batch
    )
    query.awaitTermination()


def ingested(spark: SparkSession, target_dir: str) -> DataFrame:
    """The ingested table: only committed batches (the sink's log decides what is visible)."""
    return spark.read.schema(tables.STOCKS_TYPED).parquet(target_dir)
