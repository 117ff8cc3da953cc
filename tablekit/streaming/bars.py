"""Monthly price bars kept up to date while quotes stream in.

Every batch of quotes is summed up as partial bars, one per symbol and month,
and stored under the batch's own number. Partial bars merge by minima, maxima
and a set of days, so a bar is right whatever the order of arrival: late quotes
correct months that were already reported, and quotes or batches that come
twice change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.streaming.ingest import quote_stream

PARTIAL_BARS = (
    "symbol string, month date, first struct<date: date, price: double>, last struct<back: int, price: double>, "
    "high double, low double, days int"
)


def partial_bars(quotes: DataFrame) -> DataFrame:
    """Partial bars of some quotes (symbol, date, price); quotes without a date or a price are left out.

    ``days`` has a bit for each day of the month. ``last`` counts days
    backwards, so that its minimum is the smallest price of the latest date.
    """
    dated = quotes.where("date IS NOT NULL AND price IS NOT NULL")
    return dated.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(
        F.min(F.struct("date", "price")).alias("first"),
        F.min(F.struct((-F.unix_date("date")).alias("back"), "price")).alias("last"),
        F.max("price").alias("high"), F.min("price").alias("low"), F.bit_or(F.expr("shiftleft(1, day(date) - 1)")).alias("days"),
    )


def merged_bars(parts: DataFrame) -> DataFrame:
    """symbol, month, open, high, low, close and n_days from all partial bars."""
    merged = parts.groupBy("symbol", "month").agg(
        F.min("first").alias("first"), F.min("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"), F.bit_or("days").alias("days")
    )
    return merged.select(
        "symbol", "month", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), F.bit_count("days").cast("long").alias("n_days")
    )


def update_bars(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, max_files_per_batch: int | None = None) -> None:
    """Take every file of quotes that has arrived since the last call; returns when done.

    The checkpoint folder records which files belong to which batch. After a
    stop the next call goes on there, and a batch that was under way is
    written again in place of what it had left.
    """

    def store(quotes: DataFrame, batch: int) -> None:
        partial_bars(quotes).write.mode("overwrite").parquet(f"{target_dir}/batch={batch}")

    stream = quote_stream(spark, source_dir, max_files_per_batch)
    stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()


def stored_bars(spark: SparkSession, target_dir: str) -> DataFrame:
    """The bars as of the last finished batch."""
    return merged_bars(spark.read.schema(PARTIAL_BARS).parquet(target_dir))


STOCKS_MONTHLY_BARS_SQL = """
WITH quotes AS (
    SELECT symbol, CAST(try_strptime(date, '%b %d %Y') AS DATE) AS day, price FROM stocks
), kept AS (
    SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM quotes WHERE day IS NOT NULL AND price IS NOT NULL
), edges AS (
    SELECT symbol, month, min(day) AS first_day, max(day) AS last_day FROM kept GROUP BY ALL
)
SELECT symbol, month, min(price) FILTER (day = first_day) AS open, max(price) AS high, min(price) AS low,
       min(price) FILTER (day = last_day) AS close, count(DISTINCT day) AS n_days
FROM kept JOIN edges USING (symbol, month) GROUP BY symbol, month
"""
