"""Stock quote jobs: date typing, cheapest quote, histories, summaries, daily returns and file rewrites.

Quote dates are stored as text like ``Jan 03 2000`` and typed with one
pattern. A symbol's history is built in two steps (per symbol and year,
then per symbol) so sorting work for a symbol with a long run is spread
over many tasks before the final concatenation.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit import tables
from tablekit.operators.ordering import least_record
from tablekit.session import fresh_folder, shared_root
from tablekit.sources import files

STOCK_HEADER = "symbol,date,price"


def stock_date(text_col: str = "date"):
    """Quote date text read by ``MMM dd yyyy``; empty, null or unreadable text gives null."""
    c = F.col(text_col)
    return F.try_to_date(F.when(c != "", c), tables.STOCK_DATE_PATTERN)


def parse_dates(stocks: DataFrame) -> DataFrame:
    """Quotes with the date text typed as a date."""
    return stocks.select("symbol", stock_date().alias("date"), "price")


def cheapest_quote(stocks: DataFrame) -> DataFrame:
    """The quote with the lowest price; ties to the smallest symbol, then date text (nulls last)."""
    return least_record(
        stocks.where(F.col("price").isNotNull()).select("symbol", "date", "price"),
        [F.col("price").asc(), F.col("symbol").asc_nulls_last(), F.col("date").asc_nulls_last()],
    )


def distinct_symbols(stocks: DataFrame) -> DataFrame:
    """The distinct stock symbols."""
    return stocks.select("symbol").distinct()


def symbol_histories(stocks: DataFrame) -> DataFrame:
    """Each symbol with all its (date, price) quotes, sorted by date then price, nulls first.

    Quotes are first collected and sorted per (symbol, year), so a long
    history is sorted in parallel pieces; the per-symbol step then only
    concatenates the yearly pieces in year order (null dates first).

    The output row holds a symbol's whole history, so its size is set by
    the trading calendar (about 250 quotes a year per symbol, plus lines
    sent twice), not by the size of the table: more data means more
    symbols, each still one bounded row.
    """
    quotes = stocks.select("symbol", stock_date().alias("date"), "price")
    yearly = quotes.groupBy("symbol", F.year("date").alias("yr")).agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list(F.struct("date", "price"))).alias("quotes"),
    )
    return yearly.groupBy("symbol").agg(
        F.sum("n").cast("long").alias("n_quotes"),
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("yr"), F.col("quotes")))),
                lambda piece: piece.getField("quotes"),
            )
        ).alias("quotes"),
    )


def symbol_price_summary(stocks: DataFrame) -> DataFrame:
    """Per symbol: quotes, priced quotes, first and last quote date, and price range and mean."""
    quotes = parse_dates(stocks)
    return quotes.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.count("price").alias("n_priced"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").cast("double").alias("avg_price"),
    )


def daily_closes(stocks: DataFrame) -> DataFrame:
    """One price per symbol and trading day: the mean of that day's priced quotes.

    Quotes without a readable date or a price are left out; a line sent
    twice counts twice but leaves the mean unchanged.
    """
    quotes = parse_dates(stocks).where(F.col("date").isNotNull() & F.col("price").isNotNull())
    return quotes.groupBy("symbol", "date").agg(F.avg("price").cast("double").alias("close"))


def trading_calendar(daily: DataFrame) -> DataFrame:
    """Every trading day with the trading day before it (null for the first).

    The calendar has one row per distinct day, so its size is bounded by
    the date range (about 250 rows a year), not by the number of quotes;
    numbering it in one ordered window is therefore cheap.
    """
    days = daily.select("date").distinct()
    return days.withColumn("prev_date", F.lag("date").over(Window.orderBy("date")))


def daily_returns(stocks: DataFrame) -> DataFrame:
    """Each symbol's close per trading day against its close on the previous trading day.

    ``daily_return`` is close / prev_close - 1, null when the symbol has no
    close on the previous trading day (its first day, or a gap). No window
    is partitioned by symbol: the previous day comes from the bounded
    trading calendar (broadcast), and the previous close from an equi-join
    on (symbol, day), whose keys spread a long history over many tasks.
    """
    # The closes feed three branches (calendar, current day, previous day).
    # A reliable checkpoint in the shared folder computes them once and
    # cuts the lineage, so a lost executor does not recompute the parsing.
    shared_root(stocks.sparkSession)
    daily = daily_closes(stocks).checkpoint(eager=True)
    calendar = trading_calendar(daily)
    with_prev = daily.join(F.broadcast(calendar), "date")
    previous = daily.select(
        "symbol", F.col("date").alias("prev_date"), F.col("close").alias("prev_close")
    )
    return (
        with_prev.join(previous, ["symbol", "prev_date"], "left")
        .select(
            "symbol", "date", "close", "prev_date", "prev_close",
            (F.try_divide(F.col("close"), F.col("prev_close")) - F.lit(1.0)).alias("daily_return"),
        )
    )


def repartition_rewrite(
    spark: SparkSession, stocks: DataFrame, n: int, path: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Redistribute the rows evenly into n parts, write them as Parquet, read the folder back."""
    out = path or fresh_folder(spark, "stocks-repartitioned")
    files.write_parquet(stocks.repartition(n), out, mode=mode)
    return spark.read.parquet(out)


def coalesce_rewrite(
    spark: SparkSession, stocks: DataFrame, n: int, path: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Merge existing parts into at most n without a shuffle, write Parquet, read it back."""
    out = path or fresh_folder(spark, "stocks-coalesced")
    files.write_parquet(stocks.coalesce(n), out, mode=mode)
    return spark.read.parquet(out)


def save_mode_report(spark: SparkSession, stocks: DataFrame, modes: Sequence[str] = files.SAVE_MODES) -> DataFrame:
    """What each save mode does to a folder that already holds the table once.

    One fresh folder per mode receives the table, then the table again
    with that mode. Output: mode, whether the second write failed, and the
    folder's row count afterwards (counted by Spark, lazily).
    """

    def one(mode: str) -> DataFrame:
        target = fresh_folder(spark, f"save-mode-{mode}")
        files.write_parquet(stocks, target, mode="errorifexists")
        failed = False
        try:
            files.write_parquet(stocks, target, mode=mode)
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            failed = True
        return (
            spark.read.parquet(target)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(mode).alias("mode"), F.lit(failed).alias("failed"), "rows")
        )

    # Each mode writes its own folder, so the writes run side by side.
    with ThreadPoolExecutor(max_workers=len(modes) or 1) as pool:
        parts = list(pool.map(one, modes))
    return reduce(DataFrame.unionByName, parts)


def load_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Quotes from CSV files with a header, typed symbol string, date (MMM dd yyyy), price double."""
    return files.read_csv(spark, path, tables.STOCKS_TYPED, header=True, date_format=tables.STOCK_DATE_PATTERN)


def text_lines_to_quotes(lines: DataFrame) -> DataFrame:
    """Raw CSV lines (header lines included) to typed quotes."""
    return files.text_to_records(
        lines, tables.STOCKS_TYPED, sep=",", header_line=STOCK_HEADER, date_format=tables.STOCK_DATE_PATTERN
    )


def load_text_records(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Quotes from CSV files read as plain text lines."""
    return text_lines_to_quotes(spark.read.text(path))


# ---------------------------------------------------------------- jobs


def _stocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.load(spark, sf_dir, "stocks")


def parse_dates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stock quotes with typed dates."""
    return parse_dates(_stocks(spark, sf_dir))


def symbol_price_summary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-symbol quote counts, date span and price statistics."""
    return symbol_price_summary(_stocks(spark, sf_dir))


def daily_returns_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per symbol and trading day, the close and its change from the previous trading day."""
    return daily_returns(_stocks(spark, sf_dir))


def cheapest_quote_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The single cheapest quote."""
    return cheapest_quote(_stocks(spark, sf_dir))


def distinct_symbols_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The distinct stock symbols."""
    return distinct_symbols(_stocks(spark, sf_dir))


def symbol_histories_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each symbol with all its quotes in date order."""
    return symbol_histories(_stocks(spark, sf_dir))


def repartition_write_job(spark: SparkSession, sf_dir: str, n: int = 30) -> DataFrame:
    """Stocks rewritten as Parquet spread evenly over n files."""
    return repartition_rewrite(spark, _stocks(spark, sf_dir), n)


def coalesce_write_job(spark: SparkSession, sf_dir: str, n: int = 15) -> DataFrame:
    """Stocks rewritten as at most n Parquet files without a shuffle."""
    return coalesce_rewrite(spark, _stocks(spark, sf_dir), n)


def save_mode_semantics_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each save mode does to a folder that already holds the table."""
    return save_mode_report(spark, _stocks(spark, sf_dir))


# ------------------------------------------------- reference SQL (DuckDB)

_DUCK_STOCK_DATE = "CAST(try_strptime(nullif(date, ''), '%b %d %Y') AS DATE)"
STOCKS_PARSE_DATES_SQL = f"SELECT symbol, {_DUCK_STOCK_DATE} AS date, price FROM stocks"
STOCKS_CHEAPEST_QUOTE_SQL = """
SELECT symbol, date, price FROM stocks WHERE price IS NOT NULL
ORDER BY price ASC, symbol ASC NULLS LAST, date ASC NULLS LAST LIMIT 1
"""
STOCKS_DISTINCT_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM stocks"
STOCKS_ROUND_TRIP_SQL = "SELECT symbol, date, price FROM stocks"
STOCKS_SYMBOL_PRICE_SUMMARY_SQL = f"""
SELECT symbol, count(*) AS n_quotes, count(price) AS n_priced,
       min({_DUCK_STOCK_DATE}) AS first_date, max({_DUCK_STOCK_DATE}) AS last_date,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM stocks GROUP BY symbol
"""
STOCKS_SYMBOL_HISTORIES_SQL = f"""
SELECT symbol, count(*) AS n_quotes,
       list({{'date': d, 'price': price}} ORDER BY d ASC NULLS FIRST, price ASC NULLS FIRST) AS quotes
FROM (SELECT symbol, {_DUCK_STOCK_DATE} AS d, price FROM stocks)
GROUP BY symbol
"""
SAVE_MODE_SEMANTICS_SQL = """
SELECT 'overwrite' AS mode, false AS failed, count(*) AS rows FROM stocks
UNION ALL SELECT 'append', false, 2 * count(*) FROM stocks
UNION ALL SELECT 'ignore', false, count(*) FROM stocks
UNION ALL SELECT 'errorifexists', true, count(*) FROM stocks
"""
STOCKS_DAILY_RETURNS_SQL = f"""
WITH q AS (SELECT symbol, {_DUCK_STOCK_DATE} AS d, price FROM stocks),
daily AS (SELECT symbol, d, avg(price) AS close FROM q WHERE d IS NOT NULL AND price IS NOT NULL GROUP BY symbol, d),
cal AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev_d FROM (SELECT DISTINCT d FROM daily))
SELECT a.symbol, a.d AS date, a.close, c.prev_d AS prev_date, b.close AS prev_close,
       CASE WHEN b.close <> 0 THEN a.close / b.close - 1 END AS daily_return
FROM daily a JOIN cal c ON a.d = c.d
LEFT JOIN daily b ON b.symbol = a.symbol AND b.d = c.prev_d
"""
