"""Film catalog reports: derived columns, null policies, dates, rankings and genre summaries.

Row-wise reports are one scan with column expressions. Grouped reports
use partial aggregation, so a director or genre holding many rows is
combined map-side before the shuffle. Rankings use top-k (no full sort)
except where the whole table must come out ordered.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import tables
from tablekit.functions import dates, text
from tablekit.operators.aggregates import correlation, distinct_estimate, mean_with_default
from tablekit.operators.ordering import sort_descending_nulls_last, top_k_with_position
from tablekit.sources import files

# Defaults used when a report fills missing values.
DEFAULT_DIRECTOR = "Unknown"
DEFAULT_ROTTEN_TOMATOES = 10
DEFAULT_IMDB = 0.0
UNKNOWN_GENRE = "unknown"
AS_OF = "2025-01-01"


def title_and_release(movies: DataFrame) -> DataFrame:
    """Each movie's title and release-date text, projected (only these columns are read)."""
    return movies.select("Title", "Release_Date")


def total_gross_column(movies: DataFrame) -> DataFrame:
    """Movies with Total_profit = US gross + worldwide gross (null if either is missing)."""
    return movies.select(
        "Title", "US_Gross", "Worldwide_Gross", "US_DVD_Sales",
        (F.col("US_Gross") + F.col("Worldwide_Gross")).alias("Total_profit"),
    )


def combined_rating(movies: DataFrame) -> DataFrame:
    """Rotten Tomatoes / 10 + IMDB / 2: both ratings on one ten-point scale."""
    rt = F.col("Rotten_Tomatoes_Rating").cast("double")
    imdb = F.col("IMDB_Rating").cast("double")
    return movies.select("Title", (rt / 10.0 + imdb / 2.0).alias("combined_rating"))


def rating_coalesce(movies: DataFrame) -> DataFrame:
    """One rating per movie: Rotten Tomatoes if present, else ten times IMDB."""
    rt = F.col("Rotten_Tomatoes_Rating").cast("double")
    return movies.select(
        "Title", "Rotten_Tomatoes_Rating", "IMDB_Rating",
        F.coalesce(rt, F.col("IMDB_Rating") * 10.0).alias("rating"),
    )


def sorted_by_rating(movies: DataFrame) -> DataFrame:
    """Titles and IMDB ratings, best first, unrated last, totally ordered."""
    return sort_descending_nulls_last(movies.select("Title", "IMDB_Rating"), "IMDB_Rating")


def drop_incomplete(movies: DataFrame) -> DataFrame:
    """Title and IMDB rating, without rows holding a null or NaN in either."""
    return movies.select("Title", "IMDB_Rating").na.drop(how="any")


def fill_defaults(
    movies: DataFrame,
    director: str = DEFAULT_DIRECTOR,
    rotten_tomatoes: int = DEFAULT_ROTTEN_TOMATOES,
    imdb: float = DEFAULT_IMDB,
) -> DataFrame:
    """Director, Rotten Tomatoes and IMDB ratings with per-column defaults for missing values."""
    # coalesce, not na.fill: na.fill also replaces NaN, which is a value here.
    return movies.select(
        "Title",
        F.coalesce(F.col("Director"), F.lit(director)).alias("Director"),
        F.coalesce(F.col("Rotten_Tomatoes_Rating"), F.lit(rotten_tomatoes).cast("long")).alias("Rotten_Tomatoes_Rating"),
        F.coalesce(F.col("IMDB_Rating"), F.lit(float(imdb))).alias("IMDB_Rating"),
    )


def release_dates(movies: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Parsed release date and age in years (days / 365) as of a given day."""
    parsed = dates.parse_date_multi("Release_Date")
    return movies.select("Title", "Release_Date", parsed.alias("Actual_Release")).withColumn(
        "Movie_age", dates.age_in_years("Actual_Release", as_of)
    )


def unparsed_release_dates(movies: DataFrame) -> DataFrame:
    """Movies whose release text fits no accepted layout, null text included."""
    return movies.where(dates.parse_date_multi("Release_Date").isNull()).select("Title", "Release_Date")


def cleaned_ratings(movies: DataFrame) -> DataFrame:
    """(title, genre, rating) with a missing rating as 0.0 and a missing genre as unknown."""
    return movies.select(
        F.col("Title").alias("title"),
        F.coalesce(F.col("Major_Genre"), F.lit(UNKNOWN_GENRE)).alias("genre"),
        F.coalesce(F.col("IMDB_Rating"), F.lit(DEFAULT_IMDB)).cast("double").alias("rating"),
    )


def genre_average_filled(movies: DataFrame) -> DataFrame:
    """Mean rating per genre after filling missing ratings and genres."""
    return cleaned_ratings(movies).groupBy("genre").agg(F.avg("rating").cast("double").alias("rating"))


def distinct_genres_filled(movies: DataFrame) -> DataFrame:
    """Distinct genres after filling missing genres."""
    return cleaned_ratings(movies).select("genre").distinct()


def dramas_above(movies: DataFrame, genre: str = "Drama", threshold: float = 6.0) -> DataFrame:
    """Movies of a genre rated above a threshold, after filling missing values."""
    cleaned = cleaned_ratings(movies)
    return cleaned.where((F.col("genre") == genre) & (F.col("rating") > threshold))


def good_comedies(movies: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Comedies with an IMDB rating above a threshold (missing values fail the test)."""
    return movies.where((F.col("Major_Genre") == "Comedy") & (F.col("IMDB_Rating") > threshold)).select(
        "Title", "IMDB_Rating"
    )


def total_profit(movies: DataFrame) -> DataFrame:
    """Sum of US + worldwide gross; a row with either missing adds nothing."""
    return movies.agg(F.sum(F.col("US_Gross") + F.col("Worldwide_Gross")).cast("long").alias("Total_Profit"))


def us_gross_mean_missing_zero(movies: DataFrame) -> DataFrame:
    """Mean US gross of present values beside the mean over all rows with a missing value as zero."""
    return movies.agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.count("US_Gross").alias("n_with_gross"),
        F.avg("US_Gross").cast("double").alias("mean_present"),
        mean_with_default("US_Gross", 0).alias("mean_missing_zero"),
    )


def overview(movies: DataFrame) -> DataFrame:
    """One-row catalog overview: rows, rows with a genre, distinct genres, rating extremes,
    total US gross and the mean and sample deviation of the Rotten Tomatoes rating."""
    return movies.agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.count("Major_Genre").alias("n_with_genre"),
        F.count_distinct("Major_Genre").alias("n_genres"),
        F.min("IMDB_Rating").alias("min_imdb"),
        F.max("IMDB_Rating").alias("max_imdb"),
        F.sum("US_Gross").cast("long").alias("sum_us_gross"),
        F.avg("Rotten_Tomatoes_Rating").cast("double").alias("avg_rotten_tomatoes"),
        F.stddev_samp("Rotten_Tomatoes_Rating").cast("double").alias("stddev_rotten_tomatoes"),
    )


def best_movie_per_director(movies: DataFrame) -> DataFrame:
    """Each director's highest-rated movie (ties: the smallest title); unrated movies are left out.

    An arg-max aggregate rather than a window per director, so a prolific
    director's rows are reduced in every task before the shuffle.
    """
    rated = movies.where(F.col("Director").isNotNull() & F.col("IMDB_Rating").isNotNull())
    # Ratings high first, then titles small first: negate the rating, keep the title.
    best = rated.groupBy("Director").agg(
        F.min(F.struct((-F.col("IMDB_Rating")).alias("neg"), F.col("Title").alias("t"))).alias("_b")
    )
    return best.select("Director", F.col("_b.t").alias("Title"), (-F.col("_b.neg")).alias("IMDB_Rating"))


def distinct_directors(movies: DataFrame) -> DataFrame:
    """Number of distinct directors (exact)."""
    return movies.agg(F.count_distinct(F.col("Director")).cast("long").alias("n_directors"))


def us_gross_mean_stddev(movies: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of US gross."""
    return movies.agg(
        F.avg("US_Gross").cast("double").alias("mean_us_gross"),
        F.stddev_samp("US_Gross").cast("double").alias("stddev_us_gross"),
    )


def director_rating_gross(movies: DataFrame) -> DataFrame:
    """Mean rating and US gross per director, best-rated first."""
    return (
        movies.groupBy("Director")
        .agg(
            F.avg("IMDB_Rating").cast("double").alias("Avg_Rating"),
            F.avg("US_Gross").cast("double").alias("Avg_Gross"),
        )
        .transform(lambda means: sort_descending_nulls_last(means, "Avg_Rating"))
    )


def null_functions(movies: DataFrame) -> DataFrame:
    """The four rating fallbacks side by side (r = Rotten Tomatoes, s = 10 x IMDB)."""
    r = F.col("Rotten_Tomatoes_Rating")
    s = F.col("IMDB_Rating") * 10.0
    return movies.select(
        "Title", "IMDB_Rating", "Rotten_Tomatoes_Rating",
        F.ifnull(r.cast("double"), s).alias("ifnull_rating"),
        F.nvl(r.cast("double"), s).alias("nvl_rating"),
        F.when(r.cast("double") == s, F.lit(None)).otherwise(r).cast("long").alias("nullif_rating"),
        F.nvl2(r, s, F.lit(0.0)).cast("double").alias("nvl2_rating"),
    )


def title_words(movies: DataFrame, word: str = "Love,") -> DataFrame:
    """Title words (split at single spaces), the first word, the count and whether a word is present."""
    words = text.split_words("Title", " ")
    return (
        movies.select("Title", words.alias("Title_Words"))
        .withColumn("first_word", F.get(F.col("Title_Words"), 0))
        .withColumn("word_count", F.size("Title_Words").cast("int"))
        .withColumn("has_love", F.array_contains("Title_Words", word))
    )


def profit_struct(movies: DataFrame) -> DataFrame:
    """The two gross figures nested in one struct, and a field read back out."""
    return movies.select(
        "Title", F.struct("US_Gross", "Worldwide_Gross").alias("Profit")
    ).withColumn("US_Profit", F.col("Profit").getField("US_Gross"))


def titles_upper(movies: DataFrame) -> DataFrame:
    """Titles in upper case."""
    return movies.select(F.upper("Title").alias("Title_upper"))


def top_worldwide_gross(movies: DataFrame, k: int = 10) -> DataFrame:
    """The k rows with the highest worldwide gross, numbered, ties by title."""
    ranked = top_k_with_position(
        movies.where(F.col("Worldwide_Gross").isNotNull()).select("Title", "Worldwide_Gross"),
        [F.col("Worldwide_Gross").desc(), F.col("Title").asc()],
        k,
    )
    return ranked.select(F.col("position").cast("int"), "Title", "Worldwide_Gross")


def releases_per_year(movies: DataFrame) -> DataFrame:
    """Movie rows per parsed release year; unparseable or missing dates form one null group."""
    year = F.year(dates.parse_date_multi("Release_Date")).alias("release_year")
    return movies.groupBy(year).agg(F.count(F.lit(1)).alias("n_movies"))


def missing_rotten_rating(movies: DataFrame) -> DataFrame:
    """Movies without a Rotten Tomatoes rating."""
    return movies.where(F.col("Rotten_Tomatoes_Rating").isNull()).select("Title", "IMDB_Rating", "Major_Genre")


def genre_summary(movies: DataFrame) -> DataFrame:
    """Movies and mean rating per genre, ordered by the mean."""
    return (
        movies.groupBy("Major_Genre")
        .agg(F.count(F.lit(1)).alias("All_movies"), F.avg("IMDB_Rating").cast("double").alias("Avg_Rating"))
        .orderBy(F.col("Avg_Rating").asc_nulls_first())
    )


def genre_counts(movies: DataFrame) -> DataFrame:
    """Movie rows per genre; a missing genre is its own group."""
    return movies.groupBy("Major_Genre").agg(F.count(F.lit(1)).alias("count"))


def rating_correlation(movies: DataFrame) -> DataFrame:
    """Pearson correlation of the two ratings, missing as zero and skipped."""
    return movies.agg(
        correlation("Rotten_Tomatoes_Rating", "IMDB_Rating", nulls="zero").alias("corr_nulls_zero"),
        correlation("Rotten_Tomatoes_Rating", "IMDB_Rating", nulls="skip").alias("corr_skip_nulls"),
    )


def load_json_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Movies from JSON lines with the declared movie schema; absent keys read as null."""
    return files.read_json(spark, path, tables.MOVIES)


# ---------------------------------------------------------------- jobs


def _movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.load(spark, sf_dir, "movies")


def _job(fn):
    """A job that loads the movies table and runs ``fn``; keyword parameters pass through."""

    def job(spark: SparkSession, sf_dir: str, **params) -> DataFrame:
        return fn(_movies(spark, sf_dir), **params)

    job.__name__ = fn.__name__ + "_job"
    job.__doc__ = fn.__doc__
    return job


total_gross_column_job = _job(total_gross_column)
combined_rating_job = _job(combined_rating)
rating_coalesce_job = _job(rating_coalesce)
sorted_by_rating_job = _job(sorted_by_rating)
drop_incomplete_job = _job(drop_incomplete)
fill_defaults_job = _job(fill_defaults)
release_dates_job = _job(release_dates)
unparsed_release_dates_job = _job(unparsed_release_dates)
genre_average_filled_job = _job(genre_average_filled)
distinct_genres_filled_job = _job(distinct_genres_filled)
dramas_above_job = _job(dramas_above)
good_comedies_job = _job(good_comedies)
total_profit_job = _job(total_profit)
distinct_directors_job = _job(distinct_directors)
us_gross_mean_stddev_job = _job(us_gross_mean_stddev)
director_rating_gross_job = _job(director_rating_gross)
null_functions_job = _job(null_functions)
title_words_job = _job(title_words)
profit_struct_job = _job(profit_struct)
titles_upper_job = _job(titles_upper)
top_worldwide_gross_job = _job(top_worldwide_gross)
missing_rotten_rating_job = _job(missing_rotten_rating)
genre_summary_job = _job(genre_summary)
genre_counts_job = _job(genre_counts)
rating_correlation_job = _job(rating_correlation)
releases_per_year_job = _job(releases_per_year)
us_gross_mean_missing_zero_job = _job(us_gross_mean_missing_zero)
overview_job = _job(overview)
title_and_release_job = _job(title_and_release)
best_movie_per_director_job = _job(best_movie_per_director)


def approx_distinct_job(spark: SparkSession, sf_dir: str, column: str = "Major_Genre", rsd: float = 0.05) -> DataFrame:
    """Estimated and exact distinct values of one movies column."""
    return distinct_estimate(_movies(spark, sf_dir), column, rsd)


# ------------------------------------------------- reference SQL (DuckDB)

MOVIE_TOTAL_GROSS_SQL = """
SELECT Title, US_Gross, Worldwide_Gross, US_DVD_Sales, US_Gross + Worldwide_Gross AS Total_profit FROM movies
"""
MOVIE_COMBINED_RATING_SQL = """
SELECT Title, Rotten_Tomatoes_Rating / 10.0 + IMDB_Rating / 2.0 AS combined_rating FROM movies
"""
MOVIE_RATING_COALESCE_SQL = """
SELECT Title, Rotten_Tomatoes_Rating, IMDB_Rating,
       coalesce(CAST(Rotten_Tomatoes_Rating AS DOUBLE), IMDB_Rating * 10) AS rating FROM movies
"""
MOVIES_SORTED_NULLS_LAST_SQL = "SELECT Title, IMDB_Rating FROM movies ORDER BY IMDB_Rating DESC NULLS LAST"
MOVIES_DROP_INCOMPLETE_SQL = """
SELECT Title, IMDB_Rating FROM movies
WHERE Title IS NOT NULL AND IMDB_Rating IS NOT NULL AND NOT isnan(IMDB_Rating)
"""
MOVIES_FILL_DEFAULTS_SQL = """
SELECT Title, coalesce(Director, 'Unknown') AS Director,
       coalesce(Rotten_Tomatoes_Rating, 10) AS Rotten_Tomatoes_Rating,
       coalesce(IMDB_Rating, 0.0) AS IMDB_Rating FROM movies
"""
GENRE_AVERAGE_RATING_FILLED_SQL = """
SELECT coalesce(Major_Genre, 'unknown') AS genre, avg(coalesce(IMDB_Rating, 0.0)) AS rating
FROM movies GROUP BY 1
"""
DISTINCT_GENRES_FILLED_SQL = "SELECT DISTINCT coalesce(Major_Genre, 'unknown') AS genre FROM movies"
DRAMAS_RATED_ABOVE_SIX_SQL = """
SELECT Title AS title, coalesce(Major_Genre, 'unknown') AS genre, coalesce(IMDB_Rating, 0.0) AS rating
FROM movies WHERE coalesce(Major_Genre, 'unknown') = 'Drama' AND coalesce(IMDB_Rating, 0.0) > 6
"""
GOOD_COMEDIES_SQL = "SELECT Title, IMDB_Rating FROM movies WHERE Major_Genre = 'Comedy' AND IMDB_Rating > 6"
MOVIES_TOTAL_PROFIT_SQL = "SELECT CAST(sum(US_Gross + Worldwide_Gross) AS BIGINT) AS Total_Profit FROM movies"
DISTINCT_DIRECTORS_SQL = "SELECT count(DISTINCT Director) AS n_directors FROM movies"
US_GROSS_MEAN_STDDEV_SQL = """
SELECT avg(US_Gross) AS mean_us_gross, stddev_samp(US_Gross) AS stddev_us_gross FROM movies
"""
DIRECTOR_RATING_GROSS_SQL = """
SELECT Director, avg(IMDB_Rating) AS Avg_Rating, avg(US_Gross) AS Avg_Gross
FROM movies GROUP BY Director ORDER BY Avg_Rating DESC NULLS LAST
"""
MOVIES_NULL_FUNCTIONS_SQL = """
SELECT Title, IMDB_Rating, Rotten_Tomatoes_Rating,
       coalesce(CAST(Rotten_Tomatoes_Rating AS DOUBLE), IMDB_Rating * 10) AS ifnull_rating,
       coalesce(CAST(Rotten_Tomatoes_Rating AS DOUBLE), IMDB_Rating * 10) AS nvl_rating,
       CASE WHEN CAST(Rotten_Tomatoes_Rating AS DOUBLE) = IMDB_Rating * 10 THEN NULL
            ELSE Rotten_Tomatoes_Rating END AS nullif_rating,
       CASE WHEN Rotten_Tomatoes_Rating IS NOT NULL THEN IMDB_Rating * 10 ELSE 0.0 END AS nvl2_rating
FROM movies
"""
MOVIE_TITLE_WORDS_SQL = """
SELECT Title, string_split(Title, ' ') AS Title_Words, string_split(Title, ' ')[1] AS first_word,
       CAST(len(string_split(Title, ' ')) AS INTEGER) AS word_count,
       list_contains(string_split(Title, ' '), 'Love,') AS has_love
FROM movies
"""
MOVIE_PROFIT_STRUCT_SQL = """
SELECT Title, {'US_Gross': US_Gross, 'Worldwide_Gross': Worldwide_Gross} AS Profit, US_Gross AS US_Profit FROM movies
"""
MOVIE_TITLES_UPPER_SQL = "SELECT upper(Title) AS Title_upper FROM movies"
MOVIES_TOP_WORLDWIDE_GROSS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Worldwide_Gross DESC, Title ASC) AS INTEGER) AS position,
       Title, Worldwide_Gross
FROM movies WHERE Worldwide_Gross IS NOT NULL
ORDER BY Worldwide_Gross DESC, Title ASC LIMIT 10
"""
MOVIES_MISSING_ROTTEN_RATING_SQL = """
SELECT Title, IMDB_Rating, Major_Genre FROM movies WHERE Rotten_Tomatoes_Rating IS NULL
"""
GENRE_SUMMARY_SQL = """
SELECT Major_Genre, count(*) AS All_movies, avg(IMDB_Rating) AS Avg_Rating
FROM movies GROUP BY Major_Genre ORDER BY Avg_Rating ASC NULLS FIRST
"""
GENRE_MOVIE_COUNTS_SQL = "SELECT Major_Genre, count(*) AS count FROM movies GROUP BY Major_Genre"
RATING_CORRELATION_SQL = """
SELECT
  CASE WHEN stddev_samp(coalesce(Rotten_Tomatoes_Rating, 0)) > 0 AND stddev_samp(coalesce(IMDB_Rating, 0)) > 0
       THEN corr(coalesce(Rotten_Tomatoes_Rating, 0), coalesce(IMDB_Rating, 0)) END AS corr_nulls_zero,
  CASE WHEN stddev_samp(CASE WHEN IMDB_Rating IS NOT NULL THEN Rotten_Tomatoes_Rating END) > 0
        AND stddev_samp(CASE WHEN Rotten_Tomatoes_Rating IS NOT NULL THEN IMDB_Rating END) > 0
       THEN corr(Rotten_Tomatoes_Rating, IMDB_Rating) END AS corr_skip_nulls
FROM movies
"""
MOVIE_RELEASE_DATES_SQL = """
WITH parsed AS (
  SELECT Title, Release_Date,
    CAST(coalesce(
      CASE WHEN regexp_full_match(Release_Date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}') THEN
        try_strptime(split_part(Release_Date, '-', 1) || '-' || split_part(Release_Date, '-', 2) || '-' ||
          CASE WHEN 2000 + CAST(split_part(Release_Date, '-', 3) AS INTEGER) > 2030 THEN '19' ELSE '20' END ||
          split_part(Release_Date, '-', 3), '%d-%b-%Y') END,
      CASE WHEN regexp_full_match(Release_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN
        try_strptime(Release_Date, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(Release_Date, '[A-Za-z]+, [0-9]{4}') THEN
        try_strptime(Release_Date, '%B, %Y') END
    ) AS DATE) AS Actual_Release
  FROM movies)
SELECT Title, Release_Date, Actual_Release,
       (DATE '2025-01-01' - Actual_Release) / 365.0 AS Movie_age
FROM parsed
"""
MOVIES_UNPARSED_RELEASE_DATES_SQL = (
    "SELECT Title, Release_Date FROM (" + MOVIE_RELEASE_DATES_SQL + ") WHERE Actual_Release IS NULL"
)
MOVIES_PER_RELEASE_YEAR_SQL = (
    "SELECT year(Actual_Release) AS release_year, count(*) AS n_movies FROM ("
    + MOVIE_RELEASE_DATES_SQL + ") GROUP BY 1"
)
MOVIES_US_GROSS_MISSING_ZERO_SQL = """
SELECT count(*) AS n_movies, count(US_Gross) AS n_with_gross, avg(US_Gross) AS mean_present,
       avg(coalesce(US_Gross, 0)) AS mean_missing_zero FROM movies
"""
MOVIES_OVERVIEW_SQL = """
SELECT count(*) AS n_movies, count(Major_Genre) AS n_with_genre, count(DISTINCT Major_Genre) AS n_genres,
       min(IMDB_Rating) AS min_imdb, max(IMDB_Rating) AS max_imdb, CAST(sum(US_Gross) AS BIGINT) AS sum_us_gross,
       avg(Rotten_Tomatoes_Rating) AS avg_rotten_tomatoes, stddev_samp(Rotten_Tomatoes_Rating) AS stddev_rotten_tomatoes
FROM movies
"""
MOVIES_TITLE_RELEASE_SQL = "SELECT Title, Release_Date FROM movies"
BEST_MOVIE_PER_DIRECTOR_SQL = """
SELECT Director, Title, IMDB_Rating FROM (
  SELECT Director, Title, IMDB_Rating,
         row_number() OVER (PARTITION BY Director ORDER BY IMDB_Rating DESC, Title ASC) AS rn
  FROM movies WHERE Director IS NOT NULL AND IMDB_Rating IS NOT NULL)
WHERE rn = 1
"""
