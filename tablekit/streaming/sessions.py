"""Sessions of users, from events that stream in in any order.

A session depends on all events around it: a late one may join two sessions.
So the stream stores what a session is made of, each file once, and sessions
are drawn from that. A user's time line is cut into days; the last event and the
last start of a session are carried from day to day, so that a user with a large
share of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"


def store_events(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, max_files_per_batch: int = 100) -> None:
    """Take every Parquet file of events that has arrived since the last call; returns when done.

    The checkpoint folder records what was taken, so a stopped run is resumed
    without loss or repetition. Events without a user or a time are left out.
    """
    arriving = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", max_files_per_batch).parquet(source_dir)
    known = arriving.where("user_id IS NOT NULL AND ts IS NOT NULL")
    known.writeStream.format("parquet").option("path", target_dir).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()


def stored_sessions(spark: SparkSession, target_dir: str, gap: str = "2 hours") -> DataFrame:
    """Sessions of all events stored so far."""
    return sessions(spark.read.schema(EVENTS).parquet(target_dir), gap)


def sessions(events: DataFrame, gap: str = "2 hours") -> DataFrame:
    """user_id, session_start, session_end, events and purchases of each session.

    Two events that follow each other belong together when they are at most
    ``gap`` apart. Events are counted by their distinct ids, so rows that come
    twice change nothing.
    """
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", "ts", "event_id", (F.col("event_type") == "purchase").alias("bought")).distinct()
    times = known.select("user_id", "ts", F.to_date("ts").alias("day")).distinct()
    in_day, by_day = Window.partitionBy("user_id", "day").orderBy("ts"), Window.partitionBy("user_id").orderBy("day")
    last = times.groupBy("user_id", "day").agg(F.max("ts").alias("last")).select("user_id", "day", F.lag("last").over(by_day).alias("carried"))
    before = F.coalesce(F.lag("ts").over(in_day), "carried")
    marked = times.join(last, ["user_id", "day"]).withColumn("before", before)
    opened = marked.select("user_id", "day", "ts", F.when(F.col("before").isNull() | (F.col("ts") > F.col("before") + F.expr(f"INTERVAL {gap}")), F.col("ts")).alias("opens"))
    latest = opened.groupBy("user_id", "day").agg(F.max("opens").alias("opens")).select(
        "user_id", "day", F.max("opens").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("open_before")
    )
    placed = opened.join(latest, ["user_id", "day"]).select("user_id", "ts", F.coalesce(F.max("opens").over(in_day), "open_before").alias("session_start"))
    return known.join(placed, ["user_id", "ts"]).groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count_distinct("event_id").alias("events"), F.count_distinct(F.when(F.col("bought"), F.col("event_id"))).alias("purchases")
    )


EVENT_SESSIONS_SQL = """
WITH known AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 2 HOURS AS apart
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (apart) OVER (PARTITION BY user_id ORDER BY ts) AS nth FROM known
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, nth
"""
