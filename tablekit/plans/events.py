"""Reports on events, whose properties are free-form JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit import tables


def property_report(events: DataFrame, field: str = "k") -> DataFrame:
    """Per event type, how often a field at the top level of ``props`` is usable, and the mean of its numbers.

    Every row is one of numbers, others (any other value), nulls (a JSON null),
    missing (an object without the field) or unreadable (no JSON object).
    """
    path = "$['" + field.replace("\\", "\\\\").replace("'", "\\'") + "']"
    keys = F.json_object_keys("props")
    # An object that names some key twice is read for the one field alone.
    twice = F.size(keys) > F.size(F.array_distinct(keys))
    whole = F.try_parse_json("props")
    alone = F.from_json("props", f"`{field.replace('`', '``')}` variant")[field]
    value = F.when(whole.isNotNull(), F.try_variant_get(whole, path, "variant")).when(twice, alone)
    read = events.select(
        "event_type", (keys.isNotNull() & (whole.isNotNull() | twice) & F.col("props").rlike(r"\}\s*$")).alias("is_object"), F.array_contains(keys, field).alias("named"), value.alias("value")
    )
    kind = F.schema_of_variant("value")
    number = kind.rlike("^(BIGINT|DOUBLE|DECIMAL)")
    case = (
        F.when(~F.coalesce("is_object", F.lit(False)), "unreadable").when(~F.col("named"), "missing").when(F.is_variant_null("value"), "nulls").when(number, "numbers").otherwise("others")
    )
    judged = read.select("event_type", case.alias("case"), F.when(number, F.try_variant_get("value", "$", "double")).alias("number"))
    counts = [F.count_if(F.col("case") == c).alias(c) for c in ("numbers", "others", "nulls", "missing", "unreadable")]
    return judged.groupBy("event_type").agg(*counts, F.avg(F.when(F.col("case") == "numbers", F.col("number"))).alias("average"))


def property_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return property_report(tables.load(spark, base_dir, "events"))


EVENT_PROPERTY_REPORT_SQL = """
SELECT event_type, count(*) FILTER (kind = 'numbers') AS numbers, count(*) FILTER (kind = 'others') AS others,
       count(*) FILTER (kind = 'nulls') AS nulls, count(*) FILTER (kind = 'missing') AS missing,
       count(*) FILTER (kind = 'unreadable') AS unreadable, avg(number) FILTER (kind = 'numbers') AS average
FROM (
    SELECT event_type, TRY_CAST(CASE WHEN json_valid(props) THEN json_extract_string(props, '$.k') END AS DOUBLE) AS number,
           CASE WHEN NOT coalesce(json_valid(props), false) THEN 'unreadable' WHEN json_type(props) <> 'OBJECT' THEN 'unreadable'
                WHEN json_type(props, '$.k') IS NULL THEN 'missing' WHEN json_type(props, '$.k') = 'NULL' THEN 'nulls'
                WHEN json_type(props, '$.k') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'numbers' ELSE 'others' END AS kind
    FROM events
)
GROUP BY event_type
"""
