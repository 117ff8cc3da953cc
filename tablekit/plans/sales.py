"""Reports and upkeep of the sales tables: subtotals, price quantiles, customers over any span of months, corrected months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit import tables
from tablekit.session import fresh_folder


def sales_subtotals(lines: DataFrame, orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Orders and revenue by nation, by region and in all, each per year and over all years.

    Lines are added up per order first, so only one row per order is joined,
    and the six levels are drawn from one small table. Sums are decimal, so
    those of each level add up to the same total. ``area`` and ``span``
    tell a subtotal from a group whose region, nation or year is unknown.
    """
    revenue = F.coalesce(F.col("l_extendedprice") * (1 - F.col("l_discount")), F.lit(0.0))
    per_order = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.sum(revenue.cast("decimal(28, 8)")).alias("revenue"))
    placed = (
        per_order.join(orders.select("o_orderkey", F.col("o_custkey").alias("c_custkey"), F.year("o_orderdate").alias("year")), "o_orderkey", "left")
        .join(customers.select("c_custkey", F.col("c_nationkey").alias("n_nationkey")), "c_custkey", "left")
        .join(nations.select("n_nationkey", F.col("n_name").alias("nation"), F.col("n_regionkey").alias("r_regionkey")), "n_nationkey", "left")
        .join(regions.select("r_regionkey", F.col("r_name").alias("region")), "r_regionkey", "left")
    )
    finest = placed.groupBy("region", "nation", "year").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    levels = [[*area, *span] for area in (["region", "nation"], ["region"], []) for span in (["year"], [])]
    totals = finest.groupingSets([[F.col(c) for c in level] for level in levels], "region", "nation", "year").agg(
        F.when(F.grouping("nation") == 0, "nation").when(F.grouping("region") == 0, "region").otherwise("all").alias("area"),
        F.when(F.grouping("year") == 0, "year").otherwise("all").alias("span"),
        F.sum("orders").alias("orders"), F.sum("revenue").cast("double").alias("revenue"),
    )
    return totals.where("orders > 0").select("area", "span", "region", "nation", "year", "orders", "revenue")


def brand_price_quantiles(lines: DataFrame, parts: DataFrame, error: float = 0.002) -> DataFrame:
    """Number of lines and the 5, 50 and 95 percent quantiles of their prices per brand and month of shipping.

    Each quantile is a price of the group whose rank is off by at most
    ``error`` of the lines. Groups are summed up as sketches in every task, so
    no task has all prices of a brand.
    """
    priced = lines.where("l_extendedprice IS NOT NULL AND l_shipdate IS NOT NULL").select(
        F.col("l_partkey").alias("p_partkey"), F.trunc("l_shipdate", "month").alias("month"), F.col("l_extendedprice").alias("price")
    )
    branded = priced.join(parts.select("p_partkey", F.col("p_brand").alias("brand")), "p_partkey", "left")
    quantiles = F.percentile_approx("price", [0.05, 0.5, 0.95], int(1 / error)).alias("q")
    made = branded.groupBy("brand", "month").agg(F.count(F.lit(1)).alias("n_lines"), quantiles)
    return made.select("brand", "month", "n_lines", *[F.col("q")[k].alias(n) for k, n in enumerate(("p05", "p50", "p95"))])


def store_customer_summaries(orders: DataFrame, folder: str, precision: int = 12) -> None:
    """Write a summary of the customers of each month: ``month`` and ``summary``, of at most 2**precision bytes or so."""
    known = orders.where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL")
    months = known.groupBy(F.trunc("o_orderdate", "month").alias("month")).agg(F.hll_sketch_agg("o_custkey", F.lit(precision)).alias("summary"))
    months.write.mode("overwrite").parquet(folder)


def customers_in_spans(summaries: DataFrame) -> DataFrame:
    """Estimated customers between any two months that have a summary, both included.

    The relative standard error is about 1.04 / sqrt(2**precision), 1.6 percent
    by default. A span ending a month later takes in one more summary.
    """
    first = summaries.agg(F.min("month")).first()[0]
    starts = F.explode(F.sequence(F.lit(first).cast("date"), "month", F.expr("INTERVAL 1 MONTH"))).alias("first_month")
    spans = summaries.select(starts, F.col("month").alias("last_month"), "summary")
    spans = spans.join(summaries.select(F.col("month").alias("first_month")), "first_month", "left_semi")
    so_far = F.hll_union_agg("summary").over(Window.partitionBy("first_month").orderBy("last_month"))
    return spans.select("first_month", "last_month", F.hll_sketch_estimate(so_far).cast("double").alias("customers"))


def replace_months(orders: DataFrame, folder: str) -> None:
    """Store orders by month; each month found in ``orders`` replaces what the folder had of it.

    Files of all other months stay as they are. Orders without a date are a
    month of their own. The same delivery can be stored again.
    """
    by_month = orders.withColumn("stored_month", F.date_format("o_orderdate", "yyyy-MM"))
    by_month.repartition("stored_month", F.pmod(F.xxhash64("o_orderkey"), F.lit(8))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("stored_month").parquet(folder)


def stored_orders(spark: SparkSession, folder: str) -> DataFrame:
    """All orders stored by ``replace_months``."""
    return spark.read.parquet(folder).drop("stored_month")


def sales_subtotals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_subtotals(*[tables.load(spark, base_dir, t) for t in ("lineitem", "orders", "customer", "nation", "region")])


def brand_price_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_price_quantiles(tables.load(spark, base_dir, "lineitem"), tables.load(spark, base_dir, "part"))


def customers_per_span_job(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = fresh_folder(spark, "customer-summaries")
    store_customer_summaries(tables.load(spark, base_dir, "orders"), folder)
    return customers_in_spans(spark.read.parquet(folder))


SALES_SUBTOTALS_SQL = """
SELECT CASE WHEN grouping(n_name) = 0 THEN 'nation' WHEN grouping(r_name) = 0 THEN 'region' ELSE 'all' END AS area,
       CASE WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS span,
       r_name AS region, n_name AS nation, year, count(DISTINCT l_orderkey) AS orders, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM (
    SELECT l_orderkey, CAST(coalesce(l_extendedprice * (1 - l_discount), 0) AS DECIMAL(28, 8)) AS revenue, CAST(year(o_orderdate) AS INTEGER) AS year, n_name, r_name
    FROM lineitem
    LEFT JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
)
GROUP BY GROUPING SETS ((r_name, n_name, year), (r_name, n_name), (r_name, year), (r_name), (year), ())
"""
ORDERS_MONTH_REFRESH_SQL = """
SELECT o_orderkey, o_custkey, CASE WHEN replaced THEN 'F' ELSE o_orderstatus END AS o_orderstatus, o_totalprice, o_orderdate, o_orderpriority
FROM (SELECT *, coalesce(strftime(o_orderdate, '%Y-%m') IN ('1998-03', '1999-07'), false) AS replaced FROM orders)
WHERE NOT replaced OR o_orderkey % 2 = 0
"""
