"""How customers move between value segments from one year-end to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.quantiles import exact_tiles
from strata.plans.marts import RFM_TILES, rfm_segment
from strata.session import checkpoint_root

NEW = "new"


def year_end_metrics(customers: DataFrame, orders: DataFrame, first_year: int,
                     last_year: int) -> DataFrame:
    """(year, customer_key, total_orders, total_order_value, days_since_last_order), cumulative.

    A known customer has a row for each year-end from that of the first order on. An order counts
    once, from its first date; all its rows add to the value. Orders without a date don't count.

    Orders are summed by customer and year first. Only these few rows are then carried on to later
    year-ends, so the orders are read for all years at once.
    """
    year = F.greatest(F.year("order_date"), F.lit(first_year)).alias("year")
    dated = orders.where(F.col("customer_key").isNotNull() & (F.year("order_date") <= last_year))
    by_order = dated.groupBy("customer_key", "order_key", year).agg(
        F.sum("total_price").alias("value"), F.max("order_date").alias("last"))
    earliest = F.min("year").over(Window.partitionBy("customer_key", "order_key"))
    is_new = F.col("order_key").isNotNull() & (F.col("year") == F.col("earliest"))
    by_year = by_order.withColumn("earliest", earliest).groupBy("customer_key", "year").agg(
        F.count_if(is_new).alias("orders"), F.sum("value").alias("value"), F.max("last").alias("last"))
    known = customers.where(F.col("customer_key").isNotNull()).select("customer_key").distinct()
    later = by_year.join(known, "customer_key", "left_semi").withColumn(
        "year", F.explode(F.sequence("year", F.lit(last_year))))
    return later.groupBy("year", "customer_key").agg(
        F.sum("orders").alias("total_orders"), F.sum("value").cast("decimal(38,2)").alias(
            "total_order_value"), F.max("last").alias("last")).select(
        "year", "customer_key", "total_orders", "total_order_value",
        F.date_diff(F.make_date("year", F.lit(12), F.lit(31)), "last").alias("days_since_last_order"))


def year_end_segments(customers: DataFrame, orders: DataFrame, first_year: int,
                      last_year: int) -> DataFrame:
    """``year_end_metrics`` with each customer's ``segment``, scored among that year's customers."""
    checkpoint_root(orders.sparkSession)
    metrics = year_end_metrics(customers, orders, first_year, last_year).checkpoint()
    scored = exact_tiles(metrics, RFM_TILES, "customer_key", 5, group="year")
    return scored.withColumn("segment", rfm_segment()).drop("r_score", "f_score", "m_score")


def segment_migration(segments: DataFrame) -> DataFrame:
    """Customers and their order value by year, segment and the segment a year earlier."""
    before = F.lag("segment").over(Window.partitionBy("customer_key").orderBy("year"))
    return segments.withColumn("previous_segment", F.coalesce(before, F.lit(NEW))).groupBy(
        "year", "previous_segment", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_order_value").cast(
            "decimal(38,2)").alias("total_order_value"))
