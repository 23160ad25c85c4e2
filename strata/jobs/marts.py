"""Jobs that publish the gold marts, and the steps of the customer value scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import marts
from strata.plans.build import publish
from strata.plans.layers import Layers
from strata.plans.reconciliation import money_ledger
from strata.plans.segments import segment_migration, year_end_segments
from strata.sources.feeds import read_declared

AS_OF = marts.DEFAULT_AS_OF


def _silver(spark: SparkSession, source_dir: str) -> Layers:
    return Layers(spark, source_dir)


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer with an order: distinct orders, order value, first and last order date."""
    return publish(spark, source_dir, "gold_customer_order_summary").orderBy("customer_key")


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sold part: total quantity and net revenue."""
    return publish(spark, source_dir, "gold_product_performance")


def customer_order_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer key of the orders: distinct orders, value sum and mean, dates."""
    return marts.customer_order_metrics(_silver(spark, source_dir)["silver_orders"])


def customer_line_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer key: line quantities, counts, distinct parts and brands, revenue."""
    s = _silver(spark, source_dir)
    return marts.customer_line_metrics(s["silver_orders"], s["silver_lineitems"], s["silver_parts"])


def _profile(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    s = _silver(spark, source_dir)
    return marts.profile_from_silver(
        s["silver_customers"], s["silver_orders"], s["silver_lineitems"], s["silver_parts"], as_of
    )


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows with order and line metrics and behaviour columns as of 1999-01-01."""
    return _profile(spark, source_dir)


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact recency, frequency and monetary quintiles over all profile rows."""
    return marts.rfm_scores(_profile(spark, source_dir))


def rfm_scores_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quintiles from approximate split points, for very large customer bases."""
    return marts.rfm_scores_approx(_profile(spark, source_dir))


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM code and named segment for every scored profile row."""
    return marts.rfm_segments(marts.rfm_scores(_profile(spark, source_dir)))


def customer_value_behaviour(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship 28-column customer value table, ordered by customer key."""
    mart = publish(spark, source_dir, "gold_customer_value_behaviour", AS_OF)
    return mart.orderBy(mart["customer_key"].asc_nulls_last())


def mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the money totals of the order summary and product performance follow from their feeds."""
    silver = _silver(spark, source_dir)
    orders, customers, lines, parts = (read_declared(spark, source_dir, name) for name in (
        "raw_orders", "raw_customer", "raw_lineitem", "raw_part"))
    summary = marts.customer_order_summary(silver["silver_customers"], silver["silver_orders"])
    products = marts.product_performance(silver["silver_parts"], silver["silver_lineitems"])
    return money_ledger(
        "gold_customer_order_summary", orders, F.col("o_totalprice"), "o_custkey", customers,
        "c_custkey", summary.agg(F.sum("total_order_value"))).union(money_ledger(
            "gold_product_performance", lines, F.col("l_extendedprice") * (1 - F.col("l_discount")),
            "l_partkey", parts, "p_partkey", products.agg(F.sum("net_revenue"))))


def customer_segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """How customers moved between segments at the year-ends of 1992 to 1998."""
    silver = _silver(spark, source_dir)
    return segment_migration(
        year_end_segments(silver["silver_customers"], silver["silver_orders"], 1992, 1998))
