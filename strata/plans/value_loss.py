"""What customer segments lose to discounts and returns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(38,4)"
AMOUNTS = ("gross_revenue", "discount_loss", "returned_revenue", "kept_revenue")


def segment_value_loss(segments: DataFrame, orders: DataFrame, lines: DataFrame,
                       until: dt.date) -> DataFrame:
    """Per segment: customers, gross revenue, and how it divides into loss, returns and the rest.

    ``segments`` holds each customer once. Lines belong to the customers of their orders dated
    ``until`` or before; a repeated order doesn't repeat its lines. Lines without a price or discount
    are left out. Lines are summed by order before they meet anything else.
    """
    price, discount = F.col("extended_price"), F.col("discount")
    net, returned = price * (1 - discount), F.col("return_flag").eqNullSafe("R")
    by_order = lines.where(price.isNotNull() & discount.isNotNull()).groupBy("order_key").agg(
        F.sum(price).alias("gross_revenue"), F.sum(price * discount).alias("discount_loss"),
        F.sum(F.when(returned, net)).alias("returned_revenue"),
        F.sum(F.when(~returned, net)).alias("kept_revenue"))
    owners = orders.where(F.col("order_date") <= F.lit(until)).select(
        "order_key", "customer_key").distinct()
    by_customer = owners.join(by_order, "order_key").groupBy("customer_key").agg(
        *(F.sum(name).alias(name) for name in AMOUNTS))
    return segments.select("customer_key", "segment").join(by_customer, "customer_key", "left").groupBy(
        "segment").agg(F.count(F.lit(1)).alias("customers"), *(
            F.coalesce(F.sum(name), F.lit(0)).cast(MONEY).alias(name) for name in AMOUNTS))
