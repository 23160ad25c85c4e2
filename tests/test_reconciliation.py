"""The ledger of a mart's money total."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.jobs import marts
from strata.plans.reconciliation import money_ledger


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_steps_sum_to_the_mart(spark, request, folder):
    rows = marts.mart_reconciliation(spark, request.getfixturevalue(folder)).collect()
    for mart in ("gold_customer_order_summary", "gold_product_performance"):
        steps = {row["step"]: row["amount"] for row in rows if row["mart"] == mart}
        assert len(steps) == 6
        assert steps.pop("mart") == sum(steps.values())
        assert steps["distinct"] > 0


def test_each_step_on_made_up_orders(spark):
    orders = spark.createDataFrame(
        [(1, 10), (1, 10), (2, 5), (None, 7), (9, 100), (2, None)], "customer int, price int")
    customers = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (None, "c")], "id int, name string")
    total = orders.join(customers, F.col("customer") == F.col("id")).agg(F.sum("price"))
    rows = money_ledger("m", orders, F.col("price"), "customer", customers, "id", total).collect()
    assert {row["step"]: row["amount"] for row in rows} == {
        "distinct": Decimal(122), "repeated": Decimal(10), "no_key": Decimal(-7),
        "unknown_key": Decimal(-100), "multiplied": Decimal(5), "mart": Decimal(30)}


def test_no_rows_give_a_ledger_of_zeros(spark):
    orders = spark.createDataFrame([], "customer int, price int")
    customers = spark.createDataFrame([], "id int")
    rows = money_ledger("m", orders, F.col("price"), "customer", customers, "id",
                        orders.agg(F.sum("price"))).collect()
    assert [row["amount"] for row in rows] == [0] * 6
