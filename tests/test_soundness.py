"""Sound and quarantined rows, against the rules applied row by row."""

from collections import Counter

import pytest

from strata.jobs import layers
from strata.plans.layers import Layers
from strata.plans.soundness import RULES, judged

TABLES = ("silver_customers", "silver_parts", "silver_orders", "silver_lineitems")


def plain_reasons(tables):
    """(table, reason) of every row, from lists of dicts."""
    customers = {row["customer_key"] for row in tables["silver_customers"]}
    kept_orders = set()

    def reason(name, row, seen):
        if name == "silver_lineitems":
            key, amount, known = row["order_key"], row["quantity"], row["order_key"] in kept_orders
        elif name == "silver_orders":
            key = None if row["customer_key"] is None else row["order_key"]
            amount, known = row["total_price"], row["customer_key"] in customers
        else:
            key, amount, known = row[f"{name[7:-1]}_key"], None, True
        if key is None:
            return "not_null"
        if not known:
            return "relationships"
        if amount is not None and amount < 0:
            return "between"
        if name != "silver_lineitems" and key in seen:
            return "unique"
        seen.add(key)
        return "kept"

    for name in TABLES:
        seen = set()
        for row in tables[name]:
            yield name, reason(name, row, seen)
        if name == "silver_orders":
            kept_orders |= seen


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reasons_equal_the_rules_row_by_row(spark, request, folder):
    source = request.getfixturevalue(folder)
    silver = Layers(spark, source)
    tables = {name: [row.asDict() for row in silver[name].collect()] for name in TABLES}
    found = layers.silver_quarantine(spark, source).collect()
    assert {(r["model_name"], r["reason"]): r["row_count"] for r in found} == Counter(
        plain_reasons(tables))


def test_sound_rows_have_one_row_a_key_and_known_parents(spark, odd):
    layers.silver_quarantine(spark, odd)
    orders = spark.table("silver_sound.silver_orders")
    customers = spark.table("silver_sound.silver_customers")
    lines = spark.table("silver_sound.silver_lineitems")
    assert orders.count() == orders.select("order_key").distinct().count() > 0
    assert customers.count() == customers.select("customer_key").distinct().count() > 0
    assert orders.join(customers, "customer_key", "left_anti").count() == 0
    assert lines.join(orders, "order_key", "left_anti").count() == 0
    assert spark.table("silver_quarantine.silver_orders").where("reason = 'kept'").count() == 0


def test_lines_are_not_sorted_to_find_their_orders(spark, capsys):
    # Made-up lines and orders for the test.
    lines = spark.createDataFrame(
        [(1, 5), (1, 5), (2, 5), (3, -1), (None, 5)], "order_key long, quantity int")
    orders = spark.createDataFrame([(1,), (3,)], "order_key long")
    found = judged(lines, RULES["silver_lineitems"], orders)
    found.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    assert Counter(row["reason"] for row in found.collect()) == {
        "kept": 2, "relationships": 1, "between": 1, "not_null": 1}
