"""Moves between segments, against scoring every year-end by itself in plain Python."""

import datetime as dt
from collections import Counter

import pytest

from strata.jobs import marts
from strata.plans.layers import Layers


def segment(r, f, m):
    if r >= 4 and f >= 4:
        return "champions" if m >= 4 else "loyal_customers"
    if r >= 4 and f <= 2:
        return "new_or_promising"
    if r <= 2 and f >= 4 and m >= 4:
        return "at_risk_high_value"
    return "hibernating_low_value" if max(r, f, m) <= 2 else "core_customers"


def segments_at(year, keys, orders):
    """Each customer's segment and order value at the end of one year."""
    end, own = dt.date(year, 12, 31), {}
    for order in orders:
        if order["customer_key"] in keys and order["order_date"] and order["order_date"] <= end:
            own.setdefault(order["customer_key"], []).append(order)
    values = {}
    for key, some in own.items():
        prices = [o["total_price"] for o in some if o["total_price"] is not None]
        values[key] = ((end - max(o["order_date"] for o in some)).days,
                       len({o["order_key"] for o in some}), sum(prices) if prices else None)
    q, m = divmod(len(own), 5)
    tiles = [k + 1 for k in range(5) for _ in range(q + (k < m))]
    scores = [dict(zip(sorted(own, key=lambda c: (values[c][i] is None, values[c][i] or 0, c)), tiles))
              for i in range(3)]
    return {c: (segment(6 - scores[0][c], scores[1][c], scores[2][c]), values[c][2]) for c in own}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_migration_equals_scoring_each_year_alone(spark, request, folder):
    source = request.getfixturevalue(folder)
    silver = Layers(spark, source)
    keys = {r["customer_key"] for r in silver["silver_customers"].collect()} - {None}
    orders, before = silver["silver_orders"].collect(), {}
    customers, sums = Counter(), {}
    for year in range(1992, 1999):
        now = segments_at(year, keys, orders)
        for key, (name, value) in now.items():
            move = year, before.get(key, ("new",))[0], name
            customers[move] += 1
            sums[move] = sums.get(move) if value is None else (sums.get(move) or 0) + value
        before = now
    found = marts.customer_segment_migration(spark, source).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {
        move: (n, sums[move]) for move, n in customers.items()}


def test_a_segment_keeps_its_customers_until_the_next_year(spark, sf001):
    found = marts.customer_segment_migration(spark, sf001).collect()
    for year in range(1992, 1998):
        having, leaving = Counter(), Counter()
        for row in found:
            if row["year"] == year:
                having[row["segment"]] += row["customers"]
            if row["year"] == year + 1 and row["previous_segment"] != "new":
                leaving[row["previous_segment"]] += row["customers"]
        assert having == leaving
