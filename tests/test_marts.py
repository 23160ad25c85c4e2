import datetime as dt
from decimal import Decimal as D

import pytest

CUSTOMERS = ("customer_key bigint, customer_name string, nation_key int, phone string, "
             "account_balance decimal(12,2), market_segment string")
ORDERS = ("order_key bigint, customer_key bigint, order_status string, order_date date, "
          "total_price decimal(12,2), order_priority string, ship_priority bigint")
LINES = ("order_key bigint, part_key bigint, quantity decimal(12,2), "
         "extended_price decimal(12,2), discount decimal(12,2), tax decimal(12,2), "
         "return_flag string, line_status string, ship_date date")
PARTS = ("part_key bigint, part_name string, manufacturer string, brand string, "
         "part_type string, size int, retail_price decimal(12,2)")

d = dt.date


def cust(k, name="C", seg="AUTO"):
    return (k, name, 1, None, D("1.00"), seg)


def order(ok, ck, date, price):
    return (ok, ck, "F", date, D(price) if price is not None else None, "1", None)


def line(ok, pk, qty="1.00", price="10.00", disc="0.00", flag="N"):
    return (ok, pk, D(qty), D(price), D(disc), D("0.00"), flag, "O", d(1995, 1, 1))


def part(pk, brand="BRAND 1"):
    return (pk, "P", None, brand, "T", 1, D("1.00"))


@pytest.fixture()
def world(spark):
    # Made-up customers, orders, lines and parts for the test.
    customers = spark.createDataFrame([
        cust(1), cust(2), cust(3), cust(4), cust(5), cust(9),  # 9 has no orders
    ], CUSTOMERS)
    orders = spark.createDataFrame([
        order(10, 1, d(1998, 1, 31), "10.00"), order(10, 1, d(1998, 1, 31), "10.00"),  # copy
        order(20, 2, d(1998, 1, 31), "5.00"), order(21, 2, d(1998, 2, 1), "5.00"),
        order(30, 3, d(1997, 6, 1), "0.00"),
        order(40, 4, d(1997, 6, 1), "8.00"),
        order(50, 5, d(1997, 6, 1), "20.00"),
    ], ORDERS)
    lines = spark.createDataFrame([
        line(20, 7, price="10.01", disc="0.05", flag="R"),
        line(20, 99, flag="R"),           # part unknown to the catalog
        line(21, 7, flag="N"),
        line(30, 7, price="3.00"),
        line(50, 7, flag=" R"),           # not returned: ' R' is not 'R'
        line(999, 7),                      # orphan line: no order
    ], LINES)
    parts = spark.createDataFrame([part(7), part(8, "BRAND 2")], PARTS)
    return customers, orders, lines, parts


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_value_behaviour_scores_equal_a_sorted_list(spark, request, folder):
    from strata.jobs import marts as mart_jobs

    found = mart_jobs.customer_value_behaviour(spark, request.getfixturevalue(folder)).collect()
    assert [r["customer_key"] for r in found] == sorted(r["customer_key"] for r in found)
    order = ("customer_key", "account_balance", "market_segment", "customer_name", "nation_key")
    q, m = divmod(len(found), 5)
    tiles = [k + 1 for k in range(5) for _ in range(q + (k < m))]
    for metric, score in (("total_orders", "f_score"), ("total_order_value", "m_score"),
                          ("days_since_last_order", "r_score")):
        ranked = sorted(found, key=lambda r: [
            x for name in (metric, *order) for x in (r[name] is None, r[name] or 0)] + [
            r[score] if score != "r_score" else -r[score]])
        assert [r[score] if score != "r_score" else 6 - r[score] for r in ranked] == tiles


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_marts_equal_sums_over_paired_rows(spark, request, folder):
    from strata.jobs import marts as mart_jobs
    from strata.plans.layers import Layers

    source = request.getfixturevalue(folder)
    silver = Layers(spark, source)
    orders, lines, bought = {}, {}, {}
    for o in silver["silver_orders"].collect():
        orders.setdefault(o["customer_key"], []).append(o)
    for c in silver["silver_customers"].where("customer_key IS NOT NULL").collect():
        group = bought.setdefault((c["customer_key"], c["customer_name"], c["market_segment"]), [])
        group += orders.get(c["customer_key"], [])
    prices = {key: [o["total_price"] for o in some if o["total_price"] is not None]
              for key, some in bought.items()}
    dates = {key: [o["order_date"] for o in some if o["order_date"]] for key, some in bought.items()}
    assert sorted(map(repr, map(tuple, mart_jobs.customer_order_summary(spark, source).collect()))) == (
        sorted(repr((*key, len({o["order_key"] for o in some}), sum(prices[key]) if prices[key] else None,
                     min(dates[key], default=None), max(dates[key], default=None)))
               for key, some in bought.items() if some))

    for row in silver["silver_lineitems"].where("part_key IS NOT NULL").collect():
        lines.setdefault(row["part_key"], []).append(row)
    sold = {}
    for p in silver["silver_parts"].collect():
        if p["part_key"] in lines:
            sold.setdefault((p["part_key"], p["part_name"], p["brand"]), []).extend(
                lines[p["part_key"]])
    expected = {}
    for key, some in sold.items():
        quantities = [x["quantity"] for x in some if x["quantity"] is not None]
        nets = [x["extended_price"] * (1 - x["discount"]) for x in some
                if x["extended_price"] is not None and x["discount"] is not None]
        expected[key] = (sum(quantities) if quantities else None, sum(nets) if nets else None)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in mart_jobs.product_performance(
        spark, source).collect()} == expected


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_approximate_scores_follow_their_error_law(spark, request, folder):
    from strata.jobs import marts as mart_jobs

    sf = request.getfixturevalue(folder)
    exact = mart_jobs.rfm_scores(spark, sf).collect()
    approx = mart_jobs.rfm_scores_approx(spark, sf).collect()
    n = len(exact)
    assert len(approx) == n
    q, m = divmod(n, 5)
    bounds = [k * (q + 1) if k <= m else m * (q + 1) + (k - m) * q for k in range(1, 5)]

    def positions(rows, metric):
        order = sorted(range(len(rows)), key=lambda i: (rows[i][metric] is None,
                                                        rows[i][metric] or 0, rows[i]["customer_key"]))
        return {i: p + 1 for p, i in enumerate(order)}

    key = lambda r: (r["customer_key"], r["days_since_last_order"], r["total_orders"],
                     r["total_order_value"])
    exact_by = {}
    for r in exact:
        exact_by.setdefault(key(r), []).append(r)
    for metric, score in (("total_orders", "f_score"), ("total_order_value", "m_score"),
                          ("days_since_last_order", "r_score")):
        pos = positions(exact, metric)
        value_positions = {}
        for i, r in enumerate(exact):
            value_positions.setdefault(r[metric], []).append(pos[i])
        allowed = set()
        for b in bounds:
            for i, r in enumerate(exact):
                near = abs(pos[i] - b) <= 0.01 * n + 1
                spans = min(value_positions[r[metric]]) <= b < max(value_positions[r[metric]])
                if near or spans:
                    allowed.add(key(r))
        for r in approx:
            want = {e[score] for e in exact_by[key(r)]}
            if r[score] not in want:
                assert key(r) in allowed, (metric, r)
                assert min(abs(r[score] - w) for w in want) <= 1
        ordered = sorted((r[metric], r[score]) for r in approx if r[metric] is not None)
        for (v1, s1), (v2, s2) in zip(ordered, ordered[1:]):
            if v2 > v1:
                assert (s2 >= s1) if score != "r_score" else (s2 <= s1)
