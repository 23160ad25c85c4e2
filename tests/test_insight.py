"""Column profiles, mart changes, upstream tables, uptime and value loss, against plain Python."""

import datetime as dt
import re

import pytest
from strata.plans.comparison import mart_changes
from strata.plans.layers import Layers

FOLDERS = pytest.mark.parametrize("folder", ["sf001", "odd"])


def test_changed_keys_by_column(spark):
    schema = "k int, a string, b int"
    old = spark.createDataFrame([(1, "x", 1), (1, "y", 1), (2, None, 2), (3, "z", 3)], schema)
    new = spark.createDataFrame([(1, "y", 1), (1, "x", 1), (1, "x", 1), (2, "", 2), (4, "z", 3)], schema)
    assert [tuple(r) for r in mart_changes("m", old, new, "k").collect()] == [
        ("m", "k", 4, 2), ("m", "a", 2, 1), ("m", "b", 2, 0)]


def plain_uptime(queries):
    """Follow each warehouse through its queries in order of time, and share its times out by day."""
    days, idle, second = {}, dt.timedelta(seconds=60), dt.timedelta(seconds=1)

    def add(name, place, start, end):
        while start < end:
            midnight = dt.datetime.combine(start.date() + dt.timedelta(1), dt.time())
            until = min(end, midnight)
            day = days.setdefault((name, start.date()), [0, 0, dt.timedelta(), dt.timedelta()])
            day[place] += until - start
            start = until

    for name in {q["warehouse_name"] for q in queries} - {None}:
        own = {q["query_id"]: q for q in queries if q["warehouse_name"] == name}.values()
        stops = busy = dt.datetime.min
        for q in sorted(own, key=lambda q: q["start_time"]):
            start = q["start_time"]
            end = max(start, q["end_time"] or start)
            resumes = start > stops
            add(name, 2, start if resumes else stops, max(stops, end + idle))
            add(name, 3, max(start, busy), end)
            day = days.setdefault((name, start.date()), [0, 0, dt.timedelta(), dt.timedelta()])
            day[0] += 1
            day[1] += resumes
            stops, busy = max(stops, end + idle), max(busy, end)
    return {key: (n, resumed, running / second, worked / second)
            for key, (n, resumed, running, worked) in days.items()}
