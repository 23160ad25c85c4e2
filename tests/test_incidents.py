"""Incidents, unusual row counts and feed changes against plain Python over the same rows."""

import datetime as dt
import statistics
from collections import defaultdict

from strata.jobs import build, health
from strata.plans import incidents
from strata.plans.profiling import FEED_KEYS
from strata.sources.feeds import read_declared
from strata.sources.schemas import FEED_COUNTS


def unique_runs(spark, folder):
    rows = read_declared(spark, folder, "run_results").collect()
    for r in {r["run_id"]: r for r in rows}.values():
        done = r["execute_completed_at"] or r["generated_at"]
        if done is not None:
            yield r, done


def test_incidents_equal_a_walk_over_each_node(spark, odd):
    nodes = defaultdict(list)
    for r, done in unique_runs(spark, odd):
        if r["resource_type"] in ("model", "test"):
            bad = r["status"] in (None, "error", "fail", "skipped")
            nodes[r["resource_type"], r["unique_id"]].append((done, r["run_id"], bad))
    want = []
    for node, runs in nodes.items():
        current = None
        for done, run_id, bad in sorted(runs):
            if bad and current is None:
                current = [*node, run_id, done, done, None, 0]
                want.append(current)
            if bad:
                current[4], current[6] = done, current[6] + 1
            elif current is not None:
                current[5], current = done, None
    got = [tuple(r) for r in health.run_incidents(spark, odd).collect()]
    assert want
    assert sorted(got, key=lambda r: r[2]) == sorted(map(tuple, want), key=lambda r: r[2])


def test_volumes_equal_a_look_back_for_every_run(spark, sf001):
    models = defaultdict(list)
    for r, done in unique_runs(spark, sf001):
        if (r["resource_type"], r["status"]) == ("model", "success") and (
                r["rows_affected"] is not None):
            models[r["unique_id"]].append((done, r["run_id"], r["rows_affected"]))
    want = {}
    for runs in models.values():
        for done, run_id, rows in runs:
            past = [n for at, _, n in runs if dt.timedelta(0) < done - at <= dt.timedelta(14)]
            if len(past) >= 5:
                mean, spread = statistics.fmean(past), statistics.stdev(past)
                kind = "high" if rows > mean + 3 * spread else (
                    "low" if rows < mean - 3 * spread else "none")
                want[run_id] = len(past), round(mean, 3), round(spread, 3), kind
    got = {r["run_id"]: (r["history_runs"], round(r["expected_rows"], 3), round(r["spread"], 3),
                         r["anomaly"]) for r in health.model_volume_anomalies(spark, sf001).collect()}
    assert got == want


def test_feed_changes_by_hand(spark):
    old, new = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    profiles = spark.createDataFrame(
        [("a", 10, 1, 0), ("b", 5, 0, None), ("c", None, None, 0), ("d", 7, 3, 2)],
        "feed string, rows long, repeated_rows long, resent_keys long")
    counts = spark.createDataFrame([
        (1, "a", old, 99, 9, 9), (2, "a", new, 6, 1, 0), (2, "a", new, 6, 1, 0),
        (3, "a", new, 5, 0, 0), (4, "b", new, 5, None, None), (5, "d", new, 7, 3, 1),
    ], FEED_COUNTS)
    got = {r["feed_name"]: (r["row_count"], r["previous_row_count"], r["shrank"], r["duplicated"])
           for r in incidents.feed_volume_change(profiles, counts).collect()}
    assert got == {"a": (10, 11, True, False), "b": (5, 5, False, False),
                   "c": (0, None, False, False), "d": (7, 7, False, True)}


def test_every_feed_is_compared(spark, odd):
    assert {r["feed_name"] for r in build.feed_volume_change(spark, odd).collect()} == set(FEED_KEYS)
