"""Builds that fail, run side by side, or release the marts, as the run history and readers see them."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from strata.jobs import build as jobs
from strata.plans import build, release
from strata.plans.models import MODELS, layer_models

MARTS = layer_models("gold")


def test_a_failed_build_is_reported_from_the_history(spark, sf001, monkeypatch):
    assert {r["status"] for r in jobs.own_build_status(spark, sf001).collect()} == {"success"}

    def broken(name, model, as_of):
        raise ValueError("made to fail")

    monkeypatch.setattr(build, "build_gold", broken)
    monkeypatch.setattr(build.Build, "model_version", lambda self, name: "never built")
    rows = jobs.own_build_status(spark, sf001).collect()
    assert len(rows) == 11
    assert {r["model_name"] for r in rows if r["status"] == "error"} == set(MARTS)
    problems = [r["status"] != "success" or r["checks_failed"] > 0 for r in rows]
    assert problems == sorted(problems, reverse=True)


def test_parallel_builds_share_one_history(spark, sf001):
    rows = jobs.parallel_builds(spark, sf001).collect()
    seen = {target: sorted(str(r[1:6]) for r in rows if r["target_name"] == target)
            for target in ("prod", "ci", "dev")}
    assert seen["prod"] == seen["ci"] == seen["dev"] != []
    assert sum(r["resource_type"] == "model" for r in rows) == 3 * len(MODELS)
    assert len({r["run_id"] for r in rows}) == len(rows)
    assert len({r["invocation_id"] for r in rows}) == 3
    assert spark.table("ci_gold_items.gold_product_performance").count() > 0


def test_ten_builds_that_record_at_once_lose_nothing(spark, scratch_dir):
    warehouse = build.Warehouse(spark, scratch_dir)

    def record(number):
        history = build.RunHistory(spark, warehouse)
        for _ in range(3):
            history.append_results([{"run_id": build.new_run_id(), "invocation_id": f"b{number}",
                                     "unique_id": "m", "resource_type": "model"}])
        history.append_invocation({"invocation_id": f"b{number}"})

    with ThreadPoolExecutor(10) as pool:
        list(pool.map(record, range(10)))
    history = build.RunHistory(spark, warehouse)
    assert history.results().agg(F.count_distinct("run_id")).first()[0] == 30
    assert history.invocations().count() == 10


def released_rows(spark):
    return [spark.table(release.released_name(mart)).count() for mart in MARTS]


def test_a_release_shows_in_all_marts_at_once(spark, sf001, scratch_dir):
    jobs.mart_release(spark, sf001)
    before = released_rows(spark)
    folders = {mart: f"{scratch_dir}/{mart}" for mart in MARTS}
    for mart, folder in folders.items():
        spark.table(release.released_name(mart)).limit(1).write.parquet(folder)
    staged = release.stage(spark, scratch_dir, folders)
    assert released_rows(spark) == before  # a stop here leaves the release before
    release.switch(spark, scratch_dir, staged)
    assert released_rows(spark) == [1, 1, 1]


def test_sound_marts_are_released_unless_a_check_fails(spark, odd, scratch_dir):
    rows = jobs.mart_release(spark, odd).collect()
    assert all(r["released"] and not r["failed_checks"] for r in rows)
    counts = {r["model_name"]: r["row_count"] for r in rows}
    assert counts["gold_customer_order_summary"] == counts["gold_customer_value_behaviour"] > 0
    before = released_rows(spark)
    for name in os.listdir(odd):
        if name != "check_specs.parquet":
            os.symlink(f"{odd}/{name}", f"{scratch_dir}/{name}")
    specs = spark.read.parquet(f"{odd}/check_specs.parquet")
    # A made-up check that no product can pass.
    specs.withColumn("max_value", F.when(
        F.col("column_name") == "net_revenue", F.lit(-1.0)).otherwise(F.col("max_value"))).write.parquet(
        f"{scratch_dir}/check_specs.parquet")
    rows = jobs.mart_release(spark, scratch_dir).collect()
    assert {r["model_name"]: r["failed_checks"] for r in rows} == {
        name: int(name == "gold_product_performance") for name in MARTS}
    assert not any(r["released"] for r in rows)
    assert released_rows(spark) == before


@pytest.mark.parametrize("alone", ["silver_parts"])
def test_a_view_published_alone_is_no_change(spark, sf001, scratch_dir, alone):
    warehouse = build.Warehouse(spark, scratch_dir, "alone")
    build.run_build(spark, sf001, ["bronze", "silver"], with_checks=False, warehouse=warehouse)
    made = build.Build(spark, sf001, warehouse, record=False)
    made.publish_model(alone)
    assert build.changed_models(made) == set(MARTS)
