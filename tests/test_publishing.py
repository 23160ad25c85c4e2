"""Jobs publish what they return, and promotion depends on the checks."""

import pytest

from strata.jobs import health, layers, marts
from strata.plans import build
from strata.plans.models import MODELS

PUBLISHED = [
    (layers.bronze_orders, "bronze_orders.bronze_orders", None),
    (layers.silver_parts, "silver_items.silver_parts", None),
    (marts.customer_order_summary, "gold_customers.gold_customer_order_summary", "customer_key"),
    (health.refresh_status, "gold_data_health.refresh_status", None),
    (health.latest_model_status, "gold_control.latest_model_status", None),
    (health.latest_test_status, "gold_control.latest_test_status", None),
]


@pytest.mark.parametrize("job,name,key", PUBLISHED, ids=[p[1] for p in PUBLISHED])
def test_jobs_publish_what_they_return(spark, sf001, odd, job, name, key):
    job(spark, odd)
    returned = job(spark, sf001).collect()  # replaces what the other folder gave
    assert sorted(map(str, spark.table(name).collect())) == sorted(map(str, returned))
    if key:
        assert [r[key] for r in returned] == sorted(r[key] for r in returned)


def test_published_reports_keep_problems_first(spark, odd):
    health.refresh_status(spark, odd)
    found = [r["current_status"] for r in spark.table("gold_data_health.refresh_status").collect()]
    assert found == sorted(found)  # NOT REFRESHED comes before REFRESHED


def test_failed_checks_block_promotion(spark, sf001, scratch_dir):
    warehouse = build.Warehouse(spark, f"{scratch_dir}/wh")
    done, result = build.run_build(
        spark, sf001, layers=["gold"], with_checks=False, warehouse=warehouse, record=False)
    for model in (m for m in MODELS.values() if m.layer == "gold"):  # what other tests released
        spark.sql(f"CREATE DATABASE IF NOT EXISTS release_{model.schema}")
        spark.sql(f"DROP VIEW IF EXISTS release_{model.schema}.{model.name}")
    warned = {"check_id": 1, "failures": 3, "severity": "warn"}
    for rows in [], [warned, {"check_id": 2, "failures": 1, "severity": "error"}]:
        result.check_rows = rows
        with pytest.raises(build.PromotionBlockedError):
            build.promote(done, result)
    assert not spark.catalog.tableExists("release_items.gold_product_performance")
    result.check_rows = [warned]
    assert len(build.promote(done, result)) == 3
    for model in (m for m in MODELS.values() if m.layer == "gold"):
        released = spark.table(f"release_{model.schema}.{model.name}")
        assert released.count() == spark.table(model.qualified_name).count() > 0
