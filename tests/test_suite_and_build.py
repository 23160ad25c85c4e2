import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import build, suite
from strata.plans.models import MODELS, ModelSet
from strata.sources.feeds import read_declared

AS_OF = dt.datetime(1999, 1, 1)


def brute_force(spark, model, spec):
    df = model(spec.model_name)
    c = spec.column_name
    t = spec.check_type
    if t == "not_null":
        return df.where(F.col(c).isNull()).count()
    if t == "unique":
        return df.where(F.col(c).isNotNull()).groupBy(c).count().where("count > 1").count()
    if t == "relationships":
        pm, pc = spec.ref_column.split(".")
        keys = {r[0] for r in model(pm).select(pc).collect()}
        return sum(1 for r in df.select(c).collect() if r[0] is not None and r[0] not in keys)
    if t == "between":
        rows = df.where(spec.row_condition or "true").select(c).collect()
        lo, hi = spec.min_value, spec.max_value
        return sum(1 for (v,) in rows if v is not None and ((lo is not None and v < lo) or (hi is not None and v > hi)))
    if t == "accepted_values":
        return sum(1 for (v,) in df.select(c).collect()
                   if v is not None and v not in spec.accepted_values)
    if t == "custom":
        return spark.sql(f"select count(*) from {spec.model_name} where {spec.row_condition}").first()[0]
    if t == "freshness":
        newest = df.agg(F.max(F.col(c).cast("timestamp"))).first()[0]
        return int(newest is None or (AS_OF - newest) > dt.timedelta(hours=spec.max_age_hours))
    raise AssertionError(t)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_suite_matches_brute_force(spark, request, folder):
    sf = request.getfixturevalue(folder)
    model = ModelSet(spark, sf)
    spec_df = read_declared(spark, sf, "check_specs")
    specs = suite.load_specs(spec_df)
    got = {r["check_id"]: r["failures"] for r in suite.run_suite(spark, model, spec_df, AS_OF).collect()}
    assert set(got) == {s.check_id for s in specs}
    for s in specs:
        assert got[s.check_id] == brute_force(spark, model, s), s
    gate = suite.quality_gate(suite.run_suite(spark, model, spec_df, AS_OF)).first()
    assert gate["passed"] + gate["warned"] + gate["failed"] == len(specs)
    assert gate["blocked"] == (gate["failed"] > 0)


def test_build_publishes_and_records(spark, sf001, scratch_dir):
    wh = build.Warehouse(spark, f"{scratch_dir}/wh")
    b, result = build.run_build(spark, sf001, warehouse=wh, check_as_of=AS_OF,
                                history_feed_dir=sf001)
    counts = {r["model_name"]: r["row_count"] for r in build.build_output(b, list(MODELS)).collect()}
    assert counts["bronze_lineitems"] == read_declared(spark, sf001, "raw_lineitem").count()
    assert counts["silver_customers"] == read_declared(spark, sf001, "raw_customer").count()
    model = ModelSet(spark, sf001)
    for name in ("gold_customer_order_summary", "gold_product_performance",
                 "gold_customer_value_behaviour"):
        assert counts[name] == model(name).count()
        assert sorted(map(tuple, spark.table(MODELS[name].qualified_name).collect()), key=str) == \
            sorted(map(tuple, model(name).collect()), key=str)
    runs = build.recorded_runs(spark, result).collect()
    assert sum(r["resource_type"] == "model" for r in runs) == 11
    history = b.history.results()
    feed_max = read_declared(spark, sf001, "run_results").agg(F.max("run_id")).first()[0]
    mine = history.where(F.col("invocation_id") == b.invocation_id)
    assert mine.count() == len(runs)
    assert mine.agg(F.min("run_id")).first()[0] > feed_max
    inv = b.history.invocations().where(F.col("invocation_id") == b.invocation_id).first()
    assert inv["generated_at"] >= mine.agg(F.max("execute_completed_at")).first()[0]
    # a second build appends again
    b2, _ = build.run_build(spark, sf001, warehouse=wh, check_as_of=AS_OF, history_feed_dir=sf001)
    assert b2.history.results().count() == history.count() + len(runs)


class Stop(Exception):
    pass


def test_restart_ends_like_a_clean_build(spark, sf001, scratch_dir):
    wh = build.Warehouse(spark, f"{scratch_dir}/wh")
    seen = []

    def stop_after_first_mart(name):
        seen.append(name)
        if name.startswith("gold_"):
            raise Stop()

    with pytest.raises(Stop):
        build.run_build(spark, sf001, warehouse=wh, on_model_published=stop_after_first_mart,
                        check_as_of=AS_OF)
    # All three marts were published by then, so each of them is on record, and one invocation.
    history = build.RunHistory(spark, wh)
    recorded = {r["name"] for r in history.results().where("status = 'success'").collect()}
    assert recorded == set(MODELS)
    assert history.results().select("invocation_id").distinct().count() == 1
    assert spark.read.parquet(wh.invocations_path).count() == 1
    stopped_runs = history.results().count()
    b, _ = build.run_build(spark, sf001, warehouse=wh, check_as_of=AS_OF)
    out = {r["model_name"]: r["row_count"] for r in build.build_output(b, list(MODELS)).collect()}
    model = ModelSet(spark, sf001)
    assert out["gold_customer_value_behaviour"] == model("gold_customer_value_behaviour").count()
    assert build.RunHistory(spark, wh).results().count() > stopped_runs
    names, _ = build.ci_build(spark, sf001, warehouse=wh)
    assert names == []
    names, result = build.ci_build(spark, sf001, changed={"silver_parts"}, warehouse=wh)
    assert names == ["silver_parts", "gold_product_performance", "gold_customer_value_behaviour"]
    assert {r["model_name"] for r in result.check_rows} <= set(names)


def test_a_layer_is_built_from_its_own_source_folder(spark, sf001, odd, scratch_dir):
    wh = build.Warehouse(spark, f"{scratch_dir}/wh")
    build.run_build(spark, sf001, ["bronze"], with_checks=False, warehouse=wh)
    b, _ = build.run_build(spark, odd, ["silver"], with_checks=False, warehouse=wh)
    wanted = spark.read.parquet(f"{odd}/raw_customer.parquet").count()
    assert b.published("silver_customers").count() == wanted


def test_failed_rows_are_stored_for_every_failed_check(spark, odd):
    from strata.jobs import build as build_jobs

    out = build_jobs.check_failed_rows(spark, odd).collect()
    failed = [r for r in out if r["failures"]]
    assert failed, "the odd tables break some checks"
    for r in out:
        if not r["failures"]:
            assert r["failed_rows_location"] is None
            continue
        stored = spark.read.parquet(r["failed_rows_location"]).count()
        assert stored == r["failures"], r
