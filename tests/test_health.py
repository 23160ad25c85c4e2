import datetime as dt
from strata.sources.schemas import RUN_INVOCATIONS, RUN_MODELS, RUN_RESULTS, RUN_TESTS

T = dt.datetime


def run(run_id, uid, inv, status, completed, generated, rtype="model", name=None):
    return (run_id, uid, name or uid.split(".")[-1], inv, rtype, status, f"msg{run_id}",
            f"select {run_id}", None, completed, generated, 1.0, None, None)


def history(spark):
    # A made-up run history for the test.
    results = spark.createDataFrame([
        # m1: newest by clock has no invocation row and must lose to the older run that has one
        run(1, "model.m1", "i1", "success", T(2026, 1, 1, 1), T(2026, 1, 1, 1)),
        run(2, "model.m1", "missing", "error", T(2026, 1, 5), T(2026, 1, 5)),
        # m2: full tie on time, run id decides; the copy with the higher id wins
        run(3, "model.m2", "i1", "success", None, T(2026, 1, 1, 2)),
        run(4, "model.m2", "i1", "error", None, T(2026, 1, 1, 2)),
        run(4, "model.m2", "i1", "error", None, T(2026, 1, 1, 2)),   # exact copy
        # m3: ran but never succeeded; 'Model' rows are not model runs
        run(5, "model.m3", "i2", "skipped", T(2026, 1, 2), T(2026, 1, 2)),
        run(6, "model.m3", "i2", "success", T(2026, 1, 2), T(2026, 1, 2), rtype="Model"),
        # m5: latest success with a null completion time
        run(7, "model.m5", "i2", "success", None, T(2026, 1, 2, 3)),
        run(8, "test.t1", "i2", "warn", T(2026, 1, 2), T(2026, 1, 2), rtype="test"),
    ], RUN_RESULTS)
    invocations = spark.createDataFrame([
        ("i1", T(2026, 1, 1), "build", "dev", None, False),
        ("i1", T(2026, 1, 1), "build", "dev", None, False),   # copy
        ("i2", T(2026, 1, 2), "build", "dev", None, False),
    ], RUN_INVOCATIONS)
    models = spark.createDataFrame([
        ("model.m1", "m1", None, "GOLD", "customers", "table", "p", "x", []),
        ("model.m2", "m2", None, "silver_dw", "orders", None, "p", "x", []),
        ("model.m3", "m3", None, "Bronze", "items", "view", "p", "x", []),
        ("model.m4", "m4", None, "scratch", "s", "view", "p", "x", []),        # never ran
        ("model.m5", "m5", None, "gold", "a", "ephemeral", "p", "x", []),      # ephemeral
    ], RUN_MODELS)
    tests = spark.createDataFrame([
        ("test.t1", "t1", "SILVER", "s1", "model.m1", "not_null", "c", "error"),
        ("test.t2", "t2", "bronze", "s2", None, "unique", "c", "warn"),
    ], RUN_TESTS)
    return results, invocations, models, tests


def test_model_run_duration_trend_against_brute_force(spark, sf001):
    import pandas as pd

    from strata.jobs import health as health_jobs

    got = health_jobs.model_run_duration_trend(spark, sf001).toPandas()
    raw = pd.read_parquet(f"{sf001}/run_results.parquet")
    runs = raw[raw["resource_type"] == "model"].drop_duplicates("run_id").copy()
    when = runs["execute_completed_at"].fillna(runs["generated_at"])
    runs["run_date"] = when.dt.tz_convert("UTC").dt.date
    want = runs.groupby(["unique_id", "run_date"], dropna=False).agg(
        runs=("run_id", "size"),
        failed_runs=("status", lambda s: int(s.isin(["error", "fail"]).sum())),
        avg_seconds=("execution_time", "mean"),
        lo=("execution_time", "min"), hi=("execution_time", "max")).reset_index()
    merged = got.merge(want, on=["unique_id", "run_date"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["runs_x"] == merged["runs_y"]).all()
    assert (merged["failed_runs_x"] == merged["failed_runs_y"]).all()
    both = merged.dropna(subset=["avg_seconds_x"])
    assert ((both["avg_seconds_x"] - both["avg_seconds_y"]).abs() < 1e-9).all()
    assert ((both["p50_seconds"] >= both["lo"]) & (both["p50_seconds"] <= both["p95_seconds"])
            & (both["p95_seconds"] <= both["hi"])).all()
