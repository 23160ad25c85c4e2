"""Jobs of the pipeline health reports over the run history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans import builds, health, incidents
from strata.plans.build import publish_report
from strata.sources.feeds import read_declared


def _history(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_declared(spark, source_dir, n) for n in names]


# The query-log look-back: the watched warehouse and the moment the look-back ends.
WATCHED_WAREHOUSE = "TRANSFORM_WH"
LOOK_BACK_END = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def latest_model_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest run of each model, ranked by invocation time, then completion time."""
    results, invocations = _history(spark, source_dir, "run_results", "run_invocations")
    return health.latest_runs(results, invocations, "model").select(*health.LATEST_RUN_COLUMNS)


def latest_test_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest run of each check, ranked by invocation time, then completion time."""
    results, invocations = _history(spark, source_dir, "run_results", "run_invocations")
    return health.latest_runs(results, invocations, "test").select(*health.LATEST_RUN_COLUMNS)


def last_successful_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest completion time among each model's successful runs."""
    (results,) = _history(spark, source_dir, "run_results")
    return health.last_successful_run(results)


def refresh_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each layer table or view is refreshed by its latest run, problems first."""
    models, results, invocations = _history(
        spark, source_dir, "run_models", "run_results", "run_invocations")
    return publish_report(
        spark, "gold_data_health.refresh_status", health.refresh_status(models, results, invocations))


def latest_model_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest status of every non-ephemeral model, failures and never-run models first."""
    models, results, invocations = _history(
        spark, source_dir, "run_models", "run_results", "run_invocations")
    return publish_report(
        spark, "gold_control.latest_model_status", health.latest_model_status(models, results, invocations))


def latest_test_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest outcome of every declared check with its parent model, problems first."""
    tests, models, results, invocations = _history(
        spark, source_dir, "run_tests", "run_models", "run_results", "run_invocations")
    return publish_report(
        spark, "gold_control.latest_test_status",
        health.latest_test_status(tests, models, results, invocations))


def running_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queries still running on the transform warehouse in the hour before the look-back end."""
    (log,) = _history(spark, source_dir, "query_history")
    return health.running_queries(log, WATCHED_WAREHOUSE, LOOK_BACK_END, hours=1, limit=1000)



def model_run_duration_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model and day: runs, failed runs and mean, median and 95th-percentile run time."""
    (results,) = _history(spark, source_dir, "run_results")
    return health.model_run_duration_trend(results)


def check_failure_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per check and day: runs, runs that did not pass, and failing rows reported."""
    (results,) = _history(spark, source_dir, "run_results")
    return health.check_failure_trend(results)


def warehouse_query_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per warehouse and hour: queries started, failed and still live, elapsed time, rows."""
    (log,) = _history(spark, source_dir, "query_history")
    return health.warehouse_query_load(log)


def run_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every unbroken series of problem runs of a model or check, and when it recovered."""
    (results,) = _history(spark, source_dir, "run_results")
    return incidents.run_incidents(results)


def model_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model runs that wrote far more or fewer rows than the model's runs of the last 14 days."""
    (results,) = _history(spark, source_dir, "run_results")
    return incidents.model_volume_anomalies(results)


def build_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every recorded build with its times, failures and explained check failures."""
    return builds.build_history(*_history(
        spark, source_dir, "run_results", "run_invocations", "run_tests"))
