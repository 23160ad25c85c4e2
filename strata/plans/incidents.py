"""Incidents and unusual row counts in the run history, and feeds that shrank or grew copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROBLEM_STATUSES = ["error", "fail", "skipped"]
HISTORY_DAYS = 14  # how far back a model's recent runs go
LEAST_HISTORY = 5  # runs needed to judge another
SPREADS = 3  # standard deviations from the mean that count as usual


def _completed() -> Column:
    return F.coalesce("execute_completed_at", "generated_at")


def _series(runs: DataFrame, *keys: str) -> DataFrame:
    """Join neighbouring rows of equal health into one, inside each group of ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("started_at", "first_run_id")
    turned = ~F.col("problem").eqNullSafe(F.lag("problem").over(in_order))
    return runs.withColumn("turned", turned.cast("int")).withColumn(
        "series", F.sum("turned").over(in_order)).groupBy(*keys, "series", "problem").agg(
        F.min_by("first_run_id", F.struct("started_at", "first_run_id")).alias("first_run_id"),
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("runs").alias("runs")).drop("series")


def run_incidents(results: DataFrame) -> DataFrame:
    """Each unbroken series of problem runs of a model or check, and when it recovered.

    Runs are joined day by day first, so that a node with very many runs isn't sorted whole in
    one task. Copies of a run count once; runs without any completion time are left out.
    """
    node = ["resource_type", "unique_id"]
    runs = results.where(F.col("resource_type").isin("model", "test")).select(
        *node, "run_id", "status", _completed().alias("started_at"),
    ).dropDuplicates(["run_id"]).where(F.col("started_at").isNotNull()).select(
        *node, F.to_date("started_at").alias("day"), F.col("run_id").alias("first_run_id"),
        "started_at", F.col("started_at").alias("ended_at"), F.lit(1).cast("long").alias("runs"),
        (F.col("status").isNull() | F.col("status").isin(PROBLEM_STATUSES)).alias("problem"))
    series = _series(_series(runs, *node, "day").drop("day"), *node)
    after = Window.partitionBy(*node).orderBy("started_at", "first_run_id")
    return series.withColumn("recovered_at", F.lead("started_at").over(after)).where(
        "problem").select(
        *node, "first_run_id", "started_at", F.col("ended_at").alias("last_problem_at"),
        "recovered_at", F.col("runs").alias("problem_runs"))


def model_volume_anomalies(results: DataFrame) -> DataFrame:
    """Successful model runs judged by the rows that the same model's recent runs wrote.

    Time is cut into periods as long as the look-back. Each run is copied into the next period as
    history, so a window never holds more than two periods of one model.
    """
    runs = results.where(
        (F.col("resource_type") == "model") & (F.col("status") == "success")
        & F.col("rows_affected").isNotNull()).select(
        "run_id", "unique_id", _completed().alias("completed_at"), "rows_affected",
    ).dropDuplicates(["run_id"]).where(F.col("completed_at").isNotNull())
    span = HISTORY_DAYS * 86_400 * 1_000_000
    at = F.unix_micros("completed_at")
    period = F.floor(at / F.lit(span))
    placed = runs.withColumn("at", at).withColumn("own", period).withColumn(
        "period", F.explode(F.array(F.col("own"), F.col("own") + 1)))
    recent = Window.partitionBy("unique_id", "period").orderBy("at").rangeBetween(-span, -1)
    rows = F.col("rows_affected")
    judged = placed.select(
        "*", F.count(rows).over(recent).alias("history_runs"),
        F.avg(rows).over(recent).alias("expected_rows"),
        F.stddev_samp(rows).over(recent).alias("spread"),
    ).where((F.col("period") == F.col("own")) & (F.col("history_runs") >= LEAST_HISTORY))
    usual = SPREADS * F.col("spread")
    return judged.select(
        "run_id", "unique_id", "completed_at", "rows_affected", "history_runs", "expected_rows",
        "spread", F.when(rows > F.col("expected_rows") + usual, "high").when(
            rows < F.col("expected_rows") - usual, "low").otherwise("none").alias("anomaly"))


def feed_volume_change(profiles: DataFrame, counts: DataFrame) -> DataFrame:
    """Feed profiles beside the counts of each feed's previous build, with what got worse.

    A build may have counted a feed in several rows; copies of a row count once. A count that is
    missing on either side raises no flag.
    """
    measures = ["row_count", "exact_repeats", "resent_keys"]
    builds = counts.dropDuplicates(["count_id"]).groupBy("feed_name", "built_at").agg(*(
        F.when(F.count(c) == F.count(F.lit(1)), F.sum(c)).alias(c) for c in measures))
    previous = builds.groupBy("feed_name").agg(
        F.max(F.struct("built_at", *measures)).alias("previous"))
    now = profiles.select(
        F.col("feed").alias("feed_name"), F.coalesce("rows", F.lit(0)).alias("row_count"),
        F.coalesce("repeated_rows", F.lit(0)).alias("exact_repeats"), "resent_keys")

    def over(one: Column, other: Column) -> Column:
        return F.coalesce(one > other, F.lit(False))

    old = {c: F.col(f"previous.{c}") for c in ["built_at", *measures]}
    return now.join(previous, "feed_name", "left").select(
        "feed_name", *measures, *(value.alias(f"previous_{c}") for c, value in old.items()),
        over(old["row_count"], F.col("row_count")).alias("shrank"),
        (over(F.col("exact_repeats"), old["exact_repeats"])
         | over(F.col("resent_keys"), old["resent_keys"])).alias("duplicated"))
