"""Streaming jobs: feeds read as they arrive, results kept current exactly once.

Each job runs its streaming query until everything that has arrived is processed
(``availableNow``) and returns the table it maintains. ``max_files_per_trigger`` bounds how
many newly arrived files one micro-batch takes (all of them by default). Progress lives under
the warehouse folder, beside the job's output: running a job again, also in a new process, resumes
from its saved progress, so nothing is lost or counted twice across stops and restarts.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.health import LOOK_BACK_END, WATCHED_WAREHOUSE
from strata.jobs.marts import AS_OF
from strata.plans import health, marts, suite
from strata.plans.layers import Layers, silver
from strata.session import path_exists
from strata.sources.feeds import conform, read_declared
from strata.sources.schemas import RAW_LINEITEM, RAW_ORDERS, RUN_RESULTS
from strata.streaming.io import (
    KeyedTable,
    Snapshots,
    StreamPlace,
    append_exactly_once,
    keep_current,
    read_feed_stream,
    run_until_caught_up,
)


def _read_or_empty(table: Snapshots | KeyedTable, empty: DataFrame) -> DataFrame:
    got = table.read()
    return got if got is not None else empty


def run_results_stream_ingest(spark: SparkSession, source_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving run results to the history table, exactly once."""
    place = StreamPlace(spark, "run_results_ingest", source_dir)
    stream = read_feed_stream(spark, source_dir, "run_results", max_files_per_trigger)
    run_until_caught_up(append_exactly_once(stream, place, "run_results"))
    return spark.read.schema(RUN_RESULTS).parquet(place.table("run_results"))


def silver_lineitems_stream(spark: SparkSession, source_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean order lines as the raw line feed arrives, appending to the cleaned table."""
    place = StreamPlace(spark, "silver_lineitems", source_dir)
    raw = read_feed_stream(spark, source_dir, "raw_lineitem", max_files_per_trigger)
    stream = silver(raw, "silver_lineitems")
    run_until_caught_up(append_exactly_once(stream, place, "silver_lineitems"))
    return spark.read.parquet(place.table("silver_lineitems"))


def product_performance_stream(spark: SparkSession, source_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep product performance current: per-part line sums are streaming state. Each
    micro-batch emits only the parts whose sums changed; their mart rows are recomputed
    against the part catalog and replace the old ones."""
    place = StreamPlace(spark, "product_performance", source_dir)
    raw = read_feed_stream(spark, source_dir, "raw_lineitem", max_files_per_trigger)
    lines = silver(raw, "silver_lineitems")
    parts = Layers(spark, source_dir)["silver_parts"]
    mart = KeyedTable(spark, place.table("mart_by_part"), "part_key")

    def on_batch(changed_sums: DataFrame, batch_id: int) -> None:
        mart.upsert(marts.product_performance_from_sums(parts, changed_sums), ["part_key"], batch_id)

    run_until_caught_up(keep_current(marts.part_line_sums(lines), place, on_batch, mode="update"))
    empty = marts.product_performance(parts.limit(0), silver(
        spark.createDataFrame([], RAW_LINEITEM), "silver_lineitems"))
    return _read_or_empty(mart, empty)


def customer_order_summary_stream(spark: SparkSession, source_dir: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the customer order summary current as orders arrive.

    State holds one row per (customer, order key) with its value and dates, so repeated
    order rows add value but never count twice. Each micro-batch emits only the pairs it
    changed: they replace their old versions in a table dealt by customer, and the summary is
    recomputed and replaced in just the parts touched.
    """
    place = StreamPlace(spark, "customer_order_summary", source_dir)
    raw = read_feed_stream(spark, source_dir, "raw_orders", max_files_per_trigger)
    orders = silver(raw, "silver_orders")
    customers = Layers(spark, source_dir)["silver_customers"]
    per_order = (
        orders.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key", "order_key")
        .agg(F.sum("total_price").alias("_value"), F.min("order_date").alias("_first"),
             F.max("order_date").alias("_last"))
    )
    pairs = KeyedTable(spark, place.table("orders_by_customer"), "customer_key")
    mart = KeyedTable(spark, place.table("mart_by_customer"), "customer_key")

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        touched = pairs.upsert(changed, ["customer_key", "order_key"], batch_id)
        if not touched:
            return
        # All orders of one customer lie in one part, and both tables are dealt alike.
        per_key = (
            pairs.read(parts=touched)
            .groupBy("customer_key")
            .agg(F.count("order_key").alias("_orders"), F.sum("_value").alias("_value"),
                 F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        )
        mart.merge(marts.order_summary_from_keys(customers, per_key), batch_id,
                   lambda earlier, new: new)

    run_until_caught_up(keep_current(per_order, place, on_batch, mode="update"))
    empty = marts.customer_order_summary(customers.limit(0), silver(
        spark.createDataFrame([], RAW_ORDERS), "silver_orders"))
    return _read_or_empty(mart, empty)


def customer_value_behaviour_stream(spark: SparkSession, source_dir: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the flagship customer value table current while orders and lines arrive.

    Both feeds land exactly once (each micro-batch overwrites its own folder); once both have
    landed the table is rebuilt from everything landed, since a late order can move the
    quintile scores of every customer. Each rebuild is a new version, named by the time it
    started, so the newest version has seen every landing before it.
    """
    place = StreamPlace(spark, "customer_value_behaviour", source_dir)
    layers = Layers(spark, source_dir)
    snap = Snapshots(spark, place.table("mart"))
    landed = {"orders": place.table("landed_orders"), "lines": place.table("landed_lines")}
    schemas = {"orders": RAW_ORDERS, "lines": RAW_LINEITEM}

    def read_landed(kind: str) -> DataFrame:
        if not path_exists(spark, landed[kind]):
            return spark.createDataFrame([], schemas[kind])
        return conform(spark.read.parquet(landed[kind]), schemas[kind])

    def refresh() -> None:
        version = int(time.time() * 1000)
        table = marts.customer_value_behaviour(
            layers["silver_customers"], silver(read_landed("orders"), "silver_orders"),
            silver(read_landed("lines"), "silver_lineitems"), layers["silver_parts"], AS_OF)
        snap.write(table, version)

    def lander(kind: str):
        def on_batch(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{landed[kind]}/batch={batch_id:012d}")
        return on_batch

    for kind, feed in (("orders", "raw_orders"), ("lines", "raw_lineitem")):
        stream = read_feed_stream(spark, source_dir, feed, max_files_per_trigger)
        run_until_caught_up(keep_current(stream, place, lander(kind), mode="append", name=kind))
    refresh()
    return snap.read()


def _status_stream(spark: SparkSession, source_dir: str, job: str, resource_type: str,
                   report: Callable[[DataFrame], DataFrame],
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a report on each node's newest run current.

    An invocation is often recorded after its runs. The runs that may still become a node's newest
    are therefore kept, and ranked by the invocations known when the report is made.
    """
    place = StreamPlace(spark, job, source_dir)
    stream = read_feed_stream(spark, source_dir, "run_results", max_files_per_trigger)
    runs = health.completed_runs(stream, resource_type)
    invocations = read_declared(spark, source_dir, "run_invocations")
    candidates = KeyedTable(spark, place.table("candidates"), "unique_id")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        candidates.merge(batch, batch_id, lambda earlier, new: health.run_candidates(
            new if earlier is None else earlier.unionByName(new), invocations))

    run_until_caught_up(keep_current(runs, place, on_batch, mode="append"))
    kept = candidates.read()
    if kept is None:
        kept = spark.createDataFrame([], runs.schema)
    reports = Snapshots(spark, place.table("report"))
    reports.write(report(health.newest_candidates(kept, invocations)), int(time.time() * 1000))
    return reports.read()


def latest_model_status_stream(spark: SparkSession, source_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the model status report current as run results arrive, also when a run comes late."""
    models = read_declared(spark, source_dir, "run_models")
    return _status_stream(spark, source_dir, "latest_model_status", "model",
                          lambda latest: health.model_status_report(models, latest),
                          max_files_per_trigger=max_files_per_trigger)


def latest_test_status_stream(spark: SparkSession, source_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the check status report current as run results arrive."""
    tests = read_declared(spark, source_dir, "run_tests")
    models = read_declared(spark, source_dir, "run_models")
    return _status_stream(spark, source_dir, "latest_test_status", "test",
                          lambda latest: health.test_status_report(tests, models, latest),
                          max_files_per_trigger=max_files_per_trigger)


def refresh_status_stream(spark: SparkSession, source_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the refresh report current as run results arrive, including last successes."""
    models = read_declared(spark, source_dir, "run_models")

    def report(latest: DataFrame) -> DataFrame:
        return health.refresh_report(models, latest)

    return _status_stream(spark, source_dir, "refresh_status", "model", report,
                          max_files_per_trigger=max_files_per_trigger)


def running_queries_stream(spark: SparkSession, source_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch the query log and keep the capped look-back current.

    Each micro-batch merges its rows into the kept top rows (latest starts first): the
    latest ``limit`` rows of a whole log are among the latest ``limit`` of any part of it, so
    the kept table never holds more than ``limit`` rows. Version ``b`` is made from version
    ``b - 1`` and batch ``b`` only, so a replayed batch rebuilds the same version.
    """
    place = StreamPlace(spark, "running_queries", source_dir)
    raw = read_feed_stream(spark, source_dir, "query_history", max_files_per_trigger)
    log = health.look_back(raw, LOOK_BACK_END, 1)
    snap = Snapshots(spark, place.table("top"))
    schema = log.schema

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        previous = snap.read(before=batch_id)
        rows = batch if previous is None else batch.unionByName(previous)
        snap.write(health.latest_starts(rows, 1000), batch_id)

    run_until_caught_up(keep_current(log, place, on_batch, mode="append"))
    kept = _read_or_empty(snap, spark.createDataFrame([], schema))
    return health.running_on(kept, WATCHED_WAREHOUSE)


def line_checks_stream(spark: SparkSession, source_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the declared order-line checks on arriving lines; keep their failure counts current.

    Every check becomes a per-line flag (relationships and custom conditions join the
    order table, read whole) and one streaming aggregation counts all flags at once.
    """
    place = StreamPlace(spark, "line_checks", source_dir)
    layers = Layers(spark, source_dir)
    spec_df = read_declared(spark, source_dir, "check_specs")
    specs = [s for s in suite.load_specs(spec_df) if s.model_name == "silver_lineitems"]
    raw = read_feed_stream(spark, source_dir, "raw_lineitem", max_files_per_trigger)
    lines = silver(raw, "silver_lineitems")
    for name in ("silver_orders", "silver_customers", "silver_parts"):
        layers[name].createOrReplaceTempView(name)
    customs = [s for s in specs if s.check_type == "custom"]
    if customs:
        lines.createOrReplaceTempView("silver_lineitems")
        flags = ", ".join(f"({s.row_condition}) AS _f{s.check_id}" for s in customs)
        lines = spark.sql(f"SELECT *, {flags} FROM silver_lineitems")
    for s in specs:
        if s.check_type == "relationships":
            parent_model, parent_col = s.ref_column.split(".", 1)
            keys = layers[parent_model].select(F.col(parent_col).alias(f"_p{s.check_id}")) \
                .where(F.col(f"_p{s.check_id}").isNotNull()).distinct()
            lines = lines.join(keys, F.col(s.column_name) == F.col(f"_p{s.check_id}"), "left") \
                .withColumn(f"_f{s.check_id}",
                            F.col(s.column_name).isNotNull() & F.col(f"_p{s.check_id}").isNull())
        elif s.check_type in ("not_null", "between", "accepted_values"):
            lines = lines.withColumn(f"_f{s.check_id}", suite.row_level_violation(lines.schema, s))
        elif s.check_type != "custom":
            raise ValueError(f"check type {s.check_type} is not supported on a line stream")
    counts = lines.agg(*[F.count_if(F.coalesce(F.col(f"_f{s.check_id}"), F.lit(False)))
                         .alias(f"_c{s.check_id}") for s in specs])
    snap = Snapshots(spark, place.table("counts"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = [F.struct(F.lit(s.check_id).alias("check_id"),
                         F.col(f"_c{s.check_id}").cast("bigint").alias("failures")) for s in specs]
        snap.write(batch.select(F.inline(F.array(*rows))), batch_id)

    run_until_caught_up(keep_current(counts, place, on_batch))
    got = snap.read() or spark.createDataFrame([(s.check_id, 0) for s in specs],
                                               "check_id int, failures bigint")
    chosen = spec_df.where(F.col("check_id").isin([s.check_id for s in specs]))
    return chosen.select(*suite.CHECK_RESULT_COLUMNS[:-1]).join(got, "check_id", "left").select(
        *suite.CHECK_RESULT_COLUMNS)


# Check SQL for DuckDB: the stream's final table equals the received run results.
RUN_RESULTS_STREAM_INGEST_DUCKDB = """
SELECT run_id, unique_id, name, invocation_id, resource_type, status, message, compiled_code,
       timezone('UTC', execute_started_at) AS execute_started_at,
       timezone('UTC', execute_completed_at) AS execute_completed_at,
       timezone('UTC', generated_at) AS generated_at, execution_time, rows_affected, failures
FROM run_results
"""

