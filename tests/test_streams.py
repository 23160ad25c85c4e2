import datetime as dt
import os

from pyspark.sql import functions as F

from strata.jobs import checks as check_jobs
from strata.jobs import health as health_jobs
from strata.jobs import layers as layer_jobs
from strata.jobs import marts as mart_jobs
from strata.jobs import streams


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _split_feed(spark, sf, folder, names, pieces=4):
    """A copy of the source folder where the named feeds arrive as several files, rows in a
    shuffled order, so late rows can outrank earlier ones."""
    for name in names:
        df = spark.read.parquet(f"{sf}/{name}.parquet")
        df.withColumn("_piece", (F.rand(7) * pieces).cast("int")).repartition(pieces, "_piece") \
            .drop("_piece").write.parquet(f"{folder}/{name}.parquet")
    for other in os.listdir(sf):
        if other.removesuffix(".parquet") not in names:
            os.symlink(f"{sf}/{other}", f"{folder}/{other}")
    return folder


def test_line_streams_equal_batch_over_several_batches(spark, sf001, scratch_dir):
    src = _split_feed(spark, sf001, scratch_dir, ["raw_lineitem"])
    assert _rows(streams.silver_lineitems_stream(spark, src, 1)) == \
        _rows(layer_jobs.silver_lineitems(spark, src))
    first = _rows(streams.product_performance_stream(spark, src, 1))
    assert first == _rows(mart_jobs.product_performance(spark, src))
    assert _rows(streams.product_performance_stream(spark, src, 1)) == first  # no double count
    suite = check_jobs.check_suite(spark, src).where("model_name = 'silver_lineitems'")
    assert _rows(streams.line_checks_stream(spark, src, 1)) == _rows(suite)


def test_order_stream_equals_batch_over_several_batches(spark, sf001, scratch_dir):
    src = _split_feed(spark, sf001, scratch_dir, ["raw_orders"])
    assert _rows(streams.customer_order_summary_stream(spark, src, 1)) == \
        _rows(mart_jobs.customer_order_summary(spark, src))


def test_history_streams_equal_batch_whatever_the_arrival_order(spark, sf001, scratch_dir):
    src = _split_feed(spark, sf001, scratch_dir, ["run_results", "query_history"])
    assert _rows(streams.latest_model_status_stream(spark, src, 1)) == \
        _rows(health_jobs.latest_model_status(spark, src))
    assert _rows(streams.latest_test_status_stream(spark, src, 1)) == \
        _rows(health_jobs.latest_test_status(spark, src))
    assert _rows(streams.refresh_status_stream(spark, src, 1)) == \
        _rows(health_jobs.refresh_status(spark, src))
    assert _rows(streams.running_queries_stream(spark, src, 1)) == \
        _rows(health_jobs.running_queries(spark, src))
    ingested = streams.run_results_stream_ingest(spark, src, 1)
    again = streams.run_results_stream_ingest(spark, src, 1)
    assert _rows(ingested) == _rows(again) == _rows(spark.read.parquet(f"{src}/run_results.parquet"))


def test_flagship_stream_equals_batch(spark, sf001, scratch_dir):
    src = _split_feed(spark, sf001, scratch_dir, ["raw_orders", "raw_lineitem"], pieces=2)
    got = streams.customer_value_behaviour_stream(spark, src, 1)
    want = mart_jobs.customer_value_behaviour(spark, src)
    assert _rows(got) == _rows(want)


def test_snapshots_keep_only_recent_versions_they_wrote(spark, scratch_dir):
    from strata.streaming.io import Snapshots

    earlier = Snapshots(spark, f"{scratch_dir}/t")
    earlier.write(spark.range(1), 0)  # a version left by an earlier run
    snap = Snapshots(spark, f"{scratch_dir}/t")
    for b in range(1, 6):
        snap.write(spark.range(b, b + 2), b)
    assert snap.versions() == [0, 4, 5]
    assert sorted(r["id"] for r in snap.read().collect()) == [5, 6]


def test_streams_go_on_in_a_session_with_another_checkpoint_folder(spark, sf001, scratch_dir):
    """A new process has a new checkpoint folder; output and progress must still fit together."""
    src = _split_feed(spark, sf001, scratch_dir, ["raw_lineitem", "raw_orders"])
    feed = f"{src}/raw_lineitem.parquet"
    files = sorted(f for f in os.listdir(feed) if f.startswith("part-"))
    late = spark.read.parquet(f"{feed}/{files[0]}")
    jobs = [(streams.product_performance_stream, mart_jobs.product_performance),
            (streams.silver_lineitems_stream, layer_jobs.silver_lineitems)]
    for stream, _ in jobs:
        stream(spark, src, 1)
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(f"{scratch_dir}-other")
    late.coalesce(1).write.mode("append").parquet(feed)
    for stream, batch in jobs:
        assert _rows(stream(spark, src)) == _rows(batch(spark, src))
    value = streams.customer_value_behaviour_stream(spark, src)
    assert _rows(value.select("customer_key", "total_orders", "gross_line_revenue")) == _rows(
        mart_jobs.customer_value_behaviour(spark, src).select(
            "customer_key", "total_orders", "gross_line_revenue"))
    spark.sparkContext.setCheckpointDir(before)


def test_a_small_batch_rewrites_only_the_parts_it_touches(spark, scratch_dir):
    from strata.streaming.io import KeyedTable

    table = KeyedTable(spark, f"{scratch_dir}/t", "k")
    table.upsert(spark.range(500).selectExpr("id AS k", "0 AS v"), ["k"], 0)
    for _ in range(2):  # the second time as a replay after a stop
        assert len(table.upsert(spark.sql("SELECT 7L AS k, 1 AS v"), ["k"], 1)) == 1
        assert len([d for d in os.listdir(table.batches.path(1)) if d.startswith("part=")]) == 1
        rows = {r["k"]: r["v"] for r in table.read().collect()}
        assert rows == {k: int(k == 7) for k in range(500)}


def test_a_run_whose_invocation_comes_late_counts_in_the_end(spark, scratch_dir):
    # Made-up history: model m succeeded in the old build, then failed in the new one.
    from strata.sources.schemas import DECLARED

    def arrive(name, rows):
        schema = DECLARED[name]
        spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).coalesce(
            1).write.mode("append").parquet(f"{scratch_dir}/{name}.parquet")

    def at(day):
        return dt.datetime(2026, 7, day)

    arrive("run_models", [{"unique_id": "m", "name": "m", "materialization": "table"}])
    arrive("run_invocations", [{"invocation_id": "old", "generated_at": at(1)}])
    arrive("run_results", [
        {"run_id": 1, "unique_id": "m", "resource_type": "model", "invocation_id": "old",
         "status": "success", "execute_completed_at": at(1)},
        {"run_id": 2, "unique_id": "m", "resource_type": "model", "invocation_id": "new",
         "status": "error", "execute_completed_at": at(2)}])
    for status in ("SUCCESS", "ERROR"):
        assert streams.latest_model_status_stream(spark, scratch_dir).first()["status"] == status
        assert health_jobs.latest_model_status(spark, scratch_dir).first()["status"] == status
        arrive("run_invocations", [{"invocation_id": "new", "generated_at": at(3)}])
