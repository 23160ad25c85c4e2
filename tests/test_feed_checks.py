"""Checks on arriving feeds against the same checks over the whole tables."""

import os

import pytest
from pyspark.sql import functions as F

from strata.jobs.checks import check_suite
from strata.jobs.feed_checks import feed_checks_stream

FEEDS = ["raw_customer", "raw_orders", "raw_lineitem", "raw_part"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _arrive(df, folder, name, pieces=1):
    df.repartition(pieces).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_counts_equal_the_suite_in_any_order_of_arrival(spark, data_root, scratch_dir, table):
    source = os.path.join(data_root, table)
    os.symlink(f"{source}/check_specs.parquet", f"{scratch_dir}/check_specs.parquet")
    feeds = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in FEEDS}
    late = {name: F.pmod(F.xxhash64(df.columns[0]), F.lit(2)) == 1 for name, df in feeds.items()}
    for name, df in feeds.items():  # children come before half of their parents, and keys come again
        _arrive(df.where(~F.coalesce(late[name], F.lit(False))), scratch_dir, name, 2)
    layers = F.col("model_name").rlike("^(bronze|silver)_")
    first = _rows(feed_checks_stream(spark, scratch_dir, 1))
    assert first == _rows(check_suite(spark, scratch_dir).where(layers))
    for name, df in feeds.items():
        _arrive(df.where(F.coalesce(late[name], F.lit(False))), scratch_dir, name)
        _arrive(df.limit(5), scratch_dir, name)
    want = _rows(check_suite(spark, scratch_dir).where(layers))
    assert want != first
    assert _rows(feed_checks_stream(spark, scratch_dir)) == want
    assert _rows(feed_checks_stream(spark, scratch_dir)) == want  # nothing new: nothing counts twice
