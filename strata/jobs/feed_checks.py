"""Checks of the raw and cleaned layers, kept current while all feeds arrive.

Three small states stand for everything that has arrived, so no feed is read twice:

* a running tally for each check that looks at single rows;
* how often each value of each key column has arrived, which answers uniqueness and relationships
  alike, whatever came first;
* the rows themselves, only of feeds that a custom SQL condition names, since any later row of another
  table may change its answer.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.checks import SUITE_AS_OF
from strata.operators.checks import MICROS_PER_HOUR
from strata.plans import suite
from strata.plans.layers import BRONZE_FEEDS, SILVER_MODELS, bronze, silver
from strata.session import path_exists
from strata.sources.feeds import read_declared
from strata.sources.schemas import DECLARED
from strata.sources.sinks import fingerprint
from strata.streaming.io import (
    KeyedTable,
    Snapshots,
    StreamPlace,
    keep_current,
    read_feed_stream,
    run_until_caught_up,
)

TALLY = "check_id int, tally bigint"
VALUES = "model string, column string, value string, n bigint"


def feed_of(model: str) -> str:
    """The raw feed behind a model of the raw or cleaned layer."""
    return BRONZE_FEEDS[SILVER_MODELS[model][0] if model in SILVER_MODELS else model]


def model_of(raw: DataFrame, model: str) -> DataFrame:
    return silver(bronze(raw, SILVER_MODELS[model][0]), model) if model in SILVER_MODELS else bronze(
        raw, model)


def row_tallies(rows: DataFrame, specs: list[suite.CheckSpec]) -> DataFrame:
    """For each check the rows that fail it; for a freshness check the newest time in microseconds."""
    found = rows.agg(*(F.expr(
        f"unix_micros(max(CAST(`{s.column_name}` AS TIMESTAMP)))" if s.check_type == "freshness" else
        f"count_if({suite.row_level_condition(rows.schema, s)})").alias(f"_{s.check_id}") for s in specs))
    pairs = ", ".join(f"{s.check_id}, _{s.check_id}" for s in specs)
    return found.selectExpr(f"stack({len(specs)}, {pairs}) AS (check_id, tally)")


def key_columns(specs: list[suite.CheckSpec]) -> set[tuple[str, str]]:
    """(model, column) of all values to count: unique columns and both sides of relationships."""
    found = {(s.model_name, s.column_name) for s in specs if s.check_type in ("unique", "relationships")}
    return found | {tuple(s.ref_column.split(".", 1)) for s in specs if s.check_type == "relationships"}


def value_counts(raw: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """How often each value that is not null stands in each of the columns."""
    return reduce(DataFrame.union, (
        model_of(raw, model).where(F.col(column).isNotNull()).groupBy(
            F.lit(model).alias("model"), F.lit(column).alias("column"),
            F.col(column).cast("string").alias("value")).agg(F.count("*").alias("n"))
        for model, column in columns))


def added_up(earlier: DataFrame | None, new: DataFrame) -> DataFrame:
    rows = new if earlier is None else earlier.select(new.columns).union(new)
    return rows.groupBy("model", "column", "value").agg(F.sum("n").alias("n"))


class FeedChecks:
    """The state of one set of checks over one source folder. Other checks start from the beginning."""

    def __init__(self, spark: SparkSession, source_dir: str, specs: list[suite.CheckSpec]):
        self.spark, self.source_dir, self.specs = spark, source_dir, specs
        self.place = StreamPlace(spark, f"feed_checks/{fingerprint(specs)}", source_dir)
        self.feeds = sorted({*map(feed_of, (s.model_name for s in specs)),
                             *(feed_of(model) for model, _ in key_columns(specs))})
        self.custom = [s for s in specs if s.check_type == "custom"]
        self.named = {model for model in (*BRONZE_FEEDS, *SILVER_MODELS) for s in self.custom
                      if model == s.model_name or re.search(rf"\b{model}\b", s.row_condition)}
        self.feeds = sorted({*self.feeds, *map(feed_of, self.named)})

    def tallies(self, feed: str) -> Snapshots:
        return Snapshots(self.spark, self.place.table(f"tallies_{feed}"))

    def values(self, feed: str) -> KeyedTable:
        return KeyedTable(self.spark, self.place.table(f"values_{feed}"), "value")

    def take(self, feed: str, max_files_per_trigger: int | None):
        """Start to take in what has arrived of a feed."""
        by_model: dict[str, list[suite.CheckSpec]] = {}
        for s in self.specs:
            if feed_of(s.model_name) == feed and s.check_type in suite.ROW_LEVEL:
                by_model.setdefault(s.model_name, []).append(s)
        newest = [s.check_id for s in self.specs if s.check_type == "freshness"]
        columns = sorted(c for c in key_columns(self.specs) if feed_of(c[0]) == feed)
        landed = feed in map(feed_of, self.named)
        tallies, values = self.tallies(feed), self.values(feed)

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            # Each state is made from its version before this batch, so a repeated batch counts once.
            batch = batch.persist()
            if by_model:
                parts = [row_tallies(model_of(batch, m), specs) for m, specs in by_model.items()]
                earlier = tallies.read(TALLY, before=batch_id)
                rows = reduce(DataFrame.union, parts if earlier is None else [*parts, earlier])
                tallies.write(rows.groupBy("check_id").agg(F.when(
                    F.col("check_id").isin(newest), F.max("tally")).otherwise(
                    F.sum("tally")).alias("tally")).coalesce(1), batch_id)
            if columns:
                values.merge(value_counts(batch, columns), batch_id, added_up)
            if landed:
                batch.write.mode("overwrite").parquet(
                    f"{self.place.table(f'rows_{feed}')}/batch={batch_id:012d}")
            batch.unpersist()

        stream = read_feed_stream(self.spark, self.source_dir, feed, max_files_per_trigger)
        return keep_current(stream, self.place, on_batch, mode="append", name=feed)

    def arrived(self, model: str) -> DataFrame:
        """A model over the rows that were kept for custom conditions."""
        feed = feed_of(model)
        path = self.place.table(f"rows_{feed}")
        schema = DECLARED[feed]
        rows = self.spark.read.schema(schema).parquet(path) if path_exists(
            self.spark, path) else self.spark.createDataFrame([], schema)
        return model_of(rows, model)

    def column_values(self, model: str, column: str) -> DataFrame:
        rows = self.values(feed_of(model)).read()
        rows = self.spark.createDataFrame([], VALUES) if rows is None else rows
        return rows.where((F.col("model") == model) & (F.col("column") == column)).select("value", "n")

    def failures(self, as_of: dt.datetime) -> DataFrame:
        """(check_id, failures) of everything taken in so far."""
        spark, parts = self.spark, []
        tallies = [t for t in (self.tallies(feed).read(TALLY) for feed in self.feeds) if t is not None]
        tallies = reduce(DataFrame.union, tallies, spark.createDataFrame([], TALLY))
        limits = {s.check_id: int(s.max_age_hours or 0) * MICROS_PER_HOUR
                  for s in self.specs if s.check_type == "freshness"}
        single = [(s.check_id, limits.get(s.check_id)) for s in self.specs
                  if s.check_type in suite.ROW_LEVEL]
        age = F.unix_micros(F.lit(as_of)) - F.col("tally")
        parts.append(spark.createDataFrame(single, "check_id int, max_age bigint").join(
            tallies, "check_id", "left").select("check_id", F.when(
                F.col("max_age").isNull(), F.coalesce("tally", F.lit(0))).otherwise(
                F.coalesce(age > F.col("max_age"), F.lit(True)).cast("bigint")).alias("failures")))
        for s in self.specs:
            if s.check_type == "unique":
                found = self.column_values(s.model_name, s.column_name).agg(F.count_if(F.col("n") > 1))
            elif s.check_type == "relationships":
                parents = self.column_values(*s.ref_column.split(".", 1)).select("value")
                found = self.column_values(s.model_name, s.column_name).join(
                    parents, "value", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)))
            elif s.check_type == "custom":
                suite.register_models(self.arrived, self.named)
                found = suite.failing_rows(spark, self.arrived, s, as_of).agg(F.count("*"))
            else:
                continue
            parts.append(found.toDF("failures").select(F.lit(s.check_id), "failures"))
        return reduce(DataFrame.union, parts)


def feed_checks_stream(spark: SparkSession, source_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Failure counts of all checks on the raw and cleaned layers, over what has arrived by now.

    The feeds are taken in side by side, in any order. Running the job again goes on from its saved
    progress. The two columns of a relationship are compared as text, so they need the same type.
    """
    declared = read_declared(spark, source_dir, "check_specs")
    specs = suite.load_specs(declared)
    specs = suite.layer_specs(specs, "bronze") + suite.layer_specs(specs, "silver")
    chosen = declared.where(F.col("check_id").isin([s.check_id for s in specs])).select(
        *suite.CHECK_RESULT_COLUMNS[:-1])
    if not specs:
        return chosen.withColumn("failures", F.lit(None).cast("bigint"))
    state = FeedChecks(spark, source_dir, specs)
    for query in [state.take(feed, max_files_per_trigger) for feed in state.feeds]:
        run_until_caught_up(query)
    return chosen.join(state.failures(SUITE_AS_OF), "check_id").select(*suite.CHECK_RESULT_COLUMNS)
