"""The build: publish the layers, run the declared checks, record the run.

``build`` publishes the models of the chosen layers in dependency order (bronze and silver as
views, gold marts as tables), optionally runs the declared checks against the published
objects, and appends one run row per model and per check to the run history, plus one
invocation row. Model runs are appended as each model finishes, so a build that stops part
way leaves its finished runs in the history; building again with the same inputs reuses the
finished mart data (its folder is named by a fingerprint of the inputs) and completes the rest.
"""

from __future__ import annotations

import datetime as dt
import inspect
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import numeric, text
from strata.operators import partitions, quantiles
from strata.plans import layers, marts, models, suite
from strata.plans.layers import BRONZE_FEEDS, BRONZE_SCHEMAS, Layers, silver_select_sql
from strata.plans.models import LAYERS, MODELS, ModelInfo, build_gold, downstream
from strata.plans.release import release_marts
from strata.session import path_exists, warehouse_root
from strata.sources import feeds, schemas, sinks
from strata.sources.feeds import feed_path, read_declared
from strata.sources.schemas import RUN_INVOCATIONS, RUN_RESULTS

BUILD_COLUMNS = ["database_name", "schema_name", "model_name", "materialization", "row_count"]
DEFAULT_TARGET = "prod"
RECORD_COLUMNS = ["resource_type", "model_name", "check_id", "status", "failures"]


@dataclass
class Warehouse:
    """Where a build publishes: the catalog plus a root folder for table data and history.

    Each ``target`` has objects of its own, in namespaces that start with its name. Those of the
    default target have no such prefix. All targets share one run history.
    """

    spark: SparkSession
    root: str
    target: str = DEFAULT_TARGET

    @classmethod
    def default(cls, spark: SparkSession) -> Warehouse:
        return cls(spark, warehouse_root(spark) + "/strata")

    @property
    def results_path(self) -> str:
        return f"{self.root}/history/results_by_build"

    @property
    def invocations_path(self) -> str:
        return f"{self.root}/history/invocations_by_build"

    def namespace(self, info: ModelInfo) -> str:
        return info.namespace if self.target == DEFAULT_TARGET else f"{self.target}_{info.namespace}"

    def object_name(self, info: ModelInfo) -> str:
        return f"{self.namespace(info)}.{info.name}"

    def table_path(self, info: ModelInfo, version: str) -> str:
        return f"{self.root}/tables/{self.namespace(info)}/{info.name}/v-{version}"


class RunHistory:
    """The run history the health reports read: the received feed plus runs appended here.

    Each build appends to a folder of its own (``build=<invocation>``), so builds that end at the
    same time don't meet.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse, feed_dir: str | None = None):
        self.spark = spark
        self.warehouse = warehouse
        self.feed_dir = feed_dir

    def _read(self, feed_name: str, appended: str, schema: T.StructType) -> DataFrame:
        parts = []
        if self.feed_dir is not None:
            parts.append(read_declared(self.spark, self.feed_dir, feed_name))
        if path_exists(self.spark, appended):
            parts.append(self.spark.read.schema(schema).parquet(appended).select(*schema.names))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def results(self) -> DataFrame:
        return self._read("run_results", self.warehouse.results_path, RUN_RESULTS)

    def invocations(self) -> DataFrame:
        return self._read("run_invocations", self.warehouse.invocations_path, RUN_INVOCATIONS)

    def _append(self, rows: list[dict], schema: T.StructType, folder: str) -> None:
        sinks.append_rows(self.spark.createDataFrame(
            [tuple(row.get(name) for name in schema.names) for row in rows], schema),
            f"{folder}/build={rows[0]['invocation_id']}")

    def append_results(self, rows: list[dict]) -> None:
        """Append runs of one build."""
        if rows:
            self._append(rows, RUN_RESULTS, self.warehouse.results_path)

    def append_invocation(self, row: dict) -> None:
        self._append([row], RUN_INVOCATIONS, self.warehouse.invocations_path)


def new_run_id() -> int:
    """A random id above all that are counted up; builds need no common counter."""
    return (1 << 62) + (uuid.uuid4().int >> 66)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def bronze_view_sql(spark: SparkSession, source_dir: str, model: str) -> str:
    """SQL reading a raw feed file with its declared types (missing columns as typed nulls)."""
    path = feed_path(source_dir, BRONZE_FEEDS[model])
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    cols = []
    for f in BRONZE_SCHEMAS[model].fields:
        if f.name not in found:
            cols.append(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}")
        elif found[f.name] == f.dataType:
            cols.append(f.name)
        else:
            cols.append(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}")
    return f"SELECT {', '.join(cols)} FROM parquet.`{path}`"


@dataclass
class BuildResult:
    invocation_id: str
    models: list[tuple[str, str, str, str, int]] = field(default_factory=list)
    model_runs: list[dict] = field(default_factory=list)
    check_rows: list = field(default_factory=list)


@cache
def _definitions() -> str:
    """Fingerprint of the code that defines the models, so that changed marts are built anew."""
    return sinks.fingerprint(*map(inspect.getsource, (
        marts, layers, models, numeric, text, partitions, quantiles, feeds, schemas)))


class Build:
    """One build invocation over a source folder into a warehouse."""

    def __init__(self, spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                 as_of: dt.date = marts.DEFAULT_AS_OF, record: bool = True,
                 history_feed_dir: str | None = None,
                 on_model_published: Callable[[str], None] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.warehouse = warehouse or Warehouse.default(spark)
        self.as_of = as_of
        self.record = record
        self.history = RunHistory(spark, self.warehouse, history_feed_dir)
        self.on_model_published = on_model_published
        self.invocation_id = f"strata-{uuid.uuid4()}"
        self._layers: Layers | None = None
        self._built: set[str] = set()  # models published by this build

    # published objects --------------------------------------------------------------------
    def published(self, name: str) -> DataFrame:
        return self.spark.table(self.warehouse.object_name(MODELS[name]))

    def input_frame(self, name: str) -> DataFrame:
        """An input model: published by this build, or else computed from its own feeds.

        An object that an earlier build published may come from another source folder.
        """
        if name in self._built:
            return self.published(name)
        if self._layers is None:
            self._layers = Layers(self.spark, self.source_dir)
        return self._layers[name]

    def _feed_fingerprint(self, model: str) -> list:
        feeds = set()
        pending = [model]
        while pending:
            m = pending.pop()
            for i in MODELS[m].inputs if m in MODELS else ():
                (pending.append(i) if i in MODELS else feeds.add(i))
        return [sinks.file_fingerprint(self.spark, feed_path(self.source_dir, f))
                for f in sorted(feeds)]

    def model_version(self, name: str) -> str:
        """Fingerprint of a model's definition and of the feed files it is built from."""
        return sinks.fingerprint(name, _definitions(), str(self.as_of), self._feed_fingerprint(name))

    def _run_row(self, resource_type: str, unique_id: str, name: str, status: str,
                 message: str, code: str, started: dt.datetime, rows: int | None = None,
                 failures: int | None = None) -> dict:
        done = _now()
        return {
            "run_id": new_run_id(), "unique_id": unique_id, "name": name,
            "invocation_id": self.invocation_id, "resource_type": resource_type,
            "status": status, "message": message, "compiled_code": code,
            "execute_started_at": started, "execute_completed_at": done, "generated_at": done,
            "execution_time": (done - started).total_seconds(), "rows_affected": rows,
            "failures": failures,
        }

    def view_texts(self, name: str) -> tuple[str, str]:
        """The SQL of a view, reading its feed directly or through its published parent."""
        info = MODELS[name]
        if info.layer == "bronze":
            sql = bronze_view_sql(self.spark, self.source_dir, name)
            return sql, sql
        parent = MODELS[info.inputs[0]]
        feed = bronze_view_sql(self.spark, self.source_dir, parent.name)
        return (silver_select_sql(name, f"({feed})"),
                silver_select_sql(name, self.warehouse.object_name(parent)))

    def publish_model(self, name: str) -> str:
        """Publish one model; returns the code recorded for it (SQL text or table folder)."""
        info = MODELS[name]
        target = self.warehouse.object_name(info)
        if info.layer != "gold":
            own_parent, published_parent = self.view_texts(name)
            sql = published_parent if info.inputs[0] in self._built else own_parent
            sinks.publish_view(self.spark, target, sql)
            return sql
        location = self.warehouse.table_path(info, self.model_version(name))
        finished = path_exists(self.spark, f"{location}/{sinks.SUCCESS_MARKER}")
        df = None if finished else build_gold(name, self.input_frame, self.as_of)
        sinks.replace_table(self.spark, target, df, location)
        return f"table {target} at {location}"

    def _publish_timed(self, name: str) -> tuple[dt.datetime, str, str, str]:
        """Publish one model; returns (started, code, status, message) and never raises."""
        started = _now()
        try:
            code = self.publish_model(name)
            self._built.add(name)
            return started, code, "success", f"published {MODELS[name].materialization}"
        except Exception as exc:
            return started, "", "error", str(exc)

    def _finish(self, name: str, started: dt.datetime, code: str, status: str, message: str,
                result: BuildResult) -> None:
        """Record one model's run (appended at once, so a stopped build keeps it)."""
        run = self._run_row("model", f"model.strata.{name}", name, status, message, code, started)
        result.model_runs.append(run)
        if self.record:
            self.history.append_results([run])
        if status != "success":
            raise RuntimeError(f"model {name} failed: {message}")
        if self.on_model_published is not None:
            self.on_model_published(name)

    def build_models(self, names: Iterable[str], result: BuildResult) -> None:
        """Publish views in dependency order, then the marts concurrently.

        The marts read only silver, so their jobs are independent and Spark overlaps them.
        Runs are recorded from this thread, one at a time as each model finishes.
        """
        names = list(names)
        views = [n for n in names if MODELS[n].layer != "gold"]
        tables = [n for n in names if MODELS[n].layer == "gold"]
        for name in views:
            self._finish(name, *self._publish_timed(name), result)
        if not tables:
            return
        for name in tables:  # shared namespaces are created once, before the threads start
            sinks.ensure_namespace(self.spark, self.warehouse.namespace(MODELS[name]))
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            pending = {pool.submit(self._publish_timed, n): n for n in tables}
            stopped: list[Exception] = []
            for done in as_completed(pending):  # every finished mart is recorded before a stop
                try:
                    self._finish(pending[done], *done.result(), result)
                except Exception as exc:
                    stopped.append(exc)
        if stopped:
            raise stopped[0]

    def run_checks(self, specs: list[suite.CheckSpec], spec_df: DataFrame,
                   result: BuildResult, as_of: dt.datetime) -> None:
        started = _now()
        rows = suite.run_suite(self.spark, self.published, spec_df, as_of, specs).collect()
        result.check_rows = rows
        runs = []
        for r in rows:
            failures = r["failures"]
            status = ("pass" if failures == 0 else "warn" if r["severity"] == "warn" else "fail")
            runs.append(self._run_row(
                "test", f"test.strata.check_{r['check_id']}", r["model_name"], status,
                f"{failures} failing", f"{r['check_type']} check on {r['model_name']}.{r['column_name']}",
                started, failures=failures))
        result.model_runs.extend(runs)
        if self.record:
            self.history.append_results(runs)

    def finish(self, result: BuildResult) -> None:
        if self.record:
            self.history.append_invocation({
                "invocation_id": self.invocation_id, "generated_at": _now(),
                "command": "build", "target_name": self.warehouse.target,
                "job_name": "strata", "full_refresh": False})

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Rows each published object returns, counted by the catalog object itself."""
        parts = []
        for name in names:
            info = MODELS[name]
            parts.append(self.published(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(info.database).alias("database_name"), F.lit(info.schema).alias("schema_name"),
                F.lit(name).alias("model_name"), F.lit(info.materialization).alias("materialization"),
                "row_count"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def selected_models(layers: Iterable[str]) -> list[str]:
    chosen = set(layers)
    return [m.name for m in MODELS.values() if m.layer in chosen]


def run_build(spark: SparkSession, source_dir: str, layers: Iterable[str] = LAYERS,
              with_checks: bool = True, warehouse: Warehouse | None = None,
              as_of: dt.date = marts.DEFAULT_AS_OF, check_as_of: dt.datetime | None = None,
              record: bool = True, history_feed_dir: str | None = None,
              on_model_published: Callable[[str], None] | None = None,
              models: list[str] | None = None) -> tuple[Build, BuildResult]:
    """Publish models (all of ``layers``, or exactly ``models``), then check and record."""
    build = Build(spark, source_dir, warehouse, as_of, record, history_feed_dir, on_model_published)
    names = models if models is not None else selected_models(layers)
    result = BuildResult(build.invocation_id)
    try:
        build.build_models(names, result)
        if with_checks:
            spec_df = read_declared(spark, source_dir, "check_specs")
            specs = [s for s in suite.load_specs(spec_df) if s.model_name in set(names)]
            when = check_as_of or dt.datetime.combine(as_of, dt.time(), tzinfo=dt.timezone.utc)
            build.run_checks(specs, spec_df, result, when)
    finally:  # reports rank runs by their invocation, those of a failed build too
        build.finish(result)
    return build, result


def publish(spark: SparkSession, source_dir: str, name: str,
            as_of: dt.date = marts.DEFAULT_AS_OF) -> DataFrame:
    """Publish one model alone, without checks or a recorded run, and return what it holds."""
    build = Build(spark, source_dir, as_of=as_of, record=False)
    build.publish_model(name)
    return build.published(name)


def publish_report(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Publish a sorted health report as view ``<name>``, such as ``gold_control.latest_model_status``.

    The rows are kept under the warehouse with their place in the order, so that readers of the
    view get the finished report, problems first, and don't scan the run history again.
    """
    location = f"{Warehouse.default(spark).root}/reports/{name}/{uuid.uuid4().hex}"
    report.withColumn("place", F.monotonically_increasing_id()).write.parquet(location)
    sinks.publish_view(
        spark, name, f"SELECT {', '.join(report.columns)} FROM parquet.`{location}` ORDER BY place")
    return spark.table(name)


class PromotionBlockedError(RuntimeError):
    """A build isn't fit to be promoted."""


def promote(build: Build, result: BuildResult) -> list[str]:
    """Release the marts of a checked build together, as ``release_<schema>.<mart>``.

    Refused, with the release before left as it is, when no checks ran or when an error-level check
    failed. Returns the released names.
    """
    failed = [r["check_id"] for r in result.check_rows if r["failures"] and r["severity"] != "warn"]
    if failed or not result.check_rows:
        raise PromotionBlockedError(f"failed checks: {sorted(failed)}" if failed else "no checks ran")
    return release_marts(build.spark, build.warehouse.root, {
        info.name: build.warehouse.table_path(info, build.model_version(info.name))
        for info in MODELS.values() if info.layer == "gold" and info.name in build._built})


def build_output(build: Build, names: Iterable[str]) -> DataFrame:
    return build.row_counts(names).select(*BUILD_COLUMNS)


def recorded_runs(spark: SparkSession, result: BuildResult) -> DataFrame:
    """The run rows a build appended, in the compact form of ``RECORD_COLUMNS``."""
    schema = "resource_type string, model_name string, check_id int, status string, failures bigint"
    rows = []
    for r in result.model_runs:
        check_id = None
        if r["resource_type"] == "test":
            check_id = int(r["unique_id"].rsplit("_", 1)[1])
        rows.append((r["resource_type"], r["name"], check_id, r["status"], r["failures"]))
    return spark.createDataFrame(rows, schema)


def changed_models(build: Build) -> set[str]:
    """Models whose published state differs from what the current code and feeds would build.

    A view is changed when the published text is none that a build would write (or missing); a
    mart when no finished data exists for its current fingerprint or the table reads another
    folder.
    """
    spark = build.spark
    changed = set()
    for name, info in MODELS.items():
        published = build.warehouse.object_name(info)
        if not sinks.table_exists(spark, published):
            changed.add(name)
        elif info.layer == "gold":
            want = build.warehouse.table_path(info, build.model_version(name))
            have = sinks.table_location(spark, published) or ""
            if not have.rstrip("/").endswith(want.rstrip("/").split("/", 1)[-1]):
                changed.add(name)
        else:
            text = spark.sql(f"SHOW CREATE TABLE {published}").first()[0]
            if not any(sql in text for sql in build.view_texts(name)):
                changed.add(name)
    return changed


def ci_build(spark: SparkSession, source_dir: str, changed: set[str] | None = None,
             warehouse: Warehouse | None = None, as_of: dt.date = marts.DEFAULT_AS_OF,
             history_feed_dir: str | None = None) -> tuple[list[str], BuildResult]:
    """Build and check only changed models and everything downstream of them, then gate.

    ``changed`` names models (or feeds) changed by the pull request; by default it is every
    model whose published state differs from what the current code and feeds would build.
    """
    probe = Build(spark, source_dir, warehouse, as_of, record=False)
    if changed is None:
        changed = changed_models(probe)
    names = downstream(set(changed))
    if not names:
        return [], BuildResult(probe.invocation_id)
    _, result = run_build(spark, source_dir, with_checks=True, warehouse=warehouse, as_of=as_of,
                          history_feed_dir=history_feed_dir, models=names)
    return names, result
