"""Jobs of the build: full and single-layer builds, run recording, failing-row capture, CI.

Builds publish into the session's catalog and store table data and run history under
``<spark.sql.warehouse.dir>/strata``. The run history of a build over a source folder
continues the history received in that folder, so run ids never collide with it.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import build, incidents, marts, soundness, suite
from strata.plans.builds import own_status, recorded_builds
from strata.plans.layers import Layers
from strata.plans.models import MODELS, ModelSet, build_gold, layer_models
from strata.plans.profiling import FEED_KEYS, feed_profiles
from strata.plans.release import release_marts
from strata.session import RECOMMENDED_CONF
from strata.sources.feeds import read_declared
from strata.sources.schemas import FEED_COUNTS
from strata.sources.sinks import append_rows

logger = logging.getLogger(__name__)

AS_OF = marts.DEFAULT_AS_OF
CHECKS_AS_OF = dt.datetime(1999, 1, 1, tzinfo=dt.timezone.utc)


def build_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish bronze, silver and gold, run every declared check, record the run.

    Returns one row per model with the rows its published object returns. A build stopped
    part way is resumed by running this again: finished mart data is reused (see
    ``strata.plans.build``).
    """
    b, _ = build.run_build(spark, source_dir, as_of=AS_OF, check_as_of=CHECKS_AS_OF,
                           history_feed_dir=source_dir)
    return build.build_output(b, list(MODELS))


def build_layer(spark: SparkSession, source_dir: str, layer: str = "silver") -> DataFrame:
    """Publish one layer's models (silver by default) without checks; record their runs."""
    b, _ = build.run_build(spark, source_dir, layers=[layer], with_checks=False, as_of=AS_OF,
                           history_feed_dir=source_dir)
    return build.build_output(b, layer_models(layer))


def record_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full build and return the model and check runs it appended to the history."""
    _, result = build.run_build(spark, source_dir, as_of=AS_OF, check_as_of=CHECKS_AS_OF,
                                history_feed_dir=source_dir)
    return build.recorded_runs(spark, result)


def check_failed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the check suite and store each failed check's failing rows for inspection.

    Rows go to ``<warehouse>/strata/audit/check_failures/<run>/check_<id>`` (one parquet
    folder per failed check, in the checked model's own columns). Returns the suite's rows
    with the folder holding each failed check's rows.
    """
    model = ModelSet(spark, source_dir, AS_OF)
    spec_df = read_declared(spark, source_dir, "check_specs")
    specs = suite.load_specs(spec_df)
    model.materialize(s.model_name for s in specs)
    counts = sorted(suite.run_suite(spark, model, spec_df, CHECKS_AS_OF, specs).collect(),
                    key=lambda r: r["check_id"])
    root = f"{build.Warehouse.default(spark).root}/audit/check_failures/{uuid.uuid4().hex}"
    by_id = {s.check_id: s for s in specs}
    out = []
    for r in counts:
        location = None
        if r["failures"]:
            location = f"{root}/check_{r['check_id']}"
            suite.failing_rows(spark, model, by_id[r["check_id"]], CHECKS_AS_OF).write.parquet(location)
        out.append((*[r[c] for c in suite.CHECK_RESULT_COLUMNS], location))
    schema = ("check_id int, model_name string, column_name string, check_type string, "
              "severity string, failures bigint, failed_rows_location string")
    return spark.createDataFrame(out, schema)


def ci_changed_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and check only models whose published state is out of date, and downstream ones.

    Returns one row: the models rebuilt, how many checks ran, their grades and whether the
    gate blocks promotion.
    """
    names, result = build.ci_build(spark, source_dir, as_of=AS_OF, history_feed_dir=source_dir)
    schema = ("rebuilt_models array<string>, checks_run bigint, passed bigint, warned bigint, "
              "failed bigint, blocked boolean")
    grades = [("pass" if r["failures"] == 0 else "warn" if r["severity"] == "warn" else "fail")
              for r in result.check_rows]
    row = (names, len(grades), grades.count("pass"), grades.count("warn"), grades.count("fail"),
           grades.count("fail") > 0)
    return spark.createDataFrame([row], schema).select(
        "rebuilt_models", "checks_run", "passed", "warned", "failed",
        F.col("blocked").alias("blocked"))


def feed_volume_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw feed's counts compared with its previous build, to catch lost or repeated rows.

    This build's counts are appended to ``<warehouse>/strata/history/feed_counts``, laid out as the
    ``feed_counts`` table that the next comparison reads.
    """
    profiles = feed_profiles({name: read_declared(spark, source_dir, name) for name in FEED_KEYS})
    compared = incidents.feed_volume_change(
        profiles, read_declared(spark, source_dir, "feed_counts"))
    rows = compared.collect()  # one for each feed
    built_at = dt.datetime.now(dt.timezone.utc)
    append_rows(spark.createDataFrame([
        (uuid.uuid4().int >> 65, r["feed_name"], built_at, r["row_count"], r["exact_repeats"],
         r["resent_keys"]) for r in rows], FEED_COUNTS),
        f"{build.Warehouse.default(spark).root}/history/feed_counts")
    return spark.createDataFrame(rows, compared.schema)


def own_build_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and check everything, then report on the library's models from its own run history.

    A build that fails is recorded like any other, and shows in the report.
    """
    warehouse = build.Warehouse.default(spark)
    try:
        build.run_build(spark, source_dir, as_of=AS_OF, check_as_of=CHECKS_AS_OF, warehouse=warehouse)
    except Exception as failure:
        logger.warning("The build failed: %s", failure)
    history = build.RunHistory(spark, warehouse)
    return own_status(history.results(), history.invocations(),
                      read_declared(spark, source_dir, "check_specs"))


def parallel_builds(spark: SparkSession, source_dir: str,
                    targets: tuple[str, ...] = ("prod", "ci", "dev")) -> DataFrame:
    """Build for several targets at the same time; returns the runs that the history then holds.

    Each build has a session of its own, as custom checks name models by temporary views.
    """
    root = build.Warehouse.default(spark).root

    def one(target: str) -> str:
        session = spark.newSession()
        for key, value in RECOMMENDED_CONF.items():
            session.conf.set(key, value)
        made, _ = build.run_build(
            session, source_dir, as_of=AS_OF, check_as_of=CHECKS_AS_OF, history_feed_dir=source_dir,
            warehouse=build.Warehouse(session, root, target))
        return made.invocation_id

    with ThreadPoolExecutor(len(targets)) as pool:
        made = list(pool.map(one, targets))
    history = build.RunHistory(spark, build.Warehouse(spark, root), source_dir)
    return recorded_builds(history.results(), history.invocations(), made)


def mart_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the marts from sound rows, check them, and release all three or none.

    Each mart's rows and failed error-level checks, and whether it was released.
    """
    root = build.Warehouse.default(spark).root
    location = f"{root}/sound_marts/{uuid.uuid4().hex}"
    silver = Layers(spark, source_dir)
    written = soundness.split_layer(silver.__getitem__, f"{location}/silver", AS_OF)
    sound = {name: soundness.kept(rows) for name, rows in written.items()}
    folders = {name: f"{location}/{name}" for name in layer_models("gold")}
    for name, folder in folders.items():
        build_gold(name, sound.__getitem__, AS_OF).write.parquet(folder)
    made = {name: spark.read.parquet(folder) for name, folder in folders.items()}
    spec_df = read_declared(spark, source_dir, "check_specs")
    specs = [spec for spec in suite.load_specs(spec_df) if spec.model_name in made]
    results = suite.run_suite(spark, lambda name: made[name] if name in made else silver[name],
                              spec_df, CHECKS_AS_OF, specs).collect()
    failed = Counter(row["model_name"] for row in results
                     if row["severity"] != "warn" and row["failures"])
    if not failed:
        release_marts(spark, root, folders)
    return spark.createDataFrame(
        [(name, rows.count(), failed[name], not failed) for name, rows in made.items()],
        "model_name string, row_count bigint, failed_checks bigint, released boolean")
