"""The declared check suite: every check in the catalog, one result row each.

The check catalog is a small declared table (tens of rows), read once to plan the jobs. The
row-level checks of a model (not null, ranges, accepted values, freshness) are fused into a
single aggregation, so each model is scanned once for all of them; uniqueness and
relationship checks each add one aggregation or anti join; custom conditions are SQL run
against the models by name. All results come back as one DataFrame of failure counts: only
counts reach the driver, failing rows stay distributed.
"""

from __future__ import annotations

import datetime as dt
from collections import OrderedDict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import checks
from strata.plans.models import MODELS

CHECK_RESULT_COLUMNS = ["check_id", "model_name", "column_name", "check_type", "severity",
                        "failures"]
GATE_COLUMNS = ["passed", "warned", "failed", "blocked"]
ROW_LEVEL = ("not_null", "between", "accepted_values", "freshness")


@dataclass(frozen=True)
class CheckSpec:
    check_id: int
    model_name: str
    column_name: str
    check_type: str
    severity: str
    min_value: float | None = None
    max_value: float | None = None
    row_condition: str | None = None
    ref_column: str | None = None
    accepted_values: tuple[str, ...] | None = None
    max_age_hours: int | None = None


def load_specs(spec_df: DataFrame) -> list[CheckSpec]:
    """Read the check catalog (a small declared table) into plan objects."""
    out = []
    for r in spec_df.collect():
        d = r.asDict()
        values = d.get("accepted_values")
        d["accepted_values"] = tuple(values) if values is not None else None
        out.append(CheckSpec(**{k: d.get(k) for k in CheckSpec.__dataclass_fields__}))
    return sorted(out, key=lambda s: s.check_id)


def row_level_condition(schema: T.StructType, spec: CheckSpec) -> str:
    """The SQL condition true for the rows a row-level check reports."""
    if spec.check_type == "not_null":
        return checks.not_null_condition(spec.column_name)
    if spec.check_type == "between":
        return checks.between_condition(schema[spec.column_name].dataType, spec.column_name,
                                        spec.min_value, spec.max_value, spec.row_condition)
    if spec.check_type == "accepted_values":
        return checks.accepted_values_condition(spec.column_name, spec.accepted_values or ())
    raise ValueError(spec.check_type)


def row_level_violation(schema: T.StructType, spec: CheckSpec) -> Column:
    return F.expr(row_level_condition(schema, spec))


def _fused_counts(df: DataFrame, specs: list[CheckSpec], as_of: dt.datetime) -> DataFrame:
    """One aggregation over a model for all its row-level checks -> (check_id, failures).

    Written as SQL expressions so the plan is built in a few calls however many checks a
    model has.
    """
    schema = df.schema
    aggs = []
    for s in specs:
        if s.check_type == "freshness":
            aggs.append(f"max(CAST({checks._name(s.column_name)} AS TIMESTAMP)) AS _c{s.check_id}")
        else:
            aggs.append(f"count_if({row_level_condition(schema, s)}) AS _c{s.check_id}")
    instant = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    as_of_sql = f"TIMESTAMP '{instant.astimezone(dt.timezone.utc).isoformat(sep=' ')}'"
    values = []
    for s in specs:
        value = f"_c{s.check_id}"
        if s.check_type == "freshness":
            limit = int(s.max_age_hours or 0) * checks.MICROS_PER_HOUR
            value = (f"CASE WHEN {value} IS NULL OR unix_micros({as_of_sql}) - "
                     f"unix_micros({value}) > {limit} THEN 1 ELSE 0 END")
        values.append(f"{s.check_id}, CAST({value} AS BIGINT)")
    counted = df.agg(*[F.expr(a) for a in aggs])
    return counted.selectExpr(
        f"stack({len(specs)}, {', '.join(values)}) AS (check_id, failures)")


def _count(df: DataFrame, check_id: int) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(check_id).alias("check_id"), "failures")


def failing_rows(spark: SparkSession, model: Callable[[str], DataFrame], spec: CheckSpec,
                 as_of: dt.datetime) -> DataFrame:
    """The rows a check reports (repeated values with counts for uniqueness)."""
    df = model(spec.model_name)
    col = spec.column_name
    t = spec.check_type
    if t == "not_null":
        return checks.check_not_null(df, col)
    if t == "unique":
        return checks.check_unique(df, col)
    if t == "relationships":
        parent_model, parent_col = spec.ref_column.split(".", 1)
        return checks.check_relationships(df, col, model(parent_model), parent_col)
    if t == "between":
        return df.where(checks.between_violation(df.schema, col, spec.min_value,
                                                 spec.max_value, spec.row_condition))
    if t == "accepted_values":
        return checks.check_accepted_values(df, col, spec.accepted_values or ())
    if t == "custom":
        return spark.sql(f"SELECT * FROM {spec.model_name} WHERE {spec.row_condition}")
    if t == "freshness":
        return checks.check_freshness(df, col, int(spec.max_age_hours or 0), as_of)
    raise ValueError(f"unknown check type {t!r} (check {spec.check_id})")


def register_models(model: Callable[[str], DataFrame], names: Iterable[str]) -> None:
    """Expose models to SQL under their model names (custom checks refer to them so)."""
    for name in names:
        model(name).createOrReplaceTempView(name)


def failure_counts(spark: SparkSession, model: Callable[[str], DataFrame],
                   specs: list[CheckSpec], as_of: dt.datetime) -> DataFrame:
    """``(check_id, failures)`` for every spec, as one DataFrame."""
    by_model: OrderedDict[str, list[CheckSpec]] = OrderedDict()
    for s in specs:
        if s.model_name not in MODELS:
            raise ValueError(f"check {s.check_id} names unknown model {s.model_name!r}")
        by_model.setdefault(s.model_name, []).append(s)
    if any(s.check_type == "custom" for s in specs):
        referenced = {n for n in MODELS if MODELS[n].layer != "gold" or n in by_model}
        register_models(model, referenced)
    parts: list[DataFrame] = []
    for name, model_specs in by_model.items():
        df = model(name)
        fused = [s for s in model_specs if s.check_type in ROW_LEVEL]
        if fused:
            parts.append(_fused_counts(df, fused, as_of))
        for s in model_specs:
            if s.check_type not in ROW_LEVEL:
                parts.append(_count(failing_rows(spark, model, s, as_of), s.check_id))
    # Every part has the columns (check_id, failures) in that order: union by position.
    return reduce(DataFrame.union, parts)


def run_suite(spark: SparkSession, model: Callable[[str], DataFrame], spec_df: DataFrame,
              as_of: dt.datetime, specs: list[CheckSpec] | None = None) -> DataFrame:
    """One row per check of ``spec_df`` (or of the chosen ``specs``) with its failure count."""
    specs = load_specs(spec_df) if specs is None else specs
    chosen = spec_df.where(F.col("check_id").isin([s.check_id for s in specs]))
    if not specs:
        return chosen.select(*CHECK_RESULT_COLUMNS[:-1], F.lit(None).cast("bigint").alias("failures"))
    counts = failure_counts(spark, model, specs, as_of)
    return (chosen.select(*CHECK_RESULT_COLUMNS[:-1]).join(counts, "check_id", "left")
            .select(*CHECK_RESULT_COLUMNS).orderBy("check_id"))


def layer_specs(specs: list[CheckSpec], layer: str) -> list[CheckSpec]:
    """The checks on one layer's models (model name starting with ``<layer>_``)."""
    return [s for s in specs if s.model_name.startswith(f"{layer}_")]


def grade(failures: Column, severity: Column) -> Column:
    """pass when nothing fails, else warn for warn-level checks, else fail."""
    return (
        F.when(failures == 0, "pass")
        .when(severity == "warn", "warn")
        .otherwise("fail")
    )


def quality_gate(results: DataFrame) -> DataFrame:
    """One row of pass / warn / fail counts; ``blocked`` when any check fails."""
    g = grade(F.col("failures"), F.col("severity"))
    return results.agg(
        F.count_if(g == "pass").alias("passed"),
        F.count_if(g == "warn").alias("warned"),
        F.count_if(g == "fail").alias("failed"),
    ).withColumn("blocked", F.col("failed") > 0).select(*GATE_COLUMNS)
