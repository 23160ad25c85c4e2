"""Sound and quarantined rows of the cleaned layer.

Every row of the four silver tables gets the first reason that keeps it out of sound data, or
``kept``. Parents are judged before their children, so a line is kept only if its order is. What is
kept holds every key once, names only known parents and has no negative amounts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEPT = "kept"


@dataclass(frozen=True)
class SoundRule:
    """What a silver table's rows must fulfil, in the order in which reasons are given."""

    required: tuple[str, ...]
    parent: tuple[str, str] | None = None  # (column, model whose kept rows must hold its value)
    amount: str | None = None  # not below zero
    key: str | None = None  # held by one row only


RULES = {
    "silver_customers": SoundRule(("customer_key",), key="customer_key"),
    "silver_parts": SoundRule(("part_key",), key="part_key"),
    "silver_orders": SoundRule(("order_key", "customer_key"), ("customer_key", "silver_customers"),
                               "total_price", "order_key"),
    "silver_lineitems": SoundRule(("order_key",), ("order_key", "silver_orders"), "quantity"),
}


def judged(rows: DataFrame, rule: SoundRule, parents: DataFrame | None = None) -> DataFrame:
    """The rows with their ``reason``; ``parents`` holds each known parent key once.

    Of sound rows that share a key, the first by all columns from left to right stays, nulls last.
    """
    columns = rows.columns
    if rule.key:  # copies travel as one row until the end, however many there are
        rows = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    missing = F.lit(False)
    for name in rule.required:
        missing = missing | F.col(name).isNull()
    reason = F.when(missing, "not_null")
    if rule.parent:
        known = parents.select(F.col(rule.parent[0]).alias("_parent"))
        if not rule.key:  # the largest table passes by its parents' keys instead of being sorted
            known = known.hint("shuffle_hash")
        rows = rows.join(known, F.col(rule.parent[0]) == F.col("_parent"), "left")
        reason = reason.when(F.col("_parent").isNull(), "relationships")
    if rule.amount:
        reason = reason.when(F.col(rule.amount) < 0, "between")
    rows = rows.withColumn("reason", reason)
    if not rule.key:
        return rows.select(*columns, F.coalesce("reason", F.lit(KEPT)).alias("reason"))
    # Rows that are out already only need to be spread.
    same_key = Window.partitionBy(rule.key, F.when(
        F.col("reason").isNotNull(), F.xxhash64(*columns))).orderBy(
        *(F.col(name).asc_nulls_last() for name in columns))
    numbered = rows.withColumn("_version", F.row_number().over(same_key)).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    further = (F.col("_version") > 1) | (F.col("_copy") > 1)
    return numbered.select(*columns, F.coalesce(
        "reason", F.when(further, "unique").otherwise(KEPT)).alias("reason"))


def split_layer(model: Callable[[str], DataFrame], location: str,
                as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """Judge the silver tables and write them under ``location``, one folder for each reason.

    Returns the written rows with their reason. With ``as_of``, orders dated later don't take part.
    """
    written: dict[str, DataFrame] = {}
    for name, rule in RULES.items():
        rows = model(name)
        if as_of is not None and name == "silver_orders":
            rows = rows.where(F.col("order_date").isNull() | (F.col("order_date") <= F.lit(as_of)))
        parents = kept(written[rule.parent[1]]) if rule.parent else None
        judged(rows, rule, parents).write.partitionBy("reason").parquet(f"{location}/{name}")
        schema = rows.schema.add("reason", "string")
        written[name] = rows.sparkSession.read.schema(schema).parquet(f"{location}/{name}")
    return written


def kept(rows: DataFrame) -> DataFrame:
    """The sound rows of a written table, without their reason."""
    return rows.where(F.col("reason") == KEPT).drop("reason")


def reason_counts(written: dict[str, DataFrame]) -> DataFrame:
    """Rows by table and reason."""
    parts = [rows.groupBy("reason").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("model_name"), "reason", "row_count") for name, rows in written.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
