"""How long compute warehouses ran, and how long of that they worked.

A warehouse runs while a query is active and for some idle time after it. Active times overlap, so
their union counts. Each is cut at the borders of short time slots first: the union within a slot
needs no other slot, so even a warehouse that runs most queries is shared out over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDLE_SECONDS = 60
SLOT_SECONDS = 600  # divides a day
MICROS = 1_000_000


def _slot(micros: Column) -> Column:
    return F.floor(micros / (SLOT_SECONDS * MICROS)).cast("long")


def warehouse_uptime(log: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Per warehouse and UTC day: queries and resumes, and the seconds running and busy.

    Rows that share a query id are copies. A query without an end, or with one before its start, is
    active for an instant. A query that starts just as the idle time ends finds the warehouse running.
    """
    queries = log.where("warehouse_name IS NOT NULL AND start_time IS NOT NULL").select(
        "query_id", "warehouse_name", F.unix_micros("start_time").alias("start"),
        F.unix_micros("end_time").alias("end")).dropDuplicates(["query_id"])
    end = F.greatest(F.col("start"), F.coalesce("end", "start"))
    spans = queries.select("warehouse_name", "start", F.inline(F.array(
        F.struct(F.lit("busy").alias("kind"), end.alias("end")),
        F.struct(F.lit("running").alias("kind"), (end + idle_seconds * MICROS).alias("end")))))
    slots = spans.withColumn("slot", F.explode(F.sequence(_slot(F.col("start")), _slot(F.col("end")))))
    opens = F.col("slot") * (SLOT_SECONDS * MICROS)
    pieces = slots.select(
        "warehouse_name", "kind", "slot", (F.col("start") >= opens).alias("starts"),
        F.greatest("start", opens).alias("start"),
        F.least("end", opens + SLOT_SECONDS * MICROS).alias("end"))
    before = F.max("end").over(
        Window.partitionBy("warehouse_name", "kind", "slot").orderBy("start", "starts").rowsBetween(
            Window.unboundedPreceding, -1))
    running = F.col("kind") == "running"
    added = F.greatest(F.lit(0), F.col("end") - F.greatest("start", "before"))
    seconds = lambda kind: (F.sum(F.when(F.col("kind") == kind, added).otherwise(0)).cast(
        "decimal(20,0)") / F.lit(MICROS).cast("decimal(7,0)")).cast("decimal(18,6)")
    resumes = running & F.col("starts") & (
        F.col("before").isNull() | (F.col("start") > F.col("before")))
    day = F.date_from_unix_date(F.floor(F.col("slot") * SLOT_SECONDS / 86_400).cast("int"))
    return pieces.withColumn("before", before).groupBy("warehouse_name", day.alias("day")).agg(
        F.count_if(running & F.col("starts")).alias("queries"), F.count_if(resumes).alias("resumes"),
        seconds("running").alias("running_seconds"), seconds("busy").alias("busy_seconds")).where(
        "running_seconds > 0")
