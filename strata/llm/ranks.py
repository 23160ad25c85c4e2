"""Gapless positions inside groups of any size, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_A_BLOCK = 20_000


def with_slots(df: DataFrame, group: str, key: Column, rows: int, order: list[Column],
               slot: str = "slot") -> DataFrame:
    """Add each row's position (from 0, no gaps) inside its ``group``.

    ``key`` spreads rows over blocks of about ROWS_A_BLOCK rows; ``rows`` is the table's size.
    Rows are numbered inside their block by ``order``, and blocks follow one another. The largest
    window holds one row for each block. ``df`` is read twice, so it should be a stored table, and
    ``order`` should tell all rows of a block apart that must keep their place on a second read.
    """
    blocks = max(1, rows // ROWS_A_BLOCK)
    placed = df.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
    sizes = placed.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col(group).alias("_group"), F.col("_block").alias("_of"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_block").orderBy(*order)
    numbered = placed.withColumn("_at", F.row_number().over(inside) - 1)
    joined = numbered.join(
        offsets, numbered[group].eqNullSafe(offsets["_group"]) & (F.col("_block") == F.col("_of")))
    return joined.withColumn(slot, F.col("_before") + F.col("_at")).drop(
        "_block", "_of", "_group", "_before", "_at")
