"""How a mart's money total follows from its raw feed, as a signed ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(38,4)"
STEPS = ("distinct", "repeated", "no_key", "unknown_key", "multiplied")


def money_ledger(mart: str, facts: DataFrame, amount: Column, fact_key: str, parents: DataFrame,
                 parent_key: str, total: DataFrame) -> DataFrame:
    """Six rows (mart, step, amount); the last, ``mart``, is the sum of the others.

    ``distinct`` counts each different fact row once, ``repeated`` its further copies. Facts without
    a key (``no_key``) or with one that no parent row has (``unknown_key``) never reach the mart, and
    a parent row sent n times adds its facts n - 1 times more (``multiplied``). ``total`` holds one
    value, the mart's own sum.

    Facts and parents are summed by key before they meet, so neither a hot key nor a group of copies
    widens the join.
    """
    versions = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("_copies"))
    money = F.coalesce(amount.cast(MONEY), F.lit(0))
    sums = versions.withColumn("_money", money).groupBy(F.col(fact_key).alias("_key")).agg(
        F.sum("_money").alias("_once"),
        F.sum(F.col("_money") * (F.col("_copies") - 1)).alias("_again"))
    rows = parents.where(F.col(parent_key).isNotNull()).groupBy(
        F.col(parent_key).alias("_parent")).agg(F.count(F.lit(1)).alias("_rows"))
    every = F.col("_once") + F.col("_again")
    unkeyed = F.col("_key").isNull()
    amounts = {
        "distinct": F.col("_once"),
        "repeated": F.col("_again"),
        "no_key": F.when(unkeyed, -every),
        "unknown_key": F.when(~unkeyed & F.col("_rows").isNull(), -every),
        "multiplied": every * (F.col("_rows") - 1),
    }
    ledger = sums.join(rows, F.col("_key") == F.col("_parent"), "left").agg(*(
        F.coalesce(F.sum(amounts[step]), F.lit(0)).cast(MONEY).alias(step) for step in STEPS))
    steps = ledger.select(F.explode(F.array(*(
        F.struct(F.lit(step).alias("step"), F.col(step).alias("amount")) for step in STEPS))))
    own = total.select(F.lit("mart").alias("step"), F.coalesce(
        F.col(total.columns[0]).cast(MONEY), F.lit(0).cast(MONEY)).alias("amount"))
    return steps.select("col.step", "col.amount").union(own).select(
        F.lit(mart).alias("mart"), "step", "amount")
