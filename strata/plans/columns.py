"""What the columns of a table hold, and how many declared checks look at them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(model: str, df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, distinct and repeated values, and the extremes as text.

    A value is repeated if more than one row holds it. Values are counted for all columns in one
    shuffle, after each task has added up its own.
    """
    names = df.columns
    totals = df.agg(F.count(F.lit(1)).alias("row_count"), *(
        F.struct(F.lit(name).alias("column_name"), F.count(name).alias("filled"),
                 F.min(name).cast("string").alias("min_value"),
                 F.max(name).cast("string").alias("max_value")).alias(f"_{k}")
        for k, name in enumerate(names)))
    totals = totals.select("row_count", F.inline(F.array(*(f"_{k}" for k in range(len(names))))))
    cells = df.select(F.inline(F.array(*(F.struct(
        F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"))
        for name in names))))
    values = cells.where("value IS NOT NULL").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.count_if(F.col("n") > 1).alias(
            "repeated_values"))
    return totals.join(values, "column_name", "left").select(
        F.lit(model).alias("model_name"), "column_name", "row_count",
        (F.col("row_count") - F.col("filled")).alias("null_count"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        F.coalesce("repeated_values", F.lit(0)).alias("repeated_values"), "min_value", "max_value")


def with_declared_checks(profile: DataFrame, check_specs: DataFrame) -> DataFrame:
    """The profile with the number of declared checks on each column."""
    checks = check_specs.groupBy("model_name", "column_name").agg(
        F.count(F.lit(1)).alias("declared_checks"))
    return profile.join(checks, ["model_name", "column_name"], "left").fillna(0, ["declared_checks"])
