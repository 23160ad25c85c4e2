"""How many keys of a mart change from one build to another, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mart_changes(name: str, old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per column of the mart: keys compared and keys changed.

    For the key itself these are all keys, and those that only one build has. For another column, a
    key has changed if its rows don't hold the same set of values in both builds; null is a value.
    """
    others = [column for column in old.columns if column != key]

    def values(rows: DataFrame, prefix: str) -> DataFrame:
        sets = (F.sort_array(F.collect_set(F.struct(column))).alias(f"{prefix}{k}")
                for k, column in enumerate(others))
        return rows.groupBy(F.col(key).alias(f"{prefix}key")).agg(
            F.lit(True).alias(f"{prefix}found"), *sets)

    both = values(old, "old_").join(
        values(new, "new_"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    shared = F.col("old_found").isNotNull() & F.col("new_found").isNotNull()
    counts = both.agg(
        F.count(F.lit(1)).alias("keys"), F.count_if(shared).alias("shared"),
        *(F.count_if(shared & (F.col(f"old_{k}") != F.col(f"new_{k}"))).alias(f"changed_{k}")
          for k in range(len(others))))
    rows = [F.struct(F.lit(key).alias("column_name"), F.col("keys").alias("compared_keys"),
                     (F.col("keys") - F.col("shared")).alias("changed_keys"))]
    rows += [F.struct(F.lit(column).alias("column_name"), F.col("shared").alias("compared_keys"),
                      F.col(f"changed_{k}").alias("changed_keys")) for k, column in enumerate(others)]
    return counts.select(F.inline(F.array(*rows))).select(
        F.lit(name).alias("model_name"), "column_name", "compared_keys", "changed_keys")
