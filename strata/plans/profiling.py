"""Feed profiles: how many rows a raw feed holds, how many are exact repeats, and how many of
its keys were sent again with changed values.

Each feed is grouped by all of its columns, so exact copies collapse to one row with a copy
count, and the key statistics are taken over those distinct rows. Rows are dealt out before they are
grouped: hardly any are copies, so grouping them twice would only fill memory. A key held by more than one distinct row was re-sent with changed values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.partitions import parts_for

FEED_PROFILE_COLUMNS = [
    "feed", "rows", "distinct_rows", "repeated_rows", "keyed_by", "keys", "resent_keys",
    "null_key_rows",
]

# The key column of each raw feed; order lines have no key.
FEED_KEYS = {
    "raw_customer": "c_custkey",
    "raw_orders": "o_orderkey",
    "raw_lineitem": None,
    "raw_part": "p_partkey",
}


def feed_profile(feed: str, df: DataFrame, key: str | None) -> DataFrame:
    """One profile row for a feed (see module docstring)."""
    versions = df.repartition(parts_for(df), *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    if key is None:
        stats = versions.agg(
            F.sum("_copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.lit(None).cast("bigint").alias("keys"),
            F.lit(None).cast("bigint").alias("resent_keys"),
            F.lit(None).cast("bigint").alias("null_key_rows"),
        )
    else:
        # Every total also follows from the per-key rows: distinct rows are the sum of each
        # key's versions, rows the sum of its copies.
        per_key = versions.groupBy(key).agg(
            F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
        stats = per_key.agg(
            F.sum("_rows").cast("bigint").alias("rows"),
            F.sum("_versions").cast("bigint").alias("distinct_rows"),
            F.count(key).alias("keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("_versions") > 1)).alias("resent_keys"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0))
            .cast("bigint").alias("null_key_rows"),
        )
    return stats.select(
        F.lit(feed).alias("feed"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.lit(key).cast("string").alias("keyed_by"), "keys", "resent_keys", "null_key_rows",
    )


def feed_profiles(feeds: dict[str, DataFrame], keys: dict[str, str | None] = FEED_KEYS) -> DataFrame:
    """Profiles of several feeds, one row each."""
    return reduce(DataFrame.unionByName,
                  [feed_profile(name, df, keys.get(name)) for name, df in feeds.items()])


def _duck_profile(feed: str, key: str | None) -> str:
    base = f"(SELECT *, count(*) AS _copies FROM {feed} GROUP BY ALL)"
    if key is None:
        return (f"SELECT '{feed}' AS feed, sum(_copies)::BIGINT AS rows, count(*) AS distinct_rows, "
                f"(sum(_copies) - count(*))::BIGINT AS repeated_rows, NULL::VARCHAR AS keyed_by, "
                f"NULL::BIGINT AS keys, NULL::BIGINT AS resent_keys, NULL::BIGINT AS null_key_rows "
                f"FROM {base}")
    return f"""SELECT '{feed}' AS feed, t.rows, t.distinct_rows, t.rows - t.distinct_rows AS repeated_rows,
       '{key}' AS keyed_by, k.keys, k.resent_keys, k.null_key_rows
FROM (SELECT sum(_copies)::BIGINT AS rows, count(*) AS distinct_rows FROM {base}) t,
     (SELECT count({key}) AS keys,
             count(*) FILTER (WHERE {key} IS NOT NULL AND versions > 1) AS resent_keys,
             coalesce(sum(n) FILTER (WHERE {key} IS NULL), 0)::BIGINT AS null_key_rows
      FROM (SELECT {key}, count(*) AS versions, sum(_copies) AS n FROM {base} GROUP BY {key})) k"""


FEED_PROFILE_DUCKDB = "\nUNION ALL\n".join(_duck_profile(f, k) for f, k in FEED_KEYS.items())
