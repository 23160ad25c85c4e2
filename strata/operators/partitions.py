"""How many parts to deal rows into, where few bytes in a shuffle need much memory afterwards.

Adaptive execution merges shuffled parts by their compressed size. Sums in wide decimals and groups
of whole rows take some twenty times that in memory, so these are dealt by their number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PART = 250_000


def parts_for(df: DataFrame) -> int:
    """One part for each ``ROWS_PER_PART`` rows, up to the session's number of shuffle partitions."""
    most = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(most, -(-df.count() // ROWS_PER_PART)))
