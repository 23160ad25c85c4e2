"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled_rows(labels: DataFrame, docs: DataFrame, rows: int, id_col: str = "doc_id") -> DataFrame:
    """The documents of at most ``rows`` labelled ids, with their labels.

    The ids with the smallest hashes are taken, so the choice does not depend on how the table is
    stored. They are at most ``rows`` rows, hence the broadcast.
    """
    chosen = labels.orderBy(F.xxhash64(id_col), id_col).limit(rows)
    return docs.join(F.broadcast(chosen), id_col)
