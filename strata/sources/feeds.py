"""Reading the raw feeds and the run history with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.schemas import DECLARED


def feed_path(location: str, name: str) -> str:
    """Where a named table lives in a source folder: one parquet file or folder per table."""
    return f"{location.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto a declared schema: declared order, declared types.

    A column already of its declared type passes untouched, so filters and column pruning
    still reach the parquet scan. A declared column missing from the feed becomes a typed
    null column (the structure check reports it); columns the schema does not declare drop.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_declared(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` from a source folder with its declared column types."""
    return conform(spark.read.parquet(feed_path(location, name)), DECLARED[name])


def read_as_found(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` exactly as stored (used by the structure check)."""
    return spark.read.parquet(feed_path(location, name))
