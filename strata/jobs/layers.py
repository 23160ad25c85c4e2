"""Jobs that publish the bronze and silver views, and the text cleaning job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.functions.text import clean_text_columns
from strata.plans import soundness
from strata.plans.build import Warehouse, publish
from strata.plans.layers import Layers
from strata.sources.feeds import read_declared
from strata.sources.sinks import publish_view


def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer feed, every row and column, on its declared schema."""
    return publish(spark, source_dir, "bronze_customers")


def bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order feed, every row and column, on its declared schema."""
    return publish(spark, source_dir, "bronze_orders")


def bronze_lineitems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order-line feed, every row and column, on its declared schema."""
    return publish(spark, source_dir, "bronze_lineitems")


def bronze_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw part catalog feed, every row and column, on its declared schema."""
    return publish(spark, source_dir, "bronze_parts")


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customers: six renamed columns, name and segment normalized."""
    return publish(spark, source_dir, "silver_customers")


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders: seven columns, status and priority normalized, date as a date."""
    return publish(spark, source_dir, "silver_orders")


def silver_lineitems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned order lines: nine columns, flags normalized; lines keep no key."""
    return publish(spark, source_dir, "silver_lineitems")


def silver_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned parts: seven columns with name, manufacturer, brand and type normalized."""
    return publish(spark, source_dir, "silver_parts")


def clean_text_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer feed with its name and segment columns cleaned, all else unchanged."""
    raw = read_declared(spark, source_dir, "raw_customer")
    return clean_text_columns(raw, ["c_name", "c_mktsegment"])


def silver_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the silver tables into sound and quarantined rows; rows by table and reason.

    The rows are readable as ``silver_sound.<table>`` and, with their ``reason``, as
    ``silver_quarantine.<table>``.
    """
    location = f"{Warehouse.default(spark).root}/soundness/{uuid.uuid4().hex}"
    written = soundness.split_layer(Layers(spark, source_dir).__getitem__, location)
    for name, rows in written.items():
        columns = ", ".join(rows.columns[:-1])
        source = f"FROM parquet.`{location}/{name}` WHERE reason"
        publish_view(spark, f"silver_sound.{name}", f"SELECT {columns} {source} = 'kept'")
        publish_view(
            spark, f"silver_quarantine.{name}", f"SELECT {columns}, reason {source} != 'kept'")
    return soundness.reason_counts(written)
