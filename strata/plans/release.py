"""Release the marts together: readers see all of one release, or all of the one before.

Each release adds a partition to every mart's store, which points at finished data and copies
nothing. The marts are read through views that show the partition named by one small table. Pointing
this table at another folder is the only step that readers notice.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from strata.plans.models import MODELS
from strata.sources import sinks

STORE = "release_store"
CURRENT = f"{STORE}.current_release"


def released_name(mart: str) -> str:
    return f"release_{MODELS[mart].schema}.{mart}"


def stage(spark: SparkSession, root: str, folders: Mapping[str, str]) -> str:
    """Add the marts' finished data as a new release that nobody reads yet; returns its name."""
    release = f"r{uuid.uuid4().hex}"
    sinks.ensure_namespace(spark, STORE)
    for mart, folder in folders.items():
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}"
                            for field in spark.read.parquet(folder).schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {STORE}.{mart} ({columns}, release STRING) USING parquet "
                  f"PARTITIONED BY (release) LOCATION '{root}/releases/{mart}'")
        spark.sql(
            f"ALTER TABLE {STORE}.{mart} ADD PARTITION (release = '{release}') LOCATION '{folder}'")
    return release


def switch(spark: SparkSession, root: str, release: str) -> None:
    """Let all released marts show a staged release, in one step."""
    folder = f"{root}/releases/current/{uuid.uuid4().hex}"
    sinks.replace_table(spark, CURRENT, spark.sql(f"SELECT '{release}' AS release"), folder)


def release_marts(spark: SparkSession, root: str, folders: Mapping[str, str]) -> list[str]:
    """Release finished data, one folder for each mart; returns the names that readers use."""
    switch(spark, root, stage(spark, root, folders))
    for mart in folders:
        columns = ", ".join(f"`{name}`" for name in spark.table(f"{STORE}.{mart}").columns[:-1])
        if not sinks.table_exists(spark, released_name(mart)):
            sinks.publish_view(spark, released_name(mart), f"SELECT {columns} FROM {STORE}.{mart} "
                               f"WHERE release = (SELECT release FROM {CURRENT})")
    return [released_name(mart) for mart in folders]
