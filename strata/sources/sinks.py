"""Publishing models into the catalog: views, and tables replaced without a partial state.

A view is a catalog object holding SQL text, recomputed on read. A table's data is written to
a new folder named by a fingerprint of what it was built from; only after the write commits
is the catalog table pointed at that folder (or created over it). Readers therefore see the
previous complete version until the new one is complete, and a rebuild with unchanged inputs
finds its finished folder and reuses it.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from strata.session import path_exists

SUCCESS_MARKER = "_SUCCESS"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")


def publish_view(spark: SparkSession, qualified_name: str, select_sql: str) -> None:
    """Create or replace a persistent view over ``select_sql``."""
    ensure_namespace(spark, qualified_name.split(".")[0])
    spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {select_sql}")


def file_fingerprint(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(name, length, modification time) of every file under ``path``, from metadata only."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        st = files.next()
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def fingerprint(*parts: object) -> str:
    """A short stable hash of JSON-serializable build inputs."""
    text = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def table_exists(spark: SparkSession, qualified_name: str) -> bool:
    return spark.catalog.tableExists(qualified_name)


def table_location(spark: SparkSession, qualified_name: str) -> str | None:
    """The folder a catalog table reads, or None when it does not exist."""
    if not table_exists(spark, qualified_name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    return None


def replace_table(spark: SparkSession, qualified_name: str, df: DataFrame | None,
                  location: str) -> bool:
    """Publish ``df`` as table ``qualified_name`` stored at ``location``.

    Writes the data unless ``location`` already holds a finished write (then it is reused and
    ``df`` may be None), then creates the table over it or repoints the existing table. The
    repoint is a single catalog update, after the data is complete. Returns True when the
    data was written, False when a finished copy was reused.
    """
    ensure_namespace(spark, qualified_name.split(".")[0])
    wrote = False
    if not path_exists(spark, f"{location}/{SUCCESS_MARKER}"):
        if df is None:
            raise ValueError(f"no finished data at {location} and nothing to write")
        df.write.mode("overwrite").parquet(location)
        wrote = True
    if table_exists(spark, qualified_name):
        spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(qualified_name)
    else:
        spark.sql(f"CREATE TABLE {qualified_name} USING parquet LOCATION '{location}'")
    return wrote


def append_rows(df: DataFrame, location: str) -> None:
    """Append rows to a parquet table folder (earlier rows are kept)."""
    df.write.mode("append").parquet(location)
