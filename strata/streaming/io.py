"""Stream sources and exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.session import warehouse_root
from strata.sources import sinks
from strata.sources.feeds import conform, feed_path
from strata.sources.schemas import DECLARED


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_feed_stream(spark: SparkSession, source_dir: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed as a stream of arriving files, on its declared schema.

    A feed is ``<name>.parquet`` in the source folder: a folder that files arrive in, or a
    single file (then the source folder is watched for that file name).
    """
    path = feed_path(source_dir, name)
    file_schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(file_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(
            path.rsplit("/", 1)[0])
    return conform(stream, DECLARED[name])


class StreamPlace:
    """Where one streaming job over one source keeps its progress and its output tables."""

    def __init__(self, spark: SparkSession, job: str, source_dir: str):
        key = sinks.fingerprint(source_dir)
        self.spark = spark
        root = f"{warehouse_root(spark)}/strata/streams/{job}/{key}"
        # Progress lies beside the output, so that a new process goes on where the last one stopped.
        self.checkpoints, self.tables = f"{root}/_progress", f"{root}/tables"

    def checkpoint(self, name: str = "main") -> str:
        return f"{self.checkpoints}/{name}"

    def table(self, name: str) -> str:
        return f"{self.tables}/{name}"


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that has arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_exactly_once(df: DataFrame, place: StreamPlace, table: str,
                        name: str = "main") -> StreamingQuery:
    """Append a stream to a parquet table with the file sink (exactly once across restarts)."""
    return (
        df.writeStream.format("parquet")
        .option("path", place.table(table))
        .option("checkpointLocation", place.checkpoint(name))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


class Snapshots:
    """A table kept current by a stream: one complete version per micro-batch.

    Version ``b`` is written to ``v-<b>`` with an overwrite, so a replayed batch rewrites the
    same version; readers take the newest version whose write finished. It suits small tables; a
    ``KeyedTable`` rewrites only what a batch touches.
    """

    # Versions kept after a write: the newest, and the one before it for readers still on it.
    KEEP = 2

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: list[int] = []  # versions this object wrote, oldest first

    def path(self, batch_id: int) -> str:
        return f"{self.root}/v-{batch_id:012d}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write version ``batch_id``, then drop versions older than the newest ``KEEP`` that
        this object wrote itself in this run (earlier runs' versions are left alone)."""
        df.write.mode("overwrite").parquet(self.path(batch_id))
        if batch_id not in self._written:
            self._written.append(batch_id)
        newest = self.versions()[-self.KEEP:]
        for old in [v for v in self._written if v not in newest and v < min(newest)]:
            self._delete(self.path(old))
            self._written.remove(old)

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)

    def versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        out = []
        for st in fs.listStatus(hpath):
            name = st.getPath().getName()
            if name.startswith("v-") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(st.getPath(), sinks.SUCCESS_MARKER)):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self, before: int | None = None) -> int | None:
        found = [v for v in self.versions() if before is None or v < before]
        return found[-1] if found else None

    def read(self, schema: str | None = None, before: int | None = None) -> DataFrame | None:
        v = self.latest(before)
        if v is None:
            return None
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(self.path(v))


class KeyedTable:
    """A table that a stream updates by key, rewriting only the parts that a batch touches.

    Rows are dealt into ``parts`` by a hash of ``by``. Batch ``b`` writes the parts it touches whole,
    in one folder; readers take each part from the newest folder whose write finished. A replayed
    batch starts from the same earlier parts and writes the same folder, so it changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, by: str, parts: int = 32):
        self.spark, self.by, self.parts = spark, by, parts
        self.batches = Snapshots(spark, root)

    def paths(self, before: int | None = None) -> dict[int, str]:
        """The folder that holds each part now, or held it before some batch."""
        jvm, found = self.spark.sparkContext._jvm, {}
        for batch in self.batches.versions():
            if before is None or batch < before:
                folder = jvm.org.apache.hadoop.fs.Path(self.batches.path(batch))
                files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
                for status in files.listStatus(folder):
                    name = status.getPath().getName()
                    if name.startswith("part="):
                        found[int(name[5:])] = f"{self.batches.path(batch)}/{name}"
        return found

    def read(self, before: int | None = None, parts: set[int] | None = None) -> DataFrame | None:
        """The current rows, of some parts only if these are given; None if there are none."""
        paths = [path for part, path in self.paths(before).items() if parts is None or part in parts]
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, batch: DataFrame, batch_id: int,
              combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> set[int]:
        """Write what ``combine`` makes of the earlier rows and the batch; returns the parts touched.

        It gets the rows of all touched parts and must keep those that it has no reason to change.
        """
        part = F.pmod(F.xxhash64(self.by), F.lit(self.parts)).cast("int")
        batch = batch.persist()  # a stream's batch is read twice, its state should be updated once
        touched = {row[0] for row in batch.select(part).distinct().collect()}
        if touched:
            rows = combine(self.read(batch_id, touched), batch).withColumn("part", part)
            rows.repartition("part").write.mode("overwrite").partitionBy("part").parquet(
                self.batches.path(batch_id))
        batch.unpersist()
        return touched

    def upsert(self, changed: DataFrame, keys: list[str], batch_id: int) -> set[int]:
        """Replace all rows of the keys in ``changed``; returns the parts touched."""

        def replace(earlier: DataFrame | None, new: DataFrame) -> DataFrame:
            if earlier is None:
                return new
            names = [f"_new_{key}" for key in keys]
            same = reduce(and_, (F.col(key).eqNullSafe(F.col(name)) for key, name in zip(keys, names)))
            gone = new.select(*keys).distinct().toDF(*names)
            return earlier.join(gone, same, "left_anti").unionByName(new)

        return self.merge(changed, batch_id, replace)


def keep_current(df: DataFrame, place: StreamPlace, on_batch: Callable[[DataFrame, int], None],
                 mode: str = "complete", name: str = "main") -> StreamingQuery:
    """Run ``on_batch(batch_df, batch_id)`` for every micro-batch of ``df``."""
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", place.checkpoint(name))
        .trigger(availableNow=True)
        .start()
    )
