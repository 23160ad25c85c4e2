"""Helpers of the operators: cut Arrow batches by bytes, keep tables and files on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from strata.llm.words import text_buffer
from strata.session import checkpoint_root

BATCH_BYTES = 8 << 20


def byte_slices(batch: pa.RecordBatch, text: str = "text",
                limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``limit`` bytes of text, one row at least."""
    _, offsets = text_buffer(batch.column(text))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        end = max(at + 1, min(end, batch.num_rows))
        yield batch.slice(at, end - at)
        at = end


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder's name under the shared checkpoint folder; never used before."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later jobs reuse it without computing it again, also after executors are lost.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path behind a URI or plain path, as workers see it."""
    return pafs.FileSystem.from_uri(uri if ":" in uri.split("/")[0] else f"file://{uri}")


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file under a temporary name and move it in place, so that retries never mix."""
    store, path = open_store(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    temporary = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(temporary, compression=None) as out:
        yield out
    store.move(temporary, path)
