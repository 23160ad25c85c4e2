"""Write a corpus as token ids in training order, in binary shards for sequential reads.

Documents become one stream of token ids, cut into sequences of equal length. A keyed Feistel
permutation gives each sequence its place in the training order: a bijection on [0, sequences) that
any reader can compute or invert from the key alone, with no shuffled list. Each range of places is
one file, and each sequence has the same number of bytes, so a reader that stopped at a place goes
on with one seek.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import byte_slices, new_file, new_folder, open_store, stored
from strata.llm.token_counts import default_model, read_model, worker_encoder
from strata.llm.words import mix

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 8192
ROUNDS = 4


class Permutation:
    """A keyed bijection on [0, size): a Feistel network, walked until it lands inside."""

    def __init__(self, size: int, key: int):
        self.size = size
        self.half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        rounds = np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % 2**63)
        self.keys = mix(mix(rounds) ^ np.arange(ROUNDS, dtype=np.uint64))

    def _once(self, x: np.ndarray, back: bool) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys[::-1] if back else self.keys:
            if back:
                left, right = right ^ (mix(left ^ key) & self.mask), left
            else:
                left, right = right, left ^ (mix(right ^ key) & self.mask)
        return left << self.half | right

    def __call__(self, x: np.ndarray, back: bool = False) -> np.ndarray:
        out = self._once(np.asarray(x).astype(np.uint64), back)
        while (outside := out >= self.size).any():
            out[outside] = self._once(out[outside], back)
        return out.astype(np.int64)


def write_training_order(docs: DataFrame, model_path: str, folder: str, key: int = 1,
                         sequence_tokens: int = SEQUENCE_TOKENS,
                         shard_sequences: int = SHARD_SEQUENCES, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Write ``docs`` to ``folder`` and return one row per sequence, by place in training order.

    Every document's tokens are followed by the model's end token; a null or empty text is that
    token alone. The last sequence of an input partition is filled up with end tokens, ``n_tokens``
    counts without them. ``doc_ids`` lists the documents that a sequence holds a part of.
    ``crc32`` covers the sequence's bytes. ``sequence`` is its number in reading order. An empty
    table gives no rows and no shards. Repeated rows and null ids are written like any other.

    ``docs`` is read twice and must give the same partitions each time, as a stored table does;
    the second read checks this and fails otherwise. ``folder`` must be one that executors share.
    """
    spark = docs.sparkSession
    model = read_model(model_path)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for whole in batches:
            for batch in byte_slices(whole):
                tokens = worker_encoder(model).encoded(batch.column("text"), ids=False)[1]
                total += int(tokens.sum()) + len(tokens)
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([total])],
            ["part", "tokens"])

    sizes = {row["part"]: row["tokens"]  # one number for each partition
             for row in rows.mapInArrow(count, "part int, tokens long").collect()}
    first, total = {}, 0
    for part in sorted(sizes):
        first[part] = total
        total += -(-sizes[part] // sequence_tokens)
    order = Permutation(total, key)
    dtype = worker_encoder(model).dtype
    with new_file(f"{folder}/order.json") as out:
        out.write(json.dumps({
            "sequences": total, "sequence_tokens": sequence_tokens, "key": key,
            "shard_sequences": shard_sequences, "dtype": dtype.str}).encode())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = worker_encoder(model), TaskContext.get().partitionId()
        end, at, seen = encoder.model.eos_id(), first[part], 0
        tokens, ids, lengths = np.zeros(0, dtype), None, np.zeros(0, np.int64)

        def sequences(n: int) -> pa.RecordBatch:
            """The first n sequences of what was read."""
            ends = np.cumsum(lengths)
            edges = np.arange(n) * sequence_tokens
            low = np.searchsorted(ends, edges, side="right")
            filled = np.minimum(edges + sequence_tokens, len(tokens))
            high = np.searchsorted(ends, filled - 1, side="right") + 1
            held = np.concatenate([np.arange(a, b) for a, b in zip(low, high, strict=True)])
            body = tokens[:n * sequence_tokens]
            body = np.append(body, np.full(n * sequence_tokens - len(body), end, dtype))
            data = [row.tobytes() for row in body.reshape(n, sequence_tokens)]
            number = np.arange(at, at + n)
            return pa.RecordBatch.from_arrays([
                pa.array(order(number)), pa.array(number), pa.array(filled - edges, pa.int32()),
                pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(high - low)), pa.int32()), ids.take(held)),
                pa.array(data, pa.binary())], ["slot", "sequence", "n_tokens", "doc_ids", "data"])

        for whole in batches:
            for batch in byte_slices(whole):
                new, counts = encoder.encoded(batch.column("text"), ids=True)
                new = np.insert(new, np.cumsum(counts), end)
                seen += len(new)
                tokens = np.concatenate([tokens, new])
                lengths = np.concatenate([lengths, counts + 1])
                fresh = batch.column("id")
                ids = fresh if ids is None else pa.concat_arrays([ids, fresh])
                if n := len(tokens) // sequence_tokens:
                    yield sequences(n)
                    at += n
                    tokens = tokens[n * sequence_tokens:]
                    later = lengths.sum() - np.cumsum(lengths)  # tokens after each document
                    kept = later < len(tokens)
                    lengths = np.minimum(lengths, len(tokens) - later)[kept]
                    ids = ids.filter(pa.array(kept))
        if len(tokens):
            yield sequences(1)
        if seen != sizes[part]:
            raise RuntimeError(f"partition {part} had {sizes[part]} tokens at first, now {seen}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, parts in groupby(by_shard(batches, shard_sequences), key=itemgetter(0)):
            told = []
            with new_file(shard_file(folder, shard)) as out:
                for _, batch in parts:
                    data = batch.column("data").to_pylist()
                    for row in data:
                        out.write(row)
                    told.append(pa.RecordBatch.from_arrays(
                        [pa.array([shard] * len(data), pa.int32()), *batch.columns[:4],
                         pa.array(list(map(zlib.crc32, data)), pa.int64())],
                        ["shard", "slot", "sequence", "n_tokens", "doc_ids", "crc32"]))
            yield from told

    kind = rows.schema["id"].dataType.simpleString()
    columns = f"slot long, sequence long, n_tokens int, doc_ids array<{kind}>"
    shards = max(1, -(-total // shard_sequences))
    ranges = rows.mapInArrow(cut, f"{columns}, data binary").repartitionById(
        shards, F.floor(F.col("slot") / shard_sequences).cast("int")).sortWithinPartitions("slot")
    return stored(ranges.mapInArrow(write, f"shard int, {columns}, crc32 long"), "training-order")


def by_shard(batches: Iterator[pa.RecordBatch],
             shard_sequences: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Batches cut where a new shard begins, with their shard; rows come sorted by slot."""
    for batch in batches:
        shard = batch.column("slot").to_numpy() // shard_sequences
        edges = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(shard)]
        for a, b in pairwise(edges):
            if b > a:
                yield int(shard[a]), batch.slice(a, b - a)


def shard_file(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def read_training_order(folder: str, slot: int = 0) -> Iterator[np.ndarray]:
    """The sequences' token ids in training order, from any place on."""
    store, path = open_store(folder)
    with store.open_input_file(f"{path}/order.json") as file:
        about = json.loads(file.read())
    stride = about["sequence_tokens"] * np.dtype(about["dtype"]).itemsize
    while slot < about["sequences"]:
        shard, row = divmod(slot, about["shard_sequences"])
        with store.open_input_file(shard_file(path, shard)) as file:
            file.seek(row * stride)
            while data := file.read(stride):
                yield np.frombuffer(data, about["dtype"])
                slot += 1


def documents_in_training_order(spark: SparkSession, source_dir: str,
                                model_path: str | None = None) -> DataFrame:
    """All documents as binary shards in a new folder under the shared checkpoint folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return write_training_order(
        docs, model_path or default_model(), new_folder(spark, "token-shards"))
