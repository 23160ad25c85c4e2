"""Remove every passage of at least LENGTH bytes that occurs more than once in the corpus.

Positions are ranked by the text that follows them, as for a suffix array: Spark sorts them by their
class so far and the next stretch of text, and those alone in their class leave. Neighbouring
positions travel together as one row. All windows of LENGTH bytes whose rarest short string starts
at the same place form a run, and equal windows lie at equal distance from that place. What all
windows of a run share tells whether any of them can occur elsewhere, and the whole stretch that
they cover whether all of them do. Runs that are neither are cut into smaller ones, which share
longer strings, down to single windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import byte_slices, stored
from strata.llm.words import BYTE_CODE, mix, text_buffer

LENGTH = 200
BLOCK = 1 << 20
HELD_RUNS = 1 << 19
_OTHER_CODE = BYTE_CODE[::-1].copy()
_BASE = 0x9E3779B97F4A7C15
RUN = "key long, start long, count int, reach int, seen boolean"
CLASSED = f"{RUN}, shared long, covered long"


@dataclass
class Runs:
    """Windows that start at ``start`` and the ``count - 1`` bytes after it.

    ``reach`` is the first window's distance to the place that they have in common.
    """

    start: np.ndarray
    count: np.ndarray
    reach: np.ndarray

    def cut(self, size: int) -> tuple[Runs, np.ndarray]:
        """Runs of at most ``size`` windows, cut at equal distances, and which run each is from."""
        high, low = self.reach // size, (self.reach - self.count + 1) // size
        parts = high - low + 1
        of = np.repeat(np.arange(len(parts)), parts)
        step = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
        place = (high[of] - step) * size
        first = np.minimum(self.reach[of], place + size - 1)
        last = np.maximum(self.reach[of] - self.count[of] + 1, place)
        return Runs(self.start[of] + self.reach[of] - first, first - last + 1, first), of


class TextHashes:
    """Hashes of any stretch of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        with np.errstate(over="ignore"):
            self.power = np.full(len(data) + 1, _BASE, np.uint64)
            self.inverse = np.full(len(data) + 1, pow(_BASE, -1, 2**64), np.uint64)
            for steps in (self.power, self.inverse):
                steps[0] = 1
                np.cumprod(steps, out=steps)
            self.sums = []
            for code in (BYTE_CODE, _OTHER_CODE):
                sums = np.zeros(len(data) + 1, np.uint64)
                np.cumsum(code[data] * self.power[:-1], out=sums[1:])
                self.sums.append(sums)

    @np.errstate(over="ignore")
    def of(self, start: np.ndarray, end: np.ndarray, which: int = 0) -> np.ndarray:
        sums = self.sums[which]
        return (sums[end] - sums[start]) * self.inverse[start]

    @np.errstate(over="ignore")
    def everywhere(self, width: int) -> np.ndarray:
        """The hash of each stretch of ``width`` bytes."""
        return (self.sums[0][width:] - self.sums[0][:-width]) * self.inverse[:-width]


@np.errstate(over="ignore")
def classes(hashes: TextHashes, runs: Runs, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what all windows of each run share, and of all that they cover."""
    place = runs.reach // size * size
    latest = runs.start + runs.reach - place
    shared = mix(hashes.of(latest, latest - size + 1 + length) + place.astype(np.uint64))
    covered = hashes.of(runs.start, runs.start + runs.count - 1 + length, 1)
    shape = (runs.reach * (1 << 32) + runs.count).astype(np.uint64)
    return shared, mix(covered + mix(shape))


def windows_a_run(length: int) -> int:
    """The most windows a run can hold: a power of two, about two thirds of a window's length."""
    return 1 << max(0, int(np.log2(length * 2 / 3)))


def all_runs(hashes: TextHashes, starts: np.ndarray, ends: np.ndarray, length: int) -> Runs:
    """The runs of all windows inside the texts that lie at ``starts`` to ``ends``."""
    widest = windows_a_run(length)
    total = len(hashes.sums[0]) - 1
    if total < length:
        return Runs(*np.zeros((3, 0), np.int64))
    # The least hash of a short string marks the place, the first of equal ones.
    marks = mix(hashes.everywhere(length - widest + 1)) & np.uint64(0xFFFFFFFF00000000)
    marks |= np.arange(len(marks), dtype=np.uint64)
    width = 1
    while width < widest:
        marks = np.minimum(marks[:-width], marks[width:])
        width *= 2
    place = (marks & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.zeros(total + 2, np.int32)
    long = ends - starts >= length
    np.add.at(change, starts[long], 1)
    np.add.at(change, ends[long] - length + 1, -1)
    whole = np.cumsum(change)[:len(place)] > 0
    edge = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (whole[1:] != whole[:-1])))
    size = np.diff(np.append(edge, len(place)))
    edge, size = edge[whole[edge]], size[whole[edge]]
    return Runs(edge, size, place[edge] - edge)


def first_runs(length: int):
    """A function over batches (key, text) that gives the runs of all windows with their classes.

    Equal runs of one task leave as one row, so that no class is large when Spark brings its rows
    together.
    """
    size = windows_a_run(length)

    def collapsed(held: list[np.ndarray]) -> pa.RecordBatch:
        table = np.concatenate(held, axis=1)
        table = table[:, np.lexsort(table[:2])]
        new = np.flatnonzero(np.append(True, (table[:2, 1:] != table[:2, :-1]).any(axis=0)))
        times = np.diff(np.append(new, table.shape[1]))
        shared, covered, key, start, count, reach = table[:, new]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, (key, start, count.astype(np.int32), reach.astype(np.int32))),
             pa.array(times > 1), pa.array(shared), pa.array(covered)],
            ["key", "start", "count", "reach", "seen", "shared", "covered"])

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for whole in batches:
            for batch in byte_slices(whole, limit=BLOCK):
                data, rows = text_buffer(batch.column("text"))
                keys = batch.column("key").to_numpy(zero_copy_only=False)
                for at in range(0, max(len(data) - length + 1, 0), BLOCK):
                    part = data[at:at + BLOCK + length - 1]
                    inside = np.clip(rows - at, 0, len(part))
                    hashes = TextHashes(part)
                    runs = all_runs(hashes, inside[:-1], inside[1:], length)
                    doc = np.searchsorted(rows, runs.start + at, side="right") - 1
                    shared, covered = classes(hashes, runs, size, length)
                    held.append(np.stack([
                        shared.view(np.int64), covered.view(np.int64), keys[doc],
                        runs.start + at - rows[doc], runs.count, runs.reach]))
                    n += len(runs.start)
                if n >= HELD_RUNS:
                    yield collapsed(held)
                    held, n = [], 0
        if n:
            yield collapsed(held)

    return runs_of


def smaller_runs(size: int, length: int):
    """A function over batches (key, base, piece, runs) that cuts their runs to ``size`` windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                if not some.num_rows:
                    continue
                data, rows = text_buffer(some.column("piece").cast(pa.binary()))
                lists = some.column("runs")
                of = np.repeat(np.arange(some.num_rows), lists.value_lengths().to_numpy())
                fields = {name: lists.flatten().field(name).to_numpy(zero_copy_only=False)
                          for name in ("start", "count", "reach", "seen")}
                shift = rows[of] - some.column("base").to_numpy()[of]
                runs, parent = Runs(fields["start"] + shift, fields["count"].astype(np.int64),
                                    fields["reach"].astype(np.int64)).cut(size)
                shared, covered = classes(TextHashes(data), runs, size, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some.column("key").to_numpy()[of][parent]),
                     pa.array(runs.start - shift[parent]), pa.array(runs.count.astype(np.int32)),
                     pa.array(runs.reach.astype(np.int32)), pa.array(fields["seen"][parent]),
                     pa.array(shared.view(np.int64)), pa.array(covered.view(np.int64))],
                    ["key", "start", "count", "reach", "seen", "shared", "covered"])

    return cut


def ranked(runs: DataFrame, purpose: str) -> DataFrame:
    """The runs that occur once, and those that must be cut (``open``), one of each class.

    ``seen`` tells that a run's windows are known to be repeated. Such runs stay only as long as
    others share a string with them.
    """
    kinds = runs.repartition("shared").groupBy("shared", "covered").agg(
        F.first("key").alias("key"), F.first("start").alias("start"),
        F.first("count").alias("count"), F.first("reach").alias("reach"),
        (F.max("seen") | (F.count(F.lit(1)) > 1)).alias("seen"))
    together = Window.partitionBy("shared")
    return stored(kinds.withColumn("open", (F.count(F.lit(1)).over(together) > 1) & (
        F.count_if(~F.col("seen")).over(together) > 0)).where("open OR NOT seen").select(
        "key", "start", "count", "reach", "seen", "open"), purpose)


def open_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """The runs to be cut, collected by the text that they lie in."""
    return runs.where("open").groupBy(*keys).agg(
        F.collect_list(F.struct("start", "count", "reach", "seen")).alias("runs"))


def pieces(texts: DataFrame, length: int) -> DataFrame:
    """The text around each run of ``texts`` (key, text, runs), so that later rounds read only that."""
    widest = windows_a_run(length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = np.frombuffer(batch.column("text")[row].as_buffer(), np.uint8)
                runs, key = batch.column("runs")[row].values, batch.column("key")[row].as_py()
                place = runs.field("start").to_numpy() + runs.field("reach").to_numpy()
                base = np.maximum(place - widest + 1, 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(place), key)), pa.array(place), pa.array(base), pa.array(
                        [text[a:b].tobytes() for a, b in zip(base, place + length, strict=True)],
                        pa.binary()), pa.ListArray.from_arrays(
                            pa.array(np.arange(len(place) + 1), pa.int32()), runs)],
                    ["key", "place", "base", "piece", "runs"])

    return texts.mapInArrow(cut, "key long, place long, base long, piece binary, runs array<struct<"
                                 "start: long, count: int, reach: int, seen: boolean>>")


def cut_texts(length: int):
    """A function over batches (id, text, single) that leaves out all windows but the single ones."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for row in range(batch.num_rows):
                text = np.frombuffer(batch.column("text")[row].as_buffer(), np.uint8)
                repeated = np.zeros(len(text) + 2, np.int32)
                if len(text) >= length:
                    repeated[0], repeated[len(text) - length + 1] = 1, -1
                    single = batch.column("single")[row].values
                    if single is not None:
                        start = single.field("start").to_numpy()
                        np.add.at(repeated, start, -1)
                        np.add.at(repeated, start + single.field("count").to_numpy(), 1)
                starts = np.cumsum(repeated) > 0
                edges = np.flatnonzero(starts[1:] != starts[:-1]) + 1
                edges = np.append(0, edges) if starts[0] else edges
                covered = np.zeros(len(text) + 2, np.int32)
                np.add.at(covered, edges[::2], 1)
                np.add.at(covered, edges[1::2] + length - 1, -1)
                gone = np.cumsum(covered)[:len(text)] > 0
                kept.append(text[~gone].tobytes())
                turn = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
                spans.append([{"start": a, "end": b} for a, b in turn.reshape(-1, 2).tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["id", "kept", "removed"])

    return cut


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = LENGTH) -> DataFrame:
    """What is left of each text, as bytes, and the spans (start, end) that were removed.

    Every byte goes that lies in a string of ``length`` bytes which starts anywhere else too, in the
    same text or another. All is judged on the texts as they came, so no copy of a passage stays.
    A null text counts as empty, and one shorter than ``length`` stays whole. Repeated rows are
    copies of each other. Columns other than the id and the text are ignored.

    Texts are told apart by a 64-bit hash of id and text, strings by 128 bits.
    """
    text = F.coalesce(text_col, F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text).alias("key"),
                        text.alias("text"))
    widest = windows_a_run(length)
    found = ranked(texts.select("key", "text").mapInArrow(first_runs(length), CLASSED), "runs")
    single = [found]
    around = stored(pieces(texts.select("key", "text").join(open_runs(found, "key"), "key"), length),
                    "pieces")
    cut = around
    for size in (max(widest // 16, 1), 1):
        found = ranked(cut.select("key", "base", "piece", "runs").mapInArrow(
            smaller_runs(size, length), CLASSED), "runs")
        single.append(found)
        cut = around.drop("runs").join(open_runs(
            found.withColumn("place", F.col("start") + F.col("reach")), "key", "place"),
            ["key", "place"])
    windows = reduce(DataFrame.union, single).where("NOT open").groupBy("key").agg(
        F.collect_list(F.struct("start", "count")).alias("single"))
    kind = docs.schema[id_col].dataType.simpleString()
    return texts.join(windows, "key", "left").select("id", "text", "single").mapInArrow(
        cut_texts(length), f"id {kind}, kept binary, removed array<struct<start: long, end: long>>"
    ).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and the digest of what is left."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    removed = F.aggregate("removed", F.lit(0).cast("long"),
                          lambda total, span: total + span["end"] - span["start"])
    return without_repeats(docs).select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
