"""Score the quality of whole texts with a small convolutional network over bytes.

The network reads a document in overlapping chunks of 256 bytes. Filters over eight bytes are
max-pooled in each chunk and combined into the chunk's log-odds; their mean over all chunks gives
the document's probability. It is fitted in numpy on a bounded sample of labelled documents and
applied in Arrow functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import byte_slices
from strata.llm.sampling import sampled_rows
from strata.llm.words import text_buffer

SAMPLE_DOCUMENTS = 6000
SAMPLE_CHUNKS = 12  # of each sampled document, from all over it
SHORT_SAMPLES = (32, 64)
KEEP_SCORE = 0.3
STEP = 4  # bytes between neighbouring filter positions; a filter covers two steps
HALF = 128  # bytes; a chunk is two halves, and neighbouring chunks share one
CODE, FILTERS = 8, 32
EPOCHS, BATCH, RATE = 4, 256, 0.01
BLOCK_HALVES = 2048


class ByteNetwork:
    """Byte codes, two filter halves, and the weights that combine pooled filters."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        scale = 1 / np.sqrt(STEP * CODE)
        self.weights = {
            "code": rng.normal(0, 1, (256, CODE)),
            "first": rng.normal(0, scale, (STEP * CODE, FILTERS)),
            "second": rng.normal(0, scale, (STEP * CODE, FILTERS)),
            "bias": np.zeros(FILTERS), "out": rng.normal(0, 0.1, FILTERS), "base": np.zeros(1)}
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}
        self.weights["code"][0] = 0  # padding

    def fit(self, chunks: np.ndarray, labels: np.ndarray, seed: int = 7) -> None:
        """Adam on the logistic loss of single chunks; each carries its document's label."""
        if len(chunks) == 0:
            return
        rng = np.random.default_rng(seed)
        first = {name: np.zeros_like(value) for name, value in self.weights.items()}
        second = {name: np.zeros_like(value) for name, value in self.weights.items()}
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.weights["base"][:] = np.log(share / (1 - share))
        steps, done = EPOCHS * -(-len(chunks) // BATCH), 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(chunks))
            for at in range(0, len(chunks), BATCH):
                done += 1
                rows = order[at:at + BATCH]
                slopes = self._slopes(chunks[rows], labels[rows])
                rate = RATE * (1 - done / (steps + 1))
                for name, slope in slopes.items():
                    first[name] += 0.1 * (slope - first[name])
                    second[name] += 0.001 * (slope * slope - second[name])
                    self.weights[name] -= rate * (first[name] / (1 - 0.9**done)) / (
                        np.sqrt(second[name] / (1 - 0.999**done)) + 1e-8)

    def _slopes(self, chunks: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(chunks)
        coded = w["code"][chunks].reshape(n, -1, STEP * CODE)
        hidden = coded[:, :-1] @ w["first"] + coded[:, 1:] @ w["second"] + w["bias"]
        best = hidden.argmax(axis=1)
        peak = np.take_along_axis(hidden, best[:, None], axis=1)[:, 0]
        pooled = np.maximum(peak, 0)
        odds = pooled @ w["out"] + w["base"]
        error = ((1 / (1 + np.exp(-odds)) - labels) / n).astype(np.float32)
        back = error[:, None] * w["out"] * (peak > 0)
        row = np.arange(n)[:, None]
        left, right = coded[row, best], coded[row, best + 1]  # chunk, filter, inputs
        inputs = back[:, :, None] * np.stack([w["first"].T, w["second"].T])[:, None]
        code = np.zeros_like(w["code"])
        steps = chunks.reshape(n, -1, STEP)
        for half in (0, 1):
            seen = steps[row, best + half].ravel()
            slope = inputs[half].reshape(-1, CODE)
            for k in range(CODE):
                code[:, k] += np.bincount(seen, slope[:, k], 256)
        code[0] = 0
        return {"code": code, "first": np.einsum("nf,nfi->if", back, left),
                "second": np.einsum("nf,nfi->if", back, right), "bias": back.sum(axis=0),
                "out": error @ pooled, "base": error.sum(keepdims=True)}

    def scores(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """One probability for each text; an empty text is one chunk of padding."""
        w, sizes = self.weights, np.diff(rows)
        halves = np.maximum(-(-sizes // HALF), 1)
        begin = np.cumsum(halves) - halves
        padded = np.zeros(int(halves.sum()) * HALF, np.uint8)
        for at, start, size in zip(begin * HALF, rows[:-1], sizes, strict=True):
            padded[at:at + size] = data[start:start + size]
        peaks = np.empty((int(halves.sum()), FILTERS), np.float32)
        opening = np.zeros(len(peaks) + 1, dtype=bool)
        opening[begin] = opening[-1] = True
        for at in range(0, len(peaks), BLOCK_HALVES):
            end = min(at + BLOCK_HALVES, len(peaks))
            coded = w["code"][padded[at * HALF:end * HALF + STEP]].reshape(-1, STEP * CODE)
            steps = (end - at) * HALF // STEP
            hidden = coded[:steps] @ w["first"]
            following = coded @ w["second"]
            closing = np.flatnonzero(opening[at + 1:end + 1])  # no filter runs into the next text
            after = (closing + 1) * (HALF // STEP)
            following[after[after < len(following)]] = 0
            hidden[:len(following) - 1] += following[1:steps + 1]
            peaks[at:end] = hidden.reshape(end - at, -1, FILTERS).max(axis=1)
        chunks = peaks.copy()
        joined = ~opening[1:-1]
        chunks[:-1][joined] = np.maximum(peaks[:-1], peaks[1:])[joined]
        odds = np.maximum(chunks + w["bias"], 0) @ w["out"] + w["base"]
        last = opening[1:] & ~opening[:-1]  # its bytes are in the chunk before
        odds[last] = 0
        sums = np.add.reduceat(odds, begin) if len(begin) else np.zeros(0)
        mean = sums / np.maximum(halves - 1, 1)
        return 1 / (1 + np.exp(-mean.astype(np.float64)))


def sample_chunks(rows: DataFrame, chunks: int = SAMPLE_CHUNKS) -> tuple[np.ndarray, np.ndarray]:
    """Evenly spaced chunks of each row's text with its label; 256 bytes each reach the driver."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffer(batch.column("text"))
            labels, parts, marks = batch.column("label").to_pylist(), [], []
            for start, end, label in zip(starts[:-1], starts[1:], labels, strict=True):
                room = max(0, end - start - 2 * HALF)
                for at in np.unique(np.linspace(0, room, chunks).astype(int)):
                    part = data[start + at:min(end, start + at + 2 * HALF)].tobytes()
                    parts.append(part.ljust(2 * HALF, b"\0"))
                # Short texts are rare but must be judged too: the last chunk's opening bytes.
                parts += [part[:size].ljust(2 * HALF, b"\0") for size in SHORT_SAMPLES]
                marks += [label] * (len(parts) - len(marks))
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.binary()), pa.array(marks, pa.int32())], ["chunk", "label"])

    found = rows.mapInArrow(cut, "chunk binary, label int").toArrow()
    flat = b"".join(sorted(
        chunk + bytes([label]) for chunk, label in zip(
            found["chunk"].to_pylist(), found["label"].to_pylist(), strict=True)))
    table = np.frombuffer(flat, np.uint8).reshape(-1, 2 * HALF + 1)
    return table[:, :-1], table[:, -1].astype(np.float32)


def is_held_out(id_col: str = "doc_id"):
    """Whether a document is kept from fitting: a fifth of all, told by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS,
                id_col: str = "doc_id", text_col: str = "text") -> ByteNetwork:
    """Fit the network on at most ``sample`` labelled documents that aren't held out.

    Without labels the network stays as it starts, with scores near one half.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~is_held_out(id_col)).select(
        F.col(id_col).alias("id"), F.col("quality").cast("int").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    network = ByteNetwork()
    network.fit(*sample_chunks(sampled_rows(known, texts, sample, "id").select("text", "label")))
    return network


def quality_scores(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: its id, whether it was held out, score (0 to 1) and prediction.

    ``predicted`` is 1 from a score of KEEP_SCORE on. Null and empty texts get the score of a chunk
    of padding. Repeated rows and null ids are scored like any other; an empty table gives no rows.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in byte_slices(whole):
                scores = network.scores(*text_buffer(batch.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").select(
        F.col("id").alias(id_col), is_held_out("id").alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return quality_scores(docs, fit_quality(docs, labels))
