"""Exact top-k search by inner product over an impact-ordered index, score at a time.

Vectors of integers are indexed in blocks. A posting's impact is the size of a component, quantised
to powers of two. A search adds up the postings segment by segment, from the highest impact down.
It stops when bounds on what is left prove that only a few vectors can be among the best, and
scores those exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


BEST = 5
SCALE = 256
BLOCK_ROWS = 8192
QUERY_ROWS = 2048
FEW = 32  # a search stops when one vector of so many can still be among the best
TOGETHER = 128  # queries searched for at a time


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str,
                    scale: int = SCALE) -> DataFrame:
    """(id, v): every component as floor(scale * x). Vectors that are null, or hold null or
    non-finite components, are left out."""
    x = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    sound = F.col(vector_col).isNotNull() & F.forall(
        x, lambda y: F.coalesce(F.abs(y) < float("inf"), F.lit(False)) & ~F.isnan(y))
    return vectors.where(sound & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(x, lambda y: F.floor(y * scale).cast("long")).alias("v"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors in the order of ids; shorter vectors end in zeros."""
    ids = table["id"].to_numpy()
    lists = table["v"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(ids), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], out[order]


def in_blocks(vectors: DataFrame, rows_a_block: int) -> tuple[DataFrame, int]:
    """Rows (block, ids, vectors) with about ``rows_a_block`` vectors each, and their number."""
    blocks = 1 + vectors.count() // rows_a_block

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        ids, matrix = _matrix(table)
        return pa.table({
            "block": pa.array([key[0].as_py()], pa.int32()), "width": pa.array(
                [matrix.shape[1]], pa.int32()), "ids": [ids.tobytes()],
            "vectors": [matrix.tobytes()]})

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    packed = vectors.select(block, "id", "v").groupBy("block").applyInArrow(
        pack, "block int, width int, ids binary, vectors binary")
    return packed, blocks


class ImpactIndex:
    """One block's postings in segments of equal impact, the component's size as a power of two.

    A segment is a matrix that holds its postings and zeros elsewhere, since dense vectors have a
    posting in every dimension. ``left`` has each vector's length without the segments so far.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        size = np.abs(vectors)
        self.impacts = np.frexp(size.astype(np.float64))[1]  # 0 for a zero component
        self.levels = np.unique(self.impacts[size > 0])[::-1]
        energy = [np.where(self.impacts < level, size.astype(np.float64) ** 2, 0).sum(axis=1)
                  for level in self.levels]
        self.left = np.sqrt(energy)

    def search(self, own: np.ndarray, queries: np.ndarray,
               best: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every query its place, the ids of the best vectors but itself, and exact scores."""
        n, width = len(self.ids), min(queries.shape[1], self.vectors.shape[1])
        vectors, queries = self.vectors[:, :width], queries[:, :width]
        weights = queries.astype(np.float64)
        length = np.sqrt((weights**2).sum(axis=1))
        # Rows of the query itself never count, however many there are.
        open_, scores = np.arange(len(queries)), np.where(self.ids == own[:, None], -np.inf, 0.0)
        kth = n - best
        for k, level in enumerate(self.levels):
            segment = np.where(self.impacts[:, :width] == level, vectors, 0).astype(np.float64)
            scores += weights[open_] @ segment.T
            if kth <= 0 or level == self.levels[-1]:
                break
            slack = length[open_, None] * (self.left[k] * (1 + 1e-9)) + 1
            proven = np.partition(scores - slack, kth, axis=1)[:, kth]
            possible = scores + slack >= proven[:, None]
            closed = possible.sum(axis=1) <= max(best, n // FEW)
            for row in np.flatnonzero(closed):
                yield self._exact(open_[row], np.flatnonzero(possible[row]), own, queries, best)
            open_, scores = open_[~closed], scores[~closed]
            if not len(open_):
                return
        for row in range(len(open_)):
            # All segments are in: only rounding is left to doubt.
            doubt = 1 + 1e-9 * np.abs(scores[row]).max(initial=0, where=scores[row] > -np.inf)
            least = np.partition(scores[row], kth)[kth] - doubt if kth > 0 else -np.inf
            yield self._exact(open_[row], np.flatnonzero(scores[row] >= least), own, queries, best)

    def _exact(self, at: int, rows: np.ndarray, own: np.ndarray, queries: np.ndarray,
               best: int) -> tuple[int, np.ndarray, np.ndarray]:
        rows = rows[self.ids[rows] != own[at]]
        exact = self.vectors[rows, :queries.shape[1]] @ queries[at]
        order = np.lexsort([self.ids[rows], -exact])[:best]
        return at, self.ids[rows[order]], exact[order]


def top_k(vectors: DataFrame, queries: DataFrame, best: int = BEST, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Each query's ``best`` vectors: query_id, rank from 1, id and integer score.

    Components count as floor(scale * x). Equal scores go to the smaller id; a query is not its own
    result. A vector takes no part if it is null or holds null or non-finite components; rows that
    repeat a query's id are that query. Shorter vectors count as if they ended in zeros. All rows
    are searched, block by block, by every block of queries.
    """
    index, blocks = in_blocks(integer_vectors(vectors, id_col, vector_col, scale), BLOCK_ROWS)
    asked, query_blocks = in_blocks(
        integer_vectors(queries, id_col, vector_col, scale).dropDuplicates(["id"]), QUERY_ROWS)
    pairs = index.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).join(
        asked.select(F.col("block").alias("asked"), F.col("width").alias("query_width"),
                     F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")),
        "asked").repartition(blocks * query_blocks)  # a task for each

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for row in range(batch.num_rows):
                values = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids, asked_ids = (np.frombuffer(values[c], np.int64) for c in ("ids", "query_ids"))
                block = ImpactIndex(ids, np.frombuffer(values["vectors"], np.int64).reshape(
                    len(ids), values["width"]))
                wanted = np.frombuffer(values["query_vectors"], np.int64).reshape(
                    len(asked_ids), values["query_width"])
                for at in range(0, len(asked_ids), TOGETHER):
                    own = asked_ids[at:at + TOGETHER]
                    for k, near, scores in block.search(own, wanted[at:at + TOGETHER], best):
                        results.append((np.full(len(near), own[k]), near, scores))
            if results:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(column)) for column in zip(*results, strict=True)],
                    ["query_id", "id", "score"])

    found = pairs.mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, to inspect a corpus by example."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
