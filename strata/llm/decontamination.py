"""Find benchmark items inside documents by their MinHash containment.

A short item is a tiny part of a long document, so whole documents cannot be compared with it.
Items are therefore partitioned by size, and for every size class the stream of document shingles
is read in overlapping windows a little longer than the class's items: a window that holds an item
shares a good part of its minima. Minima of windows are joined from those of small blocks. Whatever
shares a minimum is checked by the exact share of the item's shingles that the document contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import byte_slices
from strata.llm.words import HashFamily, text_shingles, upper_half, word_hashes

CONTAINED = 0.75
HASHES = 48
ITEM_BLOCK_BYTES = 16 << 20  # text of the items that are searched for in one pass
STREAM = 1 << 16  # shingles hashed at a time
FILTER = 1 << 16


class ItemIndex:
    """Minima of a block of items by size class, ready to be looked up by every worker."""

    def __init__(self, texts: list[str | None]):
        shingles, rows = text_shingles(*word_hashes(pa.array(texts, pa.string())))
        self.items = [np.unique(shingles[a:b]) for a, b in zip(rows[:-1], rows[1:], strict=True)]
        self.family = HashFamily(HASHES)
        sizes = np.array([len(item) for item in self.items])
        self.classes = {}
        for level in range(2, 64):  # up to 2**level shingles, more than half of that but for 4
            found = np.flatnonzero(
                (sizes <= 1 << level) & (sizes > (1 << level - 1 if level > 2 else 0)))
            if len(found):
                self.classes[level] = [self._minima(k, found) for k in range(HASHES)]

    def _minima(self, k: int, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The items' k-th minima in order, whose they are, and a filter on their lower bits."""
        least = np.array([self.family(k, short, np.empty_like(short)).min() for short in (
            upper_half(self.items[i]) for i in found)], np.uint32)
        order = np.argsort(least, kind="stable")
        known = np.zeros(FILTER, dtype=bool)
        known[least & np.uint32(FILTER - 1)] = True
        return least[order], found[order], known

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts, items and containments of all pairs with at least CONTAINED."""
        shingles, rows = text_shingles(*word_hashes(texts))
        pairs = [np.zeros(0, np.int64)]
        longest = 2 << max(self.classes, default=1)
        for at in range(0, len(shingles), STREAM):
            part = upper_half(shingles[at:at + STREAM + longest])
            for key in self._candidates(part, at):
                first, end, item = key
                low = np.searchsorted(rows, first, side="right") - 1
                high = np.searchsorted(rows, np.minimum(end, len(shingles)), side="left")
                spread = high - low
                text = np.arange(spread.sum()) + np.repeat(low - np.cumsum(spread) + spread, spread)
                pairs.append(np.unique(text * len(self.items) + np.repeat(item, spread)))
        keys = np.unique(np.concatenate(pairs))
        text, item = np.divmod(keys, max(1, len(self.items)))
        shares, seen, held = np.zeros(len(keys)), -1, shingles[:0]
        for i, (t, q) in enumerate(zip(text, item, strict=True)):
            if t != seen:
                seen, held = t, np.sort(shingles[rows[t]:rows[t + 1]])
            if len(held):
                wanted = self.items[q]
                near = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
                shares[i] = np.mean(held[near] == wanted)
        keep = shares >= CONTAINED
        return text[keep], item[keep], shares[keep]

    def _candidates(self, part: np.ndarray,
                    at: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Window starts, ends and items that share a minimum, for one piece of the stream."""
        top = max(self.classes, default=2) - 2
        padded = -(-len(part) // (1 << top)) << top
        hashed = np.empty(padded, np.uint32)
        for k in range(HASHES):
            hashed[len(part):] = 0xFFFFFFFF
            blocks = hashed
            self.family(k, part, hashed[:len(part)])
            for level in range(top + 1):  # blocks of 2**level shingles: a quarter of the class
                if level:
                    blocks = np.minimum(blocks[::2], blocks[1::2])
                if level + 2 not in self.classes:
                    continue
                least, owner, known = self.classes[level + 2][k]
                window = blocks.copy()
                for shift in range(1, 5):
                    np.minimum(window[:-shift], blocks[shift:], out=window[:-shift])
                hits = np.flatnonzero(known[window & np.uint32(FILTER - 1)])
                low = np.searchsorted(least, window[hits])
                count = np.searchsorted(least, window[hits], side="right") - low
                hits, low, count = hits[count > 0], low[count > 0], count[count > 0]
                if len(hits):
                    which = np.arange(count.sum()) + np.repeat(
                        low - np.cumsum(count) + count, count)
                    start = at + (np.repeat(hits, count) << level)
                    yield start, start + (5 << level), owner[which]


def item_blocks(items: DataFrame, item_col: str,
                text_col: str) -> Iterator[tuple[ItemIndex, list]]:
    """The items in blocks of bounded size; the rows of one block at a time reach the driver."""
    rows = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // ITEM_BLOCK_BYTES
    for k in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        yield ItemIndex([row["text"] for row in block]), [row["item"] for row in block]


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """One row per document and item with ``containment`` of at least 0.75.

    Containment is the share of the item's distinct five-word shingles that the document holds. An
    item of fewer than five words is one shingle and matches texts of just those words. Null and
    empty texts and items match nothing; repeated rows match each on their own.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = rows.schema["id"].dataType.simpleString(), items.schema[item_col].dataType
    found = None
    for index, names in item_blocks(items, item_col, item_text_col):

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index,
                   names: list = names) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in byte_slices(whole):
                    text, item, share = index.search(batch.column("text"))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(text)),
                         pa.array([names[i] for i in item],
                                  pa.string() if kinds[1].typeName() == "string" else pa.int64()),
                         pa.array(share)], [id_col, item_col, "containment"])

        matches = rows.mapInArrow(search, (
            f"`{id_col}` {kinds[0]}, `{item_col}` "
            f"{'string' if kinds[1].typeName() == 'string' else 'long'}, containment double"))
        found = matches if found is None else found.unionByName(matches)
    return found


def without_benchmark(docs: DataFrame, items: DataFrame, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item."""
    for index, _ in item_blocks(items, item_col, item_text_col):

        def keep(batches: Iterator[pa.RecordBatch],
                 index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in byte_slices(whole, text_col):
                    clean = np.ones(batch.num_rows, dtype=bool)
                    clean[index.search(batch.column(text_col))[0]] = False
                    yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def documents_with_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents that hold benchmark items, with the items."""
    return benchmark_matches(spark.read.parquet(f"{source_dir}/documents.parquet"),
                             spark.read.parquet(f"{source_dir}/benchmark.parquet"))
