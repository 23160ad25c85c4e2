"""Score texts with an interpolated modified Kneser-Ney model of runs of up to three words.

Spark counts words, then triples, over all training texts. Every task adds up what it has read and
sends it to shards that grow in number with the corpus. The shards are ranges of hashes, so frequent
words don't gather in one of them. Each writes a sorted array of hashes, and beside it the counts,
to the shared folder. Workers map these files into memory and look words and runs up by binary
search, so a model may be larger than their memory.
"""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import byte_slices, new_file, new_folder, open_store
from strata.llm.words import mix, word_hashes

SHARD_BYTES = 32 << 20  # text for each shard, at most
KEPT_RUNS = 4 << 20  # that a task adds up before it sends them
END = np.uint64(0x1CE1CE1CE1CE1CE1)  # the end of a text, also what comes before its first word
HALF, LOW = np.uint64(32), np.uint64(2**32 - 1)
RUNS = "shard int, keys binary, words binary, counts binary, levels array<long>"
NO_LEVELS = [0] * 15


def summed(keys: np.ndarray, counts: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """Distinct keys in order, the sums of their counts, and what else belongs to each key."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    sums = np.add.reduceat(counts[order], first) if len(first) else counts[:0]
    return [keys[first], sums, *(x[order[first]] for x in others)]


def packed(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, equal places together; smallest if they rise or are small."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def small(values: np.ndarray) -> bytes:
    """Integers of 32 bits as compressed bytes, equal places together."""
    planes = values.astype(np.uint32).reshape(-1).view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def all_of(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The integers packed into all rows of a column; uint64 from ``packed``, uint32 from ``small``."""
    width, found = np.dtype(kind).itemsize, [np.zeros(0, kind)]
    for data in column.to_pylist():
        if data:
            planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1)
            values = np.ascontiguousarray(planes.T).view(kind).ravel()
            found.append(np.cumsum(values, dtype=kind) if width == 8 else values)
    return np.concatenate(found)


@lru_cache(maxsize=4096)
def mapped(uri: str) -> np.ndarray:
    """An array file as mapped memory; from a store without paths through an unlinked local copy."""
    store, path = open_store(uri)
    if isinstance(store, pafs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(path) as source:
        while part := source.read(1 << 20):
            copy.write(part)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


def save(folder: str, shard: int, **arrays: np.ndarray) -> None:
    """Write unsigned arrays as they are; of counts one byte each, and apart those from 255 on."""
    for name, array in arrays.items():
        files = {name: array}
        if array.dtype == np.int64:
            large = np.flatnonzero(array >= 255)
            files = {name: np.minimum(array, 255).astype(np.uint8),
                     f"{name}-large": np.stack([large, array.ravel()[large]])}
        for file, values in files.items():
            with new_file(f"{folder}/{shard:06d}-{file}.npy") as out:
                np.lib.format.write_array_header_1_0(
                    out, np.lib.format.header_data_from_array_1_0(values))
                out.write(values.tobytes())


def parts(shard: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each shard in a rising array of shards, and where it stands."""
    cuts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])[:len(shard)]).tolist()
    for a, b in pairwise([*cuts, len(shard)]):
        yield int(shard[a]), slice(a, b)


class Shards:
    """How hashes are dealt over a power of two of ranges."""

    def __init__(self, size: int):
        self.bits = max(0, -(-size // SHARD_BYTES) - 1).bit_length()

    def __len__(self) -> int:
        return 1 << self.bits

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(1) >> np.uint64(63 - self.bits)).astype(np.int64)

    @np.errstate(over="ignore")
    def triples(self, pairs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Hashes of two words, given by the hash of the pair, and the next; in the pair's shard."""
        rest = np.uint64(2**(64 - self.bits) - 1)
        return pairs & ~rest | mix(mix(pairs) + words.astype(np.uint64)) & rest

    def groups(self, rows: DataFrame) -> GroupedData:
        """Rows by shard. Each shard gets one row at least, so that it writes its files."""
        none = F.lit(b"")
        return rows.union(rows.sparkSession.range(len(self)).select(
            F.col("id").cast("int"), none, none, none, F.lit(NO_LEVELS).cast("array<long>"),
        )).groupBy("shard")


def pair_of(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Two word ids in one number; ``mix`` makes it the pair's hash."""
    return first.astype(np.uint64) << HALF | second.astype(np.uint64)


class Table:
    """Sorted hashes with arrays of values, in one set of files for each shard."""

    def __init__(self, folder: str, shards: Shards):
        self.folder, self.shards = folder, shards

    def hits(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each shard that holds some of the keys: which of them, and their places in it."""
        order = np.argsort(keys)
        ordered = keys[order]
        for k, part in parts(self.shards.of(ordered)):
            known = self.array(k, "keys")
            if len(known):
                places = np.minimum(np.searchsorted(known, ordered[part]), len(known) - 1)
                found = known[places] == ordered[part]
                yield k, order[part][found], places[found]

    def array(self, shard: int, name: str) -> np.ndarray:
        return mapped(f"{self.folder}/{shard:06d}-{name}.npy")

    def counts(self, shard: int, name: str, places: np.ndarray) -> np.ndarray:
        """Counts at places of a shard, a row for each."""
        found = self.array(shard, name)
        out = found[places].reshape(len(places), math.prod(found.shape[1:])).astype(np.int64)
        row, column = np.nonzero(out == 255)
        if len(row):
            at, large = self.array(shard, f"{name}-large")
            out[row, column] = large[np.searchsorted(at, places[row] * out.shape[1] + column)]
        return out

    def values(self, keys: np.ndarray, name: str, width: int = 1) -> np.ndarray:
        """A row of ``width`` counts for each key, zeros for an unknown one."""
        out = np.zeros((len(keys), width))
        for shard, rows, places in self.hits(keys):
            out[rows] = self.counts(shard, name, places)
        return out


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with END after every text, and where each text starts."""
    words, rows = word_hashes(texts)
    return np.insert(words, rows[1:], END), rows + np.arange(len(rows))


def run_row(shard: int, keys: np.ndarray, counts: np.ndarray, words: np.ndarray | None = None) -> tuple:
    """A row of ``RUNS`` for a shard; in order of the keys, which makes it small."""
    order = np.argsort(keys)
    return (shard, packed(keys[order]), b"" if words is None else small(words[order]),
            small(counts[order]), NO_LEVELS)


def run_table(rows: list[tuple]) -> pa.Table:
    """Rows of ``RUNS``."""
    kinds = pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())
    return pa.Table.from_arrays(
        [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)],
        ["shard", "keys", "words", "counts", "levels"])


def counted(texts: DataFrame, shards: Shards,
            runs_of: Callable[[pa.Array], tuple[np.ndarray, ...]]) -> DataFrame:
    """What each task has added up, as ``RUNS``.

    ``runs_of`` gives the hash of each run in the texts and, for triples, the first two words and the
    last one, which are then sent in place of the hash.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[list[np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            keys, counts, *others = summed(*map(np.concatenate, zip(*kept, strict=True)))
            kept.clear()
            pairs, words = others or (keys, None)
            for shard, part in parts(shards.of(keys)):
                yield from run_table([run_row(shard, pairs[part], counts[part], None if words is None
                                              else words[part])]).to_batches()

        for whole in batches:
            for batch in byte_slices(whole):
                keys, *others = runs_of(batch.column("text"))
                kept.append(summed(keys, np.ones(len(keys), np.int64), *others))
                if sum(len(x[0]) for x in kept) > KEPT_RUNS:
                    yield from flush()
        if kept:
            yield from flush()

    return texts.mapInArrow(count, RUNS)


def levels(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3, 4, and more."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:]


def discounts(n: np.ndarray) -> np.ndarray:
    """What to take from counts of 0, 1, 2, and 3 or more, given their ``levels``."""
    n = np.maximum(n, 1)
    y = n[0] / (n[0] + 2 * n[1])
    found = [k + 1 - (k + 2) * y * n[k + 1] / n[k] for k in range(3)]
    return np.array([0.0, *(min(max(d, 0.1), k + 0.9) for k, d in enumerate(found))])


def by_context(contexts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct contexts; for each its total and how many words follow once, twice, more often."""
    order = np.argsort(contexts)
    contexts, counts = contexts[order], counts[order]
    first = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1])[:len(contexts)])
    found = np.stack([counts, counts == 1, counts == 2, counts > 2], axis=1).astype(np.int64)
    return contexts[first], np.add.reduceat(found, first) if len(first) else found


class NgramModel:
    """What workers need to score texts: where the tables are, and a few totals."""

    def __init__(self, folder: str, shards: Shards, size: int, tokens: int):
        self.shards, self.tokens, self.size = shards, tokens, size
        self.words, self.pairs, self.contexts, self.triples = (
            Table(f"{folder}/{name}", shards) for name in ("words", "pairs", "contexts", "triples"))

    def set_levels(self, found: np.ndarray, endings: int) -> None:
        """Take discounts of words, pairs and triples from their levels; ``endings``: distinct pairs."""
        self.taken = [discounts(x) for x in found.reshape(3, 5)]
        self.endings = max(1, endings)
        ones, twos, *more = found[:5]
        self.spare = self.taken[0][1:] @ [ones, twos, sum(more)] / endings if endings else 1.0

    def runs(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """All tokens and one END more, the place of the token before each, and where texts start.

        Before a text's first token stands the END at the very end, and before that itself.
        """
        tokens, rows = tokens_of(texts)
        before = np.arange(-1, len(tokens))
        before[rows] = len(tokens)
        return np.append(tokens, END), before, rows

    def ids(self, tokens: np.ndarray, about: np.ndarray | None = None) -> np.ndarray:
        """Ids of words, ``LOW`` for an unknown one; fills ``about`` for known ones."""
        out = np.full(len(tokens), LOW, np.uint64)
        for shard, rows, places in self.words.hits(tokens):
            out[rows] = self.words.array(shard, "ids")[places]
            if about is not None:
                about[rows] = self.words.counts(shard, "about", places)
        return out

    def scores(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Tokens, known tokens, and both models' log10 probabilities of each text."""
        tokens, before, rows = self.runs(texts)
        about = np.zeros((len(tokens), 6))
        ids = self.ids(tokens, about)
        counts, ends = about[:-1, 0], about[:-1, 1]
        share = (ends - self.taken[0][np.minimum(ends, 3).astype(np.int64)]) / self.endings
        share += self.spare / (self.size + 1)
        pairs = mix(pair_of(ids[before], ids))
        seen = self.pairs.values(pairs[:-1], "counts")
        share = self._finer(share, seen, about[before[:-1], 2:], self.taken[1])
        context = pairs[before[:-1]]
        about = self.contexts.values(context, "about", 4)
        once = (about[:, 0] == 0) & (np.append(seen, 0)[before[:-1]] > 0)
        about[once, :2] = 1  # a pair that one word followed once isn't in the table of contexts
        share = self._finer(share, self.triples.values(
            self.shards.triples(context, ids[:-1]), "counts"), about, self.taken[2])
        base = np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.size + 1)))
        sums = lambda x: np.diff(np.append(0, np.cumsum(x))[rows])
        return {"n_tokens": np.diff(rows), "n_known": sums(counts > 0).astype(np.int64),
                "base_score": sums(base), "score": sums(np.log10(share))}

    @staticmethod
    def _finer(share: np.ndarray, seen: np.ndarray, about: np.ndarray,
               taken: np.ndarray) -> np.ndarray:
        """Shares after a longer context: its own discounted counts, and ``share`` of the rest."""
        seen, total = seen[:, 0], np.maximum(about[:, 0], 1)
        own = seen - taken[np.minimum(seen, 3).astype(np.int64)]
        return own / total + np.where(about[:, 0] > 0, about[:, 1:] @ taken[1:] / total, 1.0) * share


def merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of all rows of a shard."""
    return all_of(table["keys"], np.uint64), all_of(table["counts"], np.uint32).astype(np.int64)


def told(table: pa.Table, order: int, counts: np.ndarray) -> list[int]:
    """The levels that came with a shard's rows, with those of its own counts added."""
    out = np.array(table["levels"].to_pylist(), np.int64).sum(axis=0)
    out[5 * order:5 * order + 5] += levels(counts)
    return out.tolist()


def fit(texts: DataFrame, folder: str) -> NgramModel:
    """Count the column ``text`` of all rows and write the model to ``folder``, shared by workers."""
    shards = Shards(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def write_words(key: tuple, table: pa.Table) -> pa.Table:
        """One shard's words. Frequent ones get small ids, which travel in fewer bytes."""
        shard = key[0].as_py()
        keys, counts = summed(*merged(table))
        if len(keys) * len(shards) >= 2**32 - 1:
            raise ValueError("more distinct words than ids of 32 bits")
        ids = np.empty(len(keys), np.uint32)
        ids[np.argsort(-counts, kind="stable")] = np.arange(len(keys)) * len(shards) + shard
        save(f"{folder}/words", shard, keys=keys, counts=counts, ids=ids)
        return pa.table({"n": [len(keys)], "tokens": [int(counts.sum())]})

    found = shards.groups(counted(texts, shards, lambda x: (tokens_of(x)[0],))).applyInArrow(
        write_words, "n long, tokens long").agg(F.sum("n"), F.sum("tokens")).first()
    model = NgramModel(folder, shards, *found)

    def triples(batch: pa.Array) -> tuple[np.ndarray, ...]:
        tokens, before, _ = model.runs(batch)
        ids = model.ids(tokens)
        pairs = pair_of(ids[before], ids)[before[:-1]]
        return shards.triples(mix(pairs), ids[:-1]), pairs, ids[:-1]

    def write_triples(key: tuple, table: pa.Table) -> pa.Table:
        """One shard's triples; tells how many different words stand before each pair that ends one."""
        shard = key[0].as_py()
        pairs, counts = merged(table)
        words = all_of(table["words"], np.uint32)
        keys, counts, pairs, words = summed(
            shards.triples(mix(pairs), words), counts, pairs, words)
        save(f"{folder}/triples", shard, keys=keys, counts=counts)
        known, about = by_context(mix(pairs), counts)
        start = mix(pair_of(*[model.ids(np.array([END]))] * 2))
        kept = (about[:, 0] > 1) | (known == start)
        save(f"{folder}/contexts", shard, keys=known[kept], about=about[kept])
        pairs = pair_of(pairs & LOW, words)
        keys, times, pairs = summed(mix(pairs), np.ones(len(pairs), np.int64), pairs)
        return run_table([(shard, b"", b"", b"", told(table, 2, counts))] + [
            run_row(k, pairs[part], times[part]) for k, part in parts(shards.of(keys))])

    def write_pairs(key: tuple, table: pa.Table) -> pa.Table:
        """One shard's pairs; tells what follows from them for their second and their first words."""
        shard = key[0].as_py()
        pairs, times = merged(table)
        keys, times, pairs = summed(mix(pairs), times, pairs)
        save(f"{folder}/pairs", shard, keys=keys, counts=times)
        first, second = pairs >> HALF, pairs & LOW
        second, ends = summed(second, np.ones(len(second), np.int64))
        first, follow = by_context(first, times)
        words = np.union1d(first, second)
        about = np.zeros((len(words), 5), np.int64)
        about[np.searchsorted(words, second), 0] = ends
        about[np.searchsorted(words, first), 1:] = follow
        home = (words % np.uint64(len(shards))).astype(np.int64)
        order = np.argsort(home, kind="stable")
        return run_table([(shard, b"", b"", b"", told(table, 1, times))] + [
            (k, packed(words[order[part]]), b"", small(about[order[part]]), NO_LEVELS)
            for k, part in parts(home[order])])

    def write_about(key: tuple, table: pa.Table) -> pa.Table:
        """What one shard's words are as endings and as contexts."""
        shard = key[0].as_py()
        ranks = model.words.array(shard, "ids") // len(shards)
        about = np.zeros((len(ranks), 5), np.int64)  # in order of the ids
        np.add.at(about, all_of(table["keys"], np.uint64).astype(np.int64) // len(shards),
                  all_of(table["counts"], np.uint32).reshape(-1, 5))
        counts = model.words.counts(shard, "counts", np.arange(len(ranks)))
        about = np.concatenate([counts.reshape(-1, 1), about[ranks]], axis=1)
        save(f"{folder}/words", shard, about=about)
        return pa.table({"levels": pa.array([told(table, 0, about[:, 1])], pa.list_(pa.int64())),
                         "endings": [int(about[:, 1].sum())]})

    runs = counted(texts, shards, triples)
    for write in write_triples, write_pairs:
        runs = shards.groups(runs).applyInArrow(write, RUNS)
    found = shards.groups(runs).applyInArrow(write_about, "levels array<long>, endings long").agg(
        F.sum("endings"), *(F.sum(F.col("levels")[k]) for k in range(15))).first()
    model.set_levels(np.array(found[1:]), found[0])
    return model


def text_scores(docs: DataFrame, model: NgramModel, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: tokens, known tokens, training tokens, ``score`` and ``base_score``.

    A text's tokens are its words and one end; a null or empty text is the end alone. ``score`` is
    the model's log10 probability of the whole text, ``base_score`` that of smoothed single words.
    Repeated rows and null ids are scored like any other, and an empty table gives an empty result. A model
    of no texts knows no word and gives each token the same share, 1.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in byte_slices(whole):
                found = model.scores(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), *map(pa.array, found.values())], ["id", *found])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, "
                                    "n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all, told by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit(docs.where(~is_held_out()).select("text"), new_folder(spark, "word-runs"))
    found = text_scores(docs, model)
    return found.select("doc_id", is_held_out().alias("held_out"),
                        *(c for c in found.columns if c != "doc_id"))
