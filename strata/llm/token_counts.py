"""Count the tokens of whole texts with a SentencePiece BPE model, without keeping token ids.

Arrow functions return lengths only. Texts are cut at safe boundaries: a single space after a
character that is no space. No piece of the vocabulary spans such a place, and the encoder puts the
dropped space back as the prefix that every text gets, so the parts' tokens are the whole text's
tokens. A worker encodes a part when it first sees it, in batches balanced by bytes, and remembers
parts in fixed memory by a 64-bit hash.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import byte_slices
from strata.llm.words import span_hashes, text_buffer

TOKEN_LIMIT = 4096
MEMORY_SLOTS = 1 << 21  # a power of two
MEMORY_IDS = 1 << 24
ENCODE_CHARACTERS = 1 << 19
JOINED_PARTS = 32
_SPACE = "\u2581"  # stands for a space inside the vocabulary
_SPACE_BYTES = _SPACE.encode()


class PartEncoder:
    """Encodes texts part by part with one model and remembers short parts in fixed memory."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = list(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        self.dtype = np.dtype("<u2" if len(pieces) <= 1 << 16 else "<u4")
        self.opens = np.array([piece.startswith(_SPACE) for piece in pieces])
        self.splittable = not any(_SPACE in piece.lstrip(_SPACE) for piece in pieces)
        self.forget()

    def forget(self) -> None:
        """Start with an empty memory: a slot for each part hash, ids in one long array."""
        self.key = np.zeros(MEMORY_SLOTS, np.uint64)
        self.at = np.zeros(MEMORY_SLOTS, np.int32)
        self.length = np.zeros(MEMORY_SLOTS, np.int32)
        self.ids = np.zeros(MEMORY_IDS, self.dtype)
        self.used = 0

    def encode(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the parts in a row, and each part's number of tokens."""
        ids, lengths = [], np.zeros(len(parts), np.int64)
        plain = [i for i, part in enumerate(parts)
                 if part and b" " not in part and _SPACE_BYTES not in part]
        odd = sorted(set(range(len(parts))) - set(plain))
        # Plain parts go many to a string: each of them starts with the only opening piece in it.
        joined = [b" ".join([parts[i] for i in plain[k:k + JOINED_PARTS]]).decode()
                  for k in range(0, len(plain), JOINED_PARTS)]
        for group, order in ((joined, plain), ([parts[i].decode() for i in odd], odd)):
            at = done = 0
            while at < len(group):
                end, characters = at, 0
                while end < len(group) and characters < ENCODE_CHARACTERS:
                    characters += len(group[end])
                    end += 1
                found = self.model.encode(group[at:end], num_threads=1)
                flat = np.fromiter(chain.from_iterable(found), np.int64)
                if order is plain:
                    sizes = np.diff(np.append(np.flatnonzero(self.opens[flat]), len(flat)))
                else:
                    sizes = np.fromiter(map(len, found), np.int64, len(found))
                lengths[order[done:done + len(sizes)]] = sizes
                ids.append(flat.astype(self.dtype))
                at, done = end, done + len(sizes)
        flat = np.concatenate(ids) if ids else np.zeros(0, self.dtype)
        if odd and plain:  # back into the order of the parts
            order = np.array(plain + odd)
            begin = np.zeros(len(parts), np.int64)
            begin[order] = np.cumsum(lengths[order]) - lengths[order]
            flat = flat[runs(begin, lengths)]
        return flat, lengths

    def encoded(self, texts: pa.Array, ids: bool) -> tuple[np.ndarray | None, np.ndarray]:
        """All texts' token ids in a row (if asked for), and each text's number of tokens."""
        data, rows = text_buffer(texts)
        starts, ends = part_spans(data, rows) if self.splittable else whole_spans(rows)
        hashes = span_hashes(data, starts, ends)
        slot = (hashes & np.uint64(MEMORY_SLOTS - 1)).astype(np.int64)
        lengths, at = self.length[slot].astype(np.int64), self.at[slot].astype(np.int64)
        missing = np.flatnonzero(self.key[slot] != hashes)
        fresh = np.zeros(0, self.dtype)
        if len(missing):
            new, first, which = np.unique(
                hashes[missing], return_index=True, return_inverse=True)
            first = missing[first]
            fresh, sizes = self.encode(
                [data[s:e].tobytes() for s, e in zip(starts[first], ends[first], strict=True)])
            begin = np.cumsum(sizes) - sizes
            lengths[missing], at[missing] = sizes[which], begin[which] + MEMORY_IDS
        pool = np.concatenate([self.ids, fresh]) if ids else None
        tokens = pool[runs(at, lengths)] if ids else None
        sums = np.concatenate([[0], np.cumsum(lengths)])
        counts = np.diff(sums[np.searchsorted(starts, rows)])
        if len(missing):
            self._remember(new, fresh, begin, sizes)
        return tokens, counts

    def _remember(self, keys: np.ndarray, ids: np.ndarray, at: np.ndarray,
                  sizes: np.ndarray) -> None:
        if self.used + len(ids) > MEMORY_IDS:
            self.forget()
        if len(ids) <= MEMORY_IDS:
            slot = (keys & np.uint64(MEMORY_SLOTS - 1)).astype(np.int64)
            self.ids[self.used:self.used + len(ids)] = ids
            self.key[slot], self.at[slot], self.length[slot] = keys, at + self.used, sizes
            self.used += len(ids)


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def whole_spans(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every text that isn't empty, as one part."""
    filled = np.diff(rows) > 0
    return rows[:-1][filled], rows[1:][filled]


def part_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where parts start and end: texts cut at every single space that follows no other space.

    The space itself is left out. No cut is made at the start or the last byte of a text, nor after
    the character that the vocabulary uses for a space.
    """
    space = data == 32
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    mark = np.flatnonzero(data[2:] == _SPACE_BYTES[2])
    mark = mark[(data[mark] == _SPACE_BYTES[0]) & (data[mark + 1] == _SPACE_BYTES[1])] + 3
    cut[mark[mark < len(data)]] = False
    starts, ends = whole_spans(rows)
    cut[starts] = False
    cut[ends - 1] = False
    cuts = np.flatnonzero(cut)
    return np.sort(np.concatenate([starts, cuts + 1])), np.sort(np.concatenate([ends, cuts]))


_ENCODERS: dict[int, PartEncoder] = {}


def worker_encoder(model: bytes) -> PartEncoder:
    """The encoder of this worker process; later tasks of the process find its memory filled."""
    key = hash(model)
    if key not in _ENCODERS:
        _ENCODERS[key] = PartEncoder(model)
    return _ENCODERS[key]


def read_model(path: str) -> bytes:
    """The model file's bytes (under a megabyte); they travel to the workers with the job."""
    with open(path, "rb") as file:
        return file.read()


def token_counts(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, UTF-8 bytes, tokens, and whether tokens exceed ``limit``.

    No special tokens are added and nothing is truncated. A null or empty text has 0 tokens.
    Repeated rows, null ids and other columns of any name are fine: every row gives one row.
    """
    model = read_model(model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(model)
        for whole in batches:
            for batch in byte_slices(whole):
                _, tokens = encoder.encoded(batch.column("text"), ids=False)
                _, offsets = text_buffer(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.diff(offsets)), pa.array(tokens)],
                    ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, source_dir: str,
                          model_path: str | None = None) -> DataFrame:
    """Token counts of all documents, to plan context lengths and training budgets."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return token_counts(docs, model_path or default_model())


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
