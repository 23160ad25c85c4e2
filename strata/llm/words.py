"""Words of UTF-8 texts as 64-bit hashes, computed for whole Arrow batches at once.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D), with A-Z lower-cased.
Every word of a batch is hashed from one running sum over the batch's bytes, so the cost is a few
nanoseconds a byte and no Python object is made per word. Buffers are read in blocks, so memory
stays a small multiple of the text however long a single document is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 15
SHINGLE_WORDS = 5

_RNG = np.random.Generator(np.random.PCG64(20240229))
BYTE_CODE = _RNG.integers(1, 2**64, size=256, dtype=np.uint64)
FOLDED_CODE = BYTE_CODE.copy()
FOLDED_CODE[ord("A"):ord("Z") + 1] = BYTE_CODE[ord("a"):ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_POSITION_CODE = _RNG.integers(0, 2**64, size=SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def _powers(base: np.uint64) -> np.ndarray:
    steps = np.full(BLOCK + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(_BASE_INVERSE)


@np.errstate(over="ignore")
def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one more entry: the end).

    A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)
    starts = starts[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0]:starts[-1]], starts - starts[0]


@np.errstate(over="ignore")  # hashes are sums modulo 2^64
def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                code: np.ndarray = BYTE_CODE) -> np.ndarray:
    """Hashes of the byte runs data[start:end]; starts and ends rise, and runs don't overlap."""
    low, high, shift = (np.empty(len(starts), np.uint64) for _ in range(3))
    total, power, inverse = np.uint64(0), np.uint64(1), np.uint64(1)
    edges = np.arange(0, len(data) + BLOCK, BLOCK)
    first, last = np.searchsorted(starts, edges), np.searchsorted(ends, edges, side="right")
    sums = np.zeros(BLOCK + 1, dtype=np.uint64)
    for k, at in enumerate(edges[:-1]):
        n = min(BLOCK, len(data) - at)
        body = sums[1:n + 1]
        np.take(code, data[at:at + n], out=body, mode="clip")
        body *= _POWERS[:n]
        body *= power
        sums[0] = total
        np.cumsum(sums[:n + 1], out=sums[:n + 1])
        opened, closed = slice(first[k], first[k + 1]), slice(last[k], last[k + 1])
        begin = starts[opened] - at
        low[opened], shift[opened] = sums[begin], _INVERSES[begin] * inverse
        high[closed] = sums[ends[closed] - at]
        total, power, inverse = sums[n], power * _POWERS[n], inverse * _INVERSES[n]
    return mix((high - low) * shift)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in reading order, and where each text's words start (plus the end)."""
    data, rows = text_buffer(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)  # with a gap before and after
    inside[1:-1] = ((data - np.uint8(9)) > 4) & (data != 32)
    edge = inside[1:] != inside[:-1]
    edges = np.flatnonzero(edge)
    starts, ends = edges[::2], edges[1::2]
    # A word that runs on from one text into the next is two words.
    within = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(data))]
    within = np.unique(within[inside[within] & inside[within + 1]])
    if len(within):
        starts = np.sort(np.concatenate([starts, within]))
        ends = np.sort(np.concatenate([ends, within]))
    return span_hashes(data, starts, ends, FOLDED_CODE), np.searchsorted(starts, rows)


@np.errstate(over="ignore")
def text_shingles(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of five words inside each text, and where each text's runs start.

    A text of one to four words is one run; an empty one has none.
    """
    n, sizes = len(words), np.diff(rows)
    total = np.full(n, SHINGLE_WORDS, dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        total[:max(n - i, 0)] += words[i:] * _POSITION_CODE[i]
    last = np.repeat(rows[1:], sizes) - np.arange(n)  # words up to the text's end
    whole = last >= SHINGLE_WORDS
    for width in range(1, SHINGLE_WORDS):
        short = rows[:-1][sizes == width]
        whole[short] = True
        total[short] = width
        for i in range(width):
            total[short] += words[short + i] * _POSITION_CODE[i]
    counts = np.where(sizes >= SHINGLE_WORDS, sizes - SHINGLE_WORDS + 1, np.minimum(sizes, 1))
    return mix(total[whole]), np.concatenate([[0], np.cumsum(counts)])


class HashFamily:
    """Independent 32-bit hash functions of shingle hashes, for minima."""

    def __init__(self, size: int, seed: int = 11):
        rng = np.random.Generator(np.random.PCG64(seed))
        self.flip = rng.integers(0, 2**32, size, dtype=np.uint32)
        self.factor = rng.integers(0, 2**32, size, dtype=np.uint32) | np.uint32(1)

    def __len__(self) -> int:
        return len(self.flip)

    def __call__(self, k: int, short: np.ndarray, out: np.ndarray) -> np.ndarray:
        """The k-th function of the shingles' upper 32 bits, written to ``out``."""
        np.bitwise_xor(short, self.flip[k], out=out)
        return np.multiply(out, self.factor[k], out=out)


def upper_half(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(32)).astype(np.uint32)
