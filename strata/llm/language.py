"""Identify languages by weighing all evidence: text, declared language, address and host.

Log-likelihoods of byte trigrams say how well each language explains a text. From these, grouped
aggregation learns what each host and address suffix usually holds, and how far declared languages
can be trusted. Bayes' rule joins them: host priors lean on their suffix, suffixes on the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import byte_slices, stored
from strata.llm.words import text_buffer

SAMPLE_DOCUMENTS = 8000  # of each language
CELLS = 1 << 16
SLICE_BYTES = 1 << 20  # text weighed at once; workers take about 40 times as much memory
OTHER = "und"  # text that no language explains better than chance does
WEIGHT = 0.2  # of one trigram, since neighbouring trigrams repeat each other's evidence
MOST_EVIDENCE = 30.0  # natural log-odds that a text alone can give against any language
PRIOR_ROWS = 10.0
OTHER_SHARE = 1e-3

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[:ord("A")] = _FOLD[ord("Z") + 1:ord("a")] = _FOLD[ord("z") + 1:128] = 0


def trigram_cells(data: np.ndarray) -> np.ndarray:
    """The cell of each three neighbouring bytes; case is folded, other than letters count as 0."""
    folded = _FOLD[data]
    return (folded[:-2] * 40_503 + folded[1:-1] * 2_749 + folded[2:]) & (CELLS - 1)


class TrigramModel:
    """Log-probabilities of trigram cells for each language, and evenly spread ones for OTHER."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = [*sorted(counts), OTHER]
        smoothed = [counts[name] + 0.5 for name in self.languages[:-1]] + [np.ones(CELLS)]
        self.table = np.stack([np.log(c / c.sum()) for c in smoothed]).astype(np.float32)

    def evidence(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Weighted log-likelihoods, languages by texts, with the best language at 0."""
        n, out = len(rows) - 1, np.zeros((len(self.languages), len(rows) - 1))
        if len(data) > 2:
            cells = trigram_cells(data)
            letters = (_FOLD[data[:-2]] > 0) | (_FOLD[data[1:-1]] > 0) | (_FOLD[data[2:]] > 0)
            letters[np.clip(np.concatenate([rows[1:-1] - 2, rows[1:-1] - 1]), 0,
                            len(letters) - 1)] = False  # across two texts
            low, high = np.clip(rows[:-1], 0, len(cells)), np.clip(rows[1:], 0, len(cells))
            sums = np.zeros(len(cells) + 1)
            for k in range(len(self.languages)):
                np.cumsum(self.table[k][cells] * letters, out=sums[1:], dtype=np.float64)
                out[k] = sums[high] - sums[low]
        out *= WEIGHT
        return np.maximum(out - out.max(axis=0, keepdims=True), -MOST_EVIDENCE) if n else out


def fit_trigrams(docs: DataFrame, language: str, sample: int = SAMPLE_DOCUMENTS,
                 id_col: str = "doc_id", text_col: str = "text") -> TrigramModel:
    """Count trigrams in documents whose language is stated, about ``sample`` of each language.

    A language with fewer documents is learned from all of them. Hashes choose, so the choice does
    not depend on how the table is stored. Every stated language is learned; each adds a table of
    256 kB to the model.
    """
    known = docs.select(
        F.col(language).cast("string").alias("language"), F.col(text_col).alias("text"),
        F.xxhash64(id_col, text_col).alias("place")).where("language IS NOT NULL")
    sizes = known.groupBy("language").agg(F.count(F.lit(1)).alias("rows"))
    # The model holds a whole table for each language, so one row for each can be broadcast.
    chosen = known.join(F.broadcast(sizes), "language").where(
        F.pmod("place", F.lit(1 << 30)) * F.lit(1 / (1 << 30)) * F.col("rows") < sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for whole in batches:
            for batch in byte_slices(whole, limit=SLICE_BYTES):
                data, rows = text_buffer(batch.column("text"))
                names = batch.column("language").to_pylist()
                for start, end, name in zip(rows[:-1], rows[1:], names, strict=True):
                    if end - start > 2:
                        found = np.bincount(trigram_cells(data[start:end]), minlength=CELLS)
                        counts[name] = counts.get(name, 0) + found
        for name, found in counts.items():
            cells = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(cells)), pa.array(cells, pa.int32()),
                 pa.array(found[cells], pa.int64())], ["language", "cell", "n"])

    cells = chosen.select("language", "text").mapInArrow(
        count, "language string, cell int, n long").groupBy("language", "cell").agg(
        F.sum("n").alias("n"))
    counts: dict[str, np.ndarray] = {}
    for row in cells.collect():  # CELLS for each language at most
        counts.setdefault(row["language"], np.zeros(CELLS))[row["cell"]] = row["n"]
    return TrigramModel(counts)


def identify_languages(rows: DataFrame, model: TrigramModel) -> DataFrame:
    """One row per row of ``rows`` (id, text, declared, host, suffix; the last three may be null).

    Returns id, ``language``, its posterior probability ``confidence``, ``text_language`` (by text
    alone) and ``declared``. OTHER stands for text of no known language. A null or empty text is
    judged by the other evidence alone; without any, by how common languages are. Repeated rows each
    give a row and count as evidence each time.
    """
    names, n = model.languages, len(model.languages)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in byte_slices(whole, limit=SLICE_BYTES):
                found = model.evidence(*text_buffer(batch.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("id", "declared", "host", "suffix")),
                     *map(pa.array, found)],
                    ["id", "declared", "host", "suffix", *(f"e{k}" for k in range(n))])

    kind = rows.schema["id"].dataType.simpleString()
    narrow = stored(rows.select("id", "text", "declared", "host", "suffix").mapInArrow(
        weigh, f"id {kind}, declared string, host string, suffix string, "
        + ", ".join(f"e{k} double" for k in range(n))), "language-evidence")
    # A flat prior, but for text of no language: that is rare.
    flat = [F.exp(F.col(f"e{k}")) * (OTHER_SHARE if k == n - 1 else 1) for k in range(n)]
    total = reduce(Column.__add__, flat)
    judged = narrow.select("*", *((flat[k] / total).alias(f"p{k}") for k in range(n)))

    def shares(group: list[str], prefix: str) -> DataFrame:
        return judged.groupBy(*group).agg(
            *(F.sum(f"p{k}").alias(f"{prefix}{k}") for k in range(n)),
            F.count(F.lit(1)).alias(f"{prefix}_rows"))

    overall = shares([], "all").first()
    common = [(overall[f"all{k}"] or 0.0) + 0.1 for k in range(n)]
    common = [x / sum(common) for x in common]
    hosts = shares(["host", "suffix"], "host")
    suffixes = hosts.groupBy("suffix").agg(
        *(F.sum(f"host{k}").alias(f"suffix{k}") for k in range(n)),
        F.sum("host_rows").alias("suffix_rows")).withColumnRenamed("suffix", "_suffix")
    hosts = hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("_suffix"))).select(
        F.col("host").alias("_host"), F.col("suffix").alias("_of"), "host_rows",
        *(f"host{k}" for k in range(n)),
        *(((F.col(f"suffix{k}") + PRIOR_ROWS * common[k]) / (F.col("suffix_rows") + PRIOR_ROWS))
          .alias(f"prior{k}") for k in range(n)))
    declared = shares(["declared"], "said").withColumnRenamed("declared", "_declared")

    joined = judged.join(
        hosts, F.col("host").eqNullSafe(F.col("_host")) & F.col("suffix").eqNullSafe(F.col("_of"))
    ).join(declared, F.col("declared").eqNullSafe(F.col("_declared")))
    scores = []
    for k in range(n):
        own = F.col(f"p{k}")  # a text is no evidence about its own host
        prior = (F.col(f"host{k}") - own + PRIOR_ROWS * F.col(f"prior{k}")) / (
            F.col("host_rows") - 1 + PRIOR_ROWS)
        said = (F.col(f"said{k}") - own + common[k]) / (F.col("said_rows") * common[k] + 1)
        told = F.when(F.col("declared").isNull(), F.lit(0.0)).otherwise(
            F.log(F.greatest(said, F.lit(1e-6))))
        scores.append(F.col(f"e{k}") + F.log(F.greatest(prior, F.lit(1e-9))) + told)
    scored = joined.select(
        "id", "declared", F.array(*scores).alias("score"),
        F.array(*(F.col(f"p{k}") for k in range(n))).alias("p"))
    language = F.array(*map(F.lit, names))
    pick = lambda of: F.element_at(language, F.array_position(of, F.array_max(of)).cast("int"))
    top = F.array_max("score")
    return scored.select(
        "id", pick(F.col("score")).alias("language"),
        (1 / F.aggregate("score", F.lit(0.0), lambda sum, x: sum + F.exp(x - top))).alias(
            "confidence"),
        pick(F.col("p")).alias("text_language"), "declared")


def page_evidence(pages: DataFrame) -> DataFrame:
    """What a web page shows: visible text, declared markup language, host and address suffix."""
    html = F.coalesce(F.col("html"), F.lit(""))
    text = F.regexp_replace(
        html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    found = lambda column, pattern: F.nullif(
        F.lower(F.regexp_extract(column, pattern, 1)), F.lit(""))
    host = found(F.col("url"), r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)")
    return pages.select(
        F.col("page_id").alias("id"), text.alias("text"),
        found(html, r"""(?is)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""").alias("declared"),
        host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every web page, by a text model learned from documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return identify_languages(page_evidence(pages), fit_trigrams(docs, "lang")).withColumnRenamed(
        "id", "page_id")
