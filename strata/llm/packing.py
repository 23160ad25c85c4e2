"""Pack documents into batches of equal token budget, padded as little as possible.

Documents are cut into sequences of at most the context length. The histogram of all sequence
lengths has no more rows than that length; dynamic programming over it finds the bucket boundaries
with the fewest padding tokens. Inside a bucket, sequences fill batches of one shape.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import stored
from strata.llm.ranks import with_slots
from strata.llm.token_counts import default_model, token_counts

CONTEXT = 4096
BUCKETS = 16
BATCH_TOKENS = 65_536


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Bucket boundaries (inclusive upper lengths) with the least padding in total.

    ``lengths`` rise. A bucket ends at a length that occurs, since a higher end only adds padding.
    """
    n = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    padded = np.full(n + 1, np.inf)  # tokens with padding, for the shortest lengths up to each
    padded[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        best, choice = padded.copy(), np.arange(n + 1)
        for at in range(1, n + 1):
            totals = padded[:at] + lengths[at - 1] * (rows[at] - rows[:at])
            last = int(np.argmin(totals))
            if totals[last] < best[at]:
                best[at], choice[at] = totals[last], last
        padded = best
        choices.append(choice)
    ends, at = [], n
    for choice in reversed(choices):
        if choice[at] < at:
            ends.append(int(lengths[at - 1]))
            at = int(choice[at])
    return ends[::-1]


def pack(lengths: DataFrame, context: int = CONTEXT, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS, id_col: str = "doc_id",
         length_col: str = "n_tokens") -> DataFrame:
    """One row per sequence: its document and place in it, its bucket, batch and row in the batch.

    ``first_token`` and ``n_tokens`` say which tokens of the document the sequence holds; nothing is
    cut off. ``padded_length`` is the bucket's upper end, so a batch has the shape
    ``batch_tokens // padded_length`` (one at least) by ``padded_length``. ``batch`` counts from 0
    in each bucket. A document of unknown or no length gives one empty sequence. An empty table
    gives no rows; repeated rows and null ids are packed like any other.
    """
    spark = lengths.sparkSession
    tokens = F.greatest(F.coalesce(F.col(length_col).cast("long"), F.lit(0)), F.lit(0))
    whole = lengths.select(F.col(id_col).alias("id"), tokens.alias("tokens"))
    pieces = whole.select("id", "tokens", F.explode(F.sequence(
        F.lit(0), F.greatest(F.ceil(F.col("tokens") / context), F.lit(1)) - 1)).alias("piece"))
    sequences = stored(pieces.select(
        "id", F.col("piece").cast("int").alias("piece"),
        (F.col("piece") * context).alias("first_token"),
        F.least(F.col("tokens") - F.col("piece") * context, F.lit(context)).cast("int").alias("n"),
    ), "sequences")
    histogram = sequences.groupBy("n").count().orderBy("n").collect()  # context + 1 rows at most
    ends = best_boundaries(np.array([row["n"] for row in histogram]),
                           np.array([row["count"] for row in histogram]), buckets)
    rows = sum(row["count"] for row in histogram)
    bucket = F.lit(0)
    for end in ends[:-1]:
        bucket += (F.col("n") > end).cast("int")
    ends_column = F.array(*map(F.lit, ends)) if ends else F.array(F.lit(0))
    slotted = with_slots(
        sequences.withColumn("bucket", bucket), "bucket",
        F.struct("id", "piece"), rows, [F.xxhash64("id", "piece"), F.col("id"), F.col("piece")])
    padded = F.element_at(ends_column, F.col("bucket") + 1)
    size = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest(padded, F.lit(1))), F.lit(1))
    return slotted.select(
        F.col("id").alias(id_col), "piece", "first_token", F.col("n").alias("n_tokens"), "bucket",
        padded.alias("padded_length"), F.floor(F.col("slot") / size).alias("batch"),
        F.pmod(F.col("slot"), size).cast("int").alias("row"))


def pack_documents(spark: SparkSession, source_dir: str,
                   model_path: str | None = None) -> DataFrame:
    """Batches over the token lengths of all documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack(token_counts(docs, model_path or default_model()))
