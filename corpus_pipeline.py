"""Turn raw documents into packed training batches.

Stages run in order; each works on all that the one before has kept, written as Parquet and read
again: quality, language, near-copies, benchmark items, packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import stored
from strata.llm.decontamination import without_benchmark
from strata.llm.language import OTHER, fit_trigrams, identify_languages
from strata.llm.near_duplicates import near_duplicates
from strata.llm.packing import pack
from strata.llm.quality import fit_quality, quality_scores
from strata.llm.token_counts import default_model, token_counts

SURE = 0.9  # probability from which a text's language overrules the declared one


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network accepts, learned from the labelled ones."""
    network = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return quality_scores(rows, network, id_col="row").where("predicted = 1").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents but those in no known language, or plainly in another one than declared.

    A language that the text model hasn't learned can't be judged, so what declares it stays.
    Without any learned language everything stays.
    """
    rows = docs.select(
        F.struct("*").alias("id"), "text", F.col("lang").alias("declared"),
        F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"))
    model = fit_trigrams(docs, "lang")
    learned = [name for name in model.languages if name != OTHER]
    if not learned:
        return docs
    found = identify_languages(rows, model)
    unjudged = F.coalesce(~F.col("declared").isin(learned), F.lit(False))
    mislabelled = F.coalesce(F.col("declared") != F.col("language"), F.lit(False)) & (
        F.col("confidence") >= SURE)
    return found.where(unjudged | ((F.col("language") != OTHER) & ~mislabelled)).select("id.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near-copies, the one with the smallest doc_id.

    Rows are told apart by a number of their own, so a repeated or missing doc_id does no harm.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows, "_row").select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(
        first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of the remaining documents in padded batches."""
    return pack(token_counts(docs, default_model()))


STAGES = [
    ("quality classifier", keep_good_text),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_items),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
