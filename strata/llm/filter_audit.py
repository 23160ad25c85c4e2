"""What each text filter removes, alone and together with the others.

Every document is reduced to the set of filters it fails. A set of filters (a coalition) removes
the documents that fail any of them, so 32 counts a part describe every order in which five filters
can run: a step removes the difference between two coalitions. The filters' shares of the work are
their Shapley values, taken from the game's Hart-Mas-Colell potential.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import stored

FILTERS = "ABCDE"
ORDERS = 120
SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda word: word != "")


def failed_filters(text: Column, words: Column) -> Column:
    """A number whose bits tell which of the filters A to D a text fails.

    A: under 200 words. B: fewer than half of the words are distinct. C: over 3 percent of the
    characters are capitals A-Z. D: holds one of ``#$%&*|``.
    """
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [F.size(words) < 200,
             100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
             100 * capitals > 3 * F.length(text),
             text.rlike("[#$%&*|]")]
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))


def judged_documents(docs: DataFrame, labels: DataFrame, id_col: str, part_col: str) -> DataFrame:
    """(part, failed, good, toxic) for every document; filter E is a text seen at a smaller id."""
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias(
            "part"), F.coalesce("text", F.lit("")).alias("text"))
    judged = stored(texts.withColumn("words", words_of(F.col("text"))).select(
        "id", "part", F.sha2("text", 256).alias("digest"),
        failed_filters(F.col("text"), F.col("words")).alias("failed")), "judged-documents")
    # The first id of each text is unique, so no join meets a large group of copies.
    firsts = judged.where("id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id"))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    copy = F.col("first").isNull() & F.col("id").isNotNull()
    return judged.join(firsts.withColumn("first", F.lit(True)), ["id", "digest"], "left").join(
        marks, "id", "left").select(
        "part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"), "good", "toxic")


def removed_by_coalitions(number: str) -> Column:
    """For each of the 32 coalitions, how much of ``number`` it removes."""
    return F.array(*(F.sum(F.when(F.col("failed").bitwiseAND(coalition) != 0, F.col(number))
                           .otherwise(0)) for coalition in range(32)))


# A coalition's potential is the sum of its removals and the potentials of the coalitions that lack
# one of its filters, divided by its size. All are kept 60 times as large, which makes them whole.
POTENTIALS = """
aggregate(sequence(1, 31), array(0L), (potentials, s) -> array_append(potentials, (
    60 * removed[s] + aggregate(filter(array(1, 2, 4, 8, 16), bit -> s & bit != 0), 0L,
                                (total, bit) -> total + potentials[s - bit])) div bit_count(s)))
"""


def filter_audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 part_col: str = "lang") -> DataFrame:
    """One row per part, order of the filters and step, with what the step does.

    kept and removed count the part's documents after and in this step; redundant those that fail
    its filter but were removed earlier; unique_fails those that fail no other filter; good_lost and
    toxic_lost the removed ones labelled so; shapley what the filter removes, summed over all orders.

    A null text counts as empty and a null part as the empty string. A document without an id copies
    nobody, and rows that repeat an id with its text aren't copies of one another. Without documents
    there are no rows. Columns other than the named ones are ignored.
    """
    counts = judged_documents(docs, labels, id_col, part_col).groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"),
        F.count_if("toxic").alias("toxic"))
    parts = counts.groupBy("part").agg(
        F.sum("n").alias("rows"), removed_by_coalitions("n").alias("removed"),
        removed_by_coalitions("good").alias("good"), removed_by_coalitions("toxic").alias("toxic"))
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = parts.withColumn("potentials", F.expr(POTENTIALS)).withColumn(
        "filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(
            F.lit(1), F.lit(len(FILTERS)))))
    bit_of = "shiftleft(1, instr('ABCDE', substring(filter_order, {}, 1)) - 1)"
    steps = steps.withColumn("bit", F.expr(bit_of.format("step"))).withColumn("before", F.expr(
        f"aggregate(sequence(1, 5), 0, (s, k) -> s + if(k < step, {bit_of.format('k')}, 0))"))
    return steps.selectExpr(
        "part", "filter_order", "step",
        "rows - removed[before + bit] AS kept",
        "removed[before + bit] - removed[before] AS removed",
        "removed[bit] - removed[before + bit] + removed[before] AS redundant",
        "removed[31] - removed[31 - bit] AS unique_fails",
        "good[before + bit] - good[before] AS good_lost",
        "toxic[before + bit] - toxic[before] AS toxic_lost",
        f"(potentials[31] - potentials[31 - bit]) * {ORDERS} div 60 AS shapley")


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the five filters do to all documents, by language."""
    return filter_audit(spark.read.parquet(f"{source_dir}/documents.parquet"),
                        spark.read.parquet(f"{source_dir}/labels.parquet"))
