"""Divide documents into shards of equal count that keep linked documents together.

Balanced label propagation: documents start in shards by hash. In each round the documents of a link
group move towards the shard that holds most of them, as far as quotas allow; where shards are full,
groups swap places. Groups that are large next to a shard would find no room late in this, and there
can only be few of them, so they are given places first, the largest before the others. Documents
without links take the room that is left, which makes the counts exact. Everything is joins, grouping
and sums; only tables of a bounded size reach the driver: a few numbers for each shard, and the sizes
of the large groups.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import stored
from strata.llm.ranks import with_slots

SHARDS = 16
ROUNDS = 12
BINS = 1024  # steps in which a quota can be used up; a large group holds more than one of them
SETTLED = 0.001  # the share of linked documents that may still want to move at the end


def chosen(values: list, index: Column) -> Column:
    """values[index] for an index column."""
    return F.element_at(F.array(*map(F.lit, values)), index + 1)


def fitting_steps(demand: np.ndarray, free: list[int]) -> np.ndarray:
    """How many steps of moves fit, for each pair of shards.

    ``demand`` counts moves by shard, target and step; ``free`` is each shard's room, below 0 if it
    is too full. Two shards swap as many rows as both have for each other. Further moves take the
    room that is left then.
    """
    upto = demand.cumsum(axis=2)
    total = upto[:, :, -1]
    fits = (upto <= np.minimum(total, total.T)[:, :, None]).sum(axis=2)
    later = np.arange(demand.shape[2]) >= fits[:, :, None]
    swapped = np.where(later, 0, demand).sum(axis=2)
    left = np.array(free) + swapped.sum(axis=1) - swapped.sum(axis=0)
    more = np.where(later, demand, 0).sum(axis=0).cumsum(axis=1)
    return np.maximum(fits, (more <= left[:, None]).sum(axis=1))


def places_of_large(sizes: list[tuple], room: list[int]) -> list[tuple]:
    """(link, first, last, shard): which rows of each large group go where; takes them from ``room``.

    A group goes to the fullest shard that still takes it whole, or else to the emptiest ones.
    """
    places = []
    for link, rows in sorted(sizes, key=lambda x: (-x[1], str(x[0]))):
        fitting = [k for k, free in enumerate(room) if free >= rows]
        shards = [min(fitting, key=lambda k: room[k])] if fitting else sorted(
            range(len(room)), key=lambda k: -room[k])
        first = 0
        for k in shards:
            taken = min(room[k], rows - first)
            if taken:
                places.append((link, first, first + taken - 1, k))
                room[k] -= taken
                first += taken
    return places


def place_large(known: DataFrame, quota: list[int]) -> tuple[DataFrame, list[int]]:
    """(row, shard) of the rows in large groups, and the room that they leave in each shard.

    A large group has more than 1 / BINS of a shard, so there are at most BINS for each shard.
    """
    large = known.where(F.col("links") > max(1, min(quota) // BINS))
    room = list(quota)
    places = places_of_large(
        [tuple(x) for x in large.groupBy("link").agg(F.count(F.lit(1))).collect()], room)
    parts = Counter(link for link, *_ in places)
    kind = known.schema["link"].dataType.simpleString()

    def table(rows: list[tuple]) -> DataFrame:
        return F.broadcast(known.sparkSession.createDataFrame(
            rows, f"link {kind}, first long, last long, shard int"))

    whole = large.join(table([x for x in places if parts[x[0]] == 1]), "link").select("row", "shard")
    cut = table([x for x in places if parts[x[0]] > 1])
    numbered = with_slots(large.join(cut.select("link").distinct(), "link", "left_semi").select(
        "link", "row"), "link", F.col("row"), sum(quota), [F.col("row")], "at")
    return whole.union(numbered.join(cut, "link").where("at BETWEEN first AND last").select(
        "row", "shard")), room


def propagate(linked: DataFrame, room: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Move rows (id, link, shard) towards their group's shard, ``room`` rows a shard.

    A group moves as one. Equal votes are decided anew in each round, so that swaps find partners.
    """
    shards = len(room)
    for turn in range(rounds):
        held = dict.fromkeys(range(shards), 0) | {
            row["shard"]: row["count"] for row in linked.groupBy("shard").count().collect()}
        free = [room[k] - held[k] for k in range(shards)]
        draw = F.xxhash64("link", "shard", F.lit(turn))
        votes = linked.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("votes"))
        wanted = votes.groupBy("link").agg(F.max(F.struct("votes", draw.alias("draw"), "shard")).alias("best"))
        own = votes.select("link", "shard", "votes")
        moves = linked.join(own, ["link", "shard"]).join(wanted, "link", "left")
        moving = (F.col("best.shard") != F.col("shard")) & (
            F.struct("best.votes", "best.draw") > F.struct(F.col("votes"), draw))
        step = F.pmod(F.xxhash64("link"), F.lit(BINS))
        proposed = stored(moves.select(
            "id", "link", "shard", step.cast("int").alias("step"),
            F.when(moving, F.col("best.shard")).alias("target")), "moves")
        asked = proposed.where("target IS NOT NULL").groupBy(
            "shard", "target", "step").count().toArrow()  # shards x shards x BINS at most
        demand = np.zeros((shards, shards, BINS), np.int64)
        demand[tuple(asked[c].to_numpy() for c in ("shard", "target", "step"))] = asked[
            "count"].to_numpy()
        fits = fitting_steps(demand, free).ravel().tolist()
        accepted = F.col("target").isNotNull() & (
            F.col("step") < chosen(fits, F.col("shard") * shards + F.col("target")))
        linked = proposed.select("id", "link", F.when(
            accepted, F.col("target")).otherwise(F.col("shard")).alias("shard"))
        if demand.sum() <= SETTLED * sum(held.values()):
            break
    return linked


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Rows (id, link) with their ``shard`` and ``slot``; shards differ by one row at most.

    Rows that share a ``link`` are linked; a null link is none. ``slot`` counts from 0 in each
    shard without gaps. Other columns stay, but for earlier ones named ``shard`` or ``slot``. Repeated
    rows and null ids count as rows of their own. An empty table stays empty.
    """
    columns = [name for name in docs.columns if name not in ("shard", "slot")]
    docs = docs.select("id", "link", F.struct(*columns).alias("given"))
    sizes = docs.where("link IS NOT NULL").groupBy("link").agg(
        F.count(F.lit(1)).alias("links")).where("links > 1")
    known = stored(docs.withColumn("row", F.monotonically_increasing_id()).join(
        sizes, "link", "left"), "documents")
    start = F.pmod(F.xxhash64("id", "row"), F.lit(shards)).cast("int")
    rows = known.count()
    quota = [rows // shards + (k < rows % shards) for k in range(shards)]
    placed, room = place_large(known, quota)
    # The others start where there is room, by a draw in proportion to it.
    draw = F.pmod(F.xxhash64("id", "row"), F.lit(max(1, sum(room))))
    first = F.lit(shards - 1)
    for k in reversed(range(shards - 1)):
        first = F.when(draw < sum(room[:k + 1]), k).otherwise(first)
    moved = propagate(known.join(placed, "row", "left_anti").where("links IS NOT NULL").select(
        F.col("row").alias("id"), "link", first.cast("int").alias("shard")), room).select(
        F.col("id").alias("row"), "shard").union(placed)
    placed = stored(known.join(
        moved.withColumnRenamed("shard", "_to"), "row", "left").select(
        *docs.columns, "row", F.coalesce("_to", start).alias("shard"),
        F.col("links").isNull().cast("int").alias("single")), "documents")

    # Linked rows are numbered first, so that single ones leave a shard that is too full.
    counts = dict.fromkeys(((k, s) for k in range(shards) for s in (0, 1)), 0) | {
        (row["shard"], row["single"]): row["count"]
        for row in placed.groupBy("shard", "single").count().collect()}
    full = [counts[k, 0] + counts[k, 1] for k in range(shards)]
    before = [sum(max(0, full[j] - quota[j]) for j in range(k)) for k in range(shards)]
    wanting, filled = [], 0
    for k in range(shards):
        wanting.append(filled)
        filled += max(0, quota[k] - full[k])
    numbered = with_slots(placed.withColumn("_part", F.col("shard") * 2 + F.col("single")), "_part",
                          F.col("row"), rows, [F.col("row")], "_place")
    at = F.col("_place") + F.when(F.col("single") == 1, chosen(
        [counts[k, 0] for k in range(shards)], F.col("shard"))).otherwise(0)
    surplus = F.col("_slot") - chosen(quota, F.col("shard")) + chosen(before, F.col("shard"))
    target = F.lit(-1)
    for k in range(shards):
        if quota[k] > full[k]:
            target = F.when(F.col("_surplus") >= wanting[k], k).otherwise(target)
    out = numbered.withColumn("_slot", at).withColumn("_surplus", F.when(
        F.col("_slot") >= chosen(quota, F.col("shard")), surplus)).withColumn("_target", target)
    leaves = F.col("_surplus").isNotNull()
    return out.select(
        "given.*", F.when(leaves, F.col("_target")).otherwise(F.col("shard")).alias("shard"),
        F.when(leaves, F.col("_surplus") - chosen(wanting, F.greatest("_target", F.lit(0)))
               + chosen(full, F.greatest("_target", F.lit(0)))).otherwise(F.col("_slot")).alias(
            "slot"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards of equal count, with equal texts together.

    ``size`` is the text's UTF-8 bytes plus 1. ``law`` names what is kept even: the number of rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(
        F.col("doc_id").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("link"))
    return balanced_shards(docs).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"))
