"""Group near-copies of documents with SetSketch registers.

A document's set holds its distinct five-word shingles. Each register keeps the minimum of one hash
function over the set, on an exponential scale and cut to 16 bits: such sketches can be merged, and
two of them agree in a register about as often as their sets overlap. Bands of registers bring
likely partners together, a likelihood over all registers estimates how much they share, and what
remains is confirmed on the full sets.

Large groups of copies never meet pair by pair in a table. Equal sets count as one. Members of a
bucket are compared with one pivot first, which links most groups; a bucket is done as soon as all
its members are linked, by whatever way. Members of the others are compared inside tasks, in blocks
of bounded size, and only links leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import byte_slices, stored
from strata.llm.components import smallest_reachable
from strata.llm.words import HashFamily, mix, text_shingles, upper_half, word_hashes

LIKENESS = 75  # percent of the union that two sets must share
BANDS, ROWS = 40, 4  # sets at the limit meet in no band once in four million times
BASE, RATE, TOP = 1.001, 20.0, 2**16 - 1
DOUBT = 0.2  # below the limit by so much, an estimate is proof enough: over five deviations
SLICE_BYTES = 512 << 10
BLOCK_MEMBERS = 512


def distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in order, all in a row, and where each text's start."""
    shingles, rows = text_shingles(*word_hashes(texts))
    sets = [np.sort(shingles[a:b]) for a, b in zip(rows[:-1], rows[1:], strict=True)]
    sets = [x[np.append(True, x[1:] != x[:-1])] if len(x) else x for x in sets]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else shingles), np.append(0, np.cumsum(sizes))


def registers(shingles: np.ndarray, rows: np.ndarray, family: HashFamily) -> np.ndarray:
    """SetSketch registers, sets by hash functions; zeros for an empty set."""
    filled = np.flatnonzero(np.diff(rows))
    out = np.zeros((len(rows) - 1, len(family)), np.uint16)
    if len(filled):
        short = upper_half(shingles)
        room, least = np.empty_like(short), np.empty((len(family), len(filled)), np.float64)
        for k in range(len(family)):
            least[k] = np.minimum.reduceat(family(k, short, room), rows[:-1][filled])
        waits = -np.log1p(-(least + 0.5) / 2**32) / RATE  # uniform to exponential
        out[filled] = np.clip(np.floor(1 - np.log(waits) / np.log(BASE)), 0, TOP).T
    return out


def estimated_likeness(one: np.ndarray, two: np.ndarray, sizes: np.ndarray,
                       other: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that makes the registers' order most likely, given the sets' sizes."""
    higher, lower = (one > two).sum(axis=1), (one < two).sum(axis=1)
    equal = one.shape[1] - higher - lower
    share = sizes / (sizes + other)

    def likelihood(x: np.ndarray) -> np.ndarray:
        above = -np.log1p(-np.maximum(share - (1 - share) * x, 0) * (BASE - 1) / BASE)
        below = -np.log1p(-np.maximum(1 - share - share * x, 0) * (BASE - 1) / BASE)
        above, below = above / np.log(BASE), below / np.log(BASE)
        return (higher * np.log(np.maximum(above, 1e-12)) + lower * np.log(np.maximum(below, 1e-12))
                + equal * np.log(np.maximum(1 - above - below, 1e-12)))

    low = np.zeros(len(one))
    high = np.minimum(share / (1 - share), (1 - share) / share)  # no set shares more than it has
    for _ in range(24):
        third = (high - low) / 3
        better = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(better, low + third, low), np.where(better, high, high - third)
    return (low + high) / 2


def sketches(docs: DataFrame) -> DataFrame:
    """(id, n, digest, other_digest, sketch, bands) for rows (id, text)."""
    family = HashFamily(BANDS * ROWS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in byte_slices(whole, limit=SLICE_BYTES):
                shingles, rows = distinct_shingles(batch.column("text"))
                found = registers(shingles, rows, family)
                with np.errstate(over="ignore"):
                    sums = np.append(np.uint64(0), np.cumsum(shingles, dtype=np.uint64))
                    mixed = np.append(np.uint64(0), np.cumsum(
                        mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64))
                    digests = [np.diff(sums[rows]), np.diff(mixed[rows])]
                    bands = np.arange(BANDS, dtype=np.uint64)[None, :] + np.uint64(1)
                    for row in range(ROWS):
                        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + found[:, row::ROWS])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.diff(rows)),
                     *(pa.array(digest.view(np.int64)) for digest in digests),
                     pa.array([row.tobytes() for row in found], pa.binary()),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(len(found) + 1) * BANDS, pa.int32()),
                         pa.array(bands.view(np.int64).ravel()))],
                    ["id", "n", "digest", "other_digest", "sketch", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, n long, digest long, other_digest long, "
                                   "sketch binary, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(id, shingles) for rows (id, text): the distinct shingles in order, as bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in byte_slices(whole):
                shingles, rows = distinct_shingles(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array([
                        shingles[a:b].tobytes() for a, b in zip(rows[:-1], rows[1:], strict=True)
                    ], pa.binary())], ["id", "shingles"])

    return docs.mapInArrow(
        cut, f"id {docs.schema['id'].dataType.simpleString()}, shingles binary")


def confirmed(pairs: DataFrame, material: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are alike, by estimate first and then in full."""

    def side(name: str) -> DataFrame:
        return material.select(F.col("id").alias(name), F.col("sketch").alias(f"sketch_{name}"),
                               F.col("shingles").alias(f"shingles_{name}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, two = (np.frombuffer(b"".join(batch.column(f"sketch_{x}").to_pylist()), np.uint16)
                        .reshape(batch.num_rows, -1) for x in "ab")
            sizes = [np.array([len(x) // 8 for x in map(
                pa.BinaryScalar.as_buffer, batch.column(f"shingles_{x}"))], np.float64) for x in "ab"]
            linked = estimated_likeness(one, two, *sizes) >= LIKENESS / 100 - DOUBT
            for row in np.flatnonzero(linked):
                linked[row] = alike(*(np.frombuffer(
                    batch.column(f"shingles_{x}")[row].as_buffer(), np.uint64) for x in "ab"))
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    kind = material.schema["id"].dataType.simpleString()
    return pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(
        compare, f"a {kind}, b {kind}")


def with_roots(roots: DataFrame, links: DataFrame) -> DataFrame:
    """(id, root) after links (a, b) between roots have joined some of them."""
    joined = smallest_reachable(links).withColumnRenamed("root", "lowest")
    return roots.join(joined, F.col("root") == F.col("node"), "left").select(
        "id", F.coalesce("lowest", "root").alias("root"))


def commonest_roots(members: DataFrame) -> DataFrame:
    """(bucket, main, member, settled, all) for rows (bucket, id, root).

    ``main`` is the root that most of a bucket's rows have, ``settled`` their number and ``member``
    one of them, chosen by hash; ``all`` counts the whole bucket.
    """
    groups = members.groupBy("bucket", "root").agg(
        F.count(F.lit(1)).alias("count"),
        F.min_by("id", F.xxhash64("id", "bucket")).alias("member"))
    order = F.struct("count", "root")
    return groups.groupBy("bucket").agg(
        F.max_by("root", order).alias("main"), F.max_by("member", order).alias("member"),
        F.max("count").alias("settled"), F.sum("count").alias("all"))


def links_in_blocks(members: DataFrame) -> DataFrame:
    """Links (a, b) between roots, for rows (bucket, id, root, sketch, bands, shingles).

    Members with a bucket's commonest root are linked already, so only the others have anyone left
    to meet. Both kinds are dealt into parts of bounded size, and every part of the others meets
    every part in one task. Two members are compared only in the first band that they share, and
    only if they aren't linked by then.
    """
    parts = commonest_roots(members).select(
        "bucket", "main", F.ceil((F.col("all") - F.col("settled")) / BLOCK_MEMBERS).cast(
            "int").alias("open"), F.ceil(F.col("settled") / BLOCK_MEMBERS).cast("int").alias("done"))
    settled, place = F.col("root") == F.col("main"), F.xxhash64("id")
    dealt = members.join(parts, "bucket").withColumn("part", F.when(
        settled, F.col("open") + F.pmod(place, F.col("done"))).otherwise(
        F.pmod(place, F.col("open"))).cast("int")).withColumn("other", F.explode(F.sequence(
            F.lit(0), F.col("open") - 1 + F.when(settled, 0).otherwise(F.col("done")))))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        bucket, low, high = (x.as_py() for x in key)
        part, roots = table["part"].to_numpy(), table["root"].to_pylist()
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(
            len(part), -1)
        bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(part), -1)
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        group = np.unique(np.array(roots, dtype=object), return_inverse=True)[1]
        here = np.argmax(bands == bucket, axis=1)
        links = []
        for i in range(len(part)):
            # Inside one part each pair comes once; between two parts the lower one leads.
            near = np.arange(i + 1, len(part)) if low == high else (
                np.flatnonzero(part == high) if part[i] == low else part[:0])
            near = near[group[near] != group[i]]
            if not len(near):
                continue
            near = near[~(bands[near, :here[i]] == bands[i, :here[i]]).any(axis=1)]
            # Registers agree about as often as sets overlap, which is estimate enough here.
            near = near[(sketch[near] == sketch[i]).mean(axis=1) >= LIKENESS / 100 - DOUBT]
            for j in near:
                if group[j] != group[i] and alike(sets[i], sets[j]):
                    links.append((roots[i], roots[j]))
                    group[group == group[j]] = group[i]
        return pa.table({name: pa.array([x[k] for x in links], table.schema.field("root").type)
                         for k, name in enumerate("ab")})

    kind = members.schema["root"].dataType.simpleString()
    return dealt.select(
        "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "part", "root", "sketch", "bands", "shingles").groupBy("bucket", "low", "high").applyInArrow(
        compare, f"a {kind}, b {kind}")


def alike(one: np.ndarray, two: np.ndarray) -> bool:
    """Whether two sets in order share at least LIKENESS percent of their union."""
    both = np.concatenate([one, two])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= LIKENESS * (len(both) - shared)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: n_shingles, component_id and whether it is the one to keep.

    Documents are linked if their sets share at least LIKENESS percent of their union;
    ``component_id`` is the smallest id that links lead to. A text without words has an empty set
    and no links. Repeated rows each give a row, and rows of one id count as one document. Rows
    without an id are left out.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = stored(sketches(rows), "sketches")
    sets = ["n", "digest", "other_digest"]
    firsts = sketched.where("n > 0").groupBy(*sets).agg(F.min("id").alias("first"))
    members = stored(sketched.select("id", *sets).join(firsts, sets, "left").select(
        "id", "n", F.coalesce("first", "id").alias("first")), "members")

    # One document stands for each set. Only buckets where several of them meet matter.
    standing = sketched.where("n > 0").join(
        members.where("id = first AND n > 0").select("id").distinct(), "id", "left_semi")
    buckets = standing.select("id", F.explode(F.array_distinct("bands")).alias("bucket")).distinct()
    shared = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    open_ = stored(buckets.join(shared, "bucket", "left_semi"), "buckets")
    wanted = open_.select("id").distinct()
    material = stored(
        shingle_sets(rows.join(wanted, "id", "left_semi")).dropDuplicates(["id"]).join(
            sketched.select("id", "sketch", "bands").dropDuplicates(["id"]), "id"), "shingle-sets")

    pivots = open_.groupBy("bucket").agg(F.min("id").alias("pivot"))
    pairs = open_.join(pivots, "bucket").where("id != pivot").select(
        F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    roots = stored(with_roots(wanted.select("id", F.col("id").alias("root")),
                              confirmed(pairs, material)), "roots")
    # Buckets of one group share their first pivots. Whoever these left alone meets one more
    # linked member in each bucket, chosen by hash and so mostly another one each time.
    placed = stored(open_.join(pivots, "bucket").where("id != pivot").join(roots, "id").select(
        "bucket", "id", "root"), "buckets")
    pairs = placed.join(commonest_roots(placed), "bucket").where("root != main").select(
        F.col("member").alias("a"), F.col("id").alias("b")).distinct()
    links = confirmed(pairs, material)
    for name in "ab":
        root = roots.select(F.col("id").alias(name), F.col("root").alias(f"root_{name}"))
        links = links.join(root, name)
    roots = stored(with_roots(roots, links.select(
        F.col("root_a").alias("a"), F.col("root_b").alias("b"))), "roots")
    # The first pivots have met all others of their buckets. Only unlinked members are left.
    placed = placed.select("bucket", "id").join(roots, "id")
    unlinked = placed.groupBy("bucket").agg(
        F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    rest = stored(placed.join(unlinked, "bucket", "left_semi").select(
        "bucket", "id", "root"), "buckets")
    roots = with_roots(roots, links_in_blocks(rest.join(material, "id")))
    found = members.join(roots.select(F.col("id").alias("first"), "root"), "first", "left")
    component = F.coalesce("root", "first")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                        component.alias("component_id"), (F.col("id") == component).alias("kept"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-copies among all documents, and which document of each to keep."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
