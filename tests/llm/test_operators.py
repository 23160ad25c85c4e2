"""The language-model data operators on small made-up rows, against plain versions of their rules."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    quality,
    sharding,
    token_counts,
    topk,
    training_order,
    words,
)
from strata.llm.batches import stored


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: nulls, empty ones, copies, edited copies, a long one, a row without an id."""
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in "kstnmr" for b in ("a", "e", "io", "un", "ört")]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(60)]
    texts += texts[:8] + [t.upper() for t in texts[8:12]]
    texts += [" ".join([*t.split()[:-1], "changed"]) for t in texts[12:30]]
    texts += [None, "", "", " \t\n ", "one", "a b c d", "long " + " ".join(texts) * 20]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    rows += [rows[0], (None, "no id here at all", "clash")]
    return stored(spark.createDataFrame(rows, "doc_id long, text string, id string"), "test-docs")


def words_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split("[ \t-\r]+", folded) if w]


def shingles_of(text):
    found = words_of(text)
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_words_and_shingles_have_one_hash_each():
    texts = ["A b\tc", "", None, "c", "a b c", "x" * 70_000 + " b", "b"]
    hashes, rows = words.word_hashes(pa.array(texts))
    known = {}
    for i, text in enumerate(texts):
        found = words_of(text)
        assert len(found) == rows[i + 1] - rows[i]
        for word, value in zip(found, hashes[rows[i]:rows[i + 1]], strict=True):
            assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)
    shingles, starts = words.text_shingles(hashes, rows)
    assert shingles[starts[0]] == shingles[starts[4]]  # the same three words


def test_token_counts_equal_the_library(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model())
    rows = docs.select("doc_id", "text").collect()
    got = token_counts.token_counts(docs, token_counts.default_model(), limit=50).collect()
    want = [(r["doc_id"], len((r["text"] or "").encode()), len(model.encode(r["text"] or "")))
            for r in rows]
    assert sorted(map(str, want)) == sorted(str(tuple(r)[:3]) for r in got)
    assert all(r["over_limit"] == (r["n_tokens"] > 50) for r in got)


def test_parts_of_odd_texts_have_the_library_s_tokens():
    rng = random.Random(1)
    pieces = [" ", "  ", "a", "the", "▁", "\n", "é", "<s>", "\0", "日"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(3000)]
    encoder = token_counts.PartEncoder(token_counts.read_model(token_counts.default_model()))
    for _ in range(2):  # from the model, then from memory
        ids, counts = encoder.encoded(pa.array(texts), ids=True)
        parts = np.split(ids, np.cumsum(counts)[:-1])
        assert [p.tolist() for p in parts] == encoder.model.encode(texts)


def test_packing_loses_no_token_and_keeps_the_budget(spark, docs):
    lengths = docs.select("doc_id", F.length("text").alias("n_tokens"), F.lit(1).alias("batch"))
    got = packing.pack(lengths, context=64, buckets=4, batch_tokens=256).toPandas()
    assert got.n_tokens.sum() == lengths.agg(F.sum("n_tokens")).first()[0]
    assert (got.n_tokens <= got.padded_length).all() and got.bucket.nunique() <= 4
    batches = got.groupby(["bucket", "batch"])
    assert ((batches.size() * batches.padded_length.first()) <= 256).all()
    assert not got.duplicated(["bucket", "batch", "row"]).any()
    assert packing.pack(lengths.limit(0)).count() == 0


def test_training_order_reads_back_as_the_texts(docs, tmp_path):
    folder = f"file://{tmp_path}/order"
    model = token_counts.default_model()
    rows = training_order.write_training_order(
        docs, model, folder, key=9, sequence_tokens=32, shard_sequences=10).orderBy(
        "sequence").collect()
    read = list(training_order.read_training_order(folder))
    assert sorted(r["slot"] for r in rows) == list(range(len(read)))
    assert (next(training_order.read_training_order(folder, 13)) == read[13]).all()
    flat = np.concatenate([read[r["slot"]][:r["n_tokens"]] for r in rows])
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = sorted(tuple(library.encode(r["text"] or "")) for r in docs.collect())
    ends = np.flatnonzero(flat == library.eos_id())
    assert sorted(tuple(p[:-1].tolist()) for p in np.split(flat, ends + 1)[:-1]) == texts


@pytest.mark.parametrize("size", [1, 2, 7, 100, 4097])
def test_permutation_is_a_bijection(size):
    order = training_order.Permutation(size, 5)
    assert sorted(order(np.arange(size))) == list(range(size))
    assert (order(order(np.arange(size)), back=True) == np.arange(size)).all()


def test_near_duplicates_equal_all_pairs(spark, docs):
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", "text").distinct().collect()
    sets = {r["doc_id"]: shingles_of(r["text"]) for r in rows}
    root = {i: i for i in sets}
    for _ in sets:  # least reachable id, by repeated passes over all pairs
        before = dict(root)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(rows) + 1  # one row is repeated, the one without an id left out
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        i: (len(sets[i]), root[i]) for i in sets}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_matches_equal_all_pairs(spark, docs):
    texts = {r["doc_id"]: r["text"] for r in docs.where("doc_id IS NOT NULL").collect()}
    long = [w for i in (3, 5, 20) for w in [" ".join(words_of(texts[i])[:30])]]
    items = spark.createDataFrame(
        list(enumerate([*long, "a b c d", "none of this is there at all", "", None])),
        "item_id long, text string")
    want = set()
    for item in items.collect():
        wanted = shingles_of(item["text"])
        want |= {(i, item["item_id"]) for i, text in texts.items()
                 if wanted and len(wanted & shingles_of(text)) >= 0.75 * len(wanted)}
    got = decontamination.benchmark_matches(docs, items).where("doc_id IS NOT NULL").collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want and want
    clean = decontamination.without_benchmark(docs, items)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {*texts, None} - {i for i, _ in want}


def test_top_k_equals_all_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(900, None), (950, [1.0, None]), (1000, [float("nan")] * 8), (1050, [float("inf")] * 8)]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    got = topk.top_k(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    whole = np.floor(vectors * 256).astype(int)
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        near = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(near)]
    assert [tuple(r) for r in got] == want


def test_repeated_rows_of_a_query_take_no_place(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    longest = max(rows, key=lambda row: np.dot(row[1], row[1]))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = df.where(F.col("vec_id") == longest[0])
    want = topk.top_k(df, asked).orderBy("rank").collect()
    assert len(want) == 5
    for copies in (1, 7):
        repeated = df.union(spark.createDataFrame([longest] * copies, df.schema))
        assert topk.top_k(repeated, asked).orderBy("rank").collect() == want
    same = spark.createDataFrame(rows[:1] * 20 + rows[1:4], df.schema)
    assert topk.top_k(same, same.limit(1)).count() == 3


def test_shards_are_even_and_keep_groups_together(spark):
    link = F.when(F.col("id") < 900, F.col("id") % 300).when(F.col("id") < 2000, 5000)
    got = sharding.balanced_shards(spark.range(3001).select("id", link.alias("link"))).toPandas()
    sizes = got.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(sizes) == 16 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["nunique"] - 1).all()
    assert sorted(got.id) == list(range(3001))
    small = got[got.link < 300].groupby("link").shard.nunique()
    assert (small == 1).mean() > 0.9
    assert sharding.balanced_shards(
        spark.range(0).select("id", F.lit(1).alias("link"))).count() == 0


def test_pairs_stay_together_without_any_single_row(spark):
    pairs = spark.range(32_000).select("id", (F.col("id") % 16_000).alias("link"))
    got = sharding.balanced_shards(pairs).toPandas()
    assert (got.groupby("shard").id.count() == 2000).all()
    assert (got.groupby("link").shard.nunique() == 1).mean() > 0.97


@pytest.mark.parametrize("size,share", [(30, 1.0), (100, 1.0), (100, 0.5), (400, 0.5), (9000, 0.5)])
def test_groups_stay_whole_wherever_they_can(spark, size, share):
    linked = int(32_000 * share)
    rows = spark.range(32_000).select("id", F.when(
        F.col("id") < linked, F.col("id") % (linked // size)).alias("link"), *(
        F.lit("clash").alias(name) for name in ("row", "links", "shard", "slot")))
    got = sharding.balanced_shards(rows).toPandas()
    assert (got.groupby("shard").slot.nunique() == 2000).all() and got.slot.max() == 1999
    spread = got[got.link.notna()].groupby("link").shard.nunique()
    assert (spread == -(-got.link.value_counts().max() // 2000)).mean() > 0.97


def test_quality_network_learns_and_scores_every_text(spark, docs):
    good = [(i, "some plain words in a row " * (i % 9 + 1)) for i in range(300)]
    poor = [(i, "BUY!! NOW!! $$$ " * (i % 9 + 1)) for i in range(300, 600)]
    table = spark.createDataFrame(good + poor, "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"))
    network = quality.fit_quality(table, labels)
    got = quality.quality_scores(table, network).join(labels, "doc_id").where("held_out").toPandas()
    assert len(got) > 50 and (got.predicted == got.quality).mean() > 0.95
    odd = quality.quality_scores(docs, network).toPandas()
    assert len(odd) == docs.count() and odd.score.between(0, 1).all()
    together = network.scores(*words.text_buffer(pa.array(["a", "", "b" * 300, "c" * 129])))
    alone = [network.scores(*words.text_buffer(pa.array([t])))[0]
             for t in ("a", "", "b" * 300, "c" * 129)]
    assert np.allclose(together, alone, rtol=1e-4)


def test_language_evidence_on_held_out_documents(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language.fit_trigrams(table.where("doc_id % 2 = 0"), "lang")
    none = F.lit(None).cast("string")
    rows = table.where("doc_id % 2 = 1").select(
        F.col("doc_id").alias("id"), "text", none.alias("declared"), none.alias("host"),
        none.alias("suffix"))
    got = language.identify_languages(rows, model).join(
        table.select(F.col("doc_id").alias("id"), "lang"), "id").toPandas()
    assert len(got) == rows.count() and (got.language == got.lang).mean() > 0.97
    empty = rows.limit(1).withColumn("text", none).union(rows.limit(0))
    assert language.identify_languages(empty, model).count() == 1


def test_seventy_languages_are_all_learned(spark):
    # Made-up languages, each with syllables of its own. The last one is the rarest.
    texts, rng = [], random.Random(70)
    for k in range(70):
        syllables = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(8)]
        texts += [(f"l{k:02}", " ".join(rng.choices(syllables, k=60))) for _ in range(6 if k < 69 else 3)]
    table = spark.createDataFrame(
        [(i, text, name, "host") for i, (name, text) in enumerate(texts)],
        "doc_id long, text string, lang string, source string")
    model = language.fit_trigrams(table, "lang")
    assert len(model.languages) == 71
    evidence = model.evidence(*words.text_buffer(pa.array([text for _, text in texts])))
    assert [model.languages[k] for k in evidence.argmax(axis=0)] == [name for name, _ in texts]
    kept = corpus_pipeline.keep_known_languages(spark, table, "").where("lang = 'l69'")
    assert kept.count() == 3


def test_rare_and_unlearned_languages_stay(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    spanish = table.where("lang = 'es'").orderBy("doc_id").limit(1)
    rare = stored(table.where("lang != 'es'").union(spanish), "test-docs")
    assert "es" in language.fit_trigrams(rare, "lang", sample=20).languages
    kept = corpus_pipeline.keep_known_languages(spark, table, "")
    for name in ("de", "es"):
        assert kept.where(F.col("lang") == name).count() == table.where(
            F.col("lang") == name).count()
    silent = table.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, silent, "").count() == table.count()


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    text, other = ("some text of seven words or more " * 2 + word for word in ("here", "there"))
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text), (None, text), (None, other + " and quite another end"),
            (2, long), (3, long + " more"), (3, "a text that stands alone under a reused number")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [rows[0], rows[3], rows[4], rows[6]], key=str)
