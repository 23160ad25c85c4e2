"""The n-gram model on small made-up texts, against plain counting of the same runs of words."""

import math
import random
from collections import Counter, defaultdict

import pytest

from strata.llm import language_model

WORDS = [f"{a}{b}" for a in "kstn" for b in ("a", "e", "io", "ört")]
SCHEMA = "doc_id long, text string, score string"


def made_up_texts():
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, weights=range(1, 17), k=rng.randint(1, 40))) for _ in range(80)]
    return [*texts, *texts[:9], None, "", " \t ", "ONCE Ka", "ka " * 3000]


def tokens_of(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*folded.split(), "</s>"]


def discount(counts):
    n = [max(1, sum(c == k for c in counts)) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    found = [min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.1), k + 0.9) for k in range(3)]
    return lambda c: found[min(c, 3) - 1] if c else 0.0


class PlainModel:
    """The same model by dictionaries: share(u, v, w) is the probability of w after u v."""

    def __init__(self, texts):
        runs = Counter()
        for text in texts:
            line = ["</s>", "</s>", *tokens_of(text)]
            runs.update(zip(line, line[1:], line[2:]))
        pairs = Counter((v, w) for _, v, w in runs)
        singles = Counter(w for _, w in pairs)
        self.vocabulary = sorted(singles)
        self.tables = []
        for counts in ({(w,): c for w, c in singles.items()}, pairs, runs):
            after = defaultdict(list)
            for run, c in counts.items():
                after[run[:-1]].append(c)
            self.tables.append((counts, after, discount(list(counts.values()))))

    def share(self, *run):
        share = 1 / (len(self.vocabulary) + 1)
        for order, (counts, after, taken) in enumerate(self.tables):
            found = after.get(run[2 - order:-1])
            if found:
                c = counts.get(run[2 - order:], 0)
                share = (c - taken(c) + sum(map(taken, found)) * share) / sum(found)
        return share


@pytest.mark.parametrize("shard_bytes", [1 << 20, 700])
def test_scores_equal_plain_counting(spark, tmp_path, monkeypatch, shard_bytes):
    monkeypatch.setattr(language_model, "SHARD_BYTES", shard_bytes)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    model = language_model.fit(docs.select("text"), f"file://{tmp_path}/runs")
    plain = PlainModel(texts)
    assert model.size == len(plain.vocabulary)
    for start in ("ka", "te"), ("</s>", "</s>"), ("unseen", "ka"), ("ka", "unseen"):
        assert math.isclose(sum(plain.share(*start, w) for w in [*plain.vocabulary, "unseen"]), 1)
    more = ["never seen", "ka never ka te", "te ka " * 30]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts + more)] + [
        (None, "ka te", "clash")], SCHEMA)
    counts = Counter(w for t in texts for w in tokens_of(t))
    got = language_model.text_scores(rows, model).collect()
    assert len(got) == len(texts) + 4
    for row in got:
        line = tokens_of("ka te" if row["doc_id"] is None else (texts + more)[row["doc_id"]])
        known = ["</s>", "</s>", *line]
        want = sum(math.log10(plain.share(*run)) for run in zip(known, known[1:], known[2:]))
        base = sum(math.log10((counts[w] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
                   for w in line)
        assert math.isclose(row["score"], want, rel_tol=1e-9)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert (row["n_tokens"], row["n_known"]) == (len(line), sum(w in counts for w in line))
        assert row["train_tokens"] == counts.total()


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    model = language_model.fit(none.select("text"), f"file://{tmp_path}/runs")
    assert language_model.text_scores(none, model).count() == 0
    row = language_model.text_scores(spark.createDataFrame([(1, "a b", "")], SCHEMA), model).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["score"]) == (3, 0, 0, 0.0)
