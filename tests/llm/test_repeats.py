"""Removal of repeated passages, against looking up every string of made-up texts."""

import random
from collections import Counter

import pytest

from strata.llm.repeats import without_repeats

DOCS = "doc_id long, text string, key long, start long"


def plain_removal(texts, length):
    strings = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = {i + k for i in range(len(text) - length + 1) if strings[text[i:i + length]] > 1
                for k in range(length)}
        starts = sorted(i for i in gone if i - 1 not in gone)
        ends = sorted(i + 1 for i in gone if i + 1 not in gone)
        yield bytes(b for i, b in enumerate(text) if i not in gone), list(zip(starts, ends))


@pytest.mark.parametrize("length", [5, 20, 64])
def test_removal_equals_a_lookup_of_every_string(spark, length):
    rng = random.Random(length)
    parts = ["".join(rng.choices("ab é", k=rng.randint(0, 70))) for _ in range(30)]
    texts = parts + ["".join(rng.choice(parts)[rng.randint(0, 9):] for _ in range(4))
                     for _ in range(40)] + [None, "", "a" * 200, "ab" * 90, parts[0] * 3]
    docs = spark.createDataFrame([(i, text, 0, 0) for i, text in enumerate(texts)], DOCS)
    found = {row["doc_id"]: (bytes(row["kept"]), [tuple(span) for span in row["removed"]])
             for row in without_repeats(docs, length=length).collect()}
    expected = dict(enumerate(plain_removal([(t or "").encode() for t in texts], length)))
    assert found == expected


def test_repeated_rows_and_rows_without_id_are_copies(spark):
    rows = [(1, "x" + "12345" * 2, 0, 0)] * 2 + [(None, "abcdefgh", 0, 0), (None, "abcdefgh", 0, 0)]
    found = without_repeats(spark.createDataFrame(rows, DOCS), length=8).collect()
    assert [bytes(row["kept"]) for row in found] == [b""] * 4


def test_no_texts_give_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], DOCS)).count() == 0
