"""What filters remove, against running every order of them over made-up documents."""

import re
from itertools import permutations

from strata.llm.filter_audit import filter_audit

DOCS = "doc_id long, text string, lang string, part string, failed int"
LABELS = "doc_id long, quality int, toxic int"


def failures(text, copy):
    """The letters of the filters that a text fails."""
    found = [w for w in re.split("[ \t-\r]+", text) if w]
    rules = {"A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found),
             "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
             "D": re.search(r"[#$%&*|]", text), "E": copy}
    return {name for name, fails in rules.items() if fails}


def plain_audit(docs, labels):
    seen, fails = set(), {}
    for doc_id, text, *_ in sorted(docs, key=lambda row: row[0]):
        fails[doc_id] = failures(text or "", (text or "") in seen)
        seen.add(text or "")
    good = {row[0] for row in labels if row[1] == 1}
    toxic = {row[0] for row in labels if row[2] == 1}
    expected = {}
    for part in {row[2] or "" for row in docs}:
        ids = {row[0] for row in docs if (row[2] or "") == part}
        steps, shares = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = ids
            for step, name in enumerate(order, 1):
                failing = {i for i in ids if name in fails[i]}
                gone, left = left & failing, left - failing
                shares[name] += len(gone)
                steps.append((name, (part, "".join(order), step), [
                    len(left), len(gone), len(failing - gone),
                    sum(fails[i] == {name} for i in ids), len(gone & good), len(gone & toxic)]))
        expected |= {key: (*numbers, shares[name]) for name, key, numbers in steps}
    return expected


def test_audit_equals_running_every_order(spark):
    words = [f"w{i}" for i in range(230)]
    texts = [" ".join(words), " ".join(words), " ".join(["same"] * 230), "SHORT", "a $ b", None, "",
             " ".join([*words, "$"]), " ".join(w.upper() for w in words), "\t \n", "SHORT"]
    docs = [(i, text, ["de", None, "en"][i % 3], "clash", 1) for i, text in enumerate(texts)]
    labels = [(0, 1, 0), (1, 1, 1), (3, 0, 1), (4, None, None), (99, 1, 1)]
    found = filter_audit(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    assert {tuple(row[:3]): tuple(row[3:]) for row in found.collect()} == plain_audit(docs, labels)


def test_audit_of_nothing_is_empty(spark):
    nothing = filter_audit(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert nothing.count() == 0


def test_repeated_rows_of_one_document_are_no_copies(spark):
    rows = [(1, "one", "en", "", 0)] * 2 + [(2, "one", "en", "", 0), (None, "one", "en", "", 0)]
    found = filter_audit(spark.createDataFrame(rows, DOCS), spark.createDataFrame([], LABELS))
    assert found.where("filter_order = 'EABCD' AND step = 1").first()["removed"] == 1
