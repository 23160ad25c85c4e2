import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.text import clean_text, clean_text_columns

KEPT = set(string.ascii_letters + string.digits + " \t\n\r\f.!?")


def clean_by_rule(s):
    if s is None:
        return None
    return "".join(ch if ch in KEPT else " " for ch in s).upper()


CASES = [
    ("Depot#7", "DEPOT 7", "special character"),
    ("blue anvil", "BLUE ANVIL", "letter case"),
    ("ok. sure? yes!", "OK. SURE? YES!", "kept punctuation"),
    ("2-HIGH", "2 HIGH", "realistic value"),
    ("x+++y", "X   Y", "runs are not collapsed"),
    ("(tin)", " TIN ", "no trimming"),
    ("a\tb", "A\tB", "tab is kept"),
    ("a\xa0b", "A B", "no-break space is replaced"),
    ("straße", "STRA E", "replace first, then upper-case"),
    ("a\U0001F600b", "A B", "emoji is one space"),
    ("a\vb", "A B", "vertical tab is replaced"),
    ("", "", "empty"),
    (None, None, "null"),
]


def test_cleaning_cases(spark):
    df = spark.createDataFrame(CASES, "input string, expected string, scenario string")
    got = df.select("scenario", "expected", clean_text("input").alias("actual")).collect()
    for r in got:
        assert r["actual"] == r["expected"], r["scenario"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=200))
def test_cleaning_matches_rule_and_laws(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    out = df.select("s", clean_text("s").alias("c"), clean_text(clean_text("s")).alias("cc"),
                    clean_text(F.lower("s")).alias("cl")).collect()
    for r in out:
        assert r["c"] == clean_by_rule(r["s"])
        assert r["cc"] == r["c"]
        assert len(r["c"]) == len(r["s"])
        assert not any("a" <= ch <= "z" for ch in r["c"])
        if r["s"].isascii():
            assert r["cl"] == r["c"]


def test_clean_text_columns_leaves_other_columns(spark):
    df = spark.createDataFrame([(1, "a-b", "x#y", "keep-me")], "k int, a string, b string, c string")
    row = clean_text_columns(df, ["a", "b"]).first()
    assert tuple(row) == (1, "A B", "X Y", "keep-me")
    assert clean_text_columns(df, ["a"]).columns == df.columns
