import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from strata.functions.text import clean_text
from strata.operators import checks
from strata.plans.layers import Layers


def orders(spark, sf):
    return Layers(spark, sf)["silver_orders"]


def test_not_null_and_unique_on_dirty_orders(spark, sf001):
    o = orders(spark, sf001)
    dirty = o.withColumn("customer_key", F.when(F.col("order_key") % 97 == 0, None)
                         .otherwise(F.col("customer_key")))
    expected = dirty.where("customer_key is null").count()
    assert expected > 0
    assert checks.check_not_null(dirty, "customer_key").count() == expected
    copies = o.where(F.col("order_key") % 101 == 0)
    nulls = o.limit(2).withColumn("order_key", F.lit(None).cast("bigint"))
    doubled = o.unionByName(copies).unionByName(nulls)
    got = {r["order_key"]: r["n"] for r in checks.check_unique(doubled, "order_key").collect()}
    assert None not in got
    base = {r["order_key"]: r["cnt"] for r in o.groupBy("order_key").agg(F.count("*").alias("cnt")).collect()}
    for k in [r["order_key"] for r in copies.select("order_key").distinct().collect()]:
        assert got[k] == base[k] + copies.where(F.col("order_key") == k).count()


def test_relationships_ignore_null_child_keys(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 11), (4, 11)], "id int, k bigint")
    parent = spark.createDataFrame([(10,), (10,), (None,)], "k bigint")
    got = sorted(r["id"] for r in checks.check_relationships(child, "k", parent, "k").collect())
    assert got == [3, 4]


def test_between_bounds_are_inclusive_and_ignore_nulls(spark):
    df = spark.createDataFrame([(D("0.00"),), (D("-0.01"),), (None,), (D("5.00"),), (D("5.01"),)],
                               "v decimal(12,2)")
    assert checks.check_between(df, "v", 0).count() == 1
    assert checks.check_between(df, "v", 0, 5).count() == 2
    assert checks.check_between_where(df, "v", 0, None, "v > -1 and v is not null").count() == 1
    assert checks.check_between_where(df, "v", 0, None, "v > 0").count() == 0


def test_accepted_values_compares_exactly(spark):
    df = spark.createDataFrame([("F",), ("O ",), ("X",), (None,), ("P",)], "s string")
    got = sorted(r["s"] for r in checks.check_accepted_values(df, "s", ["F", "O", "P"]).collect())
    assert got == ["O ", "X"]


def test_freshness_fresh_and_stale(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 30, 12),), (None,)], "ts timestamp")
    assert checks.check_freshness(df, "ts", 24, dt.datetime(2024, 1, 31)).count() == 0
    stale = checks.check_freshness(df, "ts", 24, dt.datetime(2024, 2, 15)).collect()
    assert len(stale) == 1 and stale[0]["age_hours"] == 15 * 24 + 12
    empty = checks.check_freshness(df.where("ts is null"), "ts", 24, dt.datetime(2024, 2, 15)).collect()
    assert len(empty) == 1 and empty[0]["newest"] is None and empty[0]["age_hours"] is None


def test_structure_reports_missing_and_misfit_columns(spark):
    # made-up feed rows for the test
    df = spark.createDataFrame(
        [(1, "short", D("12.34"), "1.5"), (2, "a name that is too long", D("123456.78"), "x"),
         (3, None, None, "12")],
        "c_custkey bigint, c_name string, c_acctbal decimal(12,2), c_text_number string")
    declared = [checks.DeclaredColumn("c_custkey", "number", 38, 0),
                checks.DeclaredColumn("c_name", "varchar", 10),
                checks.DeclaredColumn("c_acctbal", "number", 7, 2),
                checks.DeclaredColumn("c_text_number", "number", 3, 0),
                checks.DeclaredColumn("c_phone", "varchar", 15)]
    got = [tuple(r) for r in checks.check_structure(df, declared).collect()]
    assert got == [("c_custkey", "number(38,0)", True, 0), ("c_name", "varchar(10)", True, 1),
                   ("c_acctbal", "number(7,2)", True, 1), ("c_text_number", "number(3,0)", True, 2),
                   ("c_phone", "varchar(15)", False, None)]


def test_expected_compares_null_safely(spark):
    cases = spark.createDataFrame(
        [("a#b", "A B", "ok"), ("x", "Y", "wrong expectation"), (None, "Z", "null input"),
         (None, None, "both null")], "input string, expected string, scenario string")
    got = sorted(r["scenario"] for r in checks.check_expected(cases, clean_text).collect())
    assert got == ["null input", "wrong expectation"]


def test_accepted_values_with_quotes_and_backslashes(spark):
    df = spark.createDataFrame([("it's",), ("a\\b",), ("plain",), ("x",)], "s string")
    got = sorted(r["s"] for r in checks.check_accepted_values(df, "s", ["it's", "a\\b", "plain"]).collect())
    assert got == ["x"]
