from strata.sources.feeds import conform
from strata.sources.schemas import RAW_CUSTOMER


def test_conform_casts_and_fills_declared_columns(spark):
    # made-up feed rows for the test: a balance stored as text, two columns missing
    df = spark.createDataFrame([(1, "A", "12.50", "extra")],
                               "c_custkey int, c_name string, c_acctbal string, other string")
    out = conform(df, RAW_CUSTOMER)
    assert out.schema == RAW_CUSTOMER
    row = out.first()
    assert row["c_custkey"] == 1 and str(row["c_acctbal"]) == "12.50" and row["c_phone"] is None
