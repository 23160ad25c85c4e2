"""Jobs of the single data checks, the check suite and the quality gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import checks
from strata.plans import marts, suite
from strata.plans.layers import Layers
from strata.plans.models import ModelSet
from strata.sources.feeds import read_as_found, read_declared

AS_OF = marts.DEFAULT_AS_OF


def _silver(spark: SparkSession, source_dir: str) -> Layers:
    return Layers(spark, source_dir)


def _history(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_declared(spark, source_dir, n) for n in names]


# The freshness check of the run history: how old its newest run may be, and when.
HISTORY_MAX_AGE_HOURS = 24
HISTORY_CHECKED_AT = dt.datetime(2027, 1, 2, tzinfo=dt.timezone.utc)

# Declared types of the raw customer feed, in feed order.
CUSTOMER_DECLARED_TYPES = [
    checks.DeclaredColumn("c_custkey", "number", 38, 0),
    checks.DeclaredColumn("c_name", "varchar", 25),
    checks.DeclaredColumn("c_address", "varchar", 40),
    checks.DeclaredColumn("c_nationkey", "number", 38, 0),
    checks.DeclaredColumn("c_phone", "varchar", 15),
    checks.DeclaredColumn("c_acctbal", "number", 12, 2),
    checks.DeclaredColumn("c_mktsegment", "varchar", 10),
    checks.DeclaredColumn("c_comment", "varchar", 117),
]


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders without a customer key."""
    return checks.check_not_null(_silver(spark, source_dir)["silver_orders"], "customer_key")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order keys held by more than one silver order row, with their counts."""
    return checks.check_unique(_silver(spark, source_dir)["silver_orders"], "order_key")


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders whose customer key is missing from the silver customers."""
    s = _silver(spark, source_dir)
    return checks.check_relationships(s["silver_orders"], "customer_key",
                                      s["silver_customers"], "customer_key")


def check_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers with a negative account balance."""
    return checks.check_between(_silver(spark, source_dir)["silver_customers"],
                                "account_balance", min_value=0)


def check_between_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders with a negative total price, among those whose price is present."""
    return checks.check_between_where(_silver(spark, source_dir)["silver_orders"],
                                      "total_price", 0, None, "total_price is not null")


def check_custom(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines shipped before their order was placed (one row per line and order pair)."""
    s = _silver(spark, source_dir)
    pairs = s["silver_lineitems"].select("order_key", "part_key", "quantity", "ship_date").join(
        s["silver_orders"].select("order_key", "order_date"), "order_key")
    return checks.check_custom(pairs, F.col("ship_date") < F.col("order_date"))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders whose cleaned status is not F, O or P."""
    return checks.check_accepted_values(_silver(spark, source_dir)["silver_orders"],
                                        "order_status", ["F", "O", "P"])


def check_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row when the newest run result is more than a day old on 2027-01-02."""
    (results,) = _history(spark, source_dir, "run_results")
    return checks.check_freshness(results, "generated_at", HISTORY_MAX_AGE_HOURS,
                                  HISTORY_CHECKED_AT)


def check_structure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw customer feed, as stored, against its declared column types and lengths."""
    return checks.check_structure(read_as_found(spark, source_dir, "raw_customer"),
                                  CUSTOMER_DECLARED_TYPES)



SUITE_AS_OF = dt.datetime(1999, 1, 1, tzinfo=dt.timezone.utc)


def _suite(spark: SparkSession, source_dir: str, layer: str | None = None) -> DataFrame:
    model = ModelSet(spark, source_dir, AS_OF)
    spec_df = read_declared(spark, source_dir, "check_specs")
    specs = suite.load_specs(spec_df)
    if layer is not None:
        specs = suite.layer_specs(specs, layer)
    model.materialize(s.model_name for s in specs)
    return suite.run_suite(spark, model, spec_df, SUITE_AS_OF, specs)


def check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared check against the models built from the feeds, with failure counts."""
    return _suite(spark, source_dir)


def check_layer(spark: SparkSession, source_dir: str, layer: str = "silver") -> DataFrame:
    """The declared checks of one layer's models only (silver by default)."""
    return _suite(spark, source_dir, layer)


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grades of all checks and whether the build is blocked from promotion."""
    return suite.quality_gate(_suite(spark, source_dir))


# Check SQL for DuckDB over the raw feeds (registered as views under their names).

def _silver_with() -> str:
    from strata.plans.layers import (
        SILVER_CUSTOMERS_DUCKDB,
        SILVER_LINEITEMS_DUCKDB,
        SILVER_ORDERS_DUCKDB,
    )

    return (f"WITH c AS ({SILVER_CUSTOMERS_DUCKDB}), o AS ({SILVER_ORDERS_DUCKDB}), "
            f"l AS ({SILVER_LINEITEMS_DUCKDB})")


CHECK_NOT_NULL_DUCKDB = f"{_silver_with()} SELECT * FROM o WHERE customer_key IS NULL"

CHECK_UNIQUE_DUCKDB = f"""{_silver_with()}
SELECT order_key, count(*) AS n FROM o WHERE order_key IS NOT NULL
GROUP BY order_key HAVING count(*) > 1
"""

CHECK_RELATIONSHIPS_DUCKDB = f"""{_silver_with()}
SELECT * FROM o WHERE customer_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.customer_key = o.customer_key)
"""

CHECK_BETWEEN_DUCKDB = f"{_silver_with()} SELECT * FROM c WHERE account_balance < 0"

CHECK_BETWEEN_WHERE_DUCKDB = f"""{_silver_with()}
SELECT * FROM o WHERE total_price IS NOT NULL AND total_price < 0
"""

CHECK_CUSTOM_DUCKDB = f"""{_silver_with()}
SELECT l.order_key, l.part_key, l.quantity, l.ship_date, o.order_date
FROM l JOIN o ON l.order_key = o.order_key WHERE l.ship_date < o.order_date
"""

CHECK_ACCEPTED_VALUES_DUCKDB = f"""{_silver_with()}
SELECT * FROM o WHERE order_status IS NOT NULL AND order_status NOT IN ('F', 'O', 'P')
"""

CHECK_FRESHNESS_DUCKDB = """
WITH n AS (SELECT max(generated_at) AS newest FROM run_results),
d AS (SELECT newest, epoch_us(TIMESTAMPTZ '2027-01-02 00:00:00+00') - epoch_us(newest) AS diff
      FROM n)
SELECT timezone('UTC', newest) AS newest, TIMESTAMP '2027-01-02 00:00:00' AS as_of,
       CAST(24 AS BIGINT) AS max_age_hours,
       CAST(floor(diff / 3600000000.0) AS BIGINT) AS age_hours
FROM d WHERE newest IS NULL OR diff > 24 * CAST(3600000000 AS BIGINT)
"""

CHECK_STRUCTURE_DUCKDB = """
SELECT 'c_custkey' AS column_name, 'number(38,0)' AS declared_type, true AS present,
       CAST(0 AS BIGINT) AS bad_values FROM (SELECT 1)
UNION ALL SELECT 'c_name', 'varchar(25)', true, count(*) FILTER (WHERE length(c_name) > 25)
    FROM raw_customer
UNION ALL SELECT 'c_address', 'varchar(40)', true,
    count(*) FILTER (WHERE length(c_address) > 40) FROM raw_customer
UNION ALL SELECT 'c_nationkey', 'number(38,0)', true, CAST(0 AS BIGINT) FROM (SELECT 1)
UNION ALL SELECT 'c_phone', 'varchar(15)', true, count(*) FILTER (WHERE length(c_phone) > 15)
    FROM raw_customer
UNION ALL SELECT 'c_acctbal', 'number(12,2)', true,
    count(*) FILTER (WHERE abs(c_acctbal) >= 10000000000) FROM raw_customer
UNION ALL SELECT 'c_mktsegment', 'varchar(10)', true,
    count(*) FILTER (WHERE length(c_mktsegment) > 10) FROM raw_customer
UNION ALL SELECT 'c_comment', 'varchar(117)', true,
    count(*) FILTER (WHERE length(c_comment) > 117) FROM raw_customer
"""


def feed_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw feed: rows, distinct rows, exact repeats, keys, re-sent keys, null-key rows."""
    from strata.plans.profiling import FEED_KEYS, feed_profiles

    return feed_profiles({name: read_declared(spark, source_dir, name) for name in FEED_KEYS})
