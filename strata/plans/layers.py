"""Bronze and silver layers.

Bronze is each raw feed exactly as received, read with its declared types. Silver renames to
snake case, normalizes chosen text columns with the cleaning rule and casts dates; it never
filters or deduplicates (order lines have no key, so repeats are real lines).

Each silver model is a list of SQL select expressions over its bronze model. The same list
builds the DataFrame (``selectExpr``) and the text of the published view, so the two cannot
drift apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.text import clean_text_sql
from strata.sources.feeds import conform, read_declared
from strata.sources.schemas import RAW_CUSTOMER, RAW_LINEITEM, RAW_ORDERS, RAW_PART

# Which raw feed each bronze model reads.
BRONZE_FEEDS = {
    "bronze_customers": "raw_customer",
    "bronze_orders": "raw_orders",
    "bronze_lineitems": "raw_lineitem",
    "bronze_parts": "raw_part",
}

BRONZE_SCHEMAS = {
    "bronze_customers": RAW_CUSTOMER,
    "bronze_orders": RAW_ORDERS,
    "bronze_lineitems": RAW_LINEITEM,
    "bronze_parts": RAW_PART,
}

SILVER_CUSTOMERS_COLUMNS = [
    "c_custkey AS customer_key",
    f"{clean_text_sql('c_name')} AS customer_name",
    "c_nationkey AS nation_key",
    "c_phone AS phone",
    "CAST(c_acctbal AS DECIMAL(12,2)) AS account_balance",
    f"{clean_text_sql('c_mktsegment')} AS market_segment",
]

SILVER_ORDERS_COLUMNS = [
    "o_orderkey AS order_key",
    "o_custkey AS customer_key",
    f"{clean_text_sql('o_orderstatus')} AS order_status",
    "CAST(o_orderdate AS DATE) AS order_date",
    "CAST(o_totalprice AS DECIMAL(12,2)) AS total_price",
    f"{clean_text_sql('o_orderpriority')} AS order_priority",
    "o_shippriority AS ship_priority",
]

SILVER_LINEITEMS_COLUMNS = [
    "l_orderkey AS order_key",
    "l_partkey AS part_key",
    "CAST(l_quantity AS DECIMAL(12,2)) AS quantity",
    "CAST(l_extendedprice AS DECIMAL(12,2)) AS extended_price",
    "CAST(l_discount AS DECIMAL(12,2)) AS discount",
    "CAST(l_tax AS DECIMAL(12,2)) AS tax",
    f"{clean_text_sql('l_returnflag')} AS return_flag",
    f"{clean_text_sql('l_linestatus')} AS line_status",
    "CAST(l_shipdate AS DATE) AS ship_date",
]

SILVER_PARTS_COLUMNS = [
    "p_partkey AS part_key",
    f"{clean_text_sql('p_name')} AS part_name",
    f"{clean_text_sql('p_mfgr')} AS manufacturer",
    f"{clean_text_sql('p_brand')} AS brand",
    f"{clean_text_sql('p_type')} AS part_type",
    "p_size AS size",
    "CAST(p_retailprice AS DECIMAL(12,2)) AS retail_price",
]

# silver model -> (its bronze model, its select list)
SILVER_MODELS = {
    "silver_customers": ("bronze_customers", SILVER_CUSTOMERS_COLUMNS),
    "silver_orders": ("bronze_orders", SILVER_ORDERS_COLUMNS),
    "silver_lineitems": ("bronze_lineitems", SILVER_LINEITEMS_COLUMNS),
    "silver_parts": ("bronze_parts", SILVER_PARTS_COLUMNS),
}


def bronze(raw: DataFrame, model: str) -> DataFrame:
    """A bronze model: the raw feed unchanged, on its declared schema."""
    return conform(raw, BRONZE_SCHEMAS[model])


def read_bronze(spark: SparkSession, location: str, model: str) -> DataFrame:
    """Read the feed behind a bronze model from a source folder."""
    return read_declared(spark, location, BRONZE_FEEDS[model])


def silver(bronze_df: DataFrame, model: str) -> DataFrame:
    """A silver model computed from its bronze model."""
    return bronze_df.selectExpr(*SILVER_MODELS[model][1])


def silver_select_sql(model: str, source: str) -> str:
    """The SELECT behind a silver model, reading ``source`` (a table, view or path)."""
    return f"SELECT {', '.join(SILVER_MODELS[model][1])} FROM {source}"


def silver_customers(bronze_customers: DataFrame) -> DataFrame:
    return silver(bronze_customers, "silver_customers")


def silver_orders(bronze_orders: DataFrame) -> DataFrame:
    return silver(bronze_orders, "silver_orders")


def silver_lineitems(bronze_lineitems: DataFrame) -> DataFrame:
    return silver(bronze_lineitems, "silver_lineitems")


def silver_parts(bronze_parts: DataFrame) -> DataFrame:
    return silver(bronze_parts, "silver_parts")


class Layers:
    """Lazy bronze and silver DataFrames over one source folder.

    Nothing is read until a model is used; every model is a view over the feed, so Catalyst
    prunes columns and pushes filters from the marts and checks down to the parquet scans.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}

    def model(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in BRONZE_FEEDS:
                self._cache[name] = read_bronze(self.spark, self.location, name)
            elif name in SILVER_MODELS:
                self._cache[name] = silver(self.model(SILVER_MODELS[name][0]), name)
            else:
                raise KeyError(f"not a bronze or silver model: {name}")
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.model(name)


# Check SQL for DuckDB (tables registered as views under their feed names): the same
# cleaning rule written with DuckDB's global regex replace.
_DUCK_CLEAN = "upper(regexp_replace({c}, '[^A-Za-z0-9 \\t\\n\\r\\f.!?]', ' ', 'g'))"


def _duck_clean(c: str) -> str:
    return _DUCK_CLEAN.format(c=c)


SILVER_CUSTOMERS_DUCKDB = f"""
SELECT c_custkey AS customer_key, {_duck_clean('c_name')} AS customer_name,
       c_nationkey AS nation_key, c_phone AS phone,
       CAST(c_acctbal AS DECIMAL(12,2)) AS account_balance,
       {_duck_clean('c_mktsegment')} AS market_segment
FROM raw_customer
"""

SILVER_ORDERS_DUCKDB = f"""
SELECT o_orderkey AS order_key, o_custkey AS customer_key,
       {_duck_clean('o_orderstatus')} AS order_status, CAST(o_orderdate AS DATE) AS order_date,
       CAST(o_totalprice AS DECIMAL(12,2)) AS total_price,
       {_duck_clean('o_orderpriority')} AS order_priority, o_shippriority AS ship_priority
FROM raw_orders
"""

SILVER_LINEITEMS_DUCKDB = f"""
SELECT l_orderkey AS order_key, l_partkey AS part_key,
       CAST(l_quantity AS DECIMAL(12,2)) AS quantity,
       CAST(l_extendedprice AS DECIMAL(12,2)) AS extended_price,
       CAST(l_discount AS DECIMAL(12,2)) AS discount, CAST(l_tax AS DECIMAL(12,2)) AS tax,
       {_duck_clean('l_returnflag')} AS return_flag, {_duck_clean('l_linestatus')} AS line_status,
       CAST(l_shipdate AS DATE) AS ship_date
FROM raw_lineitem
"""

SILVER_PARTS_DUCKDB = f"""
SELECT p_partkey AS part_key, {_duck_clean('p_name')} AS part_name,
       {_duck_clean('p_mfgr')} AS manufacturer, {_duck_clean('p_brand')} AS brand,
       {_duck_clean('p_type')} AS part_type, p_size AS size,
       CAST(p_retailprice AS DECIMAL(12,2)) AS retail_price
FROM raw_part
"""

CLEAN_TEXT_COLUMNS_DUCKDB = f"""
SELECT c_custkey, {_duck_clean('c_name')} AS c_name, c_address, c_nationkey, c_phone,
       c_acctbal, {_duck_clean('c_mktsegment')} AS c_mktsegment, c_comment
FROM raw_customer
"""

BRONZE_CUSTOMERS_DUCKDB = "SELECT * FROM raw_customer"
BRONZE_ORDERS_DUCKDB = "SELECT * FROM raw_orders"
BRONZE_LINEITEMS_DUCKDB = "SELECT * FROM raw_lineitem"
BRONZE_PARTS_DUCKDB = "SELECT * FROM raw_part"
