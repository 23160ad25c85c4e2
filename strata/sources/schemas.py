"""Declared schemas of the raw feeds, the run history, the query log and the check catalog.

The raw feeds are read with these types whatever the files hold, so every layer above sees
the same columns (money as ``decimal(12,2)``, dates as ``date``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_CUSTOMER = _schema(
    ("c_custkey", T.LongType()),
    ("c_name", T.StringType()),
    ("c_address", T.StringType()),
    ("c_nationkey", T.IntegerType()),
    ("c_phone", T.StringType()),
    ("c_acctbal", MONEY),
    ("c_mktsegment", T.StringType()),
    ("c_comment", T.StringType()),
)

RAW_ORDERS = _schema(
    ("o_orderkey", T.LongType()),
    ("o_custkey", T.LongType()),
    ("o_orderstatus", T.StringType()),
    ("o_totalprice", MONEY),
    ("o_orderdate", T.DateType()),
    ("o_orderpriority", T.StringType()),
    ("o_clerk", T.StringType()),
    ("o_shippriority", T.LongType()),
    ("o_comment", T.StringType()),
)

RAW_LINEITEM = _schema(
    ("l_orderkey", T.LongType()),
    ("l_partkey", T.LongType()),
    ("l_suppkey", T.LongType()),
    ("l_linenumber", T.IntegerType()),
    ("l_quantity", MONEY),
    ("l_extendedprice", MONEY),
    ("l_discount", MONEY),
    ("l_tax", MONEY),
    ("l_returnflag", T.StringType()),
    ("l_linestatus", T.StringType()),
    ("l_shipdate", T.DateType()),
    ("l_commitdate", T.DateType()),
    ("l_receiptdate", T.DateType()),
    ("l_shipinstruct", T.StringType()),
    ("l_shipmode", T.StringType()),
    ("l_comment", T.StringType()),
)

RAW_PART = _schema(
    ("p_partkey", T.LongType()),
    ("p_name", T.StringType()),
    ("p_mfgr", T.StringType()),
    ("p_brand", T.StringType()),
    ("p_type", T.StringType()),
    ("p_size", T.IntegerType()),
    ("p_container", T.StringType()),
    ("p_retailprice", MONEY),
    ("p_comment", T.StringType()),
)

RUN_MODELS = _schema(
    ("unique_id", T.StringType()),
    ("name", T.StringType()),
    ("alias", T.StringType()),
    ("database_name", T.StringType()),
    ("schema_name", T.StringType()),
    ("materialization", T.StringType()),
    ("package_name", T.StringType()),
    ("original_path", T.StringType()),
    ("tags", T.ArrayType(T.StringType())),
)

RUN_TESTS = _schema(
    ("unique_id", T.StringType()),
    ("name", T.StringType()),
    ("database_name", T.StringType()),
    ("schema_name", T.StringType()),
    ("parent_model_unique_id", T.StringType()),
    ("test_type", T.StringType()),
    ("column_name", T.StringType()),
    ("severity", T.StringType()),
)

RUN_INVOCATIONS = _schema(
    ("invocation_id", T.StringType()),
    ("generated_at", T.TimestampType()),
    ("command", T.StringType()),
    ("target_name", T.StringType()),
    ("job_name", T.StringType()),
    ("full_refresh", T.BooleanType()),
)

RUN_RESULTS = _schema(
    ("run_id", T.LongType()),
    ("unique_id", T.StringType()),
    ("name", T.StringType()),
    ("invocation_id", T.StringType()),
    ("resource_type", T.StringType()),
    ("status", T.StringType()),
    ("message", T.StringType()),
    ("compiled_code", T.StringType()),
    ("execute_started_at", T.TimestampType()),
    ("execute_completed_at", T.TimestampType()),
    ("generated_at", T.TimestampType()),
    ("execution_time", T.DoubleType()),
    ("rows_affected", T.LongType()),
    ("failures", T.LongType()),
)

QUERY_HISTORY = _schema(
    ("query_id", T.StringType()),
    ("query_text", T.StringType()),
    ("user_name", T.StringType()),
    ("warehouse_name", T.StringType()),
    ("execution_status", T.StringType()),
    ("start_time", T.TimestampType()),
    ("end_time", T.TimestampType()),
    ("total_elapsed_time", T.LongType()),
    ("rows_produced", T.LongType()),
)

CHECK_SPECS = _schema(
    ("check_id", T.IntegerType()),
    ("model_name", T.StringType()),
    ("column_name", T.StringType()),
    ("check_type", T.StringType()),
    ("severity", T.StringType()),
    ("min_value", T.DoubleType()),
    ("max_value", T.DoubleType()),
    ("row_condition", T.StringType()),
    ("ref_column", T.StringType()),
    ("accepted_values", T.ArrayType(T.StringType())),
    ("max_age_hours", T.LongType()),
)

FEED_COUNTS = _schema(
    ("count_id", T.LongType()),
    ("feed_name", T.StringType()),
    ("built_at", T.TimestampType()),
    ("row_count", T.LongType()),
    ("exact_repeats", T.LongType()),
    ("resent_keys", T.LongType()),
)

# Every table the jobs read, by the name of its file (``<name>.parquet``) in a source folder.
DECLARED = {
    "raw_customer": RAW_CUSTOMER,
    "raw_orders": RAW_ORDERS,
    "raw_lineitem": RAW_LINEITEM,
    "raw_part": RAW_PART,
    "run_models": RUN_MODELS,
    "run_tests": RUN_TESTS,
    "run_invocations": RUN_INVOCATIONS,
    "run_results": RUN_RESULTS,
    "query_history": QUERY_HISTORY,
    "check_specs": CHECK_SPECS,
    "feed_counts": FEED_COUNTS,
}
