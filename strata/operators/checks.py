"""Data checks as distributed jobs: each returns the failing rows (an empty result passes).

Nulls fail only the not-null check; every other check ignores null values. Bounds are
inclusive. Repeated rows are reported (and counted) each time they occur.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_HOUR = 3_600_000_000


def _name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _bound_sql(dtype: T.DataType, value: float | int | Decimal) -> str:
    """A bound as a SQL literal of the column's kind, so decimal columns compare exactly."""
    if isinstance(dtype, (T.DecimalType, T.IntegralType)):
        number = value if isinstance(value, Decimal) else Decimal(repr(float(value)))
        return f"{number}BD"
    return f"{float(value)!r}D"


# Each row-level check is one Spark SQL condition that is true exactly for a violating row
# (never null). The suite folds many of them into one aggregation; the single-check jobs
# filter on them.

def not_null_condition(column: str) -> str:
    return f"{_name(column)} IS NULL"


def between_condition(dtype: T.DataType, column: str, min_value=None, max_value=None,
                      row_condition: str | None = None) -> str:
    """Rows (meeting ``row_condition``) whose non-null value is outside inclusive bounds."""
    c = _name(column)
    outside = []
    if min_value is not None:
        outside.append(f"{c} < {_bound_sql(dtype, min_value)}")
    if max_value is not None:
        outside.append(f"{c} > {_bound_sql(dtype, max_value)}")
    hit = f"{c} IS NOT NULL AND ({' OR '.join(outside) or 'false'})"
    if row_condition:
        hit = f"coalesce(({row_condition}), false) AND {hit}"
    return f"coalesce({hit}, false)"


def accepted_values_condition(column: str, values: Sequence[str]) -> str:
    """Rows whose non-null value is outside an allowed set (compared exactly)."""
    c = _name(column)
    if not values:
        return f"{c} IS NOT NULL"
    return f"{c} IS NOT NULL AND {c} NOT IN ({', '.join(_text(v) for v in values)})"


def not_null_violation(column: str) -> Column:
    return F.expr(not_null_condition(column))


def between_violation(df: DataFrame | T.StructType, column: str, min_value=None, max_value=None,
                      row_condition: str | None = None) -> Column:
    """True for rows (meeting ``row_condition``) whose non-null value is outside the bounds.

    ``df`` may be the checked DataFrame or just its schema (bounds take the column's type).
    """
    schema = df if isinstance(df, T.StructType) else df.schema
    return F.expr(between_condition(schema[column].dataType, column, min_value, max_value,
                                    row_condition))


def accepted_values_violation(column: str, values: Sequence[str]) -> Column:
    return F.expr(accepted_values_condition(column, values))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is null."""
    return df.where(not_null_violation(column))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value held by more than one row, with ``n`` = rows holding it.

    Partial aggregation counts copies map-side, so a value repeated on a third of all rows
    is still one small row per task before the shuffle.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null key matches no parent key (an anti join; parent repeats are moot)."""
    parent_keys = parent.select(F.col(field).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        parent_keys, F.col(column) == F.col("_parent_key"), "left_anti")


def check_between(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """Rows whose non-null value is below ``min_value`` or above ``max_value`` (inclusive bounds)."""
    return df.where(between_violation(df, column, min_value, max_value))


def check_between_where(df: DataFrame, column: str, min_value, max_value,
                        row_condition: str) -> DataFrame:
    """``check_between`` limited to rows meeting a SQL condition."""
    return df.where(between_violation(df, column, min_value, max_value, row_condition))


def check_custom(df: DataFrame, violation: Column | str) -> DataFrame:
    """Rows for which a user-written violation condition holds."""
    cond = F.expr(violation) if isinstance(violation, str) else violation
    return df.where(F.coalesce(cond, F.lit(False)))


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-null value is outside an allowed set (compared exactly)."""
    return df.where(accepted_values_violation(column, values))


def age_hours(newest: Column, as_of: Column) -> Column:
    """Whole hours from ``newest`` to ``as_of``, rounded down (integer arithmetic)."""
    diff = F.unix_micros(as_of) - F.unix_micros(newest)
    hour = F.lit(MICROS_PER_HOUR)
    return ((diff - F.pmod(diff, hour)) / hour).cast("bigint")


def stale(newest: Column, as_of: Column, max_age_hours: int) -> Column:
    """True when there is no newest value or it is more than ``max_age_hours`` before ``as_of``."""
    diff = F.unix_micros(as_of) - F.unix_micros(newest)
    return newest.isNull() | (diff > F.lit(max_age_hours * MICROS_PER_HOUR))


def check_freshness(df: DataFrame, column: str, max_age_hours: int,
                    as_of: dt.datetime) -> DataFrame:
    """One row ``(newest, as_of, max_age_hours, age_hours)`` when the data is stale, else none.

    ``newest`` is the largest non-null value of the column (dates count from midnight);
    values later than ``as_of`` still count as newest.
    """
    now = F.lit(as_of).cast("timestamp")
    newest = df.agg(F.max(F.col(column).cast("timestamp")).alias("newest"))
    return newest.select(
        "newest",
        now.alias("as_of"),
        F.lit(max_age_hours).cast("bigint").alias("max_age_hours"),
        age_hours(F.col("newest"), now).alias("age_hours"),
    ).where(stale(F.col("newest"), now, max_age_hours))


@dataclass(frozen=True)
class DeclaredColumn:
    """A declared column type: ``number(precision, scale)`` or ``varchar(length)``."""

    name: str
    kind: str
    precision: int = 0
    scale: int = 0

    @property
    def type_text(self) -> str:
        if self.kind == "varchar":
            return f"varchar({self.precision})"
        return f"number({self.precision},{self.scale})"


def _integer_digit_capacity(dtype: T.DataType) -> int | None:
    if isinstance(dtype, T.DecimalType):
        return dtype.precision - dtype.scale
    return {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}.get(type(dtype))


def _misfit(col: str, dtype: T.DataType, declared: DeclaredColumn) -> Column:
    """True for a non-null value that does not fit its declared type.

    Text fits ``varchar(n)`` when it has at most ``n`` characters (code points). A number
    fits ``number(p, s)`` when it has at most ``p - s`` integer digits and ``s`` fraction
    digits; text in a numeric column must also parse as a number.
    """
    c = F.col(col)
    if declared.kind == "varchar":
        return F.char_length(c.cast("string")) > F.lit(declared.precision)
    int_digits = declared.precision - declared.scale
    limit = F.lit(Decimal(10) ** int_digits)
    if isinstance(dtype, T.IntegralType):
        if _integer_digit_capacity(dtype) <= int_digits:
            return F.lit(False)
        return F.abs(c.cast(T.DecimalType(38, 0))) >= limit
    if isinstance(dtype, T.StringType):
        value = c.try_cast(T.DecimalType(38, 18))
        return value.isNull() | (F.abs(value) >= limit) | (F.round(value, declared.scale) != value)
    misfit = F.round(c, declared.scale) != c
    capacity = _integer_digit_capacity(dtype)
    if capacity is None or capacity > int_digits:
        misfit = misfit | (F.abs(c) >= limit)
    return misfit


def check_structure(df: DataFrame, declared: Iterable[DeclaredColumn]) -> DataFrame:
    """Per declared column, in order: whether the table has it and how many values misfit.

    One aggregation over the table counts misfits for every present column at once.
    ``bad_values`` is null for an absent column.
    """
    declared = list(declared)
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = [
        F.count_if(F.coalesce(_misfit(d.name, types[d.name], d), F.lit(False))).alias(d.name)
        for d in declared if d.name in types
    ]
    agg = df.agg(*counts) if counts else df.limit(1).select(F.lit(1).alias("_none"))
    rows = [
        F.struct(
            F.lit(d.name).alias("column_name"),
            F.lit(d.type_text).alias("declared_type"),
            F.lit(d.name in types).alias("present"),
            (F.col(d.name).cast("bigint") if d.name in types else F.lit(None).cast("bigint"))
            .alias("bad_values"),
        )
        for d in declared
    ]
    return agg.select(F.inline(F.array(*rows)))


def check_expected(cases: DataFrame, transform: Callable[[Column], Column],
                   input_col: str = "input", expected_col: str = "expected",
                   scenario_col: str = "scenario") -> DataFrame:
    """Table-driven test of a column expression: cases where the result differs from expected.

    Compared null-safely, so a null result against a non-null expectation is reported.
    """
    actual = transform(F.col(input_col))
    return (
        cases.withColumn("actual", actual)
        .where(~F.col("actual").eqNullSafe(F.col(expected_col)))
        .select(F.col(input_col).alias("input"), F.col(expected_col).alias("expected"),
                "actual", F.col(scenario_col).alias("scenario"))
    )
