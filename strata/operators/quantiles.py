"""Equal-count buckets (``ntile``) over a whole table or a few groups of it, exact and approximate.

Spark's ``ntile(n).over(Window.orderBy(...))`` has no partition key, so it moves every row into one
task and sorts it there. ``exact_tiles`` gives the same buckets without sorting the table. Only the
rows at the ends of the buckets matter: each is found by its metric first, then by its key, then by
what tells rows of one key apart. Approximate percentiles bracket the value, exact counts of what
lies below and inside the bracket fix it. Every row then finds its bucket by comparing itself with
those few rows.

``approx_tiles`` instead takes split points from ``percentile_approx`` in one aggregation and
buckets each row by comparison, for inputs where a few rows near a boundary may move by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import checkpoint_root

ROW_ID = "_strata_row_id"
ACCURACY = 10_000  # a bracket holds a few of so many parts of the rows


@dataclass(frozen=True)
class TileSpec:
    """One bucket column: its name, the metric that ranks rows, and whether to flip it.

    Rows are ranked in ascending order, nulls last. With ``flip`` the bucket is ``n + 1 - tile``.
    """

    name: str
    metric: str
    flip: bool = False


def tile_ends(total: int, n: int) -> list[int]:
    """The last position of each bucket but the last, by the ``ntile`` rule."""
    q, m = divmod(total, n)
    return [k * q + min(k, m) for k in range(1, n)]


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique row id and materialize, so the id survives recomputation and lost tasks."""
    checkpoint_root(df.sparkSession)
    return df.withColumn(ROW_ID, F.monotonically_increasing_id()).checkpoint(eager=True)


@dataclass
class End:
    """The last row of a bucket, as far as it is known.

    ``among`` is the SQL condition of the rows that it is still one of, ``rows`` their number and
    ``rank`` its place among them. ``found`` holds the values known so far as SQL, NULL included.
    """

    among: str
    rows: int
    rank: int
    found: list[str]


def _literal(value: object, kind: T.DataType) -> str:
    if value is None:
        return "NULL"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"CAST('{text}' AS {kind.simpleString()})"


def _brackets(rows: DataFrame, ends: list[tuple[End, str]]) -> list[list]:
    """For each end and column, two values that its value most likely lies between."""
    asked: dict[tuple[str, str], list[End]] = {}
    for end, column in ends:  # ends among the same rows share one summary of them
        asked.setdefault((end.among, column), []).append(end)
    margin, sketches = 2 / ACCURACY, []
    for (among, column), same in asked.items():
        shares = ", ".join(f"{min(max(end.rank / end.rows + side, 0), 1):.12f}D"
                           for end in same for side in (-margin, margin))
        sketches.append(
            f"percentile_approx(IF({among}, `{column}`, NULL), array({shares}), {ACCURACY})")
    found = {}
    for same, values in zip(asked.values(), rows.selectExpr(*sketches).first()):
        for k, end in enumerate(same):
            found[id(end)] = values[2 * k:2 * k + 2]
    return [found[id(end)] for end, _ in ends]


def _at_ends(rows: DataFrame, ends: list[tuple[int, str]], *columns: str) -> DataFrame:
    """The rows that each end may be one of, with the end's number, by (number, condition)."""
    numbers = ", ".join(f"IF({among}, {k}, NULL)" for k, among in ends)
    return rows.selectExpr(f"explode(array_compact(array({numbers}))) AS end", *columns)


def _narrow(rows: DataFrame, ends: list[tuple[End, str]]) -> None:
    """Find the value of each end in its column, and keep only the rows that share it."""
    schema = rows.schema
    counted = rows.selectExpr(*(
        f"count_if({end.among} AND `{column}` IS NOT NULL)" for end, column in ends)).first()
    open_ = []
    for (end, column), filled in zip(ends, counted):
        if end.rank > filled:
            end.among, end.rows = f"{end.among} AND `{column}` IS NULL", end.rows - filled
            end.rank -= filled
            end.found.append("NULL")
        else:
            end.rows = filled
            open_.append((end, column))
    bounds = _brackets(rows, open_) if open_ else []
    while open_:
        below_of, inside = [], {}
        for k, ((end, column), pair) in enumerate(zip(open_, bounds)):
            low, high = (_literal(value, schema[column].dataType) for value in pair)
            near = f"`{column}` IS NOT NULL" if low == "NULL" else f"`{column}` BETWEEN {low} AND {high}"
            below_of.append(f"count_if({end.among} AND `{column}` < {low})")
            inside.setdefault(column, []).append((k, f"{end.among} AND {near}"))
        below = rows.selectExpr(*below_of).first()
        wanted = ", ".join(f"{end.rank - less}L" for (end, _), less in zip(open_, below))
        places = [_at_ends(rows, here, f"`{column}` AS value").groupBy("end", "value").agg(
            F.count(F.lit(1)).alias("n")).selectExpr(
            "*", "sum(n) OVER (PARTITION BY end ORDER BY value) AS upto",
            f"element_at(array({wanted}), end + 1) AS wanted").where(
            "upto >= wanted AND upto - n < wanted").selectExpr(
            "end", "CAST(value AS string)", "n", "upto") for column, here in inside.items()]
        hits = {row["end"]: row for row in reduce(DataFrame.union, places).collect()}
        for k, row in hits.items():
            end, column = open_[k]
            end.found.append(_literal(row["value"], schema[column].dataType))
            end.among = f"{end.among} AND `{column}` <=> {end.found[-1]}"
            end.rank -= below[k] + row["upto"] - row["n"]
            end.rows = row["n"]
        # Percentiles go through floating point. Where one missed, the search is not bracketed.
        open_ = [end for k, end in enumerate(open_) if k not in hits]
        bounds = [[None, None]] * len(open_)


def _last_rows(rows: DataFrame, ends: list[End], ties: Sequence[str]) -> None:
    """Find each end among the rows of one metric and key, by the columns ``ties``."""
    order = ", ".join(f"`{name}` ASC NULLS LAST" for name in ties)
    wanted = ", ".join(str(end.rank) for end in ends)
    found = _at_ends(rows, [(k, end.among) for k, end in enumerate(ends)], *ties).selectExpr(
        "*", f"row_number() OVER (PARTITION BY end ORDER BY {order}) AS place").where(
        f"place = element_at(array({wanted}), end + 1)")
    for row in found.collect():
        ends[row["end"]].found += [_literal(row[name], rows.schema[name].dataType) for name in ties]


def _after(names: Sequence[str], values: Sequence[str]) -> str:
    """The condition that a row comes after the one with these values, nulls last."""
    later, same = [], "true"
    for name, value in zip(names, values, strict=True):
        if value != "NULL":
            later.append(f"{same} AND coalesce(`{name}` > {value}, true)")
        same = f"{same} AND `{name}` <=> {value}"
    return " OR ".join(later) or "false"


def exact_tiles(df: DataFrame, specs: Sequence[TileSpec], key: str, n: int = 5,
                ties: Sequence[str] = (), group: str | None = None) -> DataFrame:
    """Add one exact ``ntile(n)`` column per spec.

    Rows are ranked by a spec's metric, then by ``key``, a number, then by ``ties``. These must tell
    all rows apart. ``group`` names a column whose values are bucketed apart from one another; there
    may be a few dozen of them, as each adds its bucket ends to the plan. ``df`` is read several
    times, so it should be stored.
    """
    of = F.lit(None).cast("int") if group is None else F.col(group)
    totals = df.groupBy(of.alias("of")).agg(F.count(F.lit(1)).alias("rows")).collect()
    groups = [("true" if group is None else f"`{group}` <=> {_literal(of, df.schema[group].dataType)}",
               rows) for of, rows in totals]
    ends = {(among, spec.name): [End(among, rows, rank, []) for rank in tile_ends(rows, n)]
            for among, rows in groups for spec in specs}
    metric = {spec.name: spec.metric for spec in specs}
    every = [(end, metric[name]) for (_, name), some in ends.items() for end in some]
    if every:
        _narrow(df, every)
        _narrow(df, [(end, key) for end, _ in every])
        if ties:
            _last_rows(df, [end for end, _ in every], ties)
    tiles = {}
    for spec in specs:
        cases = []
        for among, _ in groups:
            before = " + ".join(f"int({_after([spec.metric, key, *ties], end.found)})"
                                for end in ends[among, spec.name])
            cases.append(f"WHEN {among} THEN {f'{n} - ' if spec.flip else '1 + '}({before})")
        tiles[spec.name] = F.expr(f"CASE {' '.join(cases)} END" if cases else "int(NULL)")
    return df.withColumns(tiles)


@dataclass(frozen=True)
class ApproxTileSpec:
    """A bucket column from approximate split points of one numeric column (nulls last)."""

    name: str
    column: str
    flip: bool = False


def approx_tiles(df: DataFrame, specs: Sequence[ApproxTileSpec], n: int = 5,
                 accuracy: int = 100_000) -> DataFrame:
    """Buckets from ``percentile_approx`` split points: one aggregation, then a map.

    For each column the split points sit at the boundary positions of the exact buckets
    (the first ``N mod n`` buckets one row larger), measured among the non-null values, so a
    row can only land one bucket off when it lies within the estimate's rank error of a
    boundary or shares its value with rows across it. Equal values always share a bucket and
    larger values never get a smaller bucket. Null values sort last, as in ``exact_tiles``:
    they take the bucket of the first null position.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for spec in specs:
        aggs.append(F.count(spec.column).alias(f"_nn_{spec.name}"))
    stats = df.agg(*aggs).first()
    total = int(stats["_n"])
    if total == 0:
        return df.withColumns({s.name: F.lit(None).cast("int") for s in specs})
    bounds = tile_ends(total, n)
    splits: dict[str, list] = {}
    quantile_aggs = []
    fractions: dict[str, list[float]] = {}
    for spec in specs:
        non_null = int(stats[f"_nn_{spec.name}"])
        inside = [b for b in bounds if b <= non_null]
        fractions[spec.name] = [b / non_null for b in inside] if non_null else []
        if fractions[spec.name]:
            quantile_aggs.append(
                F.percentile_approx(spec.column, fractions[spec.name], accuracy).alias(spec.name)
            )
    if quantile_aggs:
        row = df.agg(*quantile_aggs).first()
        for spec in specs:
            if fractions[spec.name]:
                splits[spec.name] = list(row[spec.name])
    out = df
    for spec in specs:
        points = splits.get(spec.name, [])
        non_null = int(stats[f"_nn_{spec.name}"])
        value = F.col(spec.column)
        tile = F.lit(1)
        for point in points:
            tile = tile + F.when(value > F.lit(point), 1).otherwise(0)
        null_tile = F.lit(1 + sum(end <= non_null for end in bounds))
        tile = F.when(value.isNull(), null_tile).otherwise(tile).cast("int")
        if spec.flip:
            tile = (F.lit(n + 1) - tile).cast("int")
        out = out.withColumn(spec.name, tile)
    return out
