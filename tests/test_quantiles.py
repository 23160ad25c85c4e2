import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.quantiles import (
    ROW_ID,
    ApproxTileSpec,
    TileSpec,
    approx_tiles,
    exact_tiles,
    tile_ends,
    with_row_id,
)

SPECS = [TileSpec("tv", "v"), TileSpec("tw", "w", flip=True)]


def ntile_rule(total, n=5):
    """Bucket of each 1-based position under the ntile rule."""
    q, m = divmod(total, n)
    out = []
    for k in range(n):
        out += [k + 1] * (q + 1 if k < m else q)
    return out


def window_tiles(df, specs, ties, group=None, n=5):
    """Spark's own ntile, which sorts a whole group in one task."""
    for spec in specs:
        order = [F.col(name).asc_nulls_last() for name in (spec.metric, "k", *ties)]
        over = Window.partitionBy(group).orderBy(*order) if group else Window.orderBy(*order)
        tile = F.ntile(n).over(over)
        df = df.withColumn(spec.name, F.lit(n + 1) - tile if spec.flip else tile)
    return df


def test_tile_ends_match_ntile_rule():
    for total in range(1, 61):
        ends = tile_ends(total, 5)
        assert [1 + sum(end < at for end in ends) for at in range(1, total + 1)] == ntile_rule(total)


@pytest.mark.parametrize("total", [0, 1, 3, 7, 101, 997])
def test_exact_tiles_equal_window_ntile(spark, total):
    rnd = random.Random(total)
    rows = []
    for i in range(total):
        k = rnd.randint(0, total // 2 + 1)  # repeated keys
        v = rnd.choice([None, 1, 2, 2, 3, rnd.randint(0, 9)])  # heavy ties and nulls
        rows.append((k, v, Decimal(rnd.randint(0, 3)), rnd.choice([None, "a", "b"])))
    df = with_row_id(spark.createDataFrame(rows, "k bigint, v int, w decimal(22,2), t string"))
    ties = ["t", ROW_ID]
    found = exact_tiles(df, SPECS, "k", ties=ties).orderBy(ROW_ID).collect()
    assert found == window_tiles(df, SPECS, ties).orderBy(ROW_ID).collect()


def test_groups_have_tiles_of_their_own(spark):
    rnd = random.Random(5)
    rows = [(k, rnd.choice([None, 1.0, 2.0, rnd.random()]), rnd.randint(0, 3), group)
            for group, size in (("a", 60), ("b", 3), (None, 17)) for k in range(size)]
    df = spark.createDataFrame(rows, "k bigint, v double, w int, g string")
    found = exact_tiles(df, SPECS, "k", group="g").orderBy("g", "k").collect()
    assert found == window_tiles(df, SPECS, [], "g").orderBy("g", "k").collect()


def test_seven_equal_rows(spark):
    df = spark.createDataFrame([(k, 1) for k in range(1, 8)], "k bigint, v int")
    specs = [TileSpec("f", "v"), TileSpec("r", "v", flip=True)]
    got = sorted((r["k"], r["f"], r["r"]) for r in exact_tiles(df, specs, "k").collect())
    assert [g[1] for g in got] == [1, 1, 2, 2, 3, 4, 5]
    assert [g[2] for g in got] == [5, 5, 4, 4, 3, 2, 1]


def test_plan_neither_sorts_nor_moves_the_table(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    out = exact_tiles(df, [TileSpec("t", "v")], "k")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Window", "Sort", "Exchange"))


def test_approx_tiles_are_close_and_monotone(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 1000) if i % 50 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "k bigint, v int")
    exact = {r["k"]: r["t"] for r in exact_tiles(
        df, [TileSpec("t", "v")], "k").collect()}
    approx = approx_tiles(df, [ApproxTileSpec("t", "v")]).collect()
    for r in approx:
        assert 1 <= r["t"] <= 5
        assert abs(r["t"] - exact[r["k"]]) <= 1
    by_value = sorted((r["v"], r["t"]) for r in approx if r["v"] is not None)
    assert all(a[1] <= b[1] for a, b in zip(by_value, by_value[1:]))
