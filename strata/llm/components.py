"""Connected components of link tables too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b): the smallest node that links lead to.

    Each round every node takes the least root among its neighbours, then its root's root, so the
    distance covered about doubles. Nodes with very many links only pass through sums and minima.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.col("a")).alias("root")), "roots")
    changed = 1
    while changed:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy(
            F.col("a").alias("near")).agg(F.min("root").alias("least"))
        nearer = roots.join(near, F.col("node") == F.col("near")).select(
            "node", F.col("root").alias("old"), F.least("root", "least").alias("root"))
        jump = roots.select(F.col("node").alias("at"), F.col("root").alias("beyond"))
        new = stored(nearer.join(jump, F.col("root") == F.col("at")).select(
            "node", "old", F.least("root", "beyond").alias("root")), "roots")
        changed = new.where(F.col("root") != F.col("old")).limit(1).count()
        roots = new.select("node", "root")
    return roots
