"""The eleven data models of the build and where each is published.

Bronze models are views over the raw feeds, silver models views over bronze, and the three
gold marts tables. A model is published as ``<database>_<schema>.<name>`` in the catalog
(Spark's session catalog holds one namespace level): the database is the layer and the schema
the subject area, so ``GOLD`` / ``customers`` becomes ``gold_customers``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.plans import marts
from strata.plans.layers import Layers
from strata.session import checkpoint_root


@dataclass(frozen=True)
class ModelInfo:
    name: str
    layer: str
    database: str
    schema: str
    materialization: str
    inputs: tuple[str, ...]

    @property
    def namespace(self) -> str:
        return f"{self.database}_{self.schema}".lower()

    @property
    def qualified_name(self) -> str:
        return f"{self.namespace}.{self.name}"


def _info(name: str, schema: str, inputs: tuple[str, ...]) -> ModelInfo:
    layer = name.split("_", 1)[0]
    materialization = "table" if layer == "gold" else "view"
    return ModelInfo(name, layer, layer.upper(), schema, materialization, inputs)


# The build's models in dependency order, with their routed schema and direct inputs.
MODELS: dict[str, ModelInfo] = {
    m.name: m
    for m in [
        _info("bronze_customers", "customers", ("raw_customer",)),
        _info("bronze_orders", "orders", ("raw_orders",)),
        _info("bronze_lineitems", "items", ("raw_lineitem",)),
        _info("bronze_parts", "items", ("raw_part",)),
        _info("silver_customers", "customers", ("bronze_customers",)),
        _info("silver_orders", "orders", ("bronze_orders",)),
        _info("silver_lineitems", "items", ("bronze_lineitems",)),
        _info("silver_parts", "items", ("bronze_parts",)),
        _info("gold_customer_order_summary", "customers", ("silver_customers", "silver_orders")),
        _info("gold_product_performance", "items", ("silver_parts", "silver_lineitems")),
        _info("gold_customer_value_behaviour", "customers",
              ("silver_customers", "silver_orders", "silver_lineitems", "silver_parts")),
    ]
}

LAYERS = ("bronze", "silver", "gold")


def layer_models(layer: str) -> list[str]:
    return [m.name for m in MODELS.values() if m.layer == layer]


def downstream(changed: set[str]) -> list[str]:
    """Models that are changed or depend (directly or not) on a changed model or feed."""
    selected: set[str] = set()
    for m in MODELS.values():  # dependency order: inputs come first
        if m.name in changed or any(i in changed or i in selected for i in m.inputs):
            selected.add(m.name)
    return [m for m in MODELS if m in selected]


def build_gold(name: str, model: Callable[[str], DataFrame],
               as_of: dt.date | str | None = marts.DEFAULT_AS_OF) -> DataFrame:
    """Compute one gold mart from the silver models returned by ``model``."""
    if name == "gold_customer_order_summary":
        return marts.customer_order_summary(model("silver_customers"), model("silver_orders"))
    if name == "gold_product_performance":
        return marts.product_performance(model("silver_parts"), model("silver_lineitems"))
    if name == "gold_customer_value_behaviour":
        return marts.customer_value_behaviour(
            model("silver_customers"), model("silver_orders"), model("silver_lineitems"),
            model("silver_parts"), as_of)
    raise KeyError(f"not a gold model: {name}")


class ModelSet:
    """All eleven models computed from one source folder, each built at most once.

    Bronze and silver stay lazy views; gold marts are materialized in the checkpoint folder
    the first time they are needed, so several checks read one stored copy instead of
    recomputing the joins.
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 as_of: dt.date | str | None = marts.DEFAULT_AS_OF):
        self.spark = spark
        self.layers = Layers(spark, source_dir)
        self.as_of = as_of
        self._gold: dict[str, DataFrame] = {}

    def __call__(self, name: str) -> DataFrame:
        if MODELS[name].layer != "gold":
            return self.layers[name]
        if name not in self._gold:
            self.materialize([name])
        return self._gold[name]

    def materialize(self, names: Iterable[str]) -> None:
        """Build and store the named gold marts, concurrently.

        The marts depend only on silver views, so their jobs are independent: submitting them
        from parallel threads lets Spark overlap their stages instead of idling between them.
        """
        todo = [n for n in dict.fromkeys(names) if MODELS[n].layer == "gold" and n not in self._gold]
        if not todo:
            return
        checkpoint_root(self.spark)

        def build(name: str) -> DataFrame:
            return build_gold(name, self, self.as_of).checkpoint(eager=True)

        with ThreadPoolExecutor(max_workers=len(todo)) as pool:
            for name, df in zip(todo, pool.map(build, todo)):
                self._gold[name] = df
