"""Catalog of the raw, core and analytics layers: what there is, and reading it by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from servicebay.context import Tables, job
from servicebay.plans.marts import mart_views
from servicebay.plans.publish import core_tables
from servicebay.sources.raw import RAW_TABLES


def layers(t: Tables) -> dict[str, dict[str, Callable[[], DataFrame]]]:
    """The objects of each layer by name, built when called."""
    return {
        "datasets": {name: lambda name=name: t.raw(name) for name in RAW_TABLES},
        "core": {name: lambda df=df: df for name, df in core_tables(t).items()},
        "analytics": {name: lambda build=build: build(t) for name, build in mart_views().items()},
    }


def read_object(t: Tables, layer: str, name: str) -> DataFrame:
    """The rows of a table or view; an unknown layer or name raises LookupError."""
    found = layers(t).get(layer, {}).get(name)
    if found is None:
        raise LookupError(f"no object {name} in layer {layer}")
    return found()


@job
def data_dictionary(t: Tables) -> DataFrame:
    """One row per column of every object, from the schemas alone: no table is scanned.

    Each object also becomes a temporary view ``<layer>_<name>`` for SQL.
    """
    rows = []
    for layer, objects in layers(t).items():
        kind = "view" if layer == "analytics" else "table"
        for name, build in objects.items():
            df = build()
            df.createOrReplaceTempView(f"{layer}_{name}")
            rows += [(layer, name, kind, i, field.name, field.dataType.simpleString())
                     for i, field in enumerate(df.schema.fields, 1)]
    return t.spark.createDataFrame(rows, "layer string, object_name string, object_type string, position int, "
                                         "column_name string, data_type string")
