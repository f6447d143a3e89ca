"""Refresh of stored marts: only those whose input tables changed are rebuilt."""

from __future__ import annotations

import contextlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicebay.context import Tables
from servicebay.sources.tables import read_table, replace_table

STATES = "mart_inputs"


def input_state(df: DataFrame) -> str:
    """What a raw table holds now: a sum over its files with rows.

    Only file names, sizes and times are read.  An added file without rows
    doesn't count as a change.
    """
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    number = F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)")
    row = files.agg(F.count(F.lit(1)).alias("files"), F.sum(number).alias("sum")).first()
    return f"{row['files']}:{row['sum'] or 0}"


def refresh_marts(t: Tables, marts: dict[str, Callable[[Tables], DataFrame]], layer: str) -> DataFrame:
    """Rebuild each mart that is new or reads a changed table; one row per mart: mart, rebuilt, row_count.

    Which raw tables a mart reads is taken from its plan.  The state of these
    tables is stored per mart after its rows, so a refresh that breaks off is
    made up for by the next one.
    """
    inputs = {}
    for name, build in marts.items():
        alone = Tables(t.spark, t.data_dir)
        build(alone)
        inputs[name] = alone.used
    states = {table: input_state(t.raw(table)) for table in sorted(set().union(*inputs.values()))}
    wanted = {name: {table: states[table] for table in used} for name, used in inputs.items()}
    stored = {}
    for name in marts:
        with contextlib.suppress(LookupError):
            stored[name] = read_table(t.spark, f"{layer}/{STATES}", name).first()
    stale = [name for name in marts if name not in stored or stored[name]["inputs"] != wanted[name]]
    shared = t.shared() if any("invoices" in inputs[name] for name in stale) else contextlib.nullcontext()
    rows = {name: stored[name]["row_count"] for name in marts if name not in stale}
    with shared:
        for name in stale:
            rows[name] = replace_table(marts[name](t), layer, name)["rows"]
            state = t.spark.createDataFrame([(wanted[name], rows[name])], "inputs map<string,string>, row_count long")
            replace_table(state, f"{layer}/{STATES}", name)
    return t.spark.createDataFrame([(name, name in stale, rows[name]) for name in marts],
                                   "mart string, rebuilt boolean, row_count long")
