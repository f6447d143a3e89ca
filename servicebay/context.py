"""Job context: the raw tables of one data folder plus shared derived frames.

A ``Tables`` object reads each raw table once (lazily) and memoises the
derived frames most jobs start from (current invoices, base invoices, line
items), so a composite job reuses one plan per input instead of rebuilding it.

``job`` turns a function of ``Tables`` into one that can also be called as
``fn(spark, data_dir, **params)``.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import functools
from collections.abc import Callable, Iterator
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from servicebay.sources.raw import read_raw
from servicebay.session import lake_root

# Natural "as of" day of reports over this data: the day after the last
# invoice day of the feed.
DEFAULT_AS_OF = dt.date(2025, 7, 1)


class Tables:
    """Raw tables of one data folder and memoised derived frames."""

    # Raw tables that belong to one branch, filtered when a context is scoped.
    BRANCH_TABLES = ("invoices", "stock_products")

    def __init__(self, spark: SparkSession, data_dir: str, *, lake: str | None = None,
                 branch_id: int | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._lake = lake
        self.branch_id = branch_id
        self._raw: dict[str, DataFrame] = {}
        self._derived: dict[Any, Any] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            df = read_raw(self.spark, self.data_dir, name)
            if self.branch_id is not None and name in self.BRANCH_TABLES:
                df = df.where(df["branch_id"] == self.branch_id)
            self._raw[name] = df
        return self._raw[name]

    @property
    def used(self) -> list[str]:
        """Names of the raw tables that jobs have read through this context."""
        return sorted(self._raw)

    def for_branch(self, branch_id: int) -> Tables:
        """The same folder seen by one branch: its invoices and stock only.

        The filter sits on the raw scan, so Spark pushes it into Parquet.
        """
        return Tables(self.spark, self.data_dir, lake=self._lake, branch_id=branch_id)

    @property
    def lake(self) -> str:
        return lake_root(self.spark, self._lake)

    def memo(self, key: Any, build: Callable[[], Any]) -> Any:
        """Build a derived frame (or fitted model) once per context."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    @contextlib.contextmanager
    def shared(self, dimensions: bool = True) -> Iterator[Tables]:
        """Keep the current invoices materialised while a job runs many actions.

        Jobs that write or count many outputs inside themselves use this so the
        feed is collapsed and joined to customers and vehicles once, not once
        per output; the cache is released when the job's own actions are done.
        Without ``dimensions`` only the collapsed feed is kept.
        """
        from servicebay.operators.invoices import CURRENT_COLUMNS, known_base
        kept = (self.described if dimensions else self.current).persist(StorageLevel.MEMORY_AND_DISK)
        if dimensions:
            self._derived |= {"current": kept.select(*CURRENT_COLUMNS), "base": known_base(kept)}
        try:
            yield self
        finally:
            kept.unpersist()
            for key in ("current", "base"):  # later jobs need no joins for the feed alone
                self._derived.pop(key, None)

    # Shortcuts for the raw tables.
    @property
    def branches(self) -> DataFrame:
        return self.raw("branches")

    @property
    def catalog(self) -> DataFrame:
        return self.raw("service_catalog")

    @property
    def stock(self) -> DataFrame:
        return self.raw("stock_products")

    @property
    def keywords(self) -> DataFrame:
        return self.raw("category_keywords")

    @property
    def intervals(self) -> DataFrame:
        return self.raw("service_intervals")

    @property
    def customers(self) -> DataFrame:
        return self.raw("shop_customers")

    @property
    def vehicles(self) -> DataFrame:
        return self.raw("vehicles")

    @property
    def feed(self) -> DataFrame:
        return self.raw("invoices")

    @property
    def landing(self) -> DataFrame:
        return self.raw("invoice_landing")

    # Derived frames shared by many jobs.
    @property
    def current(self) -> DataFrame:
        """Current invoices: latest version of every invoice in the feed."""
        from servicebay.operators.invoices import current_invoices
        return self.memo("current", lambda: current_invoices(self.feed))

    @property
    def described(self) -> DataFrame:
        """Current invoices, each with the rows of its customer and its vehicle."""
        from servicebay.operators.invoices import current_invoices, with_dimensions
        return self.memo("described", lambda: with_dimensions(current_invoices(self.feed), self.customers,
                                                              self.vehicles))

    @property
    def base(self) -> DataFrame:
        """Base rows of the analyses: dated, non-cancelled current invoices
        whose customer and vehicle exist."""
        from servicebay.operators.invoices import base_invoices
        return self.memo("base", lambda: base_invoices(self.current, self.customers,
                                                       self.vehicles))

    @property
    def facts(self) -> DataFrame:
        """Line-item facts (defaults applied) of the current invoices."""
        from servicebay.operators.line_items import line_item_facts
        return self.memo("facts", lambda: line_item_facts(self.current, self.catalog))

    @property
    def view_lines(self) -> DataFrame:
        """Line items per current invoice, raw tokens kept, no defaults."""
        from servicebay.operators.line_items import line_items_view
        return self.memo("view_lines", lambda: line_items_view(self.current, self.catalog))


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a job callable as ``fn(tables, **p)`` or ``fn(spark, data_dir, **p)``."""

    @functools.wraps(fn)
    def run(source: Tables | SparkSession, data_dir: str | None = None, /, **params):
        if isinstance(source, Tables):
            tables = source
        else:
            if data_dir is None:
                raise TypeError(f"{fn.__name__}: a data folder is required")
            tables = Tables(source, data_dir)
        return fn(tables, **params)

    return run
