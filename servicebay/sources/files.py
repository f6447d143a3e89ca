"""Loading raw datasets from files: format dispatch, renames and typing.

A ``DatasetSpec`` names a canonical dataset, candidate locations (the first
that exists wins), an optional explicit format (else taken from the file
extension), reader options and a map from source column names to canonical
ones.  Text sources are read with every column as string, then typed to the
declared schema with ``try_cast``; values that were present but did not parse
are counted per column in the same pass, never silently lost.
"""

from __future__ import annotations

import csv
import uuid
import warnings
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from operator import add
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from servicebay.sources.raw import DECLARED_SCHEMAS
from servicebay.sources.tables import replace_table

EXTENSION_FORMATS = {".csv": ("csv", {}), ".tsv": ("csv", {"sep": "\t"}),
                     ".txt": ("csv", {}), ".parquet": ("parquet", {}), ".json": ("json", {}),
                     ".orc": ("orc", {})}
#: Quotes are doubled inside values, which may hold line breaks.  A file is then
#: read by one task: deliver large tables in many files, or set multiLine to false.
#: With a null mark that no text has, an absent value is null and "" is an empty text.
QUOTED_TEXT = {"quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\0"}


@dataclass
class DatasetSpec:
    dataset: str
    locations: list[str]
    fmt: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    rename: dict[str, str] = field(default_factory=dict)
    parsers: dict[str, Callable[[Column], Column]] = field(default_factory=dict)


def format_of(spec: DatasetSpec, location: str) -> tuple[str, dict[str, str]]:
    """Explicit format first, then the extension, else Parquet."""
    if spec.fmt:
        return spec.fmt, {}
    lower = location.lower().rstrip("/")
    for ext, found in EXTENSION_FORMATS.items():
        if lower.endswith(ext):
            return found
    return "parquet", {}


def _csv_header(spark: SparkSession, location: str, sep: str, encoding: str) -> list[str]:
    """Column names exactly as the header line writes them (repeats kept)."""
    first = spark.read.option("encoding", encoding).text(location).first()
    line = (first[0] if first else "").lstrip("\ufeff")
    return next(csv.reader([line], delimiter=sep)) if line else []


def _read(spark: SparkSession, spec: DatasetSpec, location: str) -> DataFrame:
    fmt, implied = format_of(spec, location)
    options = {**implied, **spec.options}
    reader = spark.read.format(fmt)
    if fmt == "csv":
        encoding = options.pop("encoding", "UTF-8")
        df = (reader.option("header", "true").option("inferSchema", "false")
              .option("encoding", encoding).options(**{**QUOTED_TEXT, **options}).load(location))
        header = _csv_header(spark, location, options.get("sep", ","), encoding)
        # Spark renames repeated header names; restore them so the first wins.
        return df.toDF(*header) if len(header) == len(df.columns) else df
    return reader.options(**options).load(location)


def unique_columns(df: DataFrame) -> DataFrame:
    """Keep the first of repeated column names (positional rename, then select)."""
    seen: set[str] = set()
    keep, names = [], []
    for i, name in enumerate(df.columns):
        names.append(f"_c{i}")
        if name not in seen:
            seen.add(name)
            keep.append((f"_c{i}", name))
    return df.toDF(*names).select(*[F.col(p).alias(n) for p, n in keep])


class Loaded(NamedTuple):
    """A dataset as read from its file: columns still as found, and how to type them."""

    rows: DataFrame
    typed: dict[str, Column]
    lost: dict[str, Column]
    missing: list[str]

    def typed_rows(self) -> DataFrame:
        return self.rows.select(*[c.alias(name) for name, c in self.typed.items()])


def _parsed(raw: Column, kind: str, declared: T.DataType) -> Column:
    """A value in its declared type; blank texts of other types than text are null."""
    if kind != "string" or isinstance(declared, T.StringType):
        return raw.try_cast(declared)
    return F.when(F.trim(raw) != "", F.trim(raw).try_cast(declared))


def first_existing(spark: SparkSession, spec: DatasetSpec) -> DataFrame:
    """Read the first location that exists; FileNotFoundError if none does."""
    for location in spec.locations:
        try:
            return _read(spark, spec, location)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    raise FileNotFoundError(f"{spec.dataset}: none of {', '.join(spec.locations)}")


def open_dataset(spark: SparkSession, spec: DatasetSpec) -> Loaded:
    """Read one dataset and say how its columns are named and typed.

    Values that were present but don't parse become null; ``lost`` counts them
    by column.  ``spec.parsers`` overrides the parsing of single columns.
    """
    df = unique_columns(first_existing(spark, spec))
    df = df.select(*[F.col(f"`{c}`").alias(spec.rename.get(c, c)) for c in df.columns])
    kinds, typed, lost, missing = dict(df.dtypes), {}, {}, []
    for f in DECLARED_SCHEMAS[spec.dataset].fields:
        if f.name not in kinds:
            missing.append(f.name)
            typed[f.name] = F.lit(None).cast(f.dataType)
            continue
        raw = F.col(f"`{f.name}`")
        parse = spec.parsers.get(f.name)
        typed[f.name] = parse(F.trim(raw.cast("string"))) if parse else _parsed(raw, kinds[f.name], f.dataType)
        lost[f.name] = F.count_if((F.trim(raw.cast("string")) != "") & typed[f.name].isNull())
    return Loaded(df, typed, lost, missing)


def load_dataset(spark: SparkSession, spec: DatasetSpec) -> tuple[DataFrame, list[tuple[str, str]], DataFrame]:
    """Read, rename and type one dataset.

    Returns the typed DataFrame (declared columns, in declared order), the
    (level, message) problems found from the schema alone, and a one-row-per-
    column DataFrame of values lost to parsing (computed lazily by Spark).
    """
    found = open_dataset(spark, spec)
    problems = [("warning", f"{spec.dataset}: missing column {name}") for name in found.missing]
    lost_type = "column_name string, lost bigint"
    if not found.lost:
        return found.typed_rows(), problems, spark.createDataFrame([], lost_type)
    counts = F.array(*[F.struct(F.lit(name), n).cast(f"struct<{lost_type}>") for name, n in found.lost.items()])
    return found.typed_rows(), problems, found.rows.agg(counts.alias("lost")).select(F.inline("lost"))


def load_files(spark: SparkSession, specs: list[DatasetSpec], layer: str) -> DataFrame:
    """Load a delivery of files as raw tables below ``layer``; one row per dataset.

    ``state`` is 'loaded', 'missing' (no file) or 'failed' (unreadable), and
    ``lost_values`` counts present values that parsing turned into null.  Each
    loaded dataset replaces its table; the table of a missing or failed one
    stays as it was.  Warnings and errors are kept in the table ``load_problems``.
    """
    states, problems = [], []
    for spec in specs:
        try:
            found = open_dataset(spark, spec)
            problems += [(spec.dataset, "warning", f"missing column {name}") for name in found.missing]
            # Counted in the pass that writes, from the columns as found.
            lost = reduce(add, found.lost.values(), F.lit(0)).cast("long")
            seen = Observation(f"lost_{uuid.uuid4().hex}")
            counted = found._replace(rows=found.rows.observe(seen, lost.alias("lost")))
            written = replace_table(counted.typed_rows(), layer, spec.dataset)
            states.append((spec.dataset, "loaded", written["rows"], (seen.get["lost"] or 0) if written["rows"] else 0))
        except FileNotFoundError as error:
            states.append((spec.dataset, "missing", 0, 0))
            problems.append((spec.dataset, "warning", str(error)))
        except (PySparkException, Py4JJavaError) as error:  # one bad file must not stop the others
            states.append((spec.dataset, "failed", 0, 0))
            problems.append((spec.dataset, "error", str(getattr(error, "java_exception", error))))
    for dataset, level, message in problems:
        warnings.warn(f"{dataset}: {level}: {message.splitlines()[0]}", stacklevel=2)
    replace_table(spark.createDataFrame(problems, "dataset string, level string, message string"), layer, "load_problems")
    return spark.createDataFrame(states, "dataset string, state string, row_count long, lost_values long")
