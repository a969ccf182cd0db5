"""Typed table scans."""

from __future__ import annotations

import os
import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tessera.sources.schemas import schema


# Footers that the driver has read at the same time.
FOOTER_THREADS = 16


class SchemaMismatch(ValueError):
    """Stored files disagree with the declared schema."""


def table_path(root: str, name: str) -> str:
    """Location of a table under a warehouse folder (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def _strip_nullability(t: DataType) -> DataType:
    if isinstance(t, StructType):
        return StructType([type(f)(f.name, _strip_nullability(f.dataType), True) for f in t.fields])
    if isinstance(t, ArrayType):
        return ArrayType(_strip_nullability(t.elementType), True)
    if isinstance(t, MapType):
        return MapType(_strip_nullability(t.keyType), _strip_nullability(t.valueType), True)
    return t


def schema_differences(found: StructType, declared: StructType) -> list[str]:
    """Human-readable differences in column names, order and types (nullability ignored)."""
    diffs = []
    fnames, dnames = found.fieldNames(), declared.fieldNames()
    if fnames != dnames:
        missing = [n for n in dnames if n not in fnames]
        extra = [n for n in fnames if n not in dnames]
        if missing:
            diffs.append(f"missing columns {missing}")
        if extra:
            diffs.append(f"undeclared columns {extra}")
        if not missing and not extra:
            diffs.append(f"column order {fnames} differs from {dnames}")
    fmap = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name in fmap:
            a, b = _strip_nullability(fmap[f.name]), _strip_nullability(f.dataType)
            if a != b:
                diffs.append(f"column {f.name}: stored {a.simpleString()}, declared {b.simpleString()}")
    return diffs


def _one_file_per_write(files: list[str]) -> list[str]:
    """A file of each write: Spark names all files of a write ``part-<task>-<write>``."""
    found = {}
    for file in files:
        name = os.path.basename(file)
        found.setdefault(re.sub(r"^part-\d+-([0-9a-f-]{36}).*", r"\1", name) if name.startswith("part-")
                         else file, file)
    return list(found.values())


def typed_scan(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read Parquet files with a declared schema, failing on any disagreement.

    The stored schema is merged from the footers of all files, which Spark reads
    in a distributed job (no data is read).  An extra column or another type in
    any file raises ``SchemaMismatch`` instead of being dropped or coerced.  The
    merged schema can't show a column that only some files lack, so a table of
    several writes has the footer of one file of each write compared as well.
    """
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatch(f"{path}: files differ in the type of a column") from error
    diffs = schema_differences(merged.schema, declared)
    if diffs:
        raise SchemaMismatch(f"{path}: " + "; ".join(diffs))
    files = [unquote(f) for f in _one_file_per_write(merged.inputFiles())]
    if len(files) > 1:
        with ThreadPoolExecutor(FOOTER_THREADS) as pool:
            own = pool.map(lambda f: spark.read.option("basePath", path).parquet(f).schema, files)
            for file, found in zip(files, own):
                diffs = schema_differences(found, declared)
                if diffs:
                    raise SchemaMismatch(f"{file}: " + "; ".join(diffs))
    return spark.read.schema(declared).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table of the warehouse with its declared schema."""
    return typed_scan(spark, table_path(root, name), schema(name))


class Tables:
    """Lazy accessor for the stored tables under one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
