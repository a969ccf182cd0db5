"""Parallel snapshot of an operational read-model table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_model_snapshot(spark: SparkSession, url: str, table: str, split_column: str,
                        lower: int, upper: int, partitions: int,
                        properties: dict[str, str] | None = None,
                        fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries on a numeric ``split_column``.

    Each task reads one range of ``split_column`` between ``lower`` and
    ``upper`` (rows outside fall into the first and last ranges, so none is
    lost), so the database is read by many executors at once rather than
    through one connection.
    """
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions,
                           properties={"fetchsize": str(fetch_size), **(properties or {})})


def split_bounds(spark: SparkSession, url: str, table: str, split_column: str,
                 properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest ``split_column`` value, read with one pushed-down aggregate query."""
    query = f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).select(
        F.col("lo").cast("long"), F.col("hi").cast("long")).first()
    return int(row[0]), int(row[1])
