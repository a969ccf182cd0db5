"""Stored tables cut into buckets by a hash of their key.

A change rewrites only the buckets that it touches; the files of the others stay as they
are.  Spark does this itself: the bucket is the partition column, and a dynamic overwrite
replaces the partitions that the written rows have.  It puts the new files in place when
all tasks are done.  A merge that stops before that point leaves the table as it was, and
one that stops while files are being put in place is completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: Buckets of a table.  All writes to a table must agree on it.
BUCKETS = 32
BUCKET = "bucket"
# False in the row that keeps a bucket without any other rows in place.
HELD = "is_row"


def with_bucket(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int"))


def buckets_of(rows: DataFrame, key: str) -> list[int]:
    """The buckets that the keys of ``rows`` fall into, at most ``BUCKETS`` numbers."""
    return sorted(r[0] for r in with_bucket(rows.select(key), key).select(BUCKET).distinct().collect())


def read_buckets(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame | None:
    """The rows of a stored table, or of some of its buckets; None if nothing is stored."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        return None
    if only is not None:
        stored = stored.where(F.col(BUCKET).isin(only))
    return stored.where(HELD).drop(BUCKET, HELD)


def replace_buckets(rows: DataFrame, path: str, key: str, touched: list[int]) -> None:
    """Make ``rows`` the whole content of the ``touched`` buckets, in which all their keys lie.

    ``rows`` may read the buckets that it replaces.
    """
    spark = rows.sparkSession
    markers = spark.createDataFrame([(b, False) for b in touched], f"{BUCKET} int, {HELD} boolean")
    (with_bucket(rows, key).withColumn(HELD, F.lit(True)).unionByName(markers, allowMissingColumns=True)
     .hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))
