"""Raw archive of request-audit messages and batch writes of bounded file size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tessera.sources.schemas import schema

UNKNOWN_DATE = "__unknown__"


def archive_date() -> F.Column:
    """UTC date of the message timestamp as yyyy-MM-dd, or ``__unknown__`` without one."""
    ts = F.col("timestamp")
    day = F.date_format(F.date_from_unix_date(F.floor(ts / F.lit(86400000)).cast("int")), "yyyy-MM-dd")
    return F.when(ts.isNull(), F.lit(UNKNOWN_DATE)).otherwise(day)


def write_audit_archive(messages: DataFrame, path: str) -> None:
    """Write every message, repeats and invalid ones included, as gzip JSON lines by day.

    AQE's rebalance splits a heavy day over several files instead of one task.
    """
    (messages.withColumn("archive_date", archive_date())
     .hint("rebalance", "archive_date")
     .write.mode("append").partitionBy("archive_date")
     .option("compression", "gzip").json(path))


def read_audit_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive read back with the declared message schema plus ``archive_date``."""
    declared = schema("request_audit").add(StructField("archive_date", StringType()))
    return spark.read.schema(declared).json(path)


def bulk_write(rows: DataFrame, path: str, partition: str, max_rows_per_file: int = 500_000) -> None:
    """Write a batch partitioned by ``partition`` in files of at most ``max_rows_per_file`` rows.

    Only the partitions the batch holds are replaced (dynamic overwrite), so
    writing the same batch twice leaves one copy.  Rebalancing on the
    partition column lets AQE cut a heavy day into several tasks of advisory
    size rather than one task per day.
    """
    (rows.hint("rebalance", partition)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_rows_per_file)
     .partitionBy(partition).parquet(path))
