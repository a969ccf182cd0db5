"""Token records loaded one delivery day at a time, with a ledger of the days.

A record may be delivered again days later.  Searching all stored tokens for it gets
slower every day, so a load looks back a limited number of delivery days, which Spark
reads as that many partitions.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.plans.maintenance import dedup_append

TOKENS, LEDGER, DAY = "token", "loaded_days", "delivery_date"
LEDGER_COLUMNS = "delivery_date date, records bigint, stored bigint, repeated bigint, redelivered bigint"
#: Delivery days that are searched for an earlier copy.
TOLERANCE_DAYS = 60


def delivery_date(path: str = "origin_file_reference") -> Column:
    """The date in a ``token-audit/YYYY/MM/DD/...`` path, null if there is none."""
    return F.replace(F.regexp_extract(path, r"^token-audit/(\d{4}/\d{2}/\d{2})/", 1),
                     F.lit("/"), F.lit("-")).try_cast("date")


def delivery_days(records: DataFrame) -> list[dt.date]:
    """The days on which ``records`` were delivered, in order."""
    days = records.select(delivery_date().alias(DAY)).where(F.col(DAY).isNotNull()).distinct()
    return sorted(r[0] for r in days.collect())


def _stored(spark: SparkSession, path: str, columns: str) -> DataFrame | None:
    try:
        return spark.read.schema(columns).parquet(path)
    except AnalysisException:
        return None


def loaded_days(spark: SparkSession, store: str) -> DataFrame:
    """The ledger: what became of the records of each day.

    ``redelivered`` records have a token that an earlier day stored, and ``repeated`` ones
    come again on their own day.
    """
    return spark.read.schema(LEDGER_COLUMNS).parquet(os.path.join(store, LEDGER))


def load_token_day(spark: SparkSession, store: str, records: DataFrame, day: dt.date,
                   tolerance_days: int = TOLERANCE_DAYS) -> None:
    """Append the tokens delivered on ``day`` that no day within the tolerance before it has.

    Of a token's records, the one from the smallest file is stored, with ``copies``, their
    number.  A day in the ledger isn't loaded again.  One that was stopped before it got there
    replaces its own tokens on the next attempt.
    """
    ledger = _stored(spark, os.path.join(store, LEDGER), LEDGER_COLUMNS)
    if ledger is not None and not ledger.where(F.col(DAY) == F.lit(day)).isEmpty():
        return
    delivered = records.where(F.col("origin_file_reference").startswith(f"token-audit/{day:%Y/%m/%d}/"))
    tokens = (delivered.groupBy("jwt_id")
              .agg(F.min_by(F.struct(*[c for c in records.columns if c != "jwt_id"]),
                            F.col("origin_file_reference")).alias("r"), F.count("*").alias("copies"))
              .select("jwt_id", "r.*", "copies", F.lit(day).alias(DAY)))
    path = os.path.join(store, TOKENS)
    earlier = _stored(spark, path, f"jwt_id string, {DAY} date")
    if earlier is not None:
        earlier = earlier.where(F.col(DAY) < F.lit(day))
    partition = os.path.join(path, f"{DAY}={day}")
    dedup_append(earlier, tokens, ["jwt_id"], DAY, tolerance_days, first=day).drop(DAY).write.mode(
        "overwrite").parquet(partition)
    stored, kept = (spark.read.schema("copies bigint").parquet(partition)
                    .agg(F.count("*"), F.coalesce(F.sum("copies"), F.lit(0))).first())
    total = delivered.count()
    row = spark.createDataFrame([(day, total, stored, kept - stored, total - kept)], LEDGER_COLUMNS)
    row.coalesce(1).write.mode("append").parquet(os.path.join(store, LEDGER))
