"""Load of request-audit messages into the four audit tables.

One topic carries begin and end messages of every service.  A batch is
validated, repeated messages are dropped (also against what is already
stored), each message is routed to one table and invalid ones go to a
quarantine table with a reason.  Tables are partitioned by the UTC day of the
message timestamp; because a repeated message carries the same timestamp, the
search for already-stored messages reads only the batch's days.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from tessera.functions import ms_to_timestamp, utc_date_of_ms
from tessera.operators.inputs import AUTH_SERVICE, BEGIN, END, SESSION_ENDPOINT, SESSION_SERVICE
from tessera.sources.schemas import REQUEST_AUDIT_COLUMNS

MESSAGE_COLUMNS = [
    "span_id", "correlation_id", "service", "service_version", "endpoint", "http_method", "phase",
    "requester_ip_address", "node_ip", "pod_name", "uptime_seconds", "timestamp", "amazon_trace_id",
    "organization_id", "http_response_status", "execution_time_ms", "user_id", "client_id",
    "client_kind", "self_care_id",
]

_COMMON = ["correlation_id", "span_id", "service", "service_version", "endpoint", "http_method",
           "phase", "requester_ip_address", "node_ip", "pod_name", "uptime_seconds", "timestamp",
           "amazon_trace_id"]
_END = ["organization_id", "http_response_status", "execution_time_ms", "timestamp_tz"]

# Columns of each audit table, in table order.  Every table stores all message
# columns; these are the ones it exposes.
TABLE_COLUMNS = {
    "begin": _COMMON + ["timestamp_tz"],
    "end": _COMMON + _END + ["user_id"],
    "session_exchange_end": _COMMON + _END + ["self_care_id"],
    "auth_server_end": _COMMON + _END + ["client_id", "client_kind"],
}
TARGETS = list(TABLE_COLUMNS)
STORED_COLUMNS = MESSAGE_COLUMNS + ["timestamp_tz"]
QUARANTINE = "rejects"
AUDIT = "audit"
PARTITION = "day"
# Names the load that stored a row.
LOAD = "load_id"
KEY = ["span_id", "phase"]


def reject_reason() -> Column:
    """Why a message is invalid, the first rule that fails; NULL when valid."""
    phase_ok = F.col("phase").isin(BEGIN, END)
    return (F.when(~phase_ok | F.col("phase").isNull(), F.lit("unknown_phase"))
            .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
            .when((F.col("phase") == END)
                  & (F.col("http_response_status").isNull() | F.col("execution_time_ms").isNull()),
                  F.lit("missing_status")))


def route() -> Column:
    """Target table of a valid message."""
    session = (F.col("service") == SESSION_SERVICE) & (F.col("endpoint") == SESSION_ENDPOINT)
    return (F.when(F.col("phase") == BEGIN, F.lit("begin"))
            .when(F.col("service") == AUTH_SERVICE, F.lit("auth_server_end"))
            .when(session, F.lit("session_exchange_end"))
            .otherwise(F.lit("end")))


def routed_messages(messages: DataFrame) -> DataFrame:
    """Valid distinct messages with their target table and ``timestamp_tz``."""
    return (messages.select(*MESSAGE_COLUMNS).filter(reject_reason().isNull()).dropDuplicates(KEY)
            .select(route().alias("target"), *MESSAGE_COLUMNS, ms_to_timestamp("timestamp").alias("timestamp_tz")))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Distinct invalid messages with the reason of the first failing rule."""
    return (messages.select(*MESSAGE_COLUMNS, reject_reason().alias("reason")).filter(F.col("reason").isNotNull())
            .dropDuplicates(KEY))


def table_rows(routed: DataFrame, target: str) -> DataFrame:
    """The rows of one audit table, in its column order."""
    return routed.filter(F.col("target") == target).select(*TABLE_COLUMNS[target])


def stored_schema(target: str) -> StructType:
    """Declared schema of a stored audit table (partition column last) or of the rejects."""
    types = dict(f.split(" ") for f in REQUEST_AUDIT_COLUMNS.split(", "))
    types.update({"timestamp_tz": "timestamp", "reason": "string", LOAD: "string"})
    cols = STORED_COLUMNS + [LOAD, PARTITION] if target in TABLE_COLUMNS else MESSAGE_COLUMNS + ["reason"]
    ddl = ", ".join(f"`{c}` {'date' if c == PARTITION else types[c]}" for c in cols)
    return StructType.fromDDL(ddl)


def _tables_schema() -> StructType:
    """Schema of the audit folder holding all four tables, ``target`` first."""
    return StructType([StructField("target", StringType())] + stored_schema("begin").fields)


def _read_or_none(spark: SparkSession, path: str, declared: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(declared).parquet(path)
    except AnalysisException:
        return None


def table_path(store: str, target: str) -> str:
    """Folder of one audit table: a ``target=`` partition of the store's audit folder."""
    return os.path.join(store, AUDIT, f"target={target}")


def stored_messages(spark: SparkSession, store: str) -> DataFrame | None:
    """Every message in the four tables, with its target table, load and day."""
    return _read_or_none(spark, os.path.join(store, AUDIT), _tables_schema())


def load_request_audit(spark: SparkSession, messages: DataFrame, store: str) -> DataFrame:
    """Append one batch of messages to the audit tables under ``store``.

    Returns the rows this batch added (target, message columns, timestamp_tz).
    The valid messages that aren't stored yet go to the four tables in one job
    partitioned by table and day, the rejects to their own table in another.
    The rows of a table and day are gathered before they are written, so a
    batch adds few files however many tasks it has.  A rerun after a failure
    skips what was written.
    """
    day = utc_date_of_ms("timestamp").alias(PARTITION)
    new = routed_messages(messages)
    known = stored_messages(spark, store)
    if known is not None:
        days = [r[0] for r in messages.filter(reject_reason().isNull()).select(day).distinct().collect()]
        new = new.join(known.where(F.col(PARTITION).isin(days)).select(*KEY), KEY, "left_anti")
    load = uuid.uuid4().hex
    (new.select("target", *STORED_COLUMNS, F.lit(load).alias(LOAD), day).hint("rebalance", "target", PARTITION)
     .write.mode("append").partitionBy("target", PARTITION).parquet(os.path.join(store, AUDIT)))
    rejects = rejected_messages(messages)
    old = _read_or_none(spark, os.path.join(store, QUARANTINE), stored_schema(QUARANTINE))
    if old is not None:
        seen = old.select(*[F.col(c).alias(f"seen_{c}") for c in KEY + ["reason"]])
        same = [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in KEY + ["reason"]]
        rejects = rejects.join(seen, same[0] & same[1] & same[2], "left_anti")
    rejects.write.mode("append").parquet(os.path.join(store, QUARANTINE))
    added = stored_messages(spark, store)
    if added is None:
        added = spark.createDataFrame([], _tables_schema())
    return added.where(F.col(LOAD) == load).select("target", *STORED_COLUMNS)


def read_audit_table(spark: SparkSession, store: str, target: str) -> DataFrame:
    """One stored audit table, in its column order (empty when nothing was stored)."""
    df = _read_or_none(spark, table_path(store, target), stored_schema(target))
    if df is None:
        df = spark.createDataFrame([], stored_schema(target))
    return df.select(*TABLE_COLUMNS[target])


def read_rejects(spark: SparkSession, store: str) -> DataFrame:
    """The quarantined messages with their reasons."""
    df = _read_or_none(spark, os.path.join(store, QUARANTINE), stored_schema(QUARANTINE))
    if df is None:
        df = spark.createDataFrame([], stored_schema(QUARANTINE))
    return df.select(*MESSAGE_COLUMNS, "reason")


def read_loaded(spark: SparkSession, store: str) -> DataFrame:
    """Every stored message with its target table and all message columns."""
    df = stored_messages(spark, store)
    if df is None:
        df = spark.createDataFrame([], _tables_schema())
    return df.select("target", *STORED_COLUMNS)
