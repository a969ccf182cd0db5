"""Full refresh of the published reports, with atomic publication and a run log.

Every report is recomputed from the loaded tables and stored as a new version
folder: it is written under a temporary name and renamed into place once
complete, so a reader never sees a half-written report, and a failed refresh
leaves the previous version current.  The two facts every report reads are
reduced once per refresh and stored in the run's folder: token records to one
row per token, request-audit messages to one row per (span, phase).  The
reports then read those narrower, already-deduplicated tables, and the
recent-calls report reads the stored per-minute calls instead of recomputing
them.  Each report's run is appended to a log with the run-log columns, so
``last_successful_refresh`` and ``refresh_duration_stats`` read it directly.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import adoption, capacity, checks, traffic
from tessera.sources.schemas import schema

# The published reports, in refresh order (a report reading another comes after it).
PUBLISHED = [
    "endpoint_latency", "client_source_ips", "auth_calls_per_minute", "auth_recent_calls",
    "token_call_checks", "unused_clients_by_consumer", "client_last_token", "subscription_usage",
    "first_token_delay", "overbooking_by_service", "overbooking_by_service_consumer",
    "unused_services_by_producer", "service_last_token",
]

SUCCESS = "Refresh successfully rebuilt from inputs"
FAILURE = "Refresh failed"
LOG = "_refresh_history"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def publish(spark: SparkSession, df: DataFrame, target: str, name: str, version: str) -> str:
    """Write ``df`` as version ``version`` of report ``name``; visible only once complete."""
    staging = os.path.join(target, name, f"_staging-{version}")
    final = os.path.join(target, name, f"version={version}")
    df.write.parquet(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, final)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {final}")
    return final


def current_version(spark: SparkSession, target: str, name: str) -> str | None:
    """Folder of the newest published version of a report, if any."""
    fs, pattern = _fs(spark, os.path.join(target, name, "version=*"))
    found = fs.globStatus(pattern)
    if not found:
        return None
    return max(str(s.getPath().toString()) for s in found)


def read_report(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The current stored rows of a published report."""
    path = current_version(spark, target, name)
    if path is None:
        raise FileNotFoundError(f"report {name} has never been published under {target}")
    return spark.read.parquet(path)


def new_version() -> str:
    """A version name that sorts after all earlier ones."""
    return _now().strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:6]


def replace_table(spark: SparkSession, df: DataFrame, target: str, name: str) -> DataFrame:
    """Replace the stored table ``name`` by ``df`` in one step and return what is stored now.

    ``df`` may read the version that it replaces.
    """
    return spark.read.parquet(publish(spark, df, target, name, new_version()))


def _log_run(spark: SparkSession, target: str, database: str, schema_name: str, name: str,
             status: str, start: dt.datetime, end: dt.datetime) -> None:
    row = [(database, schema_name, name, "Manual", status, start, end,
            int((end - start).total_seconds() * 1_000_000))]
    spark.createDataFrame(row, schema("mv_refresh_history")).write.mode("append").parquet(
        os.path.join(target, LOG))


def read_run_log(spark: SparkSession, target: str) -> DataFrame:
    """The refresh runs recorded under ``target``, with the run-log columns."""
    return spark.read.schema(schema("mv_refresh_history")).parquet(os.path.join(target, LOG))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def shared_inputs(spark: SparkSession, tables, work: str, distinct: bool = False) -> dict[str, DataFrame]:
    """Deduplicated token and request-audit facts, written once for all reports.

    Facts that a load has stored without copies are ``distinct``: the messages are read
    from where they lie, and the tokens are only narrowed.
    """
    tokens = (tables.token_audit
              .select("jwt_id", "correlation_id", "issued_at", "client_id", "organization_id",
                      "agreement_id", "eservice_id", "purpose_version_id"))
    requests = (tables.request_audit
                .select("span_id", "phase", "correlation_id", "service", "endpoint", "http_method",
                        "requester_ip_address", "timestamp", "http_response_status",
                        "execution_time_ms", "client_id"))
    out = {"request_audit": requests}
    written = {"token_audit": tokens}
    if not distinct:
        written = {"token_audit": tokens.dropDuplicates(["jwt_id"]),
                   "request_audit": requests.dropDuplicates(["span_id", "phase"])}
    for name, df in written.items():
        path = os.path.join(work, name)
        df.write.parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def report_builders(t, shared: dict[str, DataFrame],
                    stored: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """How each published report is computed from the tables and the shared inputs."""
    tok, req = shared["token_audit"], shared["request_audit"]
    booking = (t.eservice_descriptor, t.eservice, t.agreement, t.purpose, t.purpose_version, t.tenant)
    return {
        "endpoint_latency": lambda: traffic.endpoint_latency(req),
        "client_source_ips": lambda: traffic.client_source_ips(req, tok, t.client, t.tenant),
        "auth_calls_per_minute": lambda: traffic.auth_calls_per_minute(req, t.client, t.tenant),
        "auth_recent_calls": lambda: traffic.auth_recent_calls(stored("auth_calls_per_minute")),
        "token_call_checks": lambda: checks.token_call_checks(tok, req),
        "unused_clients_by_consumer": lambda: adoption.unused_clients_by_consumer(t.client, t.tenant, tok),
        "client_last_token": lambda: adoption.client_last_token(t.client, t.tenant, tok),
        "subscription_usage": lambda: adoption.subscription_usage(t.purpose, t.purpose_version,
                                                                  t.tenant, tok),
        "first_token_delay": lambda: adoption.first_token_delay(t.agreement, t.tenant, tok),
        "overbooking_by_service": lambda: capacity.overbooking_by_service(*booking),
        "overbooking_by_service_consumer": lambda: capacity.overbooking_by_service_consumer(*booking),
        "unused_services_by_producer": lambda: adoption.unused_services_by_producer(
            t.eservice, t.tenant, tok, t.agreement),
        "service_last_token": lambda: adoption.service_last_token(t.eservice, t.tenant, tok, t.agreement),
    }


def refresh_all(spark: SparkSession, tables, target: str, database: str = "analytics",
                schema_name: str = "views", distinct: bool = False) -> DataFrame:
    """Recompute and publish every published report; returns (report_name, row_count).

    ``distinct`` tells that the facts hold no copies, which then needn't be removed again.

    Reports are published one by one in dependency order; each run is logged
    with its start, end and status, a failure is logged and re-raised.
    """
    version = new_version()
    work = os.path.join(target, "_work", version)
    shared = shared_inputs(spark, tables, work, distinct)
    builders = report_builders(tables, shared, lambda name: read_report(spark, target, name))
    counts = []
    for name in PUBLISHED:
        start = _now()
        try:
            path = publish(spark, builders[name](), target, name, version)
        except Exception:
            _log_run(spark, target, database, schema_name, name, FAILURE, start, _now())
            raise
        _log_run(spark, target, database, schema_name, name, SUCCESS, start, _now())
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")
