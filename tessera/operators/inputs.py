"""Cleaned fact and dimension inputs shared by the reports.

Facts arrive dirty: a token record may be delivered more than once and a
request-audit message may repeat.  Copies are identical, so a report that only
needs a maximum or minimum reads the raw rows, and one that counts removes the
copies first, keeping just the columns it needs so the shuffle stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import is_live

AUTH_SERVICE = "authorization-server"
SESSION_SERVICE = "web-backend"
SESSION_ENDPOINT = "/session/tokens"
BEGIN = "BEGIN_REQUEST"
END = "END_REQUEST"


def distinct_tokens(token_audit: DataFrame, *cols: str) -> DataFrame:
    """One row per ``jwt_id`` with the given columns (redeliveries count once)."""
    keep = ["jwt_id"] + [c for c in cols if c != "jwt_id"]
    return token_audit.select(*keep).dropDuplicates(["jwt_id"])


def valid_end(df: DataFrame) -> DataFrame:
    """END_REQUEST rows with timestamp, execution time and status present."""
    return df.filter((F.col("phase") == END) & F.col("timestamp").isNotNull()
                     & F.col("execution_time_ms").isNotNull()
                     & F.col("http_response_status").isNotNull())


def auth_calls(request_audit: DataFrame, *cols: str) -> DataFrame:
    """Authorization-server calls, one row per span (identical repeats once)."""
    keep = ["span_id"] + [c for c in cols if c != "span_id"]
    return (valid_end(request_audit.filter(F.col("service") == AUTH_SERVICE))
            .select(*keep).dropDuplicates(["span_id"]))


def begin_rows(request_audit: DataFrame, *cols: str) -> DataFrame:
    """BEGIN_REQUEST rows with a timestamp, once per span."""
    keep = ["span_id"] + [c for c in cols if c != "span_id"]
    return (request_audit.filter((F.col("phase") == BEGIN) & F.col("timestamp").isNotNull())
            .select(*keep).dropDuplicates(["span_id"]))


def is_generic_end() -> F.Column:
    """Ends outside the authorization-server and session-exchange routes."""
    session = (F.col("service") == SESSION_SERVICE) & (F.col("endpoint") == SESSION_ENDPOINT)
    return ~((F.col("service") == AUTH_SERVICE) | session)


def end_rows(request_audit: DataFrame, *cols: str) -> DataFrame:
    """Valid generic END_REQUEST rows, once per span."""
    keep = ["span_id"] + [c for c in cols if c != "span_id"]
    return valid_end(request_audit).filter(is_generic_end()).select(*keep).dropDuplicates(["span_id"])


def live_clients(client: DataFrame, tenant: DataFrame) -> DataFrame:
    """Live clients of live consumers: client_id, client_name, consumer_name."""
    t = tenant.filter(is_live()).select(F.col("id").alias("consumer_id"),
                                        F.col("name").alias("consumer_name"))
    c = client.filter(is_live()).select(F.col("id").alias("client_id"),
                                        F.col("name").alias("client_name"), "consumer_id")
    return c.join(t, "consumer_id").drop("consumer_id")


def live_services(eservice: DataFrame, tenant: DataFrame) -> DataFrame:
    """Live e-services of live producers: eservice_id, eservice_name, producer_name."""
    t = tenant.filter(is_live()).select(F.col("id").alias("producer_id"),
                                        F.col("name").alias("producer_name"))
    e = eservice.filter(is_live()).select(F.col("id").alias("eservice_id"),
                                          F.col("name").alias("eservice_name"), "producer_id")
    return e.join(t, "producer_id").drop("producer_id")


def client_names(client: DataFrame, tenant: DataFrame) -> DataFrame:
    """Every client whose consumer exists, deleted ones included, with both names."""
    t = tenant.select(F.col("id").alias("consumer_id"), F.col("name").alias("consumer_name"))
    c = client.select(F.col("id").alias("client_id"), F.col("name").alias("client_name"),
                      "consumer_id")
    return c.join(t, "consumer_id").drop("consumer_id")
