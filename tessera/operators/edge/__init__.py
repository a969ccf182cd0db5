"""The load balancer's view of the services: failures at the edge, and requests nobody audited.

Both reports read raw log lines.  A line may be delivered again in a later file, so equal
lines count once.  They are told apart by a digest, and only the fields that a report
needs are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import div
from tessera.operators.inputs import END
from tessera.sources.access_log import LINE_ORDER, line_fields

NONE = "-"
STATUS, SECONDS = r"^\d{3}$", r"^-?\d+(\.\d+)?$"
TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z$"


def _hour(time: Column) -> Column:
    """The UTC hour of a time as the balancer writes it, null if it is no such time."""
    seconds = F.unix_seconds(F.when(time.rlike(TIME), time).try_cast("timestamp"))
    return F.timestamp_seconds(div(seconds, 3600) * 3600)


def balanced_requests(access_log: DataFrame, *fields: str) -> DataFrame:
    """``hour``, ``domain_name`` and the given fields of every distinct log line with a valid time.

    A ``target_status_code`` must be three digits or ``-``; lines of another form are left out.
    """
    wanted = dict.fromkeys(["time", "domain_name", "target_status_code", *fields])
    rows = (access_log.select(F.md5(F.col("line").cast("binary")).alias("digest"), line_fields("line").alias("f"))
            .where("f is not null")
            .select("digest", *[F.get("f", F.lit(LINE_ORDER.index(name))).alias(name) for name in wanted])
            .withColumn("hour", _hour(F.col("time"))))
    status = F.col("target_status_code")
    return (rows.where(F.col("hour").isNotNull() & (status.rlike(STATUS) | (status == NONE)))
            .dropDuplicates(["digest"]).drop("digest", "time"))


def edge_failures(access_log: DataFrame) -> DataFrame:
    """Per hour and domain: requests, errors of the services and of the edge, and service times.

    An edge error is a 5xx that the caller got although no service answered.
    """
    seconds = F.col("target_processing_time").cast("double")
    caller, service = F.col("elb_status_code"), F.col("target_status_code")
    answered = F.when(seconds >= 0, seconds)
    return (balanced_requests(access_log, "target_processing_time", "elb_status_code")
            .where(F.col("target_processing_time").rlike(SECONDS) & caller.rlike(STATUS))
            .groupBy("hour", F.col("domain_name").alias("domain"))
            .agg(F.count("*").alias("requests"), F.count_if(service.startswith("5")).alias("service_errors"),
                 F.count_if(caller.startswith("5") & (service == NONE)).alias("edge_errors"),
                 F.avg(answered).alias("mean_service_seconds"), F.max(answered).alias("max_service_seconds")))


def edge_requests_without_audit(access_log: DataFrame, request_audit: DataFrame) -> DataFrame:
    """Per hour and domain: requests that a service answered, and how many of them lack an end message.

    Requests are counted per trace id first, so a trace id that very many lines share is one row
    when it meets the audit.
    """
    answered = (balanced_requests(access_log, "trace_id").where(F.col("target_status_code") != NONE)
                .groupBy("hour", F.col("domain_name").alias("domain"), "trace_id").agg(F.count("*").alias("n")))
    ends = (request_audit.where(F.col("phase") == END).select(F.col("amazon_trace_id").alias("trace_id"))
            .distinct().withColumn("is_audited", F.lit(True)))
    total, audited = F.sum("n"), F.coalesce(F.sum(F.when(F.col("is_audited"), F.col("n"))), F.lit(0))
    return (answered.join(ends, "trace_id", "left").groupBy("hour", "domain")
            .agg(total.alias("answered"), audited.alias("audited"), (total - audited).alias("missing")))
