"""Traffic reports over the request audit: latency, source addresses, call volumes.

The request audit is the largest fact.  Reports keep only the columns they need
before removing repeated messages (a shuffle keyed by ``span_id``, which is
unique per request and so never skewed), and aggregate by minute or by id
before any join with the client and tenant dimensions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import (
    div,
    minute_slot_epoch,
    round_percent,
    rome_date_parts,
    status_starts,
    utc_date_of_ms,
)
from tessera.operators.inputs import (
    AUTH_SERVICE,
    BEGIN,
    END,
    auth_calls,
    begin_rows,
    client_names,
    end_rows,
)

SLOT = "epoch_of_the_second_when_the_minute_slot_is_started"

MEASURES = ["calls_quantity", "total_execution_time", "quantity_2xx", "total_2xx_execution_time",
            "quantity_4xx", "total_4xx_execution_time", "quantity_5xx"]

DEFAULT_AS_OF = dt.datetime(2025, 6, 18, 11, 0, 30, tzinfo=dt.timezone.utc)
DEFAULT_PERIODS = (15, 30, 45)
# Seconds of a quarter hour; no period may be shorter.
QUARTER = 900


# ---------------------------------------------------------------- latency

def endpoint_latency(request_audit: DataFrame) -> DataFrame:
    """Elapsed ms of each completed request (end minus begin), with its Rome date.

    Both sides are reduced to one row per span before the join, so the
    join's hash partitioning on ``span_id`` reuses the deduplication shuffle.
    """
    begins = begin_rows(request_audit, "service", "endpoint", "http_method", "timestamp")
    ends = end_rows(request_audit, "timestamp").withColumnRenamed("timestamp", "end_ts")
    return (begins.join(ends, "span_id")
            .select(*rome_date_parts("timestamp"), "service", "endpoint", "http_method",
                    (F.col("end_ts") - F.col("timestamp")).alias("ms_avg_elapsed")))


def endpoint_latency_daily_average(request_audit: DataFrame) -> DataFrame:
    """True daily mean and maximum latency per service, endpoint and method."""
    return latency_daily_average_of(endpoint_latency(request_audit))


def latency_daily_average_of(latency: DataFrame) -> DataFrame:
    keys = ["year", "month", "day", "service", "endpoint", "http_method"]
    return (latency.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.avg("ms_avg_elapsed").alias("avg_elapsed_ms"),
                 F.max("ms_avg_elapsed").alias("max_elapsed_ms")))


# ---------------------------------------------------------------- source addresses

def client_ip_spans(request_audit: DataFrame, token_audit: DataFrame) -> DataFrame:
    """First and last authorization-server begin time per token client and address.

    Maxima and minima ignore repeated pairs, so each side is first reduced to
    its distinct (correlation id, address) or (correlation id, client) rows and
    only those meet in the join; a reused correlation id multiplies aggregated
    rows, never raw messages.
    """
    return spans_of_pairs(call_spans(request_audit), token_holders(token_audit))


def call_spans(request_audit: DataFrame) -> DataFrame:
    """First and last begin of an authorization call per correlation id and address."""
    return (request_audit
            .filter((F.col("phase") == BEGIN) & F.col("timestamp").isNotNull()
                    & (F.col("service") == AUTH_SERVICE) & F.col("correlation_id").isNotNull())
            .groupBy("correlation_id", "requester_ip_address")
            .agg(F.max("timestamp").alias("latest_ts"), F.min("timestamp").alias("oldest_ts")))


def token_holders(token_audit: DataFrame) -> DataFrame:
    """The clients that hold a token of each correlation id."""
    return (token_audit.filter(F.col("correlation_id").isNotNull())
            .select("correlation_id", "client_id").distinct())


def spans_of_pairs(calls: DataFrame, holders: DataFrame) -> DataFrame:
    """Calls and token holders with equal correlation ids, as spans per client and address."""
    return (calls.join(holders, "correlation_id")
            .groupBy("client_id", F.col("requester_ip_address").alias("ips"))
            .agg(F.max("latest_ts").alias("latest_ts"), F.min("oldest_ts").alias("oldest_ts")))


def client_source_ips(request_audit: DataFrame, token_audit: DataFrame, client: DataFrame,
                      tenant: DataFrame) -> DataFrame:
    """Client source addresses with client and consumer names (deleted rows kept)."""
    names = client_names(client, tenant).withColumnRenamed("consumer_name", "tenant_name")
    return (client_ip_spans(request_audit, token_audit).join(names, "client_id")
            .select("tenant_name", "client_name", "client_id", "ips", "latest_ts", "oldest_ts"))


# ---------------------------------------------------------------- call volumes

def call_measures(status: F.Column, elapsed: F.Column) -> list[F.Column]:
    def when(d):
        return status_starts(status, d)
    zero = F.lit(0).cast("long")
    return [
        F.count(F.lit(1)).alias("calls_quantity"),
        F.sum(elapsed).alias("total_execution_time"),
        F.count_if(when("2")).alias("quantity_2xx"),
        F.sum(F.when(when("2"), elapsed).otherwise(zero)).alias("total_2xx_execution_time"),
        F.count_if(when("4")).alias("quantity_4xx"),
        F.sum(F.when(when("4"), elapsed).otherwise(zero)).alias("total_4xx_execution_time"),
        F.count_if(when("5")).alias("quantity_5xx"),
    ]


def auth_call_slots(request_audit: DataFrame) -> DataFrame:
    """Authorization calls aggregated per (minute of start, client id).

    This is the mergeable grain: sums and counts per slot and client id can be
    folded batch by batch, and names are attached only afterwards.
    """
    return slots_of_calls(auth_calls(request_audit, "client_id", "timestamp", "execution_time_ms",
                                     "http_response_status"))


def slots_of_calls(calls: DataFrame) -> DataFrame:
    """Aggregate distinct authorization calls per (minute of start, client id)."""
    start = F.col("timestamp") - F.col("execution_time_ms")
    return (calls.groupBy(minute_slot_epoch(start).alias(SLOT), "client_id")
            .agg(*call_measures(F.col("http_response_status"), F.col("execution_time_ms"))))


def name_call_slots(slots: DataFrame, client: DataFrame, tenant: DataFrame) -> DataFrame:
    """Attach consumer and client names to per-client slots; namesakes merge."""
    return (slots.join(client_names(client, tenant), "client_id")
            .groupBy(SLOT, "consumer_name", "client_name")
            .agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES])
            .select(SLOT, F.timestamp_seconds(F.col(SLOT)).alias("minute_slot"),
                    "consumer_name", "client_name", *MEASURES))


def auth_calls_per_minute(request_audit: DataFrame, client: DataFrame, tenant: DataFrame) -> DataFrame:
    """Authorization-server calls per minute of start, per consumer and client name."""
    return name_call_slots(auth_call_slots(request_audit), client, tenant)


def _last_slot(as_of: dt.datetime) -> int:
    """Epoch second at which the minute of ``as_of`` starts (UTC if it names no zone)."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return int(as_of.timestamp()) // 60 * 60


def started_recently(request_audit: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                     periods: Sequence[int] = DEFAULT_PERIODS) -> DataFrame:
    """Messages of requests that started in the longest period or in ``as_of``'s minute.

    All copies of a message start at the same time, so this may come before
    copies are removed, and only the period's messages are shuffled.
    """
    start, last = F.col("timestamp") - F.col("execution_time_ms"), _last_slot(as_of)
    return request_audit.filter((start >= (last - 60 * max(periods)) * 1000) & (start < (last + 60) * 1000))


def auth_recent_calls(per_minute: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                      periods: Sequence[int] = DEFAULT_PERIODS,
                      include_current: bool = True) -> DataFrame:
    """Calls per consumer and client over trailing periods ending at ``as_of``'s minute.

    One pass over the per-minute rows: keep the longest period, repeat each row
    once per period it falls in, and aggregate once.  With
    ``include_current`` the current minute counts (16, 31 and 46 slots); without
    it the periods are half-open.
    """
    to_epoch = _last_slot(as_of)
    longest = max(periods)
    upper = (F.col(SLOT) <= F.lit(to_epoch)) if include_current else (F.col(SLOT) < F.lit(to_epoch))
    window = per_minute.filter((F.col(SLOT) >= F.lit(to_epoch - 60 * longest)) & upper)
    period = F.explode(F.array(*[F.lit(int(p)) for p in periods])).alias("period_length_minutes")
    return _period_totals(window.select("*", period, F.lit(to_epoch).alias("to_epoch"))
                          .filter(F.col(SLOT) >= F.lit(to_epoch) - F.col("period_length_minutes") * 60))


def auth_recent_calls_each_quarter(per_minute: DataFrame,
                                   periods: Sequence[int] = DEFAULT_PERIODS) -> DataFrame:
    """The recent-calls report as of every full quarter hour that has calls in a period.

    Each per-minute row is repeated for the few quarter hours whose periods
    hold it, so calls near the end also appear in quarter hours still to come.
    """
    last = F.col(SLOT) + F.col("period_length_minutes") * 60
    quarters = F.sequence(last - F.pmod(last, F.lit(QUARTER)), F.col(SLOT), F.lit(-QUARTER).cast("long"))
    period = F.explode(F.array(*[F.lit(int(p)) for p in periods])).alias("period_length_minutes")
    return _period_totals(per_minute.select("*", period).withColumn("to_epoch", F.explode(quarters)))


def _period_totals(rows: DataFrame) -> DataFrame:
    """Totals of per-minute rows by names, period and its last minute, ``to_epoch``."""
    return (rows.groupBy("consumer_name", "client_name", "to_epoch", "period_length_minutes")
            .agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES],
                 F.max("minute_slot").alias("last_minute_with_requests"))
            .select("consumer_name", "client_name", *MEASURES,
                    F.timestamp_seconds(F.col("to_epoch") - F.col("period_length_minutes") * 60)
                    .alias("from_ts"),
                    F.timestamp_seconds("to_epoch").alias("to_ts"),
                    F.col("period_length_minutes").cast("int").alias("period_length_minutes"),
                    "last_minute_with_requests"))


def auth_error_rates(request_audit: DataFrame, client: DataFrame, tenant: DataFrame) -> DataFrame:
    """Per UTC day of call start, consumer and client name: calls, 4xx and 5xx, error share.

    Built from the per-(minute, client) aggregates, so the facts are reduced
    before the names are joined; ``error_percent`` is (4xx + 5xx) over all
    calls, rounded half-up to hundredths.
    """
    slots = auth_call_slots(request_audit)
    day = F.date_from_unix_date(F.floor(F.col(SLOT) / F.lit(86400)).cast("int"))
    per_day = (slots.join(client_names(client, tenant), "client_id")
               .groupBy(day.alias("day"), "consumer_name", "client_name")
               .agg(F.sum("calls_quantity").cast("long").alias("calls"),
                    F.sum("quantity_4xx").cast("long").alias("calls_4xx"),
                    F.sum("quantity_5xx").cast("long").alias("calls_5xx")))
    return per_day.withColumn("error_percent",
                              round_percent(F.col("calls_4xx") + F.col("calls_5xx"), "calls"))


# ---------------------------------------------------------------- data-quality views of traffic

def unmatched_request_spans(request_audit: DataFrame) -> DataFrame:
    """Per UTC day and service, spans whose begin or end message is missing."""
    rows = request_audit.filter(F.col("phase").isin(BEGIN, END) & F.col("timestamp").isNotNull())
    spans = (rows.groupBy("span_id")
             .agg(F.bool_or(F.col("phase") == BEGIN).alias("has_begin"),
                  F.bool_or(F.col("phase") == END).alias("has_end"),
                  F.min("timestamp").alias("ts"), F.min("service").alias("service"))
             .filter(F.col("has_begin") != F.col("has_end")))
    return (spans.groupBy(utc_date_of_ms("ts").alias("day"), "service")
            .agg(F.count_if(F.col("has_begin")).alias("begins_without_end"),
                 F.count_if(F.col("has_end")).alias("ends_without_begin")))


def approx_distinct_callers_by_service_day(request_audit: DataFrame,
                                           relative_sd: float = 0.01) -> DataFrame:
    """Requests and an HLL++ estimate of distinct calling organisations per day and service."""
    # One row per request first, so each task keeps one sketch per (day, service),
    # not one per request as a distinct count next to the sketch would.
    rows = (request_audit.filter((F.col("phase") == END) & F.col("timestamp").isNotNull()
                                 & F.col("organization_id").isNotNull())
            .select("span_id", "timestamp", "service", "organization_id")
            .dropDuplicates(["span_id"]))
    return (rows.groupBy(utc_date_of_ms("timestamp").alias("day"), "service")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.approx_count_distinct("organization_id", relative_sd).cast("double")
                 .alias("approx_distinct_callers")))


def approx_auth_latency_quantiles(request_audit: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p95 and p99 of authorization-call execution time per start minute."""
    calls = auth_calls(request_audit, "timestamp", "execution_time_ms")
    start = F.col("timestamp") - F.col("execution_time_ms")
    q = F.percentile_approx("execution_time_ms", [0.5, 0.95, 0.99], accuracy)
    return (calls.groupBy(minute_slot_epoch(start).alias(SLOT))
            .agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
            .select(SLOT, F.timestamp_seconds(F.col(SLOT)).alias("minute_slot"), "calls",
                    F.col("q")[0].cast("long").alias("p50_ms"),
                    F.col("q")[1].cast("long").alias("p95_ms"),
                    F.col("q")[2].cast("long").alias("p99_ms")))


__all__ = [
    "SLOT", "MEASURES", "endpoint_latency", "endpoint_latency_daily_average",
    "latency_daily_average_of", "client_ip_spans", "client_source_ips", "auth_call_slots",
    "name_call_slots", "slots_of_calls", "call_measures", "auth_calls_per_minute", "auth_recent_calls",
    "started_recently", "unmatched_request_spans",
    "approx_distinct_callers_by_service_day", "approx_auth_latency_quantiles", "auth_error_rates",
]


# Requests in progress are summed up within and across periods of this many milliseconds.
PERIOD_MS = 3_600_000


def peak_concurrent_requests(request_audit: DataFrame) -> DataFrame:
    """Per UTC day and service: requests begun, the most in progress at a begin, and when first.

    A request adds one at its start and takes it away after its last millisecond.  The running
    sum is taken within short periods and carried from one to the next, so no task orders all
    requests of a busy service.
    """
    start = F.col("timestamp") - F.col("execution_time_ms")
    ends = (request_audit.filter((F.col("phase") == END) & F.col("timestamp").isNotNull()
                                 & (F.col("execution_time_ms") >= 0))
            .select("span_id", "service", start.alias("start"), "timestamp").dropDuplicates(["span_id"]))
    changes = ends.select("service", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
        F.struct((F.col("timestamp") + 1).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun")))))
    moments = (changes.groupBy("service", "at").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
               .withColumn("period", div("at", PERIOD_MS)))
    earlier = Window.partitionBy("service").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy("service", "period").agg(F.sum("change").alias("change"))
               .select("service", "period", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried")))
    so_far = (Window.partitionBy("service", "period").orderBy("at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (moments.join(carried, ["service", "period"])
               .withColumn("in_progress", F.sum("change").over(so_far) + F.col("carried")).filter("begun > 0"))
    return (running.groupBy(utc_date_of_ms("at").alias("day"), "service")
            .agg(F.sum("begun").alias("requests"), F.max(F.struct("in_progress", (-F.col("at")).alias("before"))).alias("peak"))
            .select("day", "service", "requests", F.col("peak.in_progress").alias("peak_requests"),
                    F.timestamp_millis(-F.col("peak.before")).alias("peak_at")))
