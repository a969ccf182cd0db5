"""Plan checks: no Cartesian product, no Python evaluation, pruned and filtered fact scans."""

import pytest

from tessera import jobs

# Reports computed without side effects, so their plans can be inspected without running them.
REPORTS = [
    "client_token_counts", "unused_clients_by_consumer", "client_last_token", "clients_inactive_since",
    "service_token_counts", "unused_services_by_producer", "service_last_token",
    "services_inactive_since", "subscription_token_counts", "subscription_usage",
    "agreement_first_token", "first_token_delay", "endpoint_latency", "endpoint_latency_daily_average",
    "client_ip_spans", "client_source_ips", "auth_calls_per_minute", "auth_recent_calls",
    "auth_recent_calls_half_open", "auth_error_rates", "unmatched_request_spans",
    "approx_distinct_callers_by_service_day",
    "approx_auth_latency_quantiles", "correlation_fanout", "token_call_checks",
    "token_call_checks_strict", "auth_calls_without_token", "quota_bookings", "overbooking_by_service",
    "overbooking_by_service_consumer", "overbooking_descriptor_match", "purpose_daily_usage_over_quota",
    "eservice_daily_token_traffic", "dpop_key_usage", "agreement_event_upsert", "agreement_state_transitions",
    "agreement_stamp_flatten", "agreement_stamp_cascade", "read_model_reconcile",
    "constraint_violations", "tenant_namesakes", "token_schema_backfill", "late_token_deliveries",
    "refresh_duration_stats",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_product_or_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_request_audit_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(jobs.auth_calls_per_minute(spark, sf001))
    scan = [line for line in plan.splitlines() if "request_audit" in line and "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(service), IsNotNull(phase)" in scan or "EqualTo(phase,END_REQUEST)" in scan
    assert "self_care_id" not in scan and "user_agent" not in scan and "pod_name" not in scan


def test_token_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.client_token_counts(spark, sf001))
    scan = [line for line in plan.splitlines() if "token_audit" in line and "FileScan" in line][0]
    assert "client_assertion" not in scan and "dpop" not in scan and "origin_file_reference" not in scan


def test_overbooking_aggregates_both_sides_before_they_meet(spark, sf001):
    logical = jobs.overbooking_by_service(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    # Descriptor groups, booked sums, and the final grouping.
    assert logical.count("Aggregate [") >= 3


@pytest.mark.parametrize("name, table", [
    ("token_call_checks", "token_audit"), ("token_call_checks", "request_audit"),
    ("token_call_checks_strict", "token_audit"), ("token_call_checks_strict", "request_audit"),
    ("constraint_violations", "token_audit")])
def test_facts_are_read_once(spark, sf001, name, table):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert sum("FileScan" in line and f"{table}.parquet" in line for line in plan.splitlines()) == 1


def test_recent_calls_are_filtered_before_copies_are_removed(spark, sf001):
    plan = _plan(jobs.auth_recent_calls(spark, sf001)).splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line and "request_audit" in line)
    filters = next(line for line in reversed(plan[:scan]) if "Filter " in line)
    assert "timestamp" in filters and "execution_time_ms" in filters and " >= " in filters
