"""Runnable jobs: each takes a session and a warehouse folder and returns a DataFrame.

A job reads the stored tables it needs with their declared schemas and calls the
operator that computes the report.  Jobs with side effects (loads, stored
reports, streams) write under a fresh folder inside the session's shared
folder (``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions import utc_date_of_ms
from tessera.operators import adoption, capacity, checks, edge, entities, grants, quality, traffic
from tessera.plans import catalogue, daily_tokens, incremental, lineage, maintenance, refresh, warehouse
from tessera.session import run_dir, shared_dir
from tessera.sources import archive, request_audit, token_audit
from tessera.sources.scan import Tables, read_table


# ---------------------------------------------------------------- adoption

def client_token_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return adoption.client_token_counts(t.client, t.tenant, t.token_audit)


def unused_clients_by_consumer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return adoption.unused_clients_by_consumer(t.client, t.tenant, t.token_audit)


def client_last_token(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return adoption.client_last_token(t.client, t.tenant, t.token_audit)


def clients_inactive_since(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return adoption.clients_inactive_since(t.client, t.tenant, t.token_audit)


def service_token_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return adoption.service_token_counts(t.eservice, t.tenant, t.token_audit, t.agreement)


def unused_services_by_producer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return adoption.unused_services_by_producer(t.eservice, t.tenant, t.token_audit, t.agreement)


def service_last_token(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return adoption.service_last_token(t.eservice, t.tenant, t.token_audit, t.agreement)


def services_inactive_since(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return adoption.services_inactive_since(t.eservice, t.tenant, t.token_audit, t.agreement)


def subscription_token_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return adoption.subscription_token_counts(t.purpose, t.purpose_version, t.tenant, t.token_audit)


def subscription_usage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return adoption.subscription_usage(t.purpose, t.purpose_version, t.tenant, t.token_audit)


def agreement_first_token(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return adoption.agreement_first_token(t.agreement, t.tenant, t.token_audit)


def first_token_delay(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return adoption.first_token_delay(t.agreement, t.tenant, t.token_audit)


def eservice_adoption_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return adoption.eservice_adoption_funnel(t.eservice, t.agreement, t.purpose, t.purpose_version, t.token_audit)


def deprecated_version_users(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return adoption.deprecated_version_users(t.token_audit, t.eservice_descriptor)


# ---------------------------------------------------------------- grants

def token_grant_mismatches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return grants.token_grant_mismatches(t.token_audit, t.agreement, t.purpose, t.purpose_version, t.client)


def tokens_without_active_agreement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return grants.tokens_without_active_agreement(t.token_audit, t.agreement, t.agreement_event)


# ---------------------------------------------------------------- load balancer

def edge_failures(spark: SparkSession, root: str) -> DataFrame:
    return edge.edge_failures(Tables(spark, root).access_log)


def edge_requests_without_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return edge.edge_requests_without_audit(t.access_log, t.request_audit)


# ---------------------------------------------------------------- traffic

def endpoint_latency(spark: SparkSession, root: str) -> DataFrame:
    return traffic.endpoint_latency(Tables(spark, root).request_audit)


def endpoint_latency_daily_average(spark: SparkSession, root: str) -> DataFrame:
    return traffic.endpoint_latency_daily_average(Tables(spark, root).request_audit)


def client_ip_spans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return traffic.client_ip_spans(t.request_audit, t.token_audit)


def client_source_ips(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return traffic.client_source_ips(t.request_audit, t.token_audit, t.client, t.tenant)


def auth_calls_per_minute(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return traffic.auth_calls_per_minute(t.request_audit, t.client, t.tenant)


def _recent_calls_per_minute(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return traffic.auth_calls_per_minute(traffic.started_recently(t.request_audit), t.client, t.tenant)


def auth_recent_calls(spark: SparkSession, root: str) -> DataFrame:
    return traffic.auth_recent_calls(_recent_calls_per_minute(spark, root))


def auth_recent_calls_half_open(spark: SparkSession, root: str) -> DataFrame:
    return traffic.auth_recent_calls(_recent_calls_per_minute(spark, root), include_current=False)


def auth_recent_calls_each_quarter(spark: SparkSession, root: str) -> DataFrame:
    return traffic.auth_recent_calls_each_quarter(auth_calls_per_minute(spark, root))


def auth_error_rates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return traffic.auth_error_rates(t.request_audit, t.client, t.tenant)


def unmatched_request_spans(spark: SparkSession, root: str) -> DataFrame:
    return traffic.unmatched_request_spans(Tables(spark, root).request_audit)


def peak_concurrent_requests(spark: SparkSession, root: str) -> DataFrame:
    return traffic.peak_concurrent_requests(Tables(spark, root).request_audit)


def approx_distinct_callers_by_service_day(spark: SparkSession, root: str) -> DataFrame:
    return traffic.approx_distinct_callers_by_service_day(Tables(spark, root).request_audit)


def approx_auth_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return traffic.approx_auth_latency_quantiles(Tables(spark, root).request_audit)


# ---------------------------------------------------------------- token-call checks

def correlation_fanout(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.correlation_fanout(t.token_audit, t.request_audit)


def token_call_checks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.token_call_checks(t.token_audit, t.request_audit)


def token_call_checks_strict(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.token_call_checks(t.token_audit, t.request_audit, strict=True)


def auth_calls_without_token(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return checks.auth_calls_without_token(t.request_audit, t.token_audit)


# ---------------------------------------------------------------- capacity

def _booking_tables(spark: SparkSession, root: str) -> tuple:
    t = Tables(spark, root)
    return (t.eservice_descriptor, t.eservice, t.agreement, t.purpose, t.purpose_version, t.tenant)


def quota_bookings(spark: SparkSession, root: str) -> DataFrame:
    return capacity.quota_bookings(*_booking_tables(spark, root))


def overbooking_by_service(spark: SparkSession, root: str) -> DataFrame:
    return capacity.overbooking_by_service(*_booking_tables(spark, root))


def overbooking_by_service_consumer(spark: SparkSession, root: str) -> DataFrame:
    return capacity.overbooking_by_service_consumer(*_booking_tables(spark, root))


def overbooking_descriptor_match(spark: SparkSession, root: str) -> DataFrame:
    return capacity.overbooking_descriptor_match(*_booking_tables(spark, root))


def purpose_daily_usage_over_quota(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return capacity.purpose_daily_usage_over_quota(t.token_audit, t.purpose_version)


def dpop_key_usage(spark: SparkSession, root: str) -> DataFrame:
    return capacity.dpop_key_usage(Tables(spark, root).token_audit)


def eservice_daily_token_traffic(spark: SparkSession, root: str) -> DataFrame:
    return capacity.eservice_daily_token_traffic(Tables(spark, root).token_audit)


# ---------------------------------------------------------------- entities

def agreement_event_upsert(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    store = run_dir(spark, "agreements")
    return maintenance.merge_agreement_events(spark, store, t.agreement, t.agreement_event)[0]


def agreement_state_transitions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return entities.agreement_state_transitions(t.agreement, t.agreement_event)


def agreement_stamp_flatten(spark: SparkSession, root: str) -> DataFrame:
    return entities.agreement_stamp_flatten(Tables(spark, root).agreement)


def agreement_stamp_cascade(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    store = run_dir(spark, "agreements")
    return maintenance.merge_agreement_events(spark, store, t.agreement, t.agreement_event)[1]


def eservice_event_apply(spark: SparkSession, root: str) -> DataFrame:
    store = run_dir(spark, "catalogue")
    catalogue.merge_catalogue_events(spark, store, Tables(spark, root).eservice_event)
    return catalogue.catalogue_keys(spark, store)


# ---------------------------------------------------------------- quality

def read_model_reconcile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    read_model = entities.agreement_event_upsert(t.agreement, t.agreement_event)
    return refresh.replace_table(spark, quality.reconcile(read_model, t.agreement),
                                 run_dir(spark, "findings"), "read_model_reconcile")


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = set(quality.PRIMARY_KEY_TABLES) | {n for n, _, _ in quality.FOREIGN_KEYS}
    return quality.constraint_violations({n: getattr(t, n) for n in sorted(names)})


def load_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.load_constraint_violations({n: getattr(t, n) for n in (
        "request_audit", "tenant", "client", "eservice", "eservice_descriptor", "purpose", "agreement")})


def agreement_stamp_reconcile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    read_model = entities.agreement_event_upsert(t.agreement, t.agreement_event)
    return refresh.replace_table(spark, quality.stamp_differences(read_model, t.agreement),
                                 run_dir(spark, "findings"), "agreement_stamp_reconcile")


def tenant_namesakes(spark: SparkSession, root: str) -> DataFrame:
    return quality.tenant_namesakes(Tables(spark, root).tenant)


# ---------------------------------------------------------------- request-audit load

def _loaded_request_store(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    store = run_dir(spark, "request-audit")
    added = request_audit.load_request_audit(spark, Tables(spark, root).request_audit, store)
    return store, added


def request_audit_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _loaded_request_store(spark, root)[1]


def begin_request_rows(spark: SparkSession, root: str) -> DataFrame:
    return request_audit.read_audit_table(spark, _loaded_request_store(spark, root)[0], "begin")


def end_request_rows(spark: SparkSession, root: str) -> DataFrame:
    return request_audit.read_audit_table(spark, _loaded_request_store(spark, root)[0], "end")


def session_exchange_end_rows(spark: SparkSession, root: str) -> DataFrame:
    store = _loaded_request_store(spark, root)[0]
    return request_audit.read_audit_table(spark, store, "session_exchange_end")


def auth_server_end_rows(spark: SparkSession, root: str) -> DataFrame:
    store = _loaded_request_store(spark, root)[0]
    return request_audit.read_audit_table(spark, store, "auth_server_end")


def request_audit_rejects(spark: SparkSession, root: str) -> DataFrame:
    return request_audit.read_rejects(spark, _loaded_request_store(spark, root)[0])


def audit_archive(spark: SparkSession, root: str) -> DataFrame:
    path = run_dir(spark, "audit-archive")
    archive.write_audit_archive(Tables(spark, root).request_audit, path)
    return archive.read_audit_archive(spark, path)


# ---------------------------------------------------------------- token-audit load

def _loaded_token_store(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    store = run_dir(spark, "token-audit")
    added = token_audit.load_token_audit(spark, Tables(spark, root).token_audit, store)
    return store, added


def token_audit_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _loaded_token_store(spark, root)[1]


def client_assertion_rows(spark: SparkSession, root: str) -> DataFrame:
    return token_audit.read_table(spark, _loaded_token_store(spark, root)[0], "client_assertion")


def dpop_proof_rows(spark: SparkSession, root: str) -> DataFrame:
    return token_audit.read_table(spark, _loaded_token_store(spark, root)[0], "dpop")


def token_audit_rejects(spark: SparkSession, root: str) -> DataFrame:
    return token_audit.read_table(spark, _loaded_token_store(spark, root)[0], token_audit.QUARANTINE)


def token_schema_backfill(spark: SparkSession, root: str) -> DataFrame:
    return token_audit.schema_backfill(Tables(spark, root).token_audit)


def late_token_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return token_audit.late_token_deliveries(Tables(spark, root).token_audit)


def token_daily_load(spark: SparkSession, root: str) -> DataFrame:
    store, records = run_dir(spark, "daily-tokens"), Tables(spark, root).token_audit
    for day in daily_tokens.delivery_days(records):
        daily_tokens.load_token_day(spark, store, records, day)
    return daily_tokens.loaded_days(spark, store)


def bulk_load(spark: SparkSession, root: str) -> DataFrame:
    path = run_dir(spark, "bulk-load")
    rows = token_audit.token_rows(token_audit.earliest_deliveries(Tables(spark, root).token_audit))
    archive.bulk_write(rows.withColumn("issue_date", utc_date_of_ms("issued_at")), path, "issue_date")
    return spark.read.parquet(path).select(*rows.columns, "issue_date")


def typed_table_scan(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purpose_version")


# ---------------------------------------------------------------- refresh bookkeeping

def last_successful_refresh(spark: SparkSession, root: str) -> DataFrame:
    runs = lineage.last_successful_refresh(Tables(spark, root).mv_refresh_history)
    return refresh.replace_table(spark, runs, run_dir(spark, "last-refresh"), "last_refresh")


def refresh_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return lineage.refresh_duration_stats(Tables(spark, root).mv_refresh_history)


def stale_lineage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    shared_dir(spark)
    return lineage.stale_lineage(t.mv_catalog, t.mv_refresh_history)


def report_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh.refresh_all(spark, Tables(spark, root), run_dir(spark, "reports"))


def warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.run_warehouse(spark, Tables(spark, root), run_dir(spark, "warehouse"))


def _stored_unused_services(spark: SparkSession, t: Tables) -> str:
    path = run_dir(spark, "unused-services")
    incremental.store_unused_services(path, adoption.unused_services_by_producer(
        t.eservice, t.tenant, t.token_audit, t.agreement))
    return path


def changed_group_recompute(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    path = _stored_unused_services(spark, t)
    agreement = entities.agreement_event_upsert(t.agreement, t.agreement_event)
    changed = incremental.changed_agreements(t.agreement, agreement)
    producers = incremental.producers_of_agreements(changed, t.eservice, t.tenant, t.token_audit)
    return incremental.recompute_groups(spark, path, producers, t.eservice, t.tenant, t.token_audit, agreement)


def catalogue_change_refresh(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    path = _stored_unused_services(spark, t)
    eservice = incremental.service_states(t.eservice, t.eservice_event)
    producers = incremental.producers_of_services(t.eservice, eservice, t.tenant)
    return incremental.recompute_groups(spark, path, producers, eservice, t.tenant, t.token_audit, t.agreement)
