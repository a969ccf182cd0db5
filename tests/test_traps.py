"""Hand-computed cases for the rules that are easy to misread."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators import adoption, capacity, checks, entities, traffic
from tessera.plans import lineage
from tests.builders import ms, table, ts


def _tenants(spark, *rows):
    return table(spark, "tenant", [{"id": i, "name": n, "deleted": d} for i, n, d in rows])


# ---------------------------------------------------------------- quota bookings

def _booking_world(spark, descriptors, bookings):
    tenant = _tenants(spark, ("P", "Producer", None), ("C", "Consumer", True))
    eservice = table(spark, "eservice", [{"id": "A", "name": "alpha", "producer_id": "P"},
                                         {"id": "B", "name": "beta", "producer_id": "P"}])
    desc = table(spark, "eservice_descriptor", [
        {"id": d, "eservice_id": e, "state": st, "daily_calls_total": q, "daily_calls_per_consumer": q}
        for d, e, st, q in descriptors])
    agreement = table(spark, "agreement", [
        {"id": f"ag{i}", "eservice_id": e, "descriptor_id": d, "producer_id": "P", "consumer_id": "C",
         "state": "Active", "stamps": []} for i, (e, d, _) in enumerate(bookings)])
    purpose = table(spark, "purpose", [{"id": f"pu{i}", "eservice_id": e, "consumer_id": "C",
                                        "suspended_by_consumer": None}
                                       for i, (e, _, _) in enumerate(bookings)])
    version = table(spark, "purpose_version", [{"id": f"v{i}", "purpose_id": f"pu{i}", "state": "Active",
                                                "daily_calls": n} for i, (_, _, n) in enumerate(bookings)])
    return desc, eservice, agreement, purpose, version, tenant


def test_bookings_reach_every_service_of_the_producer(spark):
    world = _booking_world(spark, [("dA", "A", "Published", 100), ("dB", "B", "Published", 100)],
                           [("A", "dA", 30)])
    by_service = {r.eservice_id: (r.consumers_declared_daily_calls_sum, r.total_booked_percentage)
                  for r in capacity.overbooking_by_service(*world).collect()}
    assert by_service == {"A": (30, 30), "B": (30, 30)}
    matched = {r.eservice_id for r in capacity.overbooking_descriptor_match(*world).collect()}
    assert matched == {"A"}
    assert capacity.quota_bookings(*world).count() == 2


def test_each_eligible_descriptor_counts_the_bookings_again(spark):
    world = _booking_world(spark, [("dA", "A", "Published", 100), ("dA2", "A", "Deprecated", 50),
                                   ("dB", "B", "Draft", 100)], [("A", "dA", 30)])
    rows = {r.eservice_id: r for r in capacity.overbooking_by_service(*world).collect()}
    assert set(rows) == {"A"}
    a = rows["A"]
    assert (a.consumers_declared_daily_calls_sum, a.eservice_declared_daily_calls_total,
            a.total_booked_percentage) == (60, 50, 120)


def test_integer_percentage_truncates_and_zero_quota_is_null(spark):
    two_of_three = _booking_world(spark, [("dA", "A", "Published", 3)], [("A", "dA", 2)])
    assert capacity.overbooking_by_service(*two_of_three).first().total_booked_percentage == 66
    zero = _booking_world(spark, [("dA", "A", "Published", 0)], [("A", "dA", 2)])
    assert capacity.overbooking_by_service(*zero).first().total_booked_percentage is None
    per_consumer = capacity.overbooking_by_service_consumer(*zero).first()
    assert per_consumer.consumer_booked_percentage is None and per_consumer.consumer_name == "Consumer"


# ---------------------------------------------------------------- token-call checks

def _calls(spark, calls):
    return table(spark, "request_audit", [
        {"span_id": s, "correlation_id": c, "service": "authorization-server", "phase": "END_REQUEST",
         "timestamp": t, "execution_time_ms": 10, "http_response_status": 200, "client_id": "k"}
        for s, c, t in calls])


def _tokens(spark, tokens):
    return table(spark, "token_audit", [{"jwt_id": j, "correlation_id": c, "issued_at": t,
                                         "origin_file_reference": f"f{i}"}
                                        for i, (j, c, t) in enumerate(tokens)])


def _counters(df):
    return [(r.token_without_related_call, r.token_issued_without_correlation_id,
             r.calls_associated_to_more_than_one_token) for r in df.collect()]


def test_token_without_correlation_id(spark):
    tokens = _tokens(spark, [("t1", None, ms(2025, 6, 1, 10, 0, 5))])
    calls = _calls(spark, [("s0", "other", ms(2025, 6, 1, 12, 0))])
    assert _counters(checks.token_call_checks(tokens, calls)) == [(1, 0, 0)]
    assert _counters(checks.token_call_checks(tokens, calls, strict=True)) == [(1, 1, 0)]


def test_token_with_two_calls_goes_negative(spark):
    tokens = _tokens(spark, [("t1", "c1", ms(2025, 6, 1, 10, 0, 5)),
                             ("t1", "c1", ms(2025, 6, 1, 10, 0, 5))])  # redelivered copy
    calls = _calls(spark, [("s1", "c1", ms(2025, 6, 1, 10, 0, 20)), ("s2", "c1", ms(2025, 6, 1, 10, 0, 40)),
                           ("s2", "c1", ms(2025, 6, 1, 10, 0, 40))])  # repeated message
    assert _counters(checks.token_call_checks(tokens, calls)) == [(-1, 0, 1)]
    assert _counters(checks.token_call_checks(tokens, calls, strict=True)) == [(0, 0, 1)]


# ---------------------------------------------------------------- calls per minute and trailing periods

def _named_calls(spark, rows):
    client = table(spark, "client", [{"id": "k", "consumer_id": "C", "name": "app"},
                                     {"id": "k2", "consumer_id": "C2", "name": "app"}])
    tenant = _tenants(spark, ("C", "Same name", None), ("C2", "Same name", True))
    audit = table(spark, "request_audit", [
        {"span_id": f"s{i}", "service": "authorization-server", "phase": "END_REQUEST", "timestamp": t,
         "execution_time_ms": e, "http_response_status": st, "client_id": k}
        for i, (t, e, st, k) in enumerate(rows)])
    return audit, client, tenant


def test_status_classes_and_start_minute(spark):
    audit, client, tenant = _named_calls(spark, [(ms(2025, 6, 1, 10, 1, 0, 100000), 200, 302, "k"),
                                                 (ms(2025, 6, 1, 10, 1, 0), None, 200, "k")])
    rows = traffic.auth_calls_per_minute(audit, client, tenant).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.minute_slot == dt.datetime(2025, 6, 1, 10, 0)
    assert (r.calls_quantity, r.total_execution_time) == (1, 200)
    assert (r.quantity_2xx, r.quantity_4xx, r.quantity_5xx, r.total_2xx_execution_time) == (0, 0, 0, 0)


def test_trailing_periods_include_the_current_minute(spark):
    audit, client, tenant = _named_calls(spark, [
        (ms(2025, 6, 1, 10, 4, 10), 0, 200, "k"), (ms(2025, 6, 1, 10, 5, 10), 0, 200, "k2"),
        (ms(2025, 6, 1, 10, 20, 10), 0, 500, "k")])
    per_minute = traffic.auth_calls_per_minute(audit, client, tenant)
    as_of = dt.datetime(2025, 6, 1, 10, 20, 30, tzinfo=dt.timezone.utc)
    got = {r.period_length_minutes: r.calls_quantity
           for r in traffic.auth_recent_calls(per_minute, as_of).collect()}
    assert got == {15: 2, 30: 3, 45: 3}
    half = {r.period_length_minutes: r.calls_quantity
            for r in traffic.auth_recent_calls(per_minute, as_of, include_current=False).collect()}
    assert half == {15: 1, 30: 2, 45: 2}


# ---------------------------------------------------------------- adoption

def test_never_used_client_is_minus_one_at_the_epoch(spark):
    client = table(spark, "client", [{"id": "k", "consumer_id": "C", "name": "app"}])
    tenant = _tenants(spark, ("C", "Org", False))
    tokens = _tokens(spark, [])
    r = adoption.client_last_token(client, tenant, tokens).first()
    assert (r.last_issued_at, r.last_issued_at_ts) == (-1, dt.datetime(1970, 1, 1))


def test_delay_counts_second_boundaries_and_mean_truncates(spark):
    tenant = _tenants(spark, ("P", "Prod", None))
    stamp = {"kind": "activation", "when": ts(2025, 6, 1, 0, 0, 0, 900000), "deleted": None}
    dead = {"kind": "activation", "when": ts(2025, 5, 1), "deleted": True}
    agreement = table(spark, "agreement", [
        {"id": a, "eservice_id": "E", "producer_id": "P", "consumer_id": "P", "state": "Active",
         "stamps": [stamp, dead]} for a in ("a1", "a2")])
    base = ms(2025, 6, 1)
    tokens = _tokens(spark, [("t1", None, base + 1100), ("t2", None, base + 2000)])
    tokens = tokens.withColumn("agreement_id", F.when(F.col("jwt_id") == "t1", "a1").otherwise("a2"))
    r = adoption.first_token_delay(agreement, tenant, tokens).first()
    assert (r.avg_first_token_delta_time__seconds, r.num_of_agreement) == (1, 2)


def test_namesakes_merge_and_percent_rounds_half_up(spark):
    tenant = _tenants(spark, ("T1", "Twins", None), ("T2", "Twins", False), ("T3", "twins", None))
    client = table(spark, "client", [{"id": i, "consumer_id": c, "name": "x"}
                                     for i, c in (("k1", "T1"), ("k2", "T1"), ("k3", "T2"))])
    tokens = _tokens(spark, [("t1", None, 1)]).withColumn("client_id", F.lit("k1"))
    rows = adoption.unused_clients_by_consumer(client, tenant, tokens).collect()
    assert [(r.consumer_name, r.client__count, r.client_not_used__count, str(r.client_not_used__percent))
            for r in rows] == [("Twins", 3, 2, "66.67")]


def test_one_unused_of_32_is_3_13(spark):
    tenant = _tenants(spark, ("T", "Org", None))
    client = table(spark, "client", [{"id": f"k{i}", "consumer_id": "T", "name": "x"} for i in range(32)])
    tokens = _tokens(spark, [(f"t{i}", None, 1) for i in range(31)])
    tokens = tokens.withColumn("client_id", F.concat(F.lit("k"), F.substring("jwt_id", 2, 5)))
    r = adoption.unused_clients_by_consumer(client, tenant, tokens).first()
    assert str(r.client_not_used__percent) == "3.13"


def _service_world(spark, agreement_rows):
    tenant = _tenants(spark, ("P", "Prod", None), ("C", "Cons", None))
    eservice = table(spark, "eservice", [{"id": "E", "name": "svc", "producer_id": "P"}])
    agreement = table(spark, "agreement", [dict(r, stamps=[]) for r in agreement_rows])
    tokens = (_tokens(spark, [("t1", None, ms(2025, 6, 2))])
              .withColumn("eservice_id", F.lit("E")).withColumn("agreement_id", F.lit("ag"))
              .withColumn("purpose_version_id", F.lit("v1")))
    return eservice, tenant, tokens, agreement


def test_deleted_agreement_counts_for_last_use_not_for_usage(spark):
    eservice, tenant, tokens, agreement = _service_world(spark, [
        {"id": "ag", "producer_id": "P", "consumer_id": "C", "deleted": True}])
    assert adoption.unused_services_by_producer(eservice, tenant, tokens, agreement).first() \
        .eservice_not_used_by_others__count == 1
    assert adoption.service_last_token(eservice, tenant, tokens, agreement).first().last_issued_at \
        == ms(2025, 6, 2)


def test_self_use_leaves_a_service_unused_but_a_subscription_used(spark):
    eservice, tenant, tokens, agreement = _service_world(spark, [
        {"id": "ag", "producer_id": "P", "consumer_id": "P"}])
    assert adoption.unused_services_by_producer(eservice, tenant, tokens, agreement).first() \
        .eservice_not_used_by_others__count == 1
    purpose = table(spark, "purpose", [{"id": "pu", "eservice_id": "E", "consumer_id": "P"}])
    version = table(spark, "purpose_version", [{"id": "v1", "purpose_id": "pu", "state": "Active"},
                                               {"id": "v0", "purpose_id": "pu", "state": "Archived"}])
    r = adoption.subscription_usage(purpose, version, tenant, tokens).first()
    assert (r.used_eservices, r.subscribed_eservices) == (1, 1)
    only_old = tokens.replace({"v1": "v0"}, subset=["purpose_version_id"])
    r = adoption.subscription_usage(purpose, version, tenant, only_old).first()
    assert (r.used_eservices, r.subscribed_eservices) == (0, 1)


# ---------------------------------------------------------------- latency

def test_latency_uses_rome_date_of_the_begin_second(spark):
    begin = ms(2024, 3, 31, 22, 30)
    audit = table(spark, "request_audit", [
        {"span_id": "s1", "service": "api", "endpoint": "/x", "http_method": "get", "phase": "BEGIN_REQUEST",
         "timestamp": begin},
        {"span_id": "s1", "service": "api", "endpoint": "/x", "phase": "END_REQUEST", "timestamp": begin + 250,
         "execution_time_ms": 240, "http_response_status": 200},
        {"span_id": "s2", "service": "api", "endpoint": "/x", "phase": "BEGIN_REQUEST", "timestamp": begin}])
    rows = [tuple(r) for r in traffic.endpoint_latency(audit).collect()]
    assert rows == [(2024, 4, 1, "api", "/x", "get", 250)]


# ---------------------------------------------------------------- lineage and run log

def test_lineage_walk_keeps_longest_distance_and_seed_flag(spark):
    def row(name, stale, state, deps):
        return {"database_name": "analytics", "schema_name": "views", "name": name, "state": state,
                "is_stale": stale, "depends_on": [{"schema_name": "views", "name": d} for d in deps]}
    catalog = table(spark, "mv_catalog", [row("mv_00_a", "t", 0, []), row("mv_01_b", "f", 1, ["mv_00_a"]),
                                          row("mv_02_d", "f", 1, ["mv_01_b", "mv_00_a"]),
                                          row("helper", "f", 1, ["mv_02_d"])])
    history = table(spark, "mv_refresh_history", [
        {"database_name": "analytics", "schema_name": "views", "mv_name": "mv_00_a", "status": s,
         "refresh_type": "Auto", "start_time": dt.datetime(2025, 6, 1, h), "end_time": None, "duration": 1}
        for s, h in (("Refresh successfully rebuilt", 9), ("Refresh failed", 10))])
    got = {r.mv_name: (r.dist, r.incremental_refresh_not_supported)
           for r in lineage.stale_lineage(catalog, history).collect()}
    assert got == {"mv_00_a": (0, True), "mv_01_b": (1, True), "mv_02_d": (2, True)}
    latest = lineage.stale_lineage(catalog, history).filter("mv_name = 'mv_00_a'").first()
    assert latest.last_refresh_start_time == dt.datetime(2025, 6, 1, 10)
    success = lineage.last_successful_refresh(history).first()
    assert success.start_time == dt.datetime(2025, 6, 1, 9)


def test_tied_starts_go_to_the_later_end(spark):
    history = table(spark, "mv_refresh_history", [
        {"database_name": "analytics", "schema_name": "views", "mv_name": "mv_00_a",
         "status": "Refresh successfully rebuilt", "refresh_type": "Auto",
         "start_time": dt.datetime(2025, 6, 1, 9), "end_time": dt.datetime(2025, 6, 1, 9, m), "duration": m}
        for m in (1, 2)])
    assert lineage.last_successful_refresh(history).first().end_time == dt.datetime(2025, 6, 1, 9, 2)


# ---------------------------------------------------------------- versioned upsert

def test_highest_version_wins_whatever_the_arrival_order(spark):
    agreement = table(spark, "agreement", [])
    events = table(spark, "agreement_event", [
        {"event_offset": o, "event_type": t, "metadata_version": v, "id": "a", "state": s, "stamps": [],
         "producer_id": "P", "consumer_id": "C"}
        for o, v, t, s in ((1, 1, "agreement.created", "Draft"), (2, 3, "agreement.deleted", "Active"),
                           (3, 2, "agreement.updated", "Pending"), (3, 2, "agreement.updated", "Pending"))])
    r = entities.agreement_event_upsert(agreement, events).first()
    assert (r.metadata_version, r.deleted, r.state) == (3, True, "Active")
    moves = {(m.from_state, m.to_state): m.transitions
             for m in entities.agreement_state_transitions(agreement, events).collect()}
    assert moves == {(None, "Draft"): 1, ("Draft", "Deleted"): 1}
