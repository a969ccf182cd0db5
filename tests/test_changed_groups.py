"""Reports that are kept current: only touched files change, old groups go, repeats change nothing."""

import os

import pytest

from tessera.operators import adoption, traffic
from tessera.plans import extremes, incremental
from tests.builders import table
from tests.compare import spark_rows


def files(folder):
    return {os.path.join(path, f) for path, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.fixture
def platform(spark):
    tenants = [dict(id=f"t{k}", name=f"tenant {k % 20}") for k in range(25)]
    services = [dict(id=f"s{k}", producer_id=f"t{k}", metadata_version=1, name="s") for k in range(22)]
    agreements = [dict(id="a1", consumer_id="t9", producer_id="t1"), dict(id="a2", consumer_id="t2", producer_id="t2")]
    tokens = [dict(jwt_id=str(k), eservice_id=f"s{1 + k % 2}", agreement_id=f"a{1 + k % 2}", client_id=f"c{k % 3}",
                   issued_at=k, correlation_id=f"r{k % 4}") for k in range(12)]
    clients = [dict(id="c0", name="c", consumer_id="t3"), dict(id="c7", name="c", consumer_id="t3")]
    return {name: table(spark, name, rows) for name, rows in (
        ("tenant", tenants), ("eservice", services), ("agreement", agreements), ("token_audit", tokens),
        ("client", clients))}


def test_a_service_moves_and_another_goes(spark, platform, scratch_dir):
    t = platform
    incremental.store_unused_services(scratch_dir, adoption.unused_services_by_producer(
        t["eservice"], t["tenant"], t["token_audit"], t["agreement"]))
    before = files(scratch_dir)
    events = table(spark, "eservice_event", [
        dict(id="s7", event_offset=1, metadata_version=2, producer_id="t8", event_type="eservice.updated", name="s"),
        dict(id="s9", event_offset=2, metadata_version=3, producer_id="t9", event_type="eservice.deleted", name="s"),
        dict(id="s5", event_offset=3, metadata_version=1, producer_id="t6", event_type="eservice.updated", name="s"),
        dict(id="new", event_offset=4, producer_id="t24", event_type="eservice.added", name="s")])
    after = incremental.service_states(t["eservice"], events)
    names = incremental.producers_of_services(t["eservice"], after, t["tenant"])
    assert {r[0] for r in names.collect()} == {"tenant 7", "tenant 8", "tenant 9", "tenant 4"}
    stored = incremental.recompute_groups(spark, scratch_dir, names, after, t["tenant"], t["token_audit"], t["agreement"])
    assert spark_rows(stored) == spark_rows(
        adoption.unused_services_by_producer(after, t["tenant"], t["token_audit"], t["agreement"]))
    assert "tenant 7" not in {r.producer_name for r in stored.collect()}
    assert 0 < len(before - files(scratch_dir)) <= 4
    current = files(scratch_dir)
    incremental.recompute_groups(spark, scratch_dir, names.limit(0), after, t["tenant"], t["token_audit"], t["agreement"])
    assert files(scratch_dir) == current


def test_last_use_in_any_order_and_twice(spark, platform, scratch_dir):
    t = platform
    halves = [t["token_audit"].where("issued_at >= 6"), t["token_audit"].where("issued_at < 7")]
    for batch in (*halves, halves[0]):
        report = extremes.fold_last_use(spark, scratch_dir, batch, t["client"], t["eservice"], t["agreement"], t["tenant"])
    found = {r.id: r.last_issued_at for r in report.collect()}
    assert len(found) == 24 and {k: v for k, v in found.items() if v >= 0} == {"c0": 9, "s1": 10}


def test_addresses_meet_tokens_of_any_batch(spark, platform, scratch_dir):
    calls = table(spark, "request_audit", [
        dict(span_id=str(k), phase="BEGIN_REQUEST", service="authorization-server", timestamp=k, correlation_id=f"r{k % 5}",
             requester_ip_address=None if k % 3 else "ip") for k in range(30)])
    tokens = platform["token_audit"]
    wanted = spark_rows(traffic.client_ip_spans(calls, tokens))
    none = calls.limit(0), tokens.limit(0)
    for requests, issued in ((calls.where("timestamp > 20"), none[1]), (none[0], tokens.where("issued_at < 5")),
                             (calls.where("timestamp <= 20"), tokens), (calls, none[1])):
        spans = extremes.fold_ip_spans(spark, scratch_dir, requests, issued)
    assert spark_rows(spans) == wanted and len(wanted) == 6
    assert spark.read.parquet(f"{scratch_dir}/holders").count() == 12
