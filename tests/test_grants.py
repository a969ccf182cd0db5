"""Grants that disagree with themselves, agreements as known at issue, requests in progress; all rows are made up."""

from tessera.operators import grants, quality, traffic
from tests.builders import ms, table, ts


def test_every_mismatch_is_named(spark):
    right = dict(jwt_id="ok", client_id="c", organization_id="o", agreement_id="a", eservice_id="e",
                 descriptor_id="d", purpose_id="p", purpose_version_id="v", issued_at=0)
    wrong = {"org": dict(organization_id="x"), "service": dict(eservice_id="x"), "descriptor": dict(descriptor_id="x"),
             "purpose": dict(purpose_version_id="w"), "unknown": dict(agreement_id="?", client_id="?"),
             "delegated": dict(purpose_id="q", purpose_version_id="w", organization_id="x", client_id="?")}
    rows = [right, *({**right, "jwt_id": k, **v} for k, v in wrong.items()),
            {**right, "origin_file_reference": "1"}, {**right, "organization_id": "x", "origin_file_reference": "2"}]
    found = grants.token_grant_mismatches(
        table(spark, "token_audit", rows),
        table(spark, "agreement", [dict(id="a", consumer_id="o", eservice_id="e", descriptor_id="d", deleted=True)]),
        table(spark, "purpose", [dict(id="p", consumer_id="o", eservice_id="e"),
                                 dict(id="q", consumer_id="o", eservice_id="e", delegation_id="z")]),
        table(spark, "purpose_version", [dict(id="v", purpose_id="p"), dict(id="w", purpose_id="q")]),
        table(spark, "client", [dict(id="c", consumer_id="o")])).collect()
    assert {r.jwt_id: r.mismatches for r in found} == {
        "org": ["agreement_consumer", "purpose_consumer", "client_consumer"],
        "service": ["agreement_eservice", "purpose_eservice"], "descriptor": ["agreement_descriptor"],
        "purpose": ["purpose_version"]}


def test_state_known_when_a_token_was_issued(spark):
    hours = {"none": (1, "?"), "stored": (1, "a"), "same moment": (2, "a"), "stale": (3, "a"), "after": (5, "a")}
    tokens = table(spark, "token_audit", [dict(jwt_id=k, issued_at=ms(2025, 6, 1, h), agreement_id=a)
                                          for k, (h, a) in hours.items()])
    agreement = table(spark, "agreement", [dict(id="a", metadata_version=2, state="Active")])
    events = [(1, 2, 3, "Suspended", "x"), (2, 3, 2, "Archived", "x"), (3, 4, 4, "Active", "agreement.deleted"),
              (4, 5, 4, "Active", "x")]
    events = table(spark, "agreement_event", [
        dict(id="a", event_offset=o, received_at=ts(2025, 6, 1, h), metadata_version=v, state=s, event_type=t)
        for o, h, v, s, t in events + events[:1]])
    found = grants.tokens_without_active_agreement(tokens, agreement, events).collect()
    assert {r.jwt_id: (r.state_at_issue, r.known_since and r.known_since.hour) for r in found} == {
        "none": (None, None), "same moment": ("Suspended", 2), "stale": ("Suspended", 2), "after": ("Deleted", 4)}


def test_requests_in_progress_are_carried_over_periods(spark, monkeypatch):
    spans = [(0, 25), (10, 12), (12, 40), (26, 26), (41, 50)]
    rows = [dict(span_id=str(k), service="s", phase="END_REQUEST", timestamp=b, execution_time_ms=b - a)
            for k, (a, b) in enumerate(spans)]
    rows += [dict(rows[0]), dict(rows[0], span_id="x", execution_time_ms=-1), dict(rows[0], span_id="y", timestamp=None)]
    for period in (7, 3_600_000):
        monkeypatch.setattr(traffic, "PERIOD_MS", period)
        found = traffic.peak_concurrent_requests(table(spark, "request_audit", rows)).collect()
        assert [(r.requests, r.peak_requests, r.peak_at.microsecond) for r in found] == [(5, 3, 12_000)]


def test_every_rule_of_the_declared_tables(spark):
    rows = {"request_audit": [dict(span_id="1", phase="END_REQUEST", correlation_id="é" * 19, endpoint="x" * 256)] * 2
            + [dict(span_id="1", phase="BEGIN_REQUEST", timestamp=1, endpoint="é" * 127)],
            "agreement": [dict(id="a", stamps=[dict(kind=k) for k in ("x", "x", "y", None, None, "x")]),
                          dict(id="b", consumer_notes="é" * 1025)]}
    rows |= {t: [{c: "x" * 2049 for n, c, _ in quality.MAX_LENGTHS if n == t}, {}] for t in
             ("tenant", "client", "eservice", "eservice_descriptor", "purpose")}
    found = quality.load_constraint_violations({t: table(spark, t, r) for t, r in rows.items()}).collect()
    assert {r.violations for r in found if r.table_name != "agreement_stamp"} == {1} and len(found) == 15
    assert next(r.violations for r in found if r.table_name == "agreement_stamp") == 3


def test_equal_stamps_are_counted_on_each_side(spark):
    one, gone = dict(kind="k", who="w"), dict(kind="k", who="w", deleted=True)
    model = table(spark, "agreement", [dict(id="a", stamps=[one, one, gone]), dict(id="b", stamps=[one], deleted=True)])
    copy = table(spark, "agreement", [dict(id="a", stamps=[one]), dict(id="b", stamps=[one]), dict(id="c", stamps=[gone])])
    found = {(r.agreement_id, r.in_read_model, r.in_copy) for r in quality.stamp_differences(model, copy).collect()}
    assert found == {("a", 2, 1), ("b", 0, 1)}
    back = {(r.agreement_id, r.in_copy, r.in_read_model) for r in quality.stamp_differences(copy, model).collect()}
    assert back == found
