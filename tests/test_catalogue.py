"""The service catalogue: any cut into batches, replays, and files that a merge leaves alone."""

import os

import pytest

from tessera.plans import catalogue
from tessera.plans.buckets import BUCKETS
from tessera.sources.scan import Tables
from tests.builders import table
from tests.compare import duck_rows, spark_rows
from tessera.statements import statement


@pytest.fixture
def events(spark, odd):
    return Tables(spark, odd).eservice_event


def test_batches_and_replays_give_the_rows_of_a_single_merge(spark, odd, events, scratch_dir):
    cuts = events.selectExpr("percentile_approx(event_offset, array(0.2, 0.5))").first()[0]
    parts = [events.where(f"event_offset <= {cuts[0]}"), events.where(f"event_offset > {cuts[0]} "
             f"and event_offset <= {cuts[1]}"), events.where(f"event_offset > {cuts[1]}")]
    for batch in (parts[0], parts[0], parts[1], parts[0].union(parts[1]), parts[2], events):
        catalogue.merge_catalogue_events(spark, scratch_dir, batch)
    wanted = duck_rows(odd, statement("tessera.plans", "eservice_event_apply"))[1]
    assert spark_rows(catalogue.catalogue_keys(spark, scratch_dir)) == wanted


def files(folder):
    return {os.path.join(path, f) for path, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, events, scratch_dir):
    catalogue.merge_catalogue_events(spark, scratch_dir, events)
    before = files(scratch_dir)
    newer = events.orderBy("id").limit(1).selectExpr(
        "event_offset + 1000000 event_offset", "10000 metadata_version", "* except (event_offset, metadata_version)")
    catalogue.merge_catalogue_events(spark, scratch_dir, newer)
    gone = before - files(scratch_dir)
    assert 0 < len(gone) <= len(catalogue.KEYS)
    assert len(before) > BUCKETS
    catalogue.merge_catalogue_events(spark, scratch_dir, events)
    assert before - files(scratch_dir) == gone


def test_elements_repeat_vanish_and_come_back(spark, scratch_dir):
    def event(offset, version, descriptors, kind="eservice.updated", service="s"):
        return dict(event_offset=offset, metadata_version=version, event_type=kind, id=service,
                    descriptors=descriptors)

    def descriptor(name, documents=(), attributes=(), state=None):
        return {"id": name, "state": state, "documents": [{"id": d} for d in documents],
                "attributes": [{"attribute_id": a, "group_id": g} for a, g in attributes]}

    rows = [event(1, None, [descriptor("a", ["x", "x", None], [("k", 0), ("k", 1), ("k", None)])]),
            event(2, None, [descriptor("never")]),  # a null version isn't above another
            event(3, 5, [descriptor("b"), descriptor(None, ["lost"]), None]),
            event(4, 5, [descriptor("never")]),
            event(5, 6, [descriptor("a", ["y"], state="Published")]),
            event(1, 1, None, "eservice.deleted", "t"), event(2, 2, [descriptor("c")], "eservice.deleted", "t")]
    catalogue.merge_catalogue_events(spark, scratch_dir, table(spark, "eservice_event", rows))
    found = {tuple(r)[1:] for r in catalogue.catalogue_keys(spark, scratch_dir).collect()}
    assert found == {
        ("s", None, None, None, 6, False), ("s", "a", None, None, 6, False), ("s", "b", None, None, 5, True),
        ("s", "a", "x", None, None, True), ("s", "a", "y", None, 6, False), ("s", "a", "k", 0, None, True),
        ("s", "a", "k", 1, None, True), ("t", None, None, None, 2, True), ("t", "c", None, None, 2, True)}
    stored = catalogue.read_catalogue(spark, scratch_dir, catalogue.DESCRIPTOR)
    assert stored.where("descriptor_id = 'a'").first().state == "Published"


def test_a_busy_service_is_ordered_over_ranges_of_offsets(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(catalogue, "OFFSETS", 10)
    rows = [dict(event_offset=k, metadata_version=(k * 7) % 50, id="s", event_type="e", descriptors=[])
            for k in range(100)]
    applied = catalogue.applied_events(table(spark, "eservice_event", rows), None)
    best, wanted = -1, []
    for r in rows:
        if r["metadata_version"] > best:
            best = r["metadata_version"]
            wanted.append(r["event_offset"])
    assert sorted(r.event_offset for r in applied.collect()) == wanted


def test_no_events(spark, events, scratch_dir):
    catalogue.merge_catalogue_events(spark, scratch_dir, events.limit(0))
    assert catalogue.catalogue_keys(spark, scratch_dir).count() == 0
