"""Merges into stored tables, deduplicating appends and snapshot flattening."""

import datetime as dt

from tessera.operators import entities
from tessera.plans import refresh
from tessera.plans.buckets import read_buckets
from tessera.plans.maintenance import (AGREEMENTS, STAMPS, dedup_append, flatten_snapshot,
                                       merge_agreement_events)
from tessera.sources.scan import Tables


def test_dedup_append_drops_batch_repeats_and_stored_keys(spark):
    d = dt.date
    stored = spark.createDataFrame([("a", d(2025, 6, 1)), ("old", d(2025, 1, 1))], "k string, day date")
    batch = spark.createDataFrame([("a", d(2025, 6, 1)), ("b", d(2025, 6, 2)), ("b", d(2025, 6, 2)),
                                   ("old", d(2025, 6, 3))], "k string, day date")
    assert sorted(r.k for r in dedup_append(stored, batch, ["k"], "day").collect()) == ["b"]
    bounded = dedup_append(stored, batch, ["k"], "day", tolerance_days=0)
    assert sorted(r.k for r in bounded.collect()) == ["b", "old"]
    assert dedup_append(stored, batch, ["k"], "day").union(dedup_append(None, batch, ["k"], "day")) \
        .count() == 4
    assert dedup_append(batch, batch, ["k"], "day").count() == 0


def test_flatten_passes_root_key_and_version_down(spark, odd):
    agreement = Tables(spark, odd).agreement
    tables = flatten_snapshot(agreement)
    assert set(tables) == {"root", "stamps"}
    assert "stamps" not in tables["root"].columns
    stamps = tables["stamps"]
    assert stamps.columns[:2] == ["parent_id", "metadata_version"]
    expected = agreement.selectExpr("sum(size(stamps))").first()[0]
    assert stamps.count() == expected


def test_stored_agreements_and_stamps_after_two_batches_and_a_replay(spark, odd, scratch_dir):
    t = Tables(spark, odd)
    middle = t.agreement_event.selectExpr("percentile_approx(event_offset, 0.5)").first()[0]
    early = t.agreement_event.where(t.agreement_event.event_offset <= middle)
    late = t.agreement_event.where(t.agreement_event.event_offset > middle)
    for batch in (early, late, early):
        merge_agreement_events(spark, scratch_dir, t.agreement, batch)
    wanted = {AGREEMENTS: entities.agreement_event_upsert(t.agreement, t.agreement_event),
              STAMPS: entities.agreement_stamp_cascade(t.agreement, t.agreement_event)}
    for name, whole in wanted.items():
        stored = read_buckets(spark, f"{scratch_dir}/{name}").select(*whole.columns)
        assert stored.exceptAll(whole).count() == whole.exceptAll(stored).count() == 0


def test_replace_table_may_read_what_it_replaces(spark, scratch_dir):
    refresh.replace_table(spark, spark.range(3), scratch_dir, "ids")
    stored = refresh.read_report(spark, scratch_dir, "ids")
    refresh.replace_table(spark, stored.where("id > 0"), scratch_dir, "ids")
    assert refresh.read_report(spark, scratch_dir, "ids").count() == 2
