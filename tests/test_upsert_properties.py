"""The agreement upsert does not depend on event order, batching or replays."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import entities
from tests.builders import table
from tests.compare import spark_rows

EVENTS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 4),
                            st.sampled_from(["agreement.updated", "agreement.deleted"]),
                            st.sampled_from(["Active", "Suspended", None])),
                  min_size=1, max_size=12)


def _events(spark, rows):
    return table(spark, "agreement_event", [
        {"event_offset": i, "id": a, "metadata_version": v, "event_type": t, "state": s, "stamps": [],
         "producer_id": "P", "consumer_id": "C"} for i, (a, v, t, s) in enumerate(rows)])


@settings(max_examples=15, deadline=None)
@given(EVENTS, st.randoms(use_true_random=False), st.integers(1, 4))
def test_any_split_and_order_gives_the_same_state(spark, rows, rnd, parts):
    stored = table(spark, "agreement", [{"id": "a", "metadata_version": 2, "state": "Draft",
                                         "stamps": [], "deleted": None}])
    events = _events(spark, rows)
    whole = spark_rows(entities.agreement_event_upsert(stored, events))
    shuffled = events.collect()
    rnd.shuffle(shuffled)
    state = entities.merge_keyed(entities.keyed_snapshots(stored, events.limit(0)))
    for k in range(parts):
        chunk = spark.createDataFrame(shuffled[k::parts], events.schema)
        state = entities.merge_keyed(state.unionByName(entities.keyed_snapshots(None, chunk)))
    replayed = entities.merge_keyed(state.unionByName(entities.keyed_snapshots(None, events)))
    assert spark_rows(entities.unkey(state)) == whole
    assert spark_rows(entities.unkey(replayed)) == whole
