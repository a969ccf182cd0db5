"""Entity maintenance: versioned upsert of agreement snapshots and their stamps.

Snapshots of one agreement form a sequence: the stored row first, then its
change events by ascending ``event_offset``.  A row replaces the current state
only when its ``metadata_version`` is strictly higher, so the final state is the
earliest row carrying the highest version.  That is an ordinary ``max`` over a
struct whose first fields are the ordering key, which Spark computes with
partial aggregation: an agreement with very many events is folded map-side
instead of being sorted in one task, and replaying or re-splitting the events
cannot change the result (redeliveries are identical and tie on the key).

Nothing is removed: a deletion event keeps the agreement as a row with
``deleted`` set, and stamps a newer snapshot drops are marked deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.schemas import AGREEMENT_COLUMNS, schema

DELETED_EVENT = "agreement.deleted"

# Agreement columns compared by reconciliation: metadata_version through suspended_at.
COMPARED_COLUMNS = AGREEMENT_COLUMNS[1:AGREEMENT_COLUMNS.index("suspended_at") + 1]

STAMP_COLUMNS = ["agreement_id", "metadata_version", "who", "delegation_id", "when", "kind", "deleted"]


def snapshot_sequence(agreement: DataFrame, agreement_event: DataFrame) -> DataFrame:
    """Stored rows and change events as one sequence of agreement snapshots.

    ``seq_stored`` is 1 for the stored row, which comes first; ``seq_offset`` is
    the event offset (NULL for the stored row).  ``deleted`` is the stored flag,
    or for an event whether it is a deletion.
    """
    body = [c for c in AGREEMENT_COLUMNS if c != "deleted"]
    stored = agreement.select(*body, "deleted", "stamps",
                              F.lit(1).alias("seq_stored"), F.lit(None).cast("long").alias("seq_offset"),
                              F.lit(None).cast("string").alias("event_type"))
    events = agreement_event.select(*body, (F.col("event_type") == DELETED_EVENT).alias("deleted"),
                                    "stamps", F.lit(0).alias("seq_stored"),
                                    F.col("event_offset").alias("seq_offset"), "event_type")
    return stored.unionByName(events)


def _winner_key() -> Column:
    # Highest version wins (NULL lowest); on a tie the stored row, then the earliest event.
    return F.struct(F.col("metadata_version").alias("v"), F.col("seq_stored").alias("s"),
                    (-F.coalesce(F.col("seq_offset"), F.lit(0))).alias("o"))


def keyed_snapshots(agreement: DataFrame | None, agreement_event: DataFrame) -> DataFrame:
    """Each snapshot as ``(id, w)`` where ``w`` is (ordering key, row): the unit of merging."""
    cols = AGREEMENT_COLUMNS + ["stamps"]
    if agreement is None:
        agreement = agreement_event.sparkSession.createDataFrame([], schema("agreement"))
    seq = snapshot_sequence(agreement, agreement_event)
    return seq.select("id", F.struct(_winner_key().alias("k"),
                                     F.struct(*[F.col(c) for c in cols]).alias("row")).alias("w"))


def merge_keyed(keyed: DataFrame) -> DataFrame:
    """The winning snapshot per id; associative, so states and batches merge in any order."""
    return keyed.groupBy("id").agg(F.max("w").alias("w"))


def unkey(keyed: DataFrame) -> DataFrame:
    """Agreement table rows from merged ``(id, w)`` snapshots."""
    return keyed.select(*[F.col("w.row")[c].alias(c) for c in AGREEMENT_COLUMNS + ["stamps"]])


def agreement_event_upsert(agreement: DataFrame, agreement_event: DataFrame) -> DataFrame:
    """Final agreement table after applying snapshot events; one row per id."""
    return unkey(merge_keyed(keyed_snapshots(agreement, agreement_event)))


def applied_snapshots(agreement: DataFrame, agreement_event: DataFrame) -> DataFrame:
    """The snapshots that replaced an agreement's state, in order, with ``step`` 1, 2, ...

    A snapshot is applied when its version exceeds every earlier one of its id
    (the stored row always is).  A running maximum over the id's ordered rows
    decides it, after events that can never apply are dropped; only the key
    columns, state and stamps travel.
    """
    cols = ["id", "metadata_version", "state", "deleted", "stamps", "event_type", "seq_stored",
            "seq_offset"]
    seq = snapshot_sequence(agreement, agreement_event).select(*cols)
    stored = seq.filter(F.col("seq_stored") == 1).dropDuplicates(["id"])
    # Only the earliest event of each (id, version) above the stored version can ever apply;
    # reducing to those first is a partial aggregation, so a hot id shrinks before the window.
    floor = stored.select("id", F.col("metadata_version").alias("stored_version"))
    candidates = (seq.filter(F.col("seq_stored") == 0).join(floor, "id", "left")
                  .filter(F.col("stored_version").isNull() & F.col("id").isNotNull()
                          | (F.col("metadata_version") > F.col("stored_version")))
                  .groupBy("id", "metadata_version")
                  .agg(F.min_by(F.struct(*[c for c in cols if c not in ("id", "metadata_version")]),
                                F.col("seq_offset")).alias("e"))
                  .select("id", "metadata_version", "e.*"))
    seq = stored.unionByName(candidates.select(*cols))
    order = Window.partitionBy("id").orderBy(F.desc("seq_stored"), F.asc("seq_offset"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    version, prior = F.col("metadata_version"), F.col("prior_max")
    higher = (version > prior) | (prior.isNull() & version.isNotNull())
    applied = (seq.withColumn("prior_max", F.max("metadata_version").over(before))
               .withColumn("position", F.row_number().over(order))
               .filter((F.col("position") == 1) | higher))
    return applied.withColumn("step", F.row_number().over(order)).drop("prior_max", "position")


def agreement_state_transitions(agreement: DataFrame, agreement_event: DataFrame) -> DataFrame:
    """Counts of state changes between consecutive applied snapshots."""
    snaps = applied_snapshots(agreement, agreement_event)
    state = F.when(F.col("event_type") == DELETED_EVENT, F.lit("Deleted")).otherwise(F.col("state"))
    order = Window.partitionBy("id").orderBy("step")
    moves = (snaps.withColumn("to_state", state)
             .withColumn("from_state", F.lag("to_state").over(order))
             .filter((F.col("step") > 1) & ~F.col("from_state").eqNullSafe(F.col("to_state"))
                     | ((F.col("step") == 1) & (F.col("seq_stored") == 0))))
    return (moves.groupBy("from_state", "to_state")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("id").alias("agreements")))


def best_stamp_per_kind(stamps: Column) -> Column:
    """One stamp per kind within a snapshot: a live one with the latest ``when`` first.

    Done inside the row with higher-order functions, so flattening needs no
    shuffle at all.
    """
    kinds = F.array_distinct(F.transform(stamps, lambda s: s["kind"]))

    def best(k):
        same = F.filter(stamps, lambda s: s["kind"].eqNullSafe(k))
        ranked = F.transform(same, lambda s: F.struct(
            (~F.coalesce(s["deleted"], F.lit(False))).alias("live"), s["when"].alias("w"),
            s.alias("stamp")))
        return F.array_max(ranked)["stamp"]

    return F.transform(kinds, best)


def agreement_stamp_flatten(agreement: DataFrame) -> DataFrame:
    """The agreement-stamp child table: one row per (agreement, kind) of each snapshot."""
    return (agreement
            .select(F.col("id").alias("agreement_id"), "metadata_version",
                    F.inline(best_stamp_per_kind(F.col("stamps"))))
            .select(*STAMP_COLUMNS))


def agreement_stamp_cascade(agreement: DataFrame, agreement_event: DataFrame) -> DataFrame:
    """Stamps maintained through snapshot changes, soft-deleting dropped ones.

    Each (agreement, kind) takes its values from the latest applied snapshot
    holding the kind; it is deleted when the final snapshot lacks the kind or
    the agreement itself ends deleted.
    """
    snaps = applied_snapshots(agreement, agreement_event)
    held = (snaps.select("id", "step", "metadata_version",
                         F.inline(best_stamp_per_kind(F.col("stamps"))))
            .groupBy("id", "kind")
            .agg(F.max(F.struct(F.col("step"),
                                F.struct("metadata_version", "who", "delegation_id", "when", "deleted")
                                .alias("v"))).alias("latest")))
    final = (snaps.groupBy("id")
             .agg(F.max(F.struct("step", "deleted")).alias("f"))
             .select("id", F.col("f.step").alias("final_step"),
                     F.coalesce(F.col("f.deleted"), F.lit(False)).alias("final_deleted")))
    out = held.join(final, "id")
    in_final = F.col("latest.step") == F.col("final_step")
    deleted = (F.col("final_deleted") | ~in_final
               | F.coalesce(F.col("latest.v.deleted"), F.lit(False)))
    return out.select(F.col("id").alias("agreement_id"),
                      F.col("latest.v.metadata_version").alias("metadata_version"),
                      F.col("latest.v.who").alias("who"),
                      F.col("latest.v.delegation_id").alias("delegation_id"),
                      F.col("latest.v.when").alias("when"), "kind", deleted.alias("deleted"))
