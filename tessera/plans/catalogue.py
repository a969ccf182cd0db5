"""The service catalogue, kept current from nested snapshot events.

Each event holds a whole e-service with its descriptors, and those hold their documents
and attributes.  They are stored as four tables, with the ids of what holds a row in
front.  Nothing is removed: a row that the latest snapshot lacks, or whose e-service
was deleted, is marked deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.buckets import buckets_of, read_buckets, replace_buckets
from tessera.plans.maintenance import flatten_snapshot
from tessera.sources.schemas import schema

DELETED_EVENT = "eservice.deleted"

SERVICE, DESCRIPTOR = "eservice", "eservice_descriptor"
DOCUMENT, ATTRIBUTE = "eservice_descriptor_document", "eservice_descriptor_attribute"
KEYS = {
    DOCUMENT: ["eservice_id", "descriptor_id", "document_id"],
    ATTRIBUTE: ["eservice_id", "descriptor_id", "attribute_id", "group_id"],
    DESCRIPTOR: ["eservice_id", "descriptor_id"],
    SERVICE: ["eservice_id"],
}

# Stands for a NULL version, which is below every number.
NO_VERSION = -2**40
# Offset of rows that were stored before the events at hand.
STORED = -1
#: Offsets whose events of one e-service are ordered in one task.
OFFSETS = 1_000_000


def applied_events(events: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The events that change their e-service, once each.

    By rising offset, an event applies if its version exceeds that of every earlier one and
    the stored one (``eservice_id`` and ``metadata_version`` of ``stored``); the first event
    of an e-service that isn't stored always does.  The highest earlier version is found in
    two steps, over ranges of offsets and within each, so no task orders all events of a
    busy e-service.
    """
    def version() -> F.Column:
        return F.coalesce(F.col("metadata_version").cast("long"), F.lit(NO_VERSION)).alias("version")

    seen = (events.where("id is not null").select("id", "event_offset", version()).distinct()
            .withColumn("range", F.floor(F.col("event_offset") / OFFSETS)))
    earlier_ranges = Window.partitionBy("id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (seen.groupBy("id", "range").agg(F.max("version").alias("most"))
              .select("id", "range", F.max("most").over(earlier_ranges).alias("before")))
    seen = seen.join(ranges, ["id", "range"])
    known = ["before"]
    if stored is not None:
        seen = seen.join(stored.select(F.col("eservice_id").alias("id"), version().alias("stored")), "id", "left")
        known.append("stored")
    in_range = (Window.partitionBy("id", "range").orderBy("event_offset")
                .rowsBetween(Window.unboundedPreceding, -1))
    highest = F.greatest(F.max("version").over(in_range), *known)
    applied = seen.withColumn("highest", highest).where("highest is null or version > highest")
    return (events.join(applied.select("id", "event_offset"), ["id", "event_offset"], "left_semi")
            .dropDuplicates(["id", "event_offset"]))


def catalogue_rows(events: DataFrame) -> dict[str, DataFrame]:
    """The rows that each event holds, by table, with ``at``: the event's offset and version.

    Elements without an id or group are left out with all they hold.
    """
    services = flatten_snapshot(events.withColumn("at", F.struct("event_offset", "metadata_version")), version="at")
    descriptors = services["descriptors"].where("id is not null").withColumn(
        "key", F.struct(F.col("parent_id").alias("eservice_id"), F.col("id").alias("descriptor_id")))
    parts = flatten_snapshot(descriptors, "key", "at")
    return {
        SERVICE: services["root"].select(F.col("id").alias("eservice_id"), "at", "producer_id", "name",
                                         "technology", "mode"),
        DESCRIPTOR: parts["root"].select("key.*", *[c for c in parts["root"].columns
                                                    if c not in ("key", "parent_id", "id")]),
        DOCUMENT: parts["documents"].where("id is not null").withColumnRenamed("id", "document_id")
        .select("root_id.*", "*").drop("root_id"),
        ATTRIBUTE: parts["attributes"].where("attribute_id is not null and group_id is not null")
        .select("root_id.*", "*").drop("root_id"),
    }


def _merged(stored: DataFrame | None, held: DataFrame, keys: list[str], last: DataFrame) -> DataFrame:
    """Stored rows and those that events hold, each as the latest event has it."""
    values = [c for c in held.columns if c not in (*keys, "at")]

    def row(offset, version, deleted) -> F.Column:
        return F.struct(offset.alias("event_offset"), version.alias("metadata_version"), *values,
                        deleted.alias("deleted")).alias("row")

    rows = held.select(*keys, row(F.col("at.event_offset"), F.col("at.metadata_version"), F.lit(False)))
    if stored is not None:
        rows = rows.union(stored.select(*keys, row(F.lit(STORED).cast("long"), F.col("metadata_version"),
                                                   F.col("deleted"))))
    latest = rows.groupBy(*keys).agg(F.max("row").alias("row")).join(last, "eservice_id", "left")
    dropped = F.col("last.deleted") | (F.col("row.event_offset") < F.col("last.event_offset"))
    return latest.select(*keys, "row.metadata_version", *[F.col("row")[c].alias(c) for c in values],
                         F.coalesce(dropped, "row.deleted").alias("deleted"))


def merge_catalogue_events(spark: SparkSession, store: str, events: DataFrame) -> None:
    """Apply a batch of events to the four tables under ``store``.

    Only the buckets of e-services that the batch changes are read and written.  Batches
    come in the order of their offsets; how events are cut into them doesn't matter, and
    those that come again change nothing.  The e-services are stored last, as their
    versions tell which events are new: a merge that stops before is completed by the next
    attempt.
    """
    services = os.path.join(store, SERVICE)
    applied = applied_events(events, read_buckets(spark, services, buckets_of(events, "id"))).checkpoint()
    touched = buckets_of(applied, "id")
    if not touched:
        return
    last = (applied.groupBy(F.col("id").alias("eservice_id"))
            .agg(F.max(F.struct("event_offset", (F.col("event_type") == DELETED_EVENT).alias("deleted")))
                 .alias("last")))
    held = catalogue_rows(applied)
    for name, keys in KEYS.items():
        path = os.path.join(store, name)
        merged = _merged(read_buckets(spark, path, touched), held[name], keys, last)
        replace_buckets(merged, path, "eservice_id", touched)


def read_catalogue(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One of the four stored tables, empty if nothing was stored."""
    stored = read_buckets(spark, os.path.join(store, name))
    if stored is not None:
        return stored
    none = spark.createDataFrame([], schema("eservice_event"))
    last = none.select(F.col("id").alias("eservice_id"), F.struct("event_offset", F.lit(True).alias("deleted"))
                       .alias("last"))
    return _merged(None, catalogue_rows(none)[name], KEYS[name], last)


def catalogue_keys(spark: SparkSession, store: str) -> DataFrame:
    """The keys of all rows of the four tables, with their versions and whether they are deleted."""
    found = None
    for name, keys in KEYS.items():
        table = read_catalogue(spark, store, name)
        item = next((k for k in ("document_id", "attribute_id") if k in keys), None)
        rows = table.select(
            F.lit(name).alias("table_name"), "eservice_id",
            *[(F.col(c) if c and c in keys else F.lit(None)).cast(t).alias(a) for c, t, a in (
                ("descriptor_id", "string", "descriptor_id"), (item, "string", "item_id"),
                ("group_id", "int", "group_id"))], "metadata_version", "deleted")
        found = rows if found is None else found.union(rows)
    return found
