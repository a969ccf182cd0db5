"""Table maintenance: merges into stored tables, deduplicating appends, flattening of snapshots."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tessera.operators import entities
from tessera.plans.buckets import BUCKETS, buckets_of, read_buckets, replace_buckets

AGREEMENTS, STAMPS = "agreement", "agreement_stamp"


def merge_agreement_events(spark: SparkSession, target: str, initial: DataFrame,
                           events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge snapshot events into the agreements and stamps stored under ``target``.

    ``initial`` is the state to start from while nothing is stored.  Later merges read and
    rewrite only the buckets of the agreements that have events.  Batches come in the order of
    their offsets, and may come again.  Returns the stored agreements and stamps.  Stamps are replaced first: a run that stops between the two is
    completed by merging the same events again.
    """
    agreements_path, stamps_path = os.path.join(target, AGREEMENTS), os.path.join(target, STAMPS)
    touched = buckets_of(events, "id")
    current = read_buckets(spark, agreements_path, touched)
    if current is None:
        current, touched = initial, list(range(BUCKETS))
    if touched:
        stamps = entities.agreement_stamp_cascade(current, events)
        earlier = read_buckets(spark, stamps_path, touched)
        if earlier is not None:
            # a kind that the current snapshot lacks was marked deleted when it was dropped
            stamps = stamps.unionByName(earlier.join(stamps, ["agreement_id", "kind"], "left_anti"))
        replace_buckets(stamps, stamps_path, "agreement_id", touched)
        replace_buckets(entities.agreement_event_upsert(current, events), agreements_path, "id", touched)
    return read_buckets(spark, agreements_path), read_buckets(spark, stamps_path)


def dedup_append(stored: DataFrame | None, batch: DataFrame, key: list[str], day: str,
                 tolerance_days: int | None = None, first: dt.date | None = None) -> DataFrame:
    """Rows of ``batch`` to append: repeats within the batch and keys already stored removed.

    ``day`` names a date column present in both (the stored table's partition
    column).  With ``tolerance_days`` only stored days from the batch's first
    day minus the tolerance are searched, a literal bound Spark turns into
    partition pruning; ``None`` searches the whole table.  A repeat counts as
    new if its original lies before the first day searched.  ``first`` is the
    batch's first day, if the caller knows it.
    """
    fresh = batch.dropDuplicates(key)
    if stored is None:
        return fresh
    known = stored.select(day, *key)
    if tolerance_days is not None:
        first = first or batch.agg(F.min(day)).first()[0]
        if first is None:
            return fresh
        known = known.filter(F.col(day) >= F.lit(first - dt.timedelta(days=tolerance_days)))
    return fresh.join(known.drop(day).distinct(), key, "left_anti")


def flatten_snapshot(snapshots: DataFrame, root_key: str = "id",
                     version: str | None = "metadata_version") -> dict[str, DataFrame]:
    """Split nested snapshots into a root table and one child table per nested list.

    The root keeps every column that is not a list of structs; each such list
    becomes a child table named after it, with one row per element, the
    element's fields, and the root key (as ``parent_id`` when the root key is
    ``id``, else as ``root_id``) and version passed down.  Empty and NULL lists give no child rows.
    """
    nested = [f.name for f in snapshots.schema.fields
              if isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType)]
    root = snapshots.select(*[c for c in snapshots.columns if c not in nested])
    parent = "root_id" if root_key != "id" else "parent_id"
    tables = {"root": root}
    for name in nested:
        carried = [F.col(root_key).alias(parent)]
        if version and version in snapshots.columns:
            carried.append(F.col(version))
        tables[name] = snapshots.select(*carried, F.inline(F.col(name)))
    return tables
