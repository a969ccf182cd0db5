"""Incremental maintenance of reports as new batches of facts arrive.

Each maintained result lives in a store folder with a commit log.  Folding a
batch writes what the batch adds as new files tagged with a fresh version
(never over existing files) and only then records the batch id and version
in the log.  Readers see only committed versions, so a batch interrupted
before its commit is simply folded again, and a retried batch whose id is
already committed changes nothing.

What grows with history is append-only: keys of facts already counted,
per-batch aggregate deltas and emitted rows, each written once per batch.
Sums and counts merge by adding deltas when the result is read; ratios and
names are derived last.  Only small working sets (spans still waiting for
their other half, per-client counts) are rewritten per version.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.functions import rome_date_parts, utc_date_of_ms
from tessera.operators import adoption, traffic
from tessera.operators.inputs import (
    auth_calls,
    begin_rows,
    distinct_tokens,
    end_rows,
    live_clients,
    live_services,
)
from tessera.plans.buckets import BUCKETS, buckets_of, read_buckets, replace_buckets

LOG = "_commits"
VERSION = "version"
COMPACTED = "compacted:"
COMPACTED_DIR = "compacted"


class VersionedStore:
    """Append-only tables and versioned snapshots under one folder, with a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("batch_id string, version string").parquet(
                os.path.join(self.path, LOG))
        except AnalysisException:
            return None

    def versions(self) -> list[str]:
        """Committed versions, oldest first (the commit log is tiny: one row per batch)."""
        log = self._log()
        return [] if log is None else sorted(r[0] for r in log.select(VERSION).collect())

    def committed(self, batch_id: str) -> bool:
        log = self._log()
        return log is not None and not log.filter(F.col("batch_id") == batch_id).isEmpty()

    def new_version(self) -> str:
        # Versions sort in commit order: a zero-padded sequence number, then a unique tag.
        return f"v{len(self.versions()) + 1:08d}-{uuid.uuid4().hex[:8]}"

    def append(self, table: str, version: str, df: DataFrame) -> DataFrame:
        """Add ``df`` to an append-only table as the files of ``version``."""
        path = os.path.join(self.path, table, f"{VERSION}={version}")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _compaction(self, table: str) -> str | None:
        log = self._log()
        if log is None:
            return None
        row = log.filter(F.col("batch_id") == f"{COMPACTED}{table}").agg(F.max(VERSION)).first()
        return row[0] if row else None

    def read_all(self, table: str) -> DataFrame | None:
        """Every committed part of an append-only table, from its last compaction on."""
        done = self.versions()
        if not done:
            return None
        base_version = self._compaction(table)
        try:
            df = self.spark.read.parquet(os.path.join(self.path, table))
        except AnalysisException:
            df = None
        if base_version is not None:
            done = [v for v in done if v > base_version]
        parts = None if df is None else df.filter(F.col(VERSION).isin(done)).drop(VERSION)
        if base_version is None:
            return parts
        base = self.spark.read.parquet(os.path.join(self.path, COMPACTED_DIR, base_version, table))
        return base if parts is None else base.unionByName(parts)

    def compact(self, table: str, combined: DataFrame) -> None:
        """Store ``combined`` (the table's committed parts merged) as its new starting point.

        Nothing is deleted: later reads start from the compacted copy and skip
        the parts it replaces, which can be removed by whoever owns the store.
        """
        version = self.new_version()
        combined.write.mode("overwrite").parquet(
            os.path.join(self.path, COMPACTED_DIR, version, table))
        self.commit(f"{COMPACTED}{table}", version)

    def snapshot(self, table: str, version: str, df: DataFrame) -> DataFrame:
        """Write the whole of a small working table as of ``version``."""
        path = os.path.join(self.path, "snapshots", version, table)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def latest(self, table: str) -> DataFrame | None:
        """The newest snapshot of a working table, written by a batch (not a compaction)."""
        log = self._log()
        if log is None:
            return None
        done = sorted(r[0] for r in log.filter(~F.col("batch_id").startswith(COMPACTED))
                      .select(VERSION).collect())
        if not done:
            return None
        return self.spark.read.parquet(os.path.join(self.path, "snapshots", done[-1], table))

    def commit(self, batch_id: str, version: str) -> None:
        (self.spark.createDataFrame([(batch_id, version)], "batch_id string, version string")
         .coalesce(1).write.mode("append").parquet(os.path.join(self.path, LOG)))


# ---------------------------------------------------------------- per-minute authorization calls

def fold_auth_calls(spark: SparkSession, store_path: str, batch: DataFrame, batch_id: str) -> None:
    """Merge a batch of request-audit messages into the stored per-(minute, client) sums.

    Calls already counted are recognised by (UTC day, span); the day lets the
    anti-join read only the days the batch touches.
    """
    store = VersionedStore(spark, store_path)
    if store.committed(batch_id):
        return
    version = store.new_version()
    calls = (auth_calls(batch, "client_id", "timestamp", "execution_time_ms", "http_response_status")
             .withColumn("day", utc_date_of_ms("timestamp")))
    seen = store.read_all("seen")
    if seen is not None:
        calls = calls.join(seen, ["day", "span_id"], "left_anti")
    calls = store.append("seen_calls", version, calls)
    store.append("slot_deltas", version, traffic.slots_of_calls(calls))
    store.append("seen", version, calls.select("day", "span_id"))
    store.commit(batch_id, version)


def stored_auth_call_slots(spark: SparkSession, store_path: str) -> DataFrame:
    """Stored per-(minute, client) sums: the committed deltas added up."""
    deltas = VersionedStore(spark, store_path).read_all("slot_deltas")
    return deltas.groupBy(traffic.SLOT, "client_id").agg(
        *[F.sum(m).cast("long").alias(m) for m in traffic.MEASURES])


def compact_auth_calls(spark: SparkSession, store_path: str) -> None:
    """Merge the stored per-batch deltas into one table of sums, so reads stay cheap."""
    VersionedStore(spark, store_path).compact("slot_deltas", stored_auth_call_slots(spark, store_path))


def stored_auth_calls_per_minute(spark: SparkSession, store_path: str, client: DataFrame,
                                 tenant: DataFrame) -> DataFrame:
    """The per-minute report from the stored sums, names attached now."""
    return traffic.name_call_slots(stored_auth_call_slots(spark, store_path), client, tenant)


# ---------------------------------------------------------------- per-request latency

def fold_endpoint_latency(spark: SparkSession, store_path: str, batch: DataFrame, batch_id: str) -> None:
    """Pair a batch's begin and end messages with each other and with pending ones.

    New begins meet pending and new ends, pending begins meet new ends; spans
    already emitted are ignored, and unmatched rows wait for later batches.
    """
    store = VersionedStore(spark, store_path)
    if store.committed(batch_id):
        return
    version = store.new_version()
    begins = begin_rows(batch, "service", "endpoint", "http_method", "timestamp")
    ends = end_rows(batch, "timestamp").withColumnRenamed("timestamp", "end_ts")
    emitted = store.read_all("emitted")
    if emitted is not None:
        begins = begins.join(emitted, "span_id", "left_anti")
        ends = ends.join(emitted, "span_id", "left_anti")
    old_b, old_e = store.latest("pending_begins"), store.latest("pending_ends")
    all_b = begins if old_b is None else old_b.unionByName(begins).dropDuplicates(["span_id"])
    all_e = ends if old_e is None else old_e.unionByName(ends).dropDuplicates(["span_id"])
    pairs = store.append("pairs", version, all_b.join(all_e, "span_id"))
    done = pairs.select("span_id")
    store.snapshot("pending_begins", version, all_b.join(done, "span_id", "left_anti"))
    store.snapshot("pending_ends", version, all_e.join(done, "span_id", "left_anti"))
    store.append("emitted", version, done)
    store.commit(batch_id, version)


def stored_endpoint_latency(spark: SparkSession, store_path: str) -> DataFrame:
    """Latency rows of every span paired so far."""
    pairs = VersionedStore(spark, store_path).read_all("pairs")
    return pairs.select(*rome_date_parts("timestamp"), "service", "endpoint", "http_method",
                        (F.col("end_ts") - F.col("timestamp")).alias("ms_avg_elapsed"))


# ---------------------------------------------------------------- unused clients

def fold_client_tokens(spark: SparkSession, store_path: str, batch: DataFrame, batch_id: str) -> None:
    """Merge a batch of token records into the stored per-client token counts."""
    store = VersionedStore(spark, store_path)
    if store.committed(batch_id):
        return
    version = store.new_version()
    tokens = distinct_tokens(batch, "client_id")
    seen = store.read_all("seen")
    if seen is not None:
        tokens = tokens.join(seen, "jwt_id", "left_anti")
    tokens = store.append("seen_tokens", version, tokens)
    delta = tokens.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    old = store.latest("counts")
    merged = delta if old is None else (old.unionByName(delta).groupBy("client_id")
                                        .agg(F.sum("n").alias("n")))
    store.snapshot("counts", version, merged)
    store.append("seen", version, tokens.select("jwt_id"))
    store.commit(batch_id, version)


def stored_unused_clients(spark: SparkSession, store_path: str, client: DataFrame,
                          tenant: DataFrame) -> DataFrame:
    """The unused-clients report from the stored counts; percentages derived now."""
    counts = VersionedStore(spark, store_path).latest("counts")
    per_client = (live_clients(client, tenant).join(counts, "client_id", "left")
                  .select("consumer_name", "client_id",
                          F.coalesce("n", F.lit(0)).cast("long").alias("number_of_usage")))
    return adoption.unused_clients_from_counts(per_client)


# ---------------------------------------------------------------- changed groups

def changed_agreements(old_agreement: DataFrame, new_agreement: DataFrame) -> DataFrame:
    """Ids of agreements added, removed or changed between two states (stamps ignored)."""
    cols = [c for c in new_agreement.columns if c != "stamps"]
    old, new = old_agreement.select(*cols), new_agreement.select(*cols)
    return (new.exceptAll(old).select("id").unionByName(old.exceptAll(new).select("id"))
            .distinct().withColumnRenamed("id", "agreement_id"))


def producers_of_agreements(changed: DataFrame, eservice: DataFrame, tenant: DataFrame,
                            token_audit: DataFrame) -> DataFrame:
    """Producer names whose unused services may change with the agreements in ``changed``.

    An agreement can only change whether its tokens count, so these are the producers of the
    e-services that its tokens name.
    """
    used = (token_audit.select("agreement_id", "eservice_id").distinct()
            .join(changed, "agreement_id", "left_semi").select("eservice_id").distinct())
    return (live_services(eservice, tenant).join(used, "eservice_id", "left_semi")
            .select("producer_name").distinct())


def service_states(eservice: DataFrame, eservice_event: DataFrame) -> DataFrame:
    """``id``, ``name``, ``producer_id`` and ``deleted`` of every e-service after its events.

    The highest version wins; on a tie the stored row, then the event with the smallest offset.
    """
    def state(offset, deleted) -> F.Column:
        return F.struct(F.col("metadata_version").alias("version"), (-offset).alias("order"), "name", "producer_id",
                        deleted.alias("deleted")).alias("s")

    rows = eservice.select("id", state(F.lit(-1).cast("long"), F.col("deleted"))).union(eservice_event.select(
        "id", state(F.col("event_offset"), F.col("event_type") == "eservice.deleted")))
    return rows.groupBy("id").agg(F.max("s").alias("s")).select("id", "s.name", "s.producer_id", "s.deleted")


def producers_of_services(before: DataFrame, after: DataFrame, tenant: DataFrame) -> DataFrame:
    """Producer names that gain or lose a live e-service between two states: the old and the new ones."""
    old, new = (live_services(side, tenant).select("eservice_id", "producer_name") for side in (before, after))
    return old.exceptAll(new).union(new.exceptAll(old)).select("producer_name").distinct()


def store_unused_services(path: str, report: DataFrame) -> None:
    """Store the unused-services report in buckets of producer names."""
    replace_buckets(report, path, "producer_name", list(range(BUCKETS)))


def recompute_groups(spark: SparkSession, path: str, producers: DataFrame, eservice: DataFrame, tenant: DataFrame,
                     token_audit: DataFrame, agreement: DataFrame) -> DataFrame:
    """Recompute the stored unused-services report for some producer names, and return what is stored.

    Names without a live e-service disappear.  Only the buckets of these names are rewritten.
    """
    producers = producers.checkpoint()
    touched = buckets_of(producers, "producer_name")
    if touched:
        services = (live_services(eservice, tenant).join(producers, "producer_name", "left_semi")
                    .select(F.col("eservice_id").alias("id")))
        fresh = adoption.unused_services_by_producer(eservice.join(services, "id", "left_semi"), tenant,
                                                     token_audit, agreement)
        kept = read_buckets(spark, path, touched).join(producers, "producer_name", "left_anti")
        replace_buckets(kept.unionByName(fresh), path, "producer_name", touched)
    return read_buckets(spark, path)
