"""Structured Streaming jobs: continuous loads, stream deduplication, windowed call counts.

Every job reads files as they arrive (``maxFilesPerTrigger`` bounds a batch by
file count; a Kafka source would bound it with ``maxOffsetsPerTrigger``), runs
once to the end of the available input by default (``availableNow``) or on a
processing-time trigger, and keeps its progress in a checkpoint folder.
Structured Streaming records a batch's offsets as done only after its sink
returns, and the batch loaders are idempotent per batch, so a job stopped at
any point resumes from its checkpoint without losing or repeating rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tessera.operators import entities
from tessera.operators.inputs import AUTH_SERVICE, client_names, valid_end
from tessera.operators.traffic import MEASURES, SLOT, auth_recent_calls_each_quarter, call_measures
from tessera.plans.buckets import BUCKET, BUCKETS, buckets_of, read_buckets, replace_buckets, with_bucket
from tessera.plans.incremental import VersionedStore
from tessera.sources import request_audit, token_audit
from tessera.sources.schemas import schema


def file_stream(spark: SparkSession, path: str, declared: StructType,
                max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files arriving in ``path``, read with a declared schema, oldest first."""
    return (spark.readStream.schema(declared).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path))


def _start(writer, checkpoint: str, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- continuous loads

def request_audit_stream_ingest(spark: SparkSession, source: str, store: str, checkpoint: str,
                                max_files_per_trigger: int = 1,
                                processing_time: str | None = None) -> StreamingQuery:
    """Load request-audit messages into the four audit tables as files arrive."""
    stream = file_stream(spark, source, schema("request_audit"), max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        request_audit.load_request_audit(batch.sparkSession, batch, store)

    return _start(stream.writeStream.foreachBatch(load), checkpoint, processing_time)


def token_audit_stream_ingest(spark: SparkSession, source: str, store: str, checkpoint: str,
                              max_files_per_trigger: int = 1,
                              processing_time: str | None = None) -> StreamingQuery:
    """Load token-audit delivery files, in arrival order, into the token tables."""
    stream = file_stream(spark, source, schema("token_audit"), max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        token_audit.load_token_audit(batch.sparkSession, batch, store)

    return _start(stream.writeStream.foreachBatch(load), checkpoint, processing_time)


def agreement_event_stream_upsert(spark: SparkSession, source: str, initial: DataFrame, store: str,
                                  checkpoint: str, max_files_per_trigger: int = 1,
                                  processing_time: str | None = None) -> StreamingQuery:
    """Keep the agreement table and its stamps current from the change-event stream.

    The state keeps each agreement's winning snapshot with its ordering key, so merging a
    batch is the same associative ``max`` as the batch upsert and the result does not depend on
    how events are cut into batches.  Stamps of the agreements that a batch changes are
    recomputed from their stored events.  Everything is cut into buckets of agreements, and a
    batch reads and rewrites only those that it touches.  One that runs again changes nothing.
    """
    stream = file_stream(spark, source, schema("agreement_event"), max_files_per_trigger)
    state_path, stamps_path, events_path = (os.path.join(store, name) for name in ("state", "stamps", "events"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        part = os.path.join(events_path, f"batch={batch_id}")
        (with_bucket(batch.dropDuplicates(["id", "event_offset"]), "id")
         .write.mode("overwrite").partitionBy(BUCKET).parquet(part))
        events = s.read.schema(stream.schema).parquet(part)
        changed, touched = events.select("id").distinct(), buckets_of(events, "id")
        state, stamps = read_buckets(s, state_path, touched), read_buckets(s, stamps_path, touched)
        if state is None:
            touched = list(range(BUCKETS))
            state = entities.merge_keyed(entities.keyed_snapshots(initial, events.limit(0)))
            stamps = entities.agreement_stamp_cascade(initial, events.limit(0))
        history = (s.read.parquet(events_path).where(F.col(BUCKET).isin(touched))
                   .join(changed, "id", "left_semi"))
        fresh = entities.agreement_stamp_cascade(initial.join(changed, "id", "left_semi"), history)
        kept = stamps.join(changed.withColumnRenamed("id", "agreement_id"), "agreement_id", "left_anti")
        replace_buckets(kept.unionByName(fresh), stamps_path, "agreement_id", touched)
        merged = entities.merge_keyed(state.unionByName(entities.keyed_snapshots(None, events)))
        replace_buckets(merged, state_path, "id", touched)

    return _start(stream.writeStream.foreachBatch(merge), checkpoint, processing_time)


def stored_agreements(spark: SparkSession, store: str) -> DataFrame:
    """The agreement table as last merged by the stream."""
    return entities.unkey(read_buckets(spark, os.path.join(store, "state")))


def stored_agreement_stamps(spark: SparkSession, store: str) -> DataFrame:
    return read_buckets(spark, os.path.join(store, "stamps"))


# ---------------------------------------------------------------- stream deduplication

def _unseen(batch: DataFrame, batch_id: int, store: str, keys: list[str]) -> DataFrame:
    """Rows of the batch, once per key, that no earlier batch has stored.

    ``batch`` has the column ``event_day``, equal in all copies of a key, so only
    the stored days that the batch touches are read.  A batch that runs again
    after a stop doesn't count as its own predecessor.
    """
    distinct = batch.dropDuplicates(keys).checkpoint()
    days = [r.event_day for r in distinct.select("event_day").distinct().collect()]
    try:
        stored = distinct.sparkSession.read.parquet(store)
    except AnalysisException:
        return distinct
    known = stored.where((F.col("batch_id") < batch_id) & F.col("event_day").isin(days))
    return distinct.join(known.select(*keys), keys, "left_anti")


def _store_batch(rows: DataFrame, batch_id: int, store: str) -> None:
    """Store a batch's rows by day; the same batch running again replaces them."""
    (rows.write.mode("overwrite").partitionBy("event_day")
     .parquet(os.path.join(store, f"batch_id={batch_id}")))


def request_audit_stream_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               tolerance: str = "2 days", max_files_per_trigger: int = 1,
                               processing_time: str | None = None) -> StreamingQuery:
    """Store each message once, however late its first or any further copy arrives.

    The stored days serve as the memory of what was seen, so no state grows in
    the executors.  The event-time watermark, ``tolerance`` behind the newest
    message, is part of the stream's progress and tells which days are still
    filling; it drops nothing.
    """
    stream = (file_stream(spark, source, schema("request_audit"), max_files_per_trigger)
              .filter(F.col("timestamp").isNotNull())
              .withColumn("event_time", F.timestamp_millis("timestamp"))
              .withWatermark("event_time", tolerance))

    def store_new(batch: DataFrame, batch_id: int) -> None:
        days = batch.withColumn("event_day", F.to_date("event_time")).drop("event_time")
        _store_batch(_unseen(days, batch_id, sink, ["span_id", "phase"]), batch_id, sink)

    return _start(stream.writeStream.foreachBatch(store_new), checkpoint, processing_time)


def stored_messages(spark: SparkSession, sink: str) -> DataFrame:
    """The distinct messages that the stream has stored."""
    declared = schema("request_audit")
    try:
        return spark.read.parquet(sink).select(*declared.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], declared)


# ---------------------------------------------------------------- windowed call counts

def auth_calls_stream(spark: SparkSession, source: str, client: DataFrame, tenant: DataFrame,
                      store: str, checkpoint: str, lateness: str = "48 hours",
                      max_files_per_trigger: int = 1,
                      processing_time: str | None = None) -> StreamingQuery:
    """One-minute windows of authorization calls per consumer and client name.

    Each batch stores the spans it sees for the first time and their counts for
    each minute of start; readers add up the batches, so a call counts however
    late it arrives.  The watermark on the start of calls, ``lateness`` behind
    the newest, is part of the stream's progress and drops nothing.
    """
    calls = _call_stream(spark, source, lateness, max_files_per_trigger)

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        _store_calls(batch, batch_id, client, tenant, store)

    return _start(calls.writeStream.foreachBatch(store_batch), checkpoint, processing_time)


def _call_stream(spark: SparkSession, source: str, lateness: str, max_files_per_trigger: int) -> DataFrame:
    """Authorization calls as they arrive, with ``start_time``."""
    start = F.timestamp_millis(F.col("timestamp") - F.col("execution_time_ms"))
    return (valid_end(file_stream(spark, source, schema("request_audit"), max_files_per_trigger)
                      .filter(F.col("service") == AUTH_SERVICE))
            .withColumn("start_time", start).withWatermark("start_time", lateness))


def _store_calls(batch: DataFrame, batch_id: int, client: DataFrame, tenant: DataFrame, store: str) -> list[dt.date]:
    """Store a batch's new spans and their counts per minute by day; returns the days."""
    spans, counts = os.path.join(store, "spans"), os.path.join(store, "counts")
    days = batch.withColumn("event_day", F.to_date("start_time"))
    new = _unseen(days, batch_id, spans, ["span_id"]).checkpoint()
    minutes = (new.join(client_names(client, tenant), "client_id")
               .groupBy("event_day", F.unix_seconds(F.date_trunc("minute", "start_time")).alias(SLOT),
                        "consumer_name", "client_name")
               .agg(*call_measures(F.col("http_response_status"), F.col("execution_time_ms"))))
    _store_batch(minutes, batch_id, counts)
    _store_batch(new.select("span_id", "event_day"), batch_id, spans)
    return [r.event_day for r in new.select("event_day").distinct().collect()]


def stored_auth_calls(spark: SparkSession, store: str, days: list[dt.date] | None = None) -> DataFrame:
    """Totals per (minute, consumer name, client name) over all batches, of some days or all."""
    declared = ", ".join([f"{SLOT} bigint, consumer_name string, client_name string",
                          *(f"{m} bigint" for m in MEASURES)])
    try:
        rows = spark.read.parquet(os.path.join(store, "counts"))
    except AnalysisException:
        rows, days = spark.createDataFrame([], declared), None
    if days is not None:
        rows = rows.where(F.col("event_day").isin(days))
    return (rows.groupBy(SLOT, "consumer_name", "client_name")
            .agg(*(F.sum(m).cast("long").alias(m) for m in MEASURES))
            .select(SLOT, F.timestamp_seconds(F.col(SLOT)).alias("minute_slot"),
                    "consumer_name", "client_name", *MEASURES))


def auth_recent_calls_stream(spark: SparkSession, source: str, client: DataFrame, tenant: DataFrame,
                             store: str, checkpoint: str, lateness: str = "48 hours",
                             max_files_per_trigger: int = 1,
                             processing_time: str | None = None) -> StreamingQuery:
    """Keep the recent-calls report of every full quarter hour current.

    A batch adds its new calls to the stored minutes and computes the report again
    for the days that they reach, which corrects periods stored before a late call came.
    Only those days and the ones before them are read, and only those days are replaced.
    """
    calls = _call_stream(spark, source, lateness, max_files_per_trigger)
    report = os.path.join(store, "recent")
    day = dt.timedelta(days=1)

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        found = _store_calls(batch, batch_id, client, tenant, store)
        # a call late in the evening also counts after midnight
        reached = sorted({d for day_of_call in found for d in (day_of_call, day_of_call + day)})
        read = sorted({d for r in reached for d in (r - day, r)})
        minutes = stored_auth_calls(batch.sparkSession, store, read)
        (auth_recent_calls_each_quarter(minutes).withColumn("to_day", F.to_date("to_ts"))
         .where(F.col("to_day").isin(reached)).hint("rebalance", "to_day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("to_day").parquet(report))

    return _start(calls.writeStream.foreachBatch(store_batch), checkpoint, processing_time)


def stored_recent_calls(spark: SparkSession, store: str) -> DataFrame:
    """The recent-calls report of every quarter hour as last computed by the stream."""
    try:
        return spark.read.parquet(os.path.join(store, "recent")).drop("to_day")
    except AnalysisException:
        return auth_recent_calls_each_quarter(stored_auth_calls(spark, store)).limit(0)
