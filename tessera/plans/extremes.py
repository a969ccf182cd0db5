"""Reports of first and last times, kept current as facts arrive in batches.

A minimum or maximum doesn't change when a fact is counted twice.  So these reports need no
memory of the facts that they have seen, and batches may come in any order and more than once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.functions import is_live
from tessera.operators import adoption, traffic
from tessera.plans import refresh
from tessera.plans.buckets import buckets_of, read_buckets, replace_buckets

REPORT = "last_use"


def merge_extremes(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], most: list[str],
                   least: tuple[str, ...] = ()) -> None:
    """Merge rows into a stored table that holds the maxima and minima of each key.

    The table is cut into buckets by the first key, and only those that the rows touch are rewritten.
    """
    touched = buckets_of(rows, keys[0])
    stored = read_buckets(spark, path, touched)
    if stored is not None:
        rows = rows.unionByName(stored)
    extremes = [F.max(c).alias(c) for c in most] + [F.min(c).alias(c) for c in least]
    replace_buckets(rows.groupBy(*keys).agg(*extremes), path, keys[0], touched)


# ---------------------------------------------------------------- last use of clients and e-services

def fold_last_use(spark: SparkSession, store: str, batch: DataFrame, client: DataFrame, eservice: DataFrame,
                  agreement: DataFrame, tenant: DataFrame) -> DataFrame:
    """Merge a batch of token records into the stored times of last use, and return the stored report."""
    uses = batch.groupBy("client_id", "eservice_id", "agreement_id").agg(F.max("issued_at").alias("last_issued_at"))
    uses = uses.select("last_issued_at", F.inline(F.array(
        F.struct(F.col("client_id").alias("id"), F.lit("client").alias("kind"),
                 F.lit(None).cast("string").alias("agreement_id")),
        F.struct(F.col("eservice_id").alias("id"), F.lit("eservice").alias("kind"), "agreement_id"))))
    path = os.path.join(store, "uses")
    merge_extremes(spark, path, uses.where("id is not null").checkpoint(), ["id", "kind", "agreement_id"],
                   ["last_issued_at"])
    report = last_use(read_buckets(spark, path), client, eservice, agreement, tenant)
    return refresh.replace_table(spark, report, store, REPORT)


def last_use(uses: DataFrame, client: DataFrame, eservice: DataFrame, agreement: DataFrame,
             tenant: DataFrame) -> DataFrame:
    """Live clients and e-services of live owners with the time of their last use, ``-1`` if never.

    An e-service is used by the tokens of agreements between two different tenants.
    """
    def owned(table: DataFrame, kind: str, owner: str) -> DataFrame:
        return table.filter(is_live()).select(F.lit(kind).alias("kind"), "id", "name", F.col(owner).alias("owner_id"))

    owners = tenant.filter(is_live()).select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"))
    counting = adoption.other_tenant_agreements(agreement, live_only=False)
    last = (uses.where("kind = 'client'").unionByName(
        uses.where("kind = 'eservice'").join(counting, "agreement_id", "left_semi"))
        .groupBy("kind", "id").agg(F.max("last_issued_at").alias("last_issued_at")))
    return (owned(client, "client", "consumer_id").union(owned(eservice, "eservice", "producer_id"))
            .join(owners, "owner_id").join(last, ["kind", "id"], "left")
            .select("kind", "id", "name", "owner_name",
                    F.coalesce("last_issued_at", F.lit(-1).cast("long")).alias("last_issued_at")))


# ---------------------------------------------------------------- source addresses of clients

def _stored(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    try:
        return spark.read.schema(empty.schema).parquet(path)
    except AnalysisException:
        return empty.limit(0)


def fold_ip_spans(spark: SparkSession, store: str, requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Merge a batch of requests and one of tokens into the stored address spans, and return those.

    Requests and tokens may find partners in any later batch, so both are kept, reduced to what
    the report needs of them.  New ones meet all of the other side.  The spans are stored first:
    a fold that stops later is completed by running it again.
    """
    paths = {name: os.path.join(store, name) for name in ("calls", "holders", "spans")}
    calls, holders = traffic.call_spans(requests), traffic.token_holders(tokens)
    old_calls, old_holders = _stored(spark, paths["calls"], calls), _stored(spark, paths["holders"], holders)
    known = old_calls.select(*[F.col(c).alias(f"old_{c}") for c in old_calls.columns])
    covered = ((F.col("correlation_id") == F.col("old_correlation_id"))
               & F.col("requester_ip_address").eqNullSafe(F.col("old_requester_ip_address"))
               & (F.col("latest_ts") <= F.col("old_latest_ts")) & (F.col("oldest_ts") >= F.col("old_oldest_ts")))
    calls = calls.join(known, covered, "left_anti").checkpoint()
    holders = holders.join(old_holders, ["correlation_id", "client_id"], "left_anti").checkpoint()
    new = traffic.spans_of_pairs(calls, old_holders.unionByName(holders)).unionByName(
        traffic.spans_of_pairs(old_calls, holders)).checkpoint()
    merge_extremes(spark, paths["spans"], new, ["client_id", "ips"], ["latest_ts"], ("oldest_ts",))
    calls.write.mode("append").parquet(paths["calls"])
    holders.write.mode("append").parquet(paths["holders"])
    return read_buckets(spark, paths["spans"])
