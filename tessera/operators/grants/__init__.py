"""Tokens that should not have been issued as they were.

A token names the agreement, purpose, purpose version and client it was granted under.
These reports find tokens that disagree with them, or that came while the agreement was
not active.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import ms_to_timestamp
from tessera.operators.entities import DELETED_EVENT

GRANT = ["client_id", "organization_id", "agreement_id", "eservice_id", "descriptor_id", "purpose_id",
         "purpose_version_id"]


def first_deliveries(token_audit: DataFrame, *cols: str) -> DataFrame:
    """One row per ``jwt_id`` with the given columns, from its record in the smallest delivery file."""
    return (token_audit.groupBy("jwt_id")
            .agg(F.min_by(F.struct(*cols), F.coalesce("origin_file_reference", F.lit(""))).alias("r"))
            .select("jwt_id", "r.*"))


def grant_mismatches(grants: DataFrame, agreement: DataFrame, purpose: DataFrame,
                     purpose_version: DataFrame, client: DataFrame) -> DataFrame:
    """``mismatches`` of each grant: where it differs from the rows that it names, in a fixed order.

    A grant is a combination of the ids in ``GRANT``.  Rows that don't exist give no mismatch.
    """
    def named(table: DataFrame, key: str, *cols: str) -> DataFrame:
        return table.select(F.col("id").alias(key), F.struct(*cols).alias(f"named_{key}"))

    joined = (grants
              .join(named(agreement, "agreement_id", "consumer_id", "eservice_id", "descriptor_id"), "agreement_id", "left")
              .join(named(purpose, "purpose_id", "consumer_id", "eservice_id", "delegation_id"), "purpose_id", "left")
              .join(named(purpose_version, "purpose_version_id", "purpose_id"), "purpose_version_id", "left")
              .join(named(client, "client_id", "consumer_id"), "client_id", "left"))

    def differs(name: str, row: str, field: str, own: str, applies: Column | None = None) -> Column:
        apart = F.col(f"named_{row}").isNotNull() & ~F.col(f"named_{row}.{field}").eqNullSafe(F.col(own))
        return F.when(apart if applies is None else apart & applies, F.lit(name))

    undelegated = F.col("named_purpose_id.delegation_id").isNull()
    return joined.select(*GRANT, F.array_compact(F.array(
        differs("agreement_consumer", "agreement_id", "consumer_id", "organization_id", undelegated),
        differs("agreement_eservice", "agreement_id", "eservice_id", "eservice_id"),
        differs("agreement_descriptor", "agreement_id", "descriptor_id", "descriptor_id"),
        differs("purpose_consumer", "purpose_id", "consumer_id", "organization_id", undelegated),
        differs("purpose_eservice", "purpose_id", "eservice_id", "eservice_id"),
        differs("purpose_version", "purpose_version_id", "purpose_id", "purpose_id"),
        differs("client_consumer", "client_id", "consumer_id", "organization_id"))).alias("mismatches"))


def token_grant_mismatches(token_audit: DataFrame, agreement: DataFrame, purpose: DataFrame,
                           purpose_version: DataFrame, client: DataFrame) -> DataFrame:
    """Tokens issued under a grant that disagrees with itself.

    Tokens repeat a small number of grants, so the grants are checked once each, and only
    the few that fail meet the tokens again.
    """
    wrong = (grant_mismatches(token_audit.select(*GRANT).distinct(), agreement, purpose, purpose_version, client)
             .where(F.size("mismatches") > 0).select(*[F.col(c).alias(f"wrong_{c}") for c in GRANT], "mismatches"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"wrong_{c}")) for c in GRANT])
    return (first_deliveries(token_audit, *GRANT, "issued_at").join(wrong, same)
            .select("jwt_id", "client_id", "organization_id", ms_to_timestamp("issued_at").alias("issued_at_tz"),
                    "mismatches"))


def known_states(agreement: DataFrame, agreement_event: DataFrame) -> DataFrame:
    """What was known of each agreement, as periods: ``state`` from ``since`` until before ``until``.

    The highest version received so far decides; on a tie the stored row, then the event with
    the smallest offset.  Stored rows have no ``since``.  ``known_since`` is the time at which the
    deciding event was received.  An agreement's events are ordered in one task, with these
    few columns.
    """
    def state(deleted: Column) -> Column:
        return F.when(F.coalesce(deleted, F.lit(False)), F.lit("Deleted")).otherwise(F.col("state"))

    stored = agreement.select("id", F.lit(None).cast("timestamp").alias("since"), F.struct(
        F.col("metadata_version").alias("version"), F.lit(1).alias("is_stored"), F.lit(0).cast("long").alias("order"),
        state(F.col("deleted")).alias("state")).alias("known"))
    events = agreement_event.select("id", F.col("received_at").alias("since"), F.struct(
        F.col("metadata_version").alias("version"), F.lit(0).alias("is_stored"), (-F.col("event_offset")).alias("order"),
        state(F.col("event_type") == DELETED_EVENT).alias("state")).alias("known"))
    # what arrives at the same moment is known together
    arrivals = (stored.union(events).groupBy("id", "since")
                .agg(F.max(F.struct("known", F.col("since").alias("known_since"))).alias("best")))
    by_time = Window.partitionBy("id").orderBy(F.asc_nulls_first("since"))
    best = F.max("best").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (arrivals.withColumn("best", best).withColumn("until", F.lead("since").over(by_time))
            .select("id", "since", "until", "best.known.state", "best.known_since"))


def tokens_without_active_agreement(token_audit: DataFrame, agreement: DataFrame,
                                    agreement_event: DataFrame) -> DataFrame:
    """Tokens whose agreement was not known to be Active when they were issued.

    Each token meets the one period of its agreement that it was issued in.
    """
    tokens = first_deliveries(token_audit, "client_id", "agreement_id", "issued_at").withColumn(
        "issued_at_tz", ms_to_timestamp("issued_at"))
    issued = F.col("issued_at_tz")
    within = ((F.col("agreement_id") == F.col("id")) & (F.col("since").isNull() | (F.col("since") <= issued))
              & (F.col("until").isNull() | (F.col("until") > issued)))
    return (tokens.join(known_states(agreement, agreement_event), within, "left")
            .where(~F.col("state").eqNullSafe("Active"))
            .select("jwt_id", "client_id", "agreement_id", "issued_at_tz", F.col("state").alias("state_at_issue"),
                    "known_since"))
