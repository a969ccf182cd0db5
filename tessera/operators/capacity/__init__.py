"""Quota reports: daily calls booked by consumers against e-service quotas, token traffic.

The booking chain joins eligible descriptors to their e-service, then to every
Active agreement of the same producer (whatever its e-service), then to the
consumers' purposes and Active versions.  Each service therefore receives the
bookings of all its producer's agreements once per eligible descriptor.

``quota_bookings`` returns that chain row by row.  The percentage reports never
build it: descriptors are reduced to (count, smallest quotas) per service and
bookings to sums per producer (and consumer name), and the two meet on the
producer id, where the sum is multiplied by the descriptor count.  The join is
then between two aggregates, whose sizes are the numbers of services and of
producers, not their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import int_percent, is_live, utc_date_of_ms
from tessera.operators.inputs import distinct_tokens

# Descriptor states whose quotas bind.
BOOKABLE_DESCRIPTOR_STATES = ["Published", "Suspended", "Deprecated"]


def _service_quotas(eservice_descriptor: DataFrame, eservice: DataFrame,
                    tenant: DataFrame) -> DataFrame:
    """One row per eligible descriptor with its live e-service and producer name."""
    d = (eservice_descriptor
         .filter(F.col("state").isin(BOOKABLE_DESCRIPTOR_STATES) & is_live())
         .select(F.col("id").alias("descriptor_id"), "eservice_id",
                 F.col("daily_calls_per_consumer").alias("eservice_declared_calls_per_consumer"),
                 F.col("daily_calls_total").alias("eservice_declared_daily_calls_total")))
    e = eservice.filter(is_live()).select(F.col("id").alias("eservice_id"),
                                          F.col("name").alias("eservice_name"), "producer_id")
    p = tenant.select(F.col("id").alias("producer_id"), F.col("name").alias("producer_name"))
    return d.join(e, "eservice_id").join(p, "producer_id")


def _bookings(agreement: DataFrame, purpose: DataFrame, purpose_version: DataFrame,
              tenant: DataFrame) -> DataFrame:
    """Active versions of unsuspended purposes under Active agreements, with the consumer name."""
    a = (agreement.filter((F.col("state") == "Active") & is_live())
         .select("producer_id", "consumer_id", "eservice_id", "descriptor_id"))
    p = (purpose.filter(is_live() & is_live("suspended_by_consumer") & is_live("suspended_by_producer"))
         .select(F.col("id").alias("purpose_id"), "consumer_id", "eservice_id"))
    v = (purpose_version.filter((F.col("state") == "Active") & is_live())
         .select("purpose_id", F.col("daily_calls").alias("consumer_daily_calls")))
    c = tenant.select(F.col("id").alias("consumer_id"), F.col("name").alias("consumer_name"))
    return (a.join(p, ["consumer_id", "eservice_id"]).join(v, "purpose_id").join(c, "consumer_id")
            .select("producer_id", "eservice_id", "descriptor_id", "consumer_name",
                    "consumer_daily_calls"))


def quota_bookings(eservice_descriptor: DataFrame, eservice: DataFrame, agreement: DataFrame,
                   purpose: DataFrame, purpose_version: DataFrame, tenant: DataFrame) -> DataFrame:
    """Every complete booking chain, one row each (a multiset without key)."""
    quotas = _service_quotas(eservice_descriptor, eservice, tenant)
    bookings = _bookings(agreement, purpose, purpose_version, tenant).select(
        "producer_id", "consumer_name", "consumer_daily_calls")
    return (quotas.join(bookings, "producer_id")
            .select("producer_name", "eservice_id", "eservice_name", "consumer_name",
                    "eservice_declared_calls_per_consumer", "eservice_declared_daily_calls_total",
                    "consumer_daily_calls"))


def _quota_groups(quotas: DataFrame, keys: list[str]) -> DataFrame:
    return (quotas.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("descriptors"),
                 F.min("eservice_name").alias("eservice_name"),
                 F.min("eservice_declared_daily_calls_total").alias("eservice_declared_daily_calls_total"),
                 F.min("eservice_declared_calls_per_consumer").alias("eservice_declared_calls_per_consumer")))


def _booked_sums(bookings: DataFrame, keys: list[str]) -> DataFrame:
    return bookings.groupBy(*keys).agg(F.sum("consumer_daily_calls").alias("booked"))


def _by_service(groups: DataFrame, sums: DataFrame, join_keys: list[str]) -> DataFrame:
    chains = groups.join(sums, join_keys)
    out = (chains.groupBy("producer_name", "eservice_id")
           .agg(F.min("eservice_name").alias("eservice_name"),
                F.min("eservice_declared_daily_calls_total").alias("eservice_declared_daily_calls_total"),
                F.sum(F.col("booked") * F.col("descriptors")).cast("long")
                .alias("consumers_declared_daily_calls_sum")))
    return out.withColumn("total_booked_percentage",
                          int_percent("consumers_declared_daily_calls_sum",
                                      "eservice_declared_daily_calls_total"))


def overbooking_by_service(eservice_descriptor: DataFrame, eservice: DataFrame, agreement: DataFrame,
                           purpose: DataFrame, purpose_version: DataFrame,
                           tenant: DataFrame) -> DataFrame:
    """Booked daily calls as a percentage of the smallest total quota, per e-service."""
    quotas = _service_quotas(eservice_descriptor, eservice, tenant)
    groups = _quota_groups(quotas, ["producer_name", "eservice_id", "producer_id"])
    sums = _booked_sums(_bookings(agreement, purpose, purpose_version, tenant), ["producer_id"])
    return _by_service(groups, sums, ["producer_id"])


def overbooking_descriptor_match(eservice_descriptor: DataFrame, eservice: DataFrame,
                                 agreement: DataFrame, purpose: DataFrame,
                                 purpose_version: DataFrame, tenant: DataFrame) -> DataFrame:
    """The overbooking report counting each booking only against its own descriptor."""
    keys = ["descriptor_id", "eservice_id", "producer_id"]
    quotas = _service_quotas(eservice_descriptor, eservice, tenant)
    groups = _quota_groups(quotas, ["producer_name"] + keys)
    sums = _booked_sums(_bookings(agreement, purpose, purpose_version, tenant), keys)
    return _by_service(groups, sums, keys)


def overbooking_by_service_consumer(eservice_descriptor: DataFrame, eservice: DataFrame,
                                    agreement: DataFrame, purpose: DataFrame,
                                    purpose_version: DataFrame, tenant: DataFrame) -> DataFrame:
    """Per e-service and consumer name, booked calls against the smallest per-consumer quota."""
    quotas = _service_quotas(eservice_descriptor, eservice, tenant)
    groups = _quota_groups(quotas, ["producer_name", "eservice_id", "producer_id"])
    sums = _booked_sums(_bookings(agreement, purpose, purpose_version, tenant),
                        ["producer_id", "consumer_name"])
    out = (groups.join(sums, "producer_id")
           .groupBy("producer_name", "eservice_id", "consumer_name")
           .agg(F.min("eservice_name").alias("eservice_name"),
                F.min("eservice_declared_daily_calls_total").alias("eservice_declared_daily_calls_total"),
                F.min("eservice_declared_calls_per_consumer").alias("eservice_declared_calls_per_consumer"),
                F.sum(F.col("booked") * F.col("descriptors")).cast("long")
                .alias("consumers_declared_daily_calls_sum")))
    return out.withColumn("consumer_booked_percentage",
                          int_percent("consumers_declared_daily_calls_sum",
                                      "eservice_declared_calls_per_consumer"))


def purpose_daily_usage_over_quota(token_audit: DataFrame, purpose_version: DataFrame) -> DataFrame:
    """Purpose versions whose tokens on a UTC day exceed their declared daily calls."""
    per_day = (distinct_tokens(token_audit, "purpose_version_id", "issued_at")
               .groupBy("purpose_version_id", utc_date_of_ms("issued_at").alias("issue_date"))
               .agg(F.count(F.lit(1)).alias("tokens")))
    v = purpose_version.select(F.col("id").alias("purpose_version_id"), "daily_calls")
    return (per_day.join(v, "purpose_version_id")
            .filter(F.col("tokens") > F.col("daily_calls"))
            .select("purpose_version_id", "issue_date", "tokens", "daily_calls",
                    (F.col("tokens") - F.col("daily_calls")).cast("long").alias("over_by")))


def eservice_daily_token_traffic(token_audit: DataFrame) -> DataFrame:
    """Tokens, distinct clients and organisations per e-service and UTC issue day."""
    tokens = distinct_tokens(token_audit, "eservice_id", "client_id", "organization_id", "issued_at")
    return (tokens.groupBy(utc_date_of_ms("issued_at").alias("issue_date"), "eservice_id")
            .agg(F.count(F.lit(1)).alias("tokens"),
                 F.count_distinct("client_id").alias("distinct_clients"),
                 F.count_distinct("organization_id").alias("distinct_organizations"),
                 F.timestamp_millis(F.min("issued_at")).alias("first_issued_at"),
                 F.timestamp_millis(F.max("issued_at")).alias("last_issued_at")))


def dpop_key_usage(token_audit: DataFrame) -> DataFrame:
    """Tokens per DPoP key thumbprint and UTC day, with distinct clients and organisations.

    A key bound to tokens of more than one client is flagged ``shared``.
    """
    tokens = (distinct_tokens(token_audit, "cnf_jkt", "client_id", "organization_id", "issued_at")
              .filter(F.col("cnf_jkt").isNotNull()))
    return (tokens.groupBy(utc_date_of_ms("issued_at").alias("issue_date"), "cnf_jkt")
            .agg(F.count(F.lit(1)).alias("tokens"),
                 F.count_distinct("client_id").alias("distinct_clients"),
                 F.count_distinct("organization_id").alias("distinct_organizations"))
            .withColumn("shared", F.col("distinct_clients") > 1))
