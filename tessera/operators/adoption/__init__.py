"""Adoption reports: unused clients and services, last use, subscriptions, first use.

Every report aggregates the token facts by the id it reports on before joining
the dimension tables, so a client owning a large share of all tokens only ever
meets a join as one pre-aggregated row.  Maxima and minima need no removal of
redelivered records; counts remove them by ``jwt_id`` first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import div, is_live, ntz_from_epoch_seconds, round_percent
from tessera.operators.inputs import distinct_tokens, live_clients, live_services

# States of an agreement that has been active at some time.
EVER_ACTIVE_STATES = ["Active", "Suspended", "Archived", "MissingCertifiedAttributes"]

DEFAULT_INACTIVE_SINCE = dt.datetime(2025, 6, 15, tzinfo=dt.timezone.utc)


def _epoch_ms(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def _last_use_columns(last_ms: str = "last_issued_at") -> F.Column:
    """``-1`` for never; seconds cut toward zero as a wall-clock timestamp."""
    return ntz_from_epoch_seconds(div(F.col(last_ms), 1000)).alias("last_issued_at_ts")


# ---------------------------------------------------------------- clients

def client_token_counts(client: DataFrame, tenant: DataFrame, token_audit: DataFrame) -> DataFrame:
    """Tokens obtained by each live client of a live consumer, zeros included."""
    counts = (distinct_tokens(token_audit, "client_id")
              .groupBy("client_id").agg(F.count(F.lit(1)).alias("number_of_usage")))
    return (live_clients(client, tenant).join(counts, "client_id", "left")
            .select("consumer_name", "client_id",
                    F.coalesce("number_of_usage", F.lit(0)).cast("long").alias("number_of_usage")))


def unused_clients_from_counts(counts: DataFrame) -> DataFrame:
    """Per consumer name: live clients, unused ones, and their share in percent."""
    return (counts.groupBy("consumer_name")
            .agg(F.count(F.lit(1)).alias("client__count"),
                 F.count_if(F.col("number_of_usage") == 0).alias("client_not_used__count"))
            .withColumn("client_not_used__percent",
                        round_percent("client_not_used__count", "client__count")))


def unused_clients_by_consumer(client: DataFrame, tenant: DataFrame,
                               token_audit: DataFrame) -> DataFrame:
    """Per consumer name (namesakes merge): live clients that never obtained a token."""
    return unused_clients_from_counts(client_token_counts(client, tenant, token_audit))


def client_last_token(client: DataFrame, tenant: DataFrame, token_audit: DataFrame) -> DataFrame:
    """Latest token time of each live client, ``-1`` when it never obtained one."""
    last = token_audit.groupBy("client_id").agg(F.max("issued_at").alias("last_issued_at"))
    return (live_clients(client, tenant).join(last, "client_id", "left")
            .withColumn("last_issued_at", F.coalesce("last_issued_at", F.lit(-1).cast("long")))
            .select("consumer_name", "client_id", "client_name", "last_issued_at",
                    _last_use_columns()))


def clients_inactive_since(client: DataFrame, tenant: DataFrame, token_audit: DataFrame,
                           inactive_since: dt.datetime = DEFAULT_INACTIVE_SINCE) -> DataFrame:
    """Live clients with no token since ``inactive_since``; never-used ones included."""
    return (client_last_token(client, tenant, token_audit)
            .filter(F.col("last_issued_at") < F.lit(_epoch_ms(inactive_since))))


# ---------------------------------------------------------------- services

def other_tenant_agreements(agreement: DataFrame, live_only: bool) -> DataFrame:
    """Ids of the agreements whose consumer isn't their producer."""
    a = agreement.filter(F.col("consumer_id") != F.col("producer_id"))
    if live_only:
        a = a.filter(is_live())
    return a.select(F.col("id").alias("agreement_id"))


def service_token_counts(eservice: DataFrame, tenant: DataFrame, token_audit: DataFrame,
                         agreement: DataFrame) -> DataFrame:
    """Tokens each live e-service received from other tenants under live agreements."""
    per_agreement = (distinct_tokens(token_audit, "eservice_id", "agreement_id")
                     .groupBy("eservice_id", "agreement_id").agg(F.count(F.lit(1)).alias("n")))
    counts = (per_agreement.join(other_tenant_agreements(agreement, True), "agreement_id", "left_semi")
              .groupBy("eservice_id").agg(F.sum("n").alias("number_of_usage")))
    return (live_services(eservice, tenant).join(counts, "eservice_id", "left")
            .select("producer_name", "eservice_id",
                    F.coalesce("number_of_usage", F.lit(0)).cast("long").alias("number_of_usage")))


def unused_services_from_counts(counts: DataFrame) -> DataFrame:
    """Per producer name: live e-services, those unused by others, and their share."""
    return (counts.groupBy("producer_name")
            .agg(F.count(F.lit(1)).alias("exposed_eservice__count"),
                 F.count_if(F.col("number_of_usage") == 0).alias("eservice_not_used_by_others__count"))
            .withColumn("eservice_not_used_by_others__percent",
                        round_percent("eservice_not_used_by_others__count", "exposed_eservice__count")))


def unused_services_by_producer(eservice: DataFrame, tenant: DataFrame, token_audit: DataFrame,
                                agreement: DataFrame) -> DataFrame:
    """Per producer name (namesakes merge): live e-services no other tenant has used."""
    return unused_services_from_counts(service_token_counts(eservice, tenant, token_audit, agreement))


def service_last_token(eservice: DataFrame, tenant: DataFrame, token_audit: DataFrame,
                       agreement: DataFrame) -> DataFrame:
    """Latest use of each live e-service by another tenant, ``-1`` if never.

    Unlike the usage counts, agreements count here even when deleted.
    """
    per_agreement = (token_audit.groupBy("eservice_id", "agreement_id")
                     .agg(F.max("issued_at").alias("last_issued_at")))
    last = (per_agreement.join(other_tenant_agreements(agreement, False), "agreement_id", "left_semi")
            .groupBy("eservice_id").agg(F.max("last_issued_at").alias("last_issued_at")))
    return (live_services(eservice, tenant).join(last, "eservice_id", "left")
            .withColumn("last_issued_at", F.coalesce("last_issued_at", F.lit(-1).cast("long")))
            .select("producer_name", "eservice_id", "eservice_name", "last_issued_at",
                    _last_use_columns()))


def services_inactive_since(eservice: DataFrame, tenant: DataFrame, token_audit: DataFrame,
                            agreement: DataFrame,
                            inactive_since: dt.datetime = DEFAULT_INACTIVE_SINCE) -> DataFrame:
    """Live e-services unused by other tenants since ``inactive_since``."""
    return (service_last_token(eservice, tenant, token_audit, agreement)
            .filter(F.col("last_issued_at") < F.lit(_epoch_ms(inactive_since))))


# ---------------------------------------------------------------- subscriptions

def subscription_token_counts(purpose: DataFrame, purpose_version: DataFrame, tenant: DataFrame,
                              token_audit: DataFrame) -> DataFrame:
    """Tokens per (consumer name, e-service) under currently Active purpose versions."""
    active = (purpose_version.filter(F.col("state") == "Active")
              .select(F.col("id").alias("purpose_version_id"), "purpose_id")
              .join(purpose.select(F.col("id").alias("purpose_id"), "eservice_id", "consumer_id"),
                    "purpose_id")
              .join(tenant.select(F.col("id").alias("consumer_id"), F.col("name").alias("consumer_name")),
                    "consumer_id"))
    per_version = (distinct_tokens(token_audit, "purpose_version_id")
                   .groupBy("purpose_version_id").agg(F.count(F.lit(1)).alias("n")))
    return (active.join(per_version, "purpose_version_id", "left")
            .groupBy("consumer_name", "eservice_id")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("how_many_required_jwt")))


def subscription_usage(purpose: DataFrame, purpose_version: DataFrame, tenant: DataFrame,
                       token_audit: DataFrame) -> DataFrame:
    """Per consumer name: subscribed e-services, used ones and the share in percent."""
    groups = subscription_token_counts(purpose, purpose_version, tenant, token_audit)
    return (groups.groupBy("consumer_name")
            .agg(F.count_if(F.col("how_many_required_jwt") > 0).alias("used_eservices"),
                 F.count(F.lit(1)).alias("subscribed_eservices"))
            .withColumn("used_eservices_percent",
                        round_percent("used_eservices", "subscribed_eservices")))


# ---------------------------------------------------------------- first use

def agreement_first_token(agreement: DataFrame, tenant: DataFrame, token_audit: DataFrame) -> DataFrame:
    """Earliest activation and earliest token of each agreement that was ever active."""
    producers = tenant.filter(is_live()).select(F.col("id").alias("producer_id"),
                                                F.col("name").alias("producer_name"))
    activation = F.array_min(F.transform(
        F.filter("stamps", lambda s: (s["kind"] == "activation") & is_live(s["deleted"])),
        lambda s: s["when"]))
    agreements = (agreement.filter(F.col("state").isin(EVER_ACTIVE_STATES) & is_live())
                  .select(F.col("id").alias("agreement_id"), "eservice_id", "producer_id",
                          activation.alias("agreement_activation_ts"))
                  .filter(F.col("agreement_activation_ts").isNotNull())
                  .join(producers, "producer_id"))
    first = (token_audit.groupBy("agreement_id")
             .agg(F.min("issued_at").alias("first_issued_at")))
    return (agreements.join(first, "agreement_id")
            .select("producer_name", "eservice_id", "agreement_id", "agreement_activation_ts",
                    F.timestamp_millis("first_issued_at").alias("first_jwt_issued_at_tz")))


def _whole_seconds(ts: str) -> F.Column:
    """Epoch seconds of a timestamp, rounded down (0.9 s to 1.1 s is one second)."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(1000000)).cast("long")


def first_token_delay(agreement: DataFrame, tenant: DataFrame, token_audit: DataFrame) -> DataFrame:
    """Mean whole seconds from activation to first token per producer name and e-service."""
    firsts = agreement_first_token(agreement, tenant, token_audit)
    delay = _whole_seconds("first_jwt_issued_at_tz") - _whole_seconds("agreement_activation_ts")
    return (firsts.groupBy("producer_name", "eservice_id")
            .agg(F.sum(delay).alias("total"), F.count(F.lit(1)).alias("num_of_agreement"))
            .select("producer_name", "eservice_id",
                    div("total", F.col("num_of_agreement")).alias("avg_first_token_delta_time__seconds"),
                    "num_of_agreement"))


def eservice_adoption_funnel(eservice: DataFrame, agreement: DataFrame, purpose: DataFrame,
                             purpose_version: DataFrame, token_audit: DataFrame) -> DataFrame:
    """How far each live e-service's consumers got: subscribed, activated, authorized, using.

    Everything is brought down to one row per (e-service, consumer) before it meets, so
    tokens count as the distinct agreements that they name.
    """
    services = eservice.filter(is_live()).select(F.col("id").alias("eservice_id"),
                                                 F.col("name").alias("eservice_name"), "producer_id")
    used = token_audit.select(F.col("agreement_id").alias("id")).distinct().withColumn("is_used", F.lit(True))
    pair = ["eservice_id", "consumer_id"]
    subscribed = (agreement.filter(is_live() & F.col("consumer_id").isNotNull())
                  .select("id", *pair, (F.col("state") == "Active").alias("is_active"))
                  .join(used, "id", "left").groupBy(*pair)
                  .agg(F.bool_or("is_active").alias("activated"), F.bool_or("is_used").alias("used")))
    active = (purpose_version.filter(is_live() & (F.col("state") == "Active"))
              .select(F.col("purpose_id").alias("id")).distinct())
    authorized = (purpose.filter(is_live()).join(active, "id", "left_semi").select(*pair).distinct()
                  .withColumn("has_purpose", F.lit(True)))
    steps = (subscribed.join(authorized, pair, "left").join(services, "eservice_id", "right")
             .withColumn("counts", F.col("consumer_id").isNotNull()
                         & ~F.coalesce(F.col("consumer_id") == F.col("producer_id"), F.lit(False))))
    return steps.groupBy("eservice_id", "eservice_name").agg(
        F.count_if("counts").alias("subscribed"),
        F.count_if(F.col("counts") & F.col("activated")).alias("activated"),
        F.count_if(F.col("counts") & F.col("activated") & F.col("has_purpose")).alias("authorized"),
        F.count_if(F.col("counts") & F.col("activated") & F.col("has_purpose") & F.col("used")).alias("using"))


def deprecated_version_users(token_audit: DataFrame, eservice_descriptor: DataFrame) -> DataFrame:
    """Organisations with tokens for a deprecated version of an e-service that has a published one.

    Only tokens of the versions in question are kept and freed of copies.
    """
    live = eservice_descriptor.filter(is_live() & F.col("state").isin("Deprecated", "Published"))
    both = (live.groupBy("eservice_id").agg(F.count_distinct("state").alias("states"))
            .where("states = 2").select("eservice_id"))
    versions = live.join(both, "eservice_id").select(
        F.col("id").alias("descriptor_id"), "eservice_id", "version",
        (F.col("state") == "Published").alias("is_published"))
    tokens = (token_audit.select("jwt_id", "descriptor_id", "organization_id", "client_id", "issued_at")
              .join(versions, "descriptor_id").dropDuplicates(["jwt_id"]))
    users = (tokens.groupBy("eservice_id", "descriptor_id", "version", "organization_id", "is_published")
             .agg(F.count("*").alias("tokens"), F.count_distinct("client_id").alias("clients"),
                  F.max("issued_at").alias("last_issued_at")))
    current = (users.filter("is_published").select("eservice_id", F.col("organization_id").alias("user")).distinct()
               .withColumn("uses_published", F.lit(True)))
    same_user = F.col("organization_id").eqNullSafe(F.col("user"))
    return (users.filter("not is_published").withColumnRenamed("eservice_id", "service")
            .join(current, (F.col("service") == F.col("eservice_id")) & same_user, "left")
            .select(F.col("service").alias("eservice_id"), "descriptor_id", "version", "organization_id", "tokens",
                    "clients", "last_issued_at", F.coalesce("uses_published", F.lit(False)).alias("uses_published")))
