"""Declared schemas of the stored tables.

Schemas are fixed and declared, never inferred.  Each table is one DDL string;
``schema(name)`` parses it into a ``StructType``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

STAMP = "struct<kind:string,who:string,delegation_id:string,when:timestamp,deleted:boolean>"

_AGREEMENT_BODY = (
    "eservice_id string, descriptor_id string, producer_id string, consumer_id string, "
    "state string, suspended_by_consumer boolean, suspended_by_producer boolean, "
    "suspended_by_platform boolean, created_at timestamp, updated_at timestamp, "
    "consumer_notes string, rejection_reason string, suspended_at timestamp"
)

CLIENT_ASSERTION = (
    "struct<jwt_id:string,issued_at:bigint,expiration_time:bigint,issued_at_raw:double,"
    "algorithm:string,key_id:string,issuer:string,subject:string,audience:string,"
    "expiration_time_raw:double,digest_alg:string,digest_val:string>"
)

CATALOGUE_DOCUMENT = (
    "struct<id:string,name:string,content_type:string,pretty_name:string,path:string,upload_date:timestamp>"
)

CATALOGUE_ATTRIBUTE = (
    "struct<attribute_id:string,kind:string,group_id:int,explicit_attribute_verification:boolean>"
)

CATALOGUE_DESCRIPTOR = (
    "struct<id:string,version:string,state:string,voucher_lifespan:int,daily_calls_per_consumer:int,"
    f"daily_calls_total:int,created_at:timestamp,documents:array<{CATALOGUE_DOCUMENT}>,"
    f"attributes:array<{CATALOGUE_ATTRIBUTE}>>"
)

DPOP = (
    "struct<typ:string,alg:string,jwk_kty:string,jwk_n:string,jwk_e:string,jwk_crv:string,"
    "jwk_x:string,jwk_y:string,htm:string,htu:string,iat:double,jti:string>"
)

REQUEST_AUDIT_COLUMNS = (
    "span_id string, correlation_id string, service string, service_version string, "
    "endpoint string, http_method string, phase string, requester_ip_address string, "
    "node_ip string, pod_name string, uptime_seconds bigint, timestamp bigint, "
    "amazon_trace_id string, organization_id string, http_response_status int, "
    "execution_time_ms bigint, user_id string, client_id string, client_kind string, "
    "self_care_id string"
)

TOKEN_TOP_COLUMNS = (
    "jwt_id string, correlation_id string, issued_at bigint, client_id string, "
    "organization_id string, agreement_id string, eservice_id string, descriptor_id string, "
    "purpose_id string, purpose_version_id string, algorithm string, key_id string, "
    "audience string, subject string, not_before bigint, expiration_time bigint, issuer string, "
    "client_assertion_jwt_id string, typ string, cnf_jkt string, dpop_jwt_id string"
)

DDL: dict[str, str] = {
    "tenant": (
        "id string, metadata_version int, kind string, selfcare_id string, "
        "external_id_origin string, external_id_value string, created_at timestamp, "
        "updated_at timestamp, name string, onboarded_at timestamp, sub_unit_type string, "
        "deleted boolean, selfcare_institution_type string"
    ),
    "client": (
        "id string, metadata_version int, consumer_id string, admin_id string, name string, "
        "description string, kind string, created_at timestamp, deleted boolean"
    ),
    "eservice": (
        "id string, metadata_version int, producer_id string, name string, description string, "
        "technology string, created_at timestamp, mode string, is_signal_hub_enabled boolean, "
        "is_consumer_delegable boolean, is_client_access_delegable boolean, template_id string, "
        "deleted boolean, personal_data boolean, instance_label string, async_exchange boolean, "
        "archiving_reason string"
    ),
    "eservice_descriptor": (
        "id string, eservice_id string, metadata_version int, version string, description string, "
        "state string, audience string, voucher_lifespan int, daily_calls_per_consumer int, "
        "daily_calls_total int, agreement_approval_policy string, created_at timestamp, "
        "server_urls string, published_at timestamp, suspended_at timestamp, "
        "deprecated_at timestamp, archived_at timestamp, deleted boolean, "
        "server_urls_descriptions string"
    ),
    "agreement": (
        f"id string, metadata_version int, {_AGREEMENT_BODY}, deleted boolean, "
        f"stamps array<{STAMP}>"
    ),
    "agreement_event": (
        "event_offset bigint, received_at timestamp, event_type string, metadata_version int, "
        f"id string, {_AGREEMENT_BODY}, stamps array<{STAMP}>"
    ),
    "eservice_event": (
        "event_offset bigint, received_at timestamp, event_type string, metadata_version int, id string, "
        f"producer_id string, name string, technology string, mode string, descriptors array<{CATALOGUE_DESCRIPTOR}>"
    ),
    "purpose": (
        "id string, metadata_version int, eservice_id string, consumer_id string, "
        "delegation_id string, suspended_by_consumer boolean, suspended_by_producer boolean, "
        "title string, description string, created_at timestamp, updated_at timestamp, "
        "is_free_of_charge boolean, free_of_charge_reason string, deleted boolean, "
        "purpose_template_id string"
    ),
    "purpose_version": (
        "id string, purpose_id string, metadata_version int, state string, daily_calls int, "
        "rejection_reason string, created_at timestamp, updated_at timestamp, "
        "first_activation_at timestamp, suspended_at timestamp, deleted boolean"
    ),
    "token_audit": (
        f"{TOKEN_TOP_COLUMNS}, client_assertion {CLIENT_ASSERTION}, dpop {DPOP}, "
        "origin_file_reference string"
    ),
    "request_audit": REQUEST_AUDIT_COLUMNS,
    "access_log": "line_id bigint, log_file string, line string",
    "mv_catalog": (
        "database_name string, schema_name string, name string, state int, is_stale string, "
        "depends_on array<struct<schema_name:string,name:string>>"
    ),
    "mv_refresh_history": (
        "database_name string, schema_name string, mv_name string, refresh_type string, "
        "status string, start_time timestamp_ntz, end_time timestamp_ntz, duration bigint"
    ),
}

# Agreement columns in table order, the ones a snapshot event carries too.
AGREEMENT_COLUMNS = [f.split()[0] for f in DDL["agreement"].split(", ") if not f.startswith("stamps")]


def schema(name: str) -> StructType:
    """The declared ``StructType`` of a stored table."""
    return StructType.fromDDL(DDL[name])


def column_names(name: str) -> list[str]:
    return schema(name).fieldNames()
