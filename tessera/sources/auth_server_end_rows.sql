-- Rows of the auth_server_end audit table loaded from the request-audit messages.
WITH m AS (SELECT DISTINCT ON (span_id, phase) * FROM request_audit),
routed AS (
    SELECT CASE WHEN phase = 'BEGIN_REQUEST' THEN 'begin'
                WHEN service = 'authorization-server' THEN 'auth_server_end'
                WHEN service = 'web-backend' AND endpoint = '/session/tokens' THEN 'session_exchange_end'
                ELSE 'end' END AS target,
           span_id, correlation_id, service, service_version, endpoint, http_method, phase, requester_ip_address, node_ip, pod_name, uptime_seconds, "timestamp", amazon_trace_id, organization_id, http_response_status, execution_time_ms, user_id, client_id, client_kind, self_care_id,
           epoch_ms("timestamp") AS timestamp_tz
    FROM m
    WHERE phase IN ('BEGIN_REQUEST', 'END_REQUEST') AND "timestamp" IS NOT NULL
      AND (phase = 'BEGIN_REQUEST' OR (http_response_status IS NOT NULL AND execution_time_ms IS NOT NULL))
)
SELECT correlation_id, span_id, service, service_version, endpoint, http_method, phase, requester_ip_address, node_ip, pod_name, uptime_seconds, "timestamp", amazon_trace_id, organization_id, http_response_status, execution_time_ms, timestamp_tz, client_id, client_kind
FROM routed WHERE target = 'auth_server_end'
