-- Distinct invalid request-audit messages with the first failing rule.
WITH m AS (SELECT DISTINCT ON (span_id, phase) * FROM request_audit),
r AS (
    SELECT span_id, correlation_id, service, service_version, endpoint, http_method, phase, requester_ip_address, node_ip, pod_name, uptime_seconds, "timestamp", amazon_trace_id, organization_id, http_response_status, execution_time_ms, user_id, client_id, client_kind, self_care_id,
           CASE WHEN phase IS NULL OR phase NOT IN ('BEGIN_REQUEST', 'END_REQUEST') THEN 'unknown_phase'
                WHEN "timestamp" IS NULL THEN 'missing_timestamp'
                WHEN phase = 'END_REQUEST'
                     AND (http_response_status IS NULL OR execution_time_ms IS NULL) THEN 'missing_status'
           END AS reason
    FROM m
)
SELECT * FROM r WHERE reason IS NOT NULL
