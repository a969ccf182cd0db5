-- Every stored message, repeats included, with the UTC day folder it is archived under.
SELECT span_id, correlation_id, service, service_version, endpoint, http_method, phase, requester_ip_address, node_ip, pod_name, uptime_seconds, "timestamp", amazon_trace_id, organization_id, http_response_status, execution_time_ms, user_id, client_id, client_kind, self_care_id,
       CASE WHEN "timestamp" IS NULL THEN '__unknown__'
            ELSE strftime(epoch_ms("timestamp"), '%Y-%m-%d') END AS archive_date
FROM request_audit
