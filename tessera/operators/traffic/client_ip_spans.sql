-- Latest and oldest authorization-server begin time per token client and source address.
WITH b AS (
    SELECT DISTINCT span_id, correlation_id, requester_ip_address AS ip, "timestamp" AS ts
    FROM request_audit
    WHERE phase = 'BEGIN_REQUEST' AND "timestamp" IS NOT NULL AND service = 'authorization-server'
),
k AS (SELECT DISTINCT jwt_id, correlation_id, client_id FROM token_audit)
SELECT k.client_id, b.ip AS ips, max(b.ts) AS latest_ts, min(b.ts) AS oldest_ts
FROM b JOIN k ON k.correlation_id = b.correlation_id
GROUP BY k.client_id, b.ip
