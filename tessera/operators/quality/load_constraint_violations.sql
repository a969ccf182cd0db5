WITH messages AS (
    SELECT DISTINCT ON (span_id, phase) * FROM request_audit
)
SELECT 'request_audit' AS table_name, 'not_null:timestamp' AS rule, count(*) AS violations
FROM messages WHERE "timestamp" IS NULL
UNION ALL
SELECT 'request_audit', 'not_null:http_response_status', count(*)
FROM messages WHERE phase = 'END_REQUEST' AND http_response_status IS NULL
UNION ALL
SELECT 'request_audit', 'not_null:execution_time_ms', count(*)
FROM messages WHERE phase = 'END_REQUEST' AND execution_time_ms IS NULL
UNION ALL
SELECT 'request_audit', 'max_length:correlation_id', count(*) FROM messages WHERE strlen(correlation_id) > 36
UNION ALL
SELECT 'request_audit', 'max_length:endpoint', count(*) FROM messages WHERE strlen(endpoint) > 255
UNION ALL
SELECT 'tenant', 'max_length:name', count(*) FROM tenant WHERE strlen(name) > 2048
UNION ALL
SELECT 'client', 'max_length:name', count(*) FROM client WHERE strlen(name) > 2048
UNION ALL
SELECT 'client', 'max_length:description', count(*) FROM client WHERE strlen(description) > 2048
UNION ALL
SELECT 'eservice', 'max_length:name', count(*) FROM eservice WHERE strlen(name) > 2048
UNION ALL
SELECT 'eservice', 'max_length:description', count(*) FROM eservice WHERE strlen(description) > 2048
UNION ALL
SELECT 'eservice_descriptor', 'max_length:description', count(*) FROM eservice_descriptor WHERE strlen(description) > 2048
UNION ALL
SELECT 'purpose', 'max_length:title', count(*) FROM purpose WHERE strlen(title) > 2048
UNION ALL
SELECT 'purpose', 'max_length:description', count(*) FROM purpose WHERE strlen(description) > 2048
UNION ALL
SELECT 'agreement', 'max_length:consumer_notes', count(*) FROM agreement WHERE strlen(consumer_notes) > 2048
UNION ALL
SELECT 'agreement_stamp', 'primary_key:agreement_id,kind', coalesce(sum(n), 0)::BIGINT
FROM (SELECT id, s.kind, count(*) AS n FROM (SELECT id, unnest(stamps) AS s FROM agreement)
      WHERE s.kind IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
