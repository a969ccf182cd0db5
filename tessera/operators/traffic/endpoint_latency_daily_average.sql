-- Daily request count, mean and maximum latency per service, endpoint and method (Rome dates).
WITH b AS (
    SELECT DISTINCT span_id, service, endpoint, http_method, "timestamp" AS ts
    FROM request_audit
    WHERE phase = 'BEGIN_REQUEST' AND "timestamp" IS NOT NULL
),
e AS (
    SELECT DISTINCT span_id, "timestamp" AS ts
    FROM request_audit
    WHERE phase = 'END_REQUEST' AND "timestamp" IS NOT NULL
      AND http_response_status IS NOT NULL AND execution_time_ms IS NOT NULL
      AND service <> 'authorization-server'
      AND NOT (service = 'web-backend' AND endpoint = '/session/tokens')
),
j AS (
    SELECT timezone('Europe/Rome', to_timestamp(CAST(floor(b.ts / 1000.0) AS BIGINT))) AS local_time,
           b.service, b.endpoint, b.http_method, e.ts - b.ts AS elapsed
    FROM b JOIN e ON e.span_id = b.span_id
)
SELECT CAST(year(local_time) AS INTEGER) AS year, CAST(month(local_time) AS INTEGER) AS month,
       CAST(day(local_time) AS INTEGER) AS day, service, endpoint, http_method,
       CAST(count(*) AS BIGINT) AS requests, avg(elapsed) AS avg_elapsed_ms,
       CAST(max(elapsed) AS BIGINT) AS max_elapsed_ms
FROM j
GROUP BY ALL
