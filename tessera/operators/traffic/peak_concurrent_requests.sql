WITH ends AS (
    SELECT DISTINCT ON (span_id) span_id, service, "timestamp" - execution_time_ms AS start, "timestamp" AS stop
    FROM request_audit WHERE phase = 'END_REQUEST' AND "timestamp" IS NOT NULL AND execution_time_ms >= 0
), changes AS (
    SELECT service, start AS moment, 1 AS change, 1 AS begun FROM ends
    UNION ALL SELECT service, stop + 1, -1, 0 FROM ends
), running AS (
    SELECT service, moment, begun, sum(change) OVER (PARTITION BY service ORDER BY moment) AS n FROM changes
)
SELECT CAST(make_timestamp(moment * 1000) AS DATE) AS day, service, count(*) AS requests, max(n)::BIGINT AS peak_requests,
       make_timestamptz(1000 * arg_max(moment, n * 1e14 - moment)) AS peak_at
FROM running WHERE begun = 1 GROUP BY day, service
