-- Per UTC day of call start, consumer and client name: calls, 4xx, 5xx and their share.
WITH calls AS (
    SELECT DISTINCT span_id, client_id, "timestamp" AS ts, execution_time_ms AS ms,
           CAST(http_response_status AS VARCHAR) AS st
    FROM request_audit
    WHERE phase = 'END_REQUEST' AND service = 'authorization-server' AND "timestamp" IS NOT NULL
      AND execution_time_ms IS NOT NULL AND http_response_status IS NOT NULL
),
j AS (
    SELECT CAST(epoch_ms(((c.ts - c.ms) // 60000) * 60000) AS DATE) AS day,
           t.name AS consumer_name, cl.name AS client_name, c.st
    FROM calls c JOIN client cl ON cl.id = c.client_id JOIN tenant t ON t.id = cl.consumer_id
),
g AS (
    SELECT day, consumer_name, client_name, count(*) AS calls,
           count(*) FILTER (WHERE st LIKE '4%') AS c4, count(*) FILTER (WHERE st LIKE '5%') AS c5
    FROM j GROUP BY day, consumer_name, client_name
)
SELECT day, consumer_name, client_name, CAST(calls AS BIGINT) AS calls,
       CAST(c4 AS BIGINT) AS calls_4xx, CAST(c5 AS BIGINT) AS calls_5xx,
       CAST(CAST((20000 * (c4 + c5) + calls) // (2 * calls) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2))
           AS error_percent
FROM g
