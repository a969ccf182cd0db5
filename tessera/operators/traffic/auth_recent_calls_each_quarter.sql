-- Calls per consumer and client in the 15, 30 and 45 minutes up to every full quarter hour, its minute included.
WITH calls AS (
    SELECT DISTINCT span_id, client_id, "timestamp" AS ts, execution_time_ms AS ms,
           CAST(http_response_status AS VARCHAR) AS st
    FROM request_audit
    WHERE phase = 'END_REQUEST' AND service = 'authorization-server' AND "timestamp" IS NOT NULL
      AND execution_time_ms IS NOT NULL AND http_response_status IS NOT NULL
),
j AS (
    SELECT ((c.ts - c.ms) // 60000) * 60 AS slot, t.name AS consumer_name, cl.name AS client_name,
           c.ms, c.st
    FROM calls c JOIN client cl ON cl.id = c.client_id JOIN tenant t ON t.id = cl.consumer_id
),
periods AS (SELECT * FROM (VALUES (15), (30), (45)) AS p(len)),
quarters AS (SELECT unnest(range(min(slot) // 900 * 900, max(slot) + 3600, 900)) AS hi FROM j),
bounds AS (SELECT len, hi - len * 60 AS lo, hi FROM periods, quarters)
SELECT consumer_name, client_name,
       CAST(count(*) AS BIGINT) AS calls_quantity,
       CAST(sum(ms) AS BIGINT) AS total_execution_time,
       CAST(count(*) FILTER (WHERE st LIKE '2%') AS BIGINT) AS quantity_2xx,
       CAST(sum(CASE WHEN st LIKE '2%' THEN ms ELSE 0 END) AS BIGINT) AS total_2xx_execution_time,
       CAST(count(*) FILTER (WHERE st LIKE '4%') AS BIGINT) AS quantity_4xx,
       CAST(sum(CASE WHEN st LIKE '4%' THEN ms ELSE 0 END) AS BIGINT) AS total_4xx_execution_time,
       CAST(count(*) FILTER (WHERE st LIKE '5%') AS BIGINT) AS quantity_5xx,
       make_timestamp(bounds.lo * 1000000) AS from_ts,
       make_timestamp(bounds.hi * 1000000) AS to_ts,
       CAST(bounds.len AS INTEGER) AS period_length_minutes,
       make_timestamp(max(slot) * 1000000) AS last_minute_with_requests
FROM j JOIN bounds ON j.slot >= bounds.lo AND j.slot <= bounds.hi
GROUP BY consumer_name, client_name, bounds.len, bounds.lo, bounds.hi
