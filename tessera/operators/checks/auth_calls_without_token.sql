-- Per minute of the call: successful authorization calls, and those without any token.
WITH c AS (
    SELECT DISTINCT span_id, correlation_id, "timestamp" AS ts, CAST(http_response_status AS VARCHAR) AS st
    FROM request_audit
    WHERE phase = 'END_REQUEST' AND service = 'authorization-server' AND "timestamp" IS NOT NULL
      AND execution_time_ms IS NOT NULL AND http_response_status IS NOT NULL
),
known AS (SELECT DISTINCT correlation_id FROM token_audit WHERE correlation_id IS NOT NULL),
ok AS (SELECT (ts // 60000) * 60 AS slot, correlation_id FROM c WHERE st LIKE '2%')
SELECT CAST(slot AS BIGINT) AS epoch_of_the_second_when_the_minute_slot_is_started,
       make_timestamp(CAST(slot AS BIGINT) * 1000000) AS minute_slot,
       CAST(count(*) AS BIGINT) AS calls_2xx,
       CAST(count(*) FILTER (WHERE correlation_id IS NULL
                             OR correlation_id NOT IN (SELECT correlation_id FROM known)) AS BIGINT)
           AS calls_2xx_without_token
FROM ok GROUP BY slot
