-- Per-minute token-call counters counting true orphans and tokens without correlation id.
WITH k AS (SELECT DISTINCT jwt_id, correlation_id, issued_at FROM token_audit),
c AS (
    SELECT DISTINCT span_id, correlation_id, "timestamp" AS ts, CAST(http_response_status AS VARCHAR) AS st
    FROM request_audit
    WHERE phase = 'END_REQUEST' AND service = 'authorization-server' AND "timestamp" IS NOT NULL
      AND execution_time_ms IS NOT NULL AND http_response_status IS NOT NULL
),
pairs AS (
    SELECT (k.issued_at // 60000) * 60 AS slot, count(*) AS n
    FROM k JOIN c ON c.correlation_id = k.correlation_id GROUP BY 1
),
tok AS (
    SELECT (k.issued_at // 60000) * 60 AS slot,
           count(*) FILTER (WHERE k.correlation_id IS NULL OR k.correlation_id NOT IN (SELECT correlation_id FROM c WHERE correlation_id IS NOT NULL)) AS without_call,
           count(*) FILTER (WHERE k.correlation_id IS NULL) AS without_id
    FROM k LEFT JOIN pairs pr ON pr.slot = (k.issued_at // 60000) * 60
    GROUP BY 1
),
fan AS (
    SELECT k.correlation_id, CASE WHEN count(*) > 1 THEN 1 ELSE 0 END AS flag,
           (max(c.ts) // 60000) * 60 AS slot
    FROM k JOIN c ON c.correlation_id = k.correlation_id GROUP BY k.correlation_id
),
fan_slot AS (SELECT slot, sum(flag) AS f FROM fan GROUP BY slot),
slots AS (SELECT slot FROM tok UNION SELECT slot FROM fan_slot)
SELECT CAST(coalesce(tok.without_call, 0) AS BIGINT) AS token_without_related_call,
       CAST(coalesce(tok.without_id, 0) AS BIGINT) AS token_issued_without_correlation_id,
       CAST(coalesce(fan_slot.f, 0) AS BIGINT) AS calls_associated_to_more_than_one_token,
       CAST(slots.slot AS BIGINT) AS epoch_of_the_second_when_the_minute_slot_is_started,
       make_timestamp(CAST(slots.slot AS BIGINT) * 1000000) AS minute_slot
FROM slots LEFT JOIN tok ON tok.slot = slots.slot LEFT JOIN fan_slot ON fan_slot.slot = slots.slot
