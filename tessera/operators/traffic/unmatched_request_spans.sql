-- Per UTC day and service: spans with a begin but no end, and with an end but no begin.
WITH r AS (
    SELECT DISTINCT span_id, phase, service, "timestamp" AS ts
    FROM request_audit
    WHERE phase IN ('BEGIN_REQUEST', 'END_REQUEST') AND "timestamp" IS NOT NULL
),
b AS (SELECT span_id, min(ts) AS ts, min(service) AS service FROM r WHERE phase = 'BEGIN_REQUEST' GROUP BY span_id),
e AS (SELECT span_id, min(ts) AS ts, min(service) AS service FROM r WHERE phase = 'END_REQUEST' GROUP BY span_id),
lone AS (
    SELECT CAST(epoch_ms(b.ts) AS DATE) AS day, b.service, 1 AS begin_only, 0 AS end_only
    FROM b WHERE b.span_id NOT IN (SELECT span_id FROM e)
    UNION ALL
    SELECT CAST(epoch_ms(e.ts) AS DATE) AS day, e.service, 0, 1
    FROM e WHERE e.span_id NOT IN (SELECT span_id FROM b)
)
SELECT day, service, CAST(sum(begin_only) AS BIGINT) AS begins_without_end,
       CAST(sum(end_only) AS BIGINT) AS ends_without_begin
FROM lone GROUP BY day, service
