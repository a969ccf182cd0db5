-- Purpose versions whose distinct tokens on a UTC day exceed their declared daily calls.
WITH k AS (SELECT DISTINCT jwt_id, purpose_version_id, issued_at FROM token_audit),
d AS (
    SELECT purpose_version_id, CAST(epoch_ms(issued_at) AS DATE) AS issue_date, count(*) AS tokens
    FROM k GROUP BY 1, 2
)
SELECT d.purpose_version_id, d.issue_date, CAST(d.tokens AS BIGINT) AS tokens, v.daily_calls,
       CAST(d.tokens - v.daily_calls AS BIGINT) AS over_by
FROM d JOIN purpose_version v ON v.id = d.purpose_version_id
WHERE d.tokens > v.daily_calls
