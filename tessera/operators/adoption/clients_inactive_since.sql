-- Live clients whose latest token is before 2025-06-15 00:00:00 UTC, never-used included.
WITH live AS (
    SELECT t.name AS consumer_name, c.id AS client_id, c.name AS client_name
    FROM client c JOIN tenant t ON c.consumer_id = t.id
    WHERE NOT coalesce(c.deleted, false) AND NOT coalesce(t.deleted, false)
),
last AS (
    SELECT l.consumer_name, l.client_id, l.client_name, coalesce(max(k.issued_at), -1) AS ms
    FROM live l LEFT JOIN token_audit k ON k.client_id = l.client_id
    GROUP BY l.consumer_name, l.client_id, l.client_name
)
SELECT consumer_name, client_id, client_name, CAST(ms AS BIGINT) AS last_issued_at,
       make_timestamp(CAST(trunc(ms / 1000.0) AS BIGINT) * 1000000) AS last_issued_at_ts
FROM last
WHERE ms < 1749945600000
