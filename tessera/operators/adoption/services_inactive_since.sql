-- Live e-services not used by another tenant since 2025-06-15 00:00:00 UTC.
WITH live AS (
    SELECT t.name AS producer_name, e.id AS eservice_id, e.name AS eservice_name
    FROM eservice e JOIN tenant t ON e.producer_id = t.id
    WHERE NOT coalesce(e.deleted, false) AND NOT coalesce(t.deleted, false)
),
used AS (
    SELECT k.eservice_id, k.issued_at
    FROM token_audit k JOIN agreement a ON a.id = k.agreement_id
    WHERE a.consumer_id <> a.producer_id
),
last AS (
    SELECT l.producer_name, l.eservice_id, l.eservice_name, coalesce(max(u.issued_at), -1) AS ms
    FROM live l LEFT JOIN used u ON u.eservice_id = l.eservice_id
    GROUP BY l.producer_name, l.eservice_id, l.eservice_name
)
SELECT producer_name, eservice_id, eservice_name, CAST(ms AS BIGINT) AS last_issued_at,
       make_timestamp(CAST(trunc(ms / 1000.0) AS BIGINT) * 1000000) AS last_issued_at_ts
FROM last
WHERE ms < 1749945600000
