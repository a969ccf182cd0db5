-- Tokens each live e-service received from other tenants under live agreements.
WITH tok AS (SELECT DISTINCT jwt_id, eservice_id, agreement_id FROM token_audit),
counted AS (
    SELECT tok.jwt_id, tok.eservice_id
    FROM tok JOIN agreement a ON a.id = tok.agreement_id
    WHERE a.consumer_id <> a.producer_id AND NOT coalesce(a.deleted, false)
),
live AS (
    SELECT t.name AS producer_name, e.id AS eservice_id
    FROM eservice e JOIN tenant t ON e.producer_id = t.id
    WHERE NOT coalesce(e.deleted, false) AND NOT coalesce(t.deleted, false)
)
SELECT l.producer_name, l.eservice_id, CAST(count(counted.jwt_id) AS BIGINT) AS number_of_usage
FROM live l LEFT JOIN counted ON counted.eservice_id = l.eservice_id
GROUP BY l.producer_name, l.eservice_id
