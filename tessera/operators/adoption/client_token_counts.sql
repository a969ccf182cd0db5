-- Tokens per live client of a live consumer, zeros included.
WITH tok AS (SELECT DISTINCT jwt_id, client_id FROM token_audit),
live AS (
    SELECT t.name AS consumer_name, c.id AS client_id
    FROM client c JOIN tenant t ON c.consumer_id = t.id
    WHERE NOT coalesce(c.deleted, false) AND NOT coalesce(t.deleted, false)
)
SELECT l.consumer_name, l.client_id, CAST(count(tok.jwt_id) AS BIGINT) AS number_of_usage
FROM live l LEFT JOIN tok ON tok.client_id = l.client_id
GROUP BY l.consumer_name, l.client_id
