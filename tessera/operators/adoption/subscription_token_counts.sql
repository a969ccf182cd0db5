-- Tokens per (consumer name, e-service) under currently Active purpose versions.
WITH tok AS (SELECT DISTINCT jwt_id, purpose_version_id FROM token_audit),
act AS (
    SELECT t.name AS consumer_name, p.eservice_id, v.id AS version_id
    FROM purpose_version v
    JOIN purpose p ON p.id = v.purpose_id
    JOIN tenant t ON t.id = p.consumer_id
    WHERE v.state = 'Active'
)
SELECT act.consumer_name, act.eservice_id, CAST(count(tok.jwt_id) AS BIGINT) AS how_many_required_jwt
FROM act LEFT JOIN tok ON tok.purpose_version_id = act.version_id
GROUP BY act.consumer_name, act.eservice_id
