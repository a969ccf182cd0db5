WITH versions AS (
    SELECT * FROM eservice_descriptor WHERE deleted IS NOT TRUE
), outdated AS (
    SELECT * FROM versions v WHERE state = 'Deprecated'
      AND EXISTS (SELECT 1 FROM versions p WHERE p.eservice_id = v.eservice_id AND p.state = 'Published')
), tokens AS (
    SELECT DISTINCT ON (jwt_id) jwt_id, descriptor_id, organization_id, client_id, issued_at FROM token_audit
), published AS (
    SELECT DISTINCT p.eservice_id, organization_id
    FROM tokens JOIN versions p ON p.id = descriptor_id AND p.state = 'Published'
)
SELECT o.eservice_id, o.id AS descriptor_id, o.version, organization_id, count(*) AS tokens,
       count(DISTINCT client_id) AS clients, max(issued_at) AS last_issued_at,
       EXISTS (SELECT 1 FROM published p WHERE p.eservice_id = o.eservice_id
               AND p.organization_id IS NOT DISTINCT FROM tokens.organization_id) AS uses_published
FROM tokens JOIN outdated o ON o.id = descriptor_id
GROUP BY o.eservice_id, o.id, o.version, organization_id
