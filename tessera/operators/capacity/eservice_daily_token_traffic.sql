-- Distinct tokens, clients and organisations per e-service and UTC issue day.
WITH k AS (SELECT DISTINCT jwt_id, eservice_id, client_id, organization_id, issued_at FROM token_audit)
SELECT CAST(epoch_ms(issued_at) AS DATE) AS issue_date, eservice_id,
       CAST(count(*) AS BIGINT) AS tokens,
       CAST(count(DISTINCT client_id) AS BIGINT) AS distinct_clients,
       CAST(count(DISTINCT organization_id) AS BIGINT) AS distinct_organizations,
       epoch_ms(min(issued_at)) AS first_issued_at, epoch_ms(max(issued_at)) AS last_issued_at
FROM k GROUP BY 1, 2
