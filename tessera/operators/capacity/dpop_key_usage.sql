-- Distinct tokens per DPoP key thumbprint and UTC issue day; shared when several clients use it.
WITH k AS (
    SELECT DISTINCT jwt_id, cnf_jkt, client_id, organization_id, issued_at
    FROM token_audit WHERE cnf_jkt IS NOT NULL
)
SELECT CAST(epoch_ms(issued_at) AS DATE) AS issue_date, cnf_jkt,
       CAST(count(*) AS BIGINT) AS tokens,
       CAST(count(DISTINCT client_id) AS BIGINT) AS distinct_clients,
       CAST(count(DISTINCT organization_id) AS BIGINT) AS distinct_organizations,
       count(DISTINCT client_id) > 1 AS shared
FROM k GROUP BY 1, 2
