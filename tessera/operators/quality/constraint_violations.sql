-- Rows breaking each declared primary and foreign key; token records once per jwt_id.
WITH tok AS (SELECT DISTINCT jwt_id, client_id, agreement_id, purpose_version_id FROM token_audit)
SELECT 'tenant' AS table_name, 'primary_key:id' AS rule,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM tenant GROUP BY id HAVING count(*) > 1)) AS BIGINT)
           AS violations
FROM tenant
UNION ALL
SELECT 'client' AS table_name, 'primary_key:id' AS rule,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM client GROUP BY id HAVING count(*) > 1)) AS BIGINT)
           AS violations
FROM client
UNION ALL
SELECT 'eservice' AS table_name, 'primary_key:id' AS rule,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM eservice GROUP BY id HAVING count(*) > 1)) AS BIGINT)
           AS violations
FROM eservice
UNION ALL
SELECT 'eservice_descriptor' AS table_name, 'primary_key:id' AS rule,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM eservice_descriptor GROUP BY id HAVING count(*) > 1)) AS BIGINT)
           AS violations
FROM eservice_descriptor
UNION ALL
SELECT 'agreement' AS table_name, 'primary_key:id' AS rule,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM agreement GROUP BY id HAVING count(*) > 1)) AS BIGINT)
           AS violations
FROM agreement
UNION ALL
SELECT 'purpose' AS table_name, 'primary_key:id' AS rule,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM purpose GROUP BY id HAVING count(*) > 1)) AS BIGINT)
           AS violations
FROM purpose
UNION ALL
SELECT 'purpose_version' AS table_name, 'primary_key:id' AS rule,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM purpose_version GROUP BY id HAVING count(*) > 1)) AS BIGINT)
           AS violations
FROM purpose_version
UNION ALL
SELECT 'client', 'foreign_key:consumer_id',
       CAST(count(*) FILTER (WHERE consumer_id IS NOT NULL AND consumer_id NOT IN (SELECT id FROM tenant WHERE id IS NOT NULL)) AS BIGINT)
FROM client
UNION ALL
SELECT 'eservice', 'foreign_key:producer_id',
       CAST(count(*) FILTER (WHERE producer_id IS NOT NULL AND producer_id NOT IN (SELECT id FROM tenant WHERE id IS NOT NULL)) AS BIGINT)
FROM eservice
UNION ALL
SELECT 'agreement', 'foreign_key:producer_id',
       CAST(count(*) FILTER (WHERE producer_id IS NOT NULL AND producer_id NOT IN (SELECT id FROM tenant WHERE id IS NOT NULL)) AS BIGINT)
FROM agreement
UNION ALL
SELECT 'agreement', 'foreign_key:consumer_id',
       CAST(count(*) FILTER (WHERE consumer_id IS NOT NULL AND consumer_id NOT IN (SELECT id FROM tenant WHERE id IS NOT NULL)) AS BIGINT)
FROM agreement
UNION ALL
SELECT 'eservice_descriptor', 'foreign_key:eservice_id',
       CAST(count(*) FILTER (WHERE eservice_id IS NOT NULL AND eservice_id NOT IN (SELECT id FROM eservice WHERE id IS NOT NULL)) AS BIGINT)
FROM eservice_descriptor
UNION ALL
SELECT 'agreement', 'foreign_key:eservice_id',
       CAST(count(*) FILTER (WHERE eservice_id IS NOT NULL AND eservice_id NOT IN (SELECT id FROM eservice WHERE id IS NOT NULL)) AS BIGINT)
FROM agreement
UNION ALL
SELECT 'purpose', 'foreign_key:eservice_id',
       CAST(count(*) FILTER (WHERE eservice_id IS NOT NULL AND eservice_id NOT IN (SELECT id FROM eservice WHERE id IS NOT NULL)) AS BIGINT)
FROM purpose
UNION ALL
SELECT 'agreement', 'foreign_key:descriptor_id',
       CAST(count(*) FILTER (WHERE descriptor_id IS NOT NULL AND descriptor_id NOT IN (SELECT id FROM eservice_descriptor WHERE id IS NOT NULL)) AS BIGINT)
FROM agreement
UNION ALL
SELECT 'purpose', 'foreign_key:consumer_id',
       CAST(count(*) FILTER (WHERE consumer_id IS NOT NULL AND consumer_id NOT IN (SELECT id FROM tenant WHERE id IS NOT NULL)) AS BIGINT)
FROM purpose
UNION ALL
SELECT 'purpose_version', 'foreign_key:purpose_id',
       CAST(count(*) FILTER (WHERE purpose_id IS NOT NULL AND purpose_id NOT IN (SELECT id FROM purpose WHERE id IS NOT NULL)) AS BIGINT)
FROM purpose_version
UNION ALL
SELECT 'token_audit', 'foreign_key:client_id',
       CAST(count(*) FILTER (WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM client WHERE id IS NOT NULL)) AS BIGINT)
FROM tok
UNION ALL
SELECT 'token_audit', 'foreign_key:agreement_id',
       CAST(count(*) FILTER (WHERE agreement_id IS NOT NULL AND agreement_id NOT IN (SELECT id FROM agreement WHERE id IS NOT NULL)) AS BIGINT)
FROM tok
UNION ALL
SELECT 'token_audit', 'foreign_key:purpose_version_id',
       CAST(count(*) FILTER (WHERE purpose_version_id IS NOT NULL AND purpose_version_id NOT IN (SELECT id FROM purpose_version WHERE id IS NOT NULL)) AS BIGINT)
FROM tok
