-- Normalised tenant names (trimmed, lower-cased) held by at least two tenants.
SELECT lower(regexp_replace(name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS normalized_name,
       CAST(count(*) AS BIGINT) AS tenant_count,
       CAST(count(DISTINCT name) AS BIGINT) AS exact_name_count,
       CAST(count(*) FILTER (WHERE NOT coalesce(deleted, false)) AS BIGINT) AS live_tenant_count
FROM tenant
GROUP BY 1
HAVING count(*) >= 2
