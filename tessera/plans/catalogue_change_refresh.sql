-- The unused-services report over the e-services as their events leave them.
WITH states AS (
    SELECT DISTINCT ON (id) id, producer_id, deleted
    FROM (SELECT id, producer_id, deleted, metadata_version AS version, -1 AS place FROM eservice
          UNION ALL
          SELECT id, producer_id, event_type = 'eservice.deleted', metadata_version, event_offset FROM eservice_event)
    ORDER BY id, version DESC NULLS LAST, place
), tok AS (SELECT DISTINCT jwt_id, eservice_id, agreement_id FROM token_audit),
counted AS (
    SELECT tok.jwt_id, tok.eservice_id
    FROM tok JOIN agreement a ON a.id = tok.agreement_id
    WHERE a.consumer_id <> a.producer_id AND NOT coalesce(a.deleted, false)
),
live AS (
    SELECT t.name AS producer_name, e.id AS eservice_id
    FROM states e JOIN tenant t ON e.producer_id = t.id
    WHERE NOT coalesce(e.deleted, false) AND NOT coalesce(t.deleted, false)
),
per_service AS (
    SELECT l.producer_name, l.eservice_id, count(counted.jwt_id) AS n
    FROM live l LEFT JOIN counted ON counted.eservice_id = l.eservice_id
    GROUP BY l.producer_name, l.eservice_id
),
g AS (
    SELECT producer_name, count(*) AS total, count(*) FILTER (WHERE n = 0) AS unused
    FROM per_service GROUP BY producer_name
)
SELECT producer_name,
       CAST(total AS BIGINT) AS exposed_eservice__count,
       CAST(unused AS BIGINT) AS eservice_not_used_by_others__count,
       CAST(CAST((20000 * unused + total) // (2 * total) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2))
           AS eservice_not_used_by_others__percent
FROM g
