-- The unused-services report over the agreement table after applying the change events.
WITH seq AS (
    SELECT id, metadata_version, eservice_id, descriptor_id, producer_id, consumer_id, state, suspended_by_consumer, suspended_by_producer, suspended_by_platform, created_at, updated_at, consumer_notes, rejection_reason, suspended_at,
           deleted, stamps, 1 AS stored, CAST(NULL AS BIGINT) AS off, CAST(NULL AS VARCHAR) AS et
    FROM agreement
    UNION ALL
    SELECT id, metadata_version, eservice_id, descriptor_id, producer_id, consumer_id, state, suspended_by_consumer, suspended_by_producer, suspended_by_platform, created_at, updated_at, consumer_notes, rejection_reason, suspended_at,
           event_type = 'agreement.deleted', stamps, 0, event_offset, event_type
    FROM agreement_event
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id
                                 ORDER BY metadata_version DESC NULLS LAST, stored DESC, off ASC) AS rn
    FROM seq
),
upserted AS (SELECT id, metadata_version, eservice_id, descriptor_id, producer_id, consumer_id, state, suspended_by_consumer, suspended_by_producer, suspended_by_platform, created_at, updated_at, consumer_notes, rejection_reason, suspended_at, deleted, stamps FROM ranked WHERE rn = 1),
tok AS (SELECT DISTINCT jwt_id, eservice_id, agreement_id FROM token_audit),
counted AS (
    SELECT tok.jwt_id, tok.eservice_id
    FROM tok JOIN upserted a ON a.id = tok.agreement_id
    WHERE a.consumer_id <> a.producer_id AND NOT coalesce(a.deleted, false)
),
live AS (
    SELECT t.name AS producer_name, e.id AS eservice_id
    FROM eservice e JOIN tenant t ON e.producer_id = t.id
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
