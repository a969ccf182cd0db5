-- Final agreement state: per id the earliest snapshot (stored row first, then events by
-- offset) carrying the highest metadata_version.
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
upserted AS (SELECT id, metadata_version, eservice_id, descriptor_id, producer_id, consumer_id, state, suspended_by_consumer, suspended_by_producer, suspended_by_platform, created_at, updated_at, consumer_notes, rejection_reason, suspended_at, deleted, stamps FROM ranked WHERE rn = 1)
SELECT * FROM upserted
