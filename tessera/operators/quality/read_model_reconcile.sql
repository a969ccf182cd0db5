-- Agreements missing from, extra in, or different in the stored copy relative to the read model
-- obtained by applying the change events; soft-deleted rows set aside.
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
rm AS (SELECT * FROM upserted WHERE NOT coalesce(deleted, false)),
cp AS (SELECT * FROM agreement WHERE NOT coalesce(deleted, false)),
j AS (
    SELECT coalesce(rm.id, cp.id) AS id, rm.id IS NOT NULL AS in_rm, cp.id IS NOT NULL AS in_cp,
           list_filter([
            CASE WHEN rm.metadata_version IS DISTINCT FROM cp.metadata_version THEN 'metadata_version' END,
            CASE WHEN rm.eservice_id IS DISTINCT FROM cp.eservice_id THEN 'eservice_id' END,
            CASE WHEN rm.descriptor_id IS DISTINCT FROM cp.descriptor_id THEN 'descriptor_id' END,
            CASE WHEN rm.producer_id IS DISTINCT FROM cp.producer_id THEN 'producer_id' END,
            CASE WHEN rm.consumer_id IS DISTINCT FROM cp.consumer_id THEN 'consumer_id' END,
            CASE WHEN rm.state IS DISTINCT FROM cp.state THEN 'state' END,
            CASE WHEN rm.suspended_by_consumer IS DISTINCT FROM cp.suspended_by_consumer THEN 'suspended_by_consumer' END,
            CASE WHEN rm.suspended_by_producer IS DISTINCT FROM cp.suspended_by_producer THEN 'suspended_by_producer' END,
            CASE WHEN rm.suspended_by_platform IS DISTINCT FROM cp.suspended_by_platform THEN 'suspended_by_platform' END,
            CASE WHEN rm.created_at IS DISTINCT FROM cp.created_at THEN 'created_at' END,
            CASE WHEN rm.updated_at IS DISTINCT FROM cp.updated_at THEN 'updated_at' END,
            CASE WHEN rm.consumer_notes IS DISTINCT FROM cp.consumer_notes THEN 'consumer_notes' END,
            CASE WHEN rm.rejection_reason IS DISTINCT FROM cp.rejection_reason THEN 'rejection_reason' END,
            CASE WHEN rm.suspended_at IS DISTINCT FROM cp.suspended_at THEN 'suspended_at' END
           ], lambda x: x IS NOT NULL) AS d
    FROM rm FULL OUTER JOIN cp ON rm.id = cp.id
)
SELECT id,
       CASE WHEN in_rm AND NOT in_cp THEN 'missing' WHEN in_cp AND NOT in_rm THEN 'extra'
            ELSE 'different' END AS status,
       CASE WHEN in_rm AND in_cp THEN d ELSE CAST([] AS VARCHAR[]) END AS differing_columns
FROM j
WHERE NOT (in_rm AND in_cp) OR len(d) > 0
