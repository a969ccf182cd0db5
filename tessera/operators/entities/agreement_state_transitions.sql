-- State changes between consecutive applied snapshots; a deletion event has state 'Deleted'.
WITH seq AS (
    SELECT id, metadata_version, eservice_id, descriptor_id, producer_id, consumer_id, state, suspended_by_consumer, suspended_by_producer, suspended_by_platform, created_at, updated_at, consumer_notes, rejection_reason, suspended_at,
           deleted, stamps, 1 AS stored, CAST(NULL AS BIGINT) AS off, CAST(NULL AS VARCHAR) AS et
    FROM agreement
    UNION ALL
    SELECT id, metadata_version, eservice_id, descriptor_id, producer_id, consumer_id, state, suspended_by_consumer, suspended_by_producer, suspended_by_platform, created_at, updated_at, consumer_notes, rejection_reason, suspended_at,
           event_type = 'agreement.deleted', stamps, 0, event_offset, event_type
    FROM agreement_event
),
dseq AS (SELECT DISTINCT id, metadata_version, state, deleted, stamps, stored, off, et FROM seq),
o AS (
    SELECT *,
           row_number() OVER (PARTITION BY id ORDER BY stored DESC, off ASC) AS pos,
           max(metadata_version) OVER (PARTITION BY id ORDER BY stored DESC, off ASC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
    FROM dseq
),
ap AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY stored DESC, off ASC) AS step
    FROM o
    WHERE pos = 1 OR metadata_version > pm OR (pm IS NULL AND metadata_version IS NOT NULL)
),
tr AS (
    SELECT id, step, stored,
           lag(CASE WHEN et = 'agreement.deleted' THEN 'Deleted' ELSE state END)
               OVER (PARTITION BY id ORDER BY step) AS from_state,
           CASE WHEN et = 'agreement.deleted' THEN 'Deleted' ELSE state END AS to_state
    FROM ap
)
SELECT from_state, to_state, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT id) AS BIGINT) AS agreements
FROM tr
WHERE (step > 1 AND from_state IS DISTINCT FROM to_state) OR (step = 1 AND stored = 0)
GROUP BY from_state, to_state
