-- Stamps through the applied snapshots: values from the latest snapshot holding the kind,
-- deleted when the final snapshot lacks it or the agreement ends deleted.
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
k AS (SELECT id, step, metadata_version, unnest(stamps) AS st FROM ap),
b AS (
    SELECT id, step, metadata_version, st.who, st.delegation_id, st."when", st.kind, st.deleted,
           row_number() OVER (PARTITION BY id, step, st.kind ORDER BY NOT coalesce(st.deleted, false) DESC,
                                  st."when" DESC NULLS LAST, st.who DESC NULLS LAST,
                                  st.delegation_id DESC NULLS LAST, st.deleted DESC NULLS LAST) AS rn
    FROM k
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY id, kind ORDER BY step DESC) AS rl FROM b WHERE rn = 1
),
fin AS (
    SELECT id, step AS fs, coalesce(deleted, false) AS fdel
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY step DESC) AS r FROM ap) WHERE r = 1
)
SELECT l.id AS agreement_id, l.metadata_version, l.who, l.delegation_id, l."when", l.kind,
       (fin.fdel OR l.step <> fin.fs OR coalesce(l.deleted, false)) AS deleted
FROM latest l JOIN fin ON fin.id = l.id
WHERE l.rl = 1
