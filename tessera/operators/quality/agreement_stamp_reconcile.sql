WITH ranked AS (
    SELECT id, deleted, stamps, row_number() OVER (PARTITION BY id ORDER BY version DESC NULLS LAST, place) AS rn
    FROM (SELECT id, deleted, stamps, metadata_version AS version, -1 AS place FROM agreement
          UNION ALL
          SELECT id, event_type = 'agreement.deleted', stamps, metadata_version, event_offset FROM agreement_event)
), sides AS (
    SELECT id, unnest(stamps) AS s, 1 AS a, 0 AS b FROM ranked WHERE rn = 1 AND deleted IS NOT TRUE
    UNION ALL
    SELECT id, unnest(stamps), 0, 1 FROM agreement WHERE deleted IS NOT TRUE
)
SELECT id AS agreement_id, s.kind, s.who, s.delegation_id, s."when", sum(a)::BIGINT AS in_read_model,
       sum(b)::BIGINT AS in_copy
FROM sides WHERE s.deleted IS NOT TRUE GROUP BY ALL HAVING sum(a) <> sum(b)
