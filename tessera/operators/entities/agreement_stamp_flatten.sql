-- One stamp per (agreement, kind): a live one with the latest time first.
WITH s AS (SELECT id AS agreement_id, metadata_version, unnest(stamps) AS st FROM agreement),
r AS (
    SELECT agreement_id, metadata_version, st.who, st.delegation_id, st."when", st.kind, st.deleted,
           row_number() OVER (PARTITION BY agreement_id, st.kind ORDER BY NOT coalesce(st.deleted, false) DESC,
                                  st."when" DESC NULLS LAST, st.who DESC NULLS LAST,
                                  st.delegation_id DESC NULLS LAST, st.deleted DESC NULLS LAST) AS rn
    FROM s
)
SELECT agreement_id, metadata_version, who, delegation_id, "when", kind, deleted FROM r WHERE rn = 1
