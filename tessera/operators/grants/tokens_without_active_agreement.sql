WITH tokens AS (
    SELECT DISTINCT ON (jwt_id) jwt_id, client_id, agreement_id, make_timestamptz(issued_at * 1000) AS issued_at_tz
    FROM token_audit ORDER BY jwt_id, origin_file_reference
), known AS (
    SELECT id, metadata_version, -1 AS place, NULL::TIMESTAMPTZ AS received_at,
           CASE WHEN deleted THEN 'Deleted' ELSE state END AS state FROM agreement
    UNION ALL
    SELECT id, metadata_version, event_offset, received_at,
           CASE WHEN event_type = 'agreement.deleted' THEN 'Deleted' ELSE state END FROM agreement_event
), decided AS (
    SELECT DISTINCT ON (jwt_id) jwt_id, client_id, agreement_id, issued_at_tz, k.state AS state_at_issue,
           k.received_at AS known_since
    FROM tokens LEFT JOIN known k ON k.id = agreement_id AND (k.received_at IS NULL OR k.received_at <= issued_at_tz)
    ORDER BY jwt_id, k.metadata_version DESC NULLS LAST, k.place
)
SELECT * FROM decided WHERE state_at_issue IS DISTINCT FROM 'Active'
