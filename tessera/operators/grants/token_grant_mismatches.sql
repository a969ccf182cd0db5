WITH tokens AS (
    SELECT DISTINCT ON (jwt_id) * FROM token_audit ORDER BY jwt_id, origin_file_reference
), found AS (
    SELECT t.jwt_id, t.client_id, t.organization_id, make_timestamptz(t.issued_at * 1000) AS issued_at_tz, list_filter([
        CASE WHEN a.consumer_id IS DISTINCT FROM t.organization_id AND a.id IS NOT NULL AND p.delegation_id IS NULL
             THEN 'agreement_consumer' END,
        CASE WHEN a.eservice_id IS DISTINCT FROM t.eservice_id AND a.id IS NOT NULL THEN 'agreement_eservice' END,
        CASE WHEN a.descriptor_id IS DISTINCT FROM t.descriptor_id AND a.id IS NOT NULL THEN 'agreement_descriptor' END,
        CASE WHEN p.consumer_id IS DISTINCT FROM t.organization_id AND p.id IS NOT NULL AND p.delegation_id IS NULL
             THEN 'purpose_consumer' END,
        CASE WHEN p.eservice_id IS DISTINCT FROM t.eservice_id AND p.id IS NOT NULL THEN 'purpose_eservice' END,
        CASE WHEN v.purpose_id IS DISTINCT FROM t.purpose_id AND v.id IS NOT NULL THEN 'purpose_version' END,
        CASE WHEN c.consumer_id IS DISTINCT FROM t.organization_id AND c.id IS NOT NULL THEN 'client_consumer' END
    ], lambda x: x IS NOT NULL) AS mismatches
    FROM tokens t LEFT JOIN agreement a ON a.id = t.agreement_id LEFT JOIN purpose p ON p.id = t.purpose_id
    LEFT JOIN purpose_version v ON v.id = t.purpose_version_id LEFT JOIN client c ON c.id = t.client_id
)
SELECT * FROM found WHERE len(mismatches) > 0
