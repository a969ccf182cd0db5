-- The loaded token rows plus their UTC issue date.
WITH v AS (
    SELECT * FROM token_audit
    WHERE jwt_id IS NOT NULL AND issued_at IS NOT NULL AND client_id IS NOT NULL
      AND agreement_id IS NOT NULL AND eservice_id IS NOT NULL AND purpose_version_id IS NOT NULL
      AND client_assertion IS NOT NULL
),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY jwt_id ORDER BY origin_file_reference) AS rn
                     FROM v) WHERE rn = 1)
SELECT jwt_id, correlation_id, issued_at, epoch_ms(issued_at) AS issued_at_tz, client_id, organization_id, agreement_id, eservice_id, descriptor_id, purpose_id, purpose_version_id, algorithm, key_id, audience, subject, not_before, epoch_ms(not_before) AS not_before_tz, expiration_time, epoch_ms(expiration_time) AS expiration_time_tz, issuer, client_assertion_jwt_id, origin_file_reference, typ, cnf_jkt, dpop_jwt_id, CAST(epoch_ms(issued_at) AS DATE) AS issue_date
FROM f
