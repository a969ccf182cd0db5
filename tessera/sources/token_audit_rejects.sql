-- Distinct token records missing a required field, naming the first one missing.
SELECT DISTINCT jwt_id, origin_file_reference,
       CASE WHEN jwt_id IS NULL THEN 'missing_jwt_id'
            WHEN issued_at IS NULL THEN 'missing_issued_at'
            WHEN client_id IS NULL THEN 'missing_client_id'
            WHEN agreement_id IS NULL THEN 'missing_agreement_id'
            WHEN eservice_id IS NULL THEN 'missing_eservice_id'
            WHEN purpose_version_id IS NULL THEN 'missing_purpose_version_id'
            WHEN client_assertion IS NULL THEN 'missing_client_assertion' END AS reason
FROM token_audit
WHERE jwt_id IS NULL OR issued_at IS NULL OR client_id IS NULL OR agreement_id IS NULL
   OR eservice_id IS NULL OR purpose_version_id IS NULL OR client_assertion IS NULL
