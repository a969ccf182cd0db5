-- The client assertion of each token, raw claim times defaulting to -1.0.
WITH v AS (
    SELECT * FROM token_audit
    WHERE jwt_id IS NOT NULL AND issued_at IS NOT NULL AND client_id IS NOT NULL
      AND agreement_id IS NOT NULL AND eservice_id IS NOT NULL AND purpose_version_id IS NOT NULL
      AND client_assertion IS NOT NULL
),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY jwt_id ORDER BY origin_file_reference) AS rn
                     FROM v) WHERE rn = 1)
SELECT client_assertion.jwt_id AS jwt_id, client_assertion.issued_at AS issued_at,
       epoch_ms(client_assertion.issued_at) AS issued_at_tz, client_assertion.algorithm AS algorithm,
       client_assertion.key_id AS key_id, client_assertion.issuer AS issuer,
       client_assertion.subject AS subject, client_assertion.audience AS audience,
       client_assertion.expiration_time AS expiration_time,
       epoch_ms(client_assertion.expiration_time) AS expiration_time_tz,
       jwt_id AS generated_token_jwt_id,
       coalesce(client_assertion.issued_at_raw, -1.0) AS issued_at_raw,
       coalesce(client_assertion.expiration_time_raw, -1.0) AS expiration_time_raw,
       origin_file_reference, issued_at AS generated_token_issued_at,
       epoch_ms(issued_at) AS generated_token_issued_at_tz,
       client_assertion.digest_alg AS digest_alg, client_assertion.digest_val AS digest_val
FROM f
