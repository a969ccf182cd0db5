-- The DPoP proof of each token that has one.
WITH v AS (
    SELECT * FROM token_audit
    WHERE jwt_id IS NOT NULL AND issued_at IS NOT NULL AND client_id IS NOT NULL
      AND agreement_id IS NOT NULL AND eservice_id IS NOT NULL AND purpose_version_id IS NOT NULL
      AND client_assertion IS NOT NULL
),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY jwt_id ORDER BY origin_file_reference) AS rn
                     FROM v) WHERE rn = 1)
SELECT dpop.typ AS typ, dpop.alg AS alg, dpop.jwk_kty AS jwk_kty, dpop.jwk_n AS jwk_n, dpop.jwk_e AS jwk_e, dpop.jwk_crv AS jwk_crv, dpop.jwk_x AS jwk_x, dpop.jwk_y AS jwk_y, dpop.htm AS htm, dpop.htu AS htu, dpop.iat AS iat, dpop.jti AS jti,
       jwt_id AS generated_token_jwt_id, origin_file_reference, issued_at AS generated_token_issued_at,
       epoch_ms(issued_at) AS generated_token_issued_at_tz
FROM f WHERE dpop IS NOT NULL
