-- Raw claim times of each distinct record, -1.0 where the record predates them.
SELECT DISTINCT ON (jwt_id, origin_file_reference)
       jwt_id, origin_file_reference,
       coalesce(client_assertion.issued_at_raw, -1.0) AS issued_at_raw,
       coalesce(client_assertion.expiration_time_raw, -1.0) AS expiration_time_raw,
       (client_assertion.issued_at_raw IS NULL OR client_assertion.expiration_time_raw IS NULL) AS backfilled
FROM token_audit
