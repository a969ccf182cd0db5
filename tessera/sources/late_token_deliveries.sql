-- Tokens whose earliest delivery hour starts 60 minutes or more after they were issued.
WITH f AS (
    SELECT * FROM (
        SELECT jwt_id, issued_at, origin_file_reference,
               row_number() OVER (PARTITION BY jwt_id ORDER BY origin_file_reference) AS rn
        FROM token_audit WHERE jwt_id IS NOT NULL AND issued_at IS NOT NULL
    ) WHERE rn = 1
),
h AS (
    SELECT jwt_id, issued_at,
           epoch_ms(make_timestamp(
               CAST(regexp_extract(origin_file_reference, 'token-audit/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 1) AS BIGINT),
               CAST(regexp_extract(origin_file_reference, 'token-audit/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 2) AS BIGINT),
               CAST(regexp_extract(origin_file_reference, 'token-audit/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 3) AS BIGINT),
               CAST(regexp_extract(origin_file_reference, 'token-audit/(\d{4})/(\d{2})/(\d{2})/(\d{2})/', 4) AS BIGINT),
               0, 0)) AS hour_ms
    FROM f
)
SELECT jwt_id, epoch_ms(issued_at) AS issued_at_tz, epoch_ms(hour_ms) AS delivered_hour,
       CAST(floor((hour_ms - issued_at) / 60000.0) AS BIGINT) AS delay_minutes
FROM h
WHERE hour_ms - issued_at >= 3600000
