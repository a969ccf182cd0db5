WITH records AS (
    SELECT jwt_id, try_cast(replace(regexp_extract(origin_file_reference,
                                                   '^token-audit/(\d{4}/\d{2}/\d{2})/', 1), '/', '-') AS date) AS day
    FROM token_audit
), firsts AS (
    SELECT jwt_id, day, min(day) OVER (PARTITION BY jwt_id) AS first FROM records WHERE day IS NOT NULL
)
SELECT day AS delivery_date, count(*) AS records,
       count(DISTINCT jwt_id) FILTER (day = first) AS stored,
       count(*) FILTER (day = first) - count(DISTINCT jwt_id) FILTER (day = first) AS repeated,
       count(*) FILTER (day > first) AS redelivered
FROM firsts GROUP BY day
