WITH lines AS (
    SELECT regexp_extract_all(line, '"[^"]*"|[^ "]+') AS f
    FROM (SELECT DISTINCT line FROM access_log)
    WHERE regexp_full_match(line, '("[^"]*"|[^ "]+)( ("[^"]*"|[^ "]+)){29}')
), requests AS (
    SELECT date_trunc('hour', try_cast(trim(f[2], '"') AS TIMESTAMPTZ)) AS hour, trim(f[7], '"') AS seconds,
           trim(f[9], '"') AS caller, trim(f[10], '"') AS service, trim(f[18], '"') AS trace, trim(f[19], '"') AS domain
    FROM lines
    WHERE regexp_full_match(trim(f[2], '"'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z')
      AND regexp_full_match(trim(f[10], '"'), '\d{3}|-')
)
SELECT hour, domain, count(*) AS requests, count(*) FILTER (service LIKE '5%') AS service_errors,
       count(*) FILTER (caller LIKE '5%' AND service = '-') AS edge_errors,
       avg(seconds::DOUBLE) FILTER (seconds::DOUBLE >= 0) AS mean_service_seconds,
       max(seconds::DOUBLE) FILTER (seconds::DOUBLE >= 0) AS max_service_seconds
FROM requests
WHERE hour IS NOT NULL AND regexp_full_match(caller, '\d{3}') AND regexp_full_match(seconds, '-?\d+(\.\d+)?')
GROUP BY hour, domain
