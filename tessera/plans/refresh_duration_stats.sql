-- Per dataset: runs, successful runs, mean and longest successful duration in seconds, latest start.
WITH h AS (
    SELECT *, (status LIKE 'Refresh successfully%' OR status LIKE 'Refresh partially updated%'
               OR status LIKE '%already updated%') AS ok
    FROM mv_refresh_history
)
SELECT database_name, schema_name, mv_name,
       CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS successful_runs,
       avg(duration / 1000000.0) FILTER (WHERE ok AND end_time IS NOT NULL) AS avg_success_seconds,
       max(duration / 1000000.0) FILTER (WHERE ok AND end_time IS NOT NULL) AS max_success_seconds,
       max(start_time) AS last_start_time
FROM h GROUP BY database_name, schema_name, mv_name
