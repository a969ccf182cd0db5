-- Latest successful run of each dataset in database 'analytics', schemas views and sub_views.
WITH ok AS (
    SELECT * FROM mv_refresh_history
    WHERE database_name = 'analytics' AND schema_name IN ('views', 'sub_views')
      AND (status LIKE 'Refresh successfully%' OR status LIKE 'Refresh partially updated%'
           OR status LIKE '%already updated%')
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY database_name, schema_name, mv_name
                                 ORDER BY start_time DESC, end_time DESC NULLS LAST,
                                          duration DESC NULLS LAST, refresh_type ASC NULLS LAST) AS rn
    FROM ok
)
SELECT database_name, schema_name, mv_name, refresh_type, start_time, end_time, duration
FROM r WHERE rn = 1
